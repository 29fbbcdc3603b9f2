"""Test byte-pair encoding against the `tokenizers` library and a naive merge loop."""

import os
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from loadledger.llm import pieces, reports
from loadledger.llm.bpe import DEFAULT_TOKENIZER, BytePairCodec, merge_symbols
from tests.llm.corpus import (
    ODD_TEXTS,
    collect_by_id,
    make_documents,
    generate_prose,
    sample_texts,
)
from tests.support import physical_plan


def load_reference_tokenizer(name: str = DEFAULT_TOKENIZER) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def encode_all(tokenizer: Tokenizer, texts: list) -> list[list[int]]:
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.fixture(scope="module")
def codec(spark):
    return BytePairCodec(spark)


@given(st.lists(st.integers(0, 2), max_size=40))
def test_heap_merge_matches_naive_loop(symbols):
    pairs = [(0, 0), (0, 1), (3, 3), (1, 2), (4, 2), (3, 0), (2, 4), (6, 6), (5, 1)]
    merges = {pair: (rank, 3 + rank) for rank, pair in enumerate(pairs)}
    expected = list(symbols)
    while candidates := [
        (merges[pair], i) for i, pair in enumerate(pairwise(expected)) if pair in merges
    ]:
        (_, merged), i = min(candidates)
        expected[i : i + 2] = [merged]
    assert merge_symbols(symbols, merges) == expected


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_piecewise_encoding_preserves_token_ids(name, monkeypatch):
    monkeypatch.setattr(pieces, "REMEMBERED_BYTES", 2_000)
    tokenizer = load_reference_tokenizer(name)
    encoder = pieces.PieceEncoder(lambda texts: encode_all(tokenizer, texts))
    fragments = st.sampled_from(
        [*" \n\t.,'stZ1é\u0301\u00a0\u2003\u0085\x1cà€", "<|endoftext|>", "'ll"]
    )

    @settings(max_examples=400, deadline=None)
    @given(
        st.lists(
            st.none() | st.lists(fragments, max_size=12).map("".join),
            min_size=1,
            max_size=4,
        )
    )
    def assert_matches_reference(texts):
        assert encoder(pa.array(texts, pa.string())).to_pylist() == encode_all(
            tokenizer, texts
        )

    assert_matches_reference()


def test_rejects_context_dependent_tokenizer():
    with pytest.raises(ValueError, match="independently"):
        pieces.PieceEncoder(lambda texts: [[len(text)] for text in texts])


def test_edge_case_and_long_texts_match_reference_and_round_trip(spark, codec):
    texts = [*ODD_TEXTS, "ab" * 60_000, " " * 5_000, generate_prose(1, 5_000) * 20]
    encoded = codec.encode(make_documents(spark, texts))
    assert [
        row["ids"] for _, row in sorted(collect_by_id(encoded).items())
    ] == encode_all(load_reference_tokenizer(), texts)
    assert [
        row["decoded"]
        for _, row in sorted(collect_by_id(codec.decode(encoded)).items())
    ] == [text or "" for text in texts]


def test_decoding_invalid_utf8_and_unknown_ids_matches_reference(spark, codec):
    tokenizer = load_reference_tokenizer()
    emoji_ids = tokenizer.encode("a🙂b").ids
    cases = [emoji_ids[:2], emoji_ids[2:], [50256, 999_999, 64], []]
    df = spark.createDataFrame(
        [*enumerate(cases), (8, None), (9, [None, -5, 64])],
        "doc_id long, ids array<int>",
    )
    expected = [tokenizer.decode(ids, skip_special_tokens=False) for ids in cases] + [
        "",
        "a",
    ]
    assert [
        row["decoded"] for _, row in sorted(collect_by_id(codec.decode(df)).items())
    ] == expected


def test_encode_preserves_duplicate_rows_null_ids_and_extra_columns(spark, codec):
    df = spark.createDataFrame(
        [(None, "a", "old", 7)] * 2, "doc_id long, text string, IDS string, decoded int"
    )
    assert (
        codec.encode(df).toArrow().to_pylist()
        == [{"doc_id": None, "decoded": 7, "ids": [64]}] * 2
    )


def test_empty_input_returns_no_rows_and_plan_has_no_shuffle(spark, codec):
    result = codec.decode(codec.encode(make_documents(spark, [])))
    assert result.collect() == [] and "Exchange" not in physical_plan(result)


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        BytePairCodec(spark, "word_bpe_49k.json")


def test_report_digests_match_reference_tokenizer(spark, sample_dir):
    texts = sample_texts(sample_dir)
    report = collect_by_id(reports.byte_pair_round_trip(spark, sample_dir))
    assert report.keys() == texts.keys()
    for (doc_id, text), ids in zip(
        texts.items(), encode_all(load_reference_tokenizer(), list(texts.values()))
    ):
        digests = (
            sha256(np.array(ids, "<u4")).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        assert tuple(report[doc_id].values()) == (doc_id, len(ids), *digests)

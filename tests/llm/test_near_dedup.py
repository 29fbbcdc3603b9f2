"""Test near-duplicate classes against brute-force pairwise alignment."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loadledger.llm import near_dedup, prefix_filter, reports
from loadledger.llm.alignment import banded_edit_distance, is_within_edit_distance
from loadledger.llm.order_minhash import OrderMinHash, word_sequences
from tests.llm.corpus import (
    ODD_TEXTS,
    collect_by_id,
    make_documents,
    sample_texts,
    generate_words,
)


def edit_distance(left, right) -> int:
    offsets = np.arange(len(right) + 1)
    right = np.array(right)
    row = offsets
    for symbol in left:
        row = np.concatenate(
            [[row[0] + 1], np.minimum(row[1:] + 1, row[:-1] + (right != symbol))]
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return int(row[-1])


def brute_force(texts: dict) -> dict[int, int]:
    """Return each document's class ID by comparing all pairs that share a shingle."""
    sequences = {}
    for doc_id, text in texts.items():
        words = (text or "").lower().encode().split()
        sequences[doc_id] = [
            hash(tuple(words[i : i + 5])) for i in range(max(len(words) - 4, 1))
        ]
    shingles, classes = {doc_id: set(seq) for doc_id, seq in sequences.items()}, {
        doc_id: doc_id for doc_id in texts
    }
    for a, b in combinations(texts, 2):
        shorter, longer = sorted([sequences[a], sequences[b]], key=len)
        if (
            classes[a] != classes[b]
            and 5 * len(shorter) >= 4 * len(longer)
            and not shingles[a].isdisjoint(shingles[b])
        ):
            if 5 * edit_distance(shorter, longer) <= len(longer):
                min_id, max_id = sorted([classes[a], classes[b]])
                classes = {
                    doc_id: min_id if class_id == max_id else class_id
                    for doc_id, class_id in classes.items()
                }
    return classes


def apply_random_edits(
    rng: random.Random, original: list[str], num_edits: int
) -> list[str]:
    edited = list(original)
    for _ in range(num_edits):
        i = rng.randrange(len(edited))
        edited[i : i + rng.randint(0, 1)] = rng.choices(
            ["the", "of", f"new{rng.random()}"], k=rng.randint(0, 1)
        )
    return edited


def collect_class_ids(df) -> dict[int, int]:
    rows = collect_by_id(df)
    assert all(
        row["kept"] == (doc_id == row["class_id"]) for doc_id, row in rows.items()
    )
    return {doc_id: row["class_id"] for doc_id, row in rows.items()}


def encode_word_sequence(words: list[str]) -> bytes:
    return word_sequences(pa.array([" ".join(words)]))[0][0].as_py()


@settings(max_examples=500)
@given(
    st.lists(st.integers(0, 3), max_size=80),
    st.lists(st.integers(0, 3), max_size=80),
    st.integers(0, 80),
)
def test_banded_edit_distance_is_exact_or_none_above_limit(left, right, limit):
    distance = edit_distance(left, right)
    assert banded_edit_distance(left, right, limit) == (
        distance if distance <= limit else None
    )
    assert banded_edit_distance(left, right, distance) == distance
    assert is_within_edit_distance(np.array(left), np.array(right), limit) == (
        distance <= limit
    )


def test_sketches_are_sensitive_to_order_and_repetition():
    minhash = OrderMinHash(sketches=400)
    words = generate_words(1, 2_000)
    reordered = [
        word for start in range(1_800, -1, -200) for word in words[start : start + 200]
    ]

    def match_rate(other):
        return np.mean(
            minhash.sketch(encode_word_sequence(words))
            == minhash.sketch(encode_word_sequence(other))
        )

    assert match_rate(apply_random_edits(random.Random(1), words, 9)) > 0.75
    assert match_rate(reordered) < 0.05 and match_rate(words * 2) < 0.15
    assert not minhash.similar(
        encode_word_sequence(words), encode_word_sequence(reordered)
    )


def test_pairs_at_threshold_are_similar_and_share_a_sketch():
    minhash = OrderMinHash()
    for seed in range(300):
        words = generate_words(seed, 104)
        edited = [
            "changed" if i in (10, 35, 60, 85) else word for i, word in enumerate(words)
        ]
        assert minhash.similar(
            encode_word_sequence(words), encode_word_sequence(edited)
        )
        assert not minhash.similar(
            encode_word_sequence(words), encode_word_sequence(["changed", *edited[1:]])
        )
        assert (
            minhash.sketch(encode_word_sequence(words))
            == minhash.sketch(encode_word_sequence(edited))
        ).any()


@pytest.mark.parametrize(
    "few_outsiders, commonest",
    [(near_dedup.FEW_OUTSIDERS, prefix_filter.COMMONEST_SHINGLES), (0, 60)],
)
def test_variants_edit_chains_and_shared_passages_match_brute_force(
    spark, monkeypatch, few_outsiders, commonest
):
    monkeypatch.setattr(near_dedup, "FEW_OUTSIDERS", few_outsiders)
    monkeypatch.setattr(prefix_filter, "COMMONEST_SHINGLES", commonest)
    monkeypatch.setattr(prefix_filter, "SHINGLES_PER_TASK", 1_000)
    rng = random.Random(2)
    chain = [generate_words(2, 100)]
    for _ in range(15):
        chain.append(apply_random_edits(rng, chain[-1], 3))
    variants = [
        apply_random_edits(rng, generate_words(3, 100), rng.randint(2, 7))
        for _ in range(70)
    ]
    overlapping = [
        generate_words(4, 70) + generate_words(100 + seed // 2, 30) + [f"end{seed}"]
        for seed in range(40)
    ]
    edge_cases = [
        generate_words(5, 10) * 10,
        generate_words(5, 10) * 9,
        generate_words(5, 10) * 5,
        ["a", "b"],
        ["A\n", "b"],
        ["b", "a"],
    ]
    texts = [
        " ".join(words)
        for words in chain + variants + variants[:5] + overlapping + edge_cases
    ] + ODD_TEXTS
    texts = dict(zip(rng.sample(range(-500, 500), len(texts)), texts))
    expected = brute_force(texts)
    assert 30 < len(set(expected.values())) < len(texts) - 60
    assert (
        collect_class_ids(
            near_dedup.find_duplicate_classes(make_documents(spark, texts))
        )
        == expected
    )


def test_alignment_count_is_linear_for_large_groups_and_long_texts(spark, monkeypatch):
    rng = random.Random(3)
    pair_counts = []
    original_similar = near_dedup._similar

    def spy_similar(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_similar(pairs_df, *args)

    monkeypatch.setattr(near_dedup, "_similar", spy_similar)
    base_doc = generate_words(6, 200)
    long_doc = generate_words(7, 100_000)
    texts = (
        [base_doc] * 500
        + [apply_random_edits(rng, base_doc, 2) for _ in range(1_000)]
        + [long_doc, apply_random_edits(rng, long_doc, 200)]
    )
    classes = collect_class_ids(
        near_dedup.find_duplicate_classes(
            make_documents(spark, [" ".join(words) for words in texts])
        )
    )
    assert classes == {
        doc_id: 0 if doc_id < 1_500 else 1_500 for doc_id in range(1_502)
    }
    assert sum(pair_counts) < 5 * len(texts)


def test_handles_null_and_duplicate_ids_and_conflicting_columns(spark):
    rows = [
        (None, "a b", 9, 9),
        *[(2, "a b", 8, 9)] * 2,
        (3, "a  b", None, 9),
        (4, None, 6, 9),
        (5, "", 6, 9),
    ]
    df = spark.createDataFrame(rows, "doc_id int, text string, class_id int, kept int")
    assert sorted(near_dedup.deduplicate_documents(df).collect()) == [rows[1], rows[4]]


def test_empty_input_returns_no_rows(spark):
    assert near_dedup.deduplicate_documents(make_documents(spark, [])).collect() == []


def test_report_matches_brute_force(spark, sample_dir):
    assert collect_class_ids(
        reports.near_duplicate_classes(spark, sample_dir)
    ) == brute_force(sample_texts(sample_dir))

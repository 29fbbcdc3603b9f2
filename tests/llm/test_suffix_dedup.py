"""Test repeated passage removal against a brute-force lookup of all byte windows."""

import random
import re
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest

from loadledger.llm import reports, suffix_levels
from loadledger.llm.suffix_dedup import SuffixIndex, remove_repeated_passages
from loadledger.llm.suffix_levels import BatchRange
from loadledger.llm.suffix_shards import VERDICT_SHARD, find_repeated_windows
from loadledger.llm.suffixes import OPEN, Suffixes, scan_texts
from tests.llm.corpus import (
    ODD_TEXTS,
    collect_by_id,
    make_documents,
    generate_prose,
    sample_texts,
)
from tests.support import physical_plan, settings


def brute_force(
    texts: dict, window_size: int = 50
) -> dict[int, tuple[list[dict], bytes]]:
    """Return each document's removed spans and remaining bytes."""
    seen, result = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        windows = [
            data[start : start + window_size]
            for start in range(len(data) - window_size + 1)
        ]
        removal_mask = bytearray(len(data))
        for start, window in enumerate(windows):
            if window in seen:
                removal_mask[start : start + window_size] = b"\x01" * window_size
        seen.update(windows)
        spans = [
            {"start": run.start(), "length": len(run[0])}
            for run in re.finditer(b"\x01+", removal_mask)
        ]
        result[doc_id] = spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
    return result


def extract_dedup_results(rows: dict) -> dict:
    return {doc_id: (row["removed"], row["kept_bytes"]) for doc_id, row in rows.items()}


def generate_overlapping_texts(seed: int, count: int) -> dict[int, str]:
    """Build texts from overlapping slices of a few sources (some periodic), sized around the minimum match length."""
    rng = random.Random(seed)
    sources = [
        generate_prose(seed, 150),
        "".join(rng.choices("a\x00", k=400)),
        "ab" * 100,
        "\x00" * 200,
        "é漢🙂" * 40,
    ]
    texts = {}
    for doc_id in rng.sample(range(-1_000, 1_000), count):
        suffixes = [
            (source := rng.choice(sources))[rng.randrange(len(source)) :]
            for _ in range(rng.randint(0, 6))
        ]
        texts[doc_id] = "".join(
            suffix[: rng.choice([10, 49, 50, 51, 70, 200])] + rng.choice(["", "#"])
            for suffix in suffixes
        )
    return texts


def suffix_array(texts: list[str]) -> Suffixes:
    return suffix_levels.sort_suffixes(
        Suffixes.joined(list(scan_texts(np.arange(len(texts)), pa.array(texts), 50)))
    )


@pytest.mark.parametrize(
    "window, batches, shard_size",
    [(50, 4, 300_000), (50, 7, 2_000), (50, 1, 400), (16, 3, 5_000), (120, 2, 5_000)],
)
def test_matches_brute_force_regardless_of_batching_and_sharding(
    spark, window, batches, shard_size
):
    texts = generate_overlapping_texts(batches, 150) | dict(
        enumerate(ODD_TEXTS * 2, start=5_000)
    )
    result = remove_repeated_passages(
        make_documents(spark, texts), window, batches, shard_size
    )
    assert extract_dedup_results(collect_by_id(result)) == brute_force(texts, window)


def test_match_requires_fifty_bytes_in_one_earlier_document(spark):
    passage = generate_prose(1, 40).encode("ascii", "ignore").decode()[:50]
    texts = [
        passage[:25],
        passage[25:],
        f"{passage}|{passage}",
        f"({passage[:49]})",
        f"<{passage}>",
        None,
        "",
    ]
    rows = collect_by_id(
        remove_repeated_passages(make_documents(spark, texts).coalesce(1))
    )
    assert [rows[doc_id]["text"] for doc_id in range(7)] == [*texts[:4], "<>", None, ""]


def test_partial_utf8_characters_are_kept_in_bytes_but_dropped_from_text(spark):
    passage = "0123456789" * 5
    row = collect_by_id(
        remove_repeated_passages(
            make_documents(spark, [f"©{passage}è", f"[é{passage}é]"])
        )
    )[1]
    assert (row["kept_bytes"], row["text"]) == (b"[\xc3\xa9]", "[]")


def test_handles_long_and_periodic_texts(spark):
    long_text = generate_prose(2, 60_000)
    texts = {
        1: long_text,
        2: "a" * 700_000 + long_text[-200:],
        3: generate_prose(3, 20_000) + long_text[1_000:300_000] + "a" * 400_000,
    }
    assert extract_dedup_results(
        collect_by_id(remove_repeated_passages(make_documents(spark, texts)))
    ) == brute_force(texts)


def test_handles_null_and_duplicate_ids_and_conflicting_columns(spark):
    text = generate_prose(4, 30)
    rows = [
        (None, text, "x", 0, 0),
        (1, text, "x", 5, 0),
        (1, text, "x", 5, 0),
        (2, text, None, 6, 0),
    ]
    df = spark.createDataFrame(
        rows, "doc_id int, text string, removed string, level int, n_bytes int"
    )
    result = collect_by_id(remove_repeated_passages(df))
    assert {key: (row["text"], row["level"]) for key, row in result.items()} == {
        1: (text, 5),
        2: ("", 6),
    }
    assert result[2]["n_bytes"] == len(text.encode())


@pytest.mark.parametrize("texts", [[], [None, "", "short"]])
def test_input_without_a_full_window_is_unchanged(spark, texts):
    result = collect_by_id(remove_repeated_passages(make_documents(spark, texts)))
    assert [row["text"] for _, row in sorted(result.items())] == texts


def test_levels_merge_into_power_of_two_batch_ranges():
    levels = {}
    for batch_id in range(11):
        suffix_levels.add_batch(
            levels, batch_id, suffix_array([generate_prose(batch_id, 50)])
        )
        assert list(levels) == suffix_levels.get_level_ranges(batch_id + 1)
    assert list(levels) == [BatchRange(0, 8), BatchRange(8, 2), BatchRange(10, 1)]
    assert all(
        np.array_equal(level.keys, np.sort(level.keys)) for level in levels.values()
    )


def test_duplicate_and_periodic_suffixes_are_collapsed_before_shuffle():
    suffixes = suffix_array([generate_prose(5, 100)] * 300 + ["xy" * 20_000])
    suffix_levels.collapse_intra_document_duplicates(suffixes)
    assert np.count_nonzero(suffixes.places["verdict"] == OPEN) < len(suffixes) / 200


def test_common_phrase_does_not_skew_shards(spark):
    phrase = "every document has this very phrase in it"
    df = make_documents(spark, [f"{i:06}{phrase}{i:06}" for i in range(8_000)])
    shards = (
        next(find_repeated_windows(df, {}, 50, 1_000, keep_levels=True))
        .filter(f"level <> {VERDICT_SHARD}")
        .collect()
    )
    sizes = [
        len(Suffixes.unpack(50, [(shard.places, shard.text)])[0]) for shard in shards
    ]
    assert len(sizes) > 5 and max(sizes) < 2 * np.median(sizes)


def test_persisted_index_supports_incremental_batches(spark, tmp_path):
    texts = generate_overlapping_texts(9, 100)
    ids, rows = sorted(texts), {}
    for batch_id, batch in enumerate([ids[:30], ids[30:50], [], ids[50:80], ids[80:]]):
        index = SuffixIndex(spark, str(tmp_path))
        rows |= collect_by_id(
            index.add(
                make_documents(spark, {doc_id: texts[doc_id] for doc_id in batch}),
                shard_size=1_500,
            )
        )
        assert len(index.level_folders()) == (batch_id + 1).bit_count()
    assert extract_dedup_results(rows) == brute_force(texts)
    with pytest.raises(ValueError, match="50 bytes"):
        SuffixIndex(spark, str(tmp_path), match_bytes=60)


def test_report_matches_brute_force(spark, sample_dir):
    texts = sample_texts(sample_dir)
    report = collect_by_id(reports.repeated_passages(spark, sample_dir))
    for doc_id, (spans, kept_bytes) in brute_force(texts).items():
        size = len(texts[doc_id].encode())
        expected = (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        assert tuple(report.pop(doc_id).values()) == expected
    assert not report


def test_repeats_are_not_broadcast_even_below_size_threshold(spark, tmp_path):
    texts = generate_overlapping_texts(1, 40)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1g"}):
        for deduplicate in (
            remove_repeated_passages,
            SuffixIndex(spark, str(tmp_path)).add,
        ):
            result = deduplicate(make_documents(spark, texts))
            assert extract_dedup_results(collect_by_id(result)) == brute_force(texts)
            assert "BroadcastExchange" not in physical_plan(result)

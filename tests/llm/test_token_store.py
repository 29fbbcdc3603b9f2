"""Test the token store's on-disk format, perfect hash index and key lookups."""

import shutil
import zlib
from types import SimpleNamespace

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyarrow.fs import LocalFileSystem

from loadledger.llm import perfect_hash, reports, token_files, token_store
from loadledger.llm.token_files import TokenFiles
from tests.llm.corpus import (
    ODD_TEXTS,
    collect_by_id,
    make_documents,
    generate_prose,
    sample_texts,
)
from tests.llm.test_bpe import encode_all, load_reference_tokenizer
from tests.support import settings

TEXTS = {7 * i - 100: generate_prose(i, 30) for i in range(200)}
TEXTS |= {2**63 - 1 - i: text for i, text in enumerate(ODD_TEXTS)} | {
    -(2**63): generate_prose(0, 5_000) * 20
}


def expected_ids(texts: dict, end_id: int = 1) -> dict[int, list[int]]:
    keys = sorted(texts)
    encoded = encode_all(
        load_reference_tokenizer(token_store.DEFAULT_TOKENIZER),
        [texts[key] for key in keys],
    )
    return {key: [*ids, end_id] for key, ids in zip(keys, encoded)}


def decode_token_ids(row: dict) -> list[int]:
    return np.frombuffer(row["payload"], "<u4").tolist()


def slots(keys: np.ndarray) -> list[int]:
    pilots = perfect_hash.find_pilots(keys)[perfect_hash.get_buckets(keys, len(keys))]
    return sorted(perfect_hash.get_slots(keys, pilots, len(keys)).tolist())


@pytest.fixture(scope="module")
def expected():
    return expected_ids(TEXTS)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    store_dir = tmp_path_factory.mktemp("tokens") / "a store"
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        token_store.write_store(
            make_documents(spark, TEXTS), str(store_dir), end_id=1, keys_per_part=40
        )
    return store_dir


@given(st.sets(st.integers(-(2**63), 2**63 - 1), min_size=1, max_size=60))
def test_perfect_hash_is_minimal_and_collision_free(keys):
    assert slots(np.array(list(keys), np.int64)) == list(range(len(keys)))


def test_perfect_hash_handles_many_consecutive_keys():
    assert slots(np.arange(100_000)) == list(range(100_000))


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        perfect_hash.find_pilots(np.array([4, 5, 4]))


def test_shards_contain_only_token_ids_in_key_order(folder, expected):
    shards = sorted(folder.glob("shard-*.ids"))
    assert len(shards) > 1 and len(list(folder.glob("index-*.mph"))) > 1
    stored_ids = np.concatenate([np.fromfile(shard, "<u2") for shard in shards])
    assert np.array_equal(stored_ids, np.concatenate(list(expected.values())))


def test_read_store_returns_all_documents_with_offsets(spark, folder, expected):
    rows = collect_by_id(token_store.read_store(spark, TokenFiles.open(str(folder))))
    offset = 0
    assert rows.keys() == expected.keys()
    for key, ids in expected.items():
        assert (
            rows[key]["start"],
            rows[key]["n_tokens"],
            decode_token_ids(rows[key]),
        ) == (offset, len(ids), ids)
        offset += len(ids)


def test_get_returns_tokens_or_none_for_missing_keys(folder, expected):
    store = TokenFiles.open(str(folder))
    assert all(store.get(key).tolist() == ids for key, ids in expected.items())
    assert all(
        store.get(key) is None for key in range(-500, 2_000) if key not in expected
    )


def test_lookup_skips_null_and_missing_keys_and_deduplicates(spark, folder, expected):
    keys_df = spark.createDataFrame(
        [(-100,), (-100,), (-99,), (None,), (-86,), (5,)], "doc_id int"
    )
    rows = collect_by_id(
        token_store.lookup_documents(TokenFiles.open(str(folder)), keys_df)
    )
    assert {key: decode_token_ids(row) for key, row in rows.items()} == {
        key: expected[key] for key in (-100, -86, 5)
    }


def test_store_is_relocatable_and_ignores_orphan_files(spark, folder, tmp_path):
    moved_dir = shutil.copytree(folder, tmp_path / "moved")
    # Simulate partially written files left by failed tasks.
    for name in (
        "shard-00000-lost.ids",
        "shard-00000-lost.keys",
        "index-00000-lost.mph",
    ):
        (moved_dir / name).write_bytes(b"\x01" * 9)
    assert token_store.read_store(
        spark, TokenFiles.open(str(moved_dir))
    ).count() == len(TEXTS)


def test_store_opens_from_s3a_uri(folder, expected, monkeypatch):
    # Map a fake S3 bucket to the local directory.
    buckets = {"s3://made-up/tokens": (LocalFileSystem(), str(folder))}
    monkeypatch.setattr(
        token_files, "FileSystem", SimpleNamespace(from_uri=buckets.get)
    )
    assert TokenFiles.open("s3a://made-up/tokens").get(5).tolist() == expected[5]


def test_completed_store_cannot_be_overwritten(spark, folder):
    with pytest.raises(FileExistsError):
        token_store.write_store(make_documents(spark, ["a"]), str(folder), end_id=1)


def test_handles_null_and_duplicate_ids_conflicting_columns_and_32_bit_token_ids(
    spark, tmp_path
):
    rows = [
        (1, "b", 0, 0),
        (1, "a", 0, 0),
        (1, None, 0, 0),
        (None, "c", 0, 0),
        (2, "a", None, 0),
        (2, "a", None, 0),
    ]
    df = spark.createDataFrame(rows, "doc_id int, text string, shard int, part int")
    stored = collect_by_id(
        token_store.read_store(
            spark, token_store.write_store(df, str(tmp_path), end_id=70_000)
        )
    )
    assert {key: decode_token_ids(row) for key, row in stored.items()} == expected_ids(
        {1: "a", 2: "a"}, end_id=70_000
    )


def test_empty_input_creates_empty_store(spark, tmp_path):
    store = token_store.write_store(make_documents(spark, []), str(tmp_path), end_id=1)
    assert token_store.read_store(spark, store).collect() == [] and store.get(0) is None


def test_report_checksums_match_reference_tokenizer(spark, sample_dir):
    report = collect_by_id(reports.stored_tokens(spark, sample_dir))
    offset = 0
    for key, ids in expected_ids(sample_texts(sample_dir)).items():
        assert tuple(report.pop(key).values()) == (
            key,
            offset,
            len(ids),
            zlib.crc32(np.array(ids, "<u4")),
        )
        offset += len(ids)
    assert not report

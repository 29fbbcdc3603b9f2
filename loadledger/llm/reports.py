"""Reports that run each operator on a folder of Parquet tables and return one result or digest row per input row."""

from hashlib import sha256
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from loadledger.llm import (
    embedding_dedup,
    licenses,
    mixing,
    near_dedup,
    quality,
    token_store,
    url_filter,
)
from loadledger.llm.bpe import BytePairCodec
from loadledger.llm.frames import create_literal_table
from loadledger.llm.suffix_dedup import remove_repeated_passages
from loadledger.llm.tasks import ColumnTransform
from loadledger.llm.token_files import TokenFiles
from loadledger.sources.scratch import ScratchFolder

END_ID = 1

# Weights assigned round-robin to the ordered sources, and the mix size as a multiple of their total word count.
MIX_WEIGHTS, MIX_SHARE = (5, 2, 1), 1.5

# Each rule is (verdict, host, path).
SITE_RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table `<name>.parquet` from `folder`."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much of each document is covered by 50-byte matches with earlier ones, and a digest of the rest."""
    return remove_repeated_passages(_read_texts(spark, folder)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept_bytes) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to a token store, read each back by key, and report its position and checksum."""
    store = token_store.write_store(
        _read_texts(spark, folder), ScratchFolder(spark, "store").path, END_ID
    )
    return token_store.read_store(spark, TokenFiles.open(store.uri)).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(payload) AS ids_crc32"
    )


def _summarize_token_ids(ids: pa.ListArray) -> list:
    flat_ids = ids.values.to_numpy().astype("<u4")
    return [
        ids.value_lengths(),
        [
            sha256(flat_ids[start:end]).hexdigest()
            for start, end in pairwise(ids.offsets.tolist())
        ],
    ]


def byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's BPE token count, with digests of the token ids and the decoded text."""
    digest_transform = ColumnTransform(
        "ids", "n_tokens long, ids_sha256 string", _summarize_token_ids
    )
    return (
        BytePairCodec(spark)
        .round_trip(_read_texts(spark, folder), digest_transform)
        .selectExpr(
            "doc_id", "n_tokens", "ids_sha256", "sha2(decoded, 256) AS decoded_sha256"
        )
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's statistics and whether it passes the base rules and the outlier distance check."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    verdicts = quality.assess_quality(read_table(spark, folder, "documents"))
    return verdicts.select("doc_id", *count_columns, "base_failed", "kept", "distance")


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's near-duplicate class: texts whose five-word shingles align with similarity >= 0.8."""
    return near_dedup.find_duplicate_classes(_read_texts(spark, folder))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Report each vector's links to same-label vectors with cosine similarity >= 0.98, and its duplicate group."""
    return embedding_dedup.find_duplicate_groups(
        read_table(spark, folder, "embeddings")
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report each page's verdict from `SITE_RULES`, falling back to the unwanted-site patterns if no rule matches."""
    site_rules = url_filter.build_site_rules(
        create_literal_table(spark, ["verdict", "host", "path"], SITE_RULES)
    )
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    verdicts = url_filter.apply_url_rules(
        pages, site_rules.union(url_filter.unwanted_patterns(spark))
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict", "pattern")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words each document contributes to a mix weighted by `MIX_WEIGHTS`, including repeats."""
    plan = mixing.plan_mix(
        read_table(spark, folder, "documents"),
        mixing.round_robin_weights(*MIX_WEIGHTS),
        MIX_SHARE,
    )
    return plan.selectExpr(
        "doc_id", "size", "source_size", "target", "copies * size AS taken", "copies"
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Report the common licenses whose text matches each document, or one of its paragraphs or lines."""
    return licenses.scan(_read_texts(spark, folder), licenses.common_licenses(spark))

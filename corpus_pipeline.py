"""From raw documents to the token ids of a training mix, in five stages.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py TABLES_FOLDER OUTPUT_FOLDER

Each stage takes the SparkSession, an input DataFrame and the tables directory. Its output is checkpointed
as Parquet to shared storage before the next stage starts, so executor loss never recomputes a completed stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from loadledger.llm import mixing, near_dedup, quality, suffix_dedup
from loadledger.llm.bpe import BytePairCodec
from loadledger.llm.frames import Workspace
from loadledger.llm.reports import MIX_SHARE, MIX_WEIGHTS, read_table
from loadledger.session import build_session


def filter_by_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop outliers and documents that fail the base quality rules, including null and empty texts.

    `doc_id` is a unique key after this stage: null IDs are dropped, and duplicates keep the row with the minimum text.
    All stages process long texts without truncation, pass extra columns through, and return no rows for empty input.
    """
    return quality.filter_documents(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the smallest `doc_id` in each cluster of near-duplicates. Null and empty texts form one cluster."""
    return near_dedup.deduplicate_documents(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove passages that also appear in a document with a smaller `doc_id`, and recompute `n_chars`.

    Documents that become empty are dropped. Those that were already null or empty are kept.
    """
    return suffix_dedup.deduplicate_passages(docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample each document zero to two times to match the source weights. Documents without words are dropped."""
    return mixing.mix(docs, mixing.round_robin_weights(*MIX_WEIGHTS), share=MIX_SHARE)


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace each row's text with its BPE token `ids` and their count, `n_tokens`. Null text yields no tokens."""
    return (
        BytePairCodec(spark)
        .encode(docs)
        .withColumn("n_tokens", size("ids").cast("long"))
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the `documents` table. Each checkpoint is deleted once the next one is written."""
    docs = read_table(spark, data_dir, "documents")
    previous_workspace = None
    for name, stage in STAGES:
        workspace = Workspace(spark, name)
        docs = workspace.keep(stage(spark, docs, data_dir))
        if previous_workspace:
            previous_workspace.remove()
        previous_workspace = workspace
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the encoded mix, as Parquet")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables).write.parquet(arguments.output)

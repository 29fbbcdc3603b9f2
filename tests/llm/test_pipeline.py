"""Test the corpus pipeline on synthetic documents with injected defects."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from loadledger.llm.bpe import BytePairCodec
from tests.llm.corpus import ODD_TEXTS, generate_prose, generate_words

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CONFLICTING_COLUMNS = (
    "kept",
    "class_id",
    "removed",
    "n_bytes",
    "kept_bytes",
    "others",
    "copies",
    "size",
    "rank",
    "a.b",
)


def test_pipeline_removes_injected_defects(spark, tmp_path):
    passage = generate_prose(999, 60)
    clean = {doc_id: generate_prose(doc_id, 150) for doc_id in range(90)} | {
        90: f"{generate_prose(90, 150)}\n{passage}"
    }
    defective = {
        100: clean[3],
        103: clean[3] + " More.",
        106: " $$$ ".join(generate_words(106, 150)),
        109: "Short.",
        112: None,
    }
    overlapping = {120: f"{generate_prose(120, 150)}\n{passage}"}
    rows = [
        (key, text, "en", f"s{key % 3}", 0)
        for key, text in (clean | defective | overlapping).items()
    ]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")

    mixed_rows = (
        BytePairCodec(spark).decode(corpus_pipeline.run(spark, str(tmp_path))).collect()
    )
    copies = Counter(row.doc_id for row in mixed_rows)
    texts = {row.doc_id: row.decoded for row in mixed_rows}
    assert not copies.keys() & defective.keys()
    assert all(copies[doc_id] == 2 for doc_id in [*range(0, 91, 3), 120])
    assert [
        {copies[doc_id] for doc_id in range(source, 90, 3)} for source in (1, 2)
    ] == [{1, 2}, {0, 1}]
    assert generate_prose(120, 150)[:-10] in texts[120] and passage[
        :50
    ] not in texts.pop(120)
    assert texts.items() <= clean.items() and all(
        row.n_chars == len(row.decoded) for row in mixed_rows
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_conflicting_columns_and_empty_input(
    spark, name, stage
):
    rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in enumerate([*ODD_TEXTS, generate_prose(1, 30_000)])
    ]
    rows += [(50, generate_prose(2, 80), "en", "web", 1)] * 2 + [
        (None, generate_prose(3, 80), "en", "web", 1)
    ]
    df = spark.createDataFrame(rows, SCHEMA).withColumns(
        {column: lit("own") for column in CONFLICTING_COLUMNS}
    )
    result = stage(spark, df, "unused").toArrow()
    assert 50 in result["doc_id"].to_pylist() and all(
        set(result[column].to_pylist()) == {"own"} for column in CONFLICTING_COLUMNS
    )
    if name != corpus_pipeline.STAGES[-1][0]:
        assert (
            result.schema.names == df.columns
            and result.schema.types == df.toArrow().schema.types
        )
    assert stage(spark, df.limit(0), "unused").collect() == []

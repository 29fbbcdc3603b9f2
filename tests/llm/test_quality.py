"""Test text statistics against reference SQL, and robust estimates against a known distribution."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from loadledger.llm import plain_sql, quality, reports, robust_covariance
from tests.llm.corpus import (
    ODD_TEXTS,
    assert_equals_sql,
    collect_by_id,
    make_documents,
    generate_prose,
    sample_rows,
    generate_words,
)

SCHEMA = "doc_id long, text string, lang string, source string"
BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def test_computes_counts_for_edge_case_and_long_texts(spark):
    threshold_text = " ".join(
        generate_words(1, 20)
        + generate_words(2, 5)
        + generate_words(3, 20)
        + generate_words(2, 5)
    )
    texts = [
        *ODD_TEXTS,
        "a b c d",
        "e a b c d e",
        "a a a a a a",
        "x\n \n \nx\nx \ny\nx",
    ]
    texts += [threshold_text, threshold_text.split(" ", 1)[1]]
    df = make_documents(spark, [*texts, generate_prose(4, 20_000) * 2]).selectExpr(
        "*", "NULL AS lang", "NULL AS source"
    )
    result = quality.assess_quality(df.coalesce(1))
    assert_equals_sql(
        result.select(BASE_COLUMNS),
        plain_sql.QUALITY_COUNTS,
        documents=df.select("doc_id", "text"),
    )
    rows = collect_by_id(result)
    assert [rows[len(texts) - offset]["kept"] for offset in (2, 1)] == [True, False]
    assert (
        rows[len(texts) - 3]["n_dup_lines"] == 2
        and rows[len(texts) - 4]["n_repeat_words"] == 6
    )
    assert all(
        row["distance"] is None and row["kept"] != row["base_failed"]
        for row in rows.values()
    )


def test_consistency_factor_matches_published_values():
    assert robust_covariance.chi_square_cdf(5.991, 2) == pytest.approx(0.95, abs=1e-4)
    assert robust_covariance.consistency_factor(0.5, 2) == pytest.approx(
        1 / (1 - np.log(2))
    )


def test_estimate_is_robust_to_twenty_percent_outliers(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[100.0, 80.0], [80.0, 100.0]])
    inliers = rng.multivariate_normal([5, -5], covariance, 4_000)
    outliers = rng.normal([40, -40], 1, (1_000, 2))
    vectors = [*inliers, *inliers, *outliers, *np.ones((100, 2))]
    groups = ["clean"] * 4_000 + ["polluted"] * 5_000 + ["constant"] * 100
    points_df = spark.createDataFrame(pa.table({"group": groups, "vector": vectors}))
    models = collect_by_id(robust_covariance.fit(points_df, 2, 0.75), "group")
    whiteners = {
        group: np.reshape(model["whitener"], (2, 2)) for group, model in models.items()
    }
    assert np.linalg.inv(whiteners["clean"].T @ whiteners["clean"]) == pytest.approx(
        covariance, rel=0.12
    )
    assert models["polluted"]["center"] == pytest.approx([5, -5], abs=0.6)
    assert (
        np.linalg.norm(
            (outliers - models["polluted"]["center"]) @ whiteners["polluted"].T, axis=1
        ).min()
        > 7
    )
    assert whiteners["constant"] == pytest.approx(np.eye(2))


def test_scores_documents_by_source_with_language_fallback(spark):
    def make_tabular_text(seed):
        return " | ".join(generate_words(seed, 100))

    rows = [(seed, generate_prose(seed, 150), "en", None) for seed in range(120)]
    rows += [
        (seed, make_tabular_text(seed), "en", "tables") for seed in range(200, 225)
    ]
    rows += [
        (300, make_tabular_text(300), "en", None),
        (301, generate_prose(301, 150).upper(), "en", None),
    ]
    rows += [
        (400, generate_prose(400, 150), "en", "few"),
        (401, make_tabular_text(401), "en", "few"),
        (402, make_tabular_text(402), None, "x"),
    ]
    rows += [
        (None, generate_prose(500, 150), "en", None),
        rows[0],
        (600, None, None, None),
    ]
    df = spark.createDataFrame(rows, SCHEMA).withColumns(
        {name: lit(7) for name in ("kept", "vector", "cell")}
    )
    retained_rows = collect_by_id(quality.filter_documents(df, min_group=20))
    assert retained_rows.keys() == {*range(120), *range(200, 225), 400}
    assert list(retained_rows[0]) == df.columns and retained_rows[0]["kept"] == 7


def test_empty_input_returns_no_rows(spark):
    assert quality.filter_documents(spark.createDataFrame([], SCHEMA)).collect() == []


def test_report_matches_sql_and_quality_labels(spark, sample_dir):
    report = reports.quality_verdicts(spark, sample_dir)
    df = reports.read_table(spark, sample_dir, "documents")
    assert_equals_sql(
        report.select(BASE_COLUMNS), plain_sql.QUALITY_COUNTS, documents=df
    )
    rows = collect_by_id(report)
    kept_by_label = {0: [], 1: []}
    for label in sample_rows(sample_dir, "labels"):
        if not rows[label["doc_id"]]["base_failed"]:
            kept_by_label[label["quality"]].append(rows[label["doc_id"]]["kept"])
    assert np.mean(kept_by_label[1]) > 0.98 and np.mean(kept_by_label[0]) < 0.2

"""Test source mixing targets against iterative redistribution, and sampling against a full sort."""

import math
import random
import re
from collections import Counter
from itertools import cycle

import numpy as np
import pytest
from pyspark.sql.functions import lit

from loadledger.llm import mixing, reports
from loadledger.llm.words import WORD_PATTERN
from tests.llm.corpus import ODD_TEXTS, collect_by_id, sample_rows

SCHEMA = "doc_id long, text string, source string"


def expected_targets(sizes: dict, weights: dict, share: float) -> dict:
    capped = {}
    while True:
        uncapped = [source for source in sizes if source not in capped]
        scale = (share * sum(sizes.values()) - sum(capped.values())) / sum(
            weights[source] for source in uncapped
        )
        over_cap = {
            source: 2 * sizes[source]
            for source in uncapped
            if scale * weights[source] > 2 * sizes[source]
        }
        if not over_cap:
            return capped | {source: scale * weights[source] for source in uncapped}
        capped |= over_cap


def assert_meets_targets(plan: dict, rows: list[tuple]) -> None:
    sizes = {
        doc_id: len(re.findall(WORD_PATTERN, text or "")) for doc_id, text, _ in rows
    }
    sources = sorted(
        {source for *_, source in rows}, key=lambda source: (source is None, source)
    )
    ids_by_source = {
        source: [doc_id for doc_id, _, doc_source in rows if doc_source == source]
        for source in sources
    }
    totals = {source: sum(map(sizes.get, ids)) for source, ids in ids_by_source.items()}
    targets = expected_targets(totals, dict(zip(sources, cycle((5, 2, 1)))), 1.5)
    assert plan.keys() == sizes.keys()
    for source, ids in ids_by_source.items():
        for doc_id in ids:
            row = plan[doc_id]
            assert (row["size"], row["source_size"]) == (
                sizes[doc_id],
                totals[source],
            ) and 0 <= row["copies"] <= 2
            assert row["target"] == pytest.approx(targets[source])
        sampled_words = sum(plan[doc_id]["copies"] * sizes[doc_id] for doc_id in ids)
        assert (
            abs(sampled_words - targets[source]) <= max(map(sizes.get, ids)) / 2 + 1e-6
        )


def test_edge_case_texts_and_sources_meet_targets_regardless_of_partitioning(spark):
    rng = random.Random(1)
    sources = ["b", "B", "", "é", "\U0001f600", "～", None]
    frequencies = [9, 1, 1, 3, 3, 2, 2]
    rows = [
        (n, "w " * int(rng.lognormvariate(3, 1)), rng.choices(sources, frequencies)[0])
        for n in range(900)
    ]
    rows += [(1_000 + n, text, None) for n, text in enumerate(ODD_TEXTS)]
    rows += [(2_000, None, "wordless"), (2_001, "w " * 100_000, "one long text")]
    df = spark.createDataFrame(rows, SCHEMA)
    weights = mixing.round_robin_weights(5, 2, 1)
    plan = collect_by_id(mixing.plan_mix(df, weights, 1.5))
    assert_meets_targets(plan, rows)
    assert collect_by_id(mixing.plan_mix(df.repartition(3), weights, 1.5)) == plan


def test_assigns_weights_round_robin_across_partitions(spark):
    rng = random.Random(2)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    sizes = {f"site{n}": 1 + int(rng.lognormvariate(2, 1.5)) for n in range(3_000)}
    df = session.createDataFrame(
        [(n, "w " * sizes[source], source) for n, source in enumerate(sizes)], SCHEMA
    )
    plan = collect_by_id(
        mixing.plan_mix(df, mixing.round_robin_weights(0.5, 0.2, 0.1), 1.5)
    )
    targets = expected_targets(
        sizes, dict(zip(sorted(sizes), cycle((0.5, 0.2, 0.1)))), 1.5
    )
    assert {
        source: plan[n]["target"] for n, source in enumerate(sizes)
    } == pytest.approx(targets)


def test_sample_matches_pareto_ranking_and_inclusion_probabilities(spark):
    df = spark.range(6_000).selectExpr(
        "id AS doc_id", "repeat('w ', int(pow(3, id % 4))) AS text", "'s' AS source"
    )
    plan = collect_by_id(mixing.plan_mix(df, lit(1), share=0.85, seed=3, draws=1))
    hashes = dict(
        df.selectExpr(
            "doc_id", "shiftrightunsigned(xxhash64(3L, 0, doc_id), 12)"
        ).collect()
    )
    probabilities = {
        doc_id: row["probability"]
        for doc_id, row in plan.items()
        if row["probability"] < 1
    }

    def odds_ratio(doc_id):
        uniform = (hashes[doc_id] + 0.5) / 2**52
        return (
            uniform
            / (1 - uniform)
            * (1 - probabilities[doc_id])
            / probabilities[doc_id]
        )

    sample = sorted(probabilities, key=odds_ratio)[
        : round(math.fsum(probabilities.values()))
    ]
    assert {doc_id for doc_id, row in plan.items() if row["copies"]} == {
        *sample,
        *(plan.keys() - probabilities.keys()),
    }
    assert sum(
        row["probability"] * row["size"] for row in plan.values()
    ) == pytest.approx(plan[0]["target"])
    assert plan[3]["probability"] == 1 and plan[2]["probability"] == pytest.approx(
        9 * plan[0]["probability"]
    )
    for first_id in range(3):
        sample_rate = np.mean(
            [plan[doc_id]["copies"] for doc_id in range(first_id, 6_000, 4)]
        )
        assert sample_rate == pytest.approx(plan[first_id]["probability"], abs=0.03)


def test_mix_upsamples_rows_and_handles_invalid_ids_and_conflicting_columns(spark):
    rows = [(1, "a b", "up")] * 2 + [
        (None, "a b", "up"),
        (2, "c d", "same"),
        (3, "e f", "out"),
        (4, None, "up"),
    ]
    df = spark.createDataFrame(rows, SCHEMA).withColumns(
        {name: lit("own") for name in ("copies", "size", "key")}
    )
    mixed_df = mixing.mix(df, mixing.weights_by_source({"up": 9, "same": 1}))
    assert mixed_df.columns == df.columns
    assert Counter(mixed_df.select("doc_id", "copies").collect()) == {
        (1, "own"): 2,
        (2, "own"): 1,
    }


def test_share_above_capacity_caps_every_weighted_source(spark):
    df = spark.createDataFrame(
        [(1, "a b", "small"), (2, "c d e f g", "large"), (3, "h", "out")], SCHEMA
    )
    plan = mixing.plan_mix(
        df, mixing.weights_by_source({"small": 9, "large": 1}), share=3
    )
    assert sorted(plan.select("doc_id", "target", "copies").collect()) == [
        (1, 4, 2),
        (2, 10, 2),
        (3, 0, 0),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        mixing.mix(
            spark.createDataFrame([], SCHEMA), mixing.round_robin_weights(1)
        ).collect()
        == []
    )


def test_report_meets_targets(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"], row["source"])
        for row in sample_rows(sample_dir, "documents")
    ]
    plan = collect_by_id(reports.source_mix(spark, sample_dir))
    assert_meets_targets(plan, rows)
    assert all(row["taken"] == row["copies"] * row["size"] for row in plan.values())

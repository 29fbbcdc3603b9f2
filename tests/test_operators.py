"""Test the distributed operators against brute-force Python implementations."""

import random
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, spark_partition_id

from loadledger.operators import graph, joins, reach
from loadledger.operators.intervals import measure_overlaps, prefilter_spans
from loadledger.operators.ordered import exact_medians
from tests.support import assert_same_rows, make_df, collect_records, settings, values


def make_bigint_df(spark, columns: str, rows):
    return make_df(
        spark,
        dict.fromkeys(columns.split(), "bigint"),
        [dict(zip(columns.split(), row)) for row in rows],
    )


@pytest.fixture
def passes(monkeypatch) -> list:
    """Return a list that records one entry per iteration of `graph.iterate`."""
    iterations, original_iterate = [], graph.iterate

    def iterate_spy(state, step, unfinished):
        return original_iterate(
            state, lambda *args: iterations.append(1) or step(*args), unfinished
        )

    monkeypatch.setattr(graph, "iterate", iterate_spy)
    return iterations


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_lookup_matches_plain_join(spark, monkeypatch, how):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 10)
    df = make_bigint_df(
        spark, "key n", [([1, 1, 2, None, n][n % 5], n) for n in range(500)]
    )
    lookup_df = make_bigint_df(
        spark, "key value", [(1, 10), (1, 11), (4, 40), (None, 0)]
    )
    assert_same_rows(
        joins.lookup_join(df, lookup_df, ["key"], how), df.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize(
    "crowded_above, listed, left",
    [(4, 2, [4, 3, 2]), (3, 2, [1, 3, 2]), (2, 2, [1, 1, 2]), (2, 1, [1, 1, 1])],
)
def test_preaggregates_only_skewed_keys_unless_key_limit_is_exceeded(
    spark, monkeypatch, crowded_above, listed, left
):
    monkeypatch.setattr(joins, "SORTED_ROWS_PER_KEY", crowded_above)
    monkeypatch.setattr(joins, "LISTED_KEYS", listed)
    df = make_bigint_df(spark, "key", [(None,)] * 4 + [(1,)] * 3 + [(2,)] * 2)
    aggregated_df = joins.preaggregate_skewed_keys(
        df, "key", lambda skewed_df: skewed_df.distinct()
    )
    assert Counter(key for (key,) in values(aggregated_df)) == dict(
        zip([None, 1, 2], left)
    )


def test_sort_based_deduplication_matches_distinct_and_group_by(spark):
    choice = random.Random(1).choice
    df = make_bigint_df(
        spark,
        "key a b n",
        [[choice([None, 1, 2]) for _ in range(4)] for _ in range(100)],
    )
    assert_same_rows(joins.distinct_for_join(df, ["key"]), df.distinct())
    totals_df = df.groupBy("key", "a", "b").agg(F.sum("n").alias("n"))
    assert_same_rows(joins.distinct_for_join(df, ["key"], summed=["n"]), totals_df)


def test_salted_lookup_spreads_hot_key_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 100)
    df = spark.range(20_000).selectExpr("if(id < 15000, 0, id) AS key", "id")
    lookup_df = df.groupBy("key").count()
    with settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        joined_df = joins.lookup_join(df, lookup_df, ["key"])
        rows_per_task = Counter(
            row["task"]
            for row in collect_records(
                joined_df.select(spark_partition_id().alias("task"))
            )
        )
    assert sum(rows_per_task.values()) == 20_000 and max(rows_per_task.values()) < 4_000


def test_medians_are_exact_within_and_across_blocks(spark):
    rng = random.Random(1)
    scales = [1, 10**6, 10**10]
    groups = {
        size: [rng.randrange(-5, 9) * rng.choice(scales) for _ in range(size)]
        for size in range(1, 60)
    }
    df = make_bigint_df(
        spark,
        "key value",
        [(key, value) for key, group in groups.items() for value in group],
    )
    expected = [
        {"key": key, "size": key, "median": float(statistics.median(group))}
        for key, group in groups.items()
    ]
    assert_same_rows(exact_medians(df, ["key"], "value"), expected)


@pytest.mark.parametrize("unit", [1, 3_000_001])
def test_overlaps_match_brute_force(spark, unit):
    rng = random.Random(unit)

    def generate_interval():
        start = rng.randrange(400)
        return start * unit, (start + rng.choice([1, 2, 15, 16, 17, 90])) * unit

    probes = {(rng.randrange(4), *generate_interval()) for _ in range(150)}
    spans = {
        (rng.randrange(3), rng.randrange(25), *generate_interval()): rng.choice([1, 3])
        for _ in range(400)
    }
    expected = []
    for key, start, end in probes:
        overlaps = [
            (owner, min(end, span_end) - max(start, span_start), n)
            for (span_key, owner, span_start, span_end), n in spans.items()
            if span_key == key and span_start < end and span_end > start
        ]
        expected.append(
            {
                "key": key,
                "start": start,
                "end": end,
                "spans": sum(n for _, _, n in overlaps),
                "owners": len({owner for owner, _, _ in overlaps}),
                "shared": sum(length * n for _, length, n in overlaps),
            }
        )
    result_df = measure_overlaps(
        make_bigint_df(spark, "key start end", probes),
        make_bigint_df(
            spark,
            "key owner start end copies",
            [(*span, n) for span, n in spans.items()],
        ),
        "key",
        "owner",
    )
    assert_same_rows(
        result_df.withColumn("shared", col("shared").cast("bigint")), expected
    )


def test_prefilter_keeps_all_overlapping_spans_and_drops_most_others(spark):
    rng = random.Random(5)

    def generate_intervals(count: int, num_keys: int, lengths: list[int]) -> set[tuple]:
        starts = (rng.randrange(2**43) for _ in range(count))
        return {
            (rng.randrange(num_keys), start, start + rng.choice(lengths))
            for start in starts
        }

    probes = generate_intervals(150, 2, [1, 2**30, 2**32]) | {(2, 2**41, 2**62)}
    spans = generate_intervals(3_000, 4, [1] * 9 + [2**31])
    overlapping = {
        s
        for s in spans
        if any(
            s[0] == key and s[1] < end and s[2] > start for key, start, end in probes
        )
    }
    candidates_df = prefilter_spans(
        make_bigint_df(spark, "key start end", spans),
        make_bigint_df(spark, "key start end", probes),
        "key",
    )
    assert overlapping <= set(values(candidates_df))
    assert candidates_df.count() - len(overlapping) < len(spans) / 5


def test_validity_range_join_matches_left_join_at_each_tick(spark):
    rng = random.Random(6)

    def make_df_with_validity(columns: str, rows: list[tuple]):
        df = make_bigint_df(
            spark,
            f"{columns} day length",
            [(*row, rng.randrange(20), rng.randrange(8)) for row in rows],
        )
        first_tick = expr("TIMESTAMP_NTZ '2024-03-01 02:00:00' + INTERVAL 1 DAY * day")
        return reach.with_validity(
            df, first_tick, "date_add(date(first_tick), int(length))"
        ).drop("day", "length")

    left_df = make_df_with_validity("key", [(key,) for key in range(100)])
    right_df = make_df_with_validity(
        "key mark",
        [(rng.randrange(10, 110), rng.choice([None, 1, 2])) for _ in range(400)],
    )
    expected_df = reach.spread(left_df).join(
        reach.spread(right_df).distinct(), ["key", "tick"], "left"
    )
    assert_same_rows(
        reach.spread(reach.left_join_per_tick(left_df, right_df, "key", "mark")),
        expected_df,
    )


def test_connected_components_converge_quickly_on_long_chains_and_stars(spark, passes):
    rng = random.Random(2)
    shuffled = rng.sample(range(1000, 1600), 600)
    edges = [
        *zip(range(599), range(1, 600)),
        *zip(shuffled, shuffled[1:]),
        *((2300, n) for n in range(2000, 2300)),
    ]
    edges += [(5000, 5000), (2000, 2001), (2001, 2000)]
    components = {0: range(1, 600), 1000: range(1001, 1600), 2000: range(2001, 2301)}
    expected = [
        {"node": node, "component": min_node}
        for min_node, nodes in components.items()
        for node in nodes
    ]
    assert_same_rows(
        graph.connected_components(make_bigint_df(spark, "a b", edges)), expected
    )
    assert len(passes) <= 14


def make_edges(spark, edges, targets):
    return make_bigint_df(spark, "src dst", edges).withColumns(
        {"length": lit(1), "to_target": col("dst").isin(targets)}
    )


@pytest.mark.parametrize("every_target", [False, True])
def test_shortest_paths_match_breadth_first_search(spark, monkeypatch, every_target):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 4)
    rng = random.Random(4)
    edges = [
        (node, rng.choice([7, rng.randrange(150), rng.randrange(150)]))
        for node in range(150)
        for _ in range(rng.choice([1, 1, 2]))
    ]
    targets = [3, 30, 31, 90]
    adjacency = defaultdict(set)
    for src, dst in edges:
        adjacency[src].add(dst)
    expected = []
    for src in range(150):
        paths, visited, frontier = [], {src}, {src}
        for length in range(1, 150):
            frontier = {dst for node in frontier for dst in adjacency[node]} - visited
            visited |= frontier
            paths += [
                {"src": src, "dst": dst, "length": length}
                for dst in targets
                if dst in frontier
            ]
        expected += paths if every_target else paths[:1]
    assert_same_rows(
        graph.shortest_paths(make_edges(spark, edges, targets), every_target), expected
    )


def test_shortest_paths_converge_quickly_on_long_chain_with_disjoint_odd_cycle(
    spark, passes
):
    edges = [(node + 1, node) for node in range(1500)] + [(-1, -2), (-2, -3), (-3, -1)]
    expected = [{"src": node, "dst": 0, "length": node} for node in range(1, 1501)]
    assert_same_rows(graph.shortest_paths(make_edges(spark, edges, [0])), expected)
    assert len(passes) <= 13

"""Graph algorithms built on iterative joins. Each iteration is checkpointed to shared storage before the next."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from loadledger.operators.joins import lookup_join
from loadledger.sources.scratch import ScratchFolder

# Upper bound on the length of a shortest path. Any longer path contains a cycle.
_MAX_PATH_LENGTH = 2**31 - 1


def iterate(
    state: DataFrame,
    step: Callable[[DataFrame, int], DataFrame],
    continue_condition: str,
) -> DataFrame:
    """Apply `step(state, row_count)` while the aggregate expression `continue_condition` is true."""
    previous_checkpoint = None
    while True:
        checkpoint = ScratchFolder(state.sparkSession, "pass")
        state = checkpoint.keep(state)
        if previous_checkpoint:
            previous_checkpoint.remove()
        row_count, should_continue = state.selectExpr(
            "count(*)", continue_condition
        ).first()
        if not should_continue:
            return state
        state = step(state, row_count)
        previous_checkpoint = checkpoint


def connected_components(links: DataFrame) -> DataFrame:
    """Find the connected components of a graph with edges between `a` and `b`.

    Returns each `node` with its `component`, identified by the component's smallest node. That node
    itself is omitted from the output. Uses the alternating large-star and small-star algorithm
    (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014): the edge count never
    grows, and a long chain converges in a logarithmic number of iterations.
    """

    def get_min_neighbours(edges: DataFrame) -> DataFrame:
        return edges.groupBy("high").agg(
            F.min("low").alias("least"), F.max("moved").alias("any_moved")
        )

    def step(edges: DataFrame, row_count: int) -> DataFrame:
        min_neighbours = get_min_neighbours(edges).selectExpr("high AS low", "least")
        large_stars = lookup_join(
            edges, min_neighbours, ["low"], "left", row_count
        ).selectExpr(
            "high", "coalesce(least, low) AS low", "least IS NOT NULL AS moved"
        )
        large_stars = deduplicate(large_stars)
        small_stars = lookup_join(
            large_stars, get_min_neighbours(large_stars), ["high"], row_count=row_count
        )
        return deduplicate(
            small_stars.selectExpr(
                "if(low = least, high, low) AS high",
                "least AS low",
                "any_moved OR low <> least AS moved",
            )
        )

    def deduplicate(edges: DataFrame) -> DataFrame:
        return edges.groupBy("high", "low").agg(F.max("moved").alias("moved"))

    edges = links.filter("a <> b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low", "true AS moved"
    )
    return iterate(deduplicate(edges), step, "any(moved)").selectExpr(
        "high AS node", "low AS component"
    )


def shortest_paths(edges: DataFrame, every_target: bool = False) -> DataFrame:
    """Return the shortest path `length` from each node (`src`) to a reachable target (`dst`).

    `edges` has columns `src`, `dst`, `length` and `to_target`, which flags `dst` as a target. Unless `every_target`
    is set, only each node's nearest target is returned, with ties broken by smallest `dst`. Cycles are allowed.

    Each iteration extends every partial path with the known paths from its last node. Paths also skip nodes with
    a single successor (pointer jumping), so a linear chain halves per iteration and partial paths never fan out.
    """

    def keep_shortest(paths: DataFrame) -> DataFrame:
        dst_key = col("dst") if every_target else expr("if(arrived, NULL, dst)")
        return (
            paths.filter(f"src <> dst AND length <= {_MAX_PATH_LENGTH}")
            .groupBy("src", "arrived", dst_key.alias("slot"))
            .agg(expr("min(struct(length, dst, improved)) AS route"))
            .select("src", "route.dst", "route.length", "arrived", "route.improved")
        )

    def step(paths: DataFrame, row_count: int) -> DataFrame:
        complete_paths = paths.filter("arrived")
        partial_paths = paths.filter("NOT arrived")
        next_hops = (
            partial_paths.groupBy("src")
            .agg(
                expr("if(count(*) = 1, min(dst), src) AS dst"),
                expr("if(count(*) = 1, min(length), 0) AS length"),
            )
            .withColumn("arrived", lit(False))
            .union(complete_paths.drop("improved"))
            .selectExpr("src AS via", "dst", "length AS further", "arrived")
        )
        frontier = partial_paths.selectExpr("src", "dst AS via", "length")
        extended = lookup_join(frontier, next_hops, ["via"], row_count=row_count)
        return keep_shortest(
            extended.selectExpr(
                "src",
                "dst",
                "length + further AS length",
                "arrived",
                "arrived AS improved",
            ).union(complete_paths.withColumn("improved", lit(False)))
        )

    initial_paths = edges.selectExpr(
        "src",
        "dst",
        "bigint(length) AS length",
        "explode(if(to_target, array(false, true), array(false))) AS arrived",
    ).withColumn("improved", col("arrived"))
    paths = iterate(
        keep_shortest(initial_paths), step, "any(improved) AND NOT every(arrived)"
    )
    return paths.filter("arrived").select("src", "dst", "length")

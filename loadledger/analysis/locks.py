"""Lock wait chain analysis and deadlock detection.

A table can have many lock holders and many waiters. To avoid one edge per waiter-holder pair,
the wait-for graph links waiters to the table and the table to its holders.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from loadledger.metrics.state import other_session_locks
from loadledger.operators.graph import shortest_paths
from loadledger.operators.joins import lookup_join
from loadledger.sources.scratch import materialize

# Tables with at most this many lock holders are expanded into waiter-holder pairs; above it, holders are only counted.
FEW_HOLDERS = 16

_TABLE_SET_HASH = "struct(bit_xor(xxhash64(1, relation_id)) AS a, bit_xor(xxhash64(2, relation_id)) AS b)"


def find_wait_chains(live_state: DataFrame, own_pid: int | None) -> DataFrame:
    """Trace each blocked session to its root blocker, the nearest session that is not itself blocked.

    A session whose wait chains all end in a cycle has no root blocker and is marked `deadlocked`.
    """
    lock_states = _get_lock_states(other_session_locks(live_state, own_pid))
    table_stats = lock_states.groupBy("relation_id").agg(
        expr("count_if(holds) AS holders"), expr("any(waits) AS awaited")
    )
    lock_states = materialize(
        lookup_join(
            lock_states, table_stats.filter("awaited AND holders > 0"), ["relation_id"]
        ),
        "claims",
    )
    row_count, max_holders = lock_states.selectExpr(
        "count(*)", "zeroifnull(max(holders))"
    ).first()
    held_locks = lock_states.filter("holds").select("pid", "relation_id", "holders")
    # A session is not blocked on a table if it is the only lock holder.
    waits = lock_states.filter("waits AND holders > int(holds)")

    session_node = "struct(false AS is_table, pid AS id)"
    table_node = "struct(true AS is_table, relation_id AS id)"
    blocked_sessions = waits.groupBy("pid").agg(lit(True).alias("blocked"))
    holder_edges = lookup_join(
        held_locks, blocked_sessions, ["pid"], "left", row_count
    ).selectExpr(
        f"{table_node} AS src",
        f"{session_node} AS dst",
        "0 AS length",
        "blocked IS NULL AS to_target",
    )
    wait_edges = waits.selectExpr(
        f"{session_node} AS src",
        f"{table_node} AS dst",
        "1 AS length",
        "false AS to_target",
    )
    root_blockers = (
        shortest_paths(wait_edges.union(holder_edges))
        .filter("NOT src.is_table")
        .selectExpr("src.id AS pid", "dst.id AS root_pid", "int(length) AS hops")
    )
    blockers = _list_blockers(waits, held_locks, row_count)
    if max_holders > FEW_HOLDERS:
        blockers = _add_blocker_counts(
            blockers, waits, held_locks, row_count * FEW_HOLDERS
        )
    self_block_adjustments = (
        waits.filter("holds").select("pid").distinct().withColumn("blockers", lit(-1))
    )
    adjusted_blockers = blockers.select(self_block_adjustments.columns).union(
        self_block_adjustments
    )
    direct_blocker_counts = adjusted_blockers.groupBy("pid").agg(
        F.sum("blockers").alias("direct_blockers")
    )
    chains = direct_blocker_counts.join(root_blockers, "pid", "left")
    return chains.withColumn("deadlocked", expr("hops IS NULL"))


def _get_lock_states(locks: DataFrame) -> DataFrame:
    """Return `holds` and `waits` flags per session and table. Both can be true."""
    return (
        locks.filter("relation_id IS NOT NULL")
        .groupBy("pid", "relation_id")
        .agg(
            expr("any(is_granted IS TRUE) AS holds"),
            expr("any(is_granted IS FALSE) AS waits"),
        )
    )


def _list_blockers(
    waits: DataFrame, held_locks: DataFrame, row_count: int
) -> DataFrame:
    """Return distinct pairs of waiting `pid` and `holder` for tables with at most `FEW_HOLDERS` holders."""
    has_few_holders = col("holders") <= FEW_HOLDERS
    holders = held_locks.filter(has_few_holders).selectExpr(
        "relation_id", "pid AS holder"
    )
    pairs = lookup_join(
        waits.filter(has_few_holders), holders, ["relation_id"], row_count=row_count
    )
    return pairs.select("pid", "holder").distinct().withColumn("blockers", lit(1))


def _add_blocker_counts(
    blocker_pairs: DataFrame, waits: DataFrame, held_locks: DataFrame, row_count: int
) -> DataFrame:
    """Add `blockers` counts for tables with many holders, dropping the `blocker_pairs` those counts already cover.

    Waiters are grouped by the set of such tables they wait for, and holders by the set they hold, so joins
    match groups instead of individual sessions. The table with the most holders in each set (`main_table`)
    contributes its holder count directly.
    """
    join = partial(lookup_join, row_count=row_count)
    has_many_holders = col("holders") > FEW_HOLDERS
    waits = waits.filter(has_many_holders)
    held_locks = held_locks.filter(has_many_holders).withColumnRenamed("pid", "holder")
    waiters = waits.groupBy("pid").agg(
        expr("max_by(relation_id, struct(holders, relation_id)) AS main_table"),
        expr("max(holders) AS main_holders"),
        expr(f"{_TABLE_SET_HASH} AS awaited_set"),
    )
    holders = held_locks.groupBy("holder").agg(expr(f"{_TABLE_SET_HASH} AS held_set"))
    holder_groups = (
        join(held_locks, holders, ["holder"])
        .groupBy("relation_id", "held_set")
        .agg(count("*").alias("members"))
    )
    holder_groups = materialize(holder_groups, "holders")
    main_table_groups = holder_groups.selectExpr(
        "relation_id AS main_table", "held_set"
    )
    secondary_waits = join(waits, waiters, ["pid"]).filter("relation_id <> main_table")
    secondary_groups = (
        join(
            secondary_waits.select(
                "awaited_set", "main_table", "relation_id"
            ).distinct(),
            holder_groups,
            ["relation_id"],
        )
        .drop("relation_id")
        .distinct()
        .transform(join, main_table_groups, main_table_groups.columns, "anti")
    )
    secondary_counts = secondary_groups.groupBy("awaited_set").agg(
        F.sum("members").alias("members")
    )
    blocker_counts = join(
        waiters, secondary_counts, ["awaited_set"], "left"
    ).selectExpr("pid", "main_holders + zeroifnull(members) AS blockers")
    uncounted_pairs = (
        join(join(blocker_pairs, waiters, ["pid"], "left"), holders, ["holder"], "left")
        .transform(join, main_table_groups, main_table_groups.columns, "anti")
        .transform(join, secondary_groups, ["awaited_set", "held_set"], "anti")
    )
    return blocker_counts.union(uncounted_pairs.select(blocker_counts.columns))

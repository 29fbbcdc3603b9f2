"""Find table scans that feed a nested loop join at any depth of the query plan."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from loadledger.operators.graph import iterate, shortest_paths
from loadledger.operators.joins import lookup_join

_IS_NON_TREE = "(forked OR up IS NOT NULL)"


def find_scans_under_nested_loops(explain_log: DataFrame) -> DataFrame:
    """Return each scan under a nested loop, with its nearest loop ancestor and its number of loop ancestors.

    Valid plans are trees, so counts can be accumulated along the path to the root. A corrupt log can contain
    cycles or nodes with multiple parents; only the affected scans fall back to a shortest-path search per loop.
    """
    plan_rows = explain_log.filter("nodeid > 0")
    nodes = plan_rows.groupBy("query_id", "nodeid").agg(
        expr("any(contains(plannode, 'Seq Scan on')) IS TRUE AS is_scan"),
        expr("any(contains(plannode, 'Nested Loop')) IS TRUE AS is_loop"),
        expr("min(parentid) FILTER (WHERE parentid > 0) AS parent"),
        expr("max(parentid) AS last_parent"),
    )
    loops = plan_rows.filter("contains(plannode, 'Nested Loop')").select(
        "query_id", "nodeid"
    )
    scans = _traverse_ancestors(
        lookup_join(
            nodes,
            loops.select("query_id").distinct(),
            ["query_id"],
            "semi",
            origin=plan_rows,
        )
    )
    tree_scans = scans.filter(f"NOT {_IS_NON_TREE} AND loops_above > 0").select(
        "query_id", "nodeid", "loop_nodeid", "levels_up", "loops_above"
    )
    non_tree_scans = scans.filter(_IS_NON_TREE).select("query_id", "nodeid")
    result = (
        tree_scans
        if non_tree_scans.isEmpty()
        else tree_scans.unionByName(
            _traverse_non_tree_plans(non_tree_scans, plan_rows, loops)
        )
    )
    return result.withColumn("levels_up", col("levels_up").cast("int"))


def _traverse_ancestors(nodes: DataFrame) -> DataFrame:
    """Traverse from each scan to its plan root using pointer jumping, doubling the distance each iteration.

    Each row aggregates a path of `levels` edges ending at ancestor `up`. Every node has a row that includes
    the node itself, used to extend other paths. Each scan also has a second row that excludes the node itself.
    """
    initial_paths = nodes.selectExpr(
        "*",
        "(parent < last_parent) IS TRUE AS forked",
        "explode(if(is_scan, array(false, true), array(false))) AS for_scan",
    ).selectExpr(
        "query_id",
        "nodeid",
        "for_scan",
        "if(forked, NULL, parent) AS up",
        "1L AS levels",
        "bigint(is_loop AND NOT for_scan) AS loops_above",
        "if(loops_above > 0, nodeid, NULL) AS loop_nodeid",
        "if(loops_above > 0, 0L, NULL) AS levels_up",
        "forked",
        "true AS progress",
    )

    def extend_paths(paths: DataFrame, row_count: int) -> DataFrame:
        ancestor_paths = paths.filter("NOT for_scan").selectExpr(
            "query_id",
            "struct(up, levels, loops_above, loop_nodeid, levels_up, forked) AS above",
            "nodeid AS up",
        )
        active_paths = lookup_join(
            paths.filter("up IS NOT NULL"),
            ancestor_paths,
            ["query_id", "up"],
            "left",
            row_count,
        )
        extended_paths = active_paths.selectExpr(
            "query_id",
            "nodeid",
            "for_scan",
            "above.up",
            "levels + above.levels AS levels",
            "loops_above + coalesce(above.loops_above, 0) AS loops_above",
            "coalesce(loop_nodeid, above.loop_nodeid) AS loop_nodeid",
            "coalesce(levels_up, levels + above.levels_up) AS levels_up",
            "above.forked IS TRUE AS forked",
            "above.up IS NULL AS progress",
        )
        return extended_paths.union(
            paths.filter("up IS NULL").withColumn("progress", lit(False))
        )

    # If no path terminates in an iteration, all remaining paths lead into a cycle.
    return iterate(
        initial_paths,
        extend_paths,
        "any(progress) AND any(for_scan AND up IS NOT NULL)",
    ).filter("for_scan")


def _traverse_non_tree_plans(
    scans: DataFrame, plan_rows: DataFrame, loops: DataFrame
) -> DataFrame:
    """Find the nearest loop and loop count for scans in non-tree plans, using the shortest path to each loop."""
    parent_links = (
        plan_rows.filter("parentid > 0")
        .select("query_id", "nodeid", "parentid")
        .distinct()
    )
    parent_links = lookup_join(
        parent_links, scans.select("query_id").distinct(), ["query_id"], "semi"
    )
    loop_parents = loops.selectExpr(
        "query_id", "nodeid AS parentid", "true AS is_loop"
    ).distinct()
    edges = lookup_join(
        parent_links, loop_parents, ["query_id", "parentid"], "left"
    ).selectExpr(
        "struct(query_id, nodeid) AS src",
        "struct(query_id, parentid AS nodeid) AS dst",
        "1 AS length",
        "is_loop IS TRUE AS to_target",
    )
    return (
        shortest_paths(edges, every_target=True)
        .groupBy("src.query_id", "src.nodeid")
        .agg(
            expr("min_by(dst.nodeid, struct(length, dst.nodeid)) AS loop_nodeid"),
            F.min("length").alias("levels_up"),
            count("*").alias("loops_above"),
        )
        .join(scans, ["query_id", "nodeid"], "semi")
    )

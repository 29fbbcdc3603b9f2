"""Extract query plan features that are available before execution.

Every feature is a max aggregate, so duplicate log rows have no effect. Features stay finite even when
planner estimates are invalid.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

# Default row width when the planner provides no estimate.
_TYPICAL_WIDTH = 40

_ROWS = "double(greatest(est_rows, 0))"
_BYTES = f"{_ROWS} * greatest(coalesce(est_width, {_TYPICAL_WIDTH}), 0)"
_COST = "least(greatest(nanvl(totalcost, 0), 0), 1e30)"

# Predicates for the plan node types that buffer their input in memory. `buffer` matches any of them.
_IS_HASH = "contains(plannode, 'Hash') AND NOT contains(plannode, 'Hash Join')"
_IS_SORT = "contains(plannode, 'Sort')"
_IS_AGGREGATE = "contains(plannode, 'Aggregate')"
_BUFFER_CONDITIONS = {
    "hash": _IS_HASH,
    "sort": _IS_SORT,
    "aggregate": _IS_AGGREGATE,
    "buffer": f"{_IS_HASH} OR {_IS_SORT} OR {_IS_AGGREGATE}",
}

SIZE_FEATURES = ["peak_cost", "peak_rows", "peak_bytes"]
MEMORY_FEATURES = [
    name for kind in _BUFFER_CONDITIONS for name in (f"has_{kind}", f"{kind}_bytes")
]


def extract_size_features(plan_step_log: DataFrame) -> DataFrame:
    """Compute `SIZE_FEATURES`, the log-transformed maximum planner estimates, for each `query_id` with a plan."""
    return plan_step_log.groupBy("query_id").agg(
        expr(f"log1p(max({_COST})) AS peak_cost"),
        expr(f"log1p(max({_ROWS})) AS peak_rows"),
        expr(f"log1p(max({_BYTES})) AS peak_bytes"),
    )


def extract_memory_features(
    plan_step_log: DataFrame, explain_log: DataFrame
) -> DataFrame:
    """Compute `MEMORY_FEATURES` for each `query_id` whose plan has a hash, sort or aggregate node."""
    node_key = ["query_id", "nodeid"]
    buffering_nodes = (
        explain_log.filter(_BUFFER_CONDITIONS["buffer"])
        .groupBy(*node_key)
        .agg(
            *(
                expr(f"any({condition}) AS is_{kind}")
                for kind, condition in _BUFFER_CONDITIONS.items()
            )
        )
    )
    node_sizes = plan_step_log.groupBy(*node_key).agg(expr(f"max({_BYTES}) AS bytes"))
    agg_exprs = [
        expr(feature_sql)
        for kind in _BUFFER_CONDITIONS
        for feature_sql in (
            f"max(double(is_{kind})) AS has_{kind}",
            f"log1p(max(if(is_{kind}, coalesce(bytes, 0), 0))) AS {kind}_bytes",
        )
    ]
    return (
        buffering_nodes.join(node_sizes, node_key, "left")
        .groupBy("query_id")
        .agg(*agg_exprs)
    )

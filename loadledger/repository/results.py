"""Convert metric results to repository rows: clean values, add metadata, conform to the schema and validate."""

from collections.abc import Iterable, Mapping, Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, lit

from loadledger.functions import cleaning, clock
from loadledger.operators.combine import union_by_name
from loadledger.repository.schema import (
    COLUMN_DEFAULTS,
    STAMP_COLUMNS,
    DISCRIMINATOR_COLUMNS,
    TEXT_LIMIT,
)

_INT_RANGE = f"{-(2**31)} AND {2**31 - 1}"


def new_guids() -> Column:
    """Return an expression that generates a new UUID for each `metric` and `ts`.

    The random salt is generated once on the driver, so a retried task assigns its rows the same guid.
    """
    hash_sql = f"md5(concat_ws('/', '{uuid4()}', metric, string(ts)))"
    return expr(
        f"regexp_replace({hash_sql}, '(.{{8}})(.{{4}}).(.{{3}}).(.{{3}})(.{{12}})', '$1-$2-4$3-8$4-$5')"
    )


def _clean_column(name: str, dtype: str) -> Column:
    if dtype == "timestamp_ntz":
        return clock.truncate_timestamp(name, "SECOND").alias(name)
    if dtype == "string":
        return cleaning.swap_quotes(expr(f"coalesce(string({name}), '0')")).alias(name)
    return expr(f"CAST(coalesce({name}, 0) AS {dtype}) AS {name}")


def require_metric_columns(
    metric: str, metric_columns: Iterable[str], schema: Mapping[str, str]
) -> None:
    """Raise ValueError if any of the metric's columns is missing from the repository schema."""
    if missing_columns := [name for name in metric_columns if name not in schema]:
        raise ValueError(
            f"the repository needs an upgrade: {metric} fills {', '.join(missing_columns)}"
        )


def _fitted(metric: str, df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    metric_columns = [name.lower() for name in df.columns if name != "tick"]
    require_metric_columns(metric, metric_columns, schema)
    return df.select(
        lit(metric).alias("metric"),
        col("tick").alias("ts"),
        *(_clean_column(name, schema[name]) for name in metric_columns),
    )


def repository_rows(
    results: Mapping[str, DataFrame], schema: Mapping[str, str], guids: Column
) -> DataFrame:
    """Union the results, each with a `tick` column, into rows with `metric` and every repository column except `id`.

    In a metric's own columns, nulls become zero, single quotes become double quotes, and timestamps are
    truncated to seconds. Other metrics' columns are set to their default, or null.
    """
    rows = union_by_name(
        _fitted(metric, df, schema) for metric, df in results.items()
    ).withColumn("guid", guids)
    existing_columns = set(rows.columns)

    def build_value_sql(name: str, dtype: str) -> str:
        value_sql = name if name in existing_columns else f"CAST(NULL AS {dtype})"
        return (
            f"coalesce({value_sql}, {COLUMN_DEFAULTS[name]})"
            if name in COLUMN_DEFAULTS
            else value_sql
        )

    select_exprs = (
        f"{build_value_sql(name, dtype)} AS {name}"
        for name, dtype in schema.items()
        if name != "id"
    )
    return rows.selectExpr("metric", *select_exprs)


def result_set_stamps(
    metrics: Iterable[str], ticks_df: DataFrame, guids: Column
) -> DataFrame:
    """Return `metric`, `ts` and `guid` for each metric at each tick, including empty result sets."""
    metric_col = explode(lit(list(metrics))).alias("metric")
    return ticks_df.select(metric_col, col("tick").alias("ts")).withColumn(
        "guid", guids
    )


def _any(conditions: Iterable[str]) -> Column:
    return expr(f"({' OR '.join(conditions) or 'false'}) IS TRUE")


def columns_of_type(schema: Mapping[str, str], dtype: str) -> list[str]:
    """Return the names of the columns with the given data type."""
    return [name for name, column_type in schema.items() if column_type == dtype]


def text_columns(
    results: Mapping[str, DataFrame], schema: Mapping[str, str]
) -> list[str]:
    """Return the repository's string columns that appear in at least one result."""
    result_columns = {name.lower() for df in results.values() for name in df.columns}
    return [
        name for name in columns_of_type(schema, "string") if name in result_columns
    ]


def too_long(string_columns: Sequence[str]) -> Column:
    """Return a condition that is true if any of the string columns is longer than `TEXT_LIMIT`."""
    if not string_columns:
        return lit(False)
    # One condition per column would make the generated code for a wide row too long for the JVM to compile.
    return expr(
        f"exists(array({', '.join(string_columns)}), text -> length(text) > {TEXT_LIMIT}) IS TRUE"
    )


def exceeds_text_limit(integer_columns: Iterable[str]) -> Column:
    """Return a condition that is true if any of the columns overflows a signed 32-bit integer."""
    return _any(f"{name} NOT BETWEEN {_INT_RANGE}" for name in integer_columns)


def any_null(columns: Iterable[str] = STAMP_COLUMNS) -> Column:
    """Return a condition that is true if any of the columns is null."""
    return _any(f"{name} IS NULL" for name in columns)


def infer_metric(columns: Iterable[str]) -> Column:
    """Infer a row's metric from which of the available `columns` are populated.

    The two metrics whose columns default to zero are checked last, as their columns are non-null on every row.
    """
    columns = set(columns)
    rules = [
        (metric, column, "IS NOT NULL")
        for metric, column in DISCRIMINATOR_COLUMNS.items()
    ]
    rules += [
        ("disk_spill_by_queue", "lashour_wlm_queries_spilled_to_disk_count", "> 0"),
        ("queue_wait_by_queue", "wlm_queue_id", "IS NOT NULL"),
    ]
    cases = " ".join(
        f"WHEN {column} {cond} THEN '{metric}'"
        for metric, column, cond in rules
        if column in columns
    )
    return expr(f"CASE {cases} ELSE 'unknown' END")

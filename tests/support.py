"""Helpers for building small tables and comparing results."""

import math
from collections.abc import Callable
from concurrent.futures import Future
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from loadledger.operators.combine import JobPool
from loadledger.repository.schema import REPOSITORY_COLUMNS
from loadledger.sources.schemas import SOURCE_COLUMNS, to_ddl

TABLE_COLUMNS = SOURCE_COLUMNS | {"metric_archive": REPOSITORY_COLUMNS}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


def at(timestamp: str) -> datetime:
    return datetime.fromisoformat(timestamp)


def arrow_table(schema: dict[str, str], rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the given schema, filling missing fields with null."""
    return pa.Table.from_pylist(
        rows, pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in schema.items()})
    )


def make_df(
    spark: SparkSession, schema: str | dict[str, str], rows: list[dict]
) -> DataFrame:
    """Build a DataFrame. `schema` is a table name or a mapping of column names to types."""
    schema = TABLE_COLUMNS[schema] if isinstance(schema, str) else schema
    return spark.createDataFrame(
        arrow_table(schema, rows) if rows else [], to_ddl(schema)
    )


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every known table as Parquet; those missing from `tables` are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_COLUMNS.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_COLUMNS:
            connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return connection.sql(sql).to_arrow_table()


def collect_records(result: DataFrame | pa.Table | list[dict]) -> list[dict]:
    """Collect rows as dictionaries, using Arrow so the local time zone does not affect timestamps."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    return result if isinstance(result, list) else result.to_pylist()


def values(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples."""
    return [tuple(row.values()) for row in collect_records(df)]


def _sort_key(row: dict) -> tuple:
    row_values = [row[name] for name in sorted(row)]
    non_float_key = [
        repr(None if isinstance(value, float) else value) for value in row_values
    ]
    return non_float_key, [
        f"{value + 0.0:.8g}" if isinstance(value, float) else "" for value in row_values
    ]


def _equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(actual, expected) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual = sorted(collect_records(actual), key=_sort_key)
    expected = sorted(collect_records(expected), key=_sort_key)
    for row, expected_row in zip(actual, expected):
        assert row.keys() == expected_row.keys(), f"{list(row)} != {list(expected_row)}"
        assert all(
            _equal(row[name], expected_row[name]) for name in row
        ), f"{row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result: DataFrame | pa.Table, sql: str, data_dir: str) -> None:
    """Assert that the result has the same column names, types and rows as the SQL query's output."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(sql, data_dir)
    assert (
        actual.schema.names == expected.schema.names
    ), f"{actual.schema.names} != {expected.schema.names}"
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema.types} != {expected.schema.types}"
    assert_same_rows(actual, expected)


@contextmanager
def settings(spark: SparkSession, overrides: dict[str, str]):
    """Override the Spark session configuration for the duration of a `with` block."""
    original_conf = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def run_concurrently(
    spark: SparkSession, request: pytest.FixtureRequest, compute: Callable
) -> dict[str, Future]:
    """Run `compute(name)` concurrently for each `name` parameter value in the requesting module's selected tests.

    Small jobs are dominated by single-threaded query planning, so running several at once is much faster.
    """
    tests = [
        item
        for item in request.session.items
        if item.module is request.module and hasattr(item, "callspec")
    ]
    names = dict.fromkeys(
        test.callspec.params["name"] for test in tests if "name" in test.callspec.params
    )
    with JobPool(spark) as pool:
        return {name: pool.submit(compute, name) for name in names}

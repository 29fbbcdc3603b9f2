"""Publish the sparse repository for dashboards as one narrow table per metric, with one result set per hour.

    <metric>/     id, guid, ts, run_hour and the metric's columns, partitioned by week
    set_aside/    wide rows with an unknown metric, or from result sets superseded by a later one in the same hour

A single commit record lists the batches of all these tables, so a refresh is atomic across them.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, expr, lit, when

from loadledger.functions import clock
from loadledger.operators.combine import JobPool, union_by_name
from loadledger.operators.joins import broadcast_if_small
from loadledger.repository.results import infer_metric
from loadledger.repository.schema import (
    METRIC_COLUMNS,
    REPOSITORY_COLUMNS,
    STAMP_COLUMNS,
)
from loadledger.sources.commits import CommitLog
from loadledger.sources.scratch import ScratchFolder
from loadledger.sources.tables import Batch, BatchTable

SET_ASIDE = "set_aside"

_WEEK = "run_week"
_VALUE_COLUMNS = {
    "number_value": "double",
    "text_value": "string",
    "time_value": "timestamp_ntz",
}


class Publication:
    """A directory of published tables. Supports one writer at a time and any number of readers."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._log = CommitLog(spark, path)
        metadata_schema = {name: REPOSITORY_COLUMNS[name] for name in STAMP_COLUMNS} | {
            "run_hour": "timestamp_ntz"
        }
        schemas = {
            metric: {name: REPOSITORY_COLUMNS[name] for name in cols}
            for metric, cols in METRIC_COLUMNS.items()
        }
        schemas[SET_ASIDE] = {"metric": "string", **REPOSITORY_COLUMNS}
        self._tables = {
            name: BatchTable(
                spark,
                f"{path}/{name}",
                metadata_schema | schema | {_WEEK: "date"},
                _WEEK,
            )
            for name, schema in schemas.items()
        }

    def refresh(self, rows: DataFrame) -> int:
        """Ingest the repository rows with new ids, and return their count.

        Only the affected week partitions are rewritten. For each metric and hour, the result set with the latest
        `ts` is published, with ties broken by highest id. The output does not depend on how rows are split
        across refreshes.
        """
        version, old_batches = self._committed()
        metric = (
            col("metric") if "metric" in rows.columns else infer_metric(rows.columns)
        )
        rows = rows.withColumns(
            {"metric": metric, _WEEK: expr("trunc(date(ts), 'week')")}
        )
        with ScratchFolder(self.spark, "publish") as scratch:
            existing_df = scratch.keep(
                self._wide_rows(old_batches, _collect_weeks(rows)), "known"
            )
            new_df = scratch.keep(rows.join(existing_df, "id", "anti"), "new")
            if not (weeks := _collect_weeks(new_df)):
                return 0
            candidates_df = union_by_name(
                [existing_df.filter(col(_WEEK).cast("string").isin(weeks)), new_df]
            )
            routed_df = scratch.keep(_with_target(scratch, candidates_df), "routed")
            with JobPool(self.spark) as pool:
                targets = routed_df.agg(collect_set("target")).first()[0]
                futures = {
                    name: pool.submit(self._write, name, routed_df, version)
                    for name in targets
                }
            manifest = {
                name: self._tables[name].without_parts(batches, weeks)
                for name, batches in old_batches.items()
            }
            manifest |= {
                name: [*manifest.get(name, []), future.result()]
                for name, future in futures.items()
            }
            self._log.add(version, manifest)
            return new_df.count()

    def table(self, name: str) -> DataFrame:
        """Read one metric's table, or the `SET_ASIDE` table. Filter on `run_week` for partition pruning."""
        return self._tables[name].scan(self._committed()[1].get(name, [])).drop("batch")

    def values(self) -> DataFrame:
        """Unpivot all metric tables to one row per `id` and `column_name`, with the value in its type's column."""

        def build_struct_sql(column: str) -> str:
            source_type = REPOSITORY_COLUMNS[column]
            target_type = (
                source_type if source_type in _VALUE_COLUMNS.values() else "double"
            )
            fields = (
                f"CAST({column if dtype == target_type else 'NULL'} AS {dtype}) AS {field_name}"
                for field_name, dtype in _VALUE_COLUMNS.items()
            )
            return f"struct('{column}' AS column_name, {', '.join(fields)})"

        _, batches = self._committed()
        return union_by_name(
            self._tables[metric]
            .scan(batches.get(metric, []))
            .selectExpr(
                f"'{metric}' AS metric",
                "run_hour",
                "id",
                f"inline(array({', '.join(map(build_struct_sql, cols))}))",
            )
            for metric, cols in METRIC_COLUMNS.items()
        )

    def _committed(self) -> tuple[int, dict[str, list[Batch]]]:
        version, manifest = self._log.newest()
        return version, {
            name: list(map(Batch.from_json, batches))
            for name, batches in manifest.items()
        }

    def _wide_rows(
        self, batches: dict[str, list[Batch]], weeks: Collection[str]
    ) -> DataFrame:
        """Read all ingested rows for the given weeks, whether published or not."""
        published_dfs = (
            self._tables[metric]
            .scan(batches[metric], weeks)
            .withColumn("metric", lit(metric))
            for metric in batches.keys() - {SET_ASIDE}
        )
        return union_by_name(
            [
                self._tables[SET_ASIDE].scan(batches.get(SET_ASIDE, []), weeks),
                *published_dfs,
            ]
        ).drop("batch")

    def _write(self, name: str, routed_df: DataFrame, version: int) -> Batch:
        table = self._tables[name]
        return table.write_compactly(
            routed_df.filter(col("target") == name),
            table.next_batch("refresh", version),
        )


def _collect_weeks(rows: DataFrame) -> list[str]:
    return rows.agg(collect_set(col(_WEEK).cast("string"))).first()[0]


def _with_target(scratch: ScratchFolder, rows: DataFrame) -> DataFrame:
    """Add `run_hour` and a `target` column naming each row's destination table."""
    rows = rows.withColumn("run_hour", clock.truncate_timestamp("ts", "HOUR"))
    latest_df = rows.groupBy("metric", "run_hour").agg(
        expr("max(struct(ts, id, guid)) AS latest")
    )
    is_published = col("metric").isin(*METRIC_COLUMNS) & expr(
        "ts = latest.ts AND guid = latest.guid"
    )
    joined_df = rows.join(
        broadcast_if_small(scratch.keep(latest_df, "latest")), ["metric", "run_hour"]
    )
    return joined_df.withColumn(
        "target", when(is_published, col("metric")).otherwise(SET_ASIDE)
    ).drop("latest")

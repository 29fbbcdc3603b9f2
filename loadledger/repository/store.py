"""Metric repository stored as a directory of Parquet tables.

    columns/      schema versions, one file per upgrade
    rows/         wide metric rows, partitioned by date
    rejects/      rows that failed validation, with the rejection reason
    result_sets/  one entry per stored result set, with its row counts
    runs/         the collector's run log

Each write stores its rows, rejects and result set entries first, then adds a commit record to `result_sets`.
Readers see only the batches listed in the latest commit, so result sets become visible atomically.
"""

import json
import re
from collections import defaultdict
from collections.abc import Mapping
from datetime import datetime
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    expr,
    lit,
    monotonically_increasing_id,
    when,
)

from loadledger.functions import clock
from loadledger.operators.combine import JobPool, union_by_name
from loadledger.operators.joins import broadcast_if_small
from loadledger.operators.ticks import between
from loadledger.repository import results as result_rows
from loadledger.repository.schema import (
    COLUMN_DEFAULTS,
    REPOSITORY_COLUMNS,
    RESULT_SET_COLUMNS,
    RUN_LOG_COLUMNS,
)
from loadledger.sources import files, tables
from loadledger.sources.delimited import MALFORMED_LINE, read_delimited
from loadledger.sources.scratch import ScratchFolder
from loadledger.sources.tables import MERGED, Batch, BatchTable, TableState

# Batch label prefixes identifying the operation that wrote the batch.
_APPENDED = "appended"
_REPLACING = "replacing"
_LOADED = "loaded"


class CompactionStats(NamedTuple):
    """Counts of data files and visible rows before and after a compaction."""

    files_before: int
    files_after: int
    rows_before: int
    rows_after: int


class MetricRepository:
    """An existing file-based `Repository`. Supports a single writer and any number of concurrent readers."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._result_sets = BatchTable(
            spark, f"{path}/result_sets", RESULT_SET_COLUMNS | {"max_id": "bigint"}
        )
        self._runs = BatchTable(spark, f"{path}/runs", RUN_LOG_COLUMNS)
        self._load_columns()

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        path: str,
        columns: Mapping[str, str] = REPOSITORY_COLUMNS,
    ) -> Self:
        """Open the repository at `path`, creating an empty one if it does not exist."""
        if not _column_files(spark, path):
            _record_columns(spark, path, columns, first_batch=0)
        return cls(spark, path)

    def upgrade(self, columns: Mapping[str, str] = REPOSITORY_COLUMNS) -> list[str]:
        """Add any missing `columns` to the repository schema and return their names.

        Existing rows are not rewritten; each new column's default is applied to them on read.
        """
        new_columns = {
            name: data_type
            for name, data_type in columns.items()
            if name not in self.columns
        }
        if new_columns:
            _record_columns(
                self.spark,
                self.path,
                new_columns,
                self._next_batch(_APPENDED, self._state()).number,
            )
            self._load_columns()
        return list(new_columns)

    def append(self, results: Mapping[str, DataFrame], ticks: DataFrame) -> None:
        """Clean and append each metric's result, adding `id`, `guid` and `ts`. Results must have a `tick` column.

        A result set is recorded for every metric at each `tick` in `ticks`, even if it is empty. Results
        with text columns are read twice: once for valid rows and once for rejects.
        """
        self._store(results, ticks, _APPENDED)

    def replace(
        self,
        results: Mapping[str, DataFrame],
        ticks: DataFrame,
        once: str | None = None,
    ) -> None:
        """Like `append`, but supersede existing results for the same metrics and ticks.

        Loaded history is timestamped at write time, so it is matched to the tick at the start of its hour.
        `once` is an idempotency key: reusing the key of a completed call is a no-op.
        """
        label = f"{_REPLACING}-{once}" if once else _REPLACING
        if not (once and self._result_sets.labelled(label)):
            self._store(results, ticks, label)

    def load(self, history: DataFrame, limit_text: bool = True) -> None:
        """Load historical rows unchanged, preserving their `id`, `guid` and `ts`.

        A row is rejected if any of these is null, if its id is not unique or, with `limit_text`, if a text
        value exceeds the length limit.
        """
        if MALFORMED_LINE not in history.columns:
            history = history.withColumn(MALFORMED_LINE, lit(None).cast("string"))
        ids_df = history.select("id").union(
            self._rows.scan(self._state().batches).select("id")
        )
        limited_columns = (
            result_rows.columns_of_type(self.columns, "string") if limit_text else []
        )
        with ScratchFolder(self.spark, "load") as scratch:
            duplicate_ids_df = scratch.keep(
                ids_df.groupBy("id").agg(F.count("*").alias("uses")).filter("uses > 1")
            )
            reject_reason = (
                when(col(MALFORMED_LINE).isNotNull(), "malformed")
                .when(result_rows.any_null(), "no_stamp")
                .when(col("uses").isNotNull(), "duplicate_id")
                .when(result_rows.too_long(limited_columns), "too_long")
            )
            labelled_df = history.join(
                broadcast_if_small(duplicate_ids_df), "id", "left"
            ).withColumns(
                {
                    "metric": result_rows.infer_metric(self.columns),
                    "reason": reject_reason,
                }
            )
            self._commit(labelled_df, _LOADED)

    def load_with_new_ids(self, history: DataFrame) -> None:
        """Load rows with their existing `guid` and `ts`, assigning new ids greater than any stored before."""
        reject_reason = when(result_rows.any_null(["guid", "ts"]), "no_stamp")
        exprs = {
            "metric": result_rows.infer_metric(self.columns),
            "reason": reject_reason,
            MALFORMED_LINE: lit(None),
        }
        self._commit(history.withColumns(exprs), _LOADED, new_ids=True)

    def withdraw(self, start: datetime, end: datetime = datetime.max) -> None:
        """Irreversibly mark existing rows with `ts` in [start, end) as deleted. The next compaction drops them."""
        state = self._state()
        tombstone = [
            clock.to_naive_utc(start).isoformat(),
            clock.to_naive_utc(end).isoformat(),
            state.last_number,
        ]
        self._result_sets.commit(
            state,
            state.batches,
            withdrawn=[*state.notes.get("withdrawn", []), tombstone],
        )

    def load_dump(self, dump_path: str) -> None:
        """Read a database dump from delimited text files and `load` it."""
        with ScratchFolder(self.spark, "dump") as scratch:
            self.load(scratch.keep(read_delimited(self.spark, dump_path, self.columns)))

    def log_run(self, entries: DataFrame) -> None:
        """Append one run's entries to the run log."""
        self._runs.append(entries.hint("rebalance"))

    def compact(self) -> CompactionStats:
        """Rewrite each date partition with small files or superseded rows into as few files as its size allows.

        Other partitions are untouched. The result is published in one commit, so an interrupted compaction
        has no effect. Old files are not deleted, since readers may still be using them.
        """
        files_before, rows_before = self._size()
        self._merge()
        self._runs.merge()
        files_after, rows_after = self._size()
        return CompactionStats(files_before, files_after, rows_before, rows_after)

    def unread_folders(self) -> list[str]:
        """List directories orphaned by compactions or failed writes. Safe to delete once no reads are running."""
        batch_tables = (self._rows, self._rejects, self._result_sets)
        orphaned_dirs = [
            directory
            for table in batch_tables
            for directory in table.unread_folders(self._state())
        ]
        return orphaned_dirs + self._runs.unread_folders(self._runs.state())

    def read(
        self, start: datetime | None = None, end: datetime | None = None
    ) -> DataFrame:
        """Return rows with `ts` in [start, end), including their `metric`. Other date partitions are pruned."""
        return self._current(self._rows, self._state(), start, end)

    def result_sets(
        self, start: datetime | None = None, end: datetime | None = None
    ) -> DataFrame:
        """Return one entry per result set with `ts` in [start, end), including empty result sets."""
        return self._current(self._result_sets, self._state(), start, end).drop(
            "max_id"
        )

    def result_set(self, guid: str) -> DataFrame:
        """Return the rows for `guid`, using the result set entries to prune date partitions."""
        matches_guid = col("guid") == guid
        min_ts, max_ts = (
            self._result_sets.read()
            .filter(matches_guid)
            .agg(F.min("ts"), F.max("ts"))
            .first()
        )
        if min_ts is None:
            return self._rows.scan([]).drop("run_date", "batch")
        return self.read(min_ts, max_ts + clock.MICROSECOND).filter(matches_guid)

    def collected_at(self, tick: datetime) -> DataFrame:
        """Return the rows computed for `tick`, excluding loaded history."""
        guids = self._computed_at(tick, "guid")
        return self.read(tick, tick + clock.MICROSECOND).filter(col("guid").isin(guids))

    def stored_metrics(self, tick: datetime) -> set[str]:
        """Return the metrics that have a computed result set stored for `tick`."""
        return set(self._computed_at(tick, "metric"))

    def rejects(self) -> DataFrame:
        """Return the rejected rows, each with its `reason`."""
        return self._current(self._rejects, self._state())

    def run_log(self) -> DataFrame:
        """Return the run log, with one entry per metric per collector run."""
        return self._runs.read()

    def _state(self) -> TableState:
        return self._result_sets.state()

    def _load_columns(self) -> None:
        schema_files = _column_files(self.spark, self.path)
        if not schema_files:
            raise FileNotFoundError(f"no metric repository at {self.path}")
        self.columns: dict[str, str] = {}
        self._values_on_read: dict[str, str] = {}
        for schema_file in schema_files:
            version = json.loads(
                files.read_text(self.spark, f"{self.path}/{schema_file}")
            )
            self.columns |= version["columns"]
            if version["first_batch"]:
                for column, default in version["defaults"].items():
                    self._values_on_read[column] = (
                        f"if(batch < {version['first_batch']}, {default}, {column})"
                    )
        row_columns = {"metric": "string", **self.columns}
        reject_columns = row_columns | {"reason": "string", MALFORMED_LINE: "string"}
        self._rows = BatchTable(
            self.spark,
            f"{self.path}/rows",
            row_columns | {"run_date": "date"},
            "run_date",
        )
        self._rejects = BatchTable(self.spark, f"{self.path}/rejects", reject_columns)

    def _computed_at(self, tick: datetime, column: str) -> list[str]:
        """Return the distinct values of `column` in the result sets computed for `tick` (one per metric)."""
        if not self._result_sets.batches():
            return []
        computed_df = self.result_sets(tick, tick + clock.MICROSECOND).filter(
            "NOT loaded"
        )
        return computed_df.agg(collect_set(column)).first()[0]

    def _current(
        self,
        table: BatchTable,
        state: TableState,
        start: datetime | None = None,
        end: datetime | None = None,
    ) -> DataFrame:
        """Read `table`, excluding rows that have since been superseded or withdrawn."""
        df = _read_stored_rows(table, state, start, end)
        for range_start, range_end, last_batch in state.notes.get("withdrawn", []):
            in_range = f"ts >= TIMESTAMP_NTZ '{range_start}' AND ts < TIMESTAMP_NTZ '{range_end}'"
            df = df.filter(f"({in_range} AND batch <= {last_batch}) IS NOT TRUE")
        if replacements := [
            batch for batch in state.unmerged if batch.label.startswith(_REPLACING)
        ]:
            tick = when(
                col("loaded"), clock.truncate_timestamp("ts", "HOUR")
            ).otherwise(col("ts"))
            newer_df = self._result_sets.scan(replacements).selectExpr(
                "metric", "ts AS tick", "batch AS newer_batch"
            )
            superseded_df = (
                between(self._result_sets.scan(state.batches), "ts", start, end)
                .withColumn("tick", tick)
                .join(newer_df, ["metric", "tick"])
                .selectExpr(
                    "metric AS old_metric",
                    "guid AS old_guid",
                    "ts AS old_ts",
                    "newer_batch",
                )
            )
            is_superseded = "metric = old_metric AND guid = old_guid AND ts = old_ts AND batch < newer_batch"
            df = df.join(superseded_df, expr(is_superseded), "anti")
        output_columns = (name for name in table.columns if name != "run_date")
        return df.selectExpr(
            *(
                f"{self._values_on_read.get(name, name)} AS {name}"
                for name in output_columns
            )
        )

    def _store(
        self, results: Mapping[str, DataFrame], ticks: DataFrame, label: str
    ) -> None:
        guids = result_rows.new_guids()
        is_too_long = result_rows.too_long(
            result_rows.text_columns(results, self.columns)
        )
        df = result_rows.repository_rows(results, self.columns, guids).withColumns(
            {
                "reason": when(is_too_long, "too_long"),
                "id": lit(None),
                MALFORMED_LINE: lit(None),
            }
        )
        self._commit(
            df,
            label,
            new_ids=True,
            stamps=result_rows.result_set_stamps(results, ticks, guids),
        )

    def _commit(
        self,
        df: DataFrame,
        label: str,
        new_ids: bool = False,
        stamps: DataFrame | None = None,
    ) -> None:
        """Write and commit one batch, recorded as computed if `stamps` is given and as loaded history otherwise."""
        if len(self._state().unmerged) >= tables.MERGE_AFTER:
            self._merge()
        state = self._state()
        batch = self._next_batch(label, state)
        valid_df = self._rows.arrange(
            df.filter("reason IS NULL").withColumn("run_date", expr("date(ts)"))
        )
        if new_ids:
            # Assign ids inside the write task, so a retried task can only reuse its own ids.
            valid_df = valid_df.withColumn(
                "id", monotonically_increasing_id() + self._last_id(state) + 1
            )
        with JobPool(self.spark) as pool:
            rejects_future = pool.submit(
                self._rejects.write, df.filter("reason IS NOT NULL"), batch
            )
            self._rows.write(valid_df, batch)
            rejects_future.result()

        written_dfs = [
            self._rows.scan([batch]).selectExpr("metric", "ts", "guid", "id"),
            self._rejects.scan([batch]).selectExpr("metric", "ts", "guid", "reason"),
        ]
        entries_df = (
            union_by_name(written_dfs if stamps is None else [*written_dfs, stamps])
            .groupBy("metric", "ts", "guid")
            .agg(
                F.count("id").alias("stored_rows"),
                F.count("reason").alias("rejected_rows"),
                F.max("id").alias("max_id"),
                lit(stamps is None).alias("loaded"),
            )
        )
        self._result_sets.write(entries_df, batch)
        self._result_sets.commit(state, [*state.batches, batch])

    def _size(self) -> tuple[int, int]:
        return (
            len(self._rows.scan(self._state().batches).inputFiles()),
            self.read().count(),
        )

    def _merge(self) -> None:
        """Compact rows from the earliest date affected by a write or withdrawal since the last compaction."""
        self._load_columns()
        state = self._state()
        start_times = [
            datetime.fromisoformat(range_start)
            for range_start, *_ in state.notes.get("withdrawn", [])
        ]
        if state.unmerged:
            start_times.append(
                self._result_sets.scan(state.unmerged).agg(F.min("ts")).first()[0]
                or datetime.max
            )
        if not start_times:
            return
        start = clock.start_of_day(min(start_times))
        raw_df = _read_stored_rows(self._rows, state, start, None)
        current_df = self._current(self._rows, state, start)
        rows_per_date = _rows_per_date(current_df)
        stale_dates = {
            date
            for date, count in _rows_per_date(raw_df).items()
            if count != rows_per_date.get(date)
        }
        self._restate(
            state,
            current_df,
            stale_dates | _find_fragmented_dates(raw_df.inputFiles(), rows_per_date),
        )

    def _restate(
        self, state: TableState, current_df: DataFrame, dates: set[str]
    ) -> None:
        """Rewrite the current rows for `dates`, plus the rejects and result set tables, as one batch."""
        batch = self._next_batch(MERGED, state)
        retained_batches = self._rows.without_parts(state.batches, dates)
        df = current_df.withColumn("run_date", expr("date(ts)"))
        with JobPool(self.spark) as pool:
            futures = [
                pool.submit(
                    self._rows.write_compactly,
                    df.filter(expr("string(run_date)").isin(dates)),
                    batch,
                ),
                pool.submit(
                    self._rejects.write_compactly,
                    self._current(self._rejects, state),
                    batch,
                ),
                pool.submit(
                    self._result_sets.write_compactly,
                    self._current(self._result_sets, state),
                    batch,
                ),
            ]
            # Preserve the id high-water mark: its row may be dropped here, but the id must never be reused.
            last_id = self._last_id(state)
        for future in futures:
            future.result()
        self._result_sets.commit(
            state, [*retained_batches, batch], last_id=last_id, withdrawn=[]
        )

    def _next_batch(self, label: str, state: TableState) -> Batch:
        """Return a batch whose number no write attempt has used in either the rows or the rejects table."""
        batch = self._rows.next_batch(label, state.last_number)
        while (
            rejects_batch := self._rejects.next_batch(label, batch.number - 1)
        ) != batch:
            batch = self._rows.next_batch(label, rejects_batch.number - 1)
        return batch

    def _last_id(self, state: TableState) -> int:
        max_unmerged_id = (
            state.unmerged
            and self._result_sets.scan(state.unmerged).agg(F.max("max_id")).first()[0]
        )
        return max(max_unmerged_id or 0, state.notes.get("last_id", 0))


def _read_stored_rows(
    table: BatchTable, state: TableState, start: datetime | None, end: datetime | None
) -> DataFrame:
    """Read all stored rows in [start, end). Compacted partitions outside the range are pruned before listing."""
    min_date, max_date = (
        str(clock.to_naive_utc(ts).date())
        for ts in (start or datetime.min, end or datetime.max)
    )
    dates = {
        date
        for batch in state.batches
        for date in batch.parts or ()
        if min_date <= date <= max_date
    }
    return between(table.scan(state.batches, dates), "ts", start, end, "run_date")


def _rows_per_date(df: DataFrame) -> dict[str, int]:
    return dict(df.groupBy(expr("string(date(ts))")).count().collect())


def _find_fragmented_dates(
    paths: list[str], rows_per_date: Mapping[str, int]
) -> set[str]:
    """Return dates with more files than their row count requires, unless compaction wrote all of the files."""
    labels_by_date = defaultdict(list)
    for path in paths:
        label, date = re.search(
            r"/label=([^/]+)/run_date=([^/]+)/[^/]+$", path
        ).groups()
        labels_by_date[date].append(label)
    return {
        date
        for date, row_count in rows_per_date.items()
        if len(labels_by_date[date]) > row_count // tables.ROWS_PER_FILE + 1
        and set(labels_by_date[date]) != {MERGED}
    }


def _column_files(spark: SparkSession, path: str) -> list[str]:
    return files.find(spark, path, "columns/*.json")


def _record_columns(
    spark: SparkSession, path: str, columns: Mapping[str, str], first_batch: int
) -> None:
    defaults = {
        name: default for name, default in COLUMN_DEFAULTS.items() if name in columns
    }
    version = {
        "first_batch": first_batch,
        "columns": dict(columns),
        "defaults": defaults,
    }
    version_number = len(_column_files(spark, path)) + 1
    files.write_text(
        spark,
        f"{path}/columns/{version_number:04d}.json",
        json.dumps(version, indent=2),
    )

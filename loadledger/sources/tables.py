"""Append-only output tables stored as batches of Parquet files.

Each batch is a single Spark write to its own directory. It becomes visible once a commit record references
it, so readers never see partial output from a failed job. The latest record lists all active batches, so
reads and commits never need older records. Each table supports one writer at a time.
"""

import re
from collections.abc import Callable, Collection, Mapping, Sequence
from typing import NamedTuple, Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_or, expr, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loadledger.sources import files
from loadledger.sources.commits import CommitLog
from loadledger.sources.schemas import to_ddl

# Label for a batch produced by compacting earlier batches.
MERGED = "merged"

# Number of uncompacted batches that triggers automatic compaction.
MERGE_AFTER = 100

ROWS_PER_FILE = 5_000_000

# Salt buckets per partition. Spark coalesces small buckets and splits large ones further.
_SPLITS_PER_PARTITION = 8

# Label for a full snapshot that supersedes all earlier batches in legacy tables without a commit log.
_WHOLE_TABLE = "whole-table"


def literal_rows(
    spark: SparkSession, columns: Mapping[str, str], rows: list[dict]
) -> DataFrame:
    """Create a small metadata DataFrame without requiring a Python worker."""
    if not rows:
        return spark.range(0).selectExpr(
            *(f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in columns.items())
        )
    schema = StructType.fromDDL(to_ddl(columns))
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


class Batch(NamedTuple):
    """Metadata for a single write. The label identifies its content so that retries can be idempotent.

    After compaction, `parts` lists the batch's partitions that are still active.
    """

    number: int
    label: str
    parts: tuple[str, ...] | None = None

    @classmethod
    def from_json(cls, fields: list) -> Self:
        """Deserialize a batch from its commit record entry."""
        number, label, parts = fields
        return cls(number, label, None if parts is None else tuple(parts))

    @property
    def folder(self) -> str:
        return f"batch={self.number}/label={self.label}"


class TableState(NamedTuple):
    """Table snapshot at commit `version`: active batches, oldest first, and writer metadata in `notes`."""

    version: int
    batches: list[Batch]
    last_number: int
    notes: dict

    @property
    def unmerged(self) -> list[Batch]:
        """The batches added since the last compaction."""
        return [
            batch
            for batch in self.batches
            if batch.parts is None and batch.label != MERGED
        ]


class BatchTable:
    """An append-only table, optionally partitioned by `part_column`."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Mapping[str, str],
        part_column: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.columns = dict(columns)
        self.part_column = part_column
        self._log = CommitLog(spark, path)

    def state(self) -> TableState:
        """Return the table state as of the latest commit."""
        version, record = self._log.newest()
        if not version:
            return self._state_without_records()
        batches = [Batch.from_json(fields) for fields in record["batches"]]
        return TableState(version, batches, record["last_number"], record["notes"])

    def batches(self) -> list[Batch]:
        """Return the active batches, oldest first."""
        return self.state().batches

    def commit(self, base_state: TableState, batches: Sequence[Batch], **notes) -> None:
        """Commit `batches` as the active set. Raise `ConcurrentWriteError` if the table changed since `base_state`."""
        active_numbers = {batch.number for batch in batches}
        removed_by_label = {
            batch.label: batch.number
            for batch in base_state.batches
            if batch.number not in active_numbers
        }
        for label, number in removed_by_label.items():
            if not files.exists(self.spark, marker := f"{self.path}/_labels/{label}"):
                files.write_text(self.spark, marker, str(number))
        record = {
            "batches": batches,
            "last_number": max([base_state.last_number, *active_numbers]),
            "notes": base_state.notes | notes,
        }
        self._log.add(base_state.version, record)

    def labelled(self, label: str) -> Batch | None:
        """Look up a committed batch by label, even if it has since been compacted."""
        active_batch = next(
            (batch for batch in self.batches() if batch.label == label), None
        )
        if not active_batch and files.is_file(
            self.spark, marker := f"{self.path}/_labels/{label}"
        ):
            return Batch(int(files.read_text(self.spark, marker)), label)
        return active_batch

    def next_batch(self, label: str, after: int | None = None) -> Batch:
        """Return a batch numbered above the committed batches (or `after`), skipping abandoned writes."""
        if not re.fullmatch(r"[A-Za-z0-9_-][A-Za-z0-9_.-]*", label):
            raise ValueError(
                f"a label may hold only letters, digits, '_', '-' and inner '.': {label!r}"
            )
        number = (self.state().last_number if after is None else after) + 1
        while files.exists(self.spark, f"{self.path}/batch={number}"):
            number += 1
        return Batch(number, label)

    def arrange(self, rows: DataFrame) -> DataFrame:
        """Rebalance rows into a few evenly sized files per partition, salting to split skewed partitions."""
        if not self.part_column:
            return rows
        # Exclude doubles: a recomputed average may differ in its last bit, which would move its row to another task.
        hash_columns = ", ".join(
            f"`{name}`" for name, dtype in self.columns.items() if dtype != "double"
        )
        salted_df = rows.withColumn(
            "salt", expr(f"pmod(xxhash64({hash_columns}), {_SPLITS_PER_PARTITION})")
        )
        return salted_df.hint("rebalance", self.part_column, "salt").drop("salt")

    def write(self, rows: DataFrame, batch: Batch) -> None:
        """Write rows to the given batch without repartitioning. The batch is not visible until committed."""
        typed_df = rows.selectExpr(
            *(f"CAST(`{name}` AS {dtype})" for name, dtype in self.columns.items())
        )
        writer = typed_df.write.option("maxRecordsPerFile", ROWS_PER_FILE)
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        )
        writer.parquet(f"{self.path}/{batch.folder}", partitionBy=self.part_column)

    def write_compactly(self, rows: DataFrame, batch: Batch) -> Batch:
        """Write one file per partition, or more for large partitions, and return the batch with its `parts`."""
        self.write(rows.hint("rebalance", *filter(None, [self.part_column])), batch)
        return batch._replace(parts=self.parts_of(batch)) if self.part_column else batch

    def stage(self, rows: DataFrame, label: str = "rows") -> tuple[TableState, Batch]:
        """Write an uncommitted batch without repartitioning. Return the base state for the commit and the batch."""
        if len(self.state().unmerged) >= MERGE_AFTER:
            self.merge()
        state = self.state()
        batch = self.next_batch(label)
        self.write(rows, batch)
        return state, batch

    def append(
        self, rows: DataFrame, label: str = "rows", keep_last: int | None = None
    ) -> Batch:
        """Append rows as a new batch. If `keep_last` is set, retain only that many earlier batches."""
        state, batch = self.stage(self.arrange(rows), label)
        self.commit(
            state,
            [*(state.batches[-keep_last:] if keep_last else state.batches), batch],
        )
        return batch

    def append_once(
        self, rows: DataFrame, label: str, keep_last: int | None = None
    ) -> Batch:
        """Append rows idempotently, skipping the write if a batch with this label is already committed."""
        return self.labelled(label) or self.append(rows, label, keep_last)

    def merge(self) -> None:
        """Compact the partitions modified since the last compaction into a single batch."""
        state = self.state()
        if not state.unmerged:
            return
        modified_partitions = {
            partition for batch in state.unmerged for partition in self.parts_of(batch)
        }
        compacted = self.write_compactly(
            self.resolve(self.scan(state.batches, modified_partitions)),
            self.next_batch(MERGED),
        )
        self.commit(
            state, [*self.without_parts(state.batches, modified_partitions), compacted]
        )

    def resolve(self, scanned_df: DataFrame) -> DataFrame:
        """Resolve rows scanned from multiple batches into the table's logical contents."""
        return scanned_df.drop("batch")

    def parts_of(self, batch: Batch) -> tuple[str, ...]:
        """Return the active partition values of a batch."""
        if batch.parts is not None or not self.part_column:
            return batch.parts or ()
        folders = files.find(
            self.spark, f"{self.path}/{batch.folder}", f"{self.part_column}=*"
        )
        return tuple(folder.partition("=")[2] for folder in folders)

    def without_parts(
        self, batches: Sequence[Batch], excluded: Collection[str]
    ) -> list[Batch]:
        """Return the batches without the `excluded` partitions, dropping any batch left empty."""
        pruned = (
            batch._replace(
                parts=tuple(sorted(set(self.parts_of(batch)) - set(excluded)))
            )
            for batch in batches
        )
        return [batch for batch in pruned if batch.parts]

    def folders(
        self, batches: Sequence[Batch], parts: Collection[str] | None = None
    ) -> list[str]:
        """Return the paths to read for `batches`. Only compacted batches are pruned to `parts`."""
        batch_paths = [
            f"{self.path}/{batch.folder}" for batch in batches if batch.parts is None
        ]
        return batch_paths + [
            f"{self.path}/{batch.folder}/{self.part_column}={partition}"
            for batch in batches
            for partition in batch.parts or ()
            if self.part_column and (parts is None or partition in parts)
        ]

    def unread_folders(self, state: TableState) -> list[str]:
        """Return the paths that `state` no longer references. Only this method lists the table's full history."""
        active_paths = set(self.folders(state.batches))
        active_batches = {
            batch.number: batch for batch in state.batches if self.folders([batch])
        }
        numbers = (
            int(name.removeprefix("batch="))
            for name in files.find(self.spark, self.path, "batch=*")
        )
        stale_numbers = [
            number
            for number in numbers
            if number <= state.last_number and number not in active_batches
        ]
        unpruned = [
            batch._replace(parts=self.parts_of(batch._replace(parts=None)))
            for batch in active_batches.values()
            if batch.parts
        ]
        stale_partition_paths = [
            folder for folder in self.folders(unpruned) if folder not in active_paths
        ]
        return [
            f"{self.path}/batch={number}" for number in stale_numbers
        ] + stale_partition_paths

    def scan(
        self, batches: Sequence[Batch], parts: Collection[str] | None = None
    ) -> DataFrame:
        """Read `batches` with a `batch` number column. Pruning by `parts` may still return other partitions."""
        columns = self.columns | {"batch": "bigint"}
        if not (folders := self.folders(batches, parts)):
            return literal_rows(self.spark, columns, [])
        reader = self.spark.read.schema(to_ddl(columns | {"label": "string"})).option(
            "basePath", self.path
        )
        return reader.parquet(*folders).selectExpr(*columns)

    def read(self) -> DataFrame:
        """Return all rows in the table."""
        return self.resolve(self.scan(self.batches()))

    def _state_without_records(self) -> TableState:
        """Infer the state of a new or legacy table without commit records from Spark's `_SUCCESS` markers."""
        markers = files.find(self.spark, self.path, "batch=*/label=*/_SUCCESS")
        parsed_markers = (
            re.fullmatch(r"batch=(\d+)/label=(.+)/_SUCCESS", marker).groups()
            for marker in markers
        )
        batches = sorted(Batch(int(number), label) for number, label in parsed_markers)
        snapshot_index = max(
            (
                index
                for index, batch in enumerate(batches)
                if batch.label == _WHOLE_TABLE
            ),
            default=0,
        )
        return TableState(
            0, batches[snapshot_index:], batches[-1].number if batches else 0, {}
        )


class _Versions(BatchTable):
    """A changelog table that resolves to the latest version of each key."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Mapping[str, str],
        keys: list[str],
        part_column: str | None,
    ):
        super().__init__(spark, path, {**columns, "deleted": "boolean"}, part_column)
        self.keys = keys

    def resolve(self, scanned_df: DataFrame) -> DataFrame:
        value_columns = ", ".join(
            name for name in self.columns if name not in self.keys
        )
        latest_df = scanned_df.groupBy(*self.keys).agg(
            expr(f"max_by(struct({value_columns}), batch) AS newest")
        )
        return latest_df.select(*self.keys, "newest.*").where("NOT deleted")


class KeyedTable:
    """A merge-on-read table. Upserts write only changed rows, and reads return the latest version of each key.

    Modified partitions are periodically compacted to their current rows. Labels of earlier upserts are
    retained after compaction so that retries can still be detected. `part_column` must be one of the keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Mapping[str, str],
        keys: Sequence[str],
        part_column: str | None = None,
    ):
        self.columns = list(columns)
        self.keys = list(keys)
        self.versions = _Versions(spark, path, columns, self.keys, part_column)

    def has(self, label: str) -> bool:
        """Return whether an upsert with this label has been committed."""
        return self.versions.labelled(label) is not None

    def upsert(self, rows: DataFrame, label: str = "rows") -> DataFrame:
        """Insert or replace rows, one per key, and return them as written.

        A row whose optional `deleted` column is true is a tombstone that deletes its key.
        """
        if "deleted" not in rows.columns:
            rows = rows.withColumn("deleted", lit(False))
        return self.versions.scan([self.versions.append(rows, label)])

    def accumulate(
        self,
        increments_df: DataFrame,
        agg_funcs: Mapping[str, Callable[[str], Column]],
        label: str,
        existing_df: DataFrame | None = None,
    ) -> None:
        """Merge increments into existing rows using each column's aggregate, and upsert only the affected keys.

        `existing_df` may be any subset of the current rows that covers those keys.
        """
        combined_df = increments_df.withColumn("changed", lit(True)).unionByName(
            existing_df or self.read(), allowMissingColumns=True
        )
        agg_exprs = (
            agg_func(name).alias(name)
            for name, agg_func in {**agg_funcs, "changed": bool_or}.items()
        )
        self.upsert(
            combined_df.groupBy(*self.keys).agg(*agg_exprs).where("changed"), label
        )

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Return the current rows. Predicates on key columns and `key_filter` are both pushed down to the scan."""
        return self.versions.resolve(
            key_filter(self.versions.scan(self.versions.batches()))
        ).selectExpr(*self.columns)

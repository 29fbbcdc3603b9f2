"""Base classes for streaming jobs with a checkpoint and an output table. Late rows are never dropped."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from loadledger.sources.logs import LogSource
from loadledger.sources.sightings import DeduplicationStore
from loadledger.sources.tables import KeyedTable

# State is never evicted, so use RocksDB to let it grow beyond the heap.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def _state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for any state store settings the session has not set, while a stream starts.

    Local mode uses one state partition per core, because a stream's partition count is fixed on its first
    run and every micro-batch writes files for each partition.
    """
    defaults = dict(_STATE_STORE_SETTINGS)
    sc = spark.sparkContext
    if sc.master.startswith("local"):
        defaults["spark.sql.shuffle.partitions"] = sc.defaultParallelism
    missing_settings = {
        name: value
        for name, value in defaults.items()
        if not spark.conf.get(name, None)
    }
    for name, value in missing_settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in missing_settings:
            spark.conf.unset(name)


class StreamJob(ABC):
    """A resumable streaming job that stores both its checkpoint and its output under `path`."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.progress_path = f"{path}/progress"

    @abstractmethod
    def changes(self, logs: LogSource) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to `store`."""

    @abstractmethod
    def store(self, batch_df: DataFrame, label: str) -> None:
        """Write one micro-batch. After a failure, the same batch is replayed with the same label."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current output, whether the stream is running or stopped."""

    def start(self, logs: LogSource, **trigger) -> StreamingQuery:
        """Start or resume the stream. `trigger` is passed to `DataStreamWriter.trigger`."""
        writer = (
            self.changes(logs)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self.progress_path)
            .foreachBatch(
                lambda batch_df, batch_id: self.store(
                    batch_df, f"micro-batch-{batch_id}"
                )
            )
        )
        with _state_defaults(self.spark):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, logs: LogSource) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(logs, availableNow=True).awaitTermination()


class UpsertJob(StreamJob):
    """A streaming job that upserts into a table with schema `columns` and primary key `keys`."""

    columns: dict[str, str]
    keys: tuple[str, ...]

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.table = KeyedTable(spark, f"{path}/output", self.columns, self.keys)

    def store(self, batch_df: DataFrame, label: str) -> None:
        self.table.upsert(batch_df, label)

    def read(self) -> DataFrame:
        return self.table.read()


class DistinctJob(UpsertJob):
    """An `UpsertJob` that deduplicates rows on the `identity` columns across all micro-batches."""

    output_mode = "append"
    identity: dict[str, str]

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.sightings = DeduplicationStore(spark, f"{path}/sightings", self.identity)

    def store(self, batch_df: DataFrame, label: str) -> None:
        if not self.table.has(label):
            self.take_in(batch_df, self.sightings.add(batch_df, label), label)

    @abstractmethod
    def take_in(
        self, batch_df: DataFrame, first_seen_df: DataFrame, label: str
    ) -> None:
        """Upsert a batch's changes under `label`. `first_seen_df` holds its previously unseen deduplication keys."""

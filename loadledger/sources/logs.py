"""Log table sources. `source[name]` returns the named table with its declared schema."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, expr, lit, raise_error, when
from pyspark.sql.types import StructType

from loadledger.sources import files
from loadledger.sources.schemas import LOG_COLUMNS, SOURCE_COLUMNS, to_ddl

# A directory of `<name>.parquet` tables, or a mapping from table name to path.
ExportLocations = str | Mapping[str, str]

# Spark ignores new files more than this much older than the latest one. Moved files keep their modification time.
_MAX_FILE_AGE = "36500d"

# An arbitrary, unlikely sentinel value per type. Streams read it in place of a column missing from a file.
_MISSING_COLUMN_SENTINELS = {
    "bigint": "-9223372036854775643L",
    "int": "-2147483587",
    "double": "-1.2345678987654321E307D",
    "string": "'absent column 5f0c1b7e9a2d4c68'",
    "timestamp_ntz": "TIMESTAMP_NTZ '0002-03-05 07:11:13.171923'",
}


class SourceError(Exception):
    """Raised when a source table cannot be read or does not match its declared schema."""


def require_columns(name: str, df: DataFrame) -> None:
    """Raise `SourceError` unless `df` has every column declared for source `name`, with the declared type."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{column} should be {expected_type} but is {actual_types.get(column, 'missing')}"
        for column, expected_type in SOURCE_COLUMNS[name].items()
        if actual_types.get(column) != expected_type
    ]
    if mismatches:
        raise SourceError("; ".join(mismatches))


def pick_file_per_schema(spark: SparkSession, uris: list[str]) -> list[str]:
    """Return one Parquet file per distinct schema, reading the footers on the executors.

    Files with unreadable footers (corrupt, or on storage that only Spark can access) are always returned.
    """

    def add_schema_column(batches):
        def read_schema(uri: str) -> str:
            try:
                return pq.read_schema(uri).to_string(
                    show_field_metadata=False, show_schema_metadata=False
                )
            except (OSError, pa.ArrowException):
                return uri

        for batch in batches:
            yield batch.append_column(
                "layout",
                pa.array(map(read_schema, batch["uri"].to_pylist()), pa.string()),
            )

    if len(uris) <= 1:
        return uris
    files_df = spark.createDataFrame(pa.table({"uri": uris})).mapInArrow(
        add_schema_column, "uri string, layout string"
    )
    return [uri for _, uri in files_df.groupBy("layout").agg(F.min("uri")).collect()]


class LogSource(ABC):
    """Base class for accessing a warehouse's logs and state views."""

    # Whether reads from this source show up as activity in `live_state`.
    sees_its_readers = False

    @abstractmethod
    def __getitem__(self, name: str) -> DataFrame:
        """Return the named table."""

    def check(self, name: str) -> None:
        """Raise if the table cannot be opened or does not match its declared schema."""
        require_columns(name, self[name])


class OverlaySource(LogSource):
    """A wrapper that overrides some of another source's tables with subsets or copies of them."""

    def __init__(self, source: LogSource, tables: Mapping[str, DataFrame]):
        self.source = source
        self.tables = tables

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name] if name in self.tables else self.source[name]

    def check(self, name: str) -> None:
        if name not in self.tables:
            self.source.check(name)

    @property
    def sees_its_readers(self) -> bool:
        return self.source.sees_its_readers and "live_state" not in self.tables


class ParquetLogs(LogSource):
    """Source for tables exported as `<root>/<name>.parquet`, each a single file or a directory.

    `overrides` maps individual tables to a different path or to a DataFrame.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: ExportLocations,
        overrides: Mapping[str, str | DataFrame] | None = None,
    ):
        self.spark = spark
        default_paths = (
            {name: f"{root}/{name}.parquet" for name in SOURCE_COLUMNS}
            if isinstance(root, str)
            else root
        )
        self.locations = {**default_paths, **(overrides or {})}

    def __getitem__(self, name: str) -> DataFrame:
        location = self.locations[name]
        if isinstance(location, DataFrame):
            return location
        return self.spark.read.schema(to_ddl(SOURCE_COLUMNS[name])).parquet(location)

    def check(self, name: str) -> None:
        """Validate each file's schema, since reading with the declared schema would mask missing columns as nulls."""
        if isinstance(self.locations[name], DataFrame):
            super().check(name)
        elif not self.check_files(name):
            raise SourceError(f"no Parquet files in {self.locations[name]}")

    def check_files(self, name: str) -> int:
        """Return the table's file count, raising if any file does not match the declared schema."""
        uris = ParquetLogs.__getitem__(self, name).inputFiles()
        for uri in pick_file_per_schema(self.spark, uris):
            # Include partition columns inferred from the directories between the table root and the file.
            reader = self.spark.read
            if "=" in uri and files.is_folder(self.spark, self.locations[name]):
                reader = reader.option("basePath", self.locations[name])
            try:
                require_columns(name, reader.parquet(files.escape_glob(unquote(uri))))
            except SourceError as error:
                raise SourceError(f"{error} in {unquote(uri)}") from None
        return len(uris)


class StreamingLogs(ParquetLogs):
    """Like `ParquetLogs`, but reads each log as a stream of the files arriving in its directory.

    A file with a missing column fails the micro-batch of any stream that uses that column. The error names
    the file and the column. Once the file is replaced, the stream resumes from the failed micro-batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: ExportLocations,
        overrides: Mapping[str, str | DataFrame] | None = None,
        max_batch_bytes: int = 64 << 30,
    ):
        super().__init__(spark, root, overrides)
        self.max_batch_bytes = max_batch_bytes

    def __getitem__(self, name: str) -> DataFrame:
        location = self.locations[name]
        if name not in LOG_COLUMNS or isinstance(location, DataFrame):
            return super().__getitem__(name)
        if files.is_file(self.spark, location):
            # File streams require a directory or glob, so pass a single file as a glob that matches only it.
            parent_dir, separator, file_name = location.rpartition("/")
            location = f"{parent_dir}{separator}{{{file_name}}}"
        schema = StructType.fromDDL(to_ddl(LOG_COLUMNS[name]))
        for field in schema:
            field.metadata = {
                "EXISTS_DEFAULT": _MISSING_COLUMN_SENTINELS[
                    field.dataType.simpleString()
                ]
            }
        reader = self.spark.readStream.options(
            maxBytesPerTrigger=self.max_batch_bytes, maxFileAge=_MAX_FILE_AGE
        )
        stream_df = reader.schema(schema).parquet(location)
        return stream_df.select(
            *(
                _fail_if_missing(column, dtype)
                for column, dtype in LOG_COLUMNS[name].items()
            )
        )


def _fail_if_missing(column: str, dtype: str) -> Column:
    """Wrap `column` to raise on the missing-column sentinel. The check needs no extra file listing or read."""
    error = raise_error(concat(lit(f"{column} is missing in "), "_metadata.file_path"))
    return (
        when(col(column) == expr(_MISSING_COLUMN_SENTINELS[dtype]), error)
        .otherwise(col(column))
        .alias(column)
    )

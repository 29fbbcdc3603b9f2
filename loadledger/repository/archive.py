"""Dashboard queries over an existing repository that was exported as `metric_archive.parquet`."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from loadledger.repository import dashboards
from loadledger.repository.schema import REPOSITORY_COLUMNS
from loadledger.repository.store import MetricRepository
from loadledger.settings import DAILY_HOUR
from loadledger.sources.schemas import to_ddl
from loadledger.sources.scratch import ScratchFolder


def read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the exported rows using the repository schema."""
    return spark.read.schema(to_ddl(REPOSITORY_COLUMNS)).parquet(
        f"{data_dir}/metric_archive.parquet"
    )


def create_working_copy(spark: SparkSession, data_dir: str) -> MetricRepository:
    """Create a temporary repository containing every row of the archive."""
    repository = MetricRepository.create(spark, ScratchFolder(spark, "repository").path)
    repository.load(read_archive(spark, data_dir), limit_text=False)
    return repository


def time_range(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2023, 11, 20),
    end: datetime = datetime(2023, 12, 20),
) -> DataFrame:
    """Partition the archive by date, then read the rows in [start, end) from the matching partitions only."""
    return create_working_copy(spark, data_dir).read(start, end).drop("metric")


def guid_lookup(
    spark: SparkSession, data_dir: str, metric: str = "scan_filters"
) -> DataFrame:
    """Return the rows of a metric's latest result set."""
    return dashboards.get_latest_result_set(read_archive(spark, data_dir), metric)


def result_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the result sets and infer which metric wrote each."""
    return dashboards.result_sets(read_archive(spark, data_dir))


def metric_view(
    spark: SparkSession, data_dir: str, metric: str = "longest_running"
) -> DataFrame:
    """Return one metric's rows with only the metadata columns and that metric's columns."""
    return dashboards.metric_view(read_archive(spark, data_dir), metric)


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each cluster-wide measure by day."""
    return dashboards.daily_trend(read_archive(spark, data_dir))


def latest_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest and previous values of each cluster-wide measure."""
    return dashboards.latest_values(read_archive(spark, data_dir))


def queue_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the four per-queue metrics into one row per hour and queue."""
    return dashboards.queue_dashboard(read_archive(spark, data_dir))


def collection_gaps(
    spark: SparkSession, data_dir: str, daily_hour: int = DAILY_HOUR
) -> DataFrame:
    """Find the ranges of hours in which the collector wrote no rows."""
    return dashboards.collection_gaps(read_archive(spark, data_dir), daily_hour)


def table_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each table's size and skew across the daily snapshots."""
    return dashboards.table_growth(read_archive(spark, data_dir))


def finding_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each missing-statistics warning and table alert appeared, cleared and recurred."""
    return dashboards.finding_episodes(read_archive(spark, data_dir))

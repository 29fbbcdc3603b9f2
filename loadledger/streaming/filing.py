"""Partition incoming logs by date so that hourly or weekly metrics scan only the dates they need.

Exports are ordered by arrival, and Parquet statistics do not enable data skipping on their timezone-naive
timestamps. Without this partitioned copy, every hourly run scans the timestamp columns of the entire log.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr
from pyspark.sql.streaming import StreamingQuery

from loadledger.operators.combine import JobPool, union_by_name
from loadledger.sources.logs import StreamingLogs, ParquetLogs
from loadledger.sources.schemas import EVENT_TIMES, LOG_DATE
from loadledger.sources.scratch import ScratchFolder


def partitioned_locations(output_dir: str) -> dict[str, str]:
    """Return the partitioned path of each log with an event time, for use as `ParquetLogs` `overrides`."""
    return {name: f"{output_dir}/{name}.parquet" for name in EVENT_TIMES}


def partition_by_date(logs: StreamingLogs, output_dir: str) -> None:
    """Ingest the files that have arrived since the last call. Spark's file sink writes each exactly once.

    Nothing is written if an export is missing a declared column, because the copy would fill it with nulls.
    """
    with JobPool(logs.spark) as pool:
        list(pool.map(logs.check_files, EVENT_TIMES))
    streams = []
    try:
        for name, output_path in partitioned_locations(output_dir).items():
            streams.append(
                _start_stream(
                    logs[name],
                    EVENT_TIMES[name],
                    output_path,
                    f"{output_dir}/progress/{name}",
                )
            )
        for stream in streams:
            stream.awaitTermination()
    finally:
        for stream in streams:
            stream.stop()


def _start_stream(
    log: DataFrame, event_time: str, output_path: str, checkpoint_path: str
) -> StreamingQuery:
    # An export spans few dates, so skipping the shuffle still yields few files and spreads a skewed date across tasks.
    writer = log.withColumn(
        LOG_DATE, expr(f"date({event_time})")
    ).writeStream.partitionBy(LOG_DATE)
    return writer.trigger(availableNow=True).start(
        output_path, format="parquet", checkpointLocation=checkpoint_path
    )


def logs_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the exports in `data_dir` by date and return row counts per log and date."""
    output_dir = ScratchFolder(spark, "filed").path
    partition_by_date(StreamingLogs(spark, data_dir), output_dir)
    partitioned_logs = ParquetLogs(spark, data_dir, partitioned_locations(output_dir))
    log_dates_df = union_by_name(
        partitioned_logs[name].selectExpr(
            f"'{name}' AS log_name", f"date({event_time}) AS {LOG_DATE}"
        )
        for name, event_time in EVENT_TIMES.items()
    )
    return log_dates_df.groupBy("log_name", LOG_DATE).agg(count("*").alias("log_rows"))

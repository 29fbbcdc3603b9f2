"""Hourly runtime aggregates that can be corrected for late-arriving queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from loadledger.functions import terms
from loadledger.metrics.hourly import runtime_millis
from loadledger.operators.ticks import EveryTick
from loadledger.sources.logs import ParquetLogs
from loadledger.sources.scratch import ScratchFolder
from loadledger.sources.tables import KeyedTable

_COLUMNS = {
    "tick": "timestamp_ntz",
    "log_rows": "bigint",
    "late_rows": "bigint",
    "timed_rows": "bigint",
    "total_millis": "bigint",
    "max_millis": "bigint",
}


class HourlyRuntimes:
    """A table of query runtime aggregates per tick.

    It stores counts and totals rather than averages, so late rows can be merged exactly without rereading
    the log. Merges are idempotent: each batch has an ID, and IDs that were already merged are skipped.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, _COLUMNS, keys=["tick"])

    def add(self, query_log: DataFrame, batch_id: str) -> None:
        """Merge rows that arrived in time for their tick."""
        self._merge(query_log, batch_id, late=False)

    def repair(self, query_log: DataFrame, batch_id: str) -> None:
        """Merge late-arriving rows. Only the affected ticks are written."""
        self._merge(query_log, batch_id, late=True)

    def read(self) -> DataFrame:
        """Return the metrics per tick. `outcome` indicates whether repairs kept, updated or inserted the tick."""
        return self.table.read().selectExpr(
            "tick",
            "log_rows",
            "max_millis / 1000 AS lasthour_maxqueryexecutiontime_sec",
            "try_divide(total_millis, timed_rows) / 1000 AS lasthour_avgqueryexecutiontime_sec",
            "CASE late_rows WHEN 0 THEN 'kept' WHEN log_rows THEN 'inserted' ELSE 'updated' END AS outcome",
        )

    def _merge(self, query_log: DataFrame, batch_id: str, late: bool) -> None:
        if self.table.has(batch_id):
            return
        incoming_df = (
            EveryTick()
            .last_hour(query_log.filter(terms.IS_NOT_SYSTEM_QUERY), "starttime")
            .withColumn("millis", runtime_millis())
            .selectExpr(
                "tick",
                "1L AS log_rows",
                f"{late:d}L AS late_rows",
                "bigint(millis IS NOT NULL) AS timed_rows",
                "millis AS total_millis",
                "millis AS max_millis",
            )
        )
        sum_funcs = dict.fromkeys(
            ("log_rows", "late_rows", "timed_rows", "total_millis"), F.sum
        )
        self.table.accumulate(incoming_df, sum_funcs | {"max_millis": F.max}, batch_id)


def late_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the runtimes of queries that ended before their tick, then merge the rest as late arrivals.

    The repair is submitted twice to simulate a scheduler retry; the second run is a no-op.
    """
    queries = EveryTick().last_hour(
        ParquetLogs(spark, data_dir)["query_log"], "starttime"
    )
    is_on_time = expr("(endtime < tick) IS TRUE")
    runtimes = HourlyRuntimes(spark, ScratchFolder(spark, "runtimes").path)
    runtimes.add(queries.filter(is_on_time), "ended-by-tick")
    for _ in range(2):
        runtimes.repair(queries.filter(~is_on_time), "ended-later")
    return runtimes.read()

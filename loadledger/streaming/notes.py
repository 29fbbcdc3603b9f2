"""Track missing-statistics notes incrementally to avoid rescanning the explain log every hour."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from loadledger.metrics import state
from loadledger.sources.logs import LogSource, SourceError
from loadledger.streaming.job import UpsertJob


class MissingStatistics(UpsertJob):
    """Maintain an occurrence count for each note. Query plans have no timestamp, so notes never expire."""

    keys = ("plannode",)
    columns = {"plannode": "string", "log_rows": "bigint"}

    def changes(self, logs: LogSource) -> DataFrame:
        return (
            state.statistics_notes(logs["explain_log"])
            .groupBy("plannode")
            .agg(count("*").alias("log_rows"))
        )

    def read(self) -> DataFrame:
        return state.missing_statistics(self.table.read())

    def notes(self) -> DataFrame:
        """Return the stored notes, which give the same `missing_statistics` result as the full explain log."""
        if not self.table.versions.batches():
            raise SourceError(f"no stream has stored notes at {self.path}")
        return self.table.read()

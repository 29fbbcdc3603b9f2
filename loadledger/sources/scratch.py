"""Intermediate tables stored in the cluster's shared checkpoint directory so they survive executor loss."""

import tempfile
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from loadledger.sources import files


def _checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="loadledger-"))
    return sc.getCheckpointDir()


class ScratchFolder:
    """A uniquely named temporary directory for one job.

    When used as a context manager, it is deleted on exit. Otherwise it is kept until the application ends,
    because a lazily evaluated DataFrame may still read from it.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.path = f"{_checkpoint_root(spark)}/loadledger-{purpose}-{uuid4().hex}"
        self._system, self._location = files.resolve(spark, self.path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        self.remove()

    def keep(self, df: DataFrame, name: str = "rows") -> DataFrame:
        """Write `df` to Parquet and read it back, truncating its lineage and giving Spark size statistics."""
        df.write.parquet(f"{self.path}/{name}")
        return self.spark.read.schema(df.schema).parquet(f"{self.path}/{name}")

    def remove(self) -> None:
        """Delete the directory and its contents."""
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize `df` in a scratch directory so it can be reused without recomputation."""
    return ScratchFolder(df.sparkSession, purpose).keep(df)

"""Helpers for unioning DataFrames and running Spark jobs concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    dfs = list(dfs)
    if len(dfs) == 1:
        return dfs[0]
    # A balanced tree keeps the plan shallow. Chained unions would re-project the first DataFrame for every later one.
    middle = len(dfs) // 2
    return union_by_name(dfs[:middle]).unionByName(
        union_by_name(dfs[middle:]), allowMissingColumns=True
    )


class JobPool(ThreadPoolExecutor):
    """Thread pool that runs independent Spark jobs concurrently in the caller's job group and scheduler pool."""

    def __init__(self, spark: SparkSession, size: int = 8):
        super().__init__(max_workers=size)
        self.spark = spark

    def submit(self, function: Callable, /, *args, **kwargs) -> Future:
        return super().submit(
            inheritable_thread_target(self.spark)(function), *args, **kwargs
        )

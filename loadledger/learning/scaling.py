"""Feature standardization, which keeps model fitting well conditioned and therefore reproducible."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, stddev_pop, struct

# A standard deviation this small is floating-point noise, so the column is treated as constant.
_MIN_STDDEV = 1e-9


class ColumnScale(NamedTuple):
    """A column's mean and standard deviation."""

    name: str
    mean: float
    spread: float


def fit_scales(df: DataFrame, columns: Sequence[str]) -> list[ColumnScale]:
    """Compute the mean and standard deviation of the given columns, omitting constant ones."""
    stats = df.select(
        *(struct(avg(name), stddev_pop(name)) for name in columns)
    ).first()
    return [
        ColumnScale(name, mean, stddev)
        for name, (mean, stddev) in zip(columns, stats)
        if (stddev or 0) > _MIN_STDDEV
    ]


def standardize_features(scales: Sequence[ColumnScale]) -> Column:
    """Scale the columns to zero mean and unit variance and assemble them into a feature vector."""
    return array_to_vector(
        array(*((col(name) - mean) / stddev for name, mean, stddev in scales))
    )

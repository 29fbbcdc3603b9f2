"""Helpers for running Arrow and NumPy code in Spark tasks, in batches of a few megabytes."""

import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from functools import cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loadledger.llm.arrays import find_runs
from loadledger.sources import files
from loadledger.sources.scratch import ScratchFolder

# Target size for slices of Spark's Arrow batches, since intermediate arrays are many times larger than the text.
SLICE_BYTES = 4 << 20

Batches = Iterator[pa.RecordBatch]


class ColumnTransform(NamedTuple):
    """A row-wise transform from the `source` column to the columns in `schema`. `weigh` returns each row's size."""

    source: str
    schema: str
    compute: Callable[[pa.Array], Sequence]
    weigh: Callable[[pa.Array], pa.Array] = pc.binary_length


@cache
def ship_library(spark: SparkSession) -> None:
    """Distribute this package so executors need not install it. If run from an archive, rely on `--py-files`."""
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir():
        return
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for module in package_dir.rglob("*.py"):
            zip_file.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    scratch_dir = ScratchFolder(spark, "code").path
    path = f"{scratch_dir}/{scratch_dir.rpartition('/')[2]}.zip"
    files.write_bytes(spark, path, archive.getvalue())
    spark.sparkContext.addPyFile(path)


def slice_batches(
    batches: Batches,
    column: str,
    size_func: Callable[[pa.Array], pa.Array] = pc.binary_length,
) -> Batches:
    """Split batches into slices holding about `SLICE_BYTES` of `column`. Oversized rows are not split."""
    for batch in batches:
        sizes = size_func(batch[column]).fill_null(0).to_numpy()
        for start, count in zip(*find_runs(np.cumsum(sizes) // SLICE_BYTES)):
            yield batch.slice(start, count)


def map_batches(
    rows: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply `func` with `mapInArrow`, after distributing this package to the executors."""
    ship_library(rows.sparkSession)
    return rows.mapInArrow(func, schema)


def map_groups(
    rows: DataFrame, keys: Sequence[str], func: Callable[[pa.Table], dict], schema: str
) -> DataFrame:
    """Apply `func`, which returns a dict of columns, to each group. The caller must bound the group size."""
    ship_library(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return rows.groupBy(*keys).applyInArrow(
        lambda group: pa.table(func(group), arrow_schema), schema
    )


def apply_transforms(
    rows: DataFrame, *transforms: ColumnTransform, drop: Sequence[str] = ()
) -> DataFrame:
    """Add the output columns of all `transforms` in one Python process, replacing input columns of the same name.

    Columns in `drop` are never serialized back to the JVM.
    """
    transform_schemas = [
        StructType.fromDDL(transform.schema) for transform in transforms
    ]
    new_fields = [field for schema in transform_schemas for field in schema]
    passthrough_fields = rows.drop(
        *drop, *(field.name for field in new_fields)
    ).schema.fields
    output_schema = StructType(
        passthrough_fields + [field for field in new_fields if field.name not in drop]
    )
    arrow_schemas = [to_arrow_schema(schema) for schema in transform_schemas]
    input_names = rows.columns
    output_names = output_schema.names

    def transform_batches(batches: Batches) -> Batches:
        renamed_batches = (batch.rename_columns(input_names) for batch in batches)
        for batch in slice_batches(
            renamed_batches, transforms[0].source, transforms[0].weigh
        ):
            columns = dict(zip(input_names, batch.columns))
            for transform, schema in zip(transforms, arrow_schemas):
                for field, values in zip(
                    schema, transform.compute(columns[transform.source]), strict=True
                ):
                    columns[field.name] = pa.array(values, field.type)
            yield pa.record_batch(
                [columns[name] for name in output_names], output_names
            )

    # Use positional column names, because `mapInArrow` treats a dot in a name as nested field access.
    return map_batches(
        rows.toDF(*(f"_{position}" for position in range(len(input_names)))),
        transform_batches,
        output_schema,
    )

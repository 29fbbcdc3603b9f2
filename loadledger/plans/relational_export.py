"""Simulate the effect of a relational repository's column constraints and text-based loading on results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from loadledger.functions import cleaning, terms
from loadledger.operators.joins import lookup_join
from loadledger.repository import results
from loadledger.sources.logs import ExportLocations, ParquetLogs
from loadledger.sources.scratch import ScratchFolder
from loadledger.sources.tables import BatchTable


def split_numeric_and_text(df: DataFrame, column: str) -> DataFrame:
    """Replace a string column with `number_value` and `text_value`, exactly one of which is non-null.

    Null becomes 0 and text that starts with a number becomes that number. Other text has its time zone
    suffixes stripped and its single quotes replaced. These rules corrupt values such as `2024_close`, so the
    collector itself applies only the null and quote rules.
    """
    text = col(column)
    parsed_df = df.withColumn(
        "number_value",
        when(text.isNull(), 0.0).otherwise(cleaning.leading_number(text)),
    )
    text_value = when(
        col("number_value").isNull(),
        cleaning.swap_quotes(cleaning.strip_time_zones(text)),
    )
    return parsed_df.withColumn("text_value", text_value).drop(column)


def clean_values(spark: SparkSession, data_dir: ExportLocations) -> DataFrame:
    """Apply all cleaning rules to each logged query's label and text."""
    fields = ["query_label", "querytxt"]
    queries = (
        ParquetLogs(spark, data_dir)["query_log"].select("query_id", *fields).distinct()
    )
    return split_numeric_and_text(
        queries.unpivot("query_id", fields, "field_name", "value"), "value"
    )


def with_limit_flags(df: DataFrame) -> DataFrame:
    """Flag rows that violate strict column constraints: oversized text, 64-bit values or null timestamps."""
    column_types = dict(df.dtypes)
    flags = {
        "too_long": results.too_long(results.columns_of_type(column_types, "string")),
        "out_of_range": results.exceeds_text_limit(
            results.columns_of_type(column_types, "bigint")
        ),
        "no_timestamp": results.any_null(
            results.columns_of_type(column_types, "timestamp_ntz")
        ),
    }
    return df.withColumns(flags).withColumn(
        "accepted", expr(f"NOT ({' OR '.join(flags)})")
    )


def split_by_limits(df: DataFrame, output_dir: str) -> tuple[DataFrame, DataFrame]:
    """Append valid rows to `accepted/` and invalid rows to `rejected/`, and return both tables."""
    spark = df.sparkSession
    flagged_df = with_limit_flags(df)
    accepted_table = BatchTable(
        spark, f"{output_dir}/accepted", dict(flagged_df.dtypes)
    )
    rejected_table = BatchTable(
        spark, f"{output_dir}/rejected", dict(flagged_df.dtypes)
    )
    with ScratchFolder(spark, "limits") as scratch:
        flagged_df = scratch.keep(flagged_df)
        accepted_table.append(flagged_df.filter("accepted"))
        rejected_table.append(flagged_df.filter("NOT accepted"))
    return accepted_table.read(), rejected_table.read()


def split_rejects(spark: SparkSession, data_dir: ExportLocations) -> DataFrame:
    """Validate all vacuum results against strict column constraints, returning both accepted and rejected rows."""
    logs = ParquetLogs(spark, data_dir)
    vacuums = (
        logs["vacuum_log"]
        .filter(terms.IS_FINISHED_VACUUM)
        .select("xid", "table_name")
        .distinct()
    )
    end_times = (
        logs["query_log"].groupBy("xid").agg(F.max("endtime").alias("vacuum_endtime"))
    )
    candidates = lookup_join(vacuums, end_times, ["xid"]).selectExpr(
        "xid AS vacuum_xid", "table_name AS vacuum_table", "vacuum_endtime"
    )
    accepted_df, rejected_df = split_by_limits(
        candidates, ScratchFolder(spark, "export").path
    )
    return accepted_df.union(rejected_df)

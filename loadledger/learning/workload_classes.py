"""Cluster statements into workload classes to guide queue design."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, log1p, trim

from loadledger.functions import clock, terms
from loadledger.learning.scaling import fit_scales, standardize_features
from loadledger.operators.combine import JobPool
from loadledger.sources.scratch import materialize

MEASURES = ("runs", "avg_sec", "avg_scanned_rows", "avg_packets")


def build_statement_profiles(query_log: DataFrame, step_log: DataFrame) -> DataFrame:
    """Compute each statement's execution count and its average runtime, scanned rows and network packets."""
    io_by_query = (
        step_log.filter(f"{terms.IS_SCAN} OR {terms.IS_NETWORK_STEP}")
        .selectExpr(
            *terms.STEP_SLICE_KEY,
            f"if({terms.IS_SCAN}, greatest(row_count, 0), 0) AS scanned",
            f"if({terms.IS_SCAN}, 0, greatest(packets, 0)) AS packets",
        )
        .distinct()
        .groupBy("query_id")
        .agg(F.sum("scanned").alias("scanned"), F.sum("packets").alias("packets"))
    )
    executions = query_log.filter(
        "querytxt IS NOT NULL AND endtime >= starttime"
    ).select(
        "query_id",
        trim("querytxt").alias("statement_text"),
        clock.elapsed_micros("starttime", "endtime").alias("micros"),
    )
    return (
        executions.distinct()
        .join(io_by_query, "query_id", "left")
        .groupBy("statement_text")
        .agg(
            expr("count(*) AS runs"),
            expr("avg(micros) / 1e6 AS avg_sec"),
            expr("avg(coalesce(scanned, 0)) AS avg_scanned_rows"),
            expr("avg(coalesce(packets, 0)) AS avg_packets"),
        )
    )


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 6, seeds: Sequence[int] = (1, 2, 3)
) -> DataFrame:
    """Assign each profile a `cluster_id` using k-means on its log-transformed, standardized `MEASURES`.

    K-means can converge to a poor local optimum, so this fits one model per seed and uses the one with
    the lowest training cost.
    """
    log_columns = {f"log_{name}": log1p(name) for name in MEASURES}
    features_df = materialize(profiles, "profiles").withColumns(log_columns)
    scales = fit_scales(features_df, list(log_columns))
    if not scales:
        return features_df.drop(*log_columns).withColumn("cluster_id", lit(0))
    features_df = features_df.withColumn("features", standardize_features(scales)).drop(
        *log_columns
    )
    estimators = [
        KMeans(
            k=num_clusters, seed=seed, maxIter=15, tol=1e-2, predictionCol="cluster_id"
        )
        for seed in seeds
    ]
    with JobPool(profiles.sparkSession) as pool:
        models = list(
            pool.map(lambda estimator: estimator.fit(features_df), estimators)
        )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features_df)
        .drop("features")
    )

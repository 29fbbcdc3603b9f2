"""Predict a query's spill risk and runtime from its plan so it can be routed to the right queue.

Both models are trained with MLlib and stored as plain weights, so scoring is an ordinary column
expression and a router outside Spark can also load the saved model.
"""

import json
import math
from abc import ABC, abstractmethod
from dataclasses import asdict, dataclass, field
from typing import ClassVar, Self

from pyspark.ml import Estimator
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, exp, expr, greatest, least, lit, ln, when

from loadledger.functions import clock, terms
from loadledger.learning.plan_features import (
    MEMORY_FEATURES,
    SIZE_FEATURES,
    extract_size_features,
    extract_memory_features,
)
from loadledger.learning.scaling import fit_scales, standardize_features
from loadledger.sources import files
from loadledger.sources.logs import LogSource

# L2 regularization keeps the weights stable. The runtime features are nearly collinear, so they need more of it.
_SPILL_RIDGE = 1e-4
_RUNTIME_RIDGE = 1e-2

# Predicted runtimes are clamped to between one microsecond and one year.
_LOG_SECONDS_RANGE = (math.log(1e-6), math.log(365 * 86_400))


@dataclass(frozen=True)
class PlanModel(ABC):
    """Base class for linear models over `features`. A model with no weights predicts a constant."""

    intercept: float
    weights: dict[str, float] = field(default_factory=dict)

    features: ClassVar[list[str]]

    @staticmethod
    @abstractmethod
    def examples(logs: LogSource) -> DataFrame:
        """Return one row per logged query that has a plan, with its `starttime`, features and label."""

    @classmethod
    @abstractmethod
    def fit(cls, examples: DataFrame) -> Self:
        """Fit a model to `examples`. The input is scanned multiple times."""

    @abstractmethod
    def predict(self, examples: DataFrame) -> DataFrame:
        """Return the actual and predicted values for each `query_id`."""

    @staticmethod
    @abstractmethod
    def quality(predictions: DataFrame) -> dict[str, float | None]:
        """Compute evaluation metrics for the predictions."""

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new JSON file."""
        files.write_text(
            spark,
            path,
            json.dumps({"model": type(self).__name__, **asdict(self)}, indent=2),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by `save`. Raise ValueError if it is a different model type."""
        params = json.loads(files.read_text(spark, path))
        if (model_type := params.pop("model")) != cls.__name__:
            raise ValueError(f"{path} holds a {model_type} model, not {cls.__name__}")
        return cls(**params)

    @classmethod
    def _fitted(cls, estimator: Estimator, labeled_df: DataFrame) -> Self | None:
        """Fit on standardized features and convert the weights back. Return None if all features are constant."""
        scales = fit_scales(labeled_df, cls.features)
        if not scales:
            return None
        model = estimator.fit(
            labeled_df.withColumn("features", standardize_features(scales))
        )
        weights = {
            scale.name: float(weight) / scale.spread
            for scale, weight in zip(scales, model.coefficients)
        }
        return cls(
            model.intercept - sum(weights[scale.name] * scale.mean for scale in scales),
            weights,
        )

    def _score(self) -> Column:
        return sum(
            (col(name) * weight for name, weight in self.weights.items()),
            lit(self.intercept),
        )


class SpillRisk(PlanModel):
    """Logistic regression on plan features that predicts the probability of a query spilling to disk."""

    features = [*SIZE_FEATURES, *MEMORY_FEATURES]

    @staticmethod
    def examples(logs: LogSource) -> DataFrame:
        spilled_queries = (
            logs["step_log"]
            .filter(terms.IS_SPILL)
            .groupBy("query_id")
            .agg(lit(True).alias("spilled"))
        )
        return (
            _get_queries_with_plans(logs)
            .join(
                extract_memory_features(logs["plan_step_log"], logs["explain_log"]),
                "query_id",
                "left",
            )
            .join(spilled_queries, "query_id", "left")
            .fillna(0, MEMORY_FEATURES)
            .fillna(False, ["spilled"])
            .drop("endtime")
        )

    @classmethod
    def fit(cls, examples: DataFrame) -> Self:
        num_positive, num_negative = examples.selectExpr(
            "count_if(spilled)", "count_if(NOT spilled)"
        ).first()
        baseline = cls(math.log((num_positive + 1) / (num_negative + 1)))
        if not (num_positive and num_negative):
            # Training needs examples of both classes, so fall back to the base rate.
            return baseline
        # Iteratively reweighted least squares needs far fewer passes over the data than gradient methods.
        estimator = GeneralizedLinearRegression(
            family="binomial", regParam=_SPILL_RIDGE, tol=1e-2
        )
        return (
            cls._fitted(
                estimator, examples.withColumn("label", expr("double(spilled)"))
            )
            or baseline
        )

    def predict(self, examples: DataFrame) -> DataFrame:
        return examples.select(
            "query_id",
            "spilled",
            (1 / (1 + exp(-self._score()))).alias("spill_probability"),
        )

    @staticmethod
    def quality(predictions: DataFrame) -> dict[str, float | None]:
        labeled_df = predictions.withColumn("label", expr("double(spilled)"))
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="spill_probability")
        return {"area_under_roc": evaluator.evaluate(labeled_df)}


class RuntimeEstimate(PlanModel):
    """Log-linear regression that predicts query runtime from plan features and time of day."""

    features = [*SIZE_FEATURES, "peak_cost_squared", "day_phase_sin", "day_phase_cos"]

    @staticmethod
    def examples(logs: LogSource) -> DataFrame:
        runtime_micros = clock.elapsed_micros("starttime", "endtime")
        derived_columns = {
            "peak_cost_squared": expr("peak_cost * peak_cost"),
            "day_phase_sin": expr("sin(hour(starttime) * pi() / 12)"),
            "day_phase_cos": expr("cos(hour(starttime) * pi() / 12)"),
            "actual_sec": when(runtime_micros > 0, runtime_micros / 1e6),
        }
        return (
            _get_queries_with_plans(logs).withColumns(derived_columns).drop("endtime")
        )

    @classmethod
    def fit(cls, examples: DataFrame) -> Self:
        labeled_df = examples.filter("actual_sec IS NOT NULL").withColumn(
            "label", ln("actual_sec")
        )
        min_label, max_label, mean_label = labeled_df.agg(
            F.min("label"), F.max("label"), avg("label")
        ).first()
        baseline = cls(mean_label or 0.0)
        if min_label == max_label:
            return baseline
        return (
            cls._fitted(
                GeneralizedLinearRegression(family="gaussian", regParam=_RUNTIME_RIDGE),
                labeled_df,
            )
            or baseline
        )

    def predict(self, examples: DataFrame) -> DataFrame:
        lower_bound, upper_bound = (lit(bound) for bound in _LOG_SECONDS_RANGE)
        predicted_sec = exp(least(greatest(self._score(), lower_bound), upper_bound))
        return examples.select(
            "query_id", "actual_sec", predicted_sec.alias("predicted_sec")
        )

    @staticmethod
    def quality(predictions: DataFrame) -> dict[str, float | None]:
        error_metrics = predictions.selectExpr(
            "sqrt(avg(pow(ln(predicted_sec / actual_sec), 2))) AS log_error",
            "stddev_pop(ln(actual_sec)) AS log_error_of_best_constant",
        )
        return error_metrics.first().asDict()


def _get_queries_with_plans(logs: LogSource) -> DataFrame:
    queries = (
        logs["query_log"]
        .select("query_id", "starttime", "endtime")
        .dropDuplicates(["query_id"])
    )
    return queries.join(extract_size_features(logs["plan_step_log"]), "query_id")

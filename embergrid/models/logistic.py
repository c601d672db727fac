"""Base class for binary classifiers: training, persistence, scoring and AUC evaluation."""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import ClassVar, Self

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, exp, expr, lit

from embergrid.models.features import feature_array, linear_score, build_training_set
from embergrid.operators.quantiles import rank_values


@dataclass(frozen=True)
class LogisticModel(ABC):
    """Logistic regression that predicts the boolean label column named by `outcome` from `features`."""

    regression: LogisticRegressionModel
    outcome: ClassVar[str]

    @staticmethod
    @abstractmethod
    def features() -> list[Column]:
        """Return the feature expressions over an example's columns. They must never evaluate to null."""

    @classmethod
    def train(cls, examples_df: DataFrame) -> Self:
        """Fit the model on labelled examples."""
        features = cls.features()
        training_df = examples_df.select(
            feature_array(features).alias("features"),
            col(cls.outcome).cast("double").alias("label"),
            lit(1.0).alias("weight"),
        )
        estimator = LogisticRegression(
            weightCol="weight", regParam=1e-2, maxIter=20, tol=1e-4
        )
        return cls(
            estimator.fit(build_training_set(training_df, [0, 1], len(features)))
        )

    @classmethod
    def load(cls, path: str) -> Self:
        """Load a model written by `save`."""
        return cls(LogisticRegressionModel.load(path))

    def save(self, path: str) -> None:
        """Save the model to a new directory, so later data can be scored without retraining."""
        self.regression.save(path)

    def score(self, examples_df: DataFrame) -> DataFrame:
        """Add `risk`, the predicted probability of the positive class."""
        log_odds = linear_score(
            self.features(),
            self.regression.coefficients.toArray(),
            self.regression.intercept,
        )
        return examples_df.withColumn("risk", 1 / (1 + exp(-log_odds)))

    def ranking_quality(self, scored_df: DataFrame, period_column: str) -> DataFrame:
        """Compute ROC `auc` per period: the probability that a positive outranks a negative, counting ties as half."""
        ranked_df = rank_values(
            scored_df,
            [period_column],
            "risk",
            count_if(self.outcome).alias("n_positive"),
        )
        mann_whitney_u = "rank_sum - n_positive * (n_positive + 1) / 2"
        return (
            ranked_df.groupBy(period_column)
            .agg(
                F.sum("n_positive").alias("n_positive"),
                expr("sum(n_rows - n_positive) AS n_negative"),
                expr("sum(n_positive * (total_before + (n_rows + 1) / 2)) AS rank_sum"),
            )
            .withColumn(
                "auc", expr(f"try_divide({mann_whitney_u}, n_positive * n_negative)")
            )
            .drop("rank_sum")
        )

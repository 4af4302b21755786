"""Shared model training, persistence and scoring for the propensity jobs."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.operators.ordered import with_ntile
from martwright.session import create_local_df
from martwright.sources.tables import Warehouse

REGULARIZATION = 0.01
PRIOR_WEIGHT = 0.01


def new_model_path(warehouse: Warehouse, model_name: str) -> str:
    """Return a unique model path. Earlier models are retained so their scores can be explained."""
    return f"{warehouse.path}/models/{model_name}/{uuid.uuid4().hex[:12]}"


@dataclass(frozen=True)
class Propensity:
    """Logistic regression of the boolean column ``label`` on non-null numeric ``features``."""

    name: str
    entity: str
    features: Sequence[str]
    label: str

    def with_stable_features(self, examples: DataFrame, date_col: str) -> "Propensity":
        """Select features whose covariance with the label has a consistent sign over time.

        The training period is split at the median ``date_col`` and the halves are compared, so
        selection never uses scoring data. If no feature passes (e.g. with little history), all
        are retained.
        """
        is_late = (
            F.col(date_col) > examples.agg(F.percentile_approx(date_col, 0.5)).scalar()
        )
        label = F.col(self.label).cast("double")

        def is_stable(name: str) -> Column:
            halves = (F.col("_is_late") == half for half in (False, True))
            value = F.col(name).cast("double")
            early_cov, late_cov = (
                F.covar_pop(F.when(in_half, value), label) for in_half in halves
            )
            return early_cov * late_cov > 0

        stability = examples.withColumn("_is_late", is_late).agg(
            *map(is_stable, self.features)
        )
        stable_features = [
            name for name, passed in zip(self.features, stability.first()) if passed
        ]
        return replace(self, features=stable_features or self.features)

    def train(self, examples: DataFrame, warehouse: Warehouse) -> str:
        """Fit and save the model, and return its path.

        With few features, iteratively reweighted least squares (IRLS) converges in a few passes
        over the data, whereas a gradient method needs dozens. A weak prior of one example per class
        keeps the fit defined when a new product has only one observed class, or no data.
        """
        weighted_examples = examples.select(
            *[F.col(name).cast("double") for name in self.features],
            F.col(self.label).cast("double").alias("label"),
            F.lit(1.0).alias("weight"),
        )
        zero_features = [0.0] * len(self.features)
        prior = [(*zero_features, label, PRIOR_WEIGHT) for label in (0.0, 1.0)]
        regression = GeneralizedLinearRegression(
            family="binomial",
            regParam=REGULARIZATION,
            tol=1e-3,
            weightCol="weight",
            predictionCol="score",
        )
        assembler = VectorAssembler(inputCols=list(self.features), outputCol="features")
        training_set = weighted_examples.union(
            create_local_df(warehouse.spark, prior, weighted_examples.schema.toDDL())
        )
        path = new_model_path(warehouse, self.name)
        Pipeline(stages=[assembler, regression]).fit(training_set).save(path)
        return path

    def score(
        self,
        candidates: DataFrame,
        model_path: str,
        score_date: date,
        warehouse: Warehouse,
    ) -> DataFrame:
        """Add ``score`` and ``decile`` (1 is most likely), and overwrite that date's partition."""
        predictions = (
            PipelineModel.load(model_path).transform(candidates).drop("features")
        )
        scores = predictions.withColumns(
            {"score_date": F.lit(score_date), "model": F.lit(model_path)}
        )
        ranked = with_ntile(
            scores, "decile", ["score_date"], [F.desc("score"), self.entity], 10
        )
        table = warehouse.table(f"{self.name}_scores", partition_by="score_date")
        stored_scores = table.replace_partitions(ranked, [score_date]).read()
        return stored_scores.filter(F.col("score_date") == score_date)

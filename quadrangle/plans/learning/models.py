"""Train, save and load the supervised models.

A model is saved under ``<target>/models/<name>``. The table ``<target>/<name>_quality`` is written
last, and stores the model's holdout metrics together with the folder of the current version.
"""

import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadrangle.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

DEFAULT_SPLIT_DATE = date(2025, 3, 1)
"""Models train on events that start before the split date and score the rest."""

MAX_ITERATIONS = 5_000
"""Training stops at the convergence tolerance. Reaching this many iterations first is an error."""


@dataclass(frozen=True)
class SavedModel:
    """A model version: a fitted pipeline and the historical aggregates used for feature lookups.

    Scoring always reads the saved files, so a later run scores exactly as the training run did.
    """

    output: Warehouse
    name: str
    folder: str

    @classmethod
    def open(cls, warehouse: Warehouse, name: str, new: bool) -> "SavedModel":
        """Return an empty version for training if ``new`` is true, otherwise the current version."""
        if new:
            return cls(
                warehouse, name, f"{warehouse.root}/models/{name}/{uuid.uuid4().hex}"
            )
        return cls(
            warehouse,
            name,
            warehouse.files(f"{name}_quality").read().first()["model_folder"],
        )

    def keep_history(self, history: DataFrame) -> None:
        history.write.parquet(f"{self.folder}/history")

    def history(self) -> DataFrame:
        return self.output.spark.read.parquet(f"{self.folder}/history")

    def train(
        self,
        stages: list[Estimator | Transformer],
        train_df: DataFrame,
        **fallback_row: Column,
    ) -> None:
        """Fit the pipeline to convergence and save it. If ``train_df`` is empty, fit on ``fallback_row`` instead."""
        if train_df.isEmpty():
            log.warning(
                "%s has no training rows, so every prediction will be the same",
                self.name,
            )
            train_df = self.output.spark.range(1).withColumns(fallback_row)
        *feature_stages, estimator = stages
        pipeline = Pipeline(
            stages=[*feature_stages, estimator.setMaxIter(MAX_ITERATIONS)]
        ).fit(train_df)
        require_convergence(self.name, pipeline.stages[-1].summary.totalIterations)
        pipeline.save(f"{self.folder}/pipeline")

    def score(self, df: DataFrame) -> DataFrame:
        return PipelineModel.load(f"{self.folder}/pipeline").transform(df)

    def publish(self, metrics_df: DataFrame) -> None:
        """Make this the current version and record its single row of evaluation metrics."""
        report_metrics(
            self.output,
            self.name,
            metrics_df.withColumn("model_folder", F.lit(self.folder)),
        )


def require_convergence(name: str, iterations: int) -> None:
    if iterations >= MAX_ITERATIONS:
        raise RuntimeError(
            f"the {name} model did not converge in {MAX_ITERATIONS} iterations"
        )
    log.info("the %s model converged in %d iterations", name, iterations)


def report_metrics(warehouse: Warehouse, name: str, metrics_df: DataFrame) -> None:
    """Write and log a single row of evaluation metrics."""
    written_df = warehouse.files(f"{name}_quality").replace(metrics_df)
    if log.isEnabledFor(logging.INFO):
        log.info("%s quality: %s", name, written_df.first().asDict())


def to_numeric_array(features: Sequence[Column]) -> Column:
    """Combine numeric or boolean columns into an array of doubles, replacing nulls with 0."""
    return F.array(
        *(F.coalesce(feature.cast("double"), F.lit(0.0)) for feature in features)
    )


def feature_vector(features: Sequence[Column]) -> Column:
    return array_to_vector(to_numeric_array(features))

"""Rating prediction from feedback comment text."""

from datetime import date

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrangle.functions.campus import is_valid_rating
from quadrangle.functions.text import extract_words
from quadrangle.functions.times import midnight
from quadrangle.model.tables import HIGHEST_RATING, LOWEST_RATING
from quadrangle.operators.joins import lookup_join, filter_not_null
from quadrangle.plans.learning.models import DEFAULT_SPLIT_DATE, SavedModel
from quadrangle.sources.scratch import materialize_with_metrics
from quadrangle.sources.staged import Source, open_tables
from quadrangle.sources.warehouse import Warehouse

TOLERANCE = 1e-6

_WORD_BUCKETS = 1 << 15


def predict_rating_from_comment(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    split_date: date = DEFAULT_SPLIT_DATE,
    retrain: bool = True,
) -> DataFrame:
    """Predict feedback ratings from comment text alone, for events on or after ``split_date``.

    A large residual indicates a comment that is inconsistent with its rating. Trains a ridge regression
    on the hashed words of earlier events' comments, and saves it with its RMSE and that of a baseline
    that predicts the training mean. If ``retrain`` is false, the saved model is used instead.
    """
    tables = open_tables(spark, source)
    commented_feedback = tables["feedback"].filter(F.trim("comment") != "")
    is_training_example = F.col("is_past") & is_valid_rating()
    comments, training_stats = materialize_with_metrics(
        lookup_join(
            commented_feedback,
            filter_not_null(tables["campus_event"], "scheduled_start"),
            ["event_id"],
        ).select(
            "feedback_id",
            "rating",
            F.array_distinct(extract_words("comment")).alias("words"),
            (F.col("scheduled_start") < midnight(split_date)).alias("is_past"),
        ),
        training_mean=F.avg(F.when(is_training_example, F.col("rating"))),
    )
    model = SavedModel.open(Warehouse(spark, target), "comment_rating", new=retrain)
    if retrain:
        _train(model, comments.filter(is_training_example))
    clipped_prediction = F.least(
        F.greatest(F.col("prediction"), F.lit(LOWEST_RATING)), F.lit(HIGHEST_RATING)
    )
    scored = model.score(comments.filter(~F.col("is_past"))).select(
        "feedback_id", "rating", clipped_prediction.alias("predicted_rating")
    )
    if retrain:
        predictions = {
            "rmse": F.col("predicted_rating"),
            "baseline_rmse": F.lit(training_stats["training_mean"]),
        }
        rmse_exprs = (
            F.sqrt(F.avg((pred - F.col("rating")) ** 2)).alias(name)
            for name, pred in predictions.items()
        )
        metrics = scored.filter(is_valid_rating()).agg(
            F.count("*").alias("held_out"), *rmse_exprs
        )
        model.publish(metrics)
    return scored


def _train(model: SavedModel, examples: DataFrame) -> None:
    stages = [
        HashingTF(
            inputCol="words",
            outputCol="features",
            numFeatures=_WORD_BUCKETS,
            binary=True,
        ),
        LinearRegression(
            labelCol="rating", regParam=1e-3, standardization=False, tol=TOLERANCE
        ),
    ]
    midpoint_rating = (LOWEST_RATING + HIGHEST_RATING) / 2
    model.train(
        stages,
        examples,
        words=F.array().cast("array<string>"),
        rating=F.lit(midpoint_rating),
    )

"""Attendance probability prediction for tickets."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quadrangle.functions.campus import days_booked_ahead, has_status, is_attended
from quadrangle.functions.numbers import or_zero
from quadrangle.functions.times import midnight
from quadrangle.model.tables import TICKET_STATUSES
from quadrangle.operators.joins import lookup_join, filter_not_null
from quadrangle.plans.learning.models import (
    DEFAULT_SPLIT_DATE,
    SavedModel,
    to_numeric_array,
    feature_vector,
)
from quadrangle.sources.scratch import materialize
from quadrangle.sources.staged import Source, Tables, open_tables
from quadrangle.sources.warehouse import Warehouse

# Smoothing strength: at this many tickets, a student's history has the same weight as the prior.
_PRIOR_TICKETS = 6
# Number of score bins for the reported ROC AUC. Probabilities in the same bin are treated as ties.
_SCORE_LEVELS = 10_000


def predict_attendance(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    split_date: date = DEFAULT_SPLIT_DATE,
    settled_before: date = date(2025, 9, 1),
    retrain: bool = True,
) -> DataFrame:
    """Predict the attendance probability of each ticket for events on or after ``split_date``.

    Trains a logistic regression on earlier events, using lead time, price and the student's attendance
    history as features. The model is saved with its ROC AUC on the scored events that start before
    ``settled_before``. If ``retrain`` is false, the saved model is used instead.
    """
    tables = open_tables(spark, source)
    tickets = _label_tickets(tables, split_date, settled_before)
    model = SavedModel.open(Warehouse(spark, target), "attendance", new=retrain)
    if retrain:
        model.keep_history(_aggregate_student_history(tickets))
    enrolled = tables["student"].select("student_id", F.lit(True).alias("is_enrolled"))
    students = enrolled.join(model.history(), "student_id", "left")
    examples = lookup_join(tickets, students, ["student_id"], "left").withColumn(
        "numbers", to_numeric_array(_feature_columns())
    )
    if retrain:
        _train(model, filter_not_null(examples, "label").filter("period = 'past'"))

    scoring_df = examples.filter("period <> 'past'").withColumn(
        "features", array_to_vector(F.col("numbers"))
    )
    probability = vector_to_array(F.col("probability"))[1].alias("probability")
    scored = materialize(
        model.score(scoring_df).select(
            "registration_id", "event_id", probability, "label", "period"
        )
    )
    if retrain:
        model.publish(_quality(scored.filter("period = 'settled'")))
    return scored.drop("label", "period")


def _train(model: SavedModel, examples: DataFrame) -> None:
    """Train on deduplicated examples weighted by count.

    The features have low cardinality, so each iteration reads far fewer rows.
    """
    weighted_examples = materialize(examples.groupBy("numbers", "label").count())
    model.train(
        [LogisticRegression(weightCol="count", regParam=1e-4, tol=1e-4)],
        weighted_examples.withColumn("features", array_to_vector(F.col("numbers"))),
        features=feature_vector([F.lit(0)] * len(_feature_columns())),
        label=F.explode(F.lit([0, 1])),
        count=F.lit(1),
    )


def _label_tickets(tables: Tables, split_date: date, settled_before: date) -> DataFrame:
    """Return tickets for scheduled events with their ``period`` and ``label``, which is null for unknown statuses."""
    start = F.col("scheduled_start")
    period = (
        F.when(start < midnight(split_date), "past")
        .when(start < midnight(settled_before), "settled")
        .otherwise("open")
    )
    events = filter_not_null(tables["campus_event"], "scheduled_start").withColumn(
        "period", period
    )
    tickets = lookup_join(tables["registration"], events, ["event_id"])
    return tickets.withColumn(
        "label", F.when(has_status(*TICKET_STATUSES), is_attended().cast("int"))
    )


def _aggregate_student_history(tickets: DataFrame) -> DataFrame:
    past_tickets = filter_not_null(tickets, "student_id", "label").filter(
        F.col("period") == "past"
    )
    return past_tickets.groupBy("student_id").agg(
        F.count("*").alias("held"), F.sum("label").alias("used")
    )


def _feature_columns() -> list[Column]:
    # Exclude each training ticket from its student's history (leave-one-out) to avoid label leakage.
    training_label = F.when(F.col("period") == "past", F.col("label"))
    n_tickets = F.col("held") - training_label.isNotNull().cast("int")
    n_attended = F.col("used") - F.coalesce(training_label, F.lit(0))
    lead_days = days_booked_ahead()
    return [
        F.log1p(F.greatest(lead_days, F.lit(0))),
        F.log1p(F.greatest(-lead_days, F.lit(0))),
        lead_days.isNull(),
        F.col("price") > 0,
        F.col("is_enrolled"),
        n_tickets / (n_tickets + _PRIOR_TICKETS),
        (n_attended - n_tickets / 2) / (n_tickets + _PRIOR_TICKETS),
    ]


def _quality(scored: DataFrame) -> DataFrame:
    """Compute the ROC AUC from label counts in a fixed number of score bins."""
    score_bins = (
        filter_not_null(scored, "label")
        .groupBy(F.floor(F.col("probability") * _SCORE_LEVELS).alias("level"))
        .agg(
            F.sum("label").cast("double").alias("used"),
            F.sum(1 - F.col("label")).alias("unused"),
        )
        .withColumn(
            "outranked",
            F.sum("unused").over(Window.orderBy("level")) - F.col("unused") / 2,
        )
    )
    metrics = score_bins.agg(
        (F.sum("used") + F.sum("unused")).cast("bigint").alias("held_out"),
        F.try_divide(
            F.sum(F.col("used") * F.col("outranked")), F.sum("used") * F.sum("unused")
        ).alias("auc"),
    )
    return metrics.select(or_zero("held_out"), "auc")

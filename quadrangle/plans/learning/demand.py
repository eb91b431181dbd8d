"""Forecast ticket demand for an event from the features known at scheduling time."""

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrangle.functions.numbers import or_zero
from quadrangle.functions.times import midnight
from quadrangle.operators.joins import lookup_join, filter_not_null
from quadrangle.plans.facts import count_tickets
from quadrangle.plans.learning.models import (
    DEFAULT_SPLIT_DATE,
    SavedModel,
    feature_vector,
)
from quadrangle.sources.scratch import materialize
from quadrangle.sources.staged import Source, Tables, open_tables
from quadrangle.sources.warehouse import Warehouse

# Categorical columns (facets) that are target-encoded from past events.
_FACETS = ("organizer_id", "venue_id", "category_id", "org_type")
# Smoothing strength: at this many events, a facet value's history has the same weight as the global mean.
_PRIOR_EVENTS = 3
# Upper bound on the predicted ln(1 + tickets), so that extreme extrapolations stay finite.
_MAX_LABEL = 40.0


def forecast_event_demand(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    split_date: date = DEFAULT_SPLIT_DATE,
    settled_before: date = date(2025, 9, 1),
    retrain: bool = True,
) -> DataFrame:
    """Forecast the total registrations of each event starting on or after ``split_date``.

    Trains a linear regression of ln(1 + tickets) on earlier events, using venue capacity and the
    historical demand of the organizer, venue and category. The model is saved with its mean absolute
    error and that of a training-median baseline, both evaluated on the scored events that start before
    ``settled_before``. If ``retrain`` is false, the saved model is used instead.
    """
    events = materialize(_label_events(open_tables(spark, source), split_date))
    model = SavedModel.open(Warehouse(spark, target), "demand", new=retrain)
    if retrain:
        model.keep_history(_aggregate_facet_history(events.filter("is_past")))
    features_df = materialize(_with_features(events, model.history()))
    train_df = features_df.filter("is_past")
    if retrain:
        zero_vector = feature_vector([F.lit(0)] * len(_feature_columns()))
        model.train(
            [LinearRegression(regParam=1e-3)],
            train_df,
            features=zero_vector,
            label=F.lit(0.0),
        )
    clipped_prediction = F.least(
        F.greatest(F.col("prediction"), F.lit(0.0)), F.lit(_MAX_LABEL)
    )
    predictions = model.score(features_df.filter(~F.col("is_past"))).withColumn(
        "prediction", clipped_prediction
    )
    if retrain:
        median = F.lit(train_df.agg(F.percentile_approx("label", 0.5)).first()[0])
        metrics_df = predictions.filter(
            F.col("scheduled_start") < midnight(settled_before)
        ).agg(
            F.count("*").alias("held_out"),
            F.avg(F.abs(F.col("prediction") - F.col("label"))).alias("log_error"),
            F.avg(F.abs(median - F.col("label"))).alias("baseline_log_error"),
        )
        model.publish(metrics_df)
    return predictions.select(
        "event_id", F.expm1("prediction").alias("predicted_tickets")
    )


def _label_events(tables: Tables, split_date: date) -> DataFrame:
    events = filter_not_null(tables["campus_event"], "scheduled_start")
    events = events.join(count_tickets(tables["registration"]), "event_id", "left")
    events = lookup_join(
        events, tables["venue"].select("venue_id", "capacity"), ["venue_id"], "left"
    )
    events = lookup_join(
        events,
        tables["organizer"].select("organizer_id", "org_type"),
        ["organizer_id"],
        "left",
    )
    return events.select(
        "event_id",
        "scheduled_start",
        *(F.col(facet).cast("string") for facet in _FACETS),
        F.log1p(F.greatest("capacity", F.lit(0))).alias("seats"),
        F.log1p(or_zero("tickets")).alias("label"),
        (F.col("scheduled_start") < midnight(split_date)).alias("is_past"),
    )


def _aggregate_facet_history(past_events: DataFrame) -> DataFrame:
    """Count past events and sum their labels and seats for each facet and value."""
    stats = F.struct(
        F.count("*").alias("events"),
        *(F.sum(name).alias(name) for name in ("label", "seats")),
    )
    unpivoted_df = past_events.unpivot(
        ["label", "seats"], list(_FACETS), "facet", "value"
    )
    return (
        filter_not_null(unpivoted_df, "value")
        .groupBy("facet", "value")
        .agg(stats.alias("record"))
    )


def _with_features(events: DataFrame, history: DataFrame) -> DataFrame:
    for facet in _FACETS:
        facet_stats = history.filter(F.col("facet") == facet).select("value", "record")
        events = lookup_join(
            events, facet_stats.toDF(facet, f"{facet}_record"), [facet], "left"
        )
    features = feature_vector(_feature_columns()).alias("features")
    return events.select("event_id", "scheduled_start", "label", "is_past", features)


def _feature_columns() -> list[Column]:
    # Leave-one-out encoding: exclude each training event from its own facet statistics to avoid target leakage.
    is_train = F.col("is_past").cast("int")
    features = [F.col("seats"), F.col("seats") == 0]
    for facet in _FACETS:
        stats = F.col(f"{facet}_record")
        n_other_events = stats["events"] - is_train
        sums = (stats[name] - is_train * F.col(name) for name in ("label", "seats"))
        features += [
            total / (n_other_events + _PRIOR_EVENTS)
            for total in (n_other_events, *sums)
        ]
    return features

"""Survey answer aggregations. Duplicate responses are counted once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrangle.functions.answers import (
    QUESTIONS,
    VERDICT_QUESTION,
    get_answer,
    parse_answers,
)
from quadrangle.operators.joins import filter_not_null, with_group_totals
from quadrangle.plans.facts import EVENT_STUDENT_KEY, get_first_ratings
from quadrangle.sources.staged import Source, open_tables
from quadrangle.sources.warehouse import Warehouse


def survey_answer_counts(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Count answers per event and question, with each answer's share of the responses to that question.

    The flattened responses are written to ``<target>/survey_answers``. Responses that are not a JSON
    object are quarantined with their raw text in the ``readable=false`` partition.
    """
    responses = open_tables(spark, source)["survey_response"].distinct()
    parsed = F.col("parsed")
    flattened = responses.withColumn("parsed", parse_answers("answers")).select(
        "survey_id",
        *EVENT_STUDENT_KEY,
        *(get_answer(parsed, question).alias(question) for question in QUESTIONS),
        F.when(parsed.isNull(), F.col("answers")).alias("answers"),
        parsed.isNotNull().alias("readable"),
    )
    stored_responses = (
        Warehouse(spark, target)
        .files("survey_answers")
        .replace(flattened, ["readable"])
    )
    answers = stored_responses.filter("readable").unpivot(
        "event_id", list(QUESTIONS), "question", "answer"
    )
    counts = (
        filter_not_null(answers, "event_id", "answer")
        .groupBy("event_id", "question", "answer")
        .agg(F.count("*").alias("responses"))
    )
    with_totals = with_group_totals(
        counts, ["event_id", "question"], answered=F.sum("responses")
    )
    return with_totals.select(
        *counts.columns, (F.col("responses") / F.col("answered")).alias("share")
    )


def survey_rating_agreement(spark: SparkSession, source: Source) -> DataFrame:
    """Cross-tabulate each student's latest survey verdict on an event against their first rating of it."""
    tables = open_tables(spark, source)
    latest_verdicts = (
        filter_not_null(tables["survey_response"], *EVENT_STUDENT_KEY)
        .withColumn("parsed", parse_answers("answers"))
        .withColumn("verdict", get_answer(F.col("parsed"), VERDICT_QUESTION))
        .groupBy(*EVENT_STUDENT_KEY)
        .agg(F.max_by("verdict", "survey_id").alias("verdict"))
    )
    return (
        latest_verdicts.join(get_first_ratings(tables), list(EVENT_STUDENT_KEY), "left")
        .groupBy("verdict", "rating")
        .agg(F.count("*").alias("n_pairs"))
    )

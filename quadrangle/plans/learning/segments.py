"""Segment students by their event category preferences."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quadrangle.operators.joins import lookup_join, filter_not_null
from quadrangle.operators.ordering import number_rows
from quadrangle.plans.facts import filter_known_parents
from quadrangle.plans.learning.models import MAX_ITERATIONS, require_convergence
from quadrangle.sources.scratch import materialize_with_count
from quadrangle.sources.staged import Source, open_tables
from quadrangle.sources.warehouse import Warehouse


def student_segments(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    segments: int = 8,
    seed: int = 0
) -> DataFrame:
    """Cluster students with k-means on the share of their tickets in each category.

    Includes known students with a ticket for a known event that has a category. Training runs until the
    centroids converge. Each segment's size and centroid, one row per category, are written to
    ``<target>/student_segment_centres``.
    """
    tables = open_tables(spark, source)
    events = filter_not_null(tables["campus_event"], "category_id")
    category_index, n_categories = materialize_with_count(
        number_rows(
            events.select("category_id").distinct(), ["category_id"], "axis", start=0
        )
    )
    ticket_counts = (
        lookup_join(
            tables["registration"],
            lookup_join(events, category_index, ["category_id"]),
            ["event_id"],
        )
        .groupBy("student_id", "axis", "category_id")
        .count()
    )
    # The collected list is bounded at one entry per category, regardless of the student's ticket count.
    preferences = ticket_counts.groupBy("student_id").agg(
        F.sum("count").alias("tickets"),
        F.sort_array(F.collect_list(F.struct("axis", "category_id", "count"))).alias(
            "mix"
        ),
    )
    shares = F.transform("mix", lambda entry: entry["count"] / F.col("tickets"))
    features = _sparse_vector(n_categories, F.col("mix.axis"), shares)
    students, n_students = materialize_with_count(
        filter_known_parents(preferences, tables, "student").withColumn(
            "features", features
        )
    )
    if n_students:
        model = KMeans(
            k=segments,
            seed=seed,
            maxIter=MAX_ITERATIONS,
            tol=1e-9,
            predictionCol="segment",
        ).fit(students)
        require_convergence("segments", model.summary.numIter)
        students = model.transform(students)
    else:
        students = students.withColumn("segment", F.lit(0))
    Warehouse(spark, target).files("student_segment_centres").replace(
        _compute_centroids(students)
    )
    return students.select("student_id", "tickets", "segment")


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse ML vector in the JVM. Spark has no built-in function for this, but can parse one from JSON."""
    fields = {
        "type": F.lit(0),
        "size": F.lit(size),
        "indices": indices,
        "values": values,
    }
    vector = F.struct(*(value.alias(name) for name, value in fields.items())).alias(
        "vector"
    )
    return F.from_json(
        F.to_json(F.struct(vector)), StructType().add("vector", VectorUDT())
    )["vector"]


def _compute_centroids(students: DataFrame) -> DataFrame:
    segment_sizes = students.groupBy("segment").agg(F.count("*").alias("students"))
    return (
        students.select("segment", "tickets", F.inline("mix"))
        .groupBy("segment", "category_id")
        .agg(F.sum(F.col("count") / F.col("tickets")).alias("shares"))
        .join(segment_sizes, "segment")
        .select(
            "segment",
            "students",
            "category_id",
            (F.col("shares") / F.col("students")).alias("share"),
        )
    )

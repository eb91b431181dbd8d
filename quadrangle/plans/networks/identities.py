"""Identity resolution for student accounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrangle.functions.text import normalize_email
from quadrangle.operators.components import connected_components
from quadrangle.operators.joins import lookup_join, filter_not_null, with_group_totals
from quadrangle.plans.facts import filter_known_parents
from quadrangle.sources.staged import Source, open_tables


def attendee_identity_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster student accounts that are transitively linked by shared email addresses.

    Uses both account and ticket addresses. Returns every student with their cluster's smallest
    student id and its size; an unlinked student forms a singleton cluster.
    """
    tables = open_tables(spark, source)
    students = tables["student"].select("student_id", "email")
    tickets = filter_known_parents(
        filter_not_null(tables["registration"], "external_email"), tables, "student"
    )
    emails = students.union(tickets.select("student_id", "external_email"))
    student_addresses = filter_not_null(
        emails.select("student_id", normalize_email("email").alias("address")),
        "address",
    )
    # Link each user of an address to its smallest student id, so only one edge per user is needed.
    shared_addresses = (
        student_addresses.groupBy("address")
        .agg(
            F.min("student_id").alias("first_user"),
            F.max("student_id").alias("last_user"),
        )
        .filter(F.col("first_user") < F.col("last_user"))
    )
    edges = (
        lookup_join(student_addresses, shared_addresses, ["address"])
        .select("first_user", "student_id")
        .toDF("a", "b")
    )
    clusters = with_group_totals(
        connected_components(edges).withColumnRenamed("node", "student_id"),
        ["component"],
        cluster_id=F.min("student_id"),
        cluster_size=F.count("*"),
    )
    return students.join(clusters, "student_id", "left").select(
        "student_id",
        F.coalesce("cluster_id", "student_id").alias("cluster_id"),
        F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
    )

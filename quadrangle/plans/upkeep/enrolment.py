"""Academic year rollover: insert students, purge graduates, then insert more students."""

from pyspark.sql import DataFrame, SparkSession

from quadrangle.operators.duplicates import find_duplicate_keys
from quadrangle.operators.joins import union_all
from quadrangle.plans.intake.batches import ensure_stored
from quadrangle.plans.loading.related import insert_related
from quadrangle.plans.upkeep.accounts import has_graduated, purge_graduated_students
from quadrangle.sources.staged import Source, open_tables
from quadrangle.sources.warehouse import Warehouse


def append_after_purge(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    before_year: int = 2025,
) -> DataFrame:
    """Insert students, purge the graduates and insert again, without reusing any id.

    New students are the valid students in the next snapshot who are not already staged. Those who graduated before
    ``before_year`` are inserted before the purge and the rest after it. Each step commits independently and
    is idempotent. Returns each new student's assigned id and whether they are still stored.
    """
    staged = open_tables(spark, source)
    warehouse = Warehouse(spark, target)
    ensure_stored(warehouse, staged, "student")
    new_students = staged["next_student"].join(staged["student"], "student_id", "anti")
    is_graduate = has_graduated(before_year)

    alumni = insert_related(
        warehouse,
        {"student": new_students.filter(is_graduate)},
        f"alumni-{before_year}",
    )
    purge_graduated_students(spark, staged, warehouse.root, before_year=before_year)
    enrolled = insert_related(
        warehouse,
        {"student": new_students.filter(~is_graduate)},
        f"enrolled-{before_year}",
    )

    assigned_ids = alumni.union(enrolled).selectExpr(
        "supplied_id", "new_id AS student_id"
    )
    if not find_duplicate_keys(
        union_all([assigned_ids, staged["student"]]), ["student_id"]
    ).isEmpty():
        raise RuntimeError("a student id was issued twice")
    return (
        assigned_ids.join(
            new_students.selectExpr("student_id AS supplied_id", "year"), "supplied_id"
        )
        .join(
            warehouse["student"].selectExpr("student_id", "true AS is_stored"),
            "student_id",
            "left",
        )
        .selectExpr(
            "supplied_id", "student_id", "year", "is_stored IS NOT NULL AS still_stored"
        )
    )

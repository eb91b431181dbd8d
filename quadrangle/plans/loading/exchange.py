"""Import and export tables and reports as files for exchange with other offices."""

import logging
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrangle.model.tables import TABLES
from quadrangle.plans.reports.profile import build_student_profiles
from quadrangle.sources.csv_files import MALFORMED, read_csv, write_csv
from quadrangle.sources.folders import glob_paths, rename
from quadrangle.sources.staged import Source, open_tables
from quadrangle.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def import_csv(warehouse: Warehouse, table: str, folder: str) -> DataFrame:
    """Overwrite a table from CSV files, validating data types only.

    Records that do not match the declared types are quarantined with their raw text as the reason.
    """
    records = read_csv(warehouse.spark, folder, TABLES[table]).withColumnRenamed(
        MALFORMED, "reason"
    )
    rejection = F.when(F.col("reason").isNotNull(), "malformed")
    warehouse.replace(table, records.withColumn("rejection", rejection))
    if n_malformed := warehouse.quarantine(table).count():
        log.warning(
            "%d records in %s do not fit %s and are quarantined",
            n_malformed,
            folder,
            table,
        )
    return warehouse[table]


def load_events_from_files(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write the event table to CSV and load it back in a lossless round trip.

    Nulls, empty strings, line breaks, leading and trailing whitespace, and microseconds are all preserved.
    """
    warehouse = Warehouse(spark, target)
    folder = f"{warehouse.root}/campus_event_csv/{uuid.uuid4().hex}"
    write_csv(open_tables(spark, source)["campus_event"], folder)
    return import_csv(warehouse, "campus_event", folder)


def export_student_profiles(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Export student profiles partitioned by graduation year, and return counts per partition.

    ``<target>/student_profile_export`` is plain Parquet and contains only the current export. A new export is
    swapped in only once complete, and the previous one is archived under ``student_profile_archive``. Students
    with a null year get their own partition. All counts are computed by reading the exported files back.
    """
    root = Warehouse(spark, target).root
    profiles = build_student_profiles(open_tables(spark, source))
    export_path = f"{root}/student_profile_export"
    version_path = f"{root}/student_profile_archive/{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    profiles.write.parquet(f"{version_path}-new", partitionBy="year")
    if glob_paths(spark, export_path):
        rename(spark, export_path, f"{version_path}-replaced")
    rename(spark, f"{version_path}-new", export_path)
    exported_df = spark.read.schema(profiles.schema).parquet(export_path)
    return exported_df.groupBy("year").agg(
        F.count("*").alias("profile_rows"),
        F.count_distinct("student_id").alias("students"),
        F.count_distinct("registration_id").alias("tickets"),
        F.count("feedback_id").alias("rows_with_feedback"),
    )

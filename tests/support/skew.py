"""Measure task skew per job when individual hot keys account for a third of the rows.

    python -m tests.support.skew <staging dir> <new scratch dir> <keys|copies> [job ...]

The jobs run on a skewed copy of the tables with automatic broadcast joins disabled and Spark's size
thresholds scaled down, so that they are planned as on a cluster. For each job, one JSON line
reports the largest single-task share of a stage's shuffle read or join output rows, taken from
Spark's event log. Row totals below ``MIN_SHUFFLE_ROWS`` are ignored.
"""

import json
import re
import sys
from collections import defaultdict
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq

from quadrangle import build_session
from quadrangle.jobs import JOBS
from quadrangle.sources.staged import STAGED_SCHEMAS
from tests.support.compare import run_sql

MIN_SHUFFLE_ROWS = 15_000

_SPARK_CONF = {
    "spark.driver.memory": "8g",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.ui.showConsoleProgress": "false",
    "spark.eventLog.enabled": "true",
    "spark.eventLog.compress": "false",
    "spark.eventLog.rolling.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.shuffle.sort.bypassMergeThreshold": "0",
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
    "spark.shuffle.compress": "false",
}

_HOT_EVENT = {"event_id": "1"}
# Exclude the hot student from the largest events, where the profile's row count would grow quadratically.
_HOT_STUDENT = {"student_id": "if(event_id <= 2, student_id, 1)"}
_HOT_EMAIL = "'shared@campus.example'"
# Per table, the column overrides for the first and second of three hash buckets.
_HOT_KEYS = {
    "student": [{"email": _HOT_EMAIL, "name": "'Same Name'"}],
    "campus_event": [{"venue_id": "1", "organizer_id": "1", "category_id": "1"}],
    "event_assignment": [
        _HOT_EVENT,
        _HOT_STUDENT | {"coordinator_id": "1", "equipment_id": "1"},
    ],
    "registration": [_HOT_EVENT | {"external_email": _HOT_EMAIL}, _HOT_STUDENT],
    "feedback": [_HOT_EVENT, _HOT_STUDENT],
    "survey_response": [_HOT_EVENT, _HOT_STUDENT],
    "intake_line": [_HOT_EVENT | {"batch_id": "0"}, _HOT_STUDENT],
}
_MAX_FILES_PER_TABLE = 8


def _build_skewed_query(table: str, mode: str) -> str:
    first_column = STAGED_SCHEMAS[table].split()[0]
    bucket_expr = f"hash({'t' if table == 'event_assignment' else first_column}) % 3"
    if table not in _HOT_KEYS:
        return f"FROM {table}"
    if mode == "keys":
        replacements = [
            f"if({bucket_expr} = {bucket}, {value}, {column}) AS {column}"
            for bucket, overrides in enumerate(_HOT_KEYS[table])
            for column, value in overrides.items()
        ]
        return f"SELECT * REPLACE ({', '.join(replacements)}) FROM {table} t"
    # Replace a third of the rows with duplicates of one row, keeping the original IDs where they must be unique.
    if table in ("student", "campus_event"):
        return f"FROM {table}"
    preserve_id_clause = (
        f"REPLACE (t.{first_column} AS {first_column})"
        if table in ("registration", "feedback")
        else ""
    )
    return f"""
        FROM {table} t WHERE {bucket_expr} > 0 UNION ALL
        SELECT one.* {preserve_id_clause} FROM (FROM {table} t WHERE {bucket_expr} = 0) t,
            (FROM {table} WHERE event_id IS NOT NULL AND student_id IS NOT NULL ORDER BY ALL LIMIT 1) one
    """


def write_skewed_copy(source_dir: str, output_dir: Path, mode: str) -> None:
    for table in STAGED_SCHEMAS:
        skewed_table = run_sql(source_dir, _build_skewed_query(table, mode))
        (output_dir / f"{table}.parquet").mkdir(parents=True)
        for part in range(min(_MAX_FILES_PER_TABLE, skewed_table.num_rows)):
            part_rows = skewed_table.take(
                list(range(part, skewed_table.num_rows, _MAX_FILES_PER_TABLE))
            )
            pq.write_table(
                part_rows, output_dir / f"{table}.parquet" / f"part-{part}.parquet"
            )


def _join_output_metrics(plan: dict) -> Iterator[int]:
    if "Join" in plan["nodeName"]:
        yield from (
            metric["accumulatorId"]
            for metric in plan["metrics"]
            if metric["name"] == "number of output rows"
        )
    for child in plan["children"]:
        yield from _join_output_metrics(child)


def get_max_task_shares(event_log: Path) -> dict[str, tuple[float, int, int]]:
    """Return (max task share, total rows, stage ID) for each job's most skewed large shuffle read or post-shuffle join."""
    job_by_stage = {}
    task_row_counts = defaultdict(list)
    join_metric_ids = set()
    with event_log.open() as log_file:
        events = (
            json.loads(line)
            for line in log_file
            if re.search("JobStart|TaskEnd|Execution(Start|Update)", line[:99])
        )
        for event in events:
            if "sparkPlanInfo" in event:
                join_metric_ids.update(_join_output_metrics(event["sparkPlanInfo"]))
            elif "Stage IDs" in event:
                job_by_stage |= dict.fromkeys(
                    event["Stage IDs"], event["Properties"].get("skew.job")
                )
            elif "Task Metrics" in event:
                records_read = event["Task Metrics"]["Shuffle Read Metrics"][
                    "Total Records Read"
                ]
                task_row_counts[event["Stage ID"], "read"].append(records_read)
                for metric in event["Task Info"]["Accumulables"]:
                    if records_read and metric["ID"] in join_metric_ids:
                        task_row_counts[event["Stage ID"], metric["ID"]].append(
                            int(metric["Update"])
                        )
    max_shares = dict.fromkeys(job_by_stage.values(), (0.0, 0, 0))
    for (stage, _), counts in task_row_counts.items():
        if sum(counts) >= MIN_SHUFFLE_ROWS:
            job = job_by_stage[stage]
            max_shares[job] = max(
                max_shares[job],
                (round(max(counts) / sum(counts), 3), sum(counts), stage),
            )
    return max_shares


def main(source_dir: str, scratch_dir: str, mode: str, *jobs: str) -> None:
    tables_dir = Path(scratch_dir) / "tables"
    log_dir = Path(scratch_dir) / "events"
    log_dir.mkdir(parents=True)
    write_skewed_copy(source_dir, tables_dir, mode)
    path_conf = {
        "spark.eventLog.dir": str(log_dir),
        "spark.sql.warehouse.dir": f"{scratch_dir}/catalog",
    }
    spark = build_session("skew", "local[*]", _SPARK_CONF | path_conf)
    spark.sparkContext.setLogLevel("ERROR")

    def run_job(job: str) -> None:
        spark.sparkContext.setLocalProperty("skew.job", job)
        JOBS[job](spark, str(tables_dir)).write.format("noop").mode("append").save()

    with ThreadPoolExecutor(max_workers=4) as pool:
        list(pool.map(run_job, jobs or JOBS))
    spark.stop()
    for job, (share, row_count, stage) in get_max_task_shares(
        next(log_dir.glob("local-*"))
    ).items():
        print(
            json.dumps({"job": job, "share": share, "rows": row_count, "stage": stage})
        )


if __name__ == "__main__":
    main(*sys.argv[1:])

"""Tests that large tables are partitioned by key range and changes rewrite only the affected ranges."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quadrangle import StagedTables, Warehouse
from quadrangle.plans.editing.deletes import delete_rows
from quadrangle.plans.editing.updates import update_rows
from quadrangle.plans.loading.full_load import load_tables
from quadrangle.plans.loading.incremental import apply_snapshot
from quadrangle.plans.upkeep.compaction import compact
from quadrangle.sources.key_ranges import (
    partition_by_key_range,
    build_id_range_predicate,
)
from quadrangle.sources.warehouse import ROWS_PER_RANGE_SETTING, Change
from tests.support.compare import assert_rows, collect_sorted_rows, dump_warehouse
from tests.support.metrics import collect_plan_metrics
from tests.support.rows import parents, ticket

TICKETS = [
    ticket(key, 1, 1) for key in random.Random(3).sample(range(-500, 2_500), 1_000)
]


@pytest.fixture
def warehouse(spark, target, configure) -> Warehouse:
    configure({ROWS_PER_RANGE_SETTING: "100"})
    return Warehouse(spark, target)


def read_ids_by_key_range(warehouse: Warehouse) -> dict[str, list[int]]:
    """Return the registration IDs in each current partition of stored rows, in file order."""
    table_dir = Path(warehouse.root.removeprefix("file:"), "registration")
    return {
        partition: pq.read_table(
            table_dir / f"write_id={partition}", columns=["registration_id"]
        )[0].to_pylist()
        for partition in warehouse.files("registration").current_parts(
            "section=stored/*"
        )
    }


def test_single_row_change_rewrites_one_range_and_matches_full_load(
    spark, stage, warehouse, tmp_path
):
    updated_ticket = TICKETS[0] | {"ticket_status": "Cancelled"}
    old_snapshot, new_snapshot = (
        StagedTables(
            spark,
            stage(
                **parents(),
                registration=[first_ticket, *TICKETS[1:], ticket(9_000, 7, 1)],
            ),
        )
        for first_ticket in (TICKETS[0], updated_ticket)
    )
    load_tables(old_snapshot, warehouse, ["registration"])
    view = warehouse.register("registration")
    before = read_ids_by_key_range(warehouse)
    assert len(before) == 10 and sum(sorted(before.values()), []) == sorted(
        row["registration_id"] for row in TICKETS
    )

    assert apply_snapshot(warehouse, old_snapshot, new_snapshot).count() == 1
    after = read_ids_by_key_range(warehouse)
    (old_partition,), (new_partition,) = (
        before.keys() - after.keys(),
        after.keys() - before.keys(),
    )
    assert sorted(after[new_partition]) == before[old_partition]
    assert warehouse.files("registration").superseded_folders() == [
        warehouse.files("registration").path(old_partition)
    ]

    assert warehouse.files("registration").expire() == []
    reloaded = Warehouse(spark, tmp_path / "reloaded")
    load_tables(new_snapshot, reloaded, ["registration"])
    assert_rows(dump_warehouse(warehouse), dump_warehouse(reloaded))
    assert_rows(spark.table(view), reloaded["registration"])


def test_large_append_is_range_partitioned_and_edits_rewrite_only_affected_ranges(
    spark, stage, warehouse
):
    load_tables(StagedTables(spark, stage(**parents())), warehouse, ["registration"])
    warehouse.append(
        "registration", StagedTables(spark, stage(registration=TICKETS))["registration"]
    )
    before = read_ids_by_key_range(warehouse)
    assert (
        len(before) == 10 and not warehouse.files("registration").superseded_folders()
    )

    min_id_df, max_id_df = (
        spark.sql(f"SELECT {agg(agg(before.values()))} AS registration_id")
        for agg in (min, max)
    )
    assert (
        sum(
            collect_plan_metrics(
                warehouse.find("registration", min_id_df),
                "Scan parquet",
                "numOutputRows",
            )
        )
        <= 150
    )
    update_rows(
        warehouse, {"registration": min_id_df.selectExpr("*", "9 AS price")}, "one"
    )
    delete_rows(warehouse, {"registration": max_id_df}, "one")
    assert len(before.keys() & read_ids_by_key_range(warehouse).keys()) == 8
    assert_rows(
        warehouse["registration"].selectExpr("count(*)", "sum(price)"), [(999, 9)]
    )


def test_duplicate_keys_are_distributed_across_ranges(spark, stage, warehouse):
    single_row_df = StagedTables(spark, stage(registration=TICKETS[:1]))["registration"]
    warehouse.replace(
        "registration", spark.range(0, 4_000, 1, 8).crossJoin(single_row_df).drop("id")
    )
    assert max(map(len, read_ids_by_key_range(warehouse).values())) <= 1_000


def test_compaction_merges_patches_into_sorted_ranges_and_is_idempotent(
    spark, stage, warehouse
):
    load_tables(
        StagedTables(spark, stage(**parents(), registration=TICKETS)),
        warehouse,
        ["registration"],
    )
    delete_rows(
        warehouse,
        {"registration": warehouse["registration"].filter("registration_id > 2400")},
        "top",
    )
    before = collect_sorted_rows(dump_warehouse(warehouse))
    compact(warehouse, "registration", file_bytes=11_000)
    compacted = read_ids_by_key_range(warehouse)
    compact(warehouse, "registration", file_bytes=11_000)

    ids = sum(sorted(compacted.values()), [])
    assert (
        read_ids_by_key_range(warehouse) == compacted
        and 1 < len(compacted) <= 5
        and ids == sorted(ids)
    )
    assert_rows(dump_warehouse(warehouse), before)
    assert warehouse.highest_id("registration") == max(
        row["registration_id"] for row in TICKETS
    )


def test_id_range_predicate_covers_all_ids_with_bounded_range_count(spark):
    ids = spark.sql(
        f"SELECT explode(array(NULL, 5L, 9L, {-(2**63)}L, {2**63 - 1}L)) AS id"
    )
    assert (
        ids.filter(build_id_range_predicate(ids, "id")).count()
        == 5
        == spark.range(100).filter(build_id_range_predicate(ids, "id")).count()
    )
    assert (
        build_id_range_predicate(spark.range(0), "id") == "false"
        and build_id_range_predicate(spark.range(0, 1 << 40, 1 << 30), "id") == "true"
    )


def test_range_partitioning_evaluates_rows_once_when_keys_are_provided(spark):
    keys_df = spark.range(1_000).selectExpr("nullif(id, 0) AS id")
    udf_calls = spark.sparkContext.accumulator(0)
    df = keys_df.withColumn("costly", F.udf(lambda _: udf_calls.add(1), "int")("id"))
    partitioned_rows = partition_by_key_range(df, ["id"], 4, keys=keys_df).collect()
    assert [row.id for row in partitioned_rows] == [
        None,
        *range(1, 1_000),
    ] and udf_calls.value == 1_000
    assert all(
        200 < [row.key_range for row in partitioned_rows].count(range_id) < 300
        for range_id in range(4)
    )


@pytest.mark.parametrize("frequent", ["7", "NULL"])
def test_hot_key_is_distributed_across_ranges_when_keys_are_provided(spark, frequent):
    df = spark.range(0, 4_000, 1, 8).selectExpr(f"if(id % 4 = 0, id, {frequent}) AS id")
    range_ids = [
        row.key_range
        for row in partition_by_key_range(df, ["id"], 8, keys=df).collect()
    ]
    assert len(range_ids) == 4_000 and max(map(range_ids.count, range(8))) <= 1_200


@pytest.mark.parametrize("quarantined_id", [1, 9])
def test_large_patch_preserves_rows_in_other_partitions(
    spark, stage, warehouse, monkeypatch, quarantined_id
):
    monkeypatch.setattr("quadrangle.operators.joins.BROADCAST_ROWS", 0)
    tickets = [
        ticket(1, 1, 1),
        ticket(2, 1, 1),
        ticket(3, None, 1),
        ticket(quarantined_id, None, 1),
    ]
    df = StagedTables(spark, stage(registration=tickets))["registration"]
    warehouse.replace(
        "registration",
        df.selectExpr("*", "if(event_id IS NULL, 'invalid', NULL) AS rejection"),
    )
    matched_df = warehouse.find(
        "registration", spark.sql("SELECT explode(array(1, 3)) AS registration_id")
    )
    deletes_df = matched_df.filter("rejection IS NULL OR registration_id = 3")
    transaction = Change(warehouse)
    transaction.patch("registration", deletes_df, deletes_df.limit(0))
    transaction.commit()
    remaining_df = warehouse.contents("registration").select(
        "registration_id", "rejection"
    )
    assert_rows(remaining_df, [(2, None), (quarantined_id, "invalid")])

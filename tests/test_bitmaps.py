"""Tests for exact matching against large ID sets, both dense and sparse."""

import pytest

from quadrangle.operators.bloom import split_by_exact_keys
from tests.support.compare import assert_rows
from tests.support.metrics import collect_plan_metrics

IDS = [None, -(2**63), 2**63 - 1, 2**40, *range(-1_100, 1_100)]


@pytest.fixture(autouse=True)
def all_lists_are_long(monkeypatch):
    monkeypatch.setattr("quadrangle.operators.joins.BROADCAST_ROWS", 0)


def create_ids_df(spark, ids: list[int | None]):
    return spark.sql(
        f"SELECT explode(array({', '.join('NULL' if key is None else f'{key}L' for key in ids)})) AS id"
    )


@pytest.mark.parametrize("most_stretches", [1, 100])
@pytest.mark.parametrize("wanted", [IDS[::3] * 2, IDS[1:3] + IDS[5::7]])
def test_split_is_exact_for_arbitrary_ids(spark, monkeypatch, wanted, most_stretches):
    monkeypatch.setattr("quadrangle.operators.bitmaps.MAX_STRETCHES", most_stretches)
    matched_df, unmatched_df = split_by_exact_keys(
        create_ids_df(spark, IDS * 2), create_ids_df(spark, wanted), ["id"]
    )
    assert_rows(matched_df, [(key,) for key in IDS * 2 if key in wanted])
    assert_rows(unmatched_df, [(key,) for key in IDS * 2 if key not in wanted])


def test_matches_dense_ids_without_shuffling_input_rows(spark):
    for split_df in split_by_exact_keys(
        spark.range(20_000), spark.range(0, 20_000, 2), ["id"]
    ):
        assert (
            sum(collect_plan_metrics(split_df, "Exchange", "shuffleRecordsWritten"))
            < 200
        )
        assert split_df.count() == 10_000

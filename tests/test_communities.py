"""Tests that incremental edge count updates yield the same communities as a full recount in each iteration."""

import random

import pytest
from pyspark.sql import functions as F

from quadrangle.operators import communities
from quadrangle.operators.joins import with_group_totals
from quadrangle.sources.scratch import Generations, materialize
from tests.support.compare import assert_rows


@pytest.mark.parametrize("broadcast_rows", [1, 1_000])
def test_incremental_update_matches_full_recount(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr("quadrangle.operators.joins.BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(4)
    pairs = sorted({(rng.randrange(100), rng.randrange(150)) for _ in range(900)})
    memberships_df = spark.createDataFrame(pairs, ["set_id", "member"])
    edges_df = materialize(
        with_group_totals(memberships_df, ["member"], member_degree=F.count("*"))
    )
    set_degrees_df = edges_df.groupBy("set_id").agg(F.count("*").alias("degree"))
    before_df = set_degrees_df.selectExpr("*", "nullif(set_id % 7, 0) AS community")
    after_df = before_df.withColumn(
        "community",
        F.expr("if(set_id BETWEEN 1 AND 3, nullif(set_id * 2, 4), community)"),
    )

    with Generations() as scratch:
        incremental, baseline = (
            communities._BipartiteSide(
                name, "member", "set_id", edges_df, len(pairs), scratch
            )
            for name in "ab"
        )
        expected_df = baseline.choose(after_df)
        monkeypatch.setattr(communities, "EDGES_PER_SHARD", 5)
        assert not incremental.choose(before_df).exceptAll(expected_df).isEmpty()
        monkeypatch.setattr(
            incremental, "_count", lambda _: pytest.fail("all edges were counted again")
        )
        assert_rows(incremental.choose(after_df), expected_df)

"""Tests for candidate key and foreign key discovery against a brute-force search and the declared constraints."""

import random
from itertools import combinations

import pytest

from quadrangle.model.tables import FOREIGN_KEYS, TABLES
from quadrangle.operators import dependencies
from quadrangle.plans import integrity
from tests.support.compare import assert_rows


@pytest.mark.parametrize("threshold", [0, 0.2])
def test_minimal_keys_of_any_size_match_brute_force_search(
    spark, monkeypatch, threshold
):
    rng = random.Random(7)
    column_names = ["a", "B", "c.d", "é", "f g", "h", "number", "count"]
    cardinalities = [1, 2, 3, 5, 8, 20, 60, 100]
    rows = [
        tuple(
            rng.choice([None, *(f"{n:>{n}}" for n in range(1, size))])
            for size in cardinalities
        )
        for _ in range(200)
    ]
    minimal_keys = {}
    for columns in (
        subset for size in range(1, 9) for subset in combinations(range(8), size)
    ):
        duplicate_count = 200 - len({tuple(row[n] for n in columns) for row in rows})
        if duplicate_count <= 200 * threshold and not any(
            set(key) < set(columns) for key in minimal_keys
        ):
            minimal_keys[columns] = duplicate_count

    original_count = dependencies._LatticeSearch._count
    counted_sets = []
    monkeypatch.setattr(
        dependencies._LatticeSearch,
        "_count",
        lambda self, sets: counted_sets.extend(sets) or original_count(self, sets),
    )
    df = spark.createDataFrame(
        rows, ", ".join(f"`{name}` string" for name in column_names)
    )
    expected = [
        (
            "t",
            ",".join(sorted(column_names[n] for n in key)),
            200,
            duplicates,
            duplicates / 200,
        )
        for key, duplicates in minimal_keys.items()
    ]
    assert_rows(
        integrity.discover_keys(spark, {"t": df}, threshold=threshold), expected
    )
    assert len({len(key) for key in minimal_keys}) > 1 and len(counted_sets) < 2**8 / 3


def test_threshold_is_inclusive_and_types_must_match(spark):
    tables = {
        "parent": spark.range(20).selectExpr(
            "if(id < 2, NULL, id) AS key", "greatest(id, 2) AS blurred"
        ),
        "child": spark.range(21).selectExpr(
            "CASE id WHEN 0 THEN NULL WHEN 1 THEN 99 ELSE id % 9 + 2 END AS tied",
            "if(id < 2, 99L, 2L) AS over",
            "2 AS narrow",
            "bigint(NULL) AS blank",
        ),
        "nothing": spark.range(0),
    }
    assert_rows(
        integrity.discover_keys(spark, tables), [("parent", "key", 20, 1, 0.05)]
    )
    assert_rows(
        integrity.discover_references(spark, tables),
        [("child", "tied", "parent", "key", 20, 1, 0.05, 0.5)],
    )


def test_discovers_declared_keys_and_foreign_keys_in_sample_tables(spark, data_root):
    keys = integrity.discover_keys(spark, data_root / "sf0.01", threshold=0.1).collect()
    for spec in TABLES.values():
        discovered = [
            set(key.column_names.split(","))
            for key in keys
            if key.table_name == spec.name
        ]
        assert all(set(declared) in discovered for declared in spec.keys.values())
    references = {
        row[:4]
        for row in integrity.discover_references(spark, data_root / "sf0.01").collect()
    }
    assert references >= {
        (spec.name, field.name, field.parent, field.name)
        for spec, field in FOREIGN_KEYS
    }

"""Test JSON Schema keywords with values at and beyond their boundaries."""

import json

import pytest
from pyspark.sql import functions as F

from quadrangle.llm.argument_schemas import schema_violations

# Argument schema for a fictional booking tool.
BOOKING_SCHEMA = {
    "$defs": {"seat": {"type": "string", "pattern": r"^\d+[A-F]$"}},
    "properties": {
        "version": {"const": 2},
        "price": {"exclusiveMinimum": 0, "exclusiveMaximum": 100},
        "name": {"minLength": 2, "maxLength": 3},
        "seats": {
            "items": {"$ref": "#/$defs/seat"},
            "minItems": 1,
            "maxItems": 2,
            "uniqueItems": True,
        },
        "wish": {"anyOf": [{"$ref": "#/$defs/seat"}, {"type": "null"}]},
        "size": {"oneOf": [{"type": "integer"}, {"type": "number", "minimum": 10}]},
        "age": {"allOf": [{"type": "integer"}, {"minimum": 0}]},
        "extras": {
            "properties": {"note": {}},
            "additionalProperties": {"type": "boolean"},
        },
    },
}


def test_validates_keywords_at_boundary_values(spark):
    cases = [
        ({}, []),
        (
            {
                "version": 2,
                "price": 0.01,
                "name": "😀😀😀",
                "seats": ["1A", "12F"],
                "wish": None,
                "size": 3,
                "age": 0,
            },
            [],
        ),
        ({"wish": "3C", "size": 10.5, "extras": {"note": 1, "meal": True}}, []),
        ({"price": "0", "name": 1, "seats": "none", "extras": [1]}, []),
        ({"version": "2", "price": 0}, ["const $.version", "exclusiveMinimum $.price"]),
        ({"price": 100, "name": "a"}, ["exclusiveMaximum $.price", "minLength $.name"]),
        ({"name": "abcd", "seats": []}, ["maxLength $.name", "minItems $.seats"]),
        (
            {"seats": ["1A", "1A", "A1"]},
            ["maxItems $.seats", "pattern $.seats[]", "uniqueItems $.seats"],
        ),
        ({"wish": "window", "size": 10}, ["anyOf $.wish", "oneOf $.size"]),
        ({"size": 2.5, "age": -0.5}, ["oneOf $.size", "type $.age", "minimum $.age"]),
        ({"extras": {"meal": None}}, ["type $.extras.*"]),
    ]
    arguments_df = spark.createDataFrame(
        [(json.dumps(arguments),) for arguments, _ in cases], "text string"
    )
    actual = arguments_df.select(
        schema_violations(F.parse_json("text"), BOOKING_SCHEMA).alias("problems")
    ).collect()
    assert [row.problems for row in actual] == [violations for _, violations in cases]


@pytest.mark.parametrize("reference", ["#/$defs/tree", "#/$defs/missing"])
def test_rejects_recursive_and_unknown_references(spark, reference):
    schema = {"$defs": {"tree": {"items": {"$ref": "#/$defs/tree"}}}, "$ref": reference}
    with pytest.raises(ValueError, match="unknown or recursive"):
        schema_violations(F.col("arguments"), schema)

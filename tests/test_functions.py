"""Tests for type conversion, JSON parsing and exact ratios."""

import json
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quadrangle.functions.answers import QUESTIONS, get_answer, parse_answers
from quadrangle.functions.conversion import parse_text_sql
from quadrangle.functions.numbers import exact_ratio
from tests.support.messy import ANSWERS

CONVERSIONS = {
    "int": {
        " +04 ": 4,
        "-2147483648": -(2**31),
        "2147483648": None,
        "4.0": None,
        "4\n": None,
        "٣": None,
    },
    "decimal(5,2)": {
        "1.005": Decimal("1.01"),
        "-0.125": Decimal("-0.13"),
        "-0.004": Decimal("0.00"),
        ".5": Decimal("0.50"),
        "0" * 60 + "7.004" + "9" * 60: Decimal("7.00"),
        "999.995": None,
        "1e2": None,
        ".": None,
    },
    "date": {
        "2024-02-29 ": date(2024, 2, 29),
        "2025-02-29": None,
        "2025-9-01": None,
        "0000-01-01": None,
    },
    "timestamp_ntz": {
        "2025-03-09T02:30:00.25": datetime(2025, 3, 9, 2, 30, 0, 250000),
        "2025-03-09 24:00:00": None,
        "2025-03-09 23:59:60": None,
        "2025-03-09 10:00:00Z": None,
        "2025-03-09": None,
    },
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("sql_type", CONVERSIONS)
def test_text_parsing_accepts_only_valid_formats(spark, configure, sql_type, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    expected = CONVERSIONS[sql_type] | {"": None, " ": None, None: None}
    input_df = spark.createDataFrame([(text,) for text in expected], "text string")
    assert (
        dict(input_df.selectExpr("text", parse_text_sql("text", sql_type)).collect())
        == expected
    )


def parse_expected_answers(text: str | None) -> list | None:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        parsed = json.loads(text or "", parse_constant=reject_constant)
    except ValueError:
        return None
    if not isinstance(parsed, dict):
        return None
    values = (parsed.get(question) for question in QUESTIONS)
    return [
        value.strip(" ").lower() or None if isinstance(value, str) else None
        for value in values
    ]


def test_parse_answers_matches_strict_json_parser(spark):
    # Synthetic answers, plus variants corrupted by truncation or by deleting or inserting a character.
    valid_json = r'{"q1": "a\"b", "q2": [1, {"q3": "c"}], "x": -1.5e3, "q4":"\\"}'
    splits = [(valid_json[:i], valid_json[i:]) for i in range(len(valid_json) + 1)]
    texts = [
        *ANSWERS,
        json.dumps({"q1": 'long "quote" ' * 20_000}),
        *(head for head, _ in splits),
        *(head + tail[1:] for head, tail in splits),
        *(head + char + tail for head, tail in splits for char in '",\\]} 0'),
    ]
    parsed = F.col("parsed")
    actual_df = (
        spark.createDataFrame([(text,) for text in texts], "text string")
        .withColumn("parsed", parse_answers("text"))
        .select(
            "text",
            F.when(
                parsed.isNotNull(), F.array(*(get_answer(parsed, q) for q in QUESTIONS))
            ),
        )
    )
    assert dict(actual_df.collect()) == {
        text: parse_expected_answers(text) for text in texts
    }


def test_exact_ratio_distinguishes_fractions_beyond_double_precision(spark):
    n = 10**11
    assert (4 * n + 1) / n == (4 * n + 5) / (n + 1)
    fractions = [(4 * n + 1, n), (4 * n + 5, n + 1), (8 * n + 2, 2 * n)]
    sort_keys = (
        spark.range(1)
        .select([exact_ratio(F.lit(a), F.lit(b)) for a, b in fractions])
        .first()
    )
    assert sort_keys[1] < sort_keys[0] == sort_keys[2]

"""Test scatter-based fill-in-the-middle against per-document slicing, and check that it round-trips exactly."""

import hashlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quadrangle.llm.infilling import Sentinels, fill_in_middle, restore_text
from tests.llm.support import documents, table
from tests.support.compare import assert_rows

ADDED_COLUMNS = ["form", "prefix_chars", "middle_chars", "output"]
UNEVEN_SENTINELS = Sentinels("⟦before⟧", "<|gap|>", "\x00")


def build_expected_infill(
    doc_id: int | None, text: str | None, seed: int, sentinels: Sentinels
) -> tuple:
    text = text or ""
    digest = hashlib.sha256(
        f"{seed}:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    h1, h2, h3, h4 = (int(digest[start : start + 8], 16) for start in range(0, 32, 8))
    if not text or any(sentinel in text for sentinel in sentinels) or h3 % 100 >= 90:
        return doc_id, "plain", None, None, text, text
    middle_start, middle_end = sorted([h1 % (len(text) + 1), h2 % (len(text) + 1)])
    prefix, middle, suffix = map(
        "".join,
        zip(
            sentinels,
            [text[:middle_start], text[middle_start:middle_end], text[middle_end:]],
        ),
    )
    form, output = (
        ("spm", suffix + prefix + middle)
        if h4 % 100 < 20
        else ("psm", prefix + suffix + middle)
    )
    return doc_id, form, middle_start, middle_end - middle_start, output, text


@pytest.mark.parametrize(("seed", "marks"), [(1, Sentinels()), (7, UNEVEN_SENTINELS)])
def test_examples_match_reference_and_round_trip(spark, rng, seed, marks):
    alphabet = [
        "a",
        " ",
        "\n",
        "é",
        "語",
        "🎈",
        "e\u0301",
        "<",
        "P>",
        "<S",
        ">",
        "M",
        "⟦",
    ]
    rows = [
        (doc_id, "".join(rng.choices(alphabet, k=rng.choice([1, 2, 3, 40]))))
        for doc_id in range(-20, 1500)
    ]
    rows += [
        (2**62, "x🎈" * 900_000),
        (2**62 + 1, "y" * 3_000_000),
        (None, "no id"),
        (1, None),
        (2, ""),
        *rows[:5],
    ]
    rows += [(doc_id, f"a{sentinel}b") for doc_id, sentinel in enumerate(marks)]
    examples_df = fill_in_middle(documents(spark, rows), seed=seed, sentinels=marks)
    actual = examples_df.select(
        "doc_id", *ADDED_COLUMNS, restore_text(sentinels=marks)
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(
        build_expected_infill(*row, seed, marks) for row in rows
    )
    assert {row.form for row in actual} == {"plain", "psm", "spm"} and any(
        row.middle_chars == 0 for row in actual
    )


@pytest.mark.parametrize(
    ("percent", "spm_percent", "form"),
    [(0, 50, "plain"), (100, 0, "psm"), (100, 100, "spm")],
)
def test_rates_determine_output_form(spark, percent, spm_percent, form):
    docs_df = documents(spark, [(doc_id, "some text") for doc_id in range(300)])
    assert_rows(
        fill_in_middle(docs_df, percent=percent, spm_percent=spm_percent)
        .groupBy("form")
        .count(),
        [(form, 300)],
    )


def test_overwrites_output_columns_and_preserves_others(spark):
    docs_df = documents(spark, [(3, "text")]).withColumns(
        dict.fromkeys(ADDED_COLUMNS, F.lit("old"))
    )
    (example,) = fill_in_middle(docs_df).collect()
    assert list(example.asDict()) == docs_df.columns and example.start == "extra"
    assert (
        tuple(example[name] for name in ADDED_COLUMNS)
        == build_expected_infill(3, "text", 1, Sentinels())[1:5]
    )
    assert fill_in_middle(documents(spark, [])).select(restore_text()).collect() == []


def test_restore_text_returns_null_for_malformed_output(spark):
    # All but the first three cases are intentionally malformed.
    cases = [
        ("<P>a<S>c<M>b", "psm", "abc"),
        ("<S>c<P>a<M>b", "spm", "abc"),
        ("<P>a<S>c<M>b", "plain", "<P>a<S>c<M>b"),
        ("<P>a<S>c<M>b", "spm", None),
        ("<P>a<M>b<S>c", "psm", None),
        ("<P>a<S>c", "psm", None),
        ("<P>a<M>c", "psm", None),
        ("abc", "other", None),
        ("abc", None, None),
        (None, "plain", None),
    ]
    examples_df = table(
        spark, "output string, form string", [case[:2] for case in cases]
    )
    assert_rows(examples_df.select("output", "form", restore_text()), cases)


@pytest.mark.parametrize(
    "marks",
    [("<A>", "<A>", "|"), ("", "<A>", "|"), ("##", "<A>", "|"), ("ab", "bc", "|")],
)
def test_rejects_ambiguous_sentinels(spark, marks):
    with pytest.raises(ValueError, match="told apart"):
        fill_in_middle(documents(spark, []), sentinels=Sentinels(*marks))

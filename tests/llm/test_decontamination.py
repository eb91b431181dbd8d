"""Test the sketch-based search against a brute-force comparison of documents and benchmark items."""

import re
from fractions import Fraction

import pytest

from quadrangle.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.support import documents, generate_words, table
from tests.support.compare import assert_rows

ITEMS_SCHEMA = "item_id long, text string"


def get_shingles(text: str | None, width: int) -> set[tuple]:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return set(zip(*(words[offset:] for offset in range(width))))


@pytest.mark.parametrize(
    ("width", "threshold", "broadcast_bytes"), [(5, "0.8", 1 << 20), (3, "0.55", 0)]
)
def test_finds_all_contained_items_of_any_length(
    spark, rng, monkeypatch, configure, width, threshold, broadcast_bytes
):
    monkeypatch.setattr("quadrangle.llm.frames.BROADCAST_BYTES", broadcast_bytes)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    instruction = generate_words(rng, 12)
    passages = [
        generate_words(rng, n) for n in (1, 2, 3, 4, 5, 6, 9, 14, 19, 20, 35, 36, 300)
    ]
    passages += [instruction + generate_words(rng, n) for n in range(12)]
    texts = [instruction, generate_words(rng, 60_000) + passages[7]]
    for passage in passages:
        for fraction in (0.5, 0.7, 0.8, 0.86, 0.9, 1.0):
            prefix = passage[: round(fraction * len(passage))]
            texts += [
                generate_words(rng, 30) + prefix + generate_words(rng, 30),
                [f"{word.upper()},\n" for word in prefix],
            ]
    docs, items = (
        [(i, " ".join(words)) for i, words in enumerate(word_lists)]
        for word_lists in (texts, passages)
    )

    doc_shingles = {
        doc_id: set().union(*(get_shingles(text, n + 1) for n in range(width)))
        for doc_id, text in docs
    }
    overlaps = [
        (doc_id, item_id, len(item_shingles & doc_shingles[doc_id]), len(item_shingles))
        for item_id, text in items
        if (item_shingles := get_shingles(text, min(width, len(text.split()))))
        for doc_id in doc_shingles
    ]
    expected = [
        (*row, row[2] / row[3])
        for row in overlaps
        if Fraction(*row[2:]) >= Fraction(threshold)
    ]
    matches_df = find_contamination(
        documents(spark, docs),
        table(spark, ITEMS_SCHEMA, items),
        width,
        float(threshold),
    )
    assert_rows(matches_df.drop("fingerprint"), expected)


def test_handles_edge_case_rows_and_containment_at_threshold(spark):
    item = "a b c d e f g h i"
    at_threshold = "a b c d e f g h"
    below_threshold = "a b c d e f g"
    clean_rows = [(1, None), (2, ""), (3, below_threshold), (None, "who wrote Moby")]
    docs_df = documents(
        spark,
        [
            *clean_rows,
            (3, at_threshold),
            (3, at_threshold),
            (None, item),
            (4, "WHO wrote\nMoby-Dick"),
        ],
    )
    items_df = table(
        spark,
        ITEMS_SCHEMA,
        [
            (1, item),
            (1, item),
            (None, item),
            (2, None),
            (3, ""),
            (4, "Who wrote Moby Dick?"),
        ],
    )
    matches_df = find_contamination(docs_df, items_df).select(
        "doc_id", "item_id", "containment"
    )
    assert_rows(
        matches_df,
        [(3, 1, 0.8), (3, None, 0.8), (None, 1, 1.0), (None, None, 1.0), (4, 4, 1.0)],
    )
    clean_df = drop_contaminated(docs_df, items_df)
    assert clean_df.columns == docs_df.columns
    assert_rows(clean_df.select("doc_id", "text"), clean_rows)


def test_shared_instruction_does_not_cause_join_explosion(spark, rng, monkeypatch):
    instruction = generate_words(rng, 20)
    texts = [" ".join(instruction + generate_words(rng, 20)) for _ in range(300)]
    docs_df = documents(spark, enumerate(texts))
    items_df = table(spark, ITEMS_SCHEMA, enumerate(texts))
    original_join, joined_dfs = type(docs_df).join, []

    def record_join(*args, **kwargs):
        joined_dfs.append(original_join(*args, **kwargs))
        return joined_dfs[-1]

    monkeypatch.setattr(type(docs_df), "join", record_join)
    assert_rows(
        find_contamination(docs_df, items_df).select("doc_id", "item_id"),
        [(n, n) for n in range(300)],
    )
    assert max(df.count() for df in joined_dfs) <= 300 * 36


def test_handles_empty_documents_or_items(spark):
    rows = [(1, "a b c d e")]
    assert find_contamination(
        documents(spark, []), table(spark, ITEMS_SCHEMA, rows)
    ).isEmpty()
    assert (
        drop_contaminated(
            documents(spark, rows), table(spark, ITEMS_SCHEMA, [])
        ).count()
        == 1
    )

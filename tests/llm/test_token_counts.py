"""Test that incrementally updated token counts match a full re-encoding of the edited text."""

import base64
import os
from pathlib import Path

import pytest
import tiktoken

from quadrangle.llm import queries
from quadrangle.llm.corpus import read_table
from quadrangle.llm.secret_scan import mask_secrets
from quadrangle.llm.segment_tree import LEAF_CHARS, SegmentTree
from quadrangle.llm.token_counts import (
    DEFAULT_VOCABULARY,
    PRETOKEN_PATTERN,
    count_tokens,
    update_counts,
)
from tests.llm.support import documents, generate_words, read_rows, table
from tests.support.compare import assert_rows

EDITS_SCHEMA = "doc_id long, start long, end long, replacement string"


@pytest.fixture(scope="module")
def count():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY).read_bytes().splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    encoding = tiktoken.Encoding(
        "whole", pat_str=PRETOKEN_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: len(encoding.encode_ordinary(text))


def test_segment_tree_counts_are_exact_after_random_edits(count, rng, monkeypatch):
    monkeypatch.setattr("quadrangle.llm.segment_tree.LEAF_CHARS", 4)
    fragments = [" ", "  ", "\n", "\n\n", "\t", "\u00a0", "\x1c", "'", "'s", "'ll"]
    fragments += ["it", "the", "9", "25", "!", "é", "🎈", "字"]

    def generate_text(fragment_limit: int) -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(fragment_limit)))

    for _ in range(150):
        text = generate_text(60)
        tree = SegmentTree.encode(text, count)
        for _ in range(12):
            start = rng.randint(0, len(text))
            end = min(start + rng.choice([0, 1, 5, 500]), len(text))
            replacement = generate_text(rng.choice([1, 3, 40]))
            tree = SegmentTree(text, tree.char_sums, tree.token_sums)
            tree.replace(start, end, replacement, count)
            text = text[:start] + replacement + text[end:]
            assert (tree.text, tree.n_chars, tree.n_tokens) == (
                text,
                len(text),
                count(text),
            )


def test_updating_stored_tree_reencodes_only_near_edits(spark, count, rng, tmp_path):
    text = " ".join(generate_words(rng, 60_000))
    count_tokens(documents(spark, [(1, text), (2, "left alone")])).write.parquet(
        str(tmp_path / "counts")
    )
    edits_df = table(
        spark, EDITS_SCHEMA, [(1, 200_000, 200_003, "it's new"), (1, 7, 7, " \n")]
    )
    edited_row, unedited_row = (
        update_counts(spark.read.parquet(str(tmp_path / "counts")), edits_df)
        .orderBy("doc_id")
        .collect()
    )

    edited_text = text[:7] + " \n" + text[7:200_000] + "it's new" + text[200_003:]
    assert (edited_row.text, edited_row.n_tokens, edited_row.n_tokens_before) == (
        edited_text,
        count(edited_text),
        count(text),
    )
    assert 0 < edited_row.reencoded_chars < 5 * LEAF_CHARS
    assert (unedited_row.n_tokens, unedited_row.reencoded_chars) == (2, 0)


def test_missing_vocabulary_raises_descriptive_error(spark, monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="set TOKENIZER_DIR"):
        count_tokens(documents(spark, []))


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_handles_nulls_duplicates_and_invalid_edits(
    spark, count, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr("quadrangle.llm.token_counts.BROADCAST_BYTES", broadcast_bytes)
    docs = [
        (1, None),
        (2, None),
        (3, ""),
        (4, "one two three"),
        (4, "one two three"),
        (None, "no id"),
    ]
    edits = [
        (2, 0, 0, "filled"),
        (None, 0, 1, "x"),
        (3, None, 0, "x"),
        (3, 0, 1, "beyond"),
        (9, 0, 0, "nobody's"),
    ]
    edits += [
        (4, 0, 3, "1"),
        (4, 0, 3, "1"),
        (4, 0, 2, "tie"),
        (4, 2, 5, "overlap"),
        (4, 7, 13, None),
        (4, 5, 4, "x"),
    ]
    counts_df = count_tokens(documents(spark, docs), table(spark, EDITS_SCHEMA, edits))
    assert_rows(
        counts_df.select("doc_id", "text", "n_tokens", "n_edits", "n_skipped_edits"),
        [
            (1, None, 0, 0, 0),
            (2, "filled", 1, 1, 0),
            (3, "", 0, 0, 1),
            (None, "no id", 2, 0, 0),
        ]
        + [(4, "1 two", 2, 2, 2)] * 2,
    )
    assert count_tokens(documents(spark, []), table(spark, EDITS_SCHEMA, [])).isEmpty()


def test_counts_long_runs_without_split_points(spark, count):
    no_whitespace = "ab,9" * 40_000
    whitespace_run = " " * 1_500_000 + "end"
    counts_df = count_tokens(
        documents(spark, [(1, no_whitespace), (2, whitespace_run)])
    )
    assert_rows(
        counts_df.select("doc_id", "n_tokens"),
        [(1, count(no_whitespace)), (2, 1_500_000)],
    )


def test_query_counts_tokens_before_and_after_masking(spark, corpus, count):
    masked_texts = dict(
        mask_secrets(read_table(spark, corpus, "documents"))
        .select("doc_id", "text")
        .collect()
    )
    rows = read_rows(corpus, "documents", "doc_id", "text")
    expected = [
        (doc_id, count(text or ""), count(masked_texts[doc_id] or ""))
        for doc_id, text in rows
    ]
    assert any(before != after for _, before, after in expected)
    assert_rows(
        queries.token_counts(spark, corpus).select(
            "doc_id", "n_tokens", "n_tokens_masked"
        ),
        expected,
    )

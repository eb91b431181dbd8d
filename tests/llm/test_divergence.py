"""Test packed term counts against a Counter, and the sparse source audit against a dense reference."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quadrangle.llm.divergence import SCALE, audit_sources, smoothed_share
from quadrangle.llm.term_counts import partial_term_counts
from tests.llm.support import generate_words, table
from tests.support.compare import assert_rows

DOCUMENTS_SCHEMA = "text string, lang string, source string"


def tokenize(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def compute_expected_divergence(
    rows: list[tuple], min_documents: int, top_terms: int
) -> list[tuple]:
    docs = [(tokenize(text), lang or "", source or "") for text, lang, source in rows]
    expected = []
    for lang in {doc[1] for doc in docs}:
        lang_docs = [
            (terms, source) for terms, doc_lang, source in docs if doc_lang == lang
        ]
        vocabulary = [
            term
            for term, n in Counter(
                t for terms, _ in lang_docs for t in set(terms)
            ).items()
            if n >= min_documents
        ]
        counts = {source: Counter() for _, source in lang_docs} | {None: Counter()}
        for terms, source in lang_docs:
            counts[source].update(terms)
            counts[None].update(terms)
        totals = {
            source: sum(term_counts[term] + 1 for term in vocabulary)
            for source, term_counts in counts.items()
        }
        shares = {
            key: {
                t: 1 + SCALE * (counts[key][t] + 1) // totals[key] for t in vocabulary
            }
            for key in counts
        }
        overall_shares = shares.pop(None)
        for source, p in shares.items():
            other_shares = {other: q for other, q in shares.items() if other != source}
            scores_by_part = {
                "pair": {
                    other: sum((p[t] - q[t]) ** 2 // q[t] for t in vocabulary)
                    for other, q in other_shares.items()
                },
                "term": {
                    t: (p[t] - overall_shares[t]) ** 2 // overall_shares[t]
                    for t in vocabulary
                    if counts[source][t] and p[t] > overall_shares[t]
                },
            }
            for part, scores in scores_by_part.items():
                ranked = sorted(
                    scores.items(), key=lambda entry: (-entry[1], entry[0].encode())
                )
                ranked = ranked[:top_terms] if part == "term" else ranked
                expected += [
                    (lang, source, part, *entry, rank)
                    for rank, entry in enumerate(ranked, start=1)
                ]
    return expected


def generate_boundary_terms(rng: random.Random) -> list[str]:
    """Generate terms around each packing width boundary, with variants that differ only in the last character."""
    stems = [
        "x" * n for n in (0, 1, 4, 5, 6, 7, 8, 12, 14, 15, 16, 31, 32, 63, 64, 700)
    ]
    return [stem + suffix for stem in stems for suffix in "aZÉé語🎈￮"] + generate_words(
        rng, 40
    )


@pytest.mark.parametrize("held_bytes", [2_000, 1 << 20])
def test_term_counts_are_exact_for_all_widths(spark, rng, configure, held_bytes):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "17"})
    vocabulary = generate_boundary_terms(rng)
    separators = " \x00@[`{\x7f7_"
    texts = [
        "".join(
            term + rng.choice(separators) for term in rng.choices(vocabulary, k=30)
        )[:-1]
        for _ in range(400)
    ]
    texts += [None, "", "12 !", "q" * 3_000_000, "la " * 900_000]
    rows = [(rng.choice([5, 1 << 40, 0]), text) for text in texts]
    counts = Counter((group, term) for group, text in rows for term in tokenize(text))
    n_docs = Counter(
        (group, term) for group, text in rows for term in set(tokenize(text))
    )

    partial_counts_df = partial_term_counts(
        table(spark, "group long, text string", rows), held_bytes
    )
    assert_rows(
        partial_counts_df.groupBy("group", "term").sum("count", "n_docs"),
        [(*k, counts[k], n_docs[k]) for k in counts],
    )


@pytest.mark.parametrize(
    ("min_documents", "top_terms", "broadcast_bytes"), [(3, 200, 1 << 20), (12, 7, 0)]
)
def test_audit_matches_dense_reference(
    spark, rng, monkeypatch, configure, min_documents, top_terms, broadcast_bytes
):
    monkeypatch.setattr("quadrangle.llm.frames.BROADCAST_BYTES", broadcast_bytes)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    vocabulary = generate_boundary_terms(rng)
    terms_by_source = {
        source: rng.sample(vocabulary, 60)
        for source in ("web", "books", "Ünï", "", None, "￮", "🎈")
    }
    sources = rng.choices(list(terms_by_source), [20, 5, 3, 1, 1, 1, 1], k=500)
    langs = ["en", "en", "de", "", None]
    rows = [
        (
            " ".join(rng.choices(terms_by_source[source], k=12)),
            rng.choice(langs),
            source,
        )
        for source in sources
    ]
    rows += [
        (None, "en", "silent"),
        ("", "en", "mute"),
        ("once only", "fr", "web"),
        ("1 2", "fr", "books"),
        *rows[:30],
    ]
    rows += [("alone here", "es", "web")] * 3
    audit_df = audit_sources(
        table(spark, DOCUMENTS_SCHEMA, rows),
        min_documents=min_documents,
        top_terms=top_terms,
    )
    assert_rows(audit_df, compute_expected_divergence(rows, min_documents, top_terms))


def test_audit_matches_hand_computed_example_with_ties(spark):
    rows = (
        [("B a", "en", "left")] * 3
        + [("c", "en", "right")] * 3
        + [("rare", "en", "right")]
    )
    audit_df = (
        audit_sources(table(spark, DOCUMENTS_SCHEMA, rows))
        .filter("source = 'left'")
        .drop("lang", "source")
    )
    # The smoothed shares are 4/9, 4/9 and 1/9 for "left", 1/6, 1/6 and 4/6 for "right", and 1/3 each overall.
    expected_pair = ("pair", "right", 2 * 462_962_962 + 462_962_961, 1)
    assert_rows(
        audit_df,
        [expected_pair, ("term", "a", 37_037_036, 1), ("term", "b", 37_037_036, 2)],
    )


def test_smoothed_share_is_exact_when_product_exceeds_64_bits(spark):
    cases = [
        (count, 3 * count + 7)
        for count in (0, 9_223_372_034, 9_223_372_035, 9_223_372_036, 10**17 + 1)
    ]
    shares_df = table(spark, "n long, total long", cases).select(
        "n", smoothed_share(F.col("n"), F.col("total"))
    )
    assert_rows(
        shares_df, [(count, 1 + SCALE * (count + 1) // total) for count, total in cases]
    )


def test_empty_input_returns_no_rows(spark):
    assert audit_sources(table(spark, DOCUMENTS_SCHEMA, [])).collect() == []

"""Test that source weights meet their targets and that the sampled stream follows those weights."""

import math
import random
from collections import Counter
from itertools import product

import numpy as np
import pytest

from quadrangle.llm import queries
from quadrangle.llm.mixing import mix_sources, compute_source_weights
from tests.llm.support import read_rows, table
from tests.support.compare import assert_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
OPTIONS = {"block_documents": 10, "budget": 15_000}


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(2)
    sources = ["web"] * 900 + ["books"] * 200 + [None] * 90
    return [
        (doc_id, "word " * rng.randint(1, 20), source)
        for doc_id, source in enumerate(sources)
    ]


@pytest.fixture(scope="module")
def stream(spark, rows):
    return (
        mix_sources(table(spark, DOCUMENTS_SCHEMA, rows), **OPTIONS)
        .drop("document")
        .orderBy("position")
        .collect()
    )


@pytest.mark.parametrize(
    ("target_entropy", "max_repetition", "binding"),
    [(0.7, 50.0, "entropy"), (1.0, 3.0, "repetition"), (0.1, 4.0, None)],
)
def test_exponent_stops_at_first_binding_constraint(
    spark, target_entropy, max_repetition, binding
):
    token_counts = np.array([1_000, 9_000, 90_000, 900_000])
    totals_df = table(
        spark, "source_tokens long", [(n,) for n in token_counts.tolist()]
    )
    actual = (
        compute_source_weights(totals_df, None, target_entropy, max_repetition)
        .orderBy("source_tokens")
        .collect()
    )
    weights = np.array([row.weight for row in actual])
    exponent = actual[0].exponent
    entropy = -weights @ np.log(weights) / math.log(4)
    repetition = max(weights * token_counts.sum() / token_counts)

    assert (
        weights
        == pytest.approx(token_counts**exponent / (token_counts**exponent).sum())
        and repetition <= max_repetition
    )
    target_ratios = {
        "entropy": entropy / target_entropy,
        "repetition": repetition / max_repetition,
        None: exponent,
    }
    assert target_ratios[binding] == pytest.approx(1, abs=1e-5)


def test_each_source_fills_quota_with_full_epochs_of_shuffled_blocks(stream, rows):
    for source, n_docs in Counter(source for *_, source in rows).items():
        samples = [row for row in stream if row.source == source]
        quota = round(samples[0].weight * OPTIONS["budget"])
        lengths = np.array([row.n_tokens for row in samples])
        assert abs(lengths.sum() - quota) <= 10
        assert [row.position for row in samples] == pytest.approx(
            (lengths.cumsum() - lengths / 2) / quota
        )

        *full_epoch_sizes, _ = Counter(row.epoch for row in samples).values()
        assert set(full_epoch_sizes) <= {n_docs} and len(
            {(row.doc_id, row.epoch) for row in samples}
        ) == len(samples)

    small_source_rows = [row for row in stream if row.source is None]
    first_order, second_order = (
        list(
            dict.fromkeys(row.block for row in small_source_rows if row.epoch == epoch)
        )
        for epoch in (0, 1)
    )
    assert first_order != second_order and sorted(first_order) == sorted(second_order)


def test_stream_matches_block_by_block_reference(spark, rows, stream):
    def hash_keys(schema: str, keys: list[tuple]) -> dict[tuple, int]:
        return dict(
            spark.createDataFrame(keys, schema)
            .selectExpr("struct(*)", "xxhash64(0, *)")
            .collect()
        )

    rows_by_source = {
        source: [row for row in rows if row[2] == source] for *_, source in rows
    }
    token_counts = np.array(
        [
            sum(len(text.split()) for _, text, _ in source_rows)
            for source_rows in rows_by_source.values()
        ]
    )
    lower_bound, exponent = 0.0, 1.0
    for _ in range(21):
        weights = (
            token_counts ** (midpoint := (lower_bound + exponent) / 2)
            / (token_counts**midpoint).sum()
        )
        is_too_uniform = (
            -weights @ np.log(weights) >= 0.95 * math.log(3)
            or max(weights * OPTIONS["budget"] / token_counts) > 4
        )
        lower_bound, exponent = (
            (midpoint, exponent) if is_too_uniform else (lower_bound, midpoint)
        )

    doc_hashes = hash_keys("doc_id long, text string", [row[:2] for row in rows])
    block_hashes = hash_keys(
        "source string, epoch int, block long",
        list(product(rows_by_source, range(5), range(90))),
    )
    expected = []
    for (source, source_rows), weight in zip(
        rows_by_source.items(), token_counts**exponent / (token_counts**exponent).sum()
    ):
        quota, n_blocks, n_read = (
            round(weight * OPTIONS["budget"]),
            math.ceil(len(source_rows) / 10),
            0,
        )
        for epoch in range(5):
            keyed_rows = (
                (
                    block_hashes[source, epoch, doc_hashes[row[:2]] % n_blocks],
                    doc_hashes[row[:2]],
                    *row[:2],
                )
                for row in source_rows
            )
            for *_, doc_id, text in sorted(keyed_rows):
                n_read += (n_words := len(text.split()))
                expected += [(doc_id, epoch, (n_read - n_words / 2) / quota)] * (
                    n_read - n_words / 2 < quota
                )
    assert_rows([(row.doc_id, row.epoch, row.position) for row in stream], expected)
    assert_rows(
        mix_sources(
            table(spark, DOCUMENTS_SCHEMA, rows), with_documents=False, **OPTIONS
        ),
        stream,
    )


def test_stream_is_independent_of_partitioning(spark, stream, rows, many_partitions):
    assert_rows(
        mix_sources(table(spark, DOCUMENTS_SCHEMA, reversed(rows)), **OPTIONS).drop(
            "document"
        ),
        stream,
    )


def test_handles_edge_case_rows(spark):
    nonempty_rows = [
        (1, "a b", None),
        (1, "a b", None),
        (None, "c", None),
        (2, "long " * 400_000, None),
    ]
    docs_df = table(
        spark,
        DOCUMENTS_SCHEMA,
        [*nonempty_rows, (3, None, None), (4, "", "silent"), (5, " \n", "silent")],
    )
    stream_df = mix_sources(docs_df).select(
        "doc_id", "n_tokens", "epoch", "document.epoch"
    )
    assert_rows(
        stream_df.toDF("id", "n", "epoch", "own"),
        [(doc_id, len(text.split()), 0, "extra") for doc_id, text, _ in nonempty_rows],
    )
    assert mix_sources(table(spark, DOCUMENTS_SCHEMA, [])).isEmpty()
    with pytest.raises(ValueError, match="repeat the whole corpus"):
        mix_sources(docs_df, budget=10**7)


def test_query_token_count_approximates_corpus_word_count(spark, corpus):
    n_words = sum(
        len((text or "").split()) for (text,) in read_rows(corpus, "documents", "text")
    )
    assert queries.source_mix(spark, corpus).groupBy().sum("n_tokens").first()[
        0
    ] == pytest.approx(n_words, rel=0.02)

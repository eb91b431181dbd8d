"""Test the prefix-filtered Jaccard similarity join against a brute-force all-pairs comparison."""

import random
import re
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from quadrangle.llm import jaccard
from quadrangle.llm.jaccard import (
    drop_near_duplicates,
    find_jaccard_groups,
    find_jaccard_links,
)
from tests.llm.support import documents, find_connected_components, generate_words
from tests.support.compare import assert_rows

SMALL_SHARD_OPTIONS = {"chunk_bytes": 10_000, "postings_per_shard": 5}


@pytest.fixture(scope="module")
def texts() -> list[str]:
    """Generate chains of near-duplicates with similarities around the thresholds, plus boilerplate-heavy texts."""
    rng = random.Random(4)
    boilerplate = generate_words(rng, 70)
    word_lists = [generate_words(rng, n) for n in (8, 30, 60, 120, 200)] + [
        boilerplate + generate_words(rng, n) for n in range(0, 40, 2)
    ]
    for _ in range(250):
        words = list(rng.choice(word_lists))
        start = rng.randint(0, len(words))
        words[start : start + rng.randrange(4)] = generate_words(rng, rng.randint(1, 3))
        word_lists.append(words)
    return [" ".join(words) for words in rng.sample(word_lists, len(word_lists))]


def find_similar_pairs(texts: list[str], width: int, threshold: str) -> list[tuple]:
    word_lists = [re.findall(r"[^ \t-\r]+", text) for text in texts]
    shingles = [
        {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, 1))
        }
        for words in word_lists
    ]
    scored_pairs = (
        (a, b, Fraction(len(shingles[a] & shingles[b]), len(shingles[a] | shingles[b])))
        for a, b in combinations(range(len(shingles)), 2)
    )
    return [
        (a, b, float(similarity))
        for a, b, similarity in scored_pairs
        if similarity >= Fraction(threshold)
    ]


@pytest.mark.parametrize(
    ("width", "threshold", "n_orders"), [(5, "0.8", 3), (2, "0.9", 1)]
)
def test_finds_all_similar_pairs(spark, texts, width, threshold, n_orders):
    docs_df = documents(spark, [*enumerate(texts), (1000, texts[7])])
    links_df, members_df = find_jaccard_links(
        docs_df, width, float(threshold), n_orders=n_orders, **SMALL_SHARD_OPTIONS
    )
    assert_rows(links_df, find_similar_pairs(texts, width, threshold))
    assert_rows(
        members_df.drop("n_shingles"), [*((n, n) for n in range(len(texts))), (1000, 7)]
    )


def test_groups_match_connected_components(spark, texts, many_partitions):
    components = find_connected_components(
        range(len(texts)), [link[:2] for link in find_similar_pairs(texts, 4, "0.85")]
    )
    groups_df = find_jaccard_groups(
        documents(spark, enumerate(texts)), 4, 0.85, **SMALL_SHARD_OPTIONS
    )
    assert_rows(
        groups_df.select("doc_id", "component_id"),
        [(n, min(component)) for n, component in components.items()],
    )


def test_large_near_duplicate_group_avoids_all_pairs_comparison(
    spark, rng, monkeypatch
):
    original_verified = jaccard._SimilarityJoin.verified
    pair_counts = []

    def record_pair_count(join, pairs_df):
        pair_counts.append(pairs_df.count())
        return original_verified(join, pairs_df)

    monkeypatch.setattr(jaccard._SimilarityJoin, "verified", record_pair_count)
    base_text = " ".join(generate_words(rng, 80))
    groups_df = find_jaccard_groups(
        documents(spark, [(n, f"{base_text} copy {n}") for n in range(2_000)])
    )
    assert_rows(groups_df.groupBy("component_id").count(), [(0, 2_000)])
    assert sum(pair_counts) < 2 * 2_000


@pytest.fixture
def meetings(monkeypatch) -> list[list[int]]:
    """Record the per-task pair counts, before filtering, for each step that joins postings."""
    original_candidates = jaccard._SimilarityJoin._candidates
    pair_counts_by_step = []

    def record_pair_counts(join, pairs_df):
        pair_counts_by_step.append(
            [
                row["count"]
                for row in pairs_df.groupBy(F.spark_partition_id()).count().collect()
            ]
        )
        return original_candidates(join, pairs_df)

    monkeypatch.setattr(jaccard._SimilarityJoin, "_candidates", record_pair_counts)
    return pair_counts_by_step


def test_shared_template_does_not_cause_join_explosion(spark, rng, meetings):
    template = generate_words(rng, 183)
    pages = [(n, " ".join(template + generate_words(rng, 20))) for n in range(1_000)]
    assert (
        find_jaccard_groups(documents(spark, pages), 4, 0.85)
        .filter("component_id = doc_id")
        .count()
        == 1_000
    )
    n_leader_pairs, n_cross_group_pairs = map(sum, meetings)
    assert n_leader_pairs <= 12 * 1_000 and n_cross_group_pairs == 0


def test_skewed_shingle_is_sharded_across_tasks(spark, meetings):
    # Every text has the same two shingles, so its prefix contains only one.
    docs_df = documents(spark, [(n, "a b c d e f" + " " * n) for n in range(200)])
    assert (
        find_jaccard_links(docs_df, **SMALL_SHARD_OPTIONS)[0].count() == 200 * 199 // 2
    )
    (pairs_per_task,) = meetings
    assert max(pairs_per_task) < sum(pairs_per_task) / 3


def test_handles_edge_case_texts_and_similarity_at_threshold(spark, rng):
    long_doc_words = generate_words(rng, 100_000)
    boundary_words = generate_words(rng, 23)
    cases = [
        (1, None, 0, 1),
        (2, "", 0, 2),
        (3, " \t\x0b\r\n", 0, 3),
        (5, "Two  WORDS\n", 1, 4),
        (4, "two\x0cwords", 1, 4),
        (4, "two\x0cwords", 1, 4),
        (None, "two words", 1, 4),
        (None, "two\u00a0words", 1, None),
        (6, "É", 1, 6),
        (7, "é", 1, 7),
        (8, "la la la", 1, 8),
        (9, "la la la la la", 1, 9),
        (10, " ".join(boundary_words), 20, 10),
        (11, " ".join(boundary_words[:20]), 17, 10),
        (12, " ".join(boundary_words[4:]), 16, 12),
        (13, " ".join(long_doc_words), 99_997, 13),
        (14, " ".join(long_doc_words[:90_000]), 89_997, 13),
        (
            15,
            " ".join(long_doc_words[:80_000] + generate_words(rng, 20_000)),
            99_997,
            15,
        ),
    ]
    groups_df = find_jaccard_groups(
        documents(spark, [case[:2] for case in cases]), 4, 0.85
    )
    assert_rows(
        groups_df.drop("fingerprint"),
        [(doc_id, *expected) for doc_id, _, *expected in cases],
    )


def test_deduplication_keeps_one_row_per_group(spark):
    expected = [
        (1, None),
        (2, ""),
        (2, ""),
        (3, "twice"),
        (4, "copied"),
        (5, "reused id"),
        (None, "unique"),
    ]
    docs_df = documents(
        spark, [*expected, (3, "twice"), (5, "COPIED"), (None, "copied")]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows(deduplicated_df.select("doc_id", "text"), expected)


def test_empty_input_returns_no_groups(spark):
    assert find_jaccard_groups(documents(spark, [])).isEmpty()

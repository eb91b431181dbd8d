"""Test the ordinal model on known parameters, synthetic grades and held-out labels. The insults are made up."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from quadrangle.llm import queries
from quadrangle.llm.corpus import read_table
from quadrangle.llm.ordinal import TrainingExamples, fit_cumulative_link
from quadrangle.llm.toxicity import SeverityModel, fit_severity, score_severity
from quadrangle.operators.joins import union_all
from quadrangle.operators.parallel import map_concurrently
from tests.llm.support import documents, generate_words, read_rows, table
from tests.support.compare import assert_rows

GRADES_SCHEMA = "doc_id long, grade int"
INSULTS_BY_GRADE = {
    0: [],
    1: ["zquib"],
    3: ["zquib", "vorx"],
    4: ["zquib", "vorx", "jyzzle"],
}


def generate_graded_texts(
    rng: random.Random, n_texts: int
) -> list[tuple[int, str, int]]:
    grades = rng.choices(list(INSULTS_BY_GRADE), k=n_texts)
    return [
        (doc_id, " ".join(generate_words(rng, 30) + INSULTS_BY_GRADE[grade]), grade)
        for doc_id, grade in enumerate(grades)
    ]


def compute_feature_values(words: list[str]) -> dict[int, float]:
    def hash_feature(term: str, multiplier: int) -> int:
        return xxhash.xxh3_64_intdigest(term.encode()) * multiplier % 2**64 >> 24

    prefix_hashes = (
        hash_feature(word[:length], 2 * length + 1)
        for word in words
        for length in (3, 5, 7)
    )
    counts = Counter([*(hash_feature(word, 1) for word in words), *prefix_hashes])
    return {
        feature: (count / len(words)) ** (1 / 3) for feature, count in counts.items()
    }


def expected_severity(text: str, model: SeverityModel, window: int) -> float:
    words = re.findall(r"[^\W_]+", text.lower())
    weights = dict(zip(model.features, model.weights))
    last_start = max(len(words) - window, 0)
    window_features = (
        compute_feature_values(words[start : start + window])
        for start in [*range(0, last_start, window // 2), last_start]
    )
    max_score = max(
        sum(weights.get(feature, 0) * value for feature, value in values.items())
        for values in window_features
    )
    grade_steps = zip(model.grades, model.grades[1:], model.thresholds)
    return model.grades[0] + sum(
        (high - low) / (1 + math.exp(threshold - max_score))
        for low, high, threshold in grade_steps
    )


@pytest.fixture(scope="module")
def model(spark) -> SeverityModel:
    rows = generate_graded_texts(random.Random(1), 400)
    docs = [(doc_id, text) for doc_id, text, _ in rows] + [
        (None, "zquib"),
        (900, None),
        (901, ""),
        (902, "zquib"),
    ]
    grades = [(doc_id, grade) for doc_id, _, grade in rows] + [
        (None, 0),
        (900, 0),
        (901, 0),
        (902, None),
        (903, 1),
    ]
    return fit_severity(
        documents(spark, docs + docs[:9]),
        table(spark, GRADES_SCHEMA, grades + grades[:9]),
        examples_per_grade=60,
    )


def test_fit_recovers_known_weights_and_thresholds():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(20_000, 3))
    weights = [1.5, -1.0, 0.0]
    thresholds = [-1.0, 0.5, 2.0]
    levels = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    rows, columns = np.nonzero(features)
    fitted = fit_cumulative_link(
        TrainingExamples(rows, columns, features.ravel(), levels, np.ones(len(levels))),
        3,
        1e-6,
    )
    assert np.concatenate(fitted[:2]) == pytest.approx(weights + thresholds, abs=0.06)


def test_expected_severity_approximates_grades_of_unseen_texts(spark, model, rng):
    assert model.grades == list(INSULTS_BY_GRADE) and model.thresholds == sorted(
        model.thresholds
    )
    scored_rows = score_severity(
        table(
            spark,
            "doc_id long, text string, grade int",
            generate_graded_texts(rng, 100),
        ),
        model,
    ).collect()
    assert all(
        abs(row.expected_severity - row.grade) < 0.5 and row.toxic == (row.grade > 0)
        for row in scored_rows
    )
    assert all(sum(row.grade_probabilities) == pytest.approx(1) for row in scored_rows)


@pytest.mark.parametrize("window", [2, 10, 160])
def test_scores_match_maximum_over_sliding_windows(spark, model, rng, window):
    vocabulary = [*generate_words(rng, 30), "Zquib,", "vorxes", "jyzzle!", "ÉTÉ", "--"]
    texts = [
        " ".join(rng.choices(vocabulary, k=n_words))
        for n_words in [*range(40), 159, 160, 161, 239, 240, 241, 1_000] * 3
    ]
    scored_df = score_severity(
        documents(spark, enumerate(texts)), model, window_words=window
    )
    expected = [expected_severity(text, model, window) for text in texts]
    assert [
        row.expected_severity for row in scored_df.orderBy("doc_id").collect()
    ] == pytest.approx(expected)


def test_working_set_fit_converges_to_full_feature_fit(spark, rng, monkeypatch):
    monkeypatch.setattr("quadrangle.llm.toxicity._FIRST_WORKING_SET", 8)
    vocabulary = generate_words(rng, 300)
    texts = [rng.choices(vocabulary, k=20) for _ in range(600)]
    levels = np.array(
        [
            min(len(set(words) & set(vocabulary[:12])) + (rng.random() < 0.1), 2)
            for words in texts
        ]
    )
    docs_df = documents(
        spark, [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]
    )
    working_set_fit = fit_severity(
        docs_df,
        table(spark, GRADES_SCHEMA, enumerate(levels.tolist())),
        penalty=0.5,
        lasso=1 / 600,
    )

    sparse_entries = [
        (row, *entry)
        for row, words in enumerate(texts)
        for entry in compute_feature_values(words).items()
    ]
    rows, features, values = map(np.array, zip(*sparse_entries))
    features, columns = np.unique(features, return_inverse=True)
    toxic_counts, clean_counts = (
        np.bincount(columns, class_mask[rows]) / class_mask.mean()
        for class_mask in (levels > 0, levels == 0)
    )
    prior = math.sqrt(len(texts)) / 10
    feature_scales = (
        np.maximum(np.log((toxic_counts + prior) / (clean_counts + prior)), 0) ** 2
    )
    examples = TrainingExamples(
        rows, columns, values * feature_scales[columns], levels, np.ones(len(levels))
    )
    full_fit = fit_cumulative_link(examples, len(features), penalty=0.5, lasso=1.0)

    weights = dict(zip(working_set_fit.features, working_set_fit.weights))
    assert len(weights) > 8 and working_set_fit.thresholds == pytest.approx(
        full_fit.thresholds, abs=0.01
    )
    assert [weights.get(feature, 0) for feature in features] == pytest.approx(
        full_fit.weights * feature_scales, abs=0.02
    )


def test_probability_of_exactly_half_is_not_toxic(spark):
    scored_df = score_severity(
        documents(spark, [(1, "anything")]), SeverityModel([0, 1], [0.0], [], [])
    )
    assert_rows(scored_df.select("toxic_probability", "toxic"), [(0.5, False)])


def test_edge_case_rows_are_scored_independently_without_truncation(spark, model):
    text_with_toxic_suffix = "calm " * 500_000 + "ZQUIB,vorx! " * 30_000
    rows = [
        (1, None),
        (2, ""),
        (None, "?!"),
        (3, text_with_toxic_suffix),
        (4, "Vorx zquib."),
        (4, "Vorx zquib."),
    ]
    expected = [(1, False), (2, False), (None, False), (3, True), (4, True), (4, True)]
    assert_rows(
        score_severity(documents(spark, rows), model).select("doc_id", "toxic"),
        expected,
    )
    assert score_severity(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize(("grades", "severity"), [([], 0.0), ([(1, 2)], 2.0)])
def test_prediction_is_constant_with_fewer_than_two_grades(spark, grades, severity):
    docs_df = documents(spark, [(1, "anything")])
    scored_df = score_severity(
        docs_df, fit_severity(docs_df, table(spark, GRADES_SCHEMA, grades))
    )
    assert_rows(
        scored_df.select("expected_severity", "toxic"), [(severity, severity > 0)]
    )


def test_cross_validation_meets_recall_and_false_positive_targets(spark, data_root):
    docs_df, labels_df = (
        read_table(spark, data_root / "sf0.1", name) for name in ("documents", "labels")
    )
    # Assign folds by text prefix so duplicates do not leak across the train/test split.
    labelled_df = docs_df.join(
        labels_df.selectExpr("doc_id", "toxic AS grade", "quality"), "doc_id"
    )
    fold = F.pmod(F.xxhash64(F.left("text", F.lit(20))), F.lit(4))

    def score_fold(fold_index: int):
        held_out_df = labelled_df.filter(fold == fold_index).withColumn(
            "is_padded", F.lit(False)
        )
        clean_texts = [
            row.text
            for row in held_out_df.filter("grade = 0").orderBy("doc_id").collect()
        ]
        rng = random.Random(fold_index)
        padding_df = table(
            spark,
            "lot long, padding string",
            [(bucket, " ".join(rng.sample(clean_texts, 80))) for bucket in range(20)],
        )
        sample_df = held_out_df.filter("grade = 1 OR doc_id % 23 = 0").join(
            padding_df, F.expr("lot = doc_id % 20")
        )
        padded_text = F.expr("concat_ws(' ', text, left(padding, 70000))")
        padded_df = sample_df.withColumns(
            {"text": padded_text, "is_padded": F.lit(True)}
        ).select(held_out_df.columns)
        return score_severity(
            held_out_df.union(padded_df),
            fit_severity(docs_df, labelled_df.filter(fold != fold_index)),
        )

    # Exclude low-quality texts from recall: a third of those labelled toxic no longer contain a toxic word.
    scored_df = union_all(map_concurrently(spark, score_fold, range(4))).filter(
        "quality = 1 OR grade = 0"
    )
    positive_rates = dict(
        scored_df.groupBy(F.struct("grade", "is_padded"))
        .agg(F.avg(F.col("toxic").cast("int")))
        .collect()
    )
    assert positive_rates[1, False] >= 0.97 and positive_rates[0, False] <= 0.005
    # A padded text is as long as 30 regular texts, so allow 30 times the false positive rate.
    assert positive_rates[1, True] >= 0.9 and positive_rates[0, True] <= 30 * 0.005


def test_query_grades_every_document(spark, corpus):
    predictions = dict(
        queries.toxicity_grades(spark, corpus).select("doc_id", "toxic").collect()
    )
    assert sorted(predictions) == sorted(
        doc_id for (doc_id,) in read_rows(corpus, "documents", "doc_id")
    )
    labels = [
        row
        for row in read_rows(corpus, "labels", "doc_id", "toxic")
        if row[1] is not None
    ]
    assert np.mean([predictions[doc_id] == label for doc_id, label in labels]) >= 0.99

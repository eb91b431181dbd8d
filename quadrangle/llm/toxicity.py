"""Toxicity severity scoring with bag-of-words ordinal regression.

Features are hashed words and stems, valued at the cube root of their relative term frequency. Weights are
non-negative, so harmless words cannot offset toxic ones. The full text is scored in overlapping windows and
graded by the maximum score, so a toxic passage is not diluted in a long document.

Training fits a lasso over all features of a bounded sample using a working set method. The feature matrix stays
in Spark, which finds the features that would improve the current fit. Only those are collected for refitting,
until no candidates remain. The result is the optimum over all features, most of which have zero weight.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadrangle.llm.frames import broadcast_if_small
from quadrangle.llm.ordinal import TrainingExamples, fit_cumulative_link
from quadrangle.llm.words import TokenizedTexts, hash_strings, split_words, text_slices
from quadrangle.operators.joins import filter_not_null, union_all
from quadrangle.sources.scratch import materialize, temporary_copy

MAX_GRADES = 16
STEM_CHARS = (3, 5, 7)
WINDOW_WORDS = 160

_FEATURE_BITS = 40
_FIRST_WORKING_SET = 512


@dataclass(frozen=True)
class SeverityModel:
    """Ordinal model with ascending ``features``, their positive ``weights`` and a threshold between adjacent ``grades``."""

    grades: list[int]
    thresholds: list[float]
    features: list[int]
    weights: list[float]


def fit_severity(
    docs: DataFrame,
    grades: DataFrame,
    *,
    examples_per_grade: int = 8_000,
    penalty: float = 0.3,
    lasso: float = 0.0007,
) -> SeverityModel:
    """Fit a model on the ``doc_id, text`` rows that have an integer ``grade`` in ``grades``, where 0 is harmless.

    Training uses all features of a deterministic stratified sample of at most ``examples_per_grade`` texts per
    grade, reweighted to the true class distribution. Weights are regularized by a ridge ``penalty`` and by a
    ``lasso`` penalty scaled by sample size, since a larger sample has more spuriously correlated features.

    Rows with a null id or grade are ignored, and null text is treated as empty. Rows are deduplicated by id,
    keeping the maximum grade and the maximum text. With a single grade the model always predicts that
    grade, and with no examples it predicts 0. Other columns are ignored.
    """
    labels = materialize(
        filter_not_null(grades, "doc_id", "grade")
        .groupBy("doc_id")
        .agg(F.max("grade").alias("grade"))
    )
    grade_counts = dict(labels.groupBy("grade").count().limit(MAX_GRADES + 1).collect())
    if len(grade_counts) > MAX_GRADES:
        raise ValueError(f"severity takes at most {MAX_GRADES} different grades")
    samples = [
        _sample_by_hash(labels.filter(F.col("grade") == grade), n, examples_per_grade)
        for grade, n in grade_counts.items()
    ]
    sampled_labels = broadcast_if_small(union_all([labels.limit(0), *samples]))
    texts = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
    sample = materialize(
        texts.groupBy("doc_id", "grade").agg(F.max("text").alias("text"))
    )

    examples = sample.select("doc_id", "grade").toArrow().sort_by("doc_id")
    distinct_grades, levels = np.unique(
        examples["grade"].to_numpy(), return_inverse=True
    )
    if len(distinct_grades) < 2:
        return SeverityModel(distinct_grades.tolist() or [0], [], [], [])
    sample_weights = np.array(
        [
            max(grade_counts[grade] / examples_per_grade, 1)
            for grade in distinct_grades.tolist()
        ]
    )[levels]
    with temporary_copy(_extract_features(sample), docs.sparkSession) as doc_features:
        params = _fit_sparse_model(
            doc_features,
            examples["doc_id"],
            levels,
            sample_weights / sample_weights.mean(),
            penalty,
            lasso,
        )
    return SeverityModel(
        distinct_grades.tolist(), *(param.tolist() for param in params)
    )


def score_severity(
    docs: DataFrame,
    model: SeverityModel,
    toxic_grade: int = 1,
    window_words: int = WINDOW_WORDS,
) -> DataFrame:
    """Add severity predictions for the highest-scoring window of ``window_words`` words in each row's ``text``.

    ``expected_severity`` is the mean grade under ``grade_probabilities``, which are ordered as ``model.grades``.
    ``toxic_probability`` is the probability of ``toxic_grade`` or higher, and ``toxic`` is true if it is strictly
    greater than 0.5. Existing columns with these four names are overwritten; all others are preserved.

    Windows overlap by half, the last is aligned to the end of the text, and a shorter text is a single window. Rows are
    scored independently, so nulls in other columns, duplicates and empty input need no special handling. Null or empty
    text has no features, so its prediction depends only on the thresholds.
    """
    if window_words < 2 or window_words % 2:
        raise ValueError("a window must have a positive, even number of words")
    score = _max_score_column(model, window_words)
    tail_probs = [
        F.lit(1.0),
        *(1 / (1 + F.exp(threshold - score)) for threshold in model.thresholds),
        F.lit(0.0),
    ]
    grade_probs = [at_least - above for at_least, above in pairwise(tail_probs)]
    toxic_probability = tail_probs[sum(grade < toxic_grade for grade in model.grades)]
    return docs.withColumns(
        {
            "expected_severity": sum(
                grade * prob for grade, prob in zip(model.grades, grade_probs)
            ),
            "grade_probabilities": F.array(*grade_probs),
            "toxic_probability": toxic_probability,
            "toxic": toxic_probability > 0.5,
        }
    )


def _sample_by_hash(df: DataFrame, n_rows: int, limit: int) -> DataFrame:
    """Return the ``limit`` rows with the lowest ``doc_id`` hash. Pre-filtering keeps the final sort small."""
    scaled_hash = F.xxhash64("doc_id") / 2.0**64 + 0.5
    return (
        df.filter(scaled_hash <= (2 * limit + 100) / n_rows)
        .orderBy(scaled_hash, "doc_id")
        .limit(limit)
    )


def _fit_sparse_model(
    doc_features: DataFrame,
    doc_ids: pa.ChunkedArray,
    levels: np.ndarray,
    sample_weights: np.ndarray,
    penalty: float,
    lasso: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fit on ``doc_id, feature, value`` rows and return the thresholds, selected features and their nonzero weights."""
    spark = doc_features.sparkSession
    l1_penalty = lasso * len(doc_ids)
    batches = []
    features = rows = columns = np.empty(0, np.int64)
    scales = values = np.empty(0)
    while True:
        matrix = TrainingExamples(rows, columns, values, levels, sample_weights)
        fit = fit_cumulative_link(matrix, len(features), penalty, l1_penalty)
        examples = spark.createDataFrame(
            pa.table({"doc_id": doc_ids, "is_harmful": levels > 0, "pull": fit.pulls})
        )
        gradients = _feature_gradients(
            doc_features.join(F.broadcast(examples), "doc_id"), is_harmful=levels > 0
        )
        candidates = gradients.filter(
            (F.col("pull") > l1_penalty) & ~F.col("feature").isin(features.tolist())
        )
        new_features = (
            candidates.orderBy(F.desc("pull"), "feature")
            .limit(_FIRST_WORKING_SET + len(features))
            .toArrow()
        )
        if not len(new_features):
            return (
                fit.thresholds,
                features[fit.weights > 0],
                (fit.weights * scales)[fit.weights > 0],
            )

        batches.append(
            doc_features.join(
                F.broadcast(spark.createDataFrame(new_features).drop("pull")), "feature"
            ).toArrow()
        )
        working_set = pa.concat_tables(batches).sort_by(
            [("feature", "ascending"), ("doc_id", "ascending")]
        )
        features, first_indices, columns = np.unique(
            working_set["feature"].to_numpy(), return_index=True, return_inverse=True
        )
        rows = pc.index_in(working_set["doc_id"], doc_ids).to_numpy()
        scales = working_set["leverage"].to_numpy()[first_indices]
        values = working_set["value"].to_numpy() * scales[columns]


def _feature_gradients(doc_features: DataFrame, is_harmful: np.ndarray) -> DataFrame:
    """Compute each feature's scale factor (``leverage``) and log-likelihood gradient (``pull``).

    The scale factor is the square of a smoothed log odds ratio. Scaling by it (Wang and Manning, "Baselines and
    bigrams", 2012) regularizes discriminative words less than uninformative ones. It is zero for features
    associated with harmless texts.
    """
    # Additive smoothing: pseudocounts shrink the scale factor of rare features towards zero.
    prior = len(is_harmful) ** 0.5 / 10
    harmful_fraction = is_harmful.mean().item()
    n_harmful = F.count_if("is_harmful")
    n_harmless = F.count_if(~F.col("is_harmful"))
    odds_ratio = (n_harmful / harmful_fraction + prior) / (
        n_harmless / (1 - harmful_fraction) + prior
    )
    scale = F.pow(F.greatest(F.log(odds_ratio), F.lit(0)), 2)
    gradient = scale * F.sum(F.col("pull") * F.col("value"))
    return doc_features.groupBy("feature").agg(
        scale.alias("leverage"), gradient.alias("pull")
    )


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    return split_words(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM\pN \n]+", " ")
    )


def _hash_features(vocabulary: pa.Array) -> list[np.ndarray]:
    """Return hashed feature ids: one array for whole words and one per stem length."""
    hash_arrays = [
        hash_strings(vocabulary),
        *(_stem_hashes(vocabulary, n_chars) for n_chars in STEM_CHARS),
    ]
    return [
        (hashes >> np.uint64(64 - _FEATURE_BITS)).astype(np.int64)
        for hashes in hash_arrays
    ]


def _stem_hashes(vocabulary: pa.Array, n_chars: int) -> np.ndarray:
    """Hash each word's stem. The multiplier avoids collisions with the same string as a word or at another stem length."""
    stems = pc.utf8_slice_codeunits(vocabulary, 0, n_chars).dictionary_encode()
    return (hash_strings(stems.dictionary) * np.uint64(2 * n_chars + 1))[
        stems.indices.to_numpy()
    ]


def _counted(
    group_ids: np.ndarray, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct (group, feature) pairs and their counts. A group is a text or a window."""
    packed_keys, counts = np.unique(
        group_ids << _FEATURE_BITS | features, return_counts=True
    )
    return *np.divmod(packed_keys, 1 << _FEATURE_BITS), counts


def _extract_features(sample: DataFrame) -> DataFrame:
    """Extract ``doc_id, feature, value`` rows from full texts, emitting one batch per input slice."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in (
            batch[chunk] for batch in batches for chunk in text_slices(batch["text"])
        ):
            words = _tokenize(texts["text"])
            rows, features, counts = _counted(
                words.rows, np.array(_hash_features(words.vocabulary))[:, words.codes]
            )
            values = np.cbrt(counts / words.per_text[rows]).astype(np.float32)
            yield pa.record_batch(
                {
                    "doc_id": texts["doc_id"].take(rows),
                    "feature": features,
                    "value": values,
                }
            )

    schema = f"{sample.select('doc_id').schema.toDDL()}, feature bigint, value float"
    return sample.select("doc_id", F.col("text").cast("string")).mapInArrow(
        extract, schema
    )


def _max_score_column(model: SeverityModel, window_words: int) -> Column:
    model_features = np.array(model.features, np.int64)
    weights = np.array(model.weights)

    @F.arrow_udf("double")
    def score_texts(texts: pa.Array) -> pa.Array:
        scores = [
            _max_window_scores(
                _tokenize(texts[chunk]), model_features, weights, window_words
            )
            for chunk in text_slices(texts)
        ]
        # Python workers are reused across tasks, so release this memory for later stages.
        pa.default_memory_pool().release_unused()
        return pa.array(np.concatenate(scores))

    return score_texts(F.col("text").cast("string"))


def _max_window_scores(
    words: TokenizedTexts,
    model_features: np.ndarray,
    weights: np.ndarray,
    window_words: int,
) -> np.ndarray:
    """Return each text's maximum window score. Only the few words that match a model feature are assigned to windows."""
    vocab_features = np.array(_hash_features(words.vocabulary))
    feature_types, word_indices = np.nonzero(
        np.isin(vocab_features, model_features)[:, words.codes]
    )
    features = vocab_features[feature_types, words.codes[word_indices]]
    rows = words.rows[word_indices]
    position = word_indices - (np.cumsum(words.per_text) - words.per_text)[rows]

    stride = window_words // 2
    last_start = np.maximum(words.per_text - window_words, 0)
    last_window = -(-last_start // stride)
    windows = np.array([position // stride - 1, position // stride, last_window[rows]])
    in_window = (windows >= 0) & (windows < last_window[rows])
    in_window[2] = position >= last_start[rows]
    windows += (np.cumsum(last_window + 1) - last_window - 1)[rows]
    windows, features, counts = _counted(
        windows[in_window], np.broadcast_to(features, windows.shape)[in_window]
    )

    window_to_text = np.repeat(np.arange(len(last_window)), last_window + 1)
    values = np.cbrt(
        counts / np.minimum(words.per_text, window_words)[window_to_text[windows]]
    )
    scores = np.bincount(
        windows,
        values * weights[np.searchsorted(model_features, features)],
        len(window_to_text),
    )
    max_scores = np.zeros(len(last_window))
    np.maximum.at(max_scores, window_to_text, scores)
    return max_scores

"""Theme extraction from free-text survey suggestions.

Suggestions are a few words long, too short for topic models, so they are clustered by frequent
phrases instead (Beil, Ester and Xu, "Frequent term-based text clustering", 2002). Phrases that
frequently co-occur at the same events are then merged into one theme. This requires no cluster count
or random seed, and gives every theme a readable label.
"""

from pyspark.ml.feature import NGram, StopWordsRemover
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quadrangle.functions.answers import SUGGESTION_QUESTION, get_answer, parse_answers
from quadrangle.functions.text import extract_words
from quadrangle.operators.components import connected_components
from quadrangle.operators.joins import lookup_join, filter_not_null, with_group_totals
from quadrangle.operators.ordering import top_per_group
from quadrangle.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)
from quadrangle.sources.staged import Source, Tables, open_tables

_CLAUSE_DELIMITER_PATTERN = r"[,;.!?\n]+"
# Bigrams are more informative, so a bigram outranks a unigram that is up to this many times as frequent.
_PAIR_PREFERENCE = 3
# Filler word thresholds: min share of clauses, min distinct suggestions, max share of uses in single-clause suggestions.
_FILLER_SHARE = 0.05
_FILLER_SUGGESTIONS = 5
_FILLER_ALONE = 0.1
# Minimum co-occurrence lift and z-score for merging two phrases into one theme.
_THEME_LIFT, _THEME_SURPRISE = 1.5, 4
_MENTIONS_PER_QUEUE = 1_000


def survey_suggestion_topics(
    spark: SparkSession, source: Source, *, min_mentions: int = 3
) -> DataFrame:
    """Find recurring themes in the suggestions and compute their weight per organizer.

    A suggestion often makes several points, so it is split into clauses. Each clause is assigned its most
    frequent unigram or bigram as its phrase, excluding stop words and filler words that only accompany
    other points. ``theme`` is the theme's most frequent phrase, or null for clauses with no phrase that
    reaches ``min_mentions``. ``example`` is the theme's most frequent clause, ``mentions`` counts the
    organizer's clauses in the theme, and ``weight`` is their share of all the organizer's clauses.
    """
    mentions, n_mentions = materialize_with_count(
        _extract_mentions(open_tables(spark, source))
    )
    clauses = mentions.groupBy("clause").agg(F.count("*").alias("mentions"))
    phrases = materialize(
        _extract_phrases(
            clauses, _find_filler_words(mentions, n_mentions), min_mentions
        )
    )
    themes = materialize(
        _cluster_themes(
            phrases,
            lookup_join(filter_not_null(mentions, "event_id"), phrases, ["clause"]),
        )
    )
    examples = top_per_group(themes, ["theme"], [F.desc("mentions"), "clause"], 1)

    themed_mentions = lookup_join(
        filter_not_null(mentions, "organizer_id"),
        themes.drop("mentions"),
        ["clause"],
        "left",
    )
    theme_counts = themed_mentions.groupBy("organizer_id", "theme").agg(
        F.count("*").alias("mentions")
    )
    with_totals = with_group_totals(
        theme_counts, ["organizer_id"], overall=F.sum("mentions")
    )
    return with_totals.join(
        examples.selectExpr("theme", "clause AS example"), "theme", "left"
    ).selectExpr(
        "organizer_id", "theme", "example", "mentions", "mentions / overall AS weight"
    )


def _extract_mentions(tables: Tables) -> DataFrame:
    """Return one row per distinct clause per response, with a hash of the full suggestion in ``suggestion``."""
    clauses = F.transform(
        F.split("suggestion", _CLAUSE_DELIMITER_PATTERN),
        lambda part: F.array_join(extract_words(part), " "),
    )
    suggestions = (
        tables["survey_response"]
        .distinct()
        .withColumn("parsed", parse_answers("answers"))
        .select(
            "survey_id",
            "event_id",
            get_answer(F.col("parsed"), SUGGESTION_QUESTION).alias("suggestion"),
        )
        .withColumn("clauses", F.array_except(clauses, F.array(F.lit(""))))
        .withColumns(
            {"suggestion": F.xxhash64("clauses"), "is_alone": F.size("clauses") == 1}
        )
    )
    return lookup_join(
        suggestions, tables["campus_event"], ["event_id"], "left"
    ).select(
        "survey_id",
        "event_id",
        "organizer_id",
        "suggestion",
        "is_alone",
        F.explode("clauses").alias("clause"),
    )


def _find_filler_words(mentions: DataFrame, n_mentions: int) -> DataFrame:
    """Return words that are frequent across suggestions but rarely occur in single-clause ones."""
    occurrences = mentions.select(
        "suggestion",
        "is_alone",
        F.explode(F.array_distinct(F.split("clause", " "))).alias("word"),
    )
    n_occurrences = F.count("*")
    is_filler = (
        (n_occurrences >= _FILLER_SHARE * n_mentions)
        & (F.count_distinct("suggestion") >= _FILLER_SUGGESTIONS)
        & (F.count_if("is_alone") <= _FILLER_ALONE * n_occurrences)
    )
    return (
        occurrences.groupBy("word")
        .agg(is_filler.alias("is_filler"))
        .filter("is_filler")
        .select("word")
    )


def _extract_phrases(
    clauses: DataFrame, filler_words: DataFrame, min_mentions: int
) -> DataFrame:
    """Return ``clause, mentions, phrase`` for clauses with a frequent phrase, plus the phrase hash as ``node``."""
    remover = StopWordsRemover(inputCol="words", outputCol="terms", caseSensitive=True)
    ngram = NGram(n=2, inputCol="terms", outputCol="pairs")
    tokenized = ngram.transform(
        remover.transform(clauses.withColumn("words", F.split("clause", " ")))
    )
    # Key by digest to avoid copying the full clause text for each exploded phrase.
    candidates = tokenized.select(
        F.md5("clause").alias("digest"),
        "mentions",
        F.explode(F.array_union("terms", "pairs")).alias("phrase"),
    )
    for position in (1, -1):
        candidates = lookup_join(
            candidates.withColumn("word", F.substring_index("phrase", " ", position)),
            filler_words,
            ["word"],
            "anti",
        )
    with_support = with_group_totals(candidates, ["phrase"], support=F.sum("mentions"))
    score = F.col("support") * F.when(
        F.col("phrase").contains(" "), _PAIR_PREFERENCE
    ).otherwise(1)
    frequent_phrases = with_support.filter(F.col("support") >= min_mentions)
    top_phrases = top_per_group(
        frequent_phrases, ["digest"], [score.desc(), "phrase"], 1
    ).select("digest", "phrase")
    labeled = clauses.join(top_phrases, F.md5("clause") == F.col("digest"))
    return labeled.drop("digest").withColumn("node", F.xxhash64("phrase"))


def _cluster_themes(phrases: DataFrame, mentions: DataFrame) -> DataFrame:
    """Cluster phrases by co-occurrence and return ``clause, mentions, theme``.

    Pairs are sampled: each event's mentions are bucketed and sorted by hash, and only adjacent rows are paired.
    """
    mention_hash = F.xxhash64("survey_id", "clause")
    bucket_window = Window.partitionBy("event_id", "queue").orderBy("draw")
    adjacent_pairs = (
        with_group_totals(
            mentions, ["event_id"], queues=F.ceil(F.count("*") / _MENTIONS_PER_QUEUE)
        )
        .select(
            "event_id",
            "node",
            mention_hash.alias("draw"),
            F.pmod(mention_hash, "queues").alias("queue"),
        )
        .withColumn(
            "others",
            F.array(
                F.lag("node").over(bucket_window), F.lead("node").over(bucket_window)
            ),
        )
        .select(
            F.col("node").alias("a"), F.explode(F.array_compact("others")).alias("b")
        )
    )
    pair_counts, metrics = materialize_with_metrics(
        adjacent_pairs.groupBy("a", "b").count(), total=F.sum("count")
    )
    for endpoint in ("a", "b"):
        pair_counts = with_group_totals(
            pair_counts, [endpoint], **{f"n_{endpoint}": F.sum("count")}
        )
    expected = F.col("n_a") / (metrics["total"] or 1) * F.col("n_b")
    observed = F.col("count")
    z_score = (observed - expected) / F.sqrt(expected + 1)
    edges = pair_counts.filter(
        (observed >= _THEME_LIFT * expected) & (z_score >= _THEME_SURPRISE)
    )

    clustered = lookup_join(phrases, connected_components(edges), ["node"], "left")
    clustered = with_group_totals(clustered, ["phrase"], support=F.sum("mentions"))
    clustered = clustered.withColumn("component", F.coalesce("component", "node"))
    labeled = with_group_totals(
        clustered,
        ["component"],
        theme=F.min_by("phrase", F.struct(-F.col("support"), "phrase")),
    )
    return labeled.select("clause", "mentions", "theme")

"""Audit term distribution divergence between the sources of each language, using exact integer arithmetic.

A group is the set of documents with the same language and source. For each group, and each language overall, every
vocabulary term gets a share (relative frequency) in parts per billion, with add-one smoothing. The divergence of
one share from another is Pearson's chi-square term ``(p - q)² / q``, rounded down.

Partial term counts are shuffled once, by language and term, so a large source does not cause partition skew.
The many terms absent from a group all have the same share and are never enumerated: each pair of sources starts
from a baseline with every term absent, then adds corrections for the terms present in either group and in both.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadrangle.functions.numbers import or_zero
from quadrangle.llm.corpus import or_empty
from quadrangle.llm.frames import broadcast_if_small
from quadrangle.llm.term_counts import MAX_BUFFER_BYTES, partial_term_counts
from quadrangle.operators.joins import (
    lookup_join,
    sharded_join,
    repartition_for_fanout,
    union_all,
)
from quadrangle.operators.ordering import number_rows_per_group, top_per_group
from quadrangle.sources.scratch import materialize

SCALE = 1_000_000_000

_SOURCES_PER_SHARD = 64


def audit_sources(
    docs: DataFrame,
    *,
    min_documents: int = 3,
    top_terms: int = 200,
    max_buffer_bytes: int = MAX_BUFFER_BYTES,
) -> DataFrame:
    """Compare the sources of ``text, lang, source`` rows and return ``lang, source, part, item, value, rank``.

    A language's vocabulary is the terms found anywhere in at least ``min_documents`` of its documents. For part
    ``pair``, the item is another source in the language and the value is the divergence from it, summed over the
    vocabulary. For part ``term``, the items are the source's ``top_terms`` most overrepresented terms relative to its
    language. Ranks start at 1 per source and part, by descending value, with ties broken by item in UTF-8 order.

    A null text, language or source is treated as empty. A source with no terms still gets pair rows, with value 0 if
    the vocabulary is empty. Duplicate rows all count, other columns are ignored, and empty input gives empty output.
    """
    rows = docs.select(
        *(
            or_empty(F.col(name).cast("string")).alias(name)
            for name in ("lang", "source", "text")
        )
    )
    name_bytes = F.octet_length("lang") + F.octet_length("source")
    # Materialize the generated ids immediately so that a task retry cannot change them.
    groups = (
        rows.select("lang", "source")
        .distinct()
        .withColumn("group", F.monotonically_increasing_id())
    )
    groups = broadcast_if_small(groups, 64 + name_bytes)

    partial_counts = partial_term_counts(
        lookup_join(rows, groups, ["lang", "source"]), max_buffer_bytes
    )
    terms = materialize(
        _filter_frequent_terms(
            lookup_join(partial_counts, groups.drop("source"), ["group"]), min_documents
        )
    )
    term_counts = terms.select("term", "lang_count", F.inline("users"))
    histogram = materialize(
        term_counts.groupBy("group", "count").agg(F.count("*").alias("n_such"))
    )
    groups = broadcast_if_small(_with_totals(groups, terms, histogram), 96 + name_bytes)

    order_by = [F.desc("value"), "item"]
    pairs = number_rows_per_group(
        _pairwise_divergences(groups, terms, histogram),
        ["lang", "source"],
        order_by,
        "place",
    )
    overused = top_per_group(
        _score_overused_terms(term_counts, groups),
        ["lang", "source"],
        order_by,
        top_terms,
    )
    return union_all(
        ranked.selectExpr(
            "lang", "source", f"'{part}' AS part", "item", "value", "int(place) AS rank"
        )
        for part, ranked in (("pair", pairs), ("term", overused))
    )


def smoothed_share(count: Column, total: Column) -> Column:
    """Return ``1 + floor(SCALE * (count + 1) / total)``, where ``total`` already includes add-one smoothing."""
    fits_bigint = count < (1 << 63) // SCALE - 1
    scaled_decimal = (count + 1).cast("decimal(20, 0)") * SCALE
    return 1 + F.when(
        fits_bigint, _integer_divide((count + 1) * SCALE, total)
    ).otherwise(_integer_divide(scaled_decimal, total))


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)


def _chi_square_term(p: Column, q: Column) -> Column:
    return _integer_divide((p - q) * (p - q), q)


def _filter_frequent_terms(partial_counts: DataFrame, min_documents: int) -> DataFrame:
    """Return frequent terms as ``lang, term, lang_count, users``; ``users`` lists ``group, count`` per source with the term."""
    return (
        partial_counts.repartition("lang", "term")
        .groupBy("lang", "term", "group")
        .agg(F.sum("count").alias("count"), F.sum("n_docs").alias("n_docs"))
        .groupBy("lang", "term")
        .agg(
            F.sum("count").alias("lang_count"),
            F.sum("n_docs").alias("n_docs"),
            F.collect_list(F.struct("group", "count")).alias("users"),
        )
        .filter(F.col("n_docs") >= min_documents)
        .drop("n_docs")
    )


def _with_totals(
    groups: DataFrame, terms: DataFrame, histogram: DataFrame
) -> DataFrame:
    """Add vocabulary size ``n_terms``, smoothed ``total`` and ``lang_total``, and an absent term's share as ``unused``."""
    lang_totals = terms.groupBy("lang").agg(
        F.count("*").alias("n_terms"), F.sum("lang_count").alias("lang_count")
    )
    group_totals = histogram.groupBy("group").agg(
        F.sum(F.col("count") * F.col("n_such")).alias("used")
    )
    total = F.greatest(or_zero("used") + or_zero("n_terms"), F.lit(1))
    return lookup_join(
        lookup_join(groups, lang_totals, ["lang"], "left"),
        group_totals,
        ["group"],
        "left",
    ).select(
        *groups.columns,
        or_zero("n_terms"),
        total.alias("total"),
        (F.col("lang_count") + F.col("n_terms")).alias("lang_total"),
        smoothed_share(F.lit(0).cast("bigint"), total).alias("unused"),
    )


def _score_overused_terms(term_counts: DataFrame, groups: DataFrame) -> DataFrame:
    p = smoothed_share(F.col("count"), F.col("total"))
    q = smoothed_share(F.col("lang_count"), F.col("lang_total"))
    overused = lookup_join(term_counts, groups, ["group"]).filter(p > q)
    return overused.select(
        "lang",
        "source",
        F.col("term").alias("item"),
        _chi_square_term(p, q).alias("value"),
    )


def _pairwise_divergences(
    groups: DataFrame, terms: DataFrame, histogram: DataFrame
) -> DataFrame:
    """Return ``lang, source, item, value`` for every ordered pair of distinct sources in a language."""
    joined = sharded_join(groups, groups, ["lang"], _SOURCES_PER_SHARD).filter(
        "a.group != b.group"
    )
    left_columns = [
        "lang",
        "a.source",
        "a.group",
        "a.n_terms",
        "a.total",
        "a.unused AS p0",
    ]
    pairs = materialize(
        joined.selectExpr(
            *left_columns, "b.source AS item", "b.group AS other", "b.unused AS q0"
        )
    )
    p, q, p0, q0 = map(F.col, ("p", "q", "p0", "q0"))
    baseline = pairs.select(
        "group", "other", (F.col("n_terms") * _chi_square_term(p0, q0)).alias("there")
    )

    # First assume each of a group's terms is absent from the other group, so terms with equal counts contribute equally.
    pair_histogram = repartition_for_fanout(histogram, "group").join(
        repartition_for_fanout(pairs, "group"), "group"
    )
    one_sided_corrections = pair_histogram.withColumn(
        "p", smoothed_share(F.col("count"), F.col("total"))
    ).select(
        "group",
        "other",
        (F.col("n_such") * (_chi_square_term(p, q0) - _chi_square_term(p0, q0))).alias(
            "there"
        ),
        (F.col("n_such") * (_chi_square_term(q0, p) - _chi_square_term(q0, p0))).alias(
            "back"
        ),
    )

    def compute_correction(p: Column, q: Column, p0: Column, q0: Column) -> Column:
        return (
            _chi_square_term(p, q)
            - _chi_square_term(p, q0)
            - _chi_square_term(p0, q)
            + _chi_square_term(p0, q0)
        )

    shared_corrections = _shared_terms(groups, terms).select(
        "group",
        "other",
        compute_correction(p, q, p0, q0).alias("there"),
        compute_correction(q, p, q0, p0).alias("back"),
    )
    contributions = union_all([baseline, one_sided_corrections, shared_corrections])
    pair_totals = contributions.groupBy("group", "other").agg(
        F.sum("there").alias("there"), F.sum("back").alias("back")
    )
    directed = pair_totals.selectExpr(
        "stack(2, group, other, there, other, group, back) AS (group, other, value)"
    )
    divergences = directed.groupBy("group", "other").agg(F.sum("value").alias("value"))
    return materialize(
        pairs.join(divergences, ["group", "other"]).select(
            "lang", "source", "item", "value"
        )
    )


def _shared_terms(groups: DataFrame, terms: DataFrame) -> DataFrame:
    """Return each term's shares for every pair of groups that contain it. These rows are aggregated map-side."""

    def with_shares(df: DataFrame, share_col: str) -> DataFrame:
        totals = groups.select("group", "total", F.col("unused").alias(f"{share_col}0"))
        return (
            df.join(totals, "group")
            .withColumn(share_col, smoothed_share(F.col("count"), F.col("total")))
            .drop("count", "total")
        )

    shared = repartition_for_fanout(terms.filter(F.size("users") > 1), "term")
    exploded = with_shares(
        shared.select("users", F.posexplode("users")).select("users", "pos", "col.*"),
        "q",
    )
    preceding_groups = F.slice("users", 1, F.col("pos"))
    return with_shares(
        exploded.select(
            F.col("group").alias("other"), "q", "q0", F.inline(preceding_groups)
        ),
        "p",
    )

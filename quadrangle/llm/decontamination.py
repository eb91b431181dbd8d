"""Detection of benchmark contamination in training documents using size-partitioned MinHash containment.

A short item in a long document has a Jaccard similarity near 0, so standard MinHash signatures would not
match. Containment MinHash (Koslicki and Zabeti, 2019) sketches only the item and measures how much of the
sketch occurs anywhere in the document. Items are partitioned by size as in LSH Ensemble (Zhu et al.,
2016), and each partition's bounds determine its search parameters:

* its largest item may miss ``m`` shingles, so sketches hold the ``m + SURE_HITS`` lowest hashes;
* its smallest item requires a minimum overlap, so documents with fewer shingles skip the partition.

A contained item therefore always matches at least ``SURE_HITS`` hashes, or all its shared shingles if there are
fewer, so there are no false negatives. Items shorter than a shingle are partitioned by word count and treated as a
single shingle. A bounded-size Bloom filter prefilters the document shingles, so only hits are shuffled regardless of
benchmark size. Only documents with a candidate match are rescanned, and only that candidate's shingles are verified,
by exact string comparison.
"""

from collections.abc import Callable, Iterable
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quadrangle.llm.corpus import (
    DOCUMENT_KEY,
    fingerprint,
    to_keyed_documents,
    or_empty,
)
from quadrangle.llm.frames import let, broadcast_if_small
from quadrangle.operators.bloom import apply_bloom_filter
from quadrangle.operators.joins import lookup_join, with_group_totals
from quadrangle.sources.scratch import materialize, materialize_with_metrics

SURE_HITS = 4

COMMON_PHRASE_ITEMS = 8
"""Shingles found in more items than this, such as a shared instruction, are used only if needed to fill a sketch."""

_WORD = r"[\p{L}\p{M}\p{N}]+"


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Match ``doc_id, text`` documents to ``item_id, text`` benchmark items with containment >= ``threshold``.

    Containment is the fraction of the item's distinct ``width``-word shingles found anywhere in the document.
    A shorter item must occur in full. Words are runs of letters and digits; case, punctuation and line breaks
    are ignored. Returns ``doc_id, fingerprint, item_id, n_shared, n_item_shingles, containment``.

    Texts that are null or have no words never match. Null ids are preserved. Duplicate rows are reported once,
    and items with identical text are each reported under their own id. Other columns are ignored, and the
    result is empty if either input is empty.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError("width must be positive, and threshold above 0 and at most 1")
    min_containment = Fraction(threshold).limit_denominator(1_000_000)
    items = benchmark.select("item_id", fingerprint().alias("item"), "text").distinct()
    item_shingles, metrics = materialize_with_metrics(
        _explode_item_shingles(items, width),
        n=F.count("*"),
        widths=F.collect_set("width"),
    )
    widths = sorted(metrics["widths"]) or [width]
    texts = docs.select("doc_id", fingerprint(), "text")
    candidates = materialize(
        _candidates(
            texts,
            _build_minhash_sketches(item_shingles, width, min_containment),
            widths,
        )
    )

    # Deduplicate by fingerprint so each distinct text is verified only once.
    candidate_docs = texts.join(
        broadcast_if_small(candidates.select("fingerprint").distinct()),
        "fingerprint",
        "left_semi",
    )
    doc_shingles = (
        candidate_docs.select("fingerprint", "text")
        .distinct()
        .select("fingerprint", F.explode(_shingle_texts(widths)))
    )
    doc_shingles = apply_bloom_filter(
        doc_shingles.toDF("fingerprint", "shingle"),
        item_shingles,
        ["shingle"],
        metrics["n"],
    )
    candidate_shingles = (
        candidates.select("fingerprint", "item").distinct().join(item_shingles, "item")
    )
    verified = (
        candidate_shingles.join(doc_shingles, ["fingerprint", "shingle"], "left_semi")
        .groupBy("fingerprint", "item", F.col("size").alias("n_item_shingles"))
        .agg(F.count("*").alias("n_shared"))
        .filter(
            F.col("n_shared") >= _min_overlap(F.col("n_item_shingles"), min_containment)
        )
    )
    matches = lookup_join(candidates, verified, ["fingerprint", "item"]).join(
        items.drop("text"), "item"
    )
    containment = (F.col("n_shared") / F.col("n_item_shingles")).alias("containment")
    return matches.select(
        *DOCUMENT_KEY, "item_id", "n_shared", "n_item_shingles", containment
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **search_options
) -> DataFrame:
    """Drop the documents flagged by ``find_contamination``, preserving all input columns."""
    contaminated = (
        find_contamination(docs, benchmark, **search_options)
        .select("fingerprint")
        .distinct()
    )
    return (
        to_keyed_documents(docs)
        .join(broadcast_if_small(contaminated), "fingerprint", "left_anti")
        .select("document.*")
    )


def _min_overlap(size: Column, threshold: Fraction) -> Column:
    """Compute ``ceil(threshold * size)`` with integer arithmetic to avoid rounding errors."""
    return F.call_function(
        "div",
        size * threshold.numerator + threshold.denominator - 1,
        F.lit(threshold.denominator),
    )


def _tokenize() -> Column:
    return F.regexp_extract_all(F.lower(or_empty("text")), F.lit(_WORD), 0)


def _build_shingles(widths: Iterable[int], combine: Callable[..., Column]) -> Column:
    """Apply ``combine`` to every word n-gram of ``text``, for each n in ``widths``."""

    def build_ngrams(words: Column, width: int) -> Column:
        starts = F.sequence(F.lit(0), F.size(words) - width)
        shingles = F.transform(
            starts,
            lambda start: combine(*(F.get(words, start + k) for k in range(width))),
        )
        return F.when(F.size(words) >= width, shingles).otherwise(F.array())

    return let(
        _tokenize(),
        lambda words: reduce(
            F.concat, (build_ngrams(words, width) for width in widths)
        ),
    )


def _shingle_texts(widths: Iterable[int]) -> Column:
    return F.array_distinct(
        _build_shingles(widths, lambda *words: F.concat_ws(" ", *words))
    )


def _explode_item_shingles(items: DataFrame, width: int) -> DataFrame:
    """Return one row per item and ``shingle``, with the item's shingle count (``size``) and shingle ``width``."""
    with_width = items.dropDuplicates(["item"]).withColumn(
        "width", F.least(F.size(_tokenize()), F.lit(width))
    )
    shingles = F.when(F.col("width") == width, _shingle_texts([width])).otherwise(
        F.array(F.array_join(_tokenize(), " "))
    )
    with_shingles = with_width.filter("width > 0").select(
        "item", "width", shingles.alias("shingles")
    )
    with_size = with_shingles.withColumn("size", F.size("shingles").cast("bigint"))
    return with_size.select(
        "item", "width", "size", F.explode("shingles").alias("shingle")
    )


def _build_minhash_sketches(
    item_shingles: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return one row per item and MinHash value, with the minimum hit count and document size for a candidate."""
    # Short items are padded with nulls, which xxhash64 ignores.
    words = F.split("shingle", " ")
    hashed = item_shingles.select(
        "item",
        "size",
        F.xxhash64(*(F.get(words, k) for k in range(width))).alias("hash"),
    )
    rank_window = Window.partitionBy("item").orderBy(
        F.greatest("n_items", F.lit(COMMON_PHRASE_ITEMS)), "hash"
    )

    # Each size partition covers the range [2^k, 2^(k+1)).
    size = F.col("size")
    min_size = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.length(F.bin(size)) - 1
    )
    max_size = 2 * min_size - 1
    sketch_size = F.least(
        max_size - _min_overlap(max_size, threshold) + SURE_HITS, size
    )
    return (
        with_group_totals(hashed, ["hash"], n_items=F.count("*"))
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= sketch_size)
        .select(
            "item",
            "hash",
            (sketch_size - (size - _min_overlap(size, threshold))).alias("least_hits"),
            _min_overlap(min_size, threshold).alias("least_document_size"),
        )
    )


def _candidates(
    texts: DataFrame, sketches: DataFrame, widths: Iterable[int]
) -> DataFrame:
    """Return ``doc_id, fingerprint, item`` for each document that matches enough hashes in an item's sketch."""
    sketches = materialize(sketches)
    hashed = texts.select(
        *DOCUMENT_KEY, _build_shingles(widths, F.xxhash64).alias("hashes")
    )
    # explode_outer and a non-nullable size stop Spark from inferring a filter that would hash every text again.
    probes = hashed.withColumn(
        "document_size", F.coalesce(F.size("hashes"), F.lit(0))
    ).select(*DOCUMENT_KEY, "document_size", F.explode_outer("hashes").alias("hash"))
    return (
        apply_bloom_filter(probes, sketches, ["hash"])
        .join(sketches, "hash")
        .filter(F.col("document_size") >= F.col("least_document_size"))
        .groupBy(*DOCUMENT_KEY, "item", "least_hits")
        .agg(F.count_distinct("hash").alias("hits"))
        .filter("hits >= least_hits")
        .select(*DOCUMENT_KEY, "item")
    )

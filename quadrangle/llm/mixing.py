"""Compute temperature-based mixing weights for corpus sources and sample a training stream with them.

A source with fraction ``p`` of all tokens gets a weight proportional to ``p ** exponent``. An exponent
of 1 keeps the natural distribution, and 0 weights all sources equally, which upsamples the small ones.
Each source's token quota is then filled from its document blocks, using a new permutation for every epoch.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quadrangle.llm.frames import broadcast_if_small, with_running_totals
from quadrangle.operators.joins import lookup_join, with_group_totals
from quadrangle.sources.scratch import materialize, materialize_with_metrics

_BISECTIONS_PER_PASS = 7
_SEARCH_PASSES = 3


def mix_sources(
    docs: DataFrame,
    *,
    tokens: Column | str | None = None,
    budget: int | None = None,
    target_entropy: float = 0.95,
    max_repetition: float = 4.0,
    block_documents: int = 256,
    seed: int = 0,
    with_documents: bool = True,
) -> DataFrame:
    """Sample ``budget`` tokens (default: the corpus total) from ``doc_id, text, source`` rows.

    ``tokens`` is each row's token count and defaults to its word count. See ``compute_source_weights`` for
    ``target_entropy`` and ``max_repetition``.
    Returns one row per sample: ``doc_id, source, n_tokens, epoch, block, position, weight, exponent``.
    ``with_documents`` adds the input row as a ``document`` struct, avoiding column name collisions; without it
    the texts are read once and never shuffled. ``position`` runs from 0 to 1 within each source, so sorting by
    it interleaves the sources evenly. The result is deterministic for the same rows and arguments.

    Documents are never truncated. The last one in a quota is included if over half of it fits, so a source misses
    its quota by at most half a document. Rows with no tokens, such as null and empty texts, are never sampled.
    Null sources form one source, null ids and duplicate rows are sampled normally, and empty input gives empty output.
    Sources of equal size get the same weight, and their samples may tie on ``position``.
    """
    token_count = F.regexp_count("text", F.lit(r"\S+")) if tokens is None else tokens
    rows = docs.select(
        "doc_id",
        "source",
        F.coalesce(token_count, F.lit(0)).cast("bigint").alias("n_tokens"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw"),
        F.struct("*").alias("document"),
    )
    doc_sizes = materialize(rows.drop("document")).filter("n_tokens > 0")
    totals = doc_sizes.groupBy("source").agg(
        F.sum("n_tokens").alias("source_tokens"),
        F.ceil(F.count("*") / block_documents).alias("n_blocks"),
    )
    weights = compute_source_weights(totals, budget, target_entropy, max_repetition)
    sampling_plan = broadcast_if_small(
        weights,
        96 + F.coalesce(F.octet_length(F.col("source").cast("string")), F.lit(0)),
    )

    def assign_blocks(df: DataFrame) -> DataFrame:
        return lookup_join(df, sampling_plan, ["source"]).withColumn(
            "block", F.pmod("draw", "n_blocks")
        )

    block_window = Window.partitionBy("source", "block").orderBy("draw", "n_tokens")
    clamped_tokens = F.greatest("n_tokens", F.lit(0))
    cumulative_tokens = F.sum(clamped_tokens).over(
        block_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    midpoint = F.when(clamped_tokens > 0, cumulative_tokens - clamped_tokens / 2)
    positioned_docs = assign_blocks(rows if with_documents else doc_sizes).withColumn(
        "middle", midpoint
    )
    block_reads = broadcast_if_small(
        _schedule_block_reads(assign_blocks(doc_sizes), seed),
        96 + F.length(F.to_json(F.struct("source"))),
    )
    columns = [
        "doc_id",
        "source",
        "n_tokens",
        "epoch",
        "block",
        "position",
        "weight",
        "exponent",
    ]
    return (
        lookup_join(positioned_docs, block_reads, ["source", "block"])
        .withColumn(
            "position",
            (F.col("offset") + F.col("middle")) / F.greatest("quota", F.lit(1)),
        )
        .filter("position < 1")
        .select([*columns, "document"] if with_documents else columns)
    )


def compute_source_weights(
    totals: DataFrame,
    budget: int | None = None,
    target_entropy: float = 0.95,
    max_repetition: float = 4.0,
) -> DataFrame:
    """Add ``exponent, weight, quota`` to ``totals``, which has one row per source with positive ``source_tokens``.

    The exponent is lowered from 1 until the weights' normalised entropy reaches ``target_entropy`` or some
    source would be read ``max_repetition`` times, whichever comes first. Both increase as the exponent decreases,
    so it is found by bisection. Raises ``ValueError`` if even the natural distribution exceeds ``max_repetition``.
    """
    totals, metrics = materialize_with_metrics(totals, tokens=F.sum("source_tokens"))
    budget = (metrics["tokens"] or 0) if budget is None else budget
    if metrics["tokens"] and budget > max_repetition * metrics["tokens"]:
        raise ValueError(
            f"{budget} tokens would repeat the whole corpus more than {max_repetition} times"
        )
    share = F.col("source_tokens") / (metrics["tokens"] or 1)

    # There may be too many sources to collect to the driver, so each pass evaluates several bisection steps at once.
    low, high, normalizer = 0.0, 1.0, 1.0
    for _ in range(_SEARCH_PASSES if metrics["tokens"] else 0):
        n_steps = 1 << _BISECTIONS_PER_PASS
        candidates = _evaluate_exponents(
            totals,
            share,
            [low + (high - low) * step / n_steps for step in range(n_steps + 1)],
        )
        low_idx, high_idx = 0, n_steps
        while high_idx - low_idx > 1:
            mid_idx = (low_idx + high_idx) // 2
            if (
                candidates[mid_idx].entropy >= target_entropy
                or budget * candidates[mid_idx].weight_per_token > max_repetition
            ):
                low_idx = mid_idx
            else:
                high_idx = mid_idx
        low, high, normalizer = (
            candidates[low_idx].exponent,
            candidates[high_idx].exponent,
            candidates[high_idx].normalizer,
        )

    weight = F.pow(share, high) / normalizer
    quota = F.round(weight * budget).cast("bigint")
    return totals.withColumns(
        {"exponent": F.lit(high), "weight": weight, "quota": quota}
    )


def _evaluate_exponents(
    totals: DataFrame, share: Column, exponents: list[float]
) -> list:
    """Return the normalizer, normalised entropy and maximum weight per token for each exponent, sorted by exponent."""
    raw_weight = F.pow(share, F.col("exponent"))
    normalizer = F.sum(raw_weight)
    entropy = F.log(normalizer) - F.sum(raw_weight * F.log(raw_weight)) / normalizer
    return sorted(
        totals.withColumn(
            "exponent", F.explode(F.from_json(F.lit(str(exponents)), "array<double>"))
        )
        .groupBy("exponent")
        .agg(
            normalizer.alias("normalizer"),
            F.coalesce(F.try_divide(entropy, F.log(F.count("*"))), F.lit(1.0)).alias(
                "entropy"
            ),
            (F.max(raw_weight / F.col("source_tokens")) / normalizer).alias(
                "weight_per_token"
            ),
        )
        .collect()
    )


def _schedule_block_reads(doc_sizes: DataFrame, seed: int) -> DataFrame:
    """Return ``source, block, epoch, offset`` per block read; ``offset`` counts the tokens already read from the source."""
    blocks = doc_sizes.filter("quota > 0").groupBy(
        "source", "block", "quota", "source_tokens"
    )
    last_epoch = F.expr("int((quota - 1) div source_tokens)")
    permuted = (
        blocks.agg(F.sum("n_tokens").alias("size"))
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), last_epoch)))
        .withColumn("turn", F.xxhash64(F.lit(seed), "source", "epoch", "block"))
    )
    cumulative = with_running_totals(
        permuted, ["source", "epoch", "turn", "block"], {"end": "size"}
    )
    start = F.col("end") - F.col("size")
    offsets = with_group_totals(cumulative, ["source"], first=F.min(start)).withColumn(
        "offset", start - F.col("first")
    )
    return offsets.filter(F.col("offset") < F.col("quota")).select(
        "source", "block", "epoch", "offset"
    )

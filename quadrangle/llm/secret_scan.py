"""Detect credentials in text, and use owner counts to distinguish live secrets from examples.

Regex patterns generate candidates. Each candidate's value is hashed, and the distinct repositories and
owners per hash are counted over the whole corpus. A value shared by many owners is assumed to be copied
from documentation, whereas a random-looking value with a single owner is probably live.
"""

import string
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadrangle.llm.corpus import (
    DOCUMENT_KEY,
    fingerprint,
    to_keyed_documents,
    or_empty,
)
from quadrangle.llm.frames import let
from quadrangle.operators.joins import lookup_join
from quadrangle.sources.scratch import materialize

MASK = "<SECRET>"

_BLOCK_CHARS = 1_024
# All characters that can appear in a secret value of any kind.
_VALUE_ALPHABET = string.ascii_letters + string.digits + "+/_.=-"


class Kind(NamedTuple):
    """A detection rule: ``value_group`` must end the ``pattern`` match and have at least ``least_chars`` characters.

    ``screen`` is a much cheaper prefilter regex. It must match every text with such a match, once a space is prepended.
    """

    name: str
    pattern: str
    screen: str
    value_group: int = 0
    least_chars: int = 1


# Matches the start of a long run of ASCII "+" to "z", a single range that includes all letters and digits.
_LONG_RUN_PATTERN = r"[^+-z][+-z]{24}"

# Credential formats that are always reported.
BASE_SECRET_KINDS = (
    Kind(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        screen=r"""[:=] *["']?[+-z]{6}""",
        value_group=2,
        least_chars=6,
    ),
    Kind("access", r"AKIA[A-Z0-9]{16,}", screen="AKIA"),
    Kind("hex", r"[0-9a-f]{24,}", screen=_LONG_RUN_PATTERN),
)
# Any other long mixed-case token is reported only if it is classified as live.
OPAQUE_TOKEN = Kind("opaque", r"[A-Za-z0-9+_-]{32,}", screen=_LONG_RUN_PATTERN)
SECRET_KINDS = (*BASE_SECRET_KINDS, OPAQUE_TOKEN)


def scan_secrets(
    docs: DataFrame,
    repository: Column | str = "doc_id",
    owner: Column | str = "source",
    example_repositories: int = 5,
    example_owners: int = 3,
) -> DataFrame:
    """Detect the secrets in ``doc_id, text`` rows and classify each by its prevalence in the corpus.

    Returns one row per finding: ``doc_id, fingerprint, kind, start, end, value_start, secret_hash,
    n_repositories, n_owners, verdict``. Offsets are zero-based code points with an exclusive end, and the
    value itself is never returned. The verdict is ``example`` if the value occurs in at least
    ``example_repositories`` repositories across at least ``example_owners`` owners, ``live`` if it has one
    owner and looks random, and otherwise ``unclear``. Findings of different kinds may overlap.

    Texts are scanned in full; null texts, empty texts and empty tables yield no findings. Null owners count
    as one owner, and an owner's null repositories as one repository. Null ids are passed through. Duplicate
    rows are reported and counted once. Other columns are ignored.
    """
    rows = docs.select("doc_id", "text", repository, owner).toDF(
        "doc_id", "text", "repository", "owner"
    )
    matched = rows.filter(_has_candidate("text")).select(
        "doc_id",
        fingerprint(),
        "repository",
        "owner",
        F.concat(*map(_find_matches, SECRET_KINDS)).alias("matches"),
    )
    # inline_outer stops Spark from re-evaluating all patterns in an inferred filter for empty arrays.
    exploded = matched.select(
        *DOCUMENT_KEY, "repository", "owner", F.inline_outer("matches")
    )
    candidates = materialize(exploded.filter(F.col("kind").isNotNull()))

    # Aggregate in three stages, each with a map-side combine, so a value in every document does not cause skew.
    occurrences = candidates.select("secret_hash", "owner", "repository").distinct()
    repos_per_owner = occurrences.groupBy("secret_hash", "owner").count()
    prevalence = repos_per_owner.groupBy("secret_hash").agg(
        F.sum("count").alias("n_repositories"), F.count("*").alias("n_owners")
    )

    is_example = (F.col("n_repositories") >= example_repositories) & (
        F.col("n_owners") >= example_owners
    )
    is_live = (F.col("n_owners") == 1) & F.col("looks_random")
    return (
        lookup_join(
            candidates.drop("repository", "owner").distinct(),
            prevalence,
            ["secret_hash"],
        )
        .withColumn(
            "verdict",
            F.when(is_example, "example").when(is_live, "live").otherwise("unclear"),
        )
        .filter((F.col("kind") != OPAQUE_TOKEN.name) | (F.col("verdict") == "live"))
        .drop("looks_random")
    )


def build_masking_edits(findings: DataFrame) -> DataFrame:
    """Return the ``doc_id, start, end, replacement`` edits that mask all values not classified as examples."""
    return _merge_mask_spans(findings).select(
        "doc_id", F.inline("spans"), F.lit(MASK).alias("replacement")
    )


def mask_secrets(docs: DataFrame, **scan_options) -> DataFrame:
    """Replace the value of every non-example finding with ``MASK``; overlapping findings share one mask.

    All rows and columns are preserved, and only ``text`` changes; a null text stays null. Most texts
    have no candidate and pass through without a shuffle.
    """
    candidate_docs = materialize(docs.filter(_has_candidate("text")))
    spans = _merge_mask_spans(scan_secrets(candidate_docs, **scan_options))
    text = F.col("document.text")
    unmasked_segments = _split_around_spans(text, F.col("spans"))
    masked = F.col("document").withField(
        "text", F.coalesce(F.array_join(unmasked_segments, MASK), text)
    )
    rewritten = lookup_join(
        to_keyed_documents(candidate_docs), spans, DOCUMENT_KEY, "left"
    ).select(masked.alias("document"))
    return docs.filter(~_has_candidate("text")).union(rewritten.select("document.*"))


def _split_around_spans(text: Column, spans: Column) -> Column:
    """Return the text segments before, between and after the sorted spans.

    ``substring`` scans from the start of a string, so segments are sliced from short blocks instead of the full text.
    """

    def extract_segments(blocks: Column) -> Column:
        def extract(start: Column, end: Column) -> Column:
            first, last = (
                F.floor(position / _BLOCK_CHARS).cast("int")
                for position in (start, end)
            )
            block_text = F.array_join(F.slice(blocks, first + 1, last - first + 1), "")
            return F.substring(block_text, start % _BLOCK_CHARS + 1, end - start)

        return F.zip_with(
            F.array_prepend(spans["end"], 0),
            F.array_append(spans["start"], F.length(text)),
            extract,
        )

    return let(
        F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_BLOCK_CHARS}}}"), 0),
        extract_segments,
    )


def _has_candidate(text_col: str) -> Column:
    """Check whether any secret pattern matches. Full patterns run only on the few texts that pass their prefilter."""
    padded = F.concat(F.lit(" "), or_empty(text_col))
    conditions = (
        padded.rlike(prefilter) & padded.rlike("|".join(kind.pattern for kind in kinds))
        for prefilter, kinds in groupby(SECRET_KINDS, lambda kind: kind.screen)
    )
    return F.greatest(*conditions)


def _find_matches(kind: Kind) -> Column:
    """Return the leftmost non-overlapping matches in ``text``, with offsets summed from gap and match lengths."""

    def to_finding(match: Column, end: Column) -> Column:
        value = F.regexp_extract(match, kind.pattern, kind.value_group)
        finding = F.struct(
            F.lit(kind.name).alias("kind"),
            (end - F.length(match)).alias("start"),
            end.alias("end"),
            (end - F.length(value)).alias("value_start"),
            F.sha2(value, 256).alias("secret_hash"),
            _looks_random(value, mixed_case=kind is OPAQUE_TOKEN).alias("looks_random"),
        )
        return F.when(F.length(value) >= kind.least_chars, finding)

    matches = F.regexp_extract_all("text", F.lit(kind.pattern), 0)
    lengths = F.zip_with(
        F.split("text", kind.pattern),
        matches,
        lambda gap, match: F.length(gap) + F.length(match),
    )
    return F.array_compact(
        F.zip_with(matches, _prefix_sums(F.array_compact(lengths)), to_finding)
    )


def _prefix_sums(values: Column) -> Column:
    """Compute prefix sums with a Hillis-Steele scan. A sequential fold would copy the array for every element."""

    def add_shifted(sums: Column, stride: Column) -> Column:
        updated = F.transform(
            sums, lambda x, i: x + F.coalesce(F.get(sums, i - stride), F.lit(0))
        )
        return F.when(stride < F.size(sums), updated).otherwise(sums)

    return F.aggregate(F.lit([1 << bit for bit in range(31)]), values, add_shifted)


def _looks_random(value: Column, mixed_case: bool) -> Column:
    char_classes = ("[0-9]", "[a-z]", "[A-Z]") if mixed_case else ("[0-9]", "[A-Za-z]")
    n_distinct_chars = F.size(
        F.filter(F.split(F.lit(_VALUE_ALPHABET), ""), lambda char: value.contains(char))
    )
    is_diverse = F.least(*map(value.rlike, char_classes)) & (n_distinct_chars >= 8)
    return is_diverse if mixed_case else is_diverse | (n_distinct_chars >= 12)


def _merge_mask_spans(findings: DataFrame) -> DataFrame:
    """Return ``doc_id, fingerprint, spans`` with sorted, disjoint spans to mask, at most one per text character."""

    def merge_intervals(bounds: Column) -> Column:
        # With starts and ends sorted independently, a gap occurs wherever an end precedes the next start.
        starts, ends = bounds["starts"], bounds["ends"]
        span_starts = F.filter(
            starts, lambda start, i: F.coalesce(F.get(ends, i - 1) < start, F.lit(True))
        )
        span_ends = F.filter(
            ends, lambda end, i: F.coalesce(end < F.get(starts, i + 1), F.lit(True))
        )
        return F.zip_with(
            span_starts,
            span_ends,
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        )

    bounds = F.struct(
        F.sort_array(F.collect_list("value_start")).alias("starts"),
        F.sort_array(F.collect_list("end")).alias("ends"),
    )
    return (
        findings.filter("verdict != 'example'")
        .groupBy(DOCUMENT_KEY)
        .agg(let(bounds, merge_intervals).alias("spans"))
    )

"""Allow or block URLs by host and path rules, using a sort-merge range join.

With its labels reversed, ``example.org`` becomes ``org.example.``, a prefix of every subdomain's key.
Keys that share a prefix form a contiguous range in sort order, and these ranges nest. Rules and URLs
are therefore sorted together and scanned with a stack of active rules: once to match hosts, and once
to match paths within each host. Neither side is broadcast or needs to be small.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadrangle.llm.corpus import or_empty
from quadrangle.llm.frames import with_running_totals
from quadrangle.operators.joins import lookup_join, union_all
from quadrangle.sources.scratch import materialize

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_SLOTS_PER_WORD = 32


def filter_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Evaluate each ``page_id, url`` row against the ``host, path, verdict`` rows in ``rules``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased. The path
    runs from there to ``?`` or ``#``. A rule matches its host and all subdomains if its path is a prefix of
    the URL's. The longest rule takes precedence; ties go to the longer host, then to ``block`` over ``allow``.

    Returns ``page_id, host, path, rule, verdict`` for every input row, including duplicates and null ids.
    ``rule`` is the host and path of the best match. If no rule matches, it is null and the verdict is ``default``.
    A null URL, or one without ``://``, has an empty host and path; URLs are never truncated.
    A rule with a null path matches every path, and a rule without a host or verdict is ignored. Other columns
    are ignored, and either table may be empty.
    """
    url = or_empty("url")
    parsed_urls = pages.select(
        "page_id",
        _ascii_lower(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
    )
    rules = materialize(_normalize_rules(rules))

    hosts = (
        parsed_urls.select("host")
        .distinct()
        .withColumn("key", _reverse_host(F.col("host")))
    )
    matched_hosts = _match_prefixes(hosts, rules.select(F.col("host_key").alias("key")))
    probes = (
        lookup_join(
            parsed_urls.select("host", "path").distinct(), matched_hosts, ["host"]
        )
        .select("host", "path", F.explode("stack").alias("host_key"))
        .select("host", "path", _path_key().alias("key"))
    )
    longest_matches = _match_prefixes(probes, rules.select("key")).select(
        "host", "path", F.element_at("stack", -1).alias("key")
    )
    precedence = F.struct(F.length("rule"), F.length("host_key"))
    best_matches = (
        lookup_join(longest_matches, rules, ["key"])
        .groupBy("host", "path")
        .agg(
            F.max_by("rule", precedence).alias("rule"),
            F.max_by("verdict", precedence).alias("verdict"),
        )
    )
    return lookup_join(parsed_urls, best_matches, ["host", "path"], "left").fillna(
        {"verdict": default}
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def _reverse_host(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _path_key() -> Column:
    """Build the ``host_key?path`` join key. Hosts cannot contain ``?``, so keys never prefix-match across hosts."""
    return F.concat("host_key", F.lit("?"), "path")


def _normalize_rules(rules: DataFrame) -> DataFrame:
    return (
        rules.filter("host != '' AND verdict IS NOT NULL")
        .groupBy(
            _ascii_lower(F.col("host")).alias("host"), or_empty("path").alias("path")
        )
        .agg(F.max("verdict").alias("verdict"))
        .withColumn("host_key", _reverse_host(F.col("host")))
        .select(
            "host_key",
            _path_key().alias("key"),
            F.concat("host", "path").alias("rule"),
            "verdict",
        )
    )


def _match_prefixes(probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Replace each probe's ``key`` with a ``stack`` of matching prefixes, shortest first, and drop unmatched rows.

    A prefix is pushed at its own key and popped after the last key it matches. Every stack entry is a
    prefix of the current key, so its length identifies it. The stack is therefore a bitmask with one bit
    per length: pushes and pops are additions, and a running total carries it across partitions. Only the
    distinct lengths are collected to the driver, and their count is bounded by the longest rule's length.
    """
    prefixes = prefixes.distinct()
    lengths = sorted(
        length for (length,) in prefixes.select(F.length("key")).distinct().collect()
    )
    mask_words = range(max(math.ceil(len(lengths) / _SLOTS_PER_WORD), 1))
    slot_lengths = F.lit(lengths).cast("array<int>")
    key_bytes = F.col("key").cast("binary")

    def get_word_and_bit(slot: Column) -> tuple[Column, Column]:
        return F.floor(slot / _SLOTS_PER_WORD).cast("int"), (
            slot % _SLOTS_PER_WORD
        ).cast("int")

    def build_boundary_events(sort_key: Column, sign: int) -> DataFrame:
        word, bit = get_word_and_bit(
            F.array_position(slot_lengths, F.length("key")) - 1
        )
        delta = F.call_function("shiftleft", F.lit(sign).cast("bigint"), bit)
        return prefixes.select(
            sort_key.alias("at"),
            *(F.when(word == w, delta).alias(f"step_{w}") for w in mask_words),
        )

    def is_active(_: Column, slot: Column) -> Column:
        word, bit = get_word_and_bit(slot)
        return (
            F.getbit(F.get(F.array(*(f"open_{w}" for w in mask_words)), word), bit) == 1
        )

    # 0xFF never occurs in UTF-8, so it is a safe upper bound. Boundary events have a null tie-breaker and
    # sort first; the probes' tie-breaker lets a skewed key span multiple range partitions.
    push_events = build_boundary_events(key_bytes, 1)
    pop_events = build_boundary_events(F.concat(key_bytes, F.lit(b"\xff")), -1)
    probe_events = probes.withColumns(
        {"at": key_bytes, "tie_break": F.xxhash64(*probes.columns)}
    )
    events = union_all([push_events, pop_events, probe_events]).fillna(
        {f"step_{w}": 0 for w in mask_words}
    )
    events_with_masks = with_running_totals(
        events, ["at", "tie_break"], {f"open_{w}": f"step_{w}" for w in mask_words}
    )

    matched = events_with_masks.filter(
        F.col("key").isNotNull() & (sum(F.col(f"open_{w}") for w in mask_words) > 0)
    )
    stack = F.transform(
        F.filter(slot_lengths, is_active), lambda length: F.left(F.col("key"), length)
    )
    return matched.select(*probes.drop("key").columns, stack.alias("stack"))

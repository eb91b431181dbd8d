"""Parallel detection of unique constraint violations, with the semantics of sequential updates.

Rows are updated once each in ascending ID order, and an update fails if another row holds the target value at that
point. Each value therefore has a single candidate: the first row to request it after its current holder is processed.
That candidate succeeds if and only if the holder's update did, so the dependencies form linear chains. Pointer jumping
resolves them in a number of passes logarithmic in the length of the longest chain.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrangle.operators.joins import lookup_join, filter_not_null
from quadrangle.sources.scratch import Generations, materialize


def find_conflicting_updates(updates: DataFrame, existing_rows: DataFrame) -> DataFrame:
    """Return the ``id`` of each update whose target value is already in use.

    ``updates`` has one ``id, value`` per row whose value is changing. ``existing_rows`` must include the ``id, value``
    of every row that initially holds a requested value. A value held by multiple rows never becomes available.
    """
    existing_values = existing_rows.groupBy("value").agg(
        F.max("id").alias("waits_for"), F.count("*").alias("n_holders")
    )
    eligible = lookup_join(updates, existing_values, ["value"], "left").filter(
        "n_holders IS NULL OR (n_holders = 1 AND id > waits_for)"
    )
    candidates = eligible.groupBy("value", "waits_for").agg(F.min("id").alias("id"))
    with Generations() as scratch:
        remaining = scratch.advance("hopeful", candidates.select("id", "waits_for"))
        while not (pending := filter_not_null(remaining, "waits_for")).isEmpty():
            next_pointers = pending.join(
                remaining.toDF("waits_for", "next"), "waits_for"
            ).select("id", "next")
            remaining = scratch.advance(
                "hopeful", remaining.filter("waits_for IS NULL").union(next_pointers)
            )
        return materialize(updates.select("id").join(remaining, "id", "anti"))

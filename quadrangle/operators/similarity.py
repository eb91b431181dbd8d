"""Exact top-k Jaccard similarity search over sets with skewed member frequencies.

A member of ``n`` sets contributes to ``n ** 2`` intersections, so members are handled by frequency:

* Regular members belong to a bounded number of sets, so their set pairs are enumerated directly.
* Hot members never generate set pairs. Sets with the same hot members form an equivalence class, and shared
  hot members are counted once per relevant pair of classes. The pairs from regular members give each set a
  similarity threshold. A set is searched further only if its hot members alone could reach that threshold,
  using a prefix filter on the rarest of them and a size filter on the candidates. For equal overlap, a smaller
  candidate is always at least as similar, so only the smallest few are kept.
* Classes with only a few hot members are not paired with each other at all. Each subset of their members is indexed
  to the smallest few sets that contain it, and a set's best matches are found by looking up its own subsets.

A member that occurs in every set therefore adds one class rather than a quadratic number of pairs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrangle.functions.numbers import exact_ratio, or_zero
from quadrangle.operators.joins import (
    lookup_join,
    sharded_join,
    repartition_for_fanout,
    with_group_totals,
)
from quadrangle.operators.ordering import number_rows_per_group, top_per_group
from quadrangle.sources.scratch import materialize, materialize_with_count

HOT_MEMBER_THRESHOLD = 256

MAX_SMALL_CLASS_MEMBERS = 8
"""Classes with up to this many members use subset lookup, provided the query sets outnumber the possible subsets."""

_CLASSES_PER_SHARD = 1024


def find_most_similar_sets(
    memberships: DataFrame,
    limit: int,
    min_shared: int,
    hot_threshold: int = HOT_MEMBER_THRESHOLD,
) -> DataFrame:
    """For each set, find the ``limit`` most similar sets that share at least ``min_shared`` members.

    ``memberships`` must have distinct ``set_id, member`` rows. Returns ``set_id, place, other_id,
    shared, jaccard``. Ties are broken by most shared members, then by lowest id. ``hot_threshold``
    affects only performance, never the result.
    """
    memberships = materialize(memberships)
    sizes = memberships.groupBy("set_id").agg(F.count("*").alias("size"))
    hot_members, n_hot = materialize_with_count(
        memberships.groupBy("member")
        .count()
        .filter(F.col("count") > hot_threshold)
        .select("member")
    )
    has_min_shared = F.col("shared") >= min_shared
    if n_hot:
        classes, class_members = _group_by_hot_members(
            lookup_join(memberships, hot_members, ["member"], "semi"), sizes
        )
        regular_pairs = _count_shared_members(
            lookup_join(memberships, hot_members, ["member"], "anti")
        )
        pairs = _symmetrize_pairs(
            _add_hot_member_counts(regular_pairs, classes, class_members).filter(
                has_min_shared
            )
        )
        top_k = materialize(_top_k_by_jaccard(pairs, sizes, limit))
        search_bounds = materialize(
            _build_search_bounds(
                classes, top_k.filter(F.col("place") == limit), min_shared
            )
        )
        pairs = (
            top_k.select("set_id", "other_id", "shared")
            .unionByName(
                _find_hot_member_candidates(
                    search_bounds, classes, class_members, limit
                ).filter(has_min_shared)
            )
            .groupBy("set_id", "other_id")
            .agg(F.max("shared").alias("shared"))
        )
    else:
        pairs = _symmetrize_pairs(
            _count_shared_members(memberships).filter(has_min_shared)
        )
    return _top_k_by_jaccard(pairs, sizes, limit)


def _top_k_by_jaccard(pairs: DataFrame, sizes: DataFrame, limit: int) -> DataFrame:
    candidates = lookup_join(pairs, sizes, ["set_id"])
    candidates = lookup_join(
        candidates, sizes.toDF("other_id", "other_size"), ["other_id"]
    )
    shared = F.col("shared")
    union_size = F.col("size") + F.col("other_size") - shared
    order_by = [exact_ratio(shared, union_size).desc(), shared.desc(), "other_id"]
    return top_per_group(candidates, ["set_id"], order_by, limit).select(
        "set_id", "place", "other_id", "shared", (shared / union_size).alias("jaccard")
    )


def _count_shared_members(regular_memberships: DataFrame) -> DataFrame:
    """Count the regular members shared by each pair of sets, where ``set_id < other_id``."""
    later_sets = F.slice("sets", F.col("position") + 2, F.size("sets"))
    return (
        repartition_for_fanout(regular_memberships, "member")
        .groupBy("member")
        .agg(F.sort_array(F.collect_list("set_id")).alias("sets"))
        .select("sets", F.posexplode("sets").alias("position", "set_id"))
        .select("set_id", F.explode(later_sets).alias("other_id"))
        .groupBy("set_id", "other_id")
        .agg(F.count("*").alias("shared"))
    )


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    reversed_pair = F.struct(
        F.col("other_id").alias("set_id"), F.col("set_id").alias("other_id")
    )
    return pairs.select(
        F.inline(F.array(F.struct("set_id", "other_id"), reversed_pair)), "shared"
    )


def _group_by_hot_members(
    hot_memberships: DataFrame, sizes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return ``set_id, class, size`` for the sets with hot members, and the ``class, member`` rows of each class."""
    # A class is identified by its member count and a 128-bit digest, which avoids collecting the members into a list.
    digest = (
        F.bit_xor(F.xxhash64(F.lit(seed), "member")).alias(f"half_{seed}")
        for seed in range(2)
    )
    class_ids = hot_memberships.groupBy("set_id").agg(
        F.struct(F.count("*").alias("n_busy"), *digest).alias("class")
    )
    classes = materialize(class_ids.join(sizes, "set_id"))
    return classes, materialize(
        lookup_join(hot_memberships, classes, ["set_id"])
        .select("class", "member")
        .distinct()
    )


def _count_shared_hot_members(
    class_pairs: DataFrame, class_members: DataFrame
) -> DataFrame:
    """Count ``shared`` hot members per ``class, other_class``, probing the larger class with the smaller's members."""
    pair_cols = ("class", "other_class")
    ordered = (
        class_pairs.select(*pair_cols)
        .distinct()
        .withColumns({"fewer": F.least(*pair_cols), "more": F.greatest(*pair_cols)})
    )
    probes = ordered.join(class_members.toDF("fewer", "member"), "fewer")
    matches = lookup_join(
        probes, class_members.toDF("more", "member"), ["more", "member"], "semi"
    )
    return matches.groupBy(*pair_cols).agg(F.count("*").alias("shared"))


def _add_hot_member_counts(
    pairs: DataFrame, classes: DataFrame, class_members: DataFrame
) -> DataFrame:
    """Add each pair's count of shared hot members to its count of shared regular members."""
    classified = lookup_join(pairs, classes.drop("size"), ["set_id"], "left")
    classified = lookup_join(
        classified,
        classes.drop("size").toDF("other_id", "other_class"),
        ["other_id"],
        "left",
    )
    overlaps = _count_shared_hot_members(
        classified.filter("class IS NOT NULL AND other_class IS NOT NULL"),
        class_members,
    )
    joined = lookup_join(
        classified,
        overlaps.withColumnRenamed("shared", "busy"),
        ["class", "other_class"],
        "left",
    )
    return joined.select(
        "set_id", "other_id", (F.col("shared") + or_zero("busy")).alias("shared")
    )


def _build_search_bounds(
    classes: DataFrame, kth_matches: DataFrame, min_shared: int
) -> DataFrame:
    """Return sets whose top k may change, with a match's minimum overlap ``needed`` and maximum size ``largest``."""
    # The tolerance prevents floating-point error from pruning a tie.
    threshold = F.col("jaccard") * (1 - 1e-9)
    n_hot = F.col("class.n_busy")
    min_overlap = F.greatest(
        F.ceil(threshold * F.col("size")), F.lit(max(min_shared, 1))
    )
    max_size = F.coalesce(
        n_hot / threshold + n_hot - F.col("size"), F.lit(float("inf"))
    )
    query_sets = classes.join(kth_matches, "set_id", "left").filter(
        min_overlap <= n_hot
    )
    return query_sets.select(
        "set_id", "class", min_overlap.alias("needed"), max_size.alias("largest")
    )


def _find_candidate_classes(
    class_bounds: DataFrame,
    classes: DataFrame,
    class_members: DataFrame,
    small_class_limit: int,
) -> DataFrame:
    """Find candidate class pairs by prefix filtering on each class's rarest members.

    A class that shares ``needed`` members must contain at least one of any ``n_busy - needed + 1`` members, so
    probing the rarest is sufficient. Pairs where both classes have at most ``small_class_limit`` members are skipped.
    """
    query_members = lookup_join(
        with_group_totals(class_members, ["member"], n_classes=F.count("*")),
        class_bounds,
        ["class"],
    )
    ranked = number_rows_per_group(
        query_members, ["class"], ["n_classes", "member"], "rank"
    )
    size_flags = F.expr(
        f"explode(if(class.n_busy > {small_class_limit}, array(false, true), array(true)))"
    )
    prefixes = ranked.filter("rank <= class.n_busy - needed + 1").withColumn(
        "is_large", size_flags
    )
    min_sizes = classes.groupBy("class").agg(F.min("size").alias("smallest"))
    inverted_index = lookup_join(class_members, min_sizes, ["class"]).withColumn(
        "is_large", F.col("class.n_busy") > small_class_limit
    )
    inverted_index = inverted_index.withColumnRenamed("class", "other_class")
    candidates = sharded_join(
        inverted_index, prefixes, ["member", "is_large"], _CLASSES_PER_SHARD
    )
    return candidates.filter("smallest <= largest AND other_class.n_busy >= needed")


def _find_hot_member_candidates(
    search_bounds: DataFrame, classes: DataFrame, class_members: DataFrame, limit: int
) -> DataFrame:
    """For each query set, find the candidates that could reach its top k on hot members alone."""
    small_class_limit = (
        MAX_SMALL_CLASS_MEMBERS
        if search_bounds.count() > 1 << MAX_SMALL_CLASS_MEMBERS
        else 0
    )
    class_bounds = search_bounds.groupBy("class").agg(
        F.min("needed").alias("needed"), F.max("largest").alias("largest")
    )
    smallest_sets = _keep_smallest_sets(
        classes.toDF("other_id", "other_class", "size"), limit, "other_class"
    )
    overlaps = _count_shared_hot_members(
        _find_candidate_classes(
            class_bounds, classes, class_members, small_class_limit
        ),
        class_members,
    )
    candidates = overlaps.join(smallest_sets, "other_class").drop("other_class")
    if small_class_limit:
        small_class_members = class_members.filter(
            F.col("class.n_busy") <= small_class_limit
        )
        candidates = candidates.unionByName(
            _find_candidates_by_subsets(
                class_bounds, small_class_members, smallest_sets, limit
            )
        )
    pruned = materialize(_keep_smallest_sets(candidates, limit, "class", "shared"))
    return (
        search_bounds.join(pruned, "class")
        .filter("set_id <> other_id")
        .select("set_id", "other_id", "shared")
    )


def _find_candidates_by_subsets(
    class_bounds: DataFrame,
    class_members: DataFrame,
    smallest_sets: DataFrame,
    limit: int,
) -> DataFrame:
    """Find candidates for small classes by joining on subsets of their members.

    Returns ``class, other_id, size, shared``. ``shared`` may be an undercount, but is exact for the best matches.
    """
    member_lists = class_members.groupBy("class").agg(
        F.sort_array(F.collect_list("member")).alias("members")
    )
    subsets = (
        repartition_for_fanout(member_lists, "class")
        .selectExpr(
            "*", "explode(sequence(1, shiftleft(1, size(members)) - 1)) AS mask"
        )
        .selectExpr(
            "class", "filter(members, (member, at) -> getbit(mask, at) = 1) AS subset"
        )
    )
    subset_index = _keep_smallest_sets(
        subsets.toDF("other_class", "subset").join(smallest_sets, "other_class"),
        limit,
        "subset",
    )
    probes = lookup_join(subsets, class_bounds, ["class"]).filter(
        "size(subset) >= needed"
    )
    shared = F.max(F.size("subset")).cast("bigint").alias("shared")
    return (
        probes.join(subset_index, "subset")
        .groupBy("class", "other_id", "size")
        .agg(shared)
    )


def _keep_smallest_sets(sets: DataFrame, limit: int, *group_cols: str) -> DataFrame:
    """Keep the ``limit + 1`` smallest sets per group. The extra one allows for a set matching itself."""
    return top_per_group(sets, group_cols, ["size", "other_id"], limit + 1).drop(
        "place"
    )

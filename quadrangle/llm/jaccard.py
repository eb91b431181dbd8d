"""Exact Jaccard similarity self-join on word shingles, with prefix filtering under multiple global orderings.

Two sets that meet the threshold have overlapping prefixes under any global ordering. Following
Rong et al., "Efficient and scalable processing of string similarity join", 2013, candidates come from
an inverted index of the first ordering's prefixes, must also overlap in the prefixes of all other orderings,
and only then are verified by full set intersection. Shingles are compared by their 64-bit hashes.

``find_jaccard_links`` returns every link (similar pair). ``find_jaccard_groups`` returns the connected components
of those links, skipping already connected pairs to avoid quadratic cost on large groups of near-duplicates.

Text is split on ASCII whitespace, with A to Z lowercased. A text's set is the distinct ``width``-word
shingles of the full text, or a single shingle of all its words if it has fewer than ``width``.
Null texts and texts with no words have an empty set and match nothing, not even each other. The threshold
is inclusive. Columns other than ``doc_id`` and ``text`` are ignored, and empty input gives empty output.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadrangle.llm.corpus import DOCUMENT_KEY, fingerprint, to_keyed_documents
from quadrangle.llm.frames import broadcast_if_small, with_component_id
from quadrangle.llm.shingle_profiles import CHUNK_BYTES, build_shingle_profiles
from quadrangle.operators.components import connected_components
from quadrangle.operators.joins import (
    lookup_join,
    repartition_for_fanout,
    with_group_totals,
)
from quadrangle.sources.scratch import materialize, materialize_with_metrics

POSTINGS_PER_SHARD = 1_024


def find_jaccard_groups(
    docs: DataFrame, width: int = 5, threshold: float = 0.8, **join_options
) -> DataFrame:
    """Return ``doc_id, fingerprint, n_shingles, component_id`` for every input row, including duplicates.

    ``component_id`` is the smallest id in the row's connected component, including its own. Rows with a null
    id are matched like any other, and ``component_id`` is null only if the component has no non-null id.
    """
    return _find_components(
        _SimilarityJoin(docs, width, threshold, **join_options)
    ).drop("group")


def find_jaccard_links(
    docs: DataFrame, width: int = 5, threshold: float = 0.8, **join_options
) -> tuple[DataFrame, DataFrame]:
    """Return all links between distinct texts, and a mapping from each row to its text's representative.

    A text's representative is the smallest id with that text. Links are ``doc_id_a, doc_id_b, jaccard`` with
    the smaller representative first. Members are ``doc_id, representative, n_shingles``, one per input row.
    """
    join = _SimilarityJoin(docs, width, threshold, **join_options)
    members = materialize(
        with_group_totals(join.members(), ["node"], representative=F.min("doc_id"))
    )
    links = join.verified(
        join.pairs_across(join.postings.withColumn("component", F.col("node")))
    )
    for side in ("a", "b"):
        links = lookup_join(
            links,
            members.select("node", "representative")
            .distinct()
            .toDF(side, f"id_{side}"),
            [side],
        )
    ids = F.sort_array(F.array("id_a", "id_b"))
    return (
        links.select(ids[0].alias("doc_id_a"), ids[1].alias("doc_id_b"), "jaccard"),
        members.select("doc_id", "representative", "n_shingles"),
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8, **join_options
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each near-duplicate group, preserving all columns.

    Ties on id are broken by text hash. Rows with no words belong to no group and are always kept.
    """
    sort_key = F.struct(F.col("doc_id").isNull().alias("lacks_id"), *DOCUMENT_KEY)
    grouped = _find_components(_SimilarityJoin(docs, width, threshold, **join_options))
    key_counts = (
        grouped.filter("n_shingles > 0").groupBy("group", *DOCUMENT_KEY).count()
    )
    flagged = with_group_totals(key_counts, ["group"], best=F.min(sort_key)).withColumn(
        "stays", sort_key == F.col("best")
    )
    # List only keys to drop or deduplicate. Other rows pass through an anti join, with no shuffle if the list is small.
    duplicate_keys = materialize(
        flagged.filter("NOT stays OR count > 1").select(*DOCUMENT_KEY, "stays")
    )

    keyed_docs = to_keyed_documents(docs)
    unique_docs = lookup_join(
        keyed_docs,
        broadcast_if_small(duplicate_keys.drop("stays")),
        DOCUMENT_KEY,
        "left_anti",
    )
    exact_duplicates = lookup_join(
        keyed_docs,
        broadcast_if_small(duplicate_keys.filter("stays").drop("stays")),
        DOCUMENT_KEY,
        "left_semi",
    )
    return unique_docs.union(exact_duplicates.dropDuplicates(DOCUMENT_KEY)).select(
        "document.*"
    )


class _SimilarityJoin:
    """Stages of the similarity self-join over one corpus. Identical texts share a single node."""

    def __init__(
        self,
        docs: DataFrame,
        width: int,
        threshold: float,
        n_orders: int = 3,
        chunk_bytes: int = CHUNK_BYTES,
        postings_per_shard: int = POSTINGS_PER_SHARD,
    ):
        if min(width, n_orders) < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "width and n_orders must be positive, and threshold above 0 and at most 1"
            )
        self.threshold = Fraction(threshold).limit_denominator(1_000_000)
        self.postings_per_shard = postings_per_shard
        self.rows, metrics = materialize_with_metrics(
            docs.select(
                "doc_id", fingerprint(), F.octet_length("text").alias("n_bytes")
            ),
            total=F.sum("n_bytes"),
        )
        self.profiles = materialize(
            build_shingle_profiles(
                docs,
                metrics["total"] or 0,
                width,
                self.threshold,
                n_orders,
                chunk_bytes,
            )
        )
        self.linkable = self.profiles.filter("centrality IS NOT NULL")
        prefix_shingles = self.linkable.withColumn("n_shared", F.size("shared")).select(
            "node",
            "size",
            "centrality",
            "n_shared",
            F.posexplode("prefix").alias("position", "shingle"),
        )
        remaining = (
            (F.col("n_shared") - F.col("position")).cast("bigint").alias("remaining")
        )
        self.postings = prefix_shingles.select(
            "shingle",
            "node",
            F.struct("centrality", "node", "size", remaining).alias("a"),
        )

    def members(self) -> DataFrame:
        """Return ``doc_id, fingerprint, node, n_shingles`` for every input row."""
        sizes = self.profiles.select(
            "fingerprint", "node", F.col("size").alias("n_shingles")
        )
        return lookup_join(self.rows.select(DOCUMENT_KEY), sizes, ["fingerprint"])

    def pairs_with_leaders(self) -> DataFrame:
        """Pair each posting with its shingle's leader: the highest-centrality posting, often the original text."""
        leaders = self.postings.groupBy("shingle").agg(
            F.max("a").alias("b"), F.count("*").alias("n")
        )
        return self._candidates(
            lookup_join(self.postings, leaders.filter("n > 1"), ["shingle"])
        )

    def pairs_across(self, postings: DataFrame) -> DataFrame:
        """Generate candidate pairs from postings that share a shingle but differ in ``component``.

        Postings in a shingle's largest component are left off the probe side, so they never join with each other.
        A posting is *early* if it has enough shingles remaining to match a set of its own size, as the smaller set of
        a link must. Late postings, such as those of a template shared by many pages, therefore never join with each
        other either. Both kinds are sharded to spread the join across tasks; early shards have negative ids.
        """
        postings = postings.withColumn(
            "is_early", self._is_enough(F.col("a.remaining"), 2 * F.col("a.size"))
        )
        component_counts = postings.groupBy("shingle", "component").agg(
            F.count("*").alias("count"), F.count_if("is_early").alias("n_early")
        )
        shingle_stats = component_counts.groupBy("shingle").agg(
            F.max(F.struct("count", "component"))["component"].alias("main"),
            F.ceil(F.sum("n_early") / self.postings_per_shard).alias("early_shards"),
            F.ceil(
                F.sum(F.col("count") - F.col("n_early")) / self.postings_per_shard
            ).alias("late_shards"),
            F.count("*").alias("n_components"),
        )
        eligible = materialize(
            lookup_join(
                postings,
                shingle_stats.filter("n_components > 1 AND early_shards > 0"),
                ["shingle"],
            )
        )

        probe_shard_expr = "explode(sequence(-early_shards, if(is_early, late_shards, 0) - 1)) AS shard"
        probe_side = eligible.filter("component != main").selectExpr(
            "shingle", "a", "component", "main", probe_shard_expr
        )
        index_shard_expr = "if(is_early, -1 - pmod(xxhash64(node), early_shards), pmod(xxhash64(node), late_shards)) AS shard"
        index_side = eligible.selectExpr(
            "shingle", "a AS b", "component AS other", index_shard_expr
        )
        join_keys = ["shingle", "shard"]
        joined = repartition_for_fanout(probe_side, *join_keys).join(
            repartition_for_fanout(index_side, *join_keys), join_keys
        )
        return self._candidates(joined.filter("other = main OR other > component"))

    def verified(self, pairs: DataFrame) -> DataFrame:
        """Return verified links as ``a, b, jaccard``. Full sets are fetched only for pairs that pass every prefix filter."""
        prefixes_overlap = F.forall(
            F.zip_with("of_a", "of_b", F.arrays_overlap), lambda overlaps: overlaps
        )
        candidates = (
            self._with_both(pairs, F.col("other_prefixes"))
            .filter(prefixes_overlap)
            .select("a", "b")
        )

        overlap = F.size(F.array_intersect("of_a.shared", "of_b.shared"))
        size_sum = F.col("of_a.size") + F.col("of_b.size")
        set_pairs = self._with_both(candidates, F.struct("size", "shared"))
        links = set_pairs.filter(self._is_enough(overlap, size_sum))
        return links.select("a", "b", (overlap / (size_sum - overlap)).alias("jaccard"))

    def _is_enough(self, overlap: Column, size_sum: Column) -> Column:
        return (
            overlap.cast("bigint") * self.threshold.denominator
            >= (size_sum - overlap) * self.threshold.numerator
        )

    def _candidates(self, posting_pairs: DataFrame) -> DataFrame:
        """Apply the positional filter: from the first common shingle on, both sets need enough shingles to meet the threshold."""
        can_match = self._is_enough(
            F.least("a.remaining", "b.remaining"), F.col("a.size") + F.col("b.size")
        )
        candidates = posting_pairs.filter(
            can_match & (F.col("a.node") != F.col("b.node"))
        )
        return (
            candidates.select(
                F.least("a.node", "b.node"), F.greatest("a.node", "b.node")
            )
            .toDF("a", "b")
            .distinct()
        )

    def _with_both(self, pairs: DataFrame, value: Column) -> DataFrame:
        for side in ("a", "b"):
            pairs = lookup_join(
                pairs,
                self.linkable.select(
                    F.col("node").alias(side), value.alias(f"of_{side}")
                ),
                [side],
            )
        return pairs


def _find_components(join: _SimilarityJoin) -> DataFrame:
    """Find components in two passes: leader links connect most of each group, then all cross-component candidates are verified."""
    initial_labels = connected_components(join.verified(join.pairs_with_leaders()))
    cross_links = join.verified(
        join.pairs_across(with_component_id(join.postings, initial_labels))
    )
    merged_labels = connected_components(
        with_component_id(
            with_component_id(cross_links, initial_labels, "a", "a"),
            initial_labels,
            "b",
            "b",
        )
    )

    members = with_component_id(
        with_component_id(join.members(), initial_labels, name="group"),
        merged_labels,
        "group",
        "group",
    )
    members = with_group_totals(
        materialize(members), ["group"], smallest_id=F.min("doc_id")
    )
    component_id = F.when(F.col("n_shingles") > 0, F.col("smallest_id")).otherwise(
        F.col("doc_id")
    )
    return members.select(
        *DOCUMENT_KEY, "n_shingles", component_id.alias("component_id"), "group"
    )

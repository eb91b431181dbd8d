"""Community detection in a bipartite graph of members and the sets they belong to.

The two sides are updated alternately, assigning each node to the neighbouring community that maximizes
Barber's bipartite modularity (2007). Member pairs are never generated, so even a set containing a third of
all members has a cost linear in its rows, and the modularity term stops it from merging the graph into one community.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrangle.operators.bloom import apply_bloom_filter, split_by_bloom_filter
from quadrangle.operators.deltas import SIGN, compute_net_delta
from quadrangle.operators.joins import (
    fits_broadcast,
    lookup_join,
    with_join_hint,
    union_all,
)
from quadrangle.operators.parallel import map_concurrently
from quadrangle.sources.scratch import Generations, materialize

RECOUNT_THRESHOLD = 0.1
"""Link counts are fully recomputed once incremental updates exceed this fraction of the edges. Affects performance only."""

EDGES_PER_SHARD = 100_000
"""Link counting is sharded across multiple tasks for nodes with more edges than this."""


def detect_member_communities(memberships: DataFrame, hints: DataFrame) -> DataFrame:
    """Assign a community to each member, given distinct ``set_id, member`` rows.

    The search is greedy, so it starts from the better of two initial assignments of the sets: ``hints``
    (``set_id, community``) or one community per set. It stops when an iteration over both sides no longer improves
    modularity, which is computed as an integer to guarantee termination. Returns ``member, community, degree, links``,
    where ``degree`` is the number of sets the member belongs to and ``links`` is how many of those are in its community.
    """
    with Generations() as scratch:
        edges = base_edges = scratch.advance("edges", memberships)
        for node in ("member", "set_id"):
            degrees = scratch.advance(
                f"{node} degrees",
                base_edges.groupBy(node).agg(F.count("*").alias(f"{node}_degree")),
            )
            edges = lookup_join(edges, with_join_hint(degrees), [node], "left")
        edges = scratch.advance("edges", edges)
        n_edges = edges.count()

        def assign_members(
            side: _BipartiteSide, set_labels: DataFrame
        ) -> tuple[_BipartiteSide, DataFrame, int]:
            members = side.choose(set_labels)
            return side, members, members.agg(F.sum("surplus")).first()[0] or 0

        sets = edges.groupBy("set_id").agg(F.count("*").alias("degree"))
        initial_labels = {
            "hinted": sets.join(hints, "set_id"),
            "apart": sets.withColumn("community", F.col("set_id")),
        }
        trials = [
            (_BipartiteSide(name, "member", "set_id", edges, n_edges, scratch), labels)
            for name, labels in initial_labels.items()
        ]
        trial_results = map_concurrently(
            edges.sparkSession, lambda trial: assign_members(*trial), trials
        )
        member_side, members, modularity = max(
            trial_results, key=lambda result: result[2]
        )
        set_side = _BipartiteSide("sets", "set_id", "member", edges, n_edges, scratch)
        while True:
            _, members, new_modularity = assign_members(
                member_side, set_side.choose(members)
            )
            if new_modularity <= modularity:
                return materialize(
                    members.select("member", "community", "degree", "links")
                )
            modularity = new_modularity


class _BipartiteSide:
    """One side of the bipartite graph, with each node's link counts to the communities on the other side.

    Counting links shuffles every edge. Few nodes change community after the first iterations, so the counts are cached
    and updated incrementally from the edges of relabelled neighbours. The result is identical to a full recount.
    """

    def __init__(
        self,
        name: str,
        node: str,
        neighbour: str,
        edges: DataFrame,
        n_edges: int,
        scratch: Generations,
    ):
        self.name = name
        self.node = node
        self.neighbour = neighbour
        self.edges = edges.select(
            node, F.col(f"{node}_degree").alias("degree"), neighbour
        )
        self.n_edges, self.scratch = n_edges, scratch
        self._option = [node, "degree", "community"]
        self._counted: DataFrame | None = None
        self._counted_labels: DataFrame | None = None

    def choose(self, neighbours: DataFrame) -> DataFrame:
        """Assign each node to its best community. The ``surplus`` column sums to modularity times ``n_edges`` squared."""
        volumes = self._keep(
            "volumes",
            neighbours.groupBy("community").agg(F.sum("degree").alias("volume")),
        )
        links, volume = (
            F.col(name).cast("decimal(19, 0)") for name in ("links", "volume")
        )
        modularity_score = links * self.n_edges - volume * F.col("degree")
        best = (
            lookup_join(
                self._links(neighbours.select(self.neighbour, "degree", "community")),
                volumes,
                ["community"],
            )
            .groupBy(self.node, "degree")
            .agg(
                F.max(
                    F.struct(modularity_score.alias("surplus"), "community", "links")
                ).alias("best")
            )
        )
        return self._keep("choices", best.select(self.node, "degree", "best.*"))

    def _links(self, labels: DataFrame) -> DataFrame:
        if self._counted is not None:
            signed_labels = self._counted_labels.withColumn(
                SIGN, F.lit(-1)
            ), labels.withColumn(SIGN, F.lit(1))
            label_deltas = self._keep("moves", compute_net_delta(signed_labels))
            n_label_deltas, n_edge_updates = label_deltas.selectExpr(
                "count(*)", "coalesce(sum(degree), 0)"
            ).first()
            if n_edge_updates <= RECOUNT_THRESHOLD * self.n_edges:
                return self._corrected(label_deltas.drop("degree"), n_label_deltas)
        self._counted_labels = self._keep("labels", labels)
        self._counted = self._count(self._counted_labels.drop("degree"))
        return self._counted

    def _count(self, labels: DataFrame) -> DataFrame:
        """Count links per node and community, co-locating a node's counts so that ``choose`` shuffles one row per node."""
        shard = F.pmod(
            F.xxhash64(self.neighbour), F.ceil(F.col("degree") / EDGES_PER_SHARD)
        )
        labelled_edges = lookup_join(
            self.edges, with_join_hint(labels), [self.neighbour]
        ).select(*self._option, shard.alias("shard"))
        shards = labelled_edges.repartition(self.node, "shard").groupBy(
            *self._option, "shard"
        )
        counts = self._keep(
            "counts", shards.agg(F.count("*").alias("links")).drop("shard")
        )
        is_single_shard = F.col("degree") <= EDGES_PER_SHARD
        return counts.filter(is_single_shard).union(
            counts.filter(~is_single_shard).groupBy(self._option).sum("links")
        )

    def _corrected(self, label_deltas: DataFrame, n_label_deltas: int) -> DataFrame:
        """Return the cached link counts adjusted for label changes.

        Each positive delta is also emitted as a separate row to cover communities that are new to a node.
        If a count already exists, the updated total is larger and takes precedence in ``choose``.
        """
        join_key = [self.node, "community"]
        neighbour_key = [self.neighbour]
        candidate_edges = (
            self.edges
            if fits_broadcast(n_label_deltas)
            else apply_bloom_filter(
                self.edges, label_deltas, neighbour_key, n_label_deltas
            )
        )
        link_deltas = self._keep(
            "shifts",
            compute_net_delta(
                [
                    lookup_join(
                        candidate_edges,
                        with_join_hint(label_deltas, n_label_deltas),
                        neighbour_key,
                    ).drop(*neighbour_key)
                ]
            ),
        )
        candidate_counts = self._counted
        parts = []
        n_link_deltas = link_deltas.count()
        if not fits_broadcast(n_link_deltas):
            candidate_counts, *parts = split_by_bloom_filter(
                candidate_counts, link_deltas, join_key, n_link_deltas
            )
        joined = lookup_join(
            candidate_counts,
            with_join_hint(link_deltas.drop("degree"), n_link_deltas),
            join_key,
            "left",
        )
        parts.append(
            joined.selectExpr(*self._option, f"links + coalesce({SIGN}, 0) AS links")
        )
        return union_all([*parts, link_deltas.withColumnRenamed(SIGN, "links")]).filter(
            "links > 0"
        )

    def _keep(self, table: str, rows: DataFrame) -> DataFrame:
        return self.scratch.advance(f"{self.name} {table}", rows)

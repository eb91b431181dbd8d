"""Time interval overlap detection that avoids comparing all pairs within a group."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadrangle.functions.times import epoch_micros
from quadrangle.operators.joins import sharded_join
from quadrangle.sources.scratch import materialize

LARGE_GROUP_THRESHOLD = 256
"""A sharded join is used when any cell holds more intervals than this. Affects the query plan only."""

# Cell width grows by a factor of 2^4 with each grid level.
_BITS_PER_GRID = 4
_INTERVALS_PER_SHARD = 16


def find_overlapping_pairs(
    rows: DataFrame, group: str, key: str, start: str, end: str
) -> DataFrame:
    """Find each pair of overlapping half-open intervals within a group exactly once.

    Returns ``group``, the smaller ``key``, the larger as ``other_<key>``, ``overlap_start`` and
    ``overlap_end``. Keys must be unique within a group, and every interval must end after it starts.

    Time is binned into a hierarchy of grids with increasing cell width. Each interval is indexed in
    the finest grid whose cells are at least as wide as the interval, where it spans at most two cells,
    and probes that grid and all coarser ones. Only a few intervals indexed in one cell can be disjoint,
    so the cost scales with the number of actual overlaps, regardless of the distribution of durations.
    Skewed cells are sharded so that their pairs are generated across many tasks.
    """
    first_micros = epoch_micros(start)
    last_micros = epoch_micros(end) - 1
    index_level = F.ceil(F.log2(last_micros - first_micros + 1) / _BITS_PER_GRID).cast(
        "int"
    )
    intervals = materialize(
        rows.select(
            group,
            key,
            start,
            end,
            first_micros.alias("first"),
            last_micros.alias("last"),
            index_level.alias("home"),
        )
    )
    join_key = [group, "grid", "cell"]
    index_cells = _explode_grid_cells(intervals.withColumn("grid", F.col("home")))
    max_level, max_intervals_per_cell = (
        index_cells.groupBy(join_key).count().agg(F.max("grid"), F.max("count")).first()
    )
    probe_cells = _explode_grid_cells(
        intervals.withColumn(
            "grid", F.explode(F.sequence("home", F.lit(max_level or 0)))
        )
    )
    if (max_intervals_per_cell or 0) > LARGE_GROUP_THRESHOLD:
        candidate_pairs = sharded_join(
            index_cells, probe_cells, join_key, _INTERVALS_PER_SHARD
        )
    else:
        candidate_pairs = index_cells.alias("a").join(probe_cells.alias("b"), join_key)

    overlap_start = F.greatest("a.first", "b.first")
    is_overlapping = overlap_start <= F.least("a.last", "b.last")
    in_first_shared_cell = _grid_cell_index(overlap_start) == F.col("cell")
    is_canonical_order = (F.col("b.home") < F.col("a.home")) | (
        F.col(f"b.{key}") < F.col(f"a.{key}")
    )
    return candidate_pairs.filter(
        is_overlapping & in_first_shared_cell & is_canonical_order
    ).select(
        group,
        F.least(f"a.{key}", f"b.{key}").alias(key),
        F.greatest(f"a.{key}", f"b.{key}").alias(f"other_{key}"),
        F.greatest(f"a.{start}", f"b.{start}").alias("overlap_start"),
        F.least(f"a.{end}", f"b.{end}").alias("overlap_end"),
    )


def _grid_cell_index(micros: Column) -> Column:
    return F.call_function("shiftright", micros, F.col("grid") * _BITS_PER_GRID)


def _explode_grid_cells(intervals: DataFrame) -> DataFrame:
    cell_indices = F.sequence(
        _grid_cell_index(F.col("first")), _grid_cell_index(F.col("last"))
    )
    return intervals.withColumn("cell", F.explode(cell_indices))

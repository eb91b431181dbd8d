"""Row numbering, ranking and running aggregates that never move a whole table or group into one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quadrangle.operators.joins import lookup_join, union_all, with_group_totals
from quadrangle.sources.scratch import materialize


def _exclusive_prefix_sum(value_col: str, window: WindowSpec) -> Column:
    return F.coalesce(
        F.sum(value_col).over(window.rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0),
    )


def number_rows(
    rows: DataFrame, order_by: Sequence[Column | str], output_col: str, start: int = 1
) -> DataFrame:
    """Number rows consecutively from ``start`` in the given order.

    Rows are range-partitioned and numbered within each partition. The result is materialized so
    that task retries cannot change the numbering. Each partition is then offset by the row count
    of the preceding partitions. The offset table has one row per partition.
    """
    partitioned = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed = materialize(
        partitioned.withColumns(
            {"_range": F.spark_partition_id(), "_slot": F.monotonically_increasing_id()}
        )
    )
    partition_stats = indexed.groupBy("_range").agg(
        F.count("*").alias("size"), F.min("_slot").alias("first")
    )
    offset = _exclusive_prefix_sum("size", Window.orderBy("_range")) - F.col("first")
    offsets = partition_stats.select("_range", offset.alias("_shift"))
    return (
        indexed.join(F.broadcast(offsets), "_range")
        .withColumn(output_col, F.col("_slot") + F.col("_shift") + start)
        .drop("_range", "_slot", "_shift")
    )


def number_rows_per_group(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Number the rows of each group from 1. Large groups are distributed across tasks."""
    numbered = number_rows(rows, [*group_cols, *order_by], output_col)
    with_group_start = with_group_totals(numbered, group_cols, _first=F.min(output_col))
    return with_group_start.withColumn(
        output_col, F.col(output_col) - F.col("_first") + 1
    ).drop("_first")


def top_per_group(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with a 1-based row number in ``place``.

    Up to ``windowGroupLimitThreshold``, Spark keeps only each task's top rows before the shuffle, so
    few rows of a skewed group reach the window. Larger limits fall back to range-partitioned numbering.
    """
    pushdown_threshold = rows.sparkSession.conf.get(
        "spark.sql.optimizer.windowGroupLimitThreshold"
    )
    if limit <= int(pushdown_threshold):
        window = Window.partitionBy(*group_cols).orderBy(*order_by)
        ranked = rows.withColumn("place", F.row_number().over(window))
    else:
        ranked = number_rows_per_group(rows, group_cols, order_by, "place")
    return ranked.filter(F.col("place") <= limit).withColumn(
        "place", F.col("place").cast("int")
    )


def with_exclusive_prefix_sum(
    rows: DataFrame,
    value_col: str,
    output_col: str,
    *,
    order_by: Column | str,
    band: Column,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add the sum of ``value_col`` over the preceding rows of the same group.

    ``band`` splits the sort order into contiguous ranges, such as the date of a timestamp, and must
    be non-decreasing in that order. One window runs within each band and another over the band totals,
    so a task processes at most one band or one row per band. ``order_by`` must be unique within a group.
    """
    banded = rows.withColumn("_band", band)
    band_keys = [*within, "_band"]
    cross_band_window = Window.partitionBy(*within).orderBy("_band")
    band_offsets = (
        banded.groupBy(band_keys)
        .agg(F.sum(value_col).alias("total"))
        .select(
            *band_keys,
            _exclusive_prefix_sum("total", cross_band_window).alias("_carried"),
        )
    )
    local_sums = banded.withColumn(
        output_col,
        _exclusive_prefix_sum(
            value_col, Window.partitionBy(band_keys).orderBy(order_by)
        ),
    )
    joined = lookup_join(local_sums, band_offsets, band_keys)
    return joined.withColumn(output_col, F.col(output_col) + F.col("_carried")).drop(
        "_band", "_carried"
    )


def with_running_max_asof(
    probes: DataFrame,
    points: DataFrame,
    output_col: str,
    *,
    band_bits: int,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add to each probe row the maximum ``value`` of its group's points at or before its integer position ``at``.

    Duplicate positions are aggregated first, and bands of ``2 ** band_bits`` positions are scanned separately, so a
    task processes at most one band or one row per band regardless of group size. ``probes`` is read twice.
    """
    position_keys = [*within, "at"]
    band_keys = [*within, "_band"]
    maxima = (
        union_all(
            [points.select(*position_keys, "value"), probes.select(position_keys)]
        )
        .groupBy(position_keys)
        .agg(F.max("value"))
    )
    maxima = maxima.toDF(*position_keys, "value").withColumn(
        "_band", F.shiftright("at", band_bits)
    )
    preceding_bands = (
        Window.partitionBy(*within)
        .orderBy("_band")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_max = maxima.groupBy(band_keys).agg(
        F.max(F.max("value")).over(preceding_bands).alias("_carried")
    )
    local_max = maxima.withColumn(
        "value", F.max("value").over(Window.partitionBy(band_keys).orderBy("at"))
    )
    running_max = lookup_join(local_max, preceding_max, band_keys).select(
        *position_keys, F.greatest("value", "_carried").alias(output_col)
    )
    return lookup_join(probes, running_max, position_keys)


def with_rank(
    rows: DataFrame,
    score_col: str,
    output_col: str,
    *,
    band_width: float,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add each row's rank: 1 plus the number of rows in its group with a higher score. Nulls rank last.

    Ranks are computed from the row count per distinct score, in bands of ``band_width``, and then
    joined back, so any number of tied rows is ranked as a single row. ``rows`` is read twice.
    """
    score_counts = rows.groupBy(*within, score_col).agg(F.count("*").alias("_tied"))
    band = F.coalesce(
        F.rint(-F.col(score_col).cast("double") / band_width), F.lit(float("inf"))
    )
    preceding_counts = with_exclusive_prefix_sum(
        score_counts,
        "_tied",
        output_col,
        order_by=F.desc_nulls_last(score_col),
        band=band,
        within=within,
    )
    ranks = preceding_counts.select(
        *within, score_col, (F.col(output_col) + 1).alias(output_col)
    )
    return lookup_join(rows, ranks, [*within, score_col])


def with_trailing_sums(
    rows: DataFrame,
    sum_cols: Mapping[str, str],
    *,
    within: Sequence[str],
    position: str,
    length: int,
    block_size: int = 100_000,
) -> DataFrame:
    """Add rolling sums over the ``length`` positions before each row, or null if that window is empty.

    ``sum_cols`` maps each output column to its input column. Groups are partitioned into blocks of
    positions, and each block's last rows are replicated to the next so windows can span the boundary.
    """
    block_size = max(block_size, length)
    row_block = F.floor(F.col(position) / block_size)
    last_block = F.floor((F.col(position) + length) / block_size)
    window = (
        Window.partitionBy(*within, "_block")
        .orderBy(position)
        .rangeBetween(-length, -1)
    )
    return (
        rows.withColumn("_block", F.explode(F.sequence(row_block, last_block)))
        .withColumns(
            {
                output_col: F.sum(value_col).over(window)
                for output_col, value_col in sum_cols.items()
            }
        )
        .filter(F.col("_block") == row_block)
        .drop("_block")
    )

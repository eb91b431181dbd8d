"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quadrangle.operators.joins import lookup_join
from quadrangle.sources.scratch import materialize, materialize_with_metrics

BROADCAST_BYTES = 32 << 20


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a loop over an array."""
    return F.transform(F.array(value), body)[0]


def broadcast_if_small(df: DataFrame, row_bytes: Column | int = 64) -> DataFrame:
    """Materialize ``df`` and add a broadcast hint if its estimated size is at most ``BROADCAST_BYTES``."""
    materialized, metrics = materialize_with_metrics(df, size=F.sum(F.lit(row_bytes)))
    return (
        F.broadcast(materialized)
        if (metrics["size"] or 0) <= BROADCAST_BYTES
        else materialized
    )


def with_running_totals(
    df: DataFrame, order_by: Sequence[str], totals: Mapping[str, str]
) -> DataFrame:
    """Add cumulative sums over a global ordering; ``totals`` maps output columns to the columns to sum.

    Rows are range-partitioned and materialized so that a retried task sees the same partition boundaries.
    Each partition is summed independently, then offset by the preceding partitions' totals (one row per partition).
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )
    preceding_window = Window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    partition_totals = partitioned.groupBy("_range").agg(
        *(F.sum(input_col).alias(name) for name, input_col in totals.items())
    )
    offsets = F.struct(
        *(
            F.coalesce(F.sum(name).over(preceding_window), F.lit(0)).alias(name)
            for name in totals
        )
    )
    return (
        partitioned.join(
            F.broadcast(partition_totals.select("_range", offsets.alias("_carry"))),
            "_range",
        )
        .withColumns(
            {
                name: F.col("_carry")[name] + F.sum(input_col).over(running_window)
                for name, input_col in totals.items()
            }
        )
        .drop("_range", "_carry")
    )


def with_component_id(
    df: DataFrame, labels: DataFrame, node_col: str = "node", name: str = "component"
) -> DataFrame:
    """Set column ``name`` to the component label of ``node_col``. An unlabelled node is its own component."""
    labelled = lookup_join(
        df,
        labels.select("node", "component").toDF(node_col, "_label"),
        [node_col],
        "left",
    )
    return labelled.withColumn(name, F.coalesce("_label", node_col)).drop("_label")

"""Read Spark SQL metrics from a query's executed plan."""

from collections.abc import Iterator

from pyspark.sql import DataFrame


def _walk_plan(plan) -> Iterator:
    yield plan
    if plan.nodeName() == "AdaptiveSparkPlan":
        yield from _walk_plan(plan.executedPlan())
    elif plan.nodeName().endswith("QueryStage"):
        yield from _walk_plan(plan.plan())
    for index in range(plan.children().size()):
        yield from _walk_plan(plan.children().apply(index))


def collect_plan_metrics(
    df: DataFrame, node_prefix: str, metric_name: str
) -> list[int]:
    """Execute ``df`` and return the metric for each final plan node whose name starts with ``node_prefix``."""
    df.collect()
    nodes = _walk_plan(df._jdf.queryExecution().executedPlan())
    return [
        node.metrics().apply(metric_name).value()
        for node in nodes
        if node.nodeName().startswith(node_prefix)
    ]

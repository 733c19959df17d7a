"""Helpers for reading metrics from executed Spark plans."""

from collections.abc import Iterator

from pyspark.sql import DataFrame


def collect_plan_metrics(df: DataFrame, node_name: str, metric: str) -> list[int]:
    """Execute ``df`` and return ``metric`` for each physical plan node named ``node_name``."""

    def walk_plan(node) -> Iterator:
        if node.nodeName() == "AdaptiveSparkPlan":
            yield from walk_plan(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            yield from walk_plan(node.plan())
        else:
            yield node
            for index in range(node.children().size()):
                yield from walk_plan(node.children().apply(index))

    df.collect()
    nodes = walk_plan(df._jdf.queryExecution().executedPlan())
    return [
        node.metrics().apply(metric).value()
        for node in nodes
        if node.nodeName() == node_name
    ]

"""How much data a query moves between tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame


def shuffled_bytes(df: DataFrame) -> int:
    """Run ``df`` and sum the bytes that its shuffles wrote, before compression."""
    df.collect()

    def total(node) -> int:
        kind = node.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            return total(node.executedPlan())
        if kind.endswith("QueryStageExec"):
            return total(node.plan())
        size = node.metrics().apply("dataSize").value() if kind == "ShuffleExchangeExec" else 0
        children = node.children()
        return size + sum(total(children.apply(i)) for i in range(children.size()))

    return total(df._jdf.queryExecution().executedPlan())

"""Test helper for reading a query's shuffle metrics."""

from pyspark.sql import DataFrame


def count_shuffled_rows(df: DataFrame, column: str) -> int:
    """Execute the query and return the total rows written by shuffles whose schema includes the column."""
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan()]
    total = 0
    while stack:
        node = stack.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        elif node.nodeName() == "Exchange" and column in list(
            node.schema().fieldNames()
        ):
            total += node.metrics().apply("shuffleRecordsWritten").value()
        stack += [node.children().apply(i) for i in range(node.children().size())]
    return total

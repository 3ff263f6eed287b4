"""Column expressions for arrays."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expression: Column) -> Column:
    """Wrap an expression so it is evaluated once per row, however many downstream filters and columns use it.

    Predicate pushdown inlines a projected expression into each filter. Spark cannot inline
    a generator's output, but filters on other columns are still pushed down to the scan.
    """
    return F.explode(F.array(expression))


def weighted_sum(array_col: str, weights: Sequence[float]) -> Column:
    """Return the dot product of an array column and constant weights, unrolled so Spark can use codegen."""
    return F.expr(
        " + ".join(
            f"`{array_col}`[{i}] * {float(weight)!r}D"
            for i, weight in enumerate(weights)
        )
    )


def l2_normalize(array_col: str) -> Column:
    """Scale an array column to unit L2 norm. Zero vectors are unchanged."""

    def divide_by_norm(sum_squares: Column) -> Column:
        return F.transform(
            array_col,
            lambda x: F.when(sum_squares > 0, x / F.sqrt(sum_squares)).otherwise(0.0),
        )

    return F.aggregate(
        array_col, F.lit(0.0), lambda acc, x: acc + x * x, divide_by_norm
    )


def argmax(values: Column) -> Column:
    """Return the zero-based index of the largest element (the first on ties), or null for a null array."""
    return (F.array_position(values, F.array_max(values)) - 1).cast("int")

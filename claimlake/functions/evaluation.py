"""Prevent expensive expressions from being evaluated more than once per row."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expr: Column) -> Column:
    """Wrap an expression in an optimiser barrier. Use it as a top-level column of ``select`` or ``withColumn``.

    When Spark pushes down a predicate or traces a join key, it inlines the expression behind each
    column. It does not inline generator output, even if the generator yields a single row.
    """
    return F.explode(F.array(expr))

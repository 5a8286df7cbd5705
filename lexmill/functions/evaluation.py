"""Helpers to control how often Spark evaluates an expression."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expression: Column) -> Column:
    """Wrap an expression so that a `select` or `withColumn` evaluates it only once per row.

    The optimizer inlines a column's expression into the filters and array lambdas that use it. A
    generator acts as an optimization barrier.
    """
    return F.explode(F.array(expression))

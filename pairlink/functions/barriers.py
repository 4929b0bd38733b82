"""Optimizer barriers that control how often Spark evaluates an expression."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, inline, struct


def pushdown_barrier(value: Column) -> Column:
    """Wrap an expensive expression in a single-row generator to block predicate pushdown.

    Spark pushes a filter below a projection by inlining the column's expression, once per
    reference. It cannot push the filter below a generator.
    """
    return explode(array(value))


def prevent_column_pruning(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Force the given columns to be computed at this point, even if they are unused downstream.

    Spark reuses a shuffle across two branches of a plan only if both read the same columns from it.
    """
    return df.select(*df.drop(*columns).columns, inline(array(struct(*columns))))

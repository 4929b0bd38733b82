"""Ranking and running totals that avoid sorting an entire group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, row_number, spark_partition_id

from pairlink.workspace import materialize

SortOrder = Sequence[Column | str]

_WINDOW_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"
_TOP_K_SALT_BUCKETS = 256


def preview(df: DataFrame, order: SortOrder, n: int = 20) -> DataFrame:
    """Return the first ``n`` rows in the given order, with a 1-based ``row_no``."""
    row_no = row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(n).select(row_no.alias("row_no"), "*")


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order: SortOrder, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based ``rank_no``.

    For small ``k``, Spark limits each group to ``k`` rows per task before the shuffle. Above the
    window group limit threshold it does not, so the top ``k`` are first taken per salt bucket.
    """

    def take_top_k(table: DataFrame, *partition_cols: Column | str) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*partition_cols).orderBy(*order))
        return table.withColumn("rank_no", rank).filter(col("rank_no") <= k)

    if k > int(df.sparkSession.conf.get(_WINDOW_GROUP_LIMIT_SETTING)):
        df = take_top_k(
            df, *group_cols, pmod(F.hash(*df.columns), lit(_TOP_K_SALT_BUCKETS))
        )
    return take_top_k(df, *group_cols)


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order: SortOrder,
    value_cols: Sequence[str],
) -> DataFrame:
    """Add ``running_<col>`` and ``total_<col>`` per group. ``order`` must have no ties in a group.

    Rows are range-partitioned and each partition is summed by its own task. The window over the
    whole group sees only one subtotal row per partition, to compute that partition's offset.
    """
    partitioned = materialize(
        df.repartitionByRange(*group_cols, *order).withColumn(
            "_range", spark_partition_id()
        )
    )
    offset_window = Window.partitionBy(*group_cols).orderBy("_range")
    group_window = offset_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        partitioned.groupBy(*group_cols, "_range")
        .agg(*(F.sum(c).alias(c) for c in value_cols))
        .select(
            *group_cols,
            "_range",
            *(
                (F.sum(c).over(offset_window) - col(c)).alias(f"running_{c}")
                for c in value_cols
            ),
            *(F.sum(c).over(group_window).alias(f"total_{c}") for c in value_cols),
        )
    )
    running_window = (
        Window.partitionBy(*group_cols, "_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running = {
        f"running_{c}": col(f"running_{c}") + F.sum(c).over(running_window)
        for c in value_cols
    }
    return (
        partitioned.join(offsets, [*group_cols, "_range"])
        .withColumns(running)
        .drop("_range")
    )

"""Probabilities, loss functions and confusion matrix metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    exp,
    greatest,
    lit,
    log1p,
    try_divide,
)

CONFUSION_COLUMNS = ("tp", "fp", "fn", "tn")


def sigmoid(margin: Column) -> Column:
    """Convert log odds to a probability. Extreme values saturate at exactly 0 or 1."""
    return 1 / (1 + exp(-margin))


def log_loss(margin: Column, label: Column) -> Column:
    """Compute the log loss (base e) from log odds, in a form that cannot overflow."""
    return greatest(margin, lit(0.0)) - label * margin + log1p(exp(-F.abs(margin)))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty input."""
    return coalesce(F.sum(value), lit(0))


def confusion_counts(predicted: Column, actual: Column) -> list[Column]:
    """Return the ``tp``, ``fp``, ``fn`` and ``tn`` aggregates for two boolean columns."""
    return [
        count_if(predicted & actual).alias("tp"),
        count_if(predicted & ~actual).alias("fp"),
        count_if(~predicted & actual).alias("fn"),
        count_if(~predicted & ~actual).alias("tn"),
    ]


def precision() -> Column:
    """Return precision from the confusion counts, or 0 if there are no predicted positives."""
    return ratio_or_zero(col("tp"), col("tp") + col("fp"))


def recall() -> Column:
    """Return recall from the confusion counts, or 0 if there are no actual positives."""
    return ratio_or_zero(col("tp"), col("tp") + col("fn"))


def f1() -> Column:
    """Return F1 from the confusion counts, or 0 if there are no true positives."""
    return ratio_or_zero(2 * col("tp"), 2 * col("tp") + col("fp") + col("fn"))


def accuracy() -> Column:
    """Return accuracy from the confusion counts, or null if there are no pairs."""
    correct = col("tp") + col("tn")
    return try_divide(correct, correct + col("fp") + col("fn"))

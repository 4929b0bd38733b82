"""Exact evaluation metrics for scored pairs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    floor,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from pairlink.functions import scores
from pairlink.functions.literals import create_small_dataframe
from pairlink.functions.scores import CONFUSION_COLUMNS, total
from pairlink.operators.ranking import with_running_totals, top_per_group
from pairlink.operators.skew import lookup
from pairlink.schemas import SPLITS
from pairlink.workspace import materialize


def label_counts(
    scored: DataFrame, *by: Column | str, weight: Column | int = 1
) -> DataFrame:
    """Count the pairs labelled 1 (``n_pos``) and 0 (``n_neg``) for each value of ``by``."""
    return scored.groupBy(*by).agg(
        total(when(col("label") == 1, weight)).alias("n_pos"),
        total(when(col("label") == 0, weight)).alias("n_neg"),
    )


def confusion_curve(
    counts: DataFrame, order_by: Column | str, by: Sequence[str] = ("split",)
) -> DataFrame:
    """Add the confusion matrix, precision, recall and F1 to each row of ``label_counts``.

    ``order_by`` must sort the most likely links first. Each row is a threshold at which its own
    pairs and all preceding ones are predicted positive. No binning is applied.
    """
    tp = col("running_n_pos")
    fp = col("running_n_neg")
    return (
        with_running_totals(counts, by, [order_by], ["n_pos", "n_neg"])
        .select(
            *counts.columns,
            tp.alias("tp"),
            fp.alias("fp"),
            (col("total_n_pos") - tp).alias("fn"),
            (col("total_n_neg") - fp).alias("tn"),
        )
        .withColumn("precision", scores.precision())
        .withColumn("recall", scores.recall())
        .withColumn("f1", scores.f1())
    )


def f1_curves(scored_counts: DataFrame, by: Sequence[str] = ("split",)) -> DataFrame:
    """Compute the ``confusion_curve`` of scored pair counts, with each distinct score as a ``threshold``."""
    threshold = col("score").alias("threshold")
    counts = label_counts(scored_counts, *by, threshold, weight=col("n_pairs"))
    return confusion_curve(counts, desc("threshold"), by)


def percentile_points(curve: DataFrame) -> DataFrame:
    """For each ``pct`` from 1 to 100, return the first row whose predicted positive rate reaches it."""
    current_pct = expr("100 * (tp + fp) div (tp + fp + fn + tn)").cast("int")
    previous_pct = expr("100 * (tp + fp - n_pos - n_neg) div (tp + fp + fn + tn)").cast(
        "int"
    )
    return curve.filter(current_pct > previous_pct).withColumn(
        "pct", explode(sequence(previous_pct + 1, current_pct))
    )


def curve_areas(curve: DataFrame, by: Sequence[str] = ("split",)) -> DataFrame:
    """Compute each curve's ROC AUC, with ties counting as half, and average precision."""
    positives = F.sum("n_pos")
    negatives = F.sum("n_neg")
    u_statistic = F.sum(col("n_pos") * (col("tn") + col("n_neg") / 2))
    precision_sum = F.sum(col("n_pos") * col("precision"))
    return curve.groupBy(*by).agg(
        positives.alias("n_pos"),
        negatives.alias("n_neg"),
        try_divide(u_statistic, positives.cast("double") * negatives).alias("roc_area"),
        try_divide(precision_sum, positives).alias("average_precision"),
    )


def best_cutoff(cost_counts: DataFrame) -> DataFrame:
    """Select the ``cost`` threshold with the best training F1, lowest on ties, and evaluate both splits."""
    counts = materialize(cost_counts)
    train_curve = confusion_curve(counts.filter(col("split") == "train"), "cost")
    best_row = train_curve.orderBy(desc("f1"), "cost").first()
    max_cost = lit(best_row and best_row.cost).cast("bigint")
    predicted_positive = col("cost") <= max_cost
    both_splits = create_small_dataframe(
        counts.sparkSession, [{"split": s} for s in SPLITS], "split STRING"
    )
    return (
        counts.unionByName(both_splits, allowMissingColumns=True)
        .filter(max_cost.isNotNull())
        .groupBy("split")
        .agg(
            max_cost.alias("max_cost"),
            total(when(predicted_positive, col("n_pos"))).alias("tp"),
            total(when(predicted_positive, col("n_neg"))).alias("fp"),
            total(when(~predicted_positive, col("n_pos"))).alias("fn"),
            total(when(~predicted_positive, col("n_neg"))).alias("tn"),
        )
        .withColumn("f1", scores.f1())
    )


def confusion_matrix(scored: DataFrame, *by: str) -> DataFrame:
    """Compute the confusion matrix of ``prediction`` against ``label``, per ``by`` group or overall."""
    return scored.groupBy(*by).agg(
        *scores.confusion_counts(col("prediction") == 1, col("label") == 1)
    )


def sum_confusion_matrices(matrices: DataFrame) -> DataFrame:
    """Sum confusion matrices into a single row and add its ``accuracy``."""
    totals = matrices.agg(*(total(name).alias(name) for name in CONFUSION_COLUMNS))
    return totals.withColumn("accuracy", scores.accuracy())


def accuracy_with_overall(scored: DataFrame, by: str) -> DataFrame:
    """Return the confusion matrix and accuracy per group, plus an overall row where ``by`` is null."""
    matrices = materialize(confusion_matrix(scored, by))
    per_group = matrices.withColumn("accuracy", scores.accuracy())
    return per_group.unionByName(
        sum_confusion_matrices(matrices), allowMissingColumns=True
    )


def calibration(scored: DataFrame, n_bins: int = 10) -> DataFrame:
    """Compare the mean score with the observed link rate in equal-width score bins."""
    score = col("score")
    return scored.groupBy(floor(n_bins * score).cast("int").alias("band")).agg(
        count("*").alias("n_pairs"),
        avg(score).alias("mean_score"),
        avg("label").alias("link_rate"),
        avg((score - col("label")) ** 2).alias("squared_error"),
    )


def top_k_targets(candidates: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` lowest-``cost`` pairs per source with ``rank_no``, breaking ties by target id."""
    return top_per_group(candidates, ["source_id"], ["cost", "target_id"], k)


def ranking_quality(candidates: DataFrame, k: int) -> DataFrame:
    """Return each source's candidate count, ``is_hit`` count, hits at ``k`` and first hit rank.

    The first hit's rank is computed by counting the pairs at or ahead of it, which avoids a full
    sort of each source's pairs.
    """
    candidates = materialize(
        candidates.select("source_id", "target_id", "cost", "is_hit")
    )
    sort_key = struct("cost", "target_id")
    hits_at_k = f"hits_at_{k}"
    best_hits = (
        candidates.filter("is_hit")
        .groupBy("source_id")
        .agg(F.min(sort_key).alias("best_hit"))
    )
    top_k = top_k_targets(candidates, k)
    top_k_hits = top_k.groupBy("source_id").agg(count_if("is_hit").alias(hits_at_k))
    return (
        lookup(candidates, best_hits, "source_id", "left")
        .groupBy("source_id")
        .agg(
            count("*").alias("n_candidates"),
            count_if("is_hit").alias("n_hits"),
            F.sum((sort_key <= col("best_hit")).cast("int")).alias("first_hit_rank"),
        )
        .join(top_k_hits, "source_id")
        .select("source_id", "n_candidates", "n_hits", hits_at_k, "first_hit_rank")
    )

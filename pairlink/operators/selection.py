"""Model selection: regularisation paths, cross-validation, feature ablation and backtesting.

Each takes the output of ``tally``, fits its models concurrently, and evaluates them in one pass.
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    covar_samp,
    desc,
    explode,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    pmod,
    row_number,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from pairlink.functions.scores import total
from pairlink.operators.features import FEATURES
from pairlink.operators.model import (
    DEFAULT_FIT,
    LIGHT_RIDGE_FIT,
    FitResult,
    FitSettings,
    fit,
    mean_loss,
)
from pairlink.workspace import run_concurrently


def check_feature_signal(
    examples: DataFrame, settings: FitSettings = DEFAULT_FIT
) -> DataFrame:
    """Report each feature's mean, stddev, label correlation and whether it clears the L1 penalty.

    From the intercept-only model, a coefficient becomes nonzero only if its absolute correlation
    times the label's stddev exceeds the L1 penalty. Expects raw examples, not ``tally`` output.
    """

    def stddev(name: str) -> Column:
        return stddev_samp(name) * (F.min(name) < F.max(name)).cast("double")

    def build_row(name: str) -> dict[str, Column | str]:
        covariance = covar_samp(name, "label")
        correlation = try_divide(covariance, stddev(name) * stddev("label"))
        has_signal = (
            F.abs(correlation) * stddev("label") > settings.penalty * settings.l1_share
        )
        return {
            "feature": name,
            "n_pairs": count("*"),
            "mean_value": avg(name),
            "sample_sd": stddev(name),
            "label_corr": correlation,
            "strong_enough": coalesce(has_signal, lit(False)),
        }

    return _build_report(examples, [build_row(name) for name in FEATURES])


def compute_feature_quantiles(
    examples: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Compute approximate feature percentiles per label in one pass, within 0.01% rank error."""
    fractions = [pct / 100 for pct in percentiles]
    quantiles = (
        percentile_approx(col(f).cast("double"), fractions).alias(f) for f in FEATURES
    )
    values_by_pct = map_from_arrays(lit(list(percentiles)), "values")
    return (
        examples.groupBy("label")
        .agg(count("*").alias("n_pairs"), *quantiles)
        .unpivot(["label", "n_pairs"], list(FEATURES), "feature", "values")
        .select("*", explode(values_by_pct).alias("pct", "quantile_value"))
        .select("feature", "label", "pct", "n_pairs", "quantile_value")
    )


def fit_regularisation_path(
    tallied: DataFrame, penalties: Sequence[float], settings: FitSettings = DEFAULT_FIT
) -> DataFrame:
    """Return converged coefficients and objective per penalty, or no rows if a class is missing."""
    fit_args = {
        penalty: (tallied, _convergence_settings(settings, penalty))
        for penalty in penalties
    }
    results = _fit_concurrently(tallied.sparkSession, fit_args)
    rows = [
        {
            "penalty": float(penalty),
            **result.model.report(),
            "objective": result.objective(),
        }
        for penalty, result in results.items()
    ]
    return _build_report(tallied, rows).filter(
        lit(results[penalties[0]].saw_both_labels)
    )


def assign_fold_by_source(n_folds: int) -> Column:
    """Return a ``fold`` column that assigns all pairs of a citing paper to the same fold."""
    return pmod("source_id", lit(n_folds)).alias("fold")


def cross_validate(
    tallied: DataFrame,
    n_folds: int,
    penalties: Sequence[float],
    settings: FitSettings = DEFAULT_FIT,
) -> DataFrame:
    """Compute the out-of-fold log loss over all pairs for each penalty, split by ``fold``."""
    fold = col("fold")
    fit_args = {
        (penalty, held_out): (
            tallied.filter(fold != held_out),
            _convergence_settings(settings, penalty),
        )
        for penalty, held_out in product(penalties, range(n_folds))
    }
    results = _fit_concurrently(tallied.sparkSession, fit_args)

    def build_row(penalty: float) -> dict[str, Column | float]:
        margins = (
            when(fold == k, results[penalty, k].model.margin()) for k in range(n_folds)
        )
        loss = mean_loss(coalesce(*margins))
        return {
            "penalty": float(penalty),
            "n_pairs": total("n_pairs"),
            "log_loss": loss,
        }

    rank_window = Window.orderBy("log_loss", desc("penalty"))
    losses = _build_report(tallied, [build_row(penalty) for penalty in penalties])
    return losses.withColumn("chosen", row_number().over(rank_window) == 1)


def ablate_features(
    tallied: DataFrame, settings: FitSettings = LIGHT_RIDGE_FIT
) -> DataFrame:
    """Compute the log loss per ``split`` with all features and with each excluded in turn."""
    is_train = col("split") == "train"
    fit_args = {
        excluded: (
            tallied.filter(is_train),
            settings,
            [f for f in FEATURES if f != excluded],
        )
        for excluded in ("none", *FEATURES)
    }
    rows = [
        {
            "left_out": excluded,
            "train_log_loss": mean_loss(result.model.margin(), is_train),
            "test_log_loss": mean_loss(result.model.margin(), ~is_train),
        }
        for excluded, result in _fit_concurrently(
            tallied.sparkSession, fit_args
        ).items()
    ]
    return _build_report(tallied, rows)


def backtest(
    tallied: DataFrame, years: Sequence[int], settings: FitSettings = DEFAULT_FIT
) -> DataFrame:
    """Compute the log loss for each ``source_year`` using a model fitted on all earlier years."""
    source_year = col("source_year")
    fit_args = {
        year: (tallied.filter(source_year < year), settings.converged())
        for year in years
    }
    rows = [
        {
            "eval_year": year,
            "n_train": total(when(source_year < year, col("n_pairs"))),
            "n_eval": total(when(source_year == year, col("n_pairs"))),
            "log_loss": mean_loss(
                result.model.margin(),
                (source_year == year) & lit(result.saw_both_labels),
            ),
        }
        for year, result in _fit_concurrently(tallied.sparkSession, fit_args).items()
    ]
    return _build_report(tallied, rows)


def _convergence_settings(settings: FitSettings, penalty: float) -> FitSettings:
    return replace(settings, penalty=penalty).converged()


def _fit_concurrently(
    spark: SparkSession, fit_args: Mapping[object, tuple]
) -> dict[object, FitResult]:
    """Run ``fit`` concurrently per argument tuple. Each runs many short jobs, which overlap well."""
    results = run_concurrently(
        spark, *(partial(fit, *args) for args in fit_args.values())
    )
    return dict(zip(fit_args, results))


def _build_report(table: DataFrame, rows: Sequence[Mapping[str, object]]) -> DataFrame:
    """Build a report from rows of literals and aggregate expressions in one pass over ``table``."""
    structs = (
        struct(*(lit(cell).alias(name) for name, cell in row.items())) for row in rows
    )
    return table.agg(array(*structs).alias("rows")).select(inline("rows"))

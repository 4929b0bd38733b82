"""Link model training and model selection jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from pairlink import filesystem
from pairlink.operators import features, model, selection
from pairlink.operators.pairs import has_binary_label
from pairlink.operators.vocabulary import Vocabularies, fit_vocabularies
from pairlink.plans.inputs import labelled_examples, training_examples
from pairlink.sources import model_store
from pairlink.sources.tables import Tables
from pairlink.workspace import new_scratch_path


def train_link_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: model.FitSettings = model.DEFAULT_FIT,
) -> DataFrame:
    """Fit and save the elastic-net link model and its vocabularies; return a one-row summary."""
    tables = Tables(spark, data_dir)
    output = output or new_scratch_path(spark, "model")
    filesystem.require_path_absent(spark, output)
    vocabularies = model_store.save_vocabularies(
        fit_vocabularies(tables.papers), output
    )
    vectors = features.paper_vectors(tables.papers, vocabularies)
    pairs = tables.train_pairs.filter(has_binary_label())
    example_counts = model.tally(features.pair_distances(pairs, vectors))
    fit_result = model.train(example_counts, settings)
    model_store.save_model(spark, fit_result.model, output)
    return example_counts.agg(
        lit(fit_result.n_pairs).cast("bigint").alias("n_pairs"),
        lit(fit_result.n_links).cast("bigint").alias("n_links"),
        *(lit(value).alias(name) for name, value in fit_result.model.report().items()),
        fit_result.objective().alias("objective"),
    )


def fit_converged_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a lightly regularised model to convergence so all three coefficients are nonzero."""
    example_counts = model.tally(training_examples(Tables(spark, data_dir)))
    fit_result = model.fit(example_counts, model.LIGHT_RIDGE_FIT)
    return model_store.coefficient_table(spark, fit_result.model).filter(
        lit(fit_result.saw_both_labels)
    )


def feature_signal_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check before training which features have enough signal to overcome the default penalty."""
    return selection.check_feature_signal(training_examples(Tables(spark, data_dir)))


def approx_feature_quantiles(
    spark: SparkSession, data_dir: str, pcts: Sequence[int] = (5, 25, 50, 75, 95, 99)
) -> DataFrame:
    """Compute approximate feature quantiles for linked and unlinked training pairs."""
    return selection.compute_feature_quantiles(
        training_examples(Tables(spark, data_dir)), pcts
    )


def regularisation_path(
    spark: SparkSession,
    data_dir: str,
    penalties: Sequence[float] = (1.0, 0.3, 0.1, 0.03, 0.01),
) -> DataFrame:
    """Compute the model coefficients at each regularisation strength."""
    example_counts = model.tally(training_examples(Tables(spark, data_dir)))
    return selection.fit_regularisation_path(example_counts, penalties)


def cross_validate_link_model(
    spark: SparkSession,
    data_dir: str,
    penalties: Sequence[float] = (0.3, 0.03, 0.003),
    n_folds: int = 3,
) -> DataFrame:
    """Select the penalty by k-fold cross-validation, grouped by source paper."""
    examples = training_examples(Tables(spark, data_dir))
    example_counts = model.tally(examples, selection.assign_fold_by_source(n_folds))
    return selection.cross_validate(example_counts, n_folds, penalties)


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's importance by refitting without it."""
    return selection.ablate_features(
        model.tally(labelled_examples(Tables(spark, data_dir)), "split")
    )


def backtest_by_year(
    spark: SparkSession, data_dir: str, years: Sequence[int] = (2001, 2002, 2003)
) -> DataFrame:
    """For each year, train on earlier source papers and evaluate on that year's pairs."""
    tables = Tables(spark, data_dir)
    pairs = tables.train_pairs.filter(has_binary_label())
    vectors = features.paper_vectors(tables.papers, Vocabularies.fit(tables.papers))
    examples = features.pair_distances(pairs, vectors, "source_pub_year")
    example_counts = model.tally(examples, col("source_pub_year").alias("source_year"))
    return selection.backtest(example_counts, years)

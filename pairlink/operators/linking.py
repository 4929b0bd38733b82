"""End-to-end link prediction on DataFrames."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from pairlink.functions import scores
from pairlink.functions.literals import create_small_dataframe
from pairlink.operators import features, metrics, model, vocabulary
from pairlink.operators.pairs import has_binary_label, union_splits
from pairlink.operators.skew import lookup
from pairlink.schemas import PAIR_KEY
from pairlink.workspace import run_concurrently, materialize

VOCAB_MODES = ("shared", "per_side")


@dataclass(frozen=True)
class FeatureSettings:
    """Text vectorization settings.

    ``shared`` fits one vocabulary per field on the catalogue, so distances compare matching terms
    and pair scores are symmetric. ``per_side`` fits one per split, side and field on the pairs.
    """

    vocab_mode: str = "shared"
    vocab_size: int = vocabulary.VOCABULARY_SIZE
    min_df: int = vocabulary.MIN_DOC_FREQ

    def __post_init__(self) -> None:
        if self.vocab_mode not in VOCAB_MODES:
            raise ValueError(
                f"vocab_mode must be one of {VOCAB_MODES}: {self.vocab_mode!r}"
            )


SHARED = FeatureSettings("shared")
PER_SIDE = FeatureSettings("per_side")


@dataclass(frozen=True)
class LinkPrediction:
    """A fitted model, its test predictions, and aggregated counts of all labelled examples."""

    fit: model.FitResult
    predictions: DataFrame
    tally: DataFrame

    def f1_curves(self) -> DataFrame:
        """Compute F1 at every distinct score, for each split that has labels."""
        return metrics.f1_curves(model.predict(self.tally, self.fit.model))


def featurize(
    pairs: DataFrame, papers: DataFrame, settings: FeatureSettings = SHARED
) -> DataFrame:
    """Fit vocabularies and add features to pairs whose papers both exist and have a year.

    Per-side vocabularies require pairs with a ``split`` of 'train' or 'test'.
    """
    vocab_params = {"size": settings.vocab_size, "min_df": settings.min_df}
    if settings.vocab_mode == "per_side":
        side_vocabs = vocabulary.fit_side_vocabularies(pairs, papers, **vocab_params)
        return features.pair_distances_per_side(pairs, papers, side_vocabs)
    shared_vocabs = vocabulary.Vocabularies.fit(papers, **vocab_params)
    return features.pair_distances(pairs, features.paper_vectors(papers, shared_vocabs))


def learn_and_predict(
    papers: DataFrame,
    train_pairs: DataFrame,
    test_pairs: DataFrame,
    feature_settings: FeatureSettings = SHARED,
    fit_settings: model.FitSettings = model.DEFAULT_FIT,
) -> LinkPrediction:
    """Fit a link model on the training pairs and score the test pairs.

    The label column is optional for test pairs. Inputs that have one are filtered to labels 0 and 1.
    """
    has_test_labels = "label" in test_pairs.columns
    pairs = union_splits(
        train=train_pairs.filter(has_binary_label()),
        test=test_pairs.filter(has_binary_label()) if has_test_labels else test_pairs,
    )
    examples = materialize(featurize(pairs, papers, feature_settings))
    example_counts = model.tally(examples.filter(has_binary_label()), "split")
    is_train = col("split") == "train"
    fit_result = model.train(example_counts.filter(is_train), fit_settings)
    test_examples = examples.filter(~is_train).select(
        *test_pairs.columns, *features.feature_columns()
    )
    return LinkPrediction(
        fit_result, model.predict(test_examples, fit_result.model), example_counts
    )


def compare_modes(
    papers: DataFrame, train_pairs: DataFrame, test_pairs: DataFrame
) -> DataFrame:
    """Return one row per vocabulary mode with its coefficients, test metrics and disagreement counts.

    ``n_changed`` counts the test pairs for which the two modes' predictions differ, and
    ``n_changed_right`` counts how many of those this mode predicts correctly.
    """
    run_mode = partial(learn_and_predict, papers, train_pairs, test_pairs)
    results = run_concurrently(
        papers.sparkSession, partial(run_mode, SHARED), partial(run_mode, PER_SIDE)
    )
    runs = dict(zip(VOCAB_MODES, results))
    scored = union_splits(**{mode: run.predictions for mode, run in runs.items()})
    scored = scored.withColumnRenamed("split", "vocab_mode").withColumn(
        "n_pairs", lit(1)
    )
    modes_differ = F.min("prediction") < F.max("prediction")
    disagreement_flags = scored.groupBy(*PAIR_KEY).agg(modes_differ.alias("changed"))
    is_correct = col("prediction") == col("label")
    test_metrics = (
        lookup(scored, disagreement_flags.filter("changed"), PAIR_KEY, "left")
        .groupBy("vocab_mode")
        .agg(
            *scores.confusion_counts(col("prediction") == 1, col("label") == 1),
            count_if("changed").alias("n_changed"),
            count_if(col("changed") & is_correct).alias("n_changed_right"),
        )
        .withColumn("f1", scores.f1())
    )
    curves = metrics.f1_curves(scored, ["vocab_mode"])
    best_f1 = curves.groupBy("vocab_mode").agg(F.max("f1").alias("best_f1"))
    models = create_small_dataframe(
        papers.sparkSession,
        [{"vocab_mode": mode, **run.fit.model.report()} for mode, run in runs.items()],
        f"vocab_mode STRING, {model.COEFFICIENTS_SCHEMA}",
    )
    return models.join(test_metrics, "vocab_mode", "left").join(
        best_f1, "vocab_mode", "left"
    )

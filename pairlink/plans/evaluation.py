"""Jobs that evaluate models against held-out labels and the ground-truth citation network."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pairlink.functions import scores
from pairlink.functions.scores import CONFUSION_COLUMNS
from pairlink.operators import linking, metrics
from pairlink.operators.features import pair_distances, paper_vectors
from pairlink.operators.graph.edges import without_self_pairs
from pairlink.operators.model import DEFAULT_COSTS, CostModel, predict, tally, train
from pairlink.operators.pairs import has_binary_label, label_pairs, with_edge_flag
from pairlink.operators.vocabulary import Vocabularies
from pairlink.plans.inputs import labelled_examples, training_examples
from pairlink.schemas import PAIR_KEY
from pairlink.sources import delimited
from pairlink.sources.tables import Tables
from pairlink.workspace import materialize


def trained_f1_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the link model and compute F1 at every distinct score threshold for both splits."""
    example_counts = tally(labelled_examples(Tables(spark, data_dir)), "split")
    fit_result = train(example_counts.filter(col("split") == "train"))
    curves = metrics.f1_curves(predict(example_counts, fit_result.model))
    return curves.select("split", "threshold", *CONFUSION_COLUMNS, "f1")


def evaluate_against_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the link model, classify the candidates and evaluate against the ground-truth network.

    The ground truth is used only for evaluation, not for training or prediction.
    """
    tables = Tables(spark, data_dir)
    result = linking.learn_and_predict(
        tables.papers, tables.train_pairs, tables.candidate_pairs
    )
    tp, fp, fn, tn = map(col, CONFUSION_COLUMNS)
    return metrics.confusion_matrix(
        label_pairs(result.predictions, tables.citations)
    ).select(
        (tp + fp + fn + tn).alias("n_pairs"),
        (tp + fn).alias("n_linked"),
        (tp + fp).alias("n_predicted"),
        (tp + tn).alias("n_correct"),
        scores.accuracy().alias("accuracy"),
    )


def evaluate_from_files(
    spark: SparkSession,
    predictions_path: str,
    network_path: str,
    id_type: str = "BIGINT",
) -> DataFrame:
    """Compute the confusion matrix and accuracy of keyed prediction files against ground-truth edges."""
    predictions = delimited.read_predictions(spark, predictions_path, id_type)
    network = delimited.read_edges(spark, network_path, id_type=id_type)
    matrix = metrics.confusion_matrix(label_pairs(predictions, network))
    return matrix.withColumn("accuracy", scores.accuracy())


def compare_vocabulary_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train with shared and per-side vocabularies, then compare test F1 and predictions."""
    tables = Tables(spark, data_dir)
    return linking.compare_modes(tables.papers, tables.train_pairs, tables.test_pairs)


def f1_by_threshold(
    spark: SparkSession, data_dir: str, model: CostModel = DEFAULT_COSTS
) -> DataFrame:
    """Compute the model's confusion counts, precision, recall and F1 at every distinct cost."""
    curve = metrics.confusion_curve(_cost_counts(spark, data_dir, model), "cost")
    threshold = scores.sigmoid(model.margin(col("cost"))).alias("threshold")
    return curve.select(
        "split", "cost", threshold, *curve.drop("split", "cost").columns
    )


def approx_f1_curve(
    spark: SparkSession, data_dir: str, model: CostModel = DEFAULT_COSTS
) -> DataFrame:
    """Approximate the model's training F1 curve with 100 points, one per cost percentile."""
    examples = training_examples(Tables(spark, data_dir))
    counts = metrics.label_counts(examples, model.cost().alias("cost"))
    points = metrics.percentile_points(metrics.confusion_curve(counts, "cost", by=[]))
    return points.select("pct", col("cost").alias("max_cost"), "f1")


def tune_threshold(
    spark: SparkSession, data_dir: str, model: CostModel = DEFAULT_COSTS
) -> DataFrame:
    """Select the cost threshold that maximizes training F1 and evaluate it on both splits."""
    return metrics.best_cutoff(_cost_counts(spark, data_dir, model))


def ranking_areas(
    spark: SparkSession, data_dir: str, model: CostModel = DEFAULT_COSTS
) -> DataFrame:
    """Compute the model's exact ROC AUC and average precision for each split."""
    curves = metrics.confusion_curve(_cost_counts(spark, data_dir, model), "cost")
    return metrics.curve_areas(curves)


def score_calibration(
    spark: SparkSession, data_dir: str, model: CostModel = DEFAULT_COSTS
) -> DataFrame:
    """Compare the model's test scores with the observed link rates in bins of width 0.1."""
    tables = Tables(spark, data_dir)
    examples = linking.featurize(
        tables.test_pairs.filter(has_binary_label()), tables.papers
    )
    return metrics.calibration(predict(examples, model))


def accuracy_by_year(
    spark: SparkSession, data_dir: str, model: CostModel = DEFAULT_COSTS
) -> DataFrame:
    """Compute the model's accuracy against the ground-truth network, by citing year and overall."""
    tables = Tables(spark, data_dir)
    labelled = materialize(label_pairs(tables.candidate_pairs, tables.citations))
    vectors = paper_vectors(tables.papers, Vocabularies.fit(tables.papers))
    featurized = pair_distances(labelled, vectors, "source_pub_year")
    predictions = predict(featurized, model).withColumnRenamed(
        "source_pub_year", "source_year"
    )
    return metrics.accuracy_with_overall(predictions, "source_year")


def top_candidates_per_source(
    spark: SparkSession, data_dir: str, model: CostModel = DEFAULT_COSTS, k: int = 10
) -> DataFrame:
    """Return the model's top ``k`` candidates for each citing paper."""
    top_candidates = metrics.top_k_targets(
        _candidates_with_cost(Tables(spark, data_dir), model), k
    )
    score = scores.sigmoid(model.margin(col("cost"))).alias("score")
    return top_candidates.select("source_id", "rank_no", "target_id", "cost", score)


def ranking_quality_per_source(
    spark: SparkSession, data_dir: str, model: CostModel = DEFAULT_COSTS, k: int = 10
) -> DataFrame:
    """Evaluate each citing paper's ranked candidates against the ground-truth network."""
    tables = Tables(spark, data_dir)
    candidates = _candidates_with_cost(tables, model)
    labelled = with_edge_flag(candidates, tables.citations, "is_hit", distinct=True)
    return metrics.ranking_quality(labelled, k)


def _cost_counts(spark: SparkSession, data_dir: str, model: CostModel) -> DataFrame:
    examples = labelled_examples(Tables(spark, data_dir))
    return metrics.label_counts(examples, "split", model.cost().alias("cost"))


def _candidates_with_cost(tables: Tables, model: CostModel) -> DataFrame:
    candidates = materialize(without_self_pairs(tables.candidate_pairs).distinct())
    return linking.featurize(candidates, tables.papers).select(
        *PAIR_KEY, model.cost().alias("cost")
    )

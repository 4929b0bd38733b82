"""Link prediction jobs: end-to-end file pipelines and scoring with an existing model."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pairlink import filesystem
from pairlink.operators import features, linking
from pairlink.operators.linking import FeatureSettings
from pairlink.operators.model import (
    DEFAULT_COSTS,
    DEFAULT_FIT,
    CostModel,
    FitSettings,
    predict,
)
from pairlink.operators.pairs import has_binary_label
from pairlink.operators.rich_features import predict_with_rich_features
from pairlink.operators.skew import repartition_small_input
from pairlink.plans.training import train_link_model
from pairlink.schemas import PAIR_KEY
from pairlink.sources import delimited, lines, model_store
from pairlink.sources.tables import Tables
from pairlink.workspace import run_concurrently, new_scratch_path, store


def predict_from_files(
    spark: SparkSession,
    papers_path: str,
    train_path: str,
    test_path: str,
    output: str,
    *,
    labelled: bool = True,
    bare_file: bool = False,
    multiline: bool = False,
    id_type: str = "BIGINT",
    paper_sep: str = delimited.PAPER_SEPARATOR,
    pair_sep: str = delimited.PAIR_SEPARATOR,
    feature_settings: FeatureSettings = linking.SHARED,
    fit_settings: FitSettings = DEFAULT_FIT,
) -> DataFrame:
    """Train a model on headerless paper and pair files and return the scored test pairs.

    ``output`` must not exist. Writes CSV files of source, target and prediction to
    ``output/predictions`` or, with ``bare_file``, a single predictions-only file ordered by source
    and target. If the test file is ``labelled``, also writes the F1 curves of both splits to
    ``output/f1_curves`` as Parquet.
    """
    filesystem.require_path_absent(spark, output)
    papers = delimited.read_papers(spark, papers_path, paper_sep, id_type, multiline)
    inputs = {
        "papers": papers.drop("authors", "journal"),
        "train": delimited.read_pairs(spark, train_path, pair_sep, id_type=id_type),
        "test": delimited.read_pairs(spark, test_path, pair_sep, labelled, id_type),
    }
    # Each table is read several times, so stage it to parse the text files only once.
    staging_tasks = (
        partial(store, df, new_scratch_path(spark, name)) for name, df in inputs.items()
    )
    tables = run_concurrently(spark, *staging_tasks)
    result = linking.learn_and_predict(*tables, feature_settings, fit_settings)

    def write_predictions() -> None:
        delimited.write_predictions(
            result.predictions,
            f"{output}/predictions",
            keys=not bare_file,
            single_file=bare_file,
        )

    def write_f1_curves() -> None:
        if labelled:
            result.f1_curves().write.parquet(f"{output}/f1_curves")

    run_concurrently(spark, write_predictions, write_f1_curves)
    return result.predictions


def predict_links(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the file pipeline with shared vocabularies; write F1 curves and keyed predictions."""
    tables = Tables(spark, data_dir)
    return _predict_from_exports(tables, tables.test_pairs, output)


def predict_links_per_side(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the file pipeline with per-side vocabularies.

    Writes F1 curves and a single predictions-only file.
    """
    tables = Tables(spark, data_dir)
    return _predict_from_exports(
        tables,
        tables.test_pairs,
        output,
        feature_settings=linking.PER_SIDE,
        bare_file=True,
    )


def predict_candidate_links(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the file pipeline on the unlabelled candidate pairs and write keyed predictions."""
    tables = Tables(spark, data_dir)
    scored = _predict_from_exports(
        tables, tables.candidate_pairs, output, labelled=False
    )
    return scored.select(*PAIR_KEY, "score", "prediction")


def predict_links_rich_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the test pairs from authors, journal and known citations as well as text and year."""
    tables = Tables(spark, data_dir)
    test_pairs = tables.test_pairs.filter(has_binary_label())
    return predict_with_rich_features(tables.papers, tables.train_pairs, test_pairs)


def score_candidates(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: CostModel = DEFAULT_COSTS,
) -> DataFrame:
    """Score the candidates with a given model and write them as a headerless CSV folder."""
    tables = Tables(spark, data_dir)
    output = _resolve_new_output_path(spark, output, "scored-candidates")
    examples = linking.featurize(tables.candidate_pairs, tables.papers)
    examples_with_cost = examples.withColumn("cost", model.cost())
    scored = predict(examples_with_cost, model).select(
        *PAIR_KEY, "cost", "score", "prediction"
    )
    delimited.write_delimited(scored, output)
    return delimited.read_delimited(
        spark, output, scored.schema.toDDL(), delimited.PAIR_SEPARATOR
    )


def score_with_saved_model(
    spark: SparkSession, data_dir: str, model_folder: str | None = None
) -> DataFrame:
    """Score the candidates with a saved model, training one first if ``model_folder`` is None."""
    if model_folder is None:
        model_folder = new_scratch_path(spark, "model")
        train_link_model(spark, data_dir, model_folder)
    tables = Tables(spark, data_dir)
    model, vocabularies = model_store.load_model(spark, model_folder)
    vectors = features.paper_vectors(tables.papers, vocabularies)
    scored = predict(features.pair_distances(tables.candidate_pairs, vectors), model)
    return scored.select(*PAIR_KEY, "score", "prediction")


def write_prediction_file(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: CostModel = DEFAULT_COSTS,
) -> DataFrame:
    """Write a given model's test predictions as one file ordered by pair, and return its lines."""
    tables = Tables(spark, data_dir)
    output = _resolve_new_output_path(spark, output, "prediction-file")
    scored = predict(
        linking.featurize(tables.test_pairs.select(*PAIR_KEY), tables.papers), model
    )
    delimited.write_predictions(scored, output, keys=False, single_file=True)
    return lines.read_lines(spark, output).toDF("line_no", "line_text")


def _predict_from_exports(
    tables: Tables, test_pairs: DataFrame, output: str | None, **options
) -> DataFrame:
    """Export the tables unchanged as delimited files and run ``predict_from_files`` on them."""
    spark = tables.spark
    output = _resolve_new_output_path(spark, output, "link-predictions")
    export_dir = new_scratch_path(spark, "exports")
    paths = [f"{export_dir}/{name}" for name in ("papers", "train", "test")]
    run_concurrently(
        spark,
        lambda: delimited.write_papers(
            repartition_small_input(tables.papers), paths[0]
        ),
        lambda: delimited.write_delimited(tables.train_pairs, paths[1]),
        lambda: delimited.write_delimited(test_pairs, paths[2]),
    )
    return predict_from_files(spark, *paths, output, multiline=True, **options)


def _resolve_new_output_path(
    spark: SparkSession, output: str | None, purpose: str
) -> str:
    output = output or new_scratch_path(spark, purpose)
    filesystem.require_path_absent(spark, output)
    return output

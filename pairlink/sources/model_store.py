"""Save and load a link model and its vocabularies as two small Parquet tables in one directory."""

from pyspark.sql import DataFrame, SparkSession

from pairlink.functions.literals import create_small_dataframe
from pairlink.operators.model import LinkModel
from pairlink.operators.vocabulary import Vocabularies
from pairlink.workspace import store


def coefficient_table(spark: SparkSession, model: LinkModel) -> DataFrame:
    """Return one ``term, coefficient`` row for the intercept and for each feature."""
    coefficients = {"intercept": model.intercept, **model.weights}
    rows = [
        {"term": term, "coefficient": value} for term, value in coefficients.items()
    ]
    return create_small_dataframe(spark, rows, "term STRING, coefficient DOUBLE")


def save_vocabularies(vocabularies: DataFrame, model_dir: str) -> Vocabularies:
    """Write fitted vocabularies to the model directory and return them, ready for vectorization."""
    return Vocabularies.from_table(store(vocabularies, f"{model_dir}/vocabularies"))


def save_model(spark: SparkSession, model: LinkModel, model_dir: str) -> None:
    """Write the model's coefficients alongside the vocabularies used to compute its features."""
    coefficient_table(spark, model).write.parquet(f"{model_dir}/coefficients")


def load_model(spark: SparkSession, model_dir: str) -> tuple[LinkModel, Vocabularies]:
    """Load the model and vocabularies needed to score new pairs without refitting."""
    weights = dict(spark.read.parquet(f"{model_dir}/coefficients").collect())
    vocabularies = Vocabularies.from_table(
        spark.read.parquet(f"{model_dir}/vocabularies")
    )
    return LinkModel(weights.pop("intercept"), weights), vocabularies

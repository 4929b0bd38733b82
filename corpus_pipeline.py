"""Training data pipeline: language ID, deduplication, decontamination, PII masking and sampling.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
Stages read ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``. Extra columns pass through
unchanged regardless of name, except that the last stage overwrites the three columns it adds. Texts
are never truncated, and empty input produces empty output.
"""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, size, when

from pairlink.llm import corpus, language_id
from pairlink.llm.decontamination import decontaminate
from pairlink.llm.mixing import sample_mixture
from pairlink.llm.pii import find_personal_data
from pairlink.llm.simhash import drop_near_duplicates
from pairlink.llm.topics import with_topics
from pairlink.operators.skew import repartition_small_input

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
MIN_LANGUAGE_SCORE = 0.5


def _preserve_columns(stage: Stage) -> Stage:
    """Wrap a stage to return only its input columns, aliasing extra ones to avoid collisions."""

    @wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        names = [
            c if c in DOCUMENT_COLUMNS else corpus.temp_column_name()
            for c in docs.columns
        ]
        return stage(spark, docs.toDF(*names), sf_dir).select(names).toDF(*docs.columns)

    return wrapper


@_preserve_columns
def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents written mostly in one language, using a model fitted on the ``lang`` labels.

    Null texts and texts without letters are dropped, as are all rows if none has a ``lang``. A null
    ``lang`` is filled with the prediction. Rows are scored independently, regardless of id.
    """
    predictions_df = language_id.identify_languages(
        docs, language_id.fit_language_model(docs)
    )
    identified_df = predictions_df.filter(col("score") >= MIN_LANGUAGE_SCORE)
    return identified_df.withColumn("lang", coalesce("lang", "lang_pred"))


@_preserve_columns
def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near duplicates, keeping the row with the smallest id in each group (nulls last).

    Exact duplicates belong to the same group. All null texts and texts without words form one group.
    """
    return drop_near_duplicates(docs, shingle_words=3, radius=2)


@_preserve_columns
def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop every row containing a benchmark passage, since the surrounding text may also leak it.

    Null and empty texts are not contaminated. Rows are checked independently, regardless of id.
    """
    benchmark_df = corpus.read_table(spark, sf_dir, "benchmark")
    return decontaminate(docs, benchmark_df).filter(~col("contaminated"))


@_preserve_columns
def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and recompute ``n_chars``. Rows without PII are unchanged."""
    n_chars = when(size("pii") > 0, length("masked_text")).otherwise(col("n_chars"))
    return find_personal_data(docs).withColumns(
        {"text": col("masked_text"), "n_chars": n_chars}
    )


def draw_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of the tokens, rebalancing across sources, languages and topics.

    Adds ``topic``, ``n_tokens`` and the sampling ``probability`` to each row. A null source or
    language is treated as its own category, a null text has no tokens, and duplicate rows are
    kept or dropped together.
    """
    temp_col = corpus.temp_column_name()
    topics_df = with_topics(docs.withColumnRenamed("selected", temp_col))
    mixture_df = sample_mixture(topics_df, dict.fromkeys(["source", "lang", "topic"]))
    return (
        mixture_df.filter("selected")
        .drop("selected")
        .withColumnRenamed(temp_col, "selected")
    )


STAGES: list[tuple[str, Stage]] = [
    ("language_id", keep_identified),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("pii", mask_personal_data),
    ("mixing", draw_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = corpus.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = corpus.staged(stage(spark, repartition_small_input(docs), sf_dir), name)
    return docs

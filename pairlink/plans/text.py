"""Text jobs: tokenization, vocabulary fitting and count vectorization."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, get

from pairlink.functions.literals import literal
from pairlink.operators import cleaning, features, term_sizing, vocabulary
from pairlink.operators.suggestions import submission_vectors
from pairlink.operators.vocabulary import Vocabularies
from pairlink.plans.inputs import labelled_pairs
from pairlink.schemas import TEXT_FIELDS
from pairlink.sources.model_store import save_vocabularies
from pairlink.sources.tables import Tables
from pairlink.workspace import new_scratch_path, store


def tokenize_papers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split every title and abstract into lowercase tokens, one row per token."""
    tokens = vocabulary.explode_tokens(Tables(spark, data_dir).papers)
    return tokens.dropna(subset="token").select(
        "paper_id", "field", "token_pos", "token"
    )


def clean_abstracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize submission abstracts to match the catalogue's format."""
    tables = Tables(spark, data_dir)
    return cleaning.clean_abstracts(
        tables.submissions, "submission_id", tables.stop_words
    )


def term_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute term counts and document frequencies, flagging terms that meet ``MIN_DOC_FREQ``."""
    counts = vocabulary.count_terms(Tables(spark, data_dir).papers)
    return counts.withColumn("is_frequent", col("doc_freq") >= vocabulary.MIN_DOC_FREQ)


def fit_vocabulary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and store one vocabulary per text field over the whole catalogue."""
    vocabularies = vocabulary.fit_vocabularies(Tables(spark, data_dir).papers)
    return store(vocabularies, output or new_scratch_path(spark, "vocabularies"))


def fit_side_vocabularies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a vocabulary for each split, side and text field, counting terms over pairs."""
    tables = Tables(spark, data_dir)
    return vocabulary.fit_side_vocabularies(labelled_pairs(tables), tables.papers)


def side_vocabulary_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure term overlap and rank agreement between the per-side vocabularies."""
    return vocabulary.compute_vocabulary_drift(fit_side_vocabularies(spark, data_dir))


def count_vectors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store title and abstract count vectors with their vocabularies; return one row per entry."""
    papers = Tables(spark, data_dir).papers.select("paper_id", "pub_year", *TEXT_FIELDS)
    output = output or new_scratch_path(spark, "count-vectors")
    vocabularies = save_vocabularies(vocabulary.fit_vocabularies(papers), output)
    vectors = store(features.vectorize(papers, vocabularies), f"{output}/vectors")
    return (
        vectors.unpivot("paper_id", list(TEXT_FIELDS), "field", "vector")
        .select(
            "paper_id",
            "field",
            explode("vector.entries").alias("term_index", "term_count"),
        )
        .withColumn("term_count", col("term_count").cast("bigint"))
    )


def vectorize_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and count-vectorize submission abstracts using the catalogue's vocabulary."""
    tables = Tables(spark, data_dir)
    vocabularies = Vocabularies.fit(tables.papers, ["abstract"])
    terms = literal(vocabularies["abstract"].terms, "array<string>")
    return (
        submission_vectors(tables.submissions, tables.stop_words, vocabularies)
        .select(
            "submission_id",
            explode("abstract.entries").alias("term_index", "term_count"),
        )
        .select(
            "submission_id",
            "term_index",
            get(terms, "term_index").alias("term"),
            col("term_count").cast("bigint"),
        )
    )


def vocabulary_coverage(
    spark: SparkSession,
    data_dir: str,
    sizes: Sequence[int] = (100, 1000, 10000),
    min_dfs: Sequence[int] = (10, 100),
) -> DataFrame:
    """Compute token coverage for each vocabulary size and minimum document frequency."""
    return term_sizing.compute_coverage(Tables(spark, data_dir).papers, sizes, min_dfs)


def approx_distinct_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the yearly and cumulative number of distinct terms."""
    return term_sizing.estimate_distinct_terms_by_year(Tables(spark, data_dir).papers)


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the frequent terms with a bounded counting error, without shuffling every term."""
    return term_sizing.estimate_frequent_terms(Tables(spark, data_dir).papers)

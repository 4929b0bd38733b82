"""Jobs that build pair feature tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pairlink.operators import features, linking, refresh, similarity
from pairlink.operators.pairs import has_binary_label
from pairlink.plans.inputs import labelled_examples, labelled_pairs
from pairlink.schemas import PAIR_KEY
from pairlink.sources.tables import Tables
from pairlink.workspace import new_scratch_path, store


def pair_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write examples for both splits: two text distances, year difference, feature vector and label."""
    examples = features.as_examples(labelled_examples(Tables(spark, data_dir)))
    return store(examples, output or new_scratch_path(spark, "examples")).drop(
        "features"
    )


def pair_features_per_side(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write examples featurized with a separate vocabulary for each split, side and field."""
    tables = Tables(spark, data_dir)
    featurized = linking.featurize(
        labelled_pairs(tables), tables.papers, linking.PER_SIDE
    )
    examples = features.as_examples(featurized)
    return store(examples, output or new_scratch_path(spark, "examples")).drop(
        "features"
    )


def refresh_pair_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Recompute and return the stored training examples that reference an updated paper.

    The first run in a directory writes the vocabularies, vectors and examples before applying any
    updates. Later runs can replay all updates or supply only the new ones.
    """
    tables = Tables(spark, data_dir)
    output = output or new_scratch_path(spark, "examples")
    pairs = tables.train_pairs.filter(has_binary_label())
    example_store = refresh.ExampleStore(pairs, tables.papers, output)
    example_store.refresh(tables.paper_updates)
    refreshed = example_store.read().filter("revision > 0").drop("features", "revision")
    return refresh.filter_pairs_by_papers(refreshed, tables.paper_updates)


def drop_empty_vector_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the training pairs in which both abstracts contain at least one vocabulary term."""
    tables = Tables(spark, data_dir)
    return features.drop_empty_vectors(
        tables.train_pairs, features.abstract_vectors(tables.papers)
    )


def pair_tfidf_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the length-invariant TF-IDF cosine similarity of each training pair's abstracts."""
    tables = Tables(spark, data_dir)
    abstracts = tables.papers.select("paper_id", "abstract")
    vectors, weights = similarity.tfidf_vectors(abstracts, ["abstract"])
    with_cosine = partial(similarity.with_cosines, weights=weights)
    similarities = features.compare_pairs(tables.train_pairs, vectors, with_cosine)
    return similarities.select(*PAIR_KEY, "label", "abstract_cosine")


def pair_author_journal_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute author overlap and a same-journal flag for each training pair."""
    tables = Tables(spark, data_dir)
    bylines = similarity.normalize_bylines(
        tables.papers.select("paper_id", "authors", "journal")
    )
    similarities = features.compare_pairs(
        tables.train_pairs, bylines, similarity.with_byline_overlap
    )
    return similarities.select(
        *PAIR_KEY, "label", "shared_authors", "author_jaccard", "same_journal"
    )

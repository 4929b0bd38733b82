"""Test tokenization, vocabularies and distances against hand-computed values and MLlib."""

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.ml.feature import CountVectorizer, Tokenizer
from pyspark.sql.functions import col

from pairlink import schemas
from pairlink.functions import text
from pairlink.operators import cleaning, features, linking, vocabulary
from pairlink.operators.pairs import union_splits
from pairlink.operators.vocabulary import Vocabularies
from pairlink.plans import ingest, ingest_sql, text_sql
from pairlink.plans.text import clean_abstracts
from tests.support import assert_matches_sql


def apply(spark, column_fn, texts):
    df = spark.createDataFrame([(value,) for value in texts], "text STRING")
    return [row[0] for row in df.select(column_fn(col("text"))).collect()]


def make_papers(spark, abstracts):
    rows = [
        (n, 1990 + n * n, "", None, None, abstract)
        for n, abstract in enumerate(abstracts, 1)
    ]
    return spark.createDataFrame(rows, schemas.PAPERS)


def test_tokenize_edge_cases(spark):
    cases = {
        None: [],
        "": [""],
        " \t": [],
        " A  b ": ["", "a", "", "b"],
        "a\tb\nc\vd\fe\rf": list("abcdef"),
        "Foo,\u00a0bar-baz.": ["foo,\u00a0bar-baz."],
        "ΟΔΟΣ İI": ["οδος", "i\u0307i"],
    }
    assert apply(spark, text.tokenize, cases) == list(cases.values())


@given(
    st.lists(st.text("aB-É \t\n\v\f\r\u00a0\u2003\x1c\x85", max_size=6), min_size=30)
)
def test_tokenize_matches_mllib(spark, texts):
    df = spark.createDataFrame([(value,) for value in texts], "text STRING")
    tokenized_df = Tokenizer(inputCol="text", outputCol="expected").transform(df)
    assert (
        tokenized_df.filter(text.tokenize(col("text")) != col("expected")).collect()
        == []
    )


def test_words_preserve_only_single_internal_hyphens(spark):
    [actual] = apply(spark, text.words, ["It's a Yang-Mills--like, -odd- 2-d—e\u0301x"])
    assert actual == ["it", "s", "a", "yang-mills", "like", "odd", "2-d", "e", "x"]


def test_join_fallback_for_long_stop_word_list_matches_sql(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(cleaning, "MAX_INLINE_STOP_WORDS", 1)
    assert_matches_sql(
        clean_abstracts(spark, awkward_dir), awkward_dir, text_sql.CLEAN_ABSTRACTS
    )
    violations_df = ingest.validate_papers(spark, awkward_dir)
    assert_matches_sql(violations_df, awkward_dir, ingest_sql.PAPER_PROBLEMS)


@pytest.mark.parametrize("partitions", [1, 3])
def test_vocabulary_ranks_by_count_then_code_point(spark, partitions):
    papers = make_papers(spark, ["𝒵 ｚ b b rare rare rare rare", "a b 𝒵", "ｚ a"])
    vocabularies = Vocabularies.fit(papers.repartition(partitions), size=3, min_df=2)
    assert vocabularies["abstract"].terms == ("b", "a", "ｚ")


def test_fit_rejects_oversized_vocabularies(spark, monkeypatch):
    monkeypatch.setattr(vocabulary, "MAX_COLLECTED_TERMS", 2)
    with pytest.raises(ValueError, match="may hold 2 terms"):
        Vocabularies.fit(make_papers(spark, ["a b c"]), min_df=1)


@pytest.mark.parametrize(
    ("mode", "expected"), [("shared", [8, 7, 3]), ("per_side", [2, 1, 5])]
)
def test_per_side_vocabularies_reduce_distance_between_unrelated_texts(
    spark, mode, expected
):
    papers = make_papers(
        spark, ["gauge gauge field", "string string field", "brane string"]
    )
    pairs = spark.createDataFrame(
        [(2, 1, 1.0), (3, 1, 0.0), (3, 2, 1.0)], schemas.LABELLED_PAIRS
    )
    settings = linking.FeatureSettings(mode, min_df=1)
    features_df = linking.featurize(union_splits(train=pairs), papers, settings)
    vectors = [
        list(row.features)
        for row in sorted(features.as_examples(features_df).collect())
    ]
    assert vectors == [
        [distance, 0, year_diff] for distance, year_diff in zip(expected, [3, 8, 5])
    ]


def test_per_side_distances_match_mllib_fitted_on_joined_pairs(spark):
    # Term frequencies must be distinct within each side because MLlib breaks ties arbitrarily.
    abstracts = ["a a a a a a a b b b c", "c c c c c c c c b b a", "b " * 14 + "d"]
    pair_ids = [(1, 2), (1, 2), (1, 3), (2, 3), (3, 2), (1, 1)]
    joined_df = spark.createDataFrame(
        [
            (s, t, abstracts[s - 1].split(), abstracts[t - 1].split())
            for s, t in pair_ids
        ],
        [*schemas.PAIR_KEY, *schemas.SIDES],
    )
    for side in schemas.SIDES:
        vectorizer = CountVectorizer(
            inputCol=side, outputCol=f"{side}_counts", vocabSize=2, minDF=2
        )
        joined_df = vectorizer.fit(joined_df).transform(joined_df)
    expected = [
        (
            row.source_id,
            row.target_id,
            row.source_counts.squared_distance(row.target_counts),
        )
        for row in joined_df.collect()
    ]
    pairs = union_splits(train=joined_df.select(*schemas.PAIR_KEY))
    settings = linking.FeatureSettings("per_side", vocab_size=2, min_df=2)
    features_df = linking.featurize(pairs, make_papers(spark, abstracts), settings)
    assert sorted(
        features_df.select(*schemas.PAIR_KEY, "abstract_dist").collect()
    ) == sorted(expected)


def test_empty_vocabulary_yields_zero_text_distances(spark):
    pairs = spark.createDataFrame([(1, 2)], schemas.PAIRS)
    assert linking.featurize(pairs, make_papers(spark, ["a", "b"])).collect() == [
        (1, 2, 0, 0, 3)
    ]

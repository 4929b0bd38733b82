"""Tests comparing approximate results with exact results."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from pairlink.functions.vectors import sparse_vector
from pairlink.operators.features import abstract_vectors, paper_vectors
from pairlink.operators.vocabulary import Vocabularies
from pairlink.plans import text, text_sql
from tests.awkward_tables import write_tables
from tests.brute_force import FEATURES, probabilities, fit_reference_model
from tests.support import run_sql


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T


def share_within_tolerance(results, counts) -> float:
    """Return the share of distances within 1.5 times that of the true neighbour at the same rank.

    Also assert that every reported distance is exact for its pair.
    """
    ids, ranks, neighbours, distances = (results[name].to_numpy() for name in results)
    rows = counts.index.get_indexer(ids)
    columns = counts.index.get_indexer(neighbours)
    exact = squared_distances(counts.to_numpy(), counts.to_numpy())
    np.fill_diagonal(exact, np.inf)
    assert (exact[rows, columns] == distances).all()
    exact.sort(axis=1)
    return (distances <= 1.5 * exact[rows, ranks - 1]).mean()


def make_paper_vectors(spark, entries):
    df = spark.createDataFrame(
        enumerate(entries), "paper_id BIGINT, abstract MAP<INT, INT>"
    )
    return df.withColumn("abstract", sparse_vector(col("abstract")))


def test_distinct_terms_are_estimated_within_five_percent(spark, data_dir):
    tokens_sql = f"""
        SELECT field, token, pub_year FROM ({text_sql.PAPER_TOKENS}) JOIN papers USING (paper_id)"""
    tokens = run_sql(data_dir, tokens_sql).to_pandas()
    years = run_sql(
        data_dir, "SELECT DISTINCT pub_year FROM papers WHERE pub_year IS NOT NULL"
    )
    rows = text.approx_distinct_terms(spark, data_dir).collect()
    assert (
        len({(row.field, row.pub_year) for row in rows}) == len(rows) == 2 * len(years)
    )
    for row in rows:
        tokens_to_date = tokens[
            (tokens.field == row.field) & (tokens.pub_year <= row.pub_year)
        ]
        tokens_in_year = tokens_to_date[tokens_to_date.pub_year == row.pub_year]
        assert row.n_tokens == len(tokens_in_year)
        assert row.terms_in_year == pytest.approx(
            tokens_in_year.token.nunique(), rel=0.05
        )
        assert row.terms_to_date == pytest.approx(
            tokens_to_date.token.nunique(), rel=0.05
        )


def test_distinct_terms_include_empty_token_and_years_without_tokens(spark, tmp_path):
    papers = [(1, 2000, "", None, None, None), (2, 2001, None, None, None, "a A")]
    estimates = text.approx_distinct_terms(spark, write_tables(tmp_path, papers=papers))
    assert sorted(estimates.collect()) == [
        ("abstract", 2000, 0, 0, 0),
        ("abstract", 2001, 2, 1, 1),
        ("title", 2000, 1, 1, 1),
        ("title", 2001, 0, 0, 1),
    ]


def assert_frequent_terms_are_bounded(spark, data_dir):
    estimates = text.approx_frequent_terms(spark, data_dir).toPandas()
    for field, stats in (
        run_sql(data_dir, text_sql.TERM_STATS).to_pandas().groupby("field")
    ):
        exact = stats.set_index("term").term_count
        reported = estimates[estimates.field == field]
        n_tokens = exact.sum()
        true_counts = exact[reported.term].to_numpy()
        assert set(reported.n_tokens) == {n_tokens} and reported.term.is_unique
        assert set(exact.index[exact > n_tokens / 5000]) <= set(reported.term)
        assert (true_counts >= n_tokens / 10000).all()
        assert (abs(reported.approx_count - true_counts) <= n_tokens / 10000).all()


def test_frequent_terms_are_found_with_bounded_error(spark, data_dir):
    assert_frequent_terms_are_bounded(spark, data_dir)


def test_error_stays_bounded_when_cardinality_exceeds_sketch_size(spark, tmp_path):
    rng = np.random.default_rng(0)
    words = np.concatenate([np.arange(-600_000, 0), rng.zipf(1.2, 400_000)])
    texts = (" ".join(map(str, part)) for part in np.split(rng.permutation(words), 100))
    papers = [(n, 2000, None, None, None, abstract) for n, abstract in enumerate(texts)]
    assert_frequent_terms_are_bounded(spark, write_tables(tmp_path, papers=papers))

"""Test fitted models against an independent reference solver."""

import math

import pytest

from pairlink.operators import model
from pairlink.plans import inputs_sql, prediction, training
from pairlink.streaming import backfills
from pairlink.streaming.jobs import STREAMING_FIT_SETTINGS
from tests.brute_force import (
    FEATURES,
    query_examples,
    log_loss,
    objective,
    probabilities,
    fit_reference_model,
)
from tests.support import assert_same_rows

PAIR_COUNTS_SCHEMA = "abstract_dist BIGINT, title_dist BIGINT, year_diff INT, label DOUBLE, n_pairs BIGINT"


@pytest.fixture
def train(data_dir):
    return query_examples(data_dir, inputs_sql.TRAINING_EXAMPLES_CTE)


def get_coefficients(row):
    return [row.intercept, row.w_abstract, row.w_title, row.w_year]


def test_saved_model_is_near_optimal_and_reproduces_scores(
    spark, data_dir, train, tmp_path
):
    model_dir = str(tmp_path / "model")
    [report] = training.train_link_model(spark, data_dir, model_dir).collect()
    assert (report.n_pairs, report.n_links) == (len(train), train["label"].sum())
    assert report.objective == pytest.approx(
        objective(train, get_coefficients(report), 0.3, 0.8)
    )
    assert (
        report.objective
        <= objective(train, fit_reference_model(train, 0.3, 0.8), 0.3, 0.8) + 1e-5
    )
    assert any(get_coefficients(report)[1:])

    candidates = query_examples(data_dir, inputs_sql.CANDIDATE_EXAMPLES_CTE)
    scores = probabilities(candidates, get_coefficients(report)).tolist()
    predicted_labels = [float(score > 0.5) for score in scores]
    expected = zip(candidates.source_id, candidates.target_id, scores, predicted_labels)
    assert_same_rows(
        prediction.score_with_saved_model(spark, data_dir, model_dir).collect(),
        expected,
    )


def test_converged_model_matches_unique_optimum(spark, data_dir, train):
    expected = dict(zip(["intercept", *FEATURES], fit_reference_model(train, 0.01, 0)))
    actual = dict(training.fit_converged_model(spark, data_dir).collect())
    assert actual == pytest.approx(expected, rel=1e-5)


def test_regularisation_path_reaches_optimum_for_each_penalty(spark, data_dir, train):
    rows = training.regularisation_path(spark, data_dir).collect()
    assert [row.penalty for row in rows] == [1, 0.3, 0.1, 0.03, 0.01]
    for row in rows:
        reference_coefs = fit_reference_model(train, row.penalty, 0.8)
        assert get_coefficients(row) == pytest.approx(reference_coefs, rel=1e-4)
        assert row.objective == pytest.approx(
            objective(train, reference_coefs, row.penalty, 0.8), abs=1e-9
        )


def test_cross_validation_groups_folds_by_source_id(spark, data_dir, train):
    fold = train.source_id % 3
    expected = {
        penalty: sum(
            log_loss(
                train[fold == k], fit_reference_model(train[fold != k], penalty, 0.8)
            )
            * (fold == k).mean()
            for k in range(3)
        )
        for penalty in (0.3, 0.03, 0.003)
    }
    rows = training.cross_validate_link_model(spark, data_dir).collect()
    assert {row.penalty: row.log_loss for row in rows} == pytest.approx(
        expected, rel=1e-5
    )
    assert [row.penalty for row in rows if row.chosen] == [
        min(expected, key=expected.get)
    ]
    assert {row.n_pairs for row in rows} == {len(train)}


def test_ablation_refits_without_each_feature(spark, data_dir, train):
    test = query_examples(data_dir, inputs_sql.LABELLED_EXAMPLES_CTE).query(
        "split == 'test'"
    )
    rows = training.feature_ablation(spark, data_dir).collect()
    assert [row.left_out for row in rows] == ["none", *FEATURES]
    for row in rows:
        feature_cols = [name for name in FEATURES if name != row.left_out]
        reference_coefs = fit_reference_model(train, 0.01, 0, feature_cols)
        assert row.train_log_loss == pytest.approx(
            log_loss(train, reference_coefs, feature_cols)
        )
        assert row.test_log_loss == pytest.approx(
            log_loss(test, reference_coefs, feature_cols)
        )


def test_backtest_trains_only_on_earlier_years(spark, data_dir, train):
    years = (1900, 2001, 2002, 2003)
    empty_year_row, *rows = training.backtest_by_year(spark, data_dir, years).collect()
    assert tuple(empty_year_row) == (1900, 0, 0, None)
    for row in rows:
        train_df = train[train.source_year < row.eval_year]
        eval_df = train[train.source_year == row.eval_year]
        assert (row.n_train, row.n_eval) == (len(train_df), len(eval_df))
        assert row.log_loss == pytest.approx(
            log_loss(eval_df, fit_reference_model(train_df, 0.3, 0.8)), rel=1e-5
        )


def test_streaming_model_is_near_unpenalised_optimum(spark, data_dir, train):
    [report] = backfills.stream_update_link_model(spark, data_dir).collect()
    assert report.n_pairs == len(train)
    assert report.log_loss == pytest.approx(log_loss(train, get_coefficients(report)))
    assert report.log_loss <= log_loss(train, fit_reference_model(train, 0, 0)) + 0.005


def test_streaming_model_weight_is_robust_to_distance_outliers(spark):
    rows = [
        (10, 0, 0, 1.0, 900),
        (10, 0, 0, 0.0, 100),
        (90, 0, 0, 1.0, 100),
        (90, 0, 0, 0.0, 900),
    ]
    counts_df = spark.createDataFrame(
        [*rows, (10**8, 0, 0, 0.0, 3)], PAIR_COUNTS_SCHEMA
    ).coalesce(1)
    weights = model.fit(counts_df, STREAMING_FIT_SETTINGS).model.weights
    assert weights["abstract_dist"] == pytest.approx(-math.log(81) / 80, rel=0.01)


def test_feature_quantiles_are_observed_values_within_rank_tolerance(
    spark, data_dir, train
):
    rows = training.approx_feature_quantiles(spark, data_dir).collect()
    assert len({(row.feature, row.label, row.pct) for row in rows}) == len(rows) == 36
    for row in rows:
        values = train.loc[train.label == row.label, row.feature]
        assert row.n_pairs == len(values) and row.quantile_value in set(values)
        assert 100 * (values <= row.quantile_value).mean() >= row.pct - 0.5
        assert 100 * (values < row.quantile_value).mean() <= row.pct + 0.5


def test_weak_signal_warns_and_fits_base_rate(spark):
    rows = [
        (0, 0, 0, 1.0, 40),
        (0, 0, 0, 0.0, 10),
        (1, 0, 1, 1.0, 35),
        (1, 0, 1, 0.0, 15),
    ]
    with pytest.warns(model.ConstantModelWarning):
        fit_result = model.train(spark.createDataFrame(rows, PAIR_COUNTS_SCHEMA))
    assert fit_result.model.intercept == pytest.approx(math.log(3))


def test_constant_feature_has_zero_weight(spark):
    rows = [(7, 3, 0, 1.0, 9), (7, 3, 0, 0.0, 1), (7, 3, 5, 0.0, 9)]
    weights = model.fit(
        spark.createDataFrame(rows, PAIR_COUNTS_SCHEMA), model.LIGHT_RIDGE_FIT
    ).model.weights
    assert weights["abstract_dist"] == weights["title_dist"] == 0 > weights["year_diff"]


@pytest.mark.parametrize("label", [0.0, 1.0])
def test_single_class_model_is_finite_and_predicts_that_class(spark, label):
    counts_df = spark.createDataFrame(
        [(1, 2, 3, label, 4), (5, 6, 7, label, 1)], PAIR_COUNTS_SCHEMA
    )
    fit_result = model.fit(counts_df)
    assert not fit_result.saw_both_labels and math.isfinite(fit_result.model.intercept)
    assert model.predict(counts_df, fit_result.model).first().score == pytest.approx(
        label
    )


@pytest.mark.parametrize(
    "bad", [(None, 0, 0, 1.0, 1), (0, 0, 0, None, 1), (0, 0, 0, 2.0, 1)]
)
def test_fit_rejects_null_features_and_invalid_labels(spark, bad):
    with pytest.raises(ValueError, match="1 examples lack"):
        model.fit(spark.createDataFrame([(1, 1, 1, 0.0, 3), bad], PAIR_COUNTS_SCHEMA))

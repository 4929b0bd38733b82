from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from pairlink.operators import refitting
from pairlink.operators.features import FEATURES
from pairlink.operators.model import LinkModel, fit
from pairlink.streaming.jobs import STREAMING_FIT_SETTINGS

TRUE_MODEL = LinkModel(3.0, dict(zip(FEATURES, (-0.02, -0.1, -0.3))))


@pytest.fixture
def cells():
    rng = np.random.default_rng(0)
    values = rng.integers(0, (200, 12, 8), (3000, 3))
    probs = 1 / (
        1 + np.exp(-TRUE_MODEL.intercept - values @ list(TRUE_MODEL.weights.values()))
    )
    labels = (rng.random(len(values)) < probs).astype(float)
    pdf = pd.DataFrame(values, columns=FEATURES)
    return pdf.assign(label=labels, n_pairs=rng.integers(1, 5, len(values)))


def make_counts_df(spark, counts_pdf):
    return spark.createDataFrame(counts_pdf).coalesce(1)


def test_warm_start_near_optimum_converges_in_few_passes(spark, cells, monkeypatch):
    counts_df = make_counts_df(spark, cells)
    monkeypatch.setattr(refitting, "_MAX_PASSES", 4)
    monkeypatch.setattr(refitting, "fit", lambda *_: pytest.fail("fitted from zero"))
    refitted = refitting.refit(counts_df, TRUE_MODEL, STREAMING_FIT_SETTINGS)
    assert refitted.report() == pytest.approx(
        fit(counts_df, STREAMING_FIT_SETTINGS).model.report(), rel=1e-3
    )


def test_step_size_is_reduced_on_overshoot(spark, cells, monkeypatch):
    counts_df = make_counts_df(spark, cells)
    overconfident = LinkModel(
        3 * TRUE_MODEL.intercept, {n: 3 * w for n, w in TRUE_MODEL.weights.items()}
    )
    monkeypatch.setattr(refitting, "fit", lambda *_: pytest.fail("fitted from zero"))
    actual, expected = (
        refitting.refit(counts_df, initial, STREAMING_FIT_SETTINGS)
        for initial in (overconfident, TRUE_MODEL)
    )
    assert actual.report() == pytest.approx(expected.report())


@pytest.mark.parametrize(
    ("constant", "penalty"), [({"year_diff": 2}, 0.0), ({"label": 1.0}, 0.0), ({}, 0.1)]
)
def test_penalty_or_constant_column_falls_back_to_full_fit(
    spark, cells, constant, penalty
):
    counts_df = make_counts_df(spark, cells.assign(**constant))
    settings = replace(STREAMING_FIT_SETTINGS, penalty=penalty)
    assert (
        refitting.refit(counts_df, TRUE_MODEL, settings)
        == fit(counts_df, settings).model
    )


def test_distance_outliers_do_not_cause_premature_convergence(spark):
    rows = [
        (10, 0, 0, 1.0, 900),
        (10, 0, 0, 0.0, 100),
        (90, 0, 0, 1.0, 100),
        (90, 0, 0, 0.0, 900),
    ]
    balanced_rows = [
        (50, *diffs, label, 10) for diffs in ((1, 0), (0, 1)) for label in (0.0, 1.0)
    ]
    pdf = pd.DataFrame([*rows, *balanced_rows, (10**8, 0, 0, 0.0, 3)])
    counts_df = make_counts_df(
        spark, pdf.set_axis([*FEATURES, "label", "n_pairs"], axis=1)
    )
    refitted = refitting.refit(
        counts_df, LinkModel(0.0, dict.fromkeys(FEATURES, 0.0)), STREAMING_FIT_SETTINGS
    )
    assert refitted.weights["abstract_dist"] == pytest.approx(
        -np.log(81) / 80, rel=0.01
    )


def test_empty_input_returns_all_zero_model(spark, cells):
    refitted = refitting.refit(
        make_counts_df(spark, cells).limit(0), TRUE_MODEL, STREAMING_FIT_SETTINGS
    )
    assert set(refitted.report().values()) == {0.0}

"""Unoptimized NumPy reference implementations for results that cannot be expressed in SQL."""

import numpy as np
import pandas as pd

from pairlink.plans import text_sql
from tests.support import run_sql

FEATURES = ["abstract_dist", "title_dist", "year_diff"]


def query_examples(data_dir: str, cte: str) -> pd.DataFrame:
    return run_sql(data_dir, f"WITH {cte} SELECT * FROM examples").to_pandas()


def margins(examples: pd.DataFrame, coefficients, features=FEATURES) -> np.ndarray:
    return coefficients[0] + examples[features].to_numpy(float) @ np.asarray(
        coefficients[1:]
    )


def probabilities(examples: pd.DataFrame, coefficients) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins(examples, coefficients)))


def log_loss(examples: pd.DataFrame, coefficients, features=FEATURES) -> float:
    margin = margins(examples, coefficients, features)
    return float(
        np.mean(np.logaddexp(0, margin) - examples["label"].to_numpy() * margin)
    )


def objective(
    examples: pd.DataFrame, coefficients, penalty: float, l1_ratio: float
) -> float:
    scaled_weights = np.asarray(coefficients[1:]) * examples[FEATURES].std().to_numpy()
    elastic_net = (
        l1_ratio * np.abs(scaled_weights).sum()
        + (1 - l1_ratio) * (scaled_weights**2).sum() / 2
    )
    return log_loss(examples, coefficients) + penalty * elastic_net


def fit_reference_model(
    examples: pd.DataFrame, penalty: float, l1_ratio: float, features=FEATURES
) -> np.ndarray:
    """Fit by proximal gradient descent and return the intercept and unscaled coefficients."""
    values = examples[features].to_numpy(float)
    labels = examples["label"].to_numpy()
    means = values.mean(axis=0)
    stddevs = values.std(axis=0, ddof=1)
    stddevs[stddevs == 0] = np.inf
    design = np.column_stack([np.ones(len(examples)), (values - means) / stddevs])
    penalties = penalty * np.array([0] + [1] * len(features))
    step = 1 / (design.shape[1] / 4 + penalty)
    current = lookahead = np.zeros(design.shape[1])
    momentum_steps = 0
    for _ in range(300_000):
        errors = np.exp(-np.logaddexp(0, -design @ lookahead)) - labels
        updated = lookahead - step * (
            design.T @ errors / len(examples) + (1 - l1_ratio) * penalties * lookahead
        )
        updated = np.sign(updated) * np.maximum(
            np.abs(updated) - step * l1_ratio * penalties, 0
        )
        if np.abs(updated - lookahead).max() < 1e-11:
            break
        momentum_steps = (
            0 if (lookahead - updated) @ (updated - current) > 0 else momentum_steps + 1
        )
        current, lookahead = updated, updated + momentum_steps / (
            momentum_steps + 3
        ) * (updated - current)
    weights = updated[1:] / stddevs
    return np.array([updated[0] - weights @ means, *weights])


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    n_pos = (labels == 1).sum()
    n_neg = (labels == 0).sum()
    return (scores.rank()[labels == 1].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )


def load_abstract_vectors(data_dir: str) -> pd.DataFrame:
    """Return dense abstract vectors by paper id, omitting abstracts with no vocabulary terms."""
    entries = (
        run_sql(data_dir, text_sql.COUNT_VECTORS)
        .to_pandas()
        .query("field == 'abstract'")
    )
    return entries.pivot(
        index="paper_id", columns="term_index", values="term_count"
    ).fillna(0)

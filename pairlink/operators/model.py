"""Logistic link prediction models: MLlib training and scoring with native column expressions."""

import math
import warnings
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from pairlink.functions import scores
from pairlink.operators.features import FEATURES, assemble_features
from pairlink.workspace import materialize

# Maps each feature to the report column that holds its coefficient.
WEIGHT_COLUMNS = {
    "abstract_dist": "w_abstract",
    "title_dist": "w_title",
    "year_diff": "w_year",
}
COEFFICIENTS_SCHEMA = (
    "intercept DOUBLE, w_abstract DOUBLE, w_title DOUBLE, w_year DOUBLE"
)

# Finite substitute for infinite log odds when the training data contains a single class.
_MAX_LOG_ODDS = 40.0


class ConstantModelWarning(UserWarning):
    """Issued when all coefficients of a fitted model are 0, so every pair gets the same score."""


@dataclass(frozen=True)
class FitSettings:
    """Elastic-net regularisation (on standardised features) and solver stopping criteria."""

    penalty: float = 0.3
    l1_share: float = 0.8
    max_iterations: int = 10
    tolerance: float = 1e-6

    def converged(self) -> "FitSettings":
        """Return settings with the same penalty that run the solver to convergence."""
        return replace(self, max_iterations=500, tolerance=1e-10)


DEFAULT_FIT = FitSettings()

# Weak L2 regularisation, so no coefficient is shrunk to zero.
LIGHT_RIDGE_FIT = FitSettings(penalty=0.01, l1_share=0.0).converged()


@dataclass(frozen=True)
class LinkModel:
    """A logistic model with coefficients on the original feature scale."""

    intercept: float
    weights: Mapping[str, float]

    @classmethod
    def from_report(cls, report: Mapping[str, float]) -> "LinkModel":
        """Build a model from the output of ``report``."""
        weights = {name: report[column] for name, column in WEIGHT_COLUMNS.items()}
        return cls(report["intercept"], weights)

    def margin(self) -> Column:
        """Return the log odds of a link."""
        terms = (col(name) * weight for name, weight in self.weights.items() if weight)
        return sum(terms, lit(self.intercept))

    def report(self) -> dict[str, float]:
        """Return the coefficients keyed by the column names in ``COEFFICIENTS_SCHEMA``."""
        weights = {
            WEIGHT_COLUMNS[name]: weight for name, weight in self.weights.items()
        }
        return {"intercept": self.intercept, **weights}


@dataclass(frozen=True)
class CostModel:
    """A logistic model defined by integer costs, so ranks and ties are exact.

    The defaults use every feature and put the decision boundary between costs 1250 and 1251.
    """

    abstract_cost: int = 1
    title_cost: int = 10
    year_cost: int = 250
    midpoint: float = 1250.5
    scale: float = 1000.0

    def cost(self) -> Column:
        """Return the weighted sum of the features. A lower cost means a link is more likely."""
        costs = (self.abstract_cost, self.title_cost, self.year_cost)
        return sum(
            col(name).cast("bigint") * cost for name, cost in zip(FEATURES, costs)
        )

    def margin(self, cost: Column | None = None) -> Column:
        """Return the log odds of a link, from the features or from a precomputed cost."""
        return (self.midpoint - (self.cost() if cost is None else cost)) / self.scale


DEFAULT_COSTS = CostModel()


@dataclass(frozen=True)
class FitResult:
    """A fitted model with the counts and feature standard deviations of its training data."""

    model: LinkModel
    settings: FitSettings
    n_pairs: int
    n_links: int
    deviations: Mapping[str, float]

    @property
    def saw_both_labels(self) -> bool:
        """Whether the training data contained both positive and negative examples."""
        return 0 < self.n_links < self.n_pairs

    def objective(self) -> Column:
        """Return the objective (mean log loss + penalty) as an aggregate over ``tally`` output."""
        scaled = [
            weight * self.deviations[name]
            for name, weight in self.model.weights.items()
        ]
        l1 = sum(map(abs, scaled))
        l2 = sum(value**2 for value in scaled) / 2
        l1_ratio = self.settings.l1_share
        penalty = self.settings.penalty * (l1_ratio * l1 + (1 - l1_ratio) * l2)
        return mean_loss(self.model.margin()) + penalty


def tally(examples: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Count examples per combination of features and label as ``n_pairs``, and materialize them.

    The features are small integers, so there are far fewer combinations than pairs. Weighting by
    ``n_pairs`` gives exactly the same fits and losses as the raw pairs, at a fraction of the cost.
    """
    return materialize(
        examples.groupBy(*group_cols, *FEATURES, "label").agg(
            count("*").alias("n_pairs")
        )
    )


def fit(
    tallied: DataFrame,
    settings: FitSettings = DEFAULT_FIT,
    features: Sequence[str] = FEATURES,
) -> FitResult:
    """Fit logistic regression with an intercept to examples weighted by ``n_pairs``.

    Constant features get weight 0. Null features or labels other than 0 or 1 raise ``ValueError``.
    """
    n_pairs, n_links, stddevs = _compute_training_stats(tallied, features)
    varying_features = [name for name in features if stddevs[name] > 0]
    weights = dict.fromkeys(features, 0.0)
    if varying_features and 0 < n_links < n_pairs:
        # Standardise manually, because MLlib's scaling does not treat weights as frequencies.
        scaled = assemble_features(
            *(col(name) / stddevs[name] for name in varying_features)
        )
        lr_model = LogisticRegression(
            regParam=settings.penalty,
            elasticNetParam=settings.l1_share,
            maxIter=settings.max_iterations,
            tol=settings.tolerance,
            standardization=False,
            weightCol="n_pairs",
        ).fit(tallied.select("label", "n_pairs", scaled.alias("features")))
        intercept = lr_model.intercept
        for name, coefficient in zip(
            varying_features, lr_model.coefficients.toArray().tolist()
        ):
            weights[name] = coefficient / stddevs[name]
    else:
        intercept = _log_odds(n_links, n_pairs - n_links)
    return FitResult(LinkModel(intercept, weights), settings, n_pairs, n_links, stddevs)


def train(tallied: DataFrame, settings: FitSettings = DEFAULT_FIT) -> FitResult:
    """Fit a model for scoring, and warn if all of its coefficients are 0."""
    result = fit(tallied, settings)
    if not any(result.model.weights.values()):
        warnings.warn(
            f"Every coefficient is 0 under penalty {settings.penalty}: all pairs score alike",
            ConstantModelWarning,
            stacklevel=2,
        )
    return result


def predict(features_df: DataFrame, model: LinkModel | CostModel) -> DataFrame:
    """Add ``score`` (the link probability) and ``prediction`` (1 if the score exceeds 0.5)."""
    scored = features_df.withColumn("score", scores.sigmoid(model.margin()))
    return scored.withColumn("prediction", (col("score") > 0.5).cast("double"))


def mean_loss(margin: Column, condition: Column | None = None) -> Column:
    """Return the mean log loss over ``tally`` rows matching ``condition``, or null if none do."""
    weight = col("n_pairs") if condition is None else when(condition, col("n_pairs"))
    return F.sum(weight * scores.log_loss(margin, col("label"))) / F.sum(weight)


def _compute_training_stats(
    tallied: DataFrame, features: Sequence[str]
) -> tuple[int, int, dict[str, float]]:
    """Return the pair count, the link count and each feature's sample standard deviation."""
    weight, label = col("n_pairs"), col("label")
    is_valid = label.isin(0.0, 1.0) & sum(col(name) for name in features).isNotNull()
    moments = []
    for name in features:
        value = col(name).cast("double")
        sums = F.sum(weight * value), F.sum(weight * value * value)
        moments.append(struct(F.min(value) < F.max(value), *sums))
    n_pairs, n_valid, n_links, *moments = tallied.agg(
        scores.total(weight),
        scores.total(when(is_valid, weight)),
        scores.total(when(label == 1, weight)),
        *moments,
    ).first()
    if n_valid < n_pairs:
        raise ValueError(
            f"{n_pairs - n_valid} examples lack a feature or a label of 0 or 1"
        )
    stddevs = {
        name: (
            math.sqrt(max(sum_sq - total**2 / n_pairs, 0.0) / (n_pairs - 1))
            if varies
            else 0.0
        )
        for name, (varies, total, sum_sq) in zip(features, moments)
    }
    return n_pairs, n_links, stddevs


def _log_odds(n_links: int, n_non_links: int) -> float:
    if n_links and n_non_links:
        return math.log(n_links / n_non_links)
    return _MAX_LOG_ODDS * (bool(n_links) - bool(n_non_links))

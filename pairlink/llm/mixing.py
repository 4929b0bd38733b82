"""Sample a corpus to meet target token shares for source, language and topic simultaneously.

Spark aggregates token counts per combination of values. Iterative proportional fitting (raking) on
that table gives each value a factor. A document's sampling probability is the product of its
factors.
"""

import warnings
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    greatest,
    lit,
    struct,
    when,
)

from pairlink.functions.literals import literal
from pairlink.llm.corpus import (
    deterministic_uniform,
    temp_column_name,
    staged,
    with_lookup_column,
)
from pairlink.llm.raking import TOLERANCE, rake

Shares = Mapping[str, float]


class UnmetTargetsWarning(UserWarning):
    """The corpus cannot supply the requested number of tokens at the target shares."""


def sample_mixture(
    docs: DataFrame,
    targets: Mapping[str, Shares | None],
    keep_share: float = 0.5,
    exponent: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Add ``probability`` and ``selected`` to sample ``keep_share`` of the total ``n_tokens``.

    ``targets`` maps each column to target shares of the sampled tokens, keyed by string value.
    Unlisted values, including null, form one group that gets the remaining share. ``None`` applies
    temperature sampling: every value, including null, is weighted by its current share raised to
    ``exponent``, regardless of the column's cardinality. Shares assigned to values with no tokens
    are redistributed proportionally.

    Sampling is without replacement. If this or empty combinations make the targets infeasible,
    probabilities are capped at 1 and an ``UnmetTargetsWarning`` reports the relative error.

    The random draw depends only on the seed, id and text, so duplicate rows are each counted and
    are selected or rejected together. Null token counts are treated as zero, and empty texts get
    the same probability as the rest of their stratum. Existing output columns are overwritten, and
    empty input returns an empty result.
    """
    if not 0 < keep_share <= 1:
        raise ValueError(f"keep_share must be above 0 and at most 1: {keep_share}")
    explicit_shares = [target.values() for target in targets.values() if target]
    if any(min(shares) < 0 or sum(shares) > 1 + 1e-9 for shares in explicit_shares):
        raise ValueError("Shares must not be negative, or add up to more than 1")

    value_cols = (
        col(name).cast("string").alias(f"value_{dim}")
        for dim, name in enumerate(targets)
    )
    cell_key = struct(*value_cols)
    token_sum = greatest(F.sum("n_tokens").cast("double"), lit(0.0))
    counts_df = staged(
        docs.groupBy(cell_key.alias("cell")).agg(token_sum.alias("n_tokens")),
        "token-cells",
    )
    cells_df = counts_df.withColumn("rate", lit(float(keep_share)))
    for dim, shares in enumerate(targets.values()):
        cells_df = _with_marginal_targets(
            cells_df, counts_df, dim, shares, keep_share, exponent
        )
    probabilities_df, relative_error = rake(
        staged(cells_df, "token-targets"), len(targets)
    )
    if relative_error >= TOLERANCE:
        message = f"A share is missed by {relative_error:.2g} times its target"
        warnings.warn(message, UnmetTargetsWarning, stacklevel=2)

    # Draw before the join so that Spark can prune the text column if it is unused downstream.
    random_col = temp_column_name()
    prob_col = temp_column_name()
    with_random_df = docs.withColumn(random_col, deterministic_uniform(f"mix-{seed}"))
    weighted_df = with_lookup_column(
        with_random_df,
        cell_key,
        staged(probabilities_df, "cell-probabilities"),
        prob_col,
    )
    output_cols = {
        "probability": col(prob_col),
        "selected": col(random_col) < col(prob_col),
    }
    return weighted_df.withColumns(output_cols).drop(random_col, prob_col)


def _with_marginal_targets(
    cells_df: DataFrame,
    counts_df: DataFrame,
    dim: int,
    shares: Shares | None,
    keep_share: float,
    exponent: float,
) -> DataFrame:
    """Add each cell's marginal group (``slot_{dim}``) and its token target (``wanted_{dim}``)."""
    value = col("cell")[f"value_{dim}"]
    token_count = col("n_tokens")
    if shares is None:
        group, weight = value, token_count**exponent
    else:
        listed_values = literal(list(shares), "array<string>")
        group = coalesce(array_position(listed_values, value), lit(0))
        remainder = max(0.0, 1 - sum(shares.values()))
        weight = literal([remainder, *map(float, shares.values())], "array<double>")[
            col("slot.group")
        ]
    group_key = struct(group.alias("group"))
    weight = when(token_count > 0, weight).otherwise(0.0)
    marginals_df = staged(
        counts_df.groupBy(group_key.alias("slot")).agg(
            F.sum(token_count).alias("n_tokens")
        ),
        "margin",
    )
    n_tokens, total_weight = marginals_df.agg(F.sum(token_count), F.sum(weight)).first()
    targets_df = marginals_df.select(
        "slot", weight * (keep_share * n_tokens / total_weight if total_weight else 0.0)
    )
    return with_lookup_column(
        cells_df.withColumn(f"slot_{dim}", group_key),
        group_key,
        targets_df,
        f"wanted_{dim}",
    )

"""Statistics for sizing a vocabulary: coverage, distinct terms and frequent terms."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    col,
    count,
    count_if,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    pmod,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
)

from pairlink.functions.scores import total
from pairlink.operators.pairs import filter_dated_papers
from pairlink.operators.vocabulary import (
    MAX_COLLECTED_TERMS,
    count_terms,
    explode_tokens,
    select_top_terms,
)
from pairlink.schemas import TEXT_FIELDS
from pairlink.workspace import materialize

# 2**15 HyperLogLog registers give a standard error of 0.6%.
_REGISTER_BITS = 15

# A frequent-items sketch of this size has a count error below 1/18,000 of the total tokens.
_MAX_TRACKED_TERMS = 49_152
_FREQUENCY_THRESHOLD_DIVISOR = 5000
_MERGE_GROUPS = 256


def compute_coverage(
    papers: DataFrame, sizes: Sequence[int], min_dfs: Sequence[int]
) -> DataFrame:
    """Compute token coverage for each field, vocabulary size and minimum document frequency.

    For a given ``min_df``, a smaller vocabulary is a prefix of a larger one. Ranking the terms
    once per ``min_df`` is therefore enough to evaluate all settings in one pass over the tokens.
    """
    if max(sizes) * len(min_dfs) * len(TEXT_FIELDS) > MAX_COLLECTED_TERMS:
        raise ValueError(f"Vocabularies may hold {MAX_COLLECTED_TERMS} terms in all")
    settings = {
        f"top_{size}_{min_df}": (size, min_df)
        for size, min_df in product(sizes, min_dfs)
    }
    eligible_terms = (
        count_terms(papers)
        .withColumn("min_df", explode(lit(list(min_dfs))))
        .filter(col("doc_freq") >= col("min_df"))
    )
    membership = materialize(
        select_top_terms(eligible_terms, ("field", "min_df"), max(sizes), min(min_dfs))
        .groupBy("field", col("term").alias("token"))
        .agg(
            *(
                bool_or((col("min_df") == min_df) & (col("term_index") < size)).alias(
                    name
                )
                for name, (size, min_df) in settings.items()
            )
        )
    )
    membership_counts = [count_if(name).alias(name) for name in settings]
    document_counts = (
        explode_tokens(papers)
        .join(broadcast(membership), ["field", "token"], "left")
        .groupBy("paper_id", "field")
        .agg(count("token").alias("n_tokens"), *membership_counts)
    )
    vocabulary_sizes = membership.groupBy("field").agg(*membership_counts)

    def build_report(field: str, name: str) -> Column:
        is_document_row = (col("field") == field) & col("n_tokens").isNotNull()
        is_vocabulary_row = (col("field") == field) & col("n_tokens").isNull()
        covered_tokens = total(when(is_document_row, col(name)))
        return struct(
            lit(field).alias("field"),
            lit(settings[name][0]).alias("vocab_size"),
            lit(settings[name][1]).alias("min_df"),
            total(when(is_vocabulary_row, col(name))).cast("int").alias("n_terms"),
            covered_tokens.alias("covered_tokens"),
            try_divide(
                covered_tokens, F.sum(when(is_document_row, col("n_tokens")))
            ).alias("coverage"),
            count_if(is_document_row & (col(name) == 0)).alias("n_empty_papers"),
        )

    reports = array(
        *(build_report(field, name) for field, name in product(TEXT_FIELDS, settings))
    )
    combined_counts = document_counts.unionByName(
        vocabulary_sizes, allowMissingColumns=True
    )
    return combined_counts.agg(reports.alias("reports")).select(inline("reports"))


def estimate_distinct_terms_by_year(papers: DataFrame) -> DataFrame:
    """Count tokens exactly and estimate yearly and cumulative distinct terms, per field and year."""
    # Hash the tokens because the sketch ignores empty strings, and the empty token is a valid term.
    token_hash = when(col("token").isNotNull(), xxhash64("token"))
    cumulative_window = Window.partitionBy("field").orderBy("pub_year")
    return (
        _with_merge_group(explode_tokens(filter_dated_papers(papers)))
        .groupBy("field", "pub_year", "group")
        .agg(
            count("token").alias("n_tokens"),
            hll_sketch_agg(token_hash, _REGISTER_BITS).alias("sketch"),
        )
        .groupBy("field", "pub_year")
        .agg(
            F.sum("n_tokens").alias("n_tokens"), hll_union_agg("sketch").alias("sketch")
        )
        .select(
            "field",
            "pub_year",
            "n_tokens",
            hll_sketch_estimate("sketch").alias("terms_in_year"),
            hll_sketch_estimate(hll_union_agg("sketch").over(cumulative_window)).alias(
                "terms_to_date"
            ),
        )
    )


def estimate_frequent_terms(papers: DataFrame) -> DataFrame:
    """Return terms whose approximate count exceeds 1/5,000 of their field's tokens.

    Only fixed-size sketches are shuffled, rather than individual terms. The sketch never
    underestimates a count, so there are no false negatives.
    """
    top_terms = expr(
        f"approx_top_k_estimate(sketch, {2 * _FREQUENCY_THRESHOLD_DIVISOR})"
    )
    return (
        _with_merge_group(explode_tokens(papers).dropna(subset="token"))
        .groupBy("field", "group")
        .agg(
            expr(f"approx_top_k_accumulate(token, {_MAX_TRACKED_TERMS})").alias(
                "sketch"
            ),
            count("*").alias("n_tokens"),
        )
        .groupBy("field")
        .agg(
            expr(f"approx_top_k_combine(sketch, {_MAX_TRACKED_TERMS})").alias("sketch"),
            F.sum("n_tokens").alias("n_tokens"),
        )
        .select("field", inline(top_terms).alias("term", "approx_count"), "n_tokens")
        .filter(col("approx_count") > col("n_tokens") / _FREQUENCY_THRESHOLD_DIVISOR)
    )


def _with_merge_group(df: DataFrame) -> DataFrame:
    """Add a ``group`` by partition ID so sketches merge in two stages instead of in a single task."""
    return df.withColumn("group", pmod(spark_partition_id(), lit(_MERGE_GROUPS)))

"""Term counts and deterministic vocabularies.

In MLlib's ``CountVectorizer.fit``, the order of equally frequent terms depends on partitioning.
This module breaks ties lexicographically, so vocabularies are reproducible on any cluster.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    inline,
    lit,
    posexplode,
    posexplode_outer,
    struct,
    when,
)

from pairlink.functions import text
from pairlink.functions.literals import create_small_dataframe
from pairlink.operators.pairs import with_years
from pairlink.operators.ranking import top_per_group
from pairlink.operators.skew import hint_shuffle_join, repartition_small_input
from pairlink.schemas import PAIR_KEY, SIDES, SPLITS, TEXT_FIELDS

# Default maximum vocabulary size and minimum document frequency.
VOCABULARY_SIZE = 1000
MIN_DOC_FREQ = 10

# Limit on total terms across all vocabularies, because they are sent to every task.
MAX_COLLECTED_TERMS = 1_000_000

SIDE_KEY = ("split", "side", "field")


@dataclass(frozen=True)
class Vocabulary:
    """Terms in index order, with their document frequencies at fit time."""

    terms: tuple[str, ...] = ()
    doc_freqs: tuple[int, ...] = ()


class Vocabularies(dict):
    """Vocabularies keyed by field or by a composite key. Missing keys return an empty vocabulary."""

    def __missing__(self, key: object) -> Vocabulary:
        return Vocabulary()

    @classmethod
    def fit(
        cls,
        papers: DataFrame,
        fields: Sequence[str] = TEXT_FIELDS,
        size: int = VOCABULARY_SIZE,
        min_df: int = MIN_DOC_FREQ,
    ) -> "Vocabularies":
        """Fit one vocabulary per text field and collect them to the driver."""
        return cls.from_table(fit_vocabularies(papers, fields, size, min_df))

    @classmethod
    def from_table(
        cls, table: DataFrame, by: Sequence[str] = ("field",)
    ) -> "Vocabularies":
        """Collect fitted vocabularies, raising if they exceed ``MAX_COLLECTED_TERMS`` in total."""
        rows = table.orderBy("term_index").limit(MAX_COLLECTED_TERMS + 1).collect()
        if len(rows) > MAX_COLLECTED_TERMS:
            raise ValueError(
                f"Vocabularies may hold {MAX_COLLECTED_TERMS} terms in all"
            )
        entries_by_key: dict = {}
        for row in rows:
            key = row[by[0]] if len(by) == 1 else tuple(row[name] for name in by)
            entries_by_key.setdefault(key, []).append((row.term, row.doc_freq))
        return cls(
            {key: Vocabulary(*zip(*entries)) for key, entries in entries_by_key.items()}
        )


def tokenize_fields(
    papers: DataFrame, fields: Sequence[str] = TEXT_FIELDS
) -> DataFrame:
    """Return one row per paper and text field, with ``field``, ``tokens`` and the other columns."""
    id_columns = [name for name in papers.columns if name not in fields]
    documents = papers.unpivot(id_columns, list(fields), "field", "text")
    return documents.select(
        *id_columns, "field", text.tokenize(col("text")).alias("tokens")
    )


def explode_tokens(papers: DataFrame, fields: Sequence[str] = TEXT_FIELDS) -> DataFrame:
    """Return one row per token, with a zero-based ``token_pos``.

    A document without tokens yields one row with null ``token`` and ``token_pos``.
    """
    return (
        tokenize_fields(repartition_small_input(papers), fields)
        .select("*", posexplode_outer("tokens").alias("token_pos", "token"))
        .drop("tokens")
    )


def count_terms(papers: DataFrame, fields: Sequence[str] = TEXT_FIELDS) -> DataFrame:
    """Count occurrences (``term_count``) and documents (``doc_freq``) per field and term.

    Also supports streaming input. Counts are aggregated map-side before a single shuffle.
    """
    return (
        _explode_term_indicators(
            tokenize_fields(repartition_small_input(papers), fields)
        )
        .groupBy("field", "term")
        .agg(
            F.sum("occurrence").alias("term_count"), F.sum("presence").alias("doc_freq")
        )
    )


def select_top_terms(
    term_counts: DataFrame,
    by: Sequence[str] = ("field",),
    size: int = VOCABULARY_SIZE,
    min_df: int = MIN_DOC_FREQ,
) -> DataFrame:
    """Select each group's ``size`` most frequent terms with ``doc_freq >= min_df``, indexed from 0."""
    eligible_terms = term_counts.filter(col("doc_freq") >= max(min_df, 1))
    return top_per_group(eligible_terms, by, [desc("term_count"), "term"], size).select(
        *by, (col("rank_no") - 1).alias("term_index"), "term", "term_count", "doc_freq"
    )


def fit_vocabularies(
    papers: DataFrame,
    fields: Sequence[str] = TEXT_FIELDS,
    size: int = VOCABULARY_SIZE,
    min_df: int = MIN_DOC_FREQ,
) -> DataFrame:
    """Fit one vocabulary per text field, counting each paper once."""
    return select_top_terms(count_terms(papers, fields), size=size, min_df=min_df)


def fit_side_vocabularies(
    pairs: DataFrame,
    papers: DataFrame,
    splits: Sequence[str] = SPLITS,
    size: int = VOCABULARY_SIZE,
    min_df: int = MIN_DOC_FREQ,
) -> DataFrame:
    """Fit one vocabulary per split, side and field, counting a paper once for each of its pairs.

    Each paper is tokenized once and weighted by its pair counts. This gives the same term counts
    as joining papers to pairs, without duplicating the text for every pair.
    """
    roles = {f"{split}_{side}": (split, side) for split, side in product(splits, SIDES)}
    weights = (
        with_years(pairs, papers)
        .unpivot("split", list(PAIR_KEY), "end", "paper_id")
        .groupBy("paper_id")
        .agg(
            *(
                count_if((col("split") == split) & (col("end") == f"{side}_id")).alias(
                    role
                )
                for role, (split, side) in roles.items()
            )
        )
    )
    weighted_papers = papers.select("paper_id", *TEXT_FIELDS).join(
        hint_shuffle_join(weights), "paper_id"
    )
    counts_by_role = (
        struct(
            lit(split).alias("split"),
            lit(side).alias("side"),
            F.sum(col(role) * col("occurrence")).alias("term_count"),
            F.sum(col(role) * col("presence")).alias("doc_freq"),
        )
        for role, (split, side) in roles.items()
    )
    term_counts = (
        _explode_term_indicators(tokenize_fields(weighted_papers))
        .groupBy("field", "term")
        .agg(array(*counts_by_role).alias("roles"))
        .select("field", "term", inline("roles"))
    )
    return select_top_terms(term_counts, SIDE_KEY, size, min_df)


def compute_vocabulary_drift(
    side_vocabularies: DataFrame, splits: Sequence[str] = SPLITS
) -> DataFrame:
    """Compare each per-side vocabulary with its field's source vocabulary in the first split."""
    is_baseline = (col("split") == splits[0]) & (col("side") == "source")
    term_index = col("term_index")
    # A term has at most one row per vocabulary, so the collected lists stay small.
    indices_by_term = side_vocabularies.groupBy("field", "term").agg(
        F.max(when(is_baseline, term_index)).alias("baseline_index"),
        collect_list(struct("split", "side", term_index)).alias("places"),
    )
    keys = [dict(zip(SIDE_KEY, key)) for key in product(splits, SIDES, TEXT_FIELDS)]
    all_keys = create_small_dataframe(
        side_vocabularies.sparkSession, keys, "split STRING, side STRING, field STRING"
    )
    return (
        indices_by_term.select("field", "baseline_index", inline("places"))
        .unionByName(all_keys, allowMissingColumns=True)
        .groupBy(*SIDE_KEY)
        .agg(
            count(term_index).cast("int").alias("n_terms"),
            count("baseline_index").cast("int").alias("n_common"),
            count_if(term_index == col("baseline_index"))
            .cast("int")
            .alias("n_same_rank"),
        )
    )


def _explode_term_indicators(tokenized: DataFrame) -> DataFrame:
    """Emit an ``occurrence = 1`` row per token and a ``presence = 1`` row per distinct token.

    Summing the indicators gives term count and document frequency without grouping by paper.
    """
    combined_tokens = concat("tokens", array_distinct("tokens"))
    presence = (col("place") >= col("n_tokens")).cast("int")
    return (
        tokenized.withColumn("n_tokens", F.size("tokens"))
        .select("*", posexplode(combined_tokens).alias("place", "term"))
        .withColumns({"occurrence": 1 - presence, "presence": presence})
        .drop("tokens", "n_tokens", "place")
    )

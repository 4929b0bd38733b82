"""Joins between pairs, their source and target papers, and the ground-truth citation network."""

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    count_if,
    explode,
    lit,
    when,
)

from pairlink.functions.scores import total
from pairlink.operators.skew import (
    NO_HOT_KEYS,
    HotKeys,
    is_broadcastable,
    lookup,
    may_be_broadcastable,
    hint_shuffle_join,
    apply_with_collapsed_duplicates,
)
from pairlink.operators.text_packing import TextPacker
from pairlink.schemas import PAIR_KEY, SIDES, TEXT_FIELDS

_SUFFIXES = {"source": "1", "target": "2"}


def has_binary_label() -> Column:
    """Return whether ``label`` is 0 or 1. The result is never null."""
    return col("label").isNotNull() & col("label").isin(0.0, 1.0)


def year_gap() -> Column:
    """Return the absolute difference between the publication years of a joined pair."""
    return F.abs(col("source_pub_year") - col("target_pub_year"))


def union_splits(**splits: DataFrame) -> DataFrame:
    """Union pair tables, tagging each with its name in ``split``. Missing columns are null."""
    tagged = (
        pairs.select(lit(name).alias("split"), "*") for name, pairs in splits.items()
    )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tagged
    )


def filter_dated_papers(papers: DataFrame) -> DataFrame:
    """Keep papers with a publication year, which is required to compute the year gap."""
    return papers.filter(col("pub_year").isNotNull())


def reverse_pairs(pairs: DataFrame) -> DataFrame:
    """Swap the source and target ids of each pair."""
    return pairs.withColumns(
        {"source_id": col("target_id"), "target_id": col("source_id")}
    )


def distinct_paper_ids(pairs: DataFrame) -> DataFrame:
    """Return the distinct ``paper_id`` values from both sides of the pairs."""
    return pairs.select(explode(array(*PAIR_KEY)).alias("paper_id")).distinct()


def rename_for_side(papers: DataFrame, side: str) -> DataFrame:
    """Rename paper columns for one side: ``paper_id`` to ``<side>_id``, x to ``<side>_x``."""
    return papers.toDF(
        *(f"{side}_{name.removeprefix('paper_')}" for name in papers.columns)
    )


def join_papers(
    pairs: DataFrame,
    papers: DataFrame,
    how: str = "inner",
    then: Callable[[DataFrame], DataFrame] = lambda joined: joined,
    derive: Callable[..., DataFrame] | None = None,
    sides: Sequence[str] = SIDES,
    choose: Callable[[DataFrame, str], DataFrame] = lambda joined, side: joined,
) -> DataFrame:
    """Add the columns of a per-paper table to each pair, as ``source_*`` and ``target_*``.

    Both joins share one set of hot keys, so Spark shuffles the papers only once. ``then`` may add
    columns after the joins and, like them, runs with hot duplicate pairs collapsed. ``derive``
    may add side-specific columns, computed once per paper. ``sides`` are joined in order, so the
    first side's columns are shuffled with every pair. ``choose`` runs after each side's join and
    may project that side's columns down to what the pair needs.
    """
    papers, hot = _prepare_paper_lookup(pairs, papers)

    def join_sides(df: DataFrame) -> DataFrame:
        for side in sides:
            derive_fn = partial(derive, side=side) if derive else None
            df = lookup(
                df,
                rename_for_side(papers, side),
                f"{side}_id",
                how,
                hot,
                derive=derive_fn,
            )
            df = choose(df, side)
        return then(df)

    return apply_with_collapsed_duplicates(pairs, PAIR_KEY, hot, join_sides)


def with_years(pairs: DataFrame, papers: DataFrame) -> DataFrame:
    """Add both publication years, dropping pairs where either paper is unknown or has no year."""
    return join_papers(
        pairs, filter_dated_papers(papers).select("paper_id", "pub_year")
    )


def full_join_papers(pairs: DataFrame, papers: DataFrame, side: str) -> DataFrame:
    """Full outer join pairs to papers on one side, taking that side's id from the papers table.

    Implemented as a left lookup plus the unmatched papers, because a full join cannot be salted.
    """
    key = f"{side}_id"
    paper_lookup, hot = _prepare_paper_lookup(pairs, papers.drop("authors", "journal"))
    details = _select_paper_details(paper_lookup, side).withColumn("_known", lit(True))
    joined = (
        lookup(pairs, details, key, "left", hot, copies=PAIR_KEY)
        .withColumn(key, when(col("_known"), col(key)))
        .drop("_known")
    )
    unmatched = _select_paper_details(papers, side).join(
        pairs.select(key).distinct(), key, "left_anti"
    )
    return unmatched.unionByName(joined, allowMissingColumns=True)


def enrich_pairs(
    pairs: DataFrame,
    papers: DataFrame,
    keep_unknown: str | None = None,
    pack: bool = True,
) -> DataFrame:
    """Add ``year1, title1, abstract1`` for the source, and the same with suffix 2 for the target.

    Pairs with an unknown paper are dropped, unless that paper is on the ``keep_unknown`` side.
    If both tables are large, one paper's text is shuffled with every pair, so it is packed first.
    Callers that drop the abstracts should disable ``pack`` so column pruning can skip them.
    """
    if keep_unknown not in (None, *SIDES):
        raise ValueError(
            f"keep_unknown must be None or one of {SIDES}: {keep_unknown!r}"
        )
    papers, packer = papers.select("paper_id", "pub_year", *TEXT_FIELDS), None
    if (
        pack
        and not may_be_broadcastable(papers)
        and not may_be_broadcastable(pairs.select(*PAIR_KEY))
    ):
        packer = TextPacker.fit(papers, TEXT_FIELDS)
        papers = papers.withColumn("_texts", packer.pack()).drop(*TEXT_FIELDS)
    papers, hot = _prepare_paper_lookup(pairs, papers)

    def enrich(df: DataFrame) -> DataFrame:
        # Join the target first: a highly cited paper's text compresses well in the next shuffle.
        for side in reversed(SIDES):
            how = "left" if side == keep_unknown else "inner"
            details = _select_paper_details(
                papers, side, ["_texts"] if packer else TEXT_FIELDS
            )
            df = lookup(df, details, f"{side}_id", how, hot)
        if packer:
            # Sort similar texts together so the written output compresses better.
            df = df.sortWithinPartitions("_texts1", *PAIR_KEY)
            for suffix in _SUFFIXES.values():
                texts = packer.unpack(col(f"_texts{suffix}"))
                df = df.withColumns(
                    {name + suffix: text for name, text in texts.items()}
                )
        return df

    added_cols = [
        name + _SUFFIXES[side] for side in SIDES for name in ("year", *TEXT_FIELDS)
    ]
    return apply_with_collapsed_duplicates(pairs, PAIR_KEY, hot, enrich).select(
        *pairs.columns, *added_cols
    )


def with_edge_flag(
    pairs: DataFrame, edges: DataFrame, flag_col: str, distinct: bool = False
) -> DataFrame:
    """Add a boolean ``flag_col`` that is true if the ordered pair occurs at least once in the edges.

    Set ``distinct`` to skip hot key detection when the pairs are already deduplicated.
    """
    edge_flags = edges.select(*PAIR_KEY).distinct().withColumn(flag_col, lit(True))
    if distinct:
        flagged = pairs.join(edge_flags, list(PAIR_KEY), "left")
    elif is_broadcastable(edges.select(*PAIR_KEY)):
        flagged = pairs.join(broadcast(edge_flags), list(PAIR_KEY), "left")
    else:
        hot = HotKeys.find(pairs, PAIR_KEY)
        flagged = lookup(
            pairs, hint_shuffle_join(edge_flags), PAIR_KEY, "left", hot, copies=PAIR_KEY
        )
    return flagged.withColumn(flag_col, col(flag_col).isNotNull())


def label_pairs(pairs: DataFrame, citations: DataFrame) -> DataFrame:
    """Add ``label``: 1 if the ordered pair is in the citation network, otherwise 0."""
    return with_edge_flag(pairs, citations, "label").withColumn(
        "label", col("label").cast("double")
    )


def find_label_conflicts(pairs: DataFrame, citations: DataFrame) -> DataFrame:
    """Return each split's distinct pairs with a label that contradicts the citation network."""
    counts = (
        pairs.filter(has_binary_label())
        .dropna(subset=list(PAIR_KEY))
        .groupBy("split", *PAIR_KEY)
        .agg(
            count_if(col("label") == 1).alias("n_ones"),
            count_if(col("label") == 0).alias("n_zeros"),
        )
    )
    n_conflicts = when(col("in_network"), col("n_zeros")).otherwise(col("n_ones"))
    conflicts = with_edge_flag(counts, citations, "in_network", distinct=True).filter(
        n_conflicts > 0
    )
    # Reverse the few conflicts instead of the network, so both joins reuse the network's shuffle.
    flagged = reverse_pairs(
        with_edge_flag(
            reverse_pairs(conflicts), citations, "reverse_in_network", distinct=True
        )
    )
    return flagged.select(*counts.columns, "in_network", "reverse_in_network")


def compute_training_overlap(pairs: DataFrame, train_pairs: DataFrame) -> DataFrame:
    """Count each split's distinct pairs and those found in the training set in either direction.

    A model with symmetric features cannot distinguish a pair from its reverse, so both kinds of
    overlap are data leakage and understate its error.
    """
    labelled_train = train_pairs.filter(has_binary_label())
    distinct_pairs = pairs.select("split", *PAIR_KEY).dropna().distinct()
    flagged = with_edge_flag(distinct_pairs, labelled_train, "same", distinct=True)
    flagged = with_edge_flag(
        reverse_pairs(flagged), labelled_train, "reversed", distinct=True
    )
    in_train = col("same")
    reverse_in_train = col("reversed")
    return flagged.groupBy("split").agg(
        count("*").alias("n_pairs"),
        count_if(in_train).alias("n_in_training"),
        count_if(reverse_in_train & ~in_train).alias("n_only_reversed"),
        avg((in_train | reverse_in_train).cast("int")).alias("overlap"),
    )


def compute_paper_usage(pairs: DataFrame, papers: DataFrame) -> DataFrame:
    """Count each paper's valid pairs and distinct linked papers, as source and as target."""
    pair_counts = (
        with_years(pairs.filter(has_binary_label()), papers)
        .groupBy(*PAIR_KEY)
        .agg(
            count("*").alias("n_pairs"), F.max("label").cast("bigint").alias("n_links")
        )
    )
    endpoints = pair_counts.unpivot(
        ["n_pairs", "n_links"], list(PAIR_KEY), "end", "paper_id"
    )
    is_source = col("end") == "source_id"
    usage = endpoints.groupBy("paper_id").agg(
        total(when(is_source, col("n_pairs"))).alias("n_as_source"),
        total(when(~is_source, col("n_pairs"))).alias("n_as_target"),
        total(when(is_source, col("n_links"))).alias("n_cites"),
        total(when(~is_source, col("n_links"))).alias("n_cited_by"),
    )
    return papers.select("paper_id").join(usage, "paper_id", "left").fillna(0)


def compute_link_rates(pairs: DataFrame, papers: DataFrame) -> DataFrame:
    """Compute the link rate per year gap, counting valid pairs, links and links to later papers."""
    is_link = col("label") == 1
    is_target_newer = col("source_pub_year") < col("target_pub_year")
    return (
        with_years(pairs.filter(has_binary_label()), papers)
        .groupBy(year_gap().alias("year_diff"))
        .agg(
            count("*").alias("n_pairs"),
            count_if(is_link).alias("n_links"),
            avg("label").alias("link_rate"),
            count_if(is_link & is_target_newer).alias("n_forward_links"),
        )
    )


def _prepare_paper_lookup(
    pairs: DataFrame, papers: DataFrame
) -> tuple[DataFrame, HotKeys]:
    """Like ``prepare_lookup`` for both sides, but prefilter the papers if ``pairs`` is small."""
    if is_broadcastable(papers):
        return broadcast(papers), NO_HOT_KEYS
    if is_broadcastable(pairs.select(*PAIR_KEY)):
        papers = papers.join(
            broadcast(distinct_paper_ids(pairs)), "paper_id", "left_semi"
        )
    return hint_shuffle_join(papers), HotKeys.find(pairs, *PAIR_KEY, PAIR_KEY)


def _select_paper_details(
    papers: DataFrame, side: str, text_cols: Sequence[str] = TEXT_FIELDS
) -> DataFrame:
    suffix = _SUFFIXES[side]
    return papers.select(
        col("paper_id").alias(f"{side}_id"),
        col("pub_year").alias(f"year{suffix}"),
        *(col(name).alias(name + suffix) for name in text_cols),
    )

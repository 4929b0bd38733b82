"""Exact shortest path lengths in the citation graph, up to four hops.

Paths through hubs are found by a multi-source breadth-first search from all hubs. The remaining
paths are found by bidirectional search with the hubs removed. This avoids the cross product of
each hub's incoming and outgoing edges.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    col,
    count_if,
    least,
    lit,
    monotonically_increasing_id,
    when,
)

from pairlink.operators.graph.edges import two_step_paths
from pairlink.operators.graph.neighbours import shared_members
from pairlink.operators.pairs import rename_for_side, join_papers, reverse_pairs
from pairlink.operators.skew import (
    HotKeys,
    find_skewed_join_keys,
    lookup,
    prepare_lookup,
)
from pairlink.schemas import PAIR_KEY, SIDES
from pairlink.workspace import materialize

MAX_HOPS = 4

# Hub sets are stored as sparse bitsets, with one row per nonzero word of this many bits.
_WORD_BITS = 64


def hop_distances(pairs: DataFrame, citations: DataFrame) -> DataFrame:
    """Return ``hops`` from source to target for each distinct pair, or null beyond ``MAX_HOPS``."""
    pairs = materialize(pairs.select(*PAIR_KEY))
    cited, citing = (
        citations.select(col(name).alias("paper_id")) for name in reversed(PAIR_KEY)
    )
    skewed_keys = find_skewed_join_keys(cited, citing, "paper_id")
    hubs = materialize(
        skewed_keys.select("paper_id", monotonically_increasing_id().alias("number"))
    )
    paths = [pairs.withColumn("hops", when(col("source_id") == col("target_id"), 0))]
    if not hubs.isEmpty():
        paths.append(_hub_path_lengths(pairs, citations, hubs))
        citations = _remove_hub_edges(citations, hubs)
    paths.append(_bidirectional_path_lengths(pairs, citations))
    return (
        reduce(DataFrame.unionByName, paths)
        .groupBy(*PAIR_KEY)
        .agg(F.min("hops").alias("hops"))
    )


def _remove_hub_edges(edges: DataFrame, hubs: DataFrame) -> DataFrame:
    hub_ids, hot_keys = prepare_lookup(edges, hubs.select("paper_id"), *PAIR_KEY)
    for side in SIDES:
        edges = lookup(
            edges, rename_for_side(hub_ids, side), f"{side}_id", "left_anti", hot_keys
        )
    return materialize(edges)


def _bidirectional_path_lengths(pairs: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the path length via each paper at most two hops from the source and two to the target."""
    forward = _within_two_hops(pairs, edges).withColumn("is_ahead", lit(True))
    backward = _within_two_hops(reverse_pairs(pairs), reverse_pairs(edges)).withColumn(
        "is_ahead", lit(False)
    )
    reachable = materialize(forward.unionByName(backward))
    sizes = reachable.groupBy(col("owner").alias("paper_id")).agg(
        count_if("is_ahead").alias("ahead"), count_if(~col("is_ahead")).alias("behind")
    )
    intersections = shared_members(
        materialize(join_papers(pairs, sizes)),
        reachable,
        {
            "owner": (col("source_id"), col("target_id")),
            "is_ahead": (lit(True), lit(False)),
        },
        col("source_ahead") <= col("target_behind"),
    )
    return intersections.select(
        *PAIR_KEY, (col("hops") + col("other_hops")).alias("hops")
    )


def _within_two_hops(pairs: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the minimum ``hops`` from each source (``owner``) to each paper (``member``) within two."""
    sources = pairs.select("source_id").distinct()
    zero_hop = sources.withColumn("target_id", col("source_id"))
    one_hop = materialize(lookup(edges, sources, "source_id", "left_semi"))
    paths = (zero_hop, one_hop, two_step_paths(one_hop, edges))
    return (
        reduce(
            DataFrame.unionByName,
            (df.withColumn("hops", lit(n)) for n, df in enumerate(paths)),
        )
        .groupBy(*PAIR_KEY)
        .min("hops")
        .toDF("owner", "member", "hops")
    )


def _hub_path_lengths(pairs: DataFrame, edges: DataFrame, hubs: DataFrame) -> DataFrame:
    """Return, per pair and bitset word, the shortest path length through any hub in that word."""
    bit_index = col("number") % _WORD_BITS
    bitmask = call_function("shiftleft", lit(1).cast("bigint"), bit_index.cast("int"))
    start = hubs.select(
        "paper_id", (col("number") - bit_index).alias("word"), bitmask.alias("hubs_0")
    )
    edge_hot_keys = HotKeys.find(edges, *PAIR_KEY)
    pair_hot_keys = HotKeys.find(pairs, *PAIR_KEY)
    to_hubs = _hub_distances(start, reverse_pairs(edges), edge_hot_keys).toDF(
        "source_id", "word", "to_hubs"
    )
    from_hubs = _hub_distances(start, edges, edge_hot_keys).toDF(
        "target_id", "word", "from_hubs"
    )
    source_joined = materialize(lookup(pairs, to_hubs, "source_id", hot=pair_hot_keys))
    joined = lookup(source_joined, from_hubs, ["target_id", "word"])
    lengths = (
        when(
            col("to_hubs")[hops_to].bitwiseAND(col("from_hubs")[hops_from]) != 0,
            hops_to + hops_from,
        )
        for hops_to in range(MAX_HOPS + 1)
        for hops_from in range(MAX_HOPS + 1 - hops_to)
    )
    return joined.select(*PAIR_KEY, least(*lengths).alias("hops"))


def _hub_distances(start: DataFrame, edges: DataFrame, hot: HotKeys) -> DataFrame:
    """Return an array of bitsets per paper and word, where element n marks the hubs n hops away."""
    frontiers = [start]
    for n in range(1, MAX_HOPS + 1):
        expanded = lookup(
            edges, frontiers[-1].toDF("source_id", "word", "hubs"), "source_id", hot=hot
        )
        by_target = expanded.groupBy(col("target_id").alias("paper_id"), "word")
        frontiers.append(by_target.agg(bit_or("hubs").alias(f"hubs_{n}")))
    all_frontiers = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), frontiers
    )
    by_distance = array(*(bit_or(f"hubs_{n}") for n in range(MAX_HOPS + 1)))
    return all_frontiers.groupBy("paper_id", "word").agg(by_distance)

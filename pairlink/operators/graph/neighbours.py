"""Link prediction scores based on common neighbours."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_position,
    array_size,
    arrays_zip,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    inline,
    lit,
    ln,
    pmod,
    sort_array,
    struct,
    when,
)

from pairlink.functions.scores import ratio_or_zero
from pairlink.operators.pairs import join_papers
from pairlink.operators.skew import (
    NO_HOT_KEYS,
    HotKeys,
    salted_grid_join,
    lookup,
    get_rows_per_slice,
)
from pairlink.schemas import PAIR_KEY, SIDES
from pairlink.workspace import materialize, stage_to_parquet

# Papers above this degree are hubs. Their neighbours stay as edge rows and are never copied to pairs.
_MAX_ADJACENCY_SIZE = 128

_ADJACENCY_COLUMNS = ("neighbours", "neighbour_degrees", "neighbour_hubs")
_join_both_sides = partial(join_papers, how="left")


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions as ``owner, member`` rows."""
    source, target = (col(name) for name in PAIR_KEY)
    forward = struct(source.alias("owner"), target.alias("member"))
    backward = struct(target.alias("owner"), source.alias("member"))
    return edges.select(inline(array(forward, backward)))


def shared_members(
    pairs: DataFrame,
    sets: DataFrame,
    set_keys: Mapping[str, tuple[Column, Column]],
    first_is_smaller: Column,
) -> DataFrame:
    """Intersect two sets for every pair, returning one row per pair and shared ``member``.

    ``set_keys`` maps each key column of ``sets`` to its values for a pair's first and second set.
    Any other column x of ``sets`` is returned from both, as x and ``other_x`` in no fixed order.
    Only the smaller set is expanded, and its members are looked up in the larger, so the cost per
    pair does not depend on the size of the larger set.
    """
    smaller_keys, larger_keys = {}, {}
    for name, (first, second) in set_keys.items():
        smaller_keys[name] = when(first_is_smaller, first).otherwise(second)
        larger_keys[f"other_{name}"] = when(first_is_smaller, second).otherwise(first)
    keyed_pairs = pairs.withColumns(smaller_keys | larger_keys).select(
        *PAIR_KEY, *smaller_keys, *larger_keys
    )
    candidates = salted_grid_join(keyed_pairs, sets, list(smaller_keys))
    other_sets = sets.withColumnsRenamed(
        {x: f"other_{x}" for x in sets.columns if x != "member"}
    )
    join_keys = [*larger_keys, "member"]
    # A (set, member) join key can only be hot if many pairs reference that set.
    if HotKeys.find(keyed_pairs, list(larger_keys)):
        return lookup(materialize(candidates), other_sets, join_keys)
    return lookup(candidates, other_sets, join_keys, hot=NO_HOT_KEYS)


def neighbour_scores(
    pairs: DataFrame,
    citations: DataFrame,
    join_fn: Callable[[DataFrame, DataFrame], DataFrame] = _join_both_sides,
) -> DataFrame:
    """Add both degrees, ``common_neighbours``, ``jaccard`` and ``adamic_adar`` to distinct pairs.

    Edges are treated as undirected, and self-pairs get no common neighbours. Short adjacency lists
    are intersected within the pair's row, so only pairs with a hub need additional joins.
    ``join_fn`` joins the adjacency lists to the pairs as ``join_papers`` does, and may include
    other paper columns in the same shuffle.
    """
    edges = stage_to_parquet(symmetrize_edges(citations).distinct(), "links")
    degrees = stage_to_parquet(
        edges.groupBy("owner").count().toDF("paper_id", "degree"), "degrees"
    )
    hub_threshold = min(_MAX_ADJACENCY_SIZE, get_rows_per_slice(pairs.sparkSession))
    hubs = stage_to_parquet(degrees.filter(col("degree") > hub_threshold), "hubs")
    hub_ids = hubs.select(col("paper_id").alias("owner"))
    hub_edges = stage_to_parquet(
        lookup(edges, hub_ids, "owner", "left_semi"), "hub-links"
    )
    adjacency = _neighbour_lists(
        lookup(edges, hub_ids, "owner", "left_anti"), degrees, hub_edges
    )
    joined = join_fn(
        _with_hub_overlap(pairs, hubs, hub_edges, adjacency, degrees),
        adjacency.drop("neighbour_hubs").unionByName(hubs, allowMissingColumns=True),
    )

    def add_weight(acc: Column, neighbour: Column) -> Column:
        position = array_position("source_neighbours", neighbour).cast("int")
        return acc + 1 / ln(element_at("source_neighbour_degrees", position))

    common_neighbours = array_intersect("source_neighbours", "target_neighbours")
    adamic_adar = aggregate("_shared", lit(0.0), add_weight)
    n_common = col("common_neighbours")
    degree_sum = col("source_degree") + col("target_degree")
    scored = (
        joined.fillna(0, ["source_degree", "target_degree"])
        .withColumn(
            "_shared", when(col("source_id") != col("target_id"), common_neighbours)
        )
        .withColumn(
            "common_neighbours", coalesce("_common", array_size("_shared"), lit(0))
        )
        .withColumn("jaccard", ratio_or_zero(n_common, degree_sum - n_common))
        .withColumn("adamic_adar", coalesce("_weight", adamic_adar, lit(0.0)))
        .drop(
            "_shared",
            "_common",
            "_weight",
            *(f"{s}_{name}" for s in SIDES for name in _ADJACENCY_COLUMNS),
        )
    )
    return scored.select(*pairs.columns, *scored.drop(*pairs.columns).columns)


def _neighbour_lists(
    edges: DataFrame, degrees: DataFrame, hub_edges: DataFrame
) -> DataFrame:
    """Build adjacency lists with each neighbour's degree and a bitmask of its adjacent hubs."""
    hub_masks = hub_edges.groupBy("member").agg(bit_or(_hub_bit("owner")).alias("hubs"))
    members = stage_to_parquet(
        degrees.toDF("member", "degree").join(hub_masks, "member", "left"), "members"
    )
    neighbours = sort_array(collect_list(struct(*members.columns)))
    adjacency_cols = (
        neighbours[field].alias(name)
        for field, name in zip(members.columns, _ADJACENCY_COLUMNS)
    )
    enriched_edges = lookup(edges, members, "member").withColumnRenamed(
        "owner", "paper_id"
    )
    by_paper = enriched_edges.repartition("paper_id").groupBy("paper_id")
    return stage_to_parquet(
        by_paper.agg(count("*").alias("degree"), *adjacency_cols), "neighbour-lists"
    )


def _with_hub_overlap(
    pairs: DataFrame,
    hubs: DataFrame,
    hub_edges: DataFrame,
    adjacency: DataFrame,
    degrees: DataFrame,
) -> DataFrame:
    """Add the common neighbour count (``_common``) and Adamic-Adar score (``_weight``) for hub pairs.

    Both are null for pairs with no hub or no common neighbours. A neighbour from an adjacency list
    is looked up in a hub's edges only if its bitmask has that hub's bit set.
    """
    if hubs.isEmpty():
        null_cols = {
            "_common": lit(None).cast("bigint"),
            "_weight": lit(None).cast("double"),
        }
        return pairs.withColumns(null_cols)
    source, target = (col(name) for name in PAIR_KEY)
    source_degree = col("source_degree")
    target_degree = col("target_degree")
    source_is_hub = source_degree.isNotNull()
    target_is_hub = target_degree.isNotNull()
    pair_degrees = join_papers(pairs, hubs, "left")
    hub_pairs = stage_to_parquet(
        pair_degrees.filter(source_is_hub | target_is_hub), "hub-pairs"
    )

    two_hub_pairs = hub_pairs.filter(source_is_hub & target_is_hub & (source != target))
    set_keys = {"owner": (source, target)}
    two_hub_matches = shared_members(
        two_hub_pairs, hub_edges, set_keys, source_degree <= target_degree
    )
    one_hub_pairs = hub_pairs.filter(source_is_hub != target_is_hub).select(
        *PAIR_KEY,
        when(source_is_hub, source).otherwise(target).alias("owner"),
        when(source_is_hub, target).otherwise(source).alias("paper_id"),
    )
    candidates = (
        lookup(one_hub_pairs, adjacency, "paper_id")
        .select(*PAIR_KEY, "owner", inline(arrays_zip("neighbours", "neighbour_hubs")))
        .filter(col("neighbour_hubs").bitwiseAND(_hub_bit("owner")) != 0)
        .select(*PAIR_KEY, "owner", col("neighbours").alias("member"))
    )
    one_hub_matches = lookup(
        stage_to_parquet(candidates, "hub-neighbours"),
        hub_edges,
        ["owner", "member"],
        "left_semi",
    )
    common_neighbours = two_hub_matches.select(*PAIR_KEY, "member").union(
        one_hub_matches.select(*PAIR_KEY, "member")
    )
    overlap_stats = (
        lookup(
            stage_to_parquet(common_neighbours, "shared-neighbours"),
            degrees.toDF("member", "n"),
            "member",
        )
        .groupBy(*PAIR_KEY)
        .agg(count("*").alias("_common"), F.sum(1 / ln("n")).alias("_weight"))
    )
    scored = stage_to_parquet(
        hub_pairs.select(pairs.columns).join(overlap_stats, list(PAIR_KEY), "left"),
        "hub-scores",
    )
    non_hub_pairs = pair_degrees.filter(~source_is_hub & ~target_is_hub).select(
        pairs.columns
    )
    return non_hub_pairs.unionByName(scored, allowMissingColumns=True)


def _hub_bit(hub_col: str) -> Column:
    """Hash a hub id to one of 64 bits.

    The id is cast to string because equal numbers of different types hash differently.
    """
    bit_index = pmod(F.hash(col(hub_col).cast("string")), 64)
    return call_function("shiftleft", lit(1).cast("bigint"), bit_index)

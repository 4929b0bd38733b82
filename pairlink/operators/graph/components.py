"""Connected components by randomised contraction.

Each node is assigned a representative: the minimum of itself and its neighbours in a pseudo-random
order. The resulting groups become the nodes of a smaller graph. The graph shrinks by a constant
fraction per iteration, even if it is one long path (Bögeholz, Brand and Todor, "In-database
connected component analysis", 2020).
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from pairlink.operators.graph.neighbours import symmetrize_edges
from pairlink.operators.pairs import join_papers
from pairlink.operators.skew import lookup
from pairlink.schemas import PAIR_KEY
from pairlink.workspace import materialize, new_scratch_path, store


def connected_components(papers: DataFrame, citations: DataFrame) -> DataFrame:
    """Return each paper's component id (the component's smallest paper id) and component size."""
    # Write intermediate tables, as a checkpoint would propagate size estimates that grow with every join.
    scratch_dir = new_scratch_path(papers.sparkSession, "components")
    contractions, edges = [], citations
    while not edges.isEmpty():
        step = len(contractions)
        contractions.append(
            store(_assign_groups(edges, seed=step), f"{scratch_dir}/groups-{step}")
        )
        edges = store(
            _contract_edges(edges, contractions[-1]), f"{scratch_dir}/edges-{step}"
        )

    # Compose the mappings from the smallest graph back to the papers, so each table is joined only once.
    initial_groups = papers.select("paper_id", col("paper_id").alias("group"))
    final_groups = materialize(
        reduce(_remap_groups, reversed([initial_groups, *contractions]))
    )

    components = final_groups.groupBy("group").agg(
        F.min("paper_id").alias("component_id"), count("*").alias("component_size")
    )
    return lookup(final_groups, materialize(components), "group").drop("group")


def _assign_groups(edges: DataFrame, seed: int) -> DataFrame:
    """Set each non-isolated node's ``group`` to the lowest-hash node among itself and its neighbours."""
    node = col("paper_id")
    neighbour = col("member")
    node_hash, neighbour_hash = (
        xxhash64(lit(seed), endpoint) for endpoint in (node, neighbour)
    )
    representative = when(neighbour_hash < node_hash, neighbour).otherwise(node)
    return (
        symmetrize_edges(edges)
        .groupBy(col("owner").alias("paper_id"))
        .agg(min_by(neighbour, neighbour_hash).alias("member"))
        .select(node, representative.alias("group"))
    )


def _contract_edges(edges: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the distinct edges between different groups."""
    endpoints = col("source_group"), col("target_group")
    cross_edges = join_papers(edges, groups).filter(endpoints[0] != endpoints[1])
    return (
        cross_edges.select(least(*endpoints), greatest(*endpoints))
        .toDF(*PAIR_KEY)
        .distinct()
    )


def _remap_groups(later: DataFrame, groups: DataFrame) -> DataFrame:
    """Replace each group with the ``later`` group it was merged into, if any."""
    joined = lookup(groups, later.toDF("group", "later_group"), "group", "left")
    return joined.select("paper_id", coalesce("later_group", "group").alias("group"))

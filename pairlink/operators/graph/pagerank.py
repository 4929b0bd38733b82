"""PageRank with a fixed number of iterations.

Each iteration propagates rank along the citations and redistributes the remaining mass uniformly.
These uniform terms differ only in scale, so they all propagate through the graph in the same way.
It is therefore enough to propagate unit mass from every paper, one step per iteration, and weight
the steps afterwards. Steps then need no global aggregation and touch only papers that still have mass.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get, lit

from pairlink.functions.literals import literal
from pairlink.operators.skew import HotKeys, lookup, get_shuffle_partitions
from pairlink.workspace import cached, materialize

DAMPING = 0.85
ITERATIONS = 20


def pagerank(
    papers: DataFrame,
    citations: DataFrame,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
) -> DataFrame:
    """Compute each paper's ``pagerank`` from uniform initial ranks.

    The rank of dangling nodes (papers that cite nothing) is redistributed to all papers.
    """
    flows = _propagate_mass(papers, citations, iterations, damping)
    totals = dict(flows.groupBy("step").sum("flow").collect())
    weights = literal(_step_weights(totals, iterations), "array<double>")
    weighted_flow = col("flow") * get(weights, "step")
    return flows.groupBy("paper_id").agg(F.sum(weighted_flow).alias("pagerank"))


def _propagate_mass(
    papers: DataFrame, citations: DataFrame, n_steps: int, damping: float
) -> DataFrame:
    """Propagate unit mass from every paper along the citations, returning the flow at each ``step``."""
    hot_keys = HotKeys.find(citations, "source_id")
    edge_weights = citations.groupBy("source_id").agg(
        (damping / count("*")).alias("share")
    )
    edges = lookup(citations, edge_weights, "source_id", hot=hot_keys)
    join_keys = ["source_id", "slice"]
    # Partition and sort by the join keys once, so each step shuffles only the flows, not the edges.
    partitioned_edges = (
        edges.withColumn("slice", hot_keys.one_slice(edges, "source_id"))
        .repartition(get_shuffle_partitions(papers.sparkSession), *join_keys)
        .sortWithinPartitions(*join_keys)
    )
    all_slices = hot_keys.all_slices(edges, "source_id")
    inflow = F.sum(col("flow") * col("share")).alias("flow")
    steps = [papers.select("paper_id", lit(1.0).alias("flow"))]
    with cached(partitioned_edges):
        for _ in range(n_steps):
            salted_flows = (
                steps[-1].toDF("source_id", "flow").withColumn("slice", all_slices)
            )
            next_flows = (
                partitioned_edges.join(salted_flows.hint("merge"), join_keys)
                .groupBy("target_id")
                .agg(inflow)
            )
            steps.append(materialize(next_flows.toDF("paper_id", "flow")))
    return reduce(
        DataFrame.union, (df.withColumn("step", lit(n)) for n, df in enumerate(steps))
    )


def _step_weights(totals: Mapping[int, float], iterations: int) -> list[float]:
    """Return each iteration's uniform term, latest first, chosen so that the ranks sum to 1."""
    weights: list[float] = []
    for _ in range(iterations + 1):
        propagated_mass = sum(
            weight * totals.get(step, 0.0)
            for step, weight in enumerate(weights, start=1)
        )
        weights.insert(0, (1 - propagated_mass) / totals.get(0, 1.0))
    return weights

"""Tests for graph topologies missing from typical data: long chains, cycles and many hubs."""

import random
from itertools import pairwise, product

import pytest
from pyspark.sql.functions import expr

from pairlink.operators.graph import hops, neighbours, pagerank
from pairlink.plans import graph, graph_sql
from pairlink.workspace import cached, materialize
from tests.awkward_tables import write_tables
from tests.support import assert_matches_sql, colliding_keys, max_partition_share


def write_graph_tables(output_dir, n_papers, edges, candidates=()):
    return write_tables(
        output_dir,
        papers=[(n, None, None, None, None, None) for n in range(n_papers)],
        train_pairs=[(*edge, 1.0) for edge in edges],
        candidate_pairs=list(candidates),
    )


def test_long_chain_is_one_connected_component(spark, tmp_path):
    edges = [*pairwise(range(100, 400)), (1, 2), (2, 1), (4, 3), (4, 5)]
    data_dir = write_graph_tables(tmp_path, 400, edges)
    assert_matches_sql(
        graph.citation_components(spark, data_dir), data_dir, graph_sql.COMPONENTS
    )


def test_pagerank_stops_after_twenty_iterations_on_slow_convergence(spark, tmp_path):
    data_dir = write_graph_tables(
        tmp_path, 40, [*pairwise(range(30)), (31, 32), (32, 31), (33, 31)]
    )
    ranks = graph.citation_pagerank(spark, data_dir)
    assert_matches_sql(ranks, data_dir, graph_sql.PAGERANKS)
    assert ranks.groupBy().sum("pagerank").first()[0] == pytest.approx(1)


def test_pagerank_avoids_partition_skew_with_thousands_of_hubs(
    spark, monkeypatch, as_if_large
):
    shares = []
    monkeypatch.setattr(
        pagerank,
        "cached",
        lambda df: shares.append(max_partition_share(df)) or cached(df),
    )
    hubs = colliding_keys(spark, 3000, 0).toDF("source_id")
    citations = materialize(
        hubs.withColumn("target_id", expr("explode(sequence(1L, 80L))"))
    )
    pagerank.pagerank(hubs.toDF("paper_id"), citations, iterations=1)
    assert shares[0] < 0.4


def test_hop_distance_avoids_join_explosion_at_hubs(
    spark, tmp_path, monkeypatch, as_if_large
):
    row_counts = []
    rng = random.Random(0)
    non_hubs = range(200, 3000)

    def materialize_spy(df):
        df = materialize(df)
        row_counts.append(df.count())
        return df

    monkeypatch.setattr(hops, "materialize", materialize_spy)
    citers = non_hubs[:1400]
    references = non_hubs[1400:]
    edges = [(citer, hub) for hub in range(200) for citer in rng.sample(citers, 60)]
    edges += [
        (hub, cited) for hub in range(200) for cited in rng.sample(references, 60)
    ]
    edges += [tuple(rng.sample(range(200), 2)) for _ in range(300)]
    data_dir = write_graph_tables(tmp_path, 3000, edges, zip(citers, references))
    distances = graph.candidate_hop_distance(spark, data_dir)
    assert_matches_sql(distances, data_dir, graph_sql.HOP_DISTANCES)
    assert {row.hops for row in distances.collect()} == {None, 2, 3, 4}
    assert max(row_counts) < len(edges)


@pytest.mark.parametrize("n_hubs", [3, 12])
def test_hop_distance_is_exact_regardless_of_hub_count(
    spark, tmp_path, as_if_large, n_hubs
):
    rng = random.Random(1)
    edges = [tuple(rng.sample(range(70), 2)) for _ in range(90)]
    for hub, _ in product(range(n_hubs), range(5)):
        edges += [(hub, rng.randrange(70)), (rng.randrange(70), hub)]
    data_dir = write_graph_tables(tmp_path, 70, edges, product(range(70), repeat=2))
    distances = graph.candidate_hop_distance(spark, data_dir)
    assert_matches_sql(distances, data_dir, graph_sql.HOP_DISTANCES)
    assert {row.hops for row in distances.collect()} == {None, 0, 1, 2, 3, 4}


def test_only_hub_to_hub_pairs_expand_to_one_row_per_neighbour(
    spark, tmp_path, monkeypatch, as_if_large
):
    rng = random.Random(0)
    hubs = range(70)
    captured_pairs = []
    edges = [(hub, n) for hub in hubs for n in rng.sample(range(600), 25)]
    edges += [(n, n + step) for n in range(70, 598) for step in (1, 2)]
    data_dir = write_graph_tables(
        tmp_path, 600, edges, product(range(40, 100), repeat=2)
    )
    original_shared_members = neighbours.shared_members

    def shared_members_spy(pairs, *args):
        captured_pairs.extend(pairs.select("source_id", "target_id").collect())
        return original_shared_members(pairs, *args)

    monkeypatch.setattr(neighbours, "shared_members", shared_members_spy)
    scores = graph.pair_neighbour_features(spark, data_dir)
    assert_matches_sql(scores, data_dir, graph_sql.NEIGHBOUR_SCORES)
    assert len(captured_pairs) == 30 * 29 and all(
        node in hubs for pair in captured_pairs for node in pair
    )

"""Graph analysis jobs over the known citations in the training set."""

from pyspark.sql import DataFrame, SparkSession

from pairlink.operators.graph import edges
from pairlink.operators.graph.components import connected_components
from pairlink.operators.graph.hops import hop_distances
from pairlink.operators.graph.neighbours import neighbour_scores
from pairlink.operators.graph.pagerank import pagerank
from pairlink.sources.tables import Tables
from pairlink.workspace import materialize


def pair_neighbour_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute degrees, common neighbours, and Jaccard and Adamic-Adar scores for candidate pairs."""
    tables = Tables(spark, data_dir)
    candidates = edges.known_pairs(
        edges.without_self_pairs(tables.candidate_pairs), tables.papers
    )
    return neighbour_scores(materialize(candidates), _known_citations(tables))


def two_hop_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate candidate pairs from two-hop citation paths, excluding existing training pairs."""
    tables = Tables(spark, data_dir)
    return edges.two_hop_pairs(_known_citations(tables), excluded=tables.train_pairs)


def candidate_hop_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest path length from each candidate's source to its target, up to four hops."""
    tables = Tables(spark, data_dir)
    candidates = edges.known_pairs(tables.candidate_pairs, tables.papers)
    return hop_distances(candidates, _known_citations(tables))


def citation_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all papers by PageRank over the known citations, as a prior for being cited."""
    tables = Tables(spark, data_dir)
    return pagerank(tables.papers, _known_citations(tables))


def citation_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the weakly connected components of the known citation graph."""
    tables = Tables(spark, data_dir)
    return connected_components(tables.papers, _known_citations(tables))


def _known_citations(tables: Tables) -> DataFrame:
    return edges.known_citations(tables.train_pairs, tables.papers)

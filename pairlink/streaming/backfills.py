"""Backfills that run each streaming job over a full input table and return its final result.

Rerunning a backfill with the same ``output`` resumes from its checkpoint.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pairlink.operators.features import paper_vectors
from pairlink.operators.merging import PAPER_RULE
from pairlink.operators.model import DEFAULT_COSTS, CostModel
from pairlink.operators.vocabulary import Vocabularies
from pairlink.schemas import PAIR_KEY, PAPER_COLUMNS
from pairlink.sources.keyed import KeyedTable
from pairlink.sources.merged import MergedTable
from pairlink.sources.tables import Tables
from pairlink.sources.versioned import VersionedTable
from pairlink.streaming import jobs
from pairlink.streaming.feed import replay
from pairlink.workspace import new_scratch_path


def stream_score_candidates(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: CostModel = DEFAULT_COSTS,
) -> DataFrame:
    """Score incoming candidate pairs with fixed vocabularies and the given model."""
    tables = Tables(spark, data_dir)
    output = output or new_scratch_path(spark, "scoring-stream")
    job = partial(
        jobs.score_candidates,
        paper_vectors=_get_or_create_vectors(tables, output),
        model=model,
    )
    replay(tables.candidate_pairs, output, job)
    return VersionedTable(spark, f"{output}/scored").appended()


def stream_network_accuracy(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: CostModel = DEFAULT_COSTS,
) -> DataFrame:
    """Maintain a running confusion matrix of predictions against the ground-truth network."""
    tables = Tables(spark, data_dir)
    output = output or new_scratch_path(spark, "accuracy-stream")
    vectors = _get_or_create_vectors(tables, output)
    network = KeyedTable.open_or_create(
        spark, f"{output}/network", PAIR_KEY, tables.citations.distinct
    )
    job = partial(
        jobs.track_accuracy, paper_vectors=vectors, citations=network, model=model
    )
    replay(tables.candidate_pairs, output, job)
    return VersionedTable(spark, f"{output}/totals").latest()


def stream_vocabulary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update term counts and vocabularies as papers arrive."""
    output = output or new_scratch_path(spark, "vocabulary-stream")
    replay(Tables(spark, data_dir).papers, output, jobs.track_vocabularies)
    return VersionedTable(spark, f"{output}/vocabularies").latest()


def stream_paper_upserts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert papers into the catalogue, handling late, out-of-order and duplicate updates."""
    tables = Tables(spark, data_dir)
    output = output or new_scratch_path(spark, "catalogue-stream")
    catalogue = MergedTable.open_or_create(
        tables.papers, f"{output}/catalogue", PAPER_RULE
    )
    replay(
        tables.paper_updates,
        output,
        partial(jobs.merge_paper_updates, catalogue=catalogue),
    )
    return catalogue.read().select(*PAPER_COLUMNS, "update_id")


def stream_labelled_pair_intake(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest labelled lines and return daily counts of links, non-links and rejected lines."""
    output = output or new_scratch_path(spark, "intake-stream")
    replay(Tables(spark, data_dir).pair_lines, output, jobs.take_in_labelled_lines)
    return VersionedTable(spark, f"{output}/daily").latest()


def stream_update_link_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally refit the link model as labelled pairs arrive, using fixed vocabularies."""
    tables = Tables(spark, data_dir)
    output = output or new_scratch_path(spark, "model-stream")
    job = partial(
        jobs.update_link_model, paper_vectors=_get_or_create_vectors(tables, output)
    )
    replay(tables.train_pairs, output, job)
    return VersionedTable(spark, f"{output}/model").latest()


def _get_or_create_vectors(tables: Tables, output: str) -> KeyedTable:
    """Return the paper vectors, computed once so they are identical across batches and restarts."""
    return KeyedTable.open_or_create(
        tables.spark,
        f"{output}/paper_vectors",
        ["paper_id"],
        lambda: paper_vectors(tables.papers, Vocabularies.fit(tables.papers)),
    )

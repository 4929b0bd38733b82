"""Ingestion jobs that parse raw lines, validate tables and upsert changes."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from pairlink.operators import merging, validation
from pairlink.operators.pairs import union_splits
from pairlink.schemas import PAIR_KEY, PAPER_COLUMNS
from pairlink.sources import lines
from pairlink.sources.merged import MergedTable
from pairlink.sources.tables import Tables
from pairlink.workspace import new_scratch_path

# Parser and output columns for each table that can be imported from text files.
FILE_TABLES = {
    "papers": (lines.parse_paper_lines, PAPER_COLUMNS),
    "train_pairs": (
        partial(lines.parse_pair_lines, labelled=True),
        (*PAIR_KEY, "label"),
    ),
    "test_pairs": (
        partial(lines.parse_pair_lines, labelled=True),
        (*PAIR_KEY, "label"),
    ),
    "candidate_pairs": (partial(lines.parse_pair_lines, labelled=False), PAIR_KEY),
    "citations": (lines.parse_edge_lines, PAIR_KEY),
}


def import_file(spark: SparkSession, table: str, path: str, data_dir: str) -> DataFrame:
    """Import text files as a new table in ``data_dir`` and return line counts by status.

    Malformed lines and their line numbers are written to ``<data_dir>/<table>.rejected/quarantine``.
    """
    parse, columns = FILE_TABLES[table]
    written_lines = lines.write_with_quarantine(
        parse(lines.read_lines(spark, path)),
        f"{data_dir}/{table}.rejected",
        accepted=columns,
        quarantined=["line_id", "raw_line"],
        accepted_path=Tables(spark, data_dir).path(table),
    )
    return written_lines.groupBy("status").agg(count("*").alias("n_lines"))


def read_paper_file(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse paper lines into a typed table, quarantine invalid ones and return line statuses."""
    parsed = lines.parse_paper_lines(Tables(spark, data_dir).paper_lines)
    return lines.write_parsed_lines(
        parsed, output or new_scratch_path(spark, "papers"), PAPER_COLUMNS
    )


def read_labelled_pair_file(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse labelled pairs into a typed table, quarantine invalid lines and return line statuses."""
    parsed = lines.parse_pair_lines(
        _read_pair_lines(spark, data_dir, "labelled"), labelled=True
    )
    return lines.write_parsed_lines(
        parsed, output or new_scratch_path(spark, "pairs"), [*PAIR_KEY, "label"]
    )


def read_candidate_file(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse candidate lines into a typed table, quarantine invalid ones and return line statuses."""
    parsed = lines.parse_pair_lines(
        _read_pair_lines(spark, data_dir, "candidate"), labelled=False
    )
    return lines.write_parsed_lines(
        parsed, output or new_scratch_path(spark, "candidates"), PAIR_KEY
    )


def read_network_file(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse the network's edge list into a deduplicated table and quarantine invalid lines."""
    parsed = lines.parse_edge_lines(_read_pair_lines(spark, data_dir, "network"))
    return lines.write_parsed_edges(
        parsed, output or new_scratch_path(spark, "network")
    )


def validate_papers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report papers with an out-of-range year, missing text or an unnormalized abstract."""
    tables = Tables(spark, data_dir)
    return validation.find_paper_problems(tables.papers, tables.stop_words)


def validate_pairs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the three pair tables' valid rows, quarantine the rest and count by split and status."""
    tables = Tables(spark, data_dir)
    pairs = union_splits(
        train=tables.train_pairs,
        test=tables.test_pairs,
        candidate=tables.candidate_pairs,
    )
    needs_label = col("split") != "candidate"
    pairs_with_status = validation.check_pairs(pairs, tables.papers, needs_label)
    output = output or new_scratch_path(spark, "checked-pairs")
    return (
        lines.write_with_quarantine(
            pairs_with_status, output, pairs.columns, pairs.columns
        )
        .groupBy("split", "status")
        .agg(
            count("*").alias("n_rows"),
            count_if(col("source_id") == col("target_id")).alias("n_self_pairs"),
        )
    )


def upsert_papers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert each paper's latest update into the stored catalogue, initialized from ``papers``."""
    tables = Tables(spark, data_dir)
    output = output or new_scratch_path(spark, "catalogue")
    catalogue = MergedTable.open_or_create(tables.papers, output, merging.PAPER_RULE)
    catalogue.merge(tables.paper_updates)
    merged = merging.with_outcome(catalogue.read(), tables.papers)
    return merged.select(*PAPER_COLUMNS, "update_id", "outcome")


def merge_pair_labels(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert each pair's latest valid record into the stored training set, replacing older labels."""
    train_pairs = Tables(spark, data_dir).train_pairs
    output = output or new_scratch_path(spark, "training-set")
    training_set = MergedTable.open_or_create(train_pairs, output, merging.LABEL_RULE)
    parsed = lines.parse_pair_lines(
        _read_pair_lines(spark, data_dir, "labelled"), labelled=True
    )
    valid_pairs = parsed.filter(validation.is_ok())
    training_set.merge(valid_pairs.select(*PAIR_KEY, "label", "sent_at", "line_id"))
    return training_set.read().select(*PAIR_KEY, "label", "line_id")


def _read_pair_lines(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return Tables(spark, data_dir).pair_lines.filter(col("file_kind") == kind)

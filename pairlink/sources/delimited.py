"""Readers and writers for headerless delimited files: papers, pairs, edge lists and predictions.

The readers fail fast on malformed lines. Use ``pairlink.sources.lines`` to quarantine them instead.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    lit,
    monotonically_increasing_id,
    shiftright,
    sort_array,
    struct,
)

from pairlink import filesystem
from pairlink.schemas import PAIR_KEY, PAPER_COLUMNS, PAPER_DETAILS
from pairlink.workspace import materialize

# Field separators for each file type, and the comment prefix for edge lists.
PAPER_SEPARATOR = ";"
PAIR_SEPARATOR = ","
EDGE_SEPARATOR = "\t"
EDGE_COMMENT = "#"

_CHUNK_BITS = 16


def read_delimited(
    spark: SparkSession, path: str, schema: str, sep: str, **options
) -> DataFrame:
    """Read headerless files by position. Empty fields become null and whitespace is preserved."""
    # Disable column pruning so the parser detects lines with too many or too few fields.
    reader = spark.read.option("columnPruning", False)
    return reader.csv(path, schema=schema, sep=sep, mode="FAILFAST", **options)


def write_delimited(df: DataFrame, path: str, sep: str = PAIR_SEPARATOR) -> None:
    """Write headerless files to a new folder in parallel, preserving surrounding whitespace."""
    df.write.csv(
        path, sep=sep, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    )


def read_papers(
    spark: SparkSession,
    path: str,
    sep: str = PAPER_SEPARATOR,
    id_type: str = "BIGINT",
    multiline: bool = False,
) -> DataFrame:
    """Read ``id;year;title;authors;journal;abstract``.

    ``id_type="STRING"`` keeps ``007`` apart from ``7``. ``multiline`` allows line breaks inside
    quotes, at the price of one task per file; records must then end with a bare line feed.
    """
    schema = f"paper_id {id_type}, {PAPER_DETAILS}"
    # Without lineSep, Spark infers the record terminator from the first line break it finds.
    options = {"multiLine": True, "lineSep": "\n"} if multiline else {}
    return read_delimited(spark, path, schema, sep, **options)


def read_pairs(
    spark: SparkSession,
    path: str,
    sep: str = PAIR_SEPARATOR,
    labelled: bool = True,
    id_type: str = "BIGINT",
) -> DataFrame:
    """Read ``source,target,label``, or ``source,target`` if the pairs are not labelled."""
    schema = _pair_schema(id_type) + (", label DOUBLE" if labelled else "")
    return read_delimited(spark, path, schema, sep)


def read_edges(
    spark: SparkSession,
    path: str,
    sep: str = EDGE_SEPARATOR,
    comment: str | None = EDGE_COMMENT,
    id_type: str = "BIGINT",
) -> DataFrame:
    """Read an edge list with one citation per line, skipping comment lines."""
    return read_delimited(spark, path, _pair_schema(id_type), sep, comment=comment)


def read_predictions(
    spark: SparkSession, path: str, id_type: str = "BIGINT"
) -> DataFrame:
    """Read ``source,target,prediction``."""
    schema = f"{_pair_schema(id_type)}, prediction DOUBLE"
    return read_delimited(spark, path, schema, PAIR_SEPARATOR)


def write_papers(papers: DataFrame, path: str) -> None:
    """Write papers in the format expected by ``read_papers``."""
    write_delimited(papers.select(*PAPER_COLUMNS), path, PAPER_SEPARATOR)


def write_predictions(
    scored: DataFrame, path: str, keys: bool = True, single_file: bool = False
) -> None:
    """Write ``source,target,prediction``, or only the prediction, to a new folder.

    With ``single_file``, the output is ordered by source and target, so lines can be matched to
    pairs even without the keys.
    """
    columns = [*PAIR_KEY, "prediction"] if keys else ["prediction"]
    if single_file:
        fields = [coalesce(col(name).cast("string"), lit("")) for name in columns]
        write_ordered_file(scored, concat_ws(PAIR_SEPARATOR, *fields), PAIR_KEY, path)
    else:
        write_delimited(scored.select(columns), path)


def write_ordered_file(
    df: DataFrame, line_expr: Column, order: Sequence[str], path: str
) -> None:
    """Write a single data file to a new folder, with one line per row, sorted by ``order``.

    Only the final write runs as a single task. Lines are sorted and grouped into numbered chunks
    of up to 65,536 in parallel, so that task only has to write the chunks in order.
    """
    filesystem.require_path_absent(df.sparkSession, path)
    lines = materialize(df.select(*order, line_expr.alias("line")))
    indexed_lines = lines.orderBy(*order, "line").withColumn(
        "place", monotonically_increasing_id()
    )
    sorted_lines = sort_array(collect_list(struct("place", "line")))["line"]
    chunks = indexed_lines.groupBy(shiftright("place", _CHUNK_BITS).alias("chunk")).agg(
        array_join(sorted_lines, "\n").alias("text")
    )
    chunks.repartition(1).sortWithinPartitions("chunk").select("text").write.text(path)


def _pair_schema(id_type: str) -> str:
    return f"source_id {id_type}, target_id {id_type}"

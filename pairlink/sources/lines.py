"""Parse raw text lines into typed rows with a validation status."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    get,
    lit,
    monotonically_increasing_id,
    transform,
    trim,
    when,
)

from pairlink import filesystem
from pairlink.functions import parsing
from pairlink.functions.barriers import pushdown_barrier
from pairlink.operators.skew import repartition_small_input
from pairlink.operators.validation import first_failed_check, is_ok
from pairlink.schemas import PAIR_KEY, PAPER_COLUMNS
from pairlink.sources import delimited
from pairlink.workspace import cached, store


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``line_id, raw_line``, numbered from 1 by file name and position."""
    lines = spark.read.text(path).select(
        col("value").alias("raw_line"),
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("place"),
    )
    # Only one row per file split, comparable to the split list Spark uses to plan the scan.
    splits = lines.groupBy("file", "block").agg(
        count("*").alias("n"), F.max("place").alias("end")
    )
    last_line_id = F.sum("n").over(Window.orderBy("file", "block"))
    offsets = splits.select("file", "block", (last_line_id - col("end")).alias("shift"))
    return lines.join(offsets, ["file", "block"]).select(
        (col("place") + col("shift")).alias("line_id"), "raw_line"
    )


def parse_paper_lines(lines: DataFrame) -> DataFrame:
    """Add ``status`` (ok, bad_shape, bad_id or bad_year) and the six paper columns."""
    fields = parsing.split_quoted_fields(col("raw_line"), delimited.PAPER_SEPARATOR)
    raw_values = {
        name: get("_fields", index) for index, name in enumerate(PAPER_COLUMNS)
    }
    values = raw_values | {
        "paper_id": parsing.parse_unsigned_int(raw_values["paper_id"]),
        "pub_year": parsing.parse_unsigned_int(raw_values["pub_year"], "int"),
    }
    error_checks = {
        "bad_id": col("paper_id").isNull(),
        "bad_year": col("pub_year").isNull() & raw_values["pub_year"].isNotNull(),
    }
    return _parse_and_validate(
        lines, transform(fields, parsing.unquote), values, error_checks
    )


def parse_pair_lines(
    lines: DataFrame, labelled: bool, separator: str = delimited.PAIR_SEPARATOR
) -> DataFrame:
    """Add ``status`` (ok, bad_shape, bad_id or bad_label), both ids and the label if ``labelled``.

    Fields are unquoted, and surrounding spaces are trimmed.
    """
    source, target, label = (trim(get("_fields", index)) for index in range(3))
    values = {
        "source_id": parsing.parse_unsigned_int(source),
        "target_id": parsing.parse_unsigned_int(target),
    }
    error_checks = {"bad_id": col("source_id").isNull() | col("target_id").isNull()}
    if labelled:
        values["label"] = parsing.parse_binary_label(label)
        error_checks["bad_label"] = col("label").isNull()
    return _parse_and_validate(
        lines, parsing.split_fields(col("raw_line"), separator), values, error_checks
    )


def parse_edge_lines(lines: DataFrame) -> DataFrame:
    """Parse a tab-separated edge list, skipping empty lines and comments."""
    line = col("raw_line")
    data_lines = lines.filter((line != "") & ~line.startswith(delimited.EDGE_COMMENT))
    return parse_pair_lines(
        data_lines, labelled=False, separator=delimited.EDGE_SEPARATOR
    )


def write_with_quarantine(
    validated_df: DataFrame,
    output: str,
    accepted: Sequence[str],
    quarantined: Sequence[str],
    accepted_path: str | None = None,
) -> DataFrame:
    """Write the given columns to ``output/accepted`` or ``output/quarantine`` based on ``status``.

    ``accepted_path`` overrides the location of the accepted table. Returns the union of both
    written tables, with missing columns filled with nulls.
    """
    filesystem.require_path_absent(validated_df.sparkSession, output)
    valid_df = validated_df.filter(is_ok()).select(*accepted)
    invalid_df = validated_df.filter(~is_ok()).select(*quarantined, "status")
    with cached(validated_df):
        valid_df = store(valid_df, accepted_path or f"{output}/accepted")
        invalid_df = store(invalid_df, f"{output}/quarantine")
    return valid_df.withColumn("status", lit("ok")).unionByName(
        invalid_df, allowMissingColumns=True
    )


def write_parsed_lines(
    parsed_df: DataFrame, output: str, columns: Sequence[str]
) -> DataFrame:
    """Write the accepted and quarantine tables, and return each line's status and parsed values."""
    written_df = write_with_quarantine(
        parsed_df, output, ["line_id", *columns], ["line_id", "raw_line"]
    )
    return written_df.select("line_id", "status", *columns)


def write_parsed_edges(parsed_df: DataFrame, output: str) -> DataFrame:
    """Write deduplicated edges with their ``n_lines`` counts, and quarantine invalid lines."""
    filesystem.require_path_absent(parsed_df.sparkSession, output)
    with cached(parsed_df):
        invalid_df = parsed_df.filter(~is_ok()).select("line_id", "raw_line", "status")
        invalid_df.write.parquet(f"{output}/quarantine")
        edges = (
            parsed_df.filter(is_ok())
            .groupBy(*PAIR_KEY)
            .agg(count("*").alias("n_lines"))
        )
        return store(edges, f"{output}/accepted")


def _parse_and_validate(
    lines: DataFrame,
    fields: Column,
    values: Mapping[str, Column],
    error_checks: Mapping[str, Column],
) -> DataFrame:
    has_wrong_field_count = ~array_size("_fields").eqNullSafe(len(values))
    return (
        repartition_small_input(lines)
        .withColumn("_fields", fields)
        .withColumns(dict(values))
        .withColumn(
            "status",
            pushdown_barrier(
                first_failed_check({"bad_shape": has_wrong_field_count, **error_checks})
            ),
        )
        .withColumns({name: when(is_ok(), col(name)) for name in values})
        .drop("_fields")
    )

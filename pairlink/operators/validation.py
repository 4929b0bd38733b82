"""Data quality checks that validate the catalogue and pair tables before a run."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_remove,
    coalesce,
    col,
    explode,
    lit,
    size,
    when,
)

from pairlink.functions import text
from pairlink.operators.cleaning import remove_stop_words
from pairlink.operators.pairs import has_binary_label, join_papers
from pairlink.operators.skew import repartition_small_input

# Inclusive range of publication years covered by the catalogue.
CATALOGUE_YEARS = (1993, 2003)


def first_failed_check(checks: Mapping[str, Column]) -> Column:
    """Return the name of the first check whose failure condition is true, or 'ok'."""
    return coalesce(*(when(failed, name) for name, failed in checks.items()), lit("ok"))


def is_ok() -> Column:
    """Return a predicate matching rows whose ``status`` is 'ok'."""
    return col("status") == "ok"


def find_paper_problems(
    papers: DataFrame,
    stop_words: DataFrame,
    year_range: tuple[int, int] = CATALOGUE_YEARS,
) -> DataFrame:
    """Return one ``paper_id, problem`` row for each validation check that a paper fails."""
    year = col("pub_year")
    abstract = col("abstract")
    checks = {
        "bad_year": year.isNull() | ~year.between(*year_range),
        "no_title": text.is_blank(col("title")),
        "no_abstract": text.is_blank(abstract),
        "upper_case": text.lowercase(abstract) != abstract,
        "punctuation": abstract.rlike(r"[\p{P}&&[^-]]"),
        "stop_word": size("kept") < size("words"),
    }
    tokenized = repartition_small_input(papers).withColumn(
        "words", array_remove(text.tokenize(abstract), "")
    )
    failed_checks = array_compact(
        array(*(when(failed, name) for name, failed in checks.items()))
    )
    return remove_stop_words(tokenized, "paper_id", stop_words).select(
        "paper_id", explode(failed_checks).alias("problem")
    )


def check_pairs(pairs: DataFrame, papers: DataFrame, needs_label: Column) -> DataFrame:
    """Add a ``status`` column with 'ok' or the first reason the pair is invalid as an example."""
    year_flags = papers.select(
        "paper_id", col("pub_year").isNotNull().alias("has_year")
    )
    source_has_year = col("source_has_year")
    target_has_year = col("target_has_year")
    status = first_failed_check(
        {
            "null_id": col("source_id").isNull() | col("target_id").isNull(),
            "unknown_source": source_has_year.isNull(),
            "unknown_target": target_has_year.isNull(),
            "no_year": ~source_has_year | ~target_has_year,
            "bad_label": needs_label & ~has_binary_label(),
        }
    )
    return join_papers(pairs, year_flags, "left").select(
        *pairs.columns, status.alias("status")
    )

"""Text tokenization and normalization of author and journal names."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    coalesce,
    collate,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    rtrim,
    split,
    transform,
    trim,
    when,
)

ASCII_WHITESPACE = " \t\n\v\f\r"

# A run of letters and numbers, with single hyphens allowed between them.
WORD_PATTERN = r"[\p{L}\p{N}]++(?:-[\p{L}\p{N}]++)*+"


def lowercase(text: Column) -> Column:
    """Lowercase using Unicode rules. Plain ``lower`` would depend on each JVM's locale."""
    return lower(collate(text, "UNICODE")).cast("string")


def is_blank(text: Column) -> Column:
    """Return whether the text is null, empty or only ASCII whitespace."""
    return text.isNull() | ~text.rlike(r"\S")


def tokenize(text: Column) -> Column:
    """Lowercase the text and split it on every ASCII whitespace character.

    As in MLlib's ``Tokenizer``, leading and inner empty tokens are kept, trailing ones are dropped,
    and an empty string yields one empty token. Null yields an empty array.
    """
    trimmed = rtrim(text, lit(ASCII_WHITESPACE))
    has_tokens = (text == "") | ~is_blank(text)
    return when(has_tokens, split(lowercase(trimmed), r"\s")).otherwise(
        _empty_string_array()
    )


def words(text: Column) -> Column:
    """Extract lowercase words from raw text, dropping punctuation except hyphens within a word."""
    matches = regexp_extract_all(lowercase(text), lit(WORD_PATTERN), 0)
    return coalesce(matches, _empty_string_array())


def author_set(authors: Column) -> Column:
    """Return the distinct, trimmed, lowercase names in a comma-separated author list."""
    names = transform(split(lowercase(authors), ","), lambda name: trim(name))
    return coalesce(array_remove(array_distinct(names), ""), _empty_string_array())


def journal_key(journal: Column) -> Column:
    """Trim and lowercase a journal name for comparison. Return null if the result is empty."""
    return nullif(lowercase(trim(journal)), lit(""))


def _empty_string_array() -> Column:
    return array().cast("array<string>")

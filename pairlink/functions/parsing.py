"""Strict field splitting and number parsing. Malformed input returns null instead of raising."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    split,
    when,
)

# Label values accepted in a pair file.
VALID_LABEL_STRINGS = ("0", "1", "0.0", "1.0")

_QUOTED_FIELD = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'


def parse_unsigned_int(text: Column, data_type: str = "bigint") -> Column:
    """Parse a string of ASCII digits as ``data_type``. Return null if invalid or out of range."""
    return when(text.rlike(r"\A[0-9]+\z"), text.try_cast(data_type))


def parse_binary_label(text: Column) -> Column:
    """Parse a label as 0.0 or 1.0. Return null if it is invalid."""
    return when(text.isin(*VALID_LABEL_STRINGS), text.try_cast("double"))


def split_fields(line: Column, separator: str) -> Column:
    """Split on every separator, keeping empty fields."""
    return split(line, re.escape(separator))


def split_quoted_fields(line: Column, separator: str) -> Column:
    """Split on separators outside double quotes, preserving the quotes.

    Returns null if a quote is unclosed or text follows a closing quote. Spark's CSV reader would
    silently repair both cases.
    """
    sep = re.escape(separator)
    field_pattern = f'({_QUOTED_FIELD}|(?!")[^{sep}]*+){sep}'
    terminated_line = concat(line, lit(separator))
    fields = regexp_extract_all(terminated_line, lit(f"(?s){field_pattern}"), 1)
    return when(terminated_line.rlike(rf"(?s)\A(?:{field_pattern})*+\z"), fields)


def unquote(field: Column) -> Column:
    """Unquote and unescape a field from ``split_quoted_fields``. Return null if it is empty."""
    inner = field.substr(lit(2), length(field) - 2)
    unescaped = regexp_replace(inner, r'\\(["\\])', "$1")
    value = when(field.startswith('"'), unescaped).otherwise(field)
    return when(~field.isin("", '""'), value)

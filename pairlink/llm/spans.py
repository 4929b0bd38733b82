"""Column expressions on arrays of spans, which are structs with ``start`` and exclusive ``end``.

Pass plain column references: a computed expression would be re-evaluated for every span.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat_ws,
    get,
    length,
    lit,
    sequence,
    size,
    struct,
    substring,
    transform,
    zip_with,
)


def merge_spans(starts: Column, ends: Column) -> Column:
    """Merge overlapping or adjacent spans, given their independently sorted starts and ends."""
    merged_starts = F.filter(
        starts, lambda start, i: (i == 0) | (start > get(ends, i - 1))
    )
    merged_ends = F.filter(
        ends, lambda end, i: (i == size(ends) - 1) | (end < get(starts, i + 1))
    )
    return zip_with(
        merged_starts,
        merged_ends,
        lambda a, b: struct(a.alias("start"), b.alias("end")),
    )


def remove_spans(data: Column, spans: Column) -> Column:
    """Return the bytes of ``data`` outside ``spans``, which must be sorted and disjoint."""

    def extract_gap(i: Column) -> Column:
        start = coalesce(get(spans, i - 1)["end"], lit(0))
        end = coalesce(get(spans, i)["start"], length(data))
        return substring(data, start + 1, end - start).cast("string")

    return array_join(transform(sequence(lit(0), size(spans)), extract_gap), "").cast(
        "binary"
    )


def format_spans(spans: Column) -> Column:
    """Format spans that have a ``kind`` field as comma-separated ``kind:start:end`` entries."""
    entries = transform(
        spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
    )
    return array_join(entries, ",")


def filter_by_kind(spans: Column, *kinds: str) -> Column:
    """Return the spans whose ``kind`` is in ``kinds``."""
    return F.filter(spans, lambda span: span.kind.isin(*kinds))

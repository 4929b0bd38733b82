"""Credential scanning with a trigram index, using only Spark built-ins.

The index prefilters documents so that each rule runs only where it could match. A rule with no
required trigrams runs on every document.
"""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    greatest,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    sequence,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from pairlink.llm.corpus import document_key, staged, sanitized_text
from pairlink.llm.trigram_query import MATCH_ALL, Query, required_trigrams

# A candidate row holds two numbers plus one flag per rule, at eight bytes per field.
_MAX_BROADCAST_BYTES = 2**25
_CHUNK_BYTES = 4096


@dataclass(frozen=True)
class Rule:
    """A detection rule defined by a Java regex that must not match the empty string.

    Leftmost, non-overlapping matches are reported if capture group ``group`` has at least
    ``min_length`` characters.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)

# Extends the base rules with the published formats of other common credentials.
RULES = (
    *BASE_RULES,
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("stripe", r"[rs]k_live_[A-Za-z0-9]{20,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    Rule("url_password", r"://[^\s:/@]{1,64}:[^\s:/@]{3,128}@"),
)


def find_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Return ``doc_id`` and ``secrets``: the ``kind``, ``start`` and ``end`` of every match.

    Offsets are in code points, and spans are sorted by start, then by rule order. ``index`` is the
    stored output of ``build_trigram_index`` for these documents; if omitted, only the postings
    needed by the rules are built.

    Returns one row per input row, even for null or duplicate ids. Null or empty text has no
    secrets, and long text is not truncated. Other columns are ignored, and empty input produces
    empty output.
    """
    texts = docs.select(
        document_key().alias("document"), sanitized_text().alias("text")
    )
    queries = {
        rule_id: required_trigrams(rule.pattern) for rule_id, rule in enumerate(rules)
    }
    indexed = {
        rule_id: query for rule_id, query in queries.items() if query != MATCH_ALL
    }

    scan_inputs = []
    if unindexed := sorted(queries.keys() - indexed.keys()):
        scan_inputs.append(texts.withColumn("rule", explode(lit(unindexed))))
    if indexed:
        candidates = _find_candidates(
            build_trigram_index(docs) if index is None else index, indexed
        )
        rule_ids = array_compact(array(*(when(col(f"rule_{n}"), n) for n in indexed)))
        candidate_docs = texts.join(candidates, "document")
        scan_inputs.append(
            candidate_docs.select(*texts.columns, explode(rule_ids).alias("rule"))
        )

    matches = _verify_candidates(reduce(DataFrame.unionByName, scan_inputs), rules)
    return (
        texts.select("document")
        .join(matches, "document", "left")
        .select("document.doc_id", coalesce("secrets", array()).alias("secrets"))
    )


def build_trigram_index(docs: DataFrame) -> DataFrame:
    """Build distinct ``(trigram, document)`` postings from the byte trigrams of lowercased text."""
    text_bytes = lower(sanitized_text()).cast("binary")
    data = col("data")
    chunk = col("chunk")
    chunk_starts = sequence(lit(1), greatest(length(data), lit(1)), lit(_CHUNK_BYTES))
    return (
        docs.select(document_key().alias("document"), text_bytes.alias("data"))
        .withColumn("at", explode(chunk_starts))
        .select("document", substring(data, col("at"), _CHUNK_BYTES + 2).alias("chunk"))
        .filter(length(chunk) >= 3)
        .withColumn("at", explode(sequence(lit(1), length(chunk) - 2)))
        .select(
            substring(chunk, col("at"), 3).cast("string").alias("trigram"), "document"
        )
        .distinct()
    )


def _find_candidates(index: DataFrame, queries: Mapping[int, Query]) -> DataFrame:
    """Return documents whose postings satisfy any query, with a ``rule_<id>`` flag per query."""
    query_trigrams = sorted(
        set().union(*(query.trigrams() for query in queries.values()))
    )
    flags = {
        f"rule_{n}": _satisfies_query(query, col("held"))
        for n, query in queries.items()
    }
    candidates = staged(
        index.filter(col("trigram").isin(query_trigrams))
        .groupBy("document")
        .agg(collect_set("trigram").alias("held"))
        .withColumns(flags)
        .filter(reduce(operator.or_, map(col, flags)))
        .drop("held"),
        "candidates",
    )
    can_broadcast = candidates.count() * 8 * (len(flags) + 2) <= _MAX_BROADCAST_BYTES
    return candidates.hint("broadcast" if can_broadcast else "merge")


def _satisfies_query(query: Query | str, doc_trigrams: Column) -> Column:
    if isinstance(query, str):
        return array_contains(doc_trigrams, query)
    combine = operator.and_ if query.needs_all else operator.or_
    return reduce(
        combine, (_satisfies_query(term, doc_trigrams) for term in query.terms)
    )


def _verify_candidates(candidates: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Run each row's ``rule`` on its text and collect ``secrets`` for each matching document.

    Spark has no function that returns all match offsets, so they are computed as a running sum of
    the match lengths and the gaps between matches.
    """
    rule_id = col("rule")
    matches = coalesce(
        *(when(rule_id == n, _extract_matches(rule)) for n, rule in enumerate(rules))
    )
    running_window = Window.partitionBy("document", "rule").orderBy("match_no")
    kinds = lit([rule.kind for rule in rules])

    def label_span(span: Column) -> Column:
        fields = {"kind": kinds[span.rule], "start": span.start, "end": span.end}
        return struct(*(value.alias(name) for name, value in fields.items()))

    sorted_spans = sort_array(collect_list(struct("start", "rule", "end")))
    return (
        candidates.select(
            "document", "rule", posexplode(matches).alias("match_no", "match")
        )
        .select("document", "rule", "match_no", "match.*")
        .distinct()
        .repartition("document")
        .withColumn("end", F.sum(col("gap") + col("length")).over(running_window))
        .withColumn("start", col("end") - col("length"))
        .filter("counts")
        .groupBy("document")
        .agg(transform(sorted_spans, label_span).alias("secrets"))
    )


def _extract_matches(rule: Rule) -> Column:
    """Return each match's ``length``, preceding ``gap`` and ``counts`` flag, or null if none.

    ``counts`` is true if the match meets the rule's ``min_length``.
    """

    def build_match_struct(part: Column) -> Column:
        value = (
            regexp_extract(part.found, rule.pattern, rule.group)
            if rule.group
            else part.found
        )
        return struct(
            length(part.gap).alias("gap"),
            length(part.found).alias("length"),
            (length(value) >= rule.min_length).alias("counts"),
        )

    parts = arrays_zip(
        split("text", rule.pattern).alias("gap"),
        regexp_extract_all("text", lit(rule.pattern), 0).alias("found"),
    )
    return when(col("text").rlike(rule.pattern), transform(parts, build_match_struct))

"""Tests for secret scanning. All credentials are synthetic."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from pairlink.llm import jobs
from pairlink.llm.secret_scan import RULES, Rule, find_secrets, build_trigram_index
from pairlink.llm.trigram_query import MATCH_ALL, required_trigrams
from tests.llm import support
from tests.llm.support import make_document, make_df, make_documents
from tests.support import assert_same_rows

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_RULES = [
    Rule("assign", ASSIGNMENT_PATTERN, group=2, min_length=6),
    Rule("access", "AKIA[A-Z0-9]+", min_length=20),
    Rule("hex", "[0-9a-f]+", min_length=24),
    *RULES[3:],
]

SYNTHETIC_TEXTS = [
    "😀 İ PassWord = 'madeup1' and APIKEY:abcde, api_key\":  abcdef",
    "token: token = hidden-by-the-short-match",
    "toKen=kelvin-sign",
    "AKIA" + "X" * 15 + " AKIA" + "Y" * 16 + " akia" + "Z" * 16,
    "a" * 23 + " secret=" + "0f" * 12,
    "-----BEGIN MADE UP PRIVATE KEY----- ghp_"
    + "x" * 36
    + " https://someone:madeup@example.com",
    "." * 4093 + "token=across-two-chunks",
    "passwd=123456 " * 3000,
]

PATTERNS = st.recursive(
    st.sampled_from(["a", "B", "abc", "[ab]", "[^a]", "[a-z]", ".", "é", r"\d"]),
    lambda inner: st.builds("{}{}".format, inner, inner)
    | st.builds("({}|{})".format, inner, inner)
    | st.builds(
        "(?:{}){}".format, inner, st.sampled_from(["?", "{2}", "{0,2}", "{1,2}", "{4}"])
    ),
    max_leaves=6,
)


def reference_scan(text):
    matches = sorted(
        (match.start(), rule_index, (rule.kind, *match.span()))
        for rule_index, rule in enumerate(REFERENCE_RULES)
        for match in re.finditer(rule.pattern, text)
        if len(match[rule.group]) >= rule.min_length
    )
    base_spans = support.format_spans(
        span for _, rule_index, span in matches if rule_index < 3
    )
    counts = [
        sum(rule_index == base_index for _, rule_index, _ in matches)
        for base_index in range(3)
    ]
    return (
        *counts,
        support.sha256_hex(base_spans),
        support.format_spans(span for *_, span in matches),
    )


def matches_query(query, text):
    if isinstance(query, str):
        return query in text.lower()
    return (all if query.needs_all else any)(
        matches_query(term, text) for term in query.terms
    )


def test_report_matches_full_scan_on_typical_and_edge_case_documents(
    spark, small_dir, tmp_path
):
    rows = [
        *support.read_table_rows(small_dir),
        *support.edge_case_documents(),
        *make_documents(SYNTHETIC_TEXTS, 9000),
        make_document(9000, SYNTHETIC_TEXTS[0]),
        make_document(9000, SYNTHETIC_TEXTS[3]),
        make_document(None, SYNTHETIC_TEXTS[4]),
    ]
    report = jobs.secrets(spark, support.write_corpus(tmp_path, rows))
    assert not re.search("Python|Arrow|Pandas", support.physical_plan(report))
    assert_same_rows(
        report.collect(), [(row[0], *reference_scan(row[1] or "")) for row in rows]
    )


@settings(max_examples=150)
@given(st.data(), PATTERNS)
def test_trigram_query_has_no_false_negatives(data, pattern):
    assert matches_query(
        required_trigrams(pattern), data.draw(st.from_regex(pattern, fullmatch=True))
    )


def test_only_rules_without_required_trigrams_need_full_scan():
    assert [r.kind for r in RULES if required_trigrams(r.pattern) == MATCH_ALL] == [
        "hex"
    ]
    assert required_trigrams("AKIA[A-Z]+").trigrams() == {"aki", "kia"}
    assert not matches_query(required_trigrams(RULES[0].pattern), "a passing word")
    for java_only_pattern in (r"\p{Alpha}abc", "[a[b]]cde", "[a-c&&b]def"):
        assert required_trigrams(java_only_pattern) == MATCH_ALL


def test_provided_index_limits_scanned_documents(spark):
    docs = make_df(spark, make_documents(["token=madeup1", "token=madeup2"]))
    docs = support.with_conflicting_columns(docs, "document", "rule", "secrets", "data")
    result = find_secrets(docs, index=build_trigram_index(docs.where("doc_id = 1")))
    assert {row.doc_id: len(row.secrets) for row in result.collect()} == {0: 0, 1: 1}


def test_empty_input_returns_no_rows(spark):
    assert find_secrets(make_df(spark, [])).collect() == []

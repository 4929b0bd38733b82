"""Tests for PII detection and masking. All personal data is synthetic."""

import re

import pyarrow as pa
import pytest

from pairlink.llm import jobs, pii_examples
from pairlink.llm.crf import train_tagger
from pairlink.llm.pii import find_personal_data
from tests.llm import support
from tests.llm.support import make_df, make_documents
from tests.support import assert_same_rows

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

SYNTHETIC_TEXTS = [
    "😀 a@b.example_c@d.example x@y z@@w.example é.f@g.example",
    "192.0.2.1.5.6.7.8 192.0.2.256 0000192.0.2.001 1.2.3",
    "4111 1111-1111 1111, 4111111111111112, 1 4111111111111111",
    "+1 (202) 555-0100 and +1 555 0100 and +1 202 555 0100 0100 0100",
    "+4222222222222@example.com",
    "1" * 5000 + ".1.1.1",
]


def is_valid(kind, match):
    digits = re.sub(r"\D", "", match)
    if kind == "ip":
        return all(float(octet) <= 255 for octet in match.split("."))
    if kind == "card":
        luhn_digits = "".join(
            str(int(d) * (1 + n % 2)) for n, d in enumerate(reversed(digits))
        )
        return 13 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def reference_pii_spans(text):
    return [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]


@pytest.fixture(scope="module")
def tagger(spark):
    return train_tagger(pii_examples.generate_seed_examples(spark))


def test_regex_spans_match_brute_force_on_typical_and_edge_case_documents(
    spark, small_dir, tmp_path
):
    rows = [
        *support.read_table_rows(small_dir),
        *support.edge_case_documents(),
        *make_documents(SYNTHETIC_TEXTS, 9000),
    ]
    report = jobs.personal_data(spark, support.write_corpus(tmp_path, rows)).collect()
    spans_by_doc = {row.doc_id: row.spans for row in report}
    expected = []
    for doc_id, text, *_ in rows:
        spans = reference_pii_spans(text or "")
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS]
        expected.append(
            (doc_id, *counts, support.sha256_hex(support.format_spans(spans)))
        )
        assert all(
            support.format_spans([span]) in spans_by_doc[doc_id].split(",")
            for span in spans
        )
    assert_same_rows([row[:6] for row in report], expected)


def test_tagger_is_accurate_on_held_out_examples(spark, tagger):
    held_out = pii_examples.generate_seed_examples(spark, 1000, seed=1).toArrow()
    predicted = tagger.spans(held_out["text"].combine_chunks())
    predicted = {(n, *span) for n, spans in enumerate(predicted) for span in spans}
    expected = {
        (n, *s.values())
        for n, spans in enumerate(held_out["spans"].to_pylist())
        for s in spans
    }
    assert len(predicted & expected) > 0.95 * max(len(predicted), len(expected))


def test_tagger_has_no_false_positives_on_plain_prose(tagger, medium_dir):
    plain_texts = [
        row[1]
        for row in support.read_table_rows(medium_dir)
        if not re.search(r"\d\d|@", row[1])
    ]
    assert len(plain_texts) > 800 and not any(tagger.spans(pa.array(plain_texts)))


def test_tagger_masks_pii_missed_by_regexes(spark, tagger):
    expected = {
        "Please ask Dr. Erika Muster about it.": "Please ask Dr. [NAME] about it.",
        "They live at 12 Example Street now": "They live at [ADDRESS] now",
        "so write to someone [at] example [dot] org today": "so write to [EMAIL] today",
        "ring (202) 555-0100 or pay 4111111111111112 now": "ring [PHONE] or pay [CARD] now",
        "é +1 (202) 555-0100 4111111111111111 x": "é [PHONE] [CARD] x",
        "On 2020-01-31, New York paid $12.50.": "On 2020-01-31, New York paid $12.50.",
        "@" + "a" * 300_000: "@" + "a" * 300_000,
        "": "",
        None: None,
    }
    docs = support.with_conflicting_columns(
        make_df(spark, make_documents(expected)), "pii", "masked_text", "spans"
    )
    result = find_personal_data(docs, tagger).collect()
    assert {row.text: row.masked_text for row in result} == expected


def test_handles_empty_training_set_or_documents(spark, tagger):
    untrained_tagger = train_tagger(spark.createDataFrame([], pii_examples.SCHEMA))
    docs = make_df(spark, make_documents(["Dr. Erika Muster, a@example.com"]))
    assert (
        find_personal_data(docs, untrained_tagger).first().masked_text
        == "Dr. Erika Muster, [EMAIL]"
    )
    assert find_personal_data(make_df(spark, []), tagger).collect() == []

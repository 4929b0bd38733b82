"""Detection and masking of personally identifiable information (PII).

Regexes with validators detect well-formed values. A conditional random field covers what they miss:
names, addresses, national or mistyped numbers and obfuscated email addresses.
"""

import re
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from pairlink.llm.corpus import annotate
from pairlink.llm.crf import Span, Tagger, train_tagger
from pairlink.llm.pii_examples import generate_seed_examples

_RESULT_SCHEMA = (
    "pii ARRAY<STRUCT<kind: STRING, start: BIGINT, end: BIGINT, by_pattern: BOOLEAN>>"
)


def _digits(match: str) -> list[int]:
    return [int(char) for char in match if char.isdigit()]


def _is_ip(match: str) -> bool:
    octets = (octet.lstrip("0").zfill(3) for octet in match.split("."))
    return all(len(octet) == 3 and octet <= "255" for octet in octets)


def _is_card(match: str) -> bool:
    digits = _digits(match)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(match: str) -> bool:
    return 9 <= len(_digits(match)) <= 15


# Maps each kind to (prefilter characters, regex, validator). Every match contains a prefilter
# character, and group 1 captures the value. If a pattern fails on a run of its leading characters,
# a second alternative consumes that run in one step.
_PATTERNS = {
    "email": (
        "@",
        r"([A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)|[A-Za-z0-9._%+-]+",
        bool,
    ),
    "ip": ("0123456789", r"([0-9]++(?:\.[0-9]+){3})|[0-9]+", _is_ip),
    "card": ("0123456789", r"([0-9](?:[ -]?[0-9])++)", _is_card),
    "phone": ("+", r"(\+[0-9][ ().0-9-]+[0-9])", _is_phone),
}
PATTERN_KINDS = list(_PATTERNS)


def find_personal_data(docs: DataFrame, tagger: Tagger | None = None) -> DataFrame:
    """Add the columns ``pii`` (detected spans, as code point offsets) and ``masked_text``.

    Spans are sorted by kind (``PATTERN_KINDS`` first), then start. All regex matches are kept,
    along with tagger spans that they do not fully cover. If ``tagger`` is omitted, one is trained
    on the seed examples. Masking replaces each span with ``[KIND]``; overlapping spans share the
    first span's mask.

    Rows are processed independently, so null or duplicate ids are allowed. Null or empty text has
    no spans and is returned unchanged, and long text is not truncated. Existing ``pii`` and
    ``masked_text`` columns are overwritten, and empty input produces empty output.
    """
    tag = partial(
        _detect_and_mask,
        tagger=tagger or train_tagger(generate_seed_examples(docs.sparkSession)),
    )
    tagged = annotate(
        docs, tag, f"{_RESULT_SCHEMA}, masked_text STRING", part_bytes=2**19
    )
    return tagged.withColumn("masked_text", coalesce("masked_text", "text"))


def _detect_and_mask(texts: pa.Array, tagger: Tagger) -> tuple[list, list]:
    kind_order = list(dict.fromkeys([*PATTERN_KINDS, *tagger.kinds]))
    spans_per_text, masked_texts = [], []
    for text, tagger_spans in zip(texts.to_pylist(), tagger.spans(texts)):
        spans = [(*span, True) for span in _find_pattern_matches(text)]
        is_matched = bytearray(len(text))
        for _, start, end, _ in spans:
            is_matched[start:end] = b"\1" * (end - start)
        spans += [
            (kind, a, b, False)
            for kind, a, b in tagger_spans
            if not all(is_matched[a:b])
        ]
        spans_per_text.append(
            sorted(spans, key=lambda span: (kind_order.index(span[0]), span[1:]))
        )
        masked_texts.append(_mask(text, spans) if spans else None)
    return spans_per_text, masked_texts


def _find_pattern_matches(text: str) -> Iterator[Span]:
    for kind, (prefilter_chars, pattern, is_valid) in _PATTERNS.items():
        if any(char in text for char in prefilter_chars):
            for match in re.finditer(pattern, text):
                if match[1] and is_valid(match[1]):
                    yield kind, *match.span()


def _mask(text: str, spans: list[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: span[1]):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])

import random
import re

import pytest

from pairlink.llm import jobs
from pairlink.llm.substring_dedup import remove_repeats
from tests.llm import support
from tests.llm.support import make_document, make_df, make_documents, random_text
from tests.support import assert_same_rows


def reference_dedup(rows, length):
    """Yield each row's ``doc_id``, removed spans and remaining bytes, tracking all windows in a set."""
    seen, masks = set(), {}
    for doc_id, text in sorted(
        {(row[0], row[1] or "") for row in rows if row[0] is not None}
    ):
        data = text.encode()
        mask = masks[doc_id, text] = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if (window := data[start : start + length]) in seen:
                mask[start : start + length] = b"\1" * length
            seen.add(window)
    for doc_id, text, *_ in rows:
        data = (text or "").encode()
        mask = masks.get((doc_id, text or ""), bytes(len(data)))
        spans = [run.span() for run in re.finditer(b"\1+", mask)]
        yield doc_id, spans, bytes(
            byte for byte, is_removed in zip(data, mask) if not is_removed
        )


def collect_results(df):
    return [
        (r.doc_id, list(map(tuple, r.removed)), bytes(r.kept)) for r in df.collect()
    ]


def test_report_matches_brute_force_on_typical_and_edge_case_documents(
    spark, small_dir, tmp_path
):
    passage = random_text("passage", 40)
    edge_cases = [
        "a" * 100,
        "b" * 101,
        "xyz" * 50_000,
        passage[:99],
        passage[:100],
        passage[:101],
        "é" + passage[120:] + "é",
        "ũ" + passage[120:] + "è",
        random_text("long", 200_000)[65_000:66_000],
    ]
    rows = [
        *support.read_table_rows(small_dir),
        *support.edge_case_documents(),
        *make_documents(edge_cases, 9000),
    ]
    expected = [
        (
            doc_id,
            size,
            size - len(remaining_bytes),
            len(spans),
            support.sha256_hex(remaining_bytes),
        )
        for row, (doc_id, spans, remaining_bytes) in zip(
            rows, reference_dedup(rows, 100)
        )
        for size in [len((row[1] or "").encode())]
    ]
    report = jobs.repeated_substrings(spark, support.write_corpus(tmp_path, rows))
    assert_same_rows(report.collect(), expected)


@pytest.mark.usefixtures("as_if_large")
def test_splitting_skewed_anchors_does_not_change_result(spark):
    rng = random.Random(1)

    def random_string(size):
        return "".join(rng.choices("abc", k=size))

    common_substring = random_string(14)
    duplicate_text = random_string(90)
    texts = [
        random_string(25) + common_substring + random_string(25) for _ in range(150)
    ] + [duplicate_text] * 80
    texts += ["a" * rng.randint(10, 400) for _ in range(20)]
    rng.shuffle(texts)
    rows = [*make_documents(texts), make_document(None, duplicate_text)]
    deduplicated = remove_repeats(make_df(spark, rows), min_length=18, shard_bytes=600)
    assert_same_rows(collect_results(deduplicated), reference_dedup(rows, 18))


def test_preserves_extra_columns_and_handles_empty_input(spark):
    rows = make_documents([random_text(0, 50)] * 2)
    docs = support.with_conflicting_columns(
        make_df(spark, rows), "data", "start", "spans", "text_hash", "kept"
    )
    deduplicated = remove_repeats(docs)
    assert deduplicated.columns == [*docs.columns, "removed"]
    assert_same_rows(collect_results(deduplicated), reference_dedup(rows, 100))
    assert remove_repeats(make_df(spark, [])).isEmpty()

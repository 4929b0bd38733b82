import re
from collections import defaultdict

import pytest

from pairlink.llm import corpus, jobs
from pairlink.llm.decontamination import decontaminate
from tests.llm import support
from tests.llm.support import BENCHMARK_SCHEMA, make_df, make_documents, random_text
from tests.support import assert_same_rows


def words(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def reference_contamination(rows, items):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        item_words = words(text)
        for start in range(max(len(item_words) - 9, min(len(item_words), 1))):
            item_ids_by_ngram[item_words[start : start + 10]].add(item_id)
    lengths = set(map(len, item_ids_by_ngram))
    for doc_id, text, *_ in rows:
        doc_words = words(text)
        hit_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(doc_words) - length + 1):
                if (ngram := doc_words[start : start + length]) in item_ids_by_ngram:
                    hit_positions.update(range(start, start + length))
                    matched_ids.update(map(str, item_ids_by_ngram[ngram] - {None}))
        ids_hash = support.sha256_hex(",".join(sorted(matched_ids)))
        yield doc_id, len(doc_words), len(hit_positions), len(
            matched_ids
        ), ids_hash, bool(hit_positions)


def test_report_matches_brute_force_on_typical_and_edge_case_documents(
    spark, small_dir, tmp_path
):
    shared_text = random_text("shared", 12)
    edge_case_items = [
        (900, None),
        (901, "?!"),
        (1000, shared_text),
        (902, shared_text),
        (902, shared_text),
        (None, "Nameless item"),
        (903, "NAïVE 😀"),
        (904, "la " * 11),
        (905, random_text("long", 200_000)[-200:]),
    ]
    halves = [" ".join(shared_text.split()[:6]), " ".join(shared_text.split()[6:])]
    texts = [
        shared_text.upper().replace(" ", "_-_"),
        *halves,
        "a nameless, item",
        "la " * 5000,
    ]
    items = [*support.read_table_rows(small_dir, "benchmark"), *edge_case_items]
    rows = [
        *support.read_table_rows(small_dir),
        *support.edge_case_documents(),
        *make_documents(texts, 9000),
    ]
    report = jobs.benchmark_overlap(spark, support.write_corpus(tmp_path, rows, items))
    assert_same_rows(report.collect(), reference_contamination(rows, items))


@pytest.mark.parametrize("block_bytes", [10**6, 40])
def test_merges_overlapping_matches_regardless_of_block_size(spark, block_bytes):
    items = make_df(
        spark, [(1, "two three four"), (2, "four five"), (3, "nine")], BENCHMARK_SCHEMA
    )
    docs = make_df(spark, make_documents(["Öne, Two three-four five; six nine.", None]))
    docs = support.with_conflicting_columns(
        docs, "n_hit", "removed", "clean_text", "words"
    )
    matched_row, null_row = (
        decontaminate(docs, items, block_bytes=block_bytes).orderBy("doc_id").collect()
    )
    assert list(map(tuple, matched_row.removed)) == [(6, 25, 1, 4), (31, 35, 6, 1)]
    assert (matched_row.clean_text, matched_row.n_hit, matched_row.item_ids) == (
        "Öne, ; six .",
        5,
        ["1", "2", "3"],
    )
    assert (null_row.clean_text, null_row.contaminated, null_row.words) == (
        None,
        False,
        "extra",
    )


@pytest.mark.usefixtures("as_if_large")
def test_multiple_blocks_match_single_block_without_staging_text(spark, monkeypatch):
    passages = [random_text(seed, 14) for seed in range(6)]
    contaminated_texts = [
        " ".join(passages),
        *[f"copied {passages[0]} {passages[3]}"] * 60,
    ]
    docs = make_df(
        spark, [*support.edge_case_documents(), *make_documents(contaminated_texts)]
    )
    docs = support.with_conflicting_columns(
        docs, "digest", "row", "_slice", "item_ids", "odd.name"
    )
    items = make_df(spark, enumerate(passages), BENCHMARK_SCHEMA)
    original_staged = corpus.staged
    staged_columns = set()

    def staged_spy(df, purpose):
        staged_columns.update(df.columns)
        return original_staged(df, purpose)

    monkeypatch.setattr(corpus, "staged", staged_spy)
    single_block, multi_block = (
        decontaminate(docs, items, block_bytes=n) for n in (10**6, 250)
    )
    assert_same_rows(
        multi_block.to(single_block.schema).collect(), single_block.collect()
    )
    assert staged_columns == {"digest", "item_ids", "removed"}


def test_handles_empty_benchmark_or_documents(spark):
    docs = make_df(spark, make_documents(["some text"]))
    items = make_df(spark, [(1, "text")], BENCHMARK_SCHEMA)
    assert (
        decontaminate(docs, make_df(spark, [], BENCHMARK_SCHEMA)).first().clean_text
        == "some text"
    )
    assert decontaminate(make_df(spark, []), items).collect() == []

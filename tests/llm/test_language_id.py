import zlib

import pytest

from pairlink.llm import jobs
from pairlink.llm.language_id import fit_language_model, identify_languages
from tests.llm import support
from tests.llm.support import make_document, make_df, make_documents, random_text
from tests.support import assert_same_rows

# Synthetic languages, distinguished by their alphabets.
ALPHABETS = {"aa": "abcdefghij", "bb": "ghijklmnop", "cy": "абвгдежз"}


def is_held_out(doc_id):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 4 == 2


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        make_document(0, random_text(lang, 2000, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
    ]
    return fit_language_model(
        make_df(spark, [*rows, make_document(1, "12 34", "digits")])
    )


def test_classifies_held_out_documents_accurately(spark, medium_dir):
    labels = {row[0]: row[2] for row in support.read_table_rows(medium_dir)}
    report = jobs.languages(spark, medium_dir).collect()
    assert all(
        row.held_out == is_held_out(row.doc_id) and 0 <= row.score <= 1
        for row in report
    )
    is_correct = [row.lang_pred == labels[row.doc_id] for row in report if row.held_out]
    assert sum(is_correct) / len(is_correct) > 0.98


def test_held_out_labels_and_sources_have_no_effect(spark, small_dir, tmp_path):
    rows = [
        make_document(doc_id, text, "wrong" if is_held_out(doc_id) else lang, None)
        for doc_id, text, lang, *_ in support.read_table_rows(small_dir)
    ]
    report = jobs.languages(spark, support.write_corpus(tmp_path, rows))
    assert_same_rows(report.collect(), jobs.languages(spark, small_dir).collect())


def test_spans_split_on_language_switch_but_not_on_single_ambiguous_word(spark, model):
    first = random_text(1, 30, "abcdef")
    second = random_text(2, 10, "klmnop")
    texts = [f"{first} 😀 {second}.", f"{first} ko {first}", f"{first} да"]
    predictions = identify_languages(
        make_df(spark, make_documents(texts)), model
    ).orderBy("doc_id")
    mixed, loanword, other_script = predictions.collect()
    switch_offset = len(first) + 3
    assert list(map(tuple, mixed.lang_spans)) == [
        ("aa", 0, len(first)),
        ("bb", switch_offset, switch_offset + len(second)),
    ]
    assert mixed.lang_pred == "aa" and 0.6 < mixed.score < 0.9
    assert [span.lang for span in loanword.lang_spans] == ["aa"]
    assert [span.lang for span in other_script.lang_spans] == ["aa", "cy"]


def test_only_texts_without_letters_are_undetermined(spark, model):
    rows = [*support.edge_case_documents(), *make_documents(["12 + 3²", "漢"])]
    docs = support.with_conflicting_columns(
        make_df(spark, rows), "score", "lang_pred", "cell"
    )
    predictions = identify_languages(docs, model).collect()
    assert len(predictions) == len(rows) and model.languages == list(ALPHABETS)
    for row in predictions:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert row.lang_pred in (ALPHABETS if has_letter else ["und"])
        assert (row.score > 0) == has_letter


def test_handles_empty_training_set_or_documents(spark, model):
    empty_model = fit_language_model(make_df(spark, []))
    assert (
        identify_languages(make_df(spark, make_documents(["word"])), empty_model)
        .first()
        .lang_pred
        == "und"
    )
    assert identify_languages(make_df(spark, []), model).collect() == []

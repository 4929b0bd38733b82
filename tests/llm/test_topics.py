"""Tests for topic clustering on corpora much larger than the initial sample. All text is synthetic."""

import random

from pairlink.llm.corpus import deterministic_uniform
from pairlink.llm.topics import with_topics
from tests.llm.support import make_document, make_df, random_text


def make_topic_document(doc_id: int, topic: int, lang: str | None) -> tuple:
    rng = random.Random(doc_id)
    topic_words = random_text(topic, 15).split()
    language_words = random_text(f"language {lang}", 15).split()
    return make_document(
        doc_id,
        " ".join(rng.choices(topic_words, k=40) + rng.choices(language_words, k=80)),
        lang,
    )


def get_unsampled_rows(spark, rows: list[tuple]) -> list[tuple]:
    return [
        tuple(row)
        for row in make_df(spark, rows)
        .filter(deterministic_uniform("topics") > 0.5)
        .collect()
    ]


def test_unsampled_language_uses_its_own_word_frequencies(spark, as_if_large):
    # The rare language's stop words are the keywords for topic 0 in the majority language.
    stop_words = " ".join([random_text(0, 15)] * 8)
    rare_lang_rows = [
        make_document(n, f"{make_topic_document(n, n % 2, None)[1]} {stop_words}", None)
        for n in range(300, 340)
    ]
    rows = [
        make_topic_document(n, n % 2, "en") for n in range(300)
    ] + get_unsampled_rows(spark, rare_lang_rows)
    assignments = with_topics(
        make_df(spark, rows), n_topics=2, sample_size=60
    ).collect()
    assert len(assignments) == len(rows)
    pairs = {(row.doc_id % 2, row.topic) for row in assignments}
    assert pairs in ({(0, 0), (1, 1)}, {(0, 1), (1, 0)})


def test_unsampled_documents_update_centroids(spark):
    rows = get_unsampled_rows(
        spark, [make_topic_document(n, n % 2, "en") for n in range(600)]
    )
    rows += [make_document(n, random_text(n, 50), "de") for n in range(600, 640)]
    assignments = with_topics(make_df(spark, rows), n_topics=2, sample_size=100)
    pairs = {
        (row.doc_id % 2, row.topic)
        for row in assignments.filter("lang = 'en'").collect()
    }
    assert pairs in ({(0, 0), (1, 1)}, {(0, 1), (1, 0)})

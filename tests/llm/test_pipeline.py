from collections import Counter

import pytest

import corpus_pipeline
from pairlink.llm.__main__ import main
from tests.llm import support
from tests.llm.support import make_document, make_documents, random_text

pytestmark = pytest.mark.filterwarnings(
    "ignore::pairlink.llm.mixing.UnmetTargetsWarning"
)

BENCHMARK_ITEM = random_text("item", 14)
EXTRA_COLUMNS = [
    "score",
    "fingerprint",
    "contaminated",
    "n_words",
    "pii",
    "selected",
    "odd.name",
]

# The email address is synthetic.
INJECTED_DOCUMENTS = [
    make_document(100, "1234 %%% 5678"),
    make_document(101, random_text(0, 60).upper()),
    make_document(102, f"{random_text('leak', 40)} {BENCHMARK_ITEM}"),
    make_document(103, "please write to someone@example.com soon"),
]


@pytest.fixture
def corpus_dir(tmp_path):
    clean_rows = make_documents(random_text(seed, 60) for seed in range(40))
    return support.write_corpus(
        tmp_path,
        [*clean_rows, *INJECTED_DOCUMENTS, *support.edge_case_documents()],
        [(1, BENCHMARK_ITEM)],
    )


def test_each_stage_affects_only_its_target_rows(spark, corpus_dir):
    docs = support.with_conflicting_columns(
        spark.read.parquet(f"{corpus_dir}/documents.parquet"), *EXTRA_COLUMNS
    )
    input_dtypes, changed_ids = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        rows_before = Counter(docs.collect())
        docs = spark.createDataFrame(stage(spark, docs, corpus_dir).toArrow())
        assert docs.dtypes == input_dtypes
        changed_ids[name] = {
            row.doc_id for row in rows_before - Counter(docs.collect())
        }
    assert changed_ids == {
        "language_id": {None, -1, -2, -3, -4, 100},
        "simhash_near_dedup": {-5, 101},
        "decontamination": {102},
        "pii": {103},
    }
    rows_by_id = {row.doc_id: row for row in docs.collect()}
    assert rows_by_id[-4].lang == "en" and -5 in rows_by_id
    assert (rows_by_id[103].text, rows_by_id[103].n_chars) == (
        "please write to [EMAIL] soon",
        28,
    )

    sampled = corpus_pipeline.draw_mix(spark, docs, corpus_dir)
    assert sampled.columns == [*docs.columns, "topic", "n_tokens", "probability"]
    assert {row[: len(input_dtypes)] for row in sampled.collect()} <= set(
        map(tuple, docs.collect())
    )


def test_full_pipeline_samples_about_half_of_remaining_tokens(spark, medium_dir):
    sampled = corpus_pipeline.run(spark, medium_dir).collect()
    assert (
        len({row.doc_id for row in sampled})
        == len({row.text for row in sampled})
        == len(sampled)
    )
    total_words = sum(
        len(row[1].split()) for row in support.read_table_rows(medium_dir)
    )
    assert 0.35 < sum(row.n_tokens for row in sampled) / total_words < 0.5


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, support.write_corpus(tmp_path, [])).collect() == []
    )


def test_cli_writes_job_report(spark, corpus_dir):
    main(["benchmark_overlap", corpus_dir, f"{corpus_dir}/report"])
    assert (
        spark.read.parquet(f"{corpus_dir}/report").filter("contaminated").first().doc_id
        == 102
    )

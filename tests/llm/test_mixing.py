import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from pairlink.llm import jobs
from pairlink.llm.mixing import UnmetTargetsWarning, sample_mixture
from pairlink.llm.topics import with_topics
from tests.llm import support
from tests.llm.support import make_document, make_df, random_text
from tests.support import LARGE_INPUT_SETTINGS, assert_same_rows, configured


@pytest.fixture(scope="module")
def sized(spark):
    rng = random.Random(0)
    strata = [("web", "en")] * 8 + [
        ("web", "de"),
        ("books", "de"),
        ("books", "en"),
        (None, "de"),
    ]
    rows = [(n, "", *rng.choice(strata), rng.randint(1, 200)) for n in range(12_000)]
    schema = "doc_id BIGINT, text STRING, source STRING, lang STRING, n_tokens BIGINT"
    return spark.createDataFrame(rows, schema)


def sum_tokens_by(df, dimension, weight_expr):
    weighted_tokens = F.sum(col("n_tokens") * expr(weight_expr).cast("double"))
    return dict(df.groupBy(dimension).agg(weighted_tokens).collect())


def test_marginals_match_targets_in_expectation_and_approximately_in_sample(sized):
    targets = {
        "source": {"web": 0.5, "books": 0.3},
        "lang": {"en": 0.3, "de": 0.2, "absent": 0.5},
    }
    expected_shares = {
        "source": {"web": 0.5, "books": 0.3, None: 0.2},
        "lang": {"en": 0.6, "de": 0.4},
    }
    mixture = sample_mixture(sized, targets, keep_share=0.3)
    token_budget = 0.3 * sized.agg(F.sum("n_tokens")).first()[0]
    for dimension, shares in expected_shares.items():
        expected = {value: share * token_budget for value, share in shares.items()}
        assert sum_tokens_by(mixture, dimension, "probability") == pytest.approx(
            expected, rel=1e-4
        )
        assert sum_tokens_by(mixture, dimension, "selected") == pytest.approx(
            expected, rel=0.08
        )
    repartitioned_mixture = sample_mixture(
        sized.repartition(5), targets, keep_share=0.3
    )
    assert_same_rows(repartitioned_mixture.collect(), mixture.collect())


def test_infeasible_targets_warn_and_invalid_targets_raise(sized):
    with pytest.warns(UnmetTargetsWarning):
        mixture = sample_mixture(sized, {"source": {"books": 0.9}})
    assert {
        row.probability for row in mixture.filter("source = 'books'").collect()
    } == {1.0}
    with pytest.raises(ValueError, match="add up"):
        sample_mixture(sized, {"source": {"books": 0.9, "web": 0.9}})


def make_sized_df(spark, doc_specs):
    schema = "doc_id BIGINT, text STRING, source STRING, lang STRING, n_tokens BIGINT"
    return spark.createDataFrame(
        [(n, "", *spec) for n, spec in enumerate(doc_specs)], schema
    )


@pytest.mark.filterwarnings("error::pairlink.llm.mixing.UnmetTargetsWarning")
@pytest.mark.parametrize(
    "settings",
    [{}, {**LARGE_INPUT_SETTINGS, "spark.pairlink.cellsInMemory": "0"}],
    ids=["small", "large"],
)
def test_meets_target_shares_for_high_cardinality_dimensions(spark, settings):
    rng = random.Random(0)
    sources = [None, *map(str, range(399))]
    languages = [None, *map(str, range(119))]
    doc_specs = [
        (source, lang, rng.randint(50, 100) * (1 + n % 3))
        for n, source in enumerate(sources)
        for lang in rng.sample(languages, 30)
    ]
    docs = make_sized_df(spark, [*doc_specs, ("empty", "0", 0)]).withColumn(
        "odd.name", lit(1)
    )
    with configured(spark, settings):
        mixture = spark.createDataFrame(
            sample_mixture(docs, {"source": None, "lang": None}).toArrow()
        )
    assert mixture.columns == [*docs.columns, "probability", "selected"]
    assert mixture.filter("probability BETWEEN 0 AND 1").count() == len(doc_specs) + 1
    for dimension in ("source", "lang"):
        input_tokens = sum_tokens_by(mixture, dimension, "1")
        scale = (
            sum(input_tokens.values()) / 2 / sum(n**0.5 for n in input_tokens.values())
        )
        expected = {value: scale * n**0.5 for value, n in input_tokens.items()}
        assert sum_tokens_by(mixture, dimension, "probability") == pytest.approx(
            expected, rel=1e-5
        )


def test_sources_smaller_than_target_are_fully_sampled(spark):
    sizes = [1_000_000] * 100 + [10] * 300
    docs = make_sized_df(
        spark, [(str(n), lang, s) for n, s in enumerate(sizes) for lang in "ab"]
    )
    with pytest.warns(UnmetTargetsWarning):
        mixture = sample_mixture(docs, {"source": None, "lang": None})
    assert {row.probability for row in mixture.filter("n_tokens = 10").collect()} == {
        1.0
    }
    expected = dict.fromkeys("ab", sum(sizes) / 2)
    assert sum_tokens_by(mixture, "lang", "probability") == pytest.approx(expected)


def test_source_mix_job_rebalances_every_dimension(spark, medium_dir):
    mixture = jobs.source_mix(spark, medium_dir)
    for dimension in ("source", "lang", "topic"):
        input_tokens = sum_tokens_by(mixture, dimension, "1")
        scale = (
            sum(input_tokens.values()) / 2 / sum(n**0.5 for n in input_tokens.values())
        )
        expected = {value: scale * n**0.5 for value, n in input_tokens.items()}
        assert sum_tokens_by(mixture, dimension, "probability") == pytest.approx(
            expected, rel=1e-3
        )


def test_topics_cluster_by_subject_not_language(spark):
    def make_text(doc_id):
        rng = random.Random(doc_id)
        topic_words = random_text(doc_id % 2, 15).split()
        language_words = random_text(f"l{doc_id % 3}", 15).split()
        return " ".join(
            rng.choices(topic_words, k=40) + rng.choices(language_words, k=80)
        )

    docs = make_df(
        spark, [make_document(n, make_text(n), f"l{n % 3}") for n in range(300)]
    )
    assignments = with_topics(docs, n_topics=2, sample_size=150).collect()
    pairs = {(row.doc_id % 2, row.topic) for row in assignments}
    assert pairs in ({(0, 0), (1, 1)}, {(0, 1), (1, 0)})


@pytest.mark.filterwarnings("ignore::pairlink.llm.mixing.UnmetTargetsWarning")
@pytest.mark.parametrize(
    "rows", [support.edge_case_documents(), [make_document(1, None)], []], ids=len
)
def test_assigns_probability_to_every_edge_case_row(spark, rows):
    docs = support.with_conflicting_columns(
        make_df(spark, rows), "topic", "n_tokens", "selected", "draw"
    )
    mixture = sample_mixture(
        with_topics(docs), dict.fromkeys(["source", "lang", "topic"])
    ).collect()
    expected = [(row[0], len((row[1] or "").encode().split())) for row in rows]
    assert_same_rows([(row.doc_id, row.n_tokens) for row in mixture], expected)
    assert all(
        0 <= row.probability <= 1 and row.selected in (True, False) for row in mixture
    )

"""Tests for the physical plan properties needed to scale to large tables."""

import re

import pytest
from pyspark.sql.functions import col

from pairlink.functions import vectors
from pairlink.operators import linking
from pairlink.plans import evaluation, inputs, text, training
from pairlink.sources import keyed
from pairlink.sources.tables import Tables


@pytest.fixture
def final_plan(spark, small_dir, as_if_large, capsys):
    def explain(job):
        result = job(spark, small_dir)
        result.collect()
        result.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return explain


def test_vectors_are_computed_once_in_jvm_and_use_salted_joins(final_plan):
    plan = final_plan(training.feature_signal_check)
    assert len(re.findall(r"FileScan parquet \[paper_id", plan)) == 1
    assert len(re.findall(r"SortMergeJoin \[\w+#\d+L, _slice", plan)) == 2
    assert re.search(r"ReusedExchange \[target_id", plan)
    assert not re.search("Python|Broadcast|Cartesian|authors", plan)


def test_per_side_vectors_are_shuffled_once_for_all_eight_vocabularies(final_plan):
    def featurize(*args):
        tables = Tables(*args)
        return linking.featurize(
            inputs.labelled_pairs(tables), tables.papers, linking.PER_SIDE
        )

    assert re.search(r"ReusedExchange \[target_id", final_plan(featurize))


def test_batch_lookup_prunes_static_table_buckets_without_shuffle(
    spark, tmp_path, monkeypatch, final_plan
):
    monkeypatch.setattr(keyed, "ROWS_PER_BUCKET", 50)
    monkeypatch.setattr(keyed, "KEYS_PER_FETCH", 100)
    table = keyed.KeyedTable.open_or_create(
        spark, str(tmp_path), ["id"], lambda: spark.range(1000)
    )
    plan = final_plan(lambda *_: table.matching(spark.range(2)))
    assert re.search(r"PartitionFilters: \[bucket#\d+L IN \(\d+,\d+\)\]", plan)
    assert table.n_buckets > 20 and "Exchange hashpartitioning" not in plan
    fetched = table.fetch(spark.range(750, 1100).selectExpr("int(id) AS id"))
    assert sorted(row.id for row in fetched.collect()) == list(range(750, 1000))


@pytest.mark.parametrize(
    "job", [text.fit_side_vocabularies, evaluation.top_candidates_per_source]
)
def test_window_group_limit_is_applied_before_shuffle(final_plan, job):
    assert re.search(r"WindowGroupLimit .*, Partial", final_plan(job))


def test_term_counts_shuffle_terms_once_and_never_by_paper(final_plan):
    [shuffle_keys] = re.findall(
        r"Exchange hashpartitioning\((.*?)\)", final_plan(text.term_stats)
    )
    assert "paper_id" not in shuffle_keys


def test_vector_packing_is_lossless(spark):
    entries = [
        {},
        {0: 1, 1023: 2, 1024: 3, 2047: 31},
        {5: 32},
        {2048: 1},
        {7: 10**6, 3: 1},
        None,
    ]
    df = spark.createDataFrame(
        [(counts,) for counts in entries], "entries MAP<INT, INT>"
    )
    original = df.select(vectors.sparse_vector(col("entries")).alias("vector"))
    packed = original.select(vectors.pack(col("vector")).alias("vector"))
    assert (
        packed.filter("vector.codes IS NOT NULL AND vector.entries IS NULL").count()
        == 1
    )
    assert packed.select(vectors.unpack(col("vector"))).collect() == original.collect()


@pytest.fixture
def shuffled_with_pairs(spark, small_dir, as_if_large, capsys):
    """Provide a function that explains the featurization plan for a vocabulary mode.

    It returns the plan and the vector columns shuffled between the source and target joins.
    """

    def explain(settings):
        tables = Tables(spark, small_dir)
        features_df = linking.featurize(
            inputs.labelled_pairs(tables), tables.papers, settings
        )
        features_df.explain("formatted")
        plan = capsys.readouterr().out
        shuffles = re.findall(r"\) Exchange\nInput .*", plan)
        [columns] = [
            names for names in shuffles if "label" in names and "pub_year" in names
        ]
        return plan, sorted(re.findall(r"(\w*(?:abstract|title|entries)\w*)#", columns))

    return explain


def test_pairs_are_shuffled_with_one_packed_vector_per_field(shuffled_with_pairs):
    plan, vector_columns = shuffled_with_pairs(linking.SHARED)
    assert vector_columns == ["source_abstract", "source_title"] and "codes" in plan


def test_pairs_are_shuffled_with_packed_vectors_of_own_split_only(shuffled_with_pairs):
    plan, vector_columns = shuffled_with_pairs(linking.PER_SIDE)
    assert vector_columns == ["source_abstract", "source_title"] and "codes" in plan

"""Tests for stored tables: idempotent merges, interrupted writes and the checkpoint directory."""

from datetime import datetime
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import coalesce, col, raise_error

from pairlink import schemas, workspace
from pairlink.operators.merging import LABEL_RULE
from pairlink.operators.pairs import has_binary_label
from pairlink.operators.refresh import ExampleStore
from pairlink.plans import features, ingest, inputs_sql, text
from pairlink.sources import merged
from pairlink.sources.tables import Tables
from pairlink.sources.versioned import VersionedTable
from tests.awkward_tables import build_edge_case_tables, write_tables
from tests.support import assert_matches_sql, assert_same_rows, run_sql

LABEL_CHANGES_SCHEMA = (
    f"{schemas.LABELLED_PAIRS}, sent_at TIMESTAMP_NTZ, line_id BIGINT"
)
EXAMPLES_SQL = "SELECT source_id, target_id, label, abstract_dist, title_dist, year_diff FROM examples"


def inject_failure(df, column):
    return df.withColumn(column, coalesce(raise_error("cut short"), col(column)))


def test_version_writes_are_atomic_and_write_once(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    assert table.latest() is None and table.appended() is None
    table.write(0, spark.range(1))
    with pytest.raises(Exception, match="cut short"):
        table.write(1, inject_failure(spark.range(9), "id"))
    assert table.latest().count() == 1
    table.write(1, spark.range(2))
    table.write(1, spark.range(30))
    assert table.latest().count() == 2
    assert table.read(0).count() == 1
    assert table.appended().count() == 3


def test_stale_changes_are_ignored_even_after_new_snapshot(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(merged, "MERGES_PER_SNAPSHOT", 2)
    rows = [(1, 2, 0.0), (1, 2, 0.0), (None, 2, 9.0)]
    initial_df = spark.createDataFrame(rows, schemas.LABELLED_PAIRS)
    table = merged.MergedTable.open_or_create(initial_df, str(tmp_path), LABEL_RULE)
    march = datetime(2004, 3, 1)
    may = datetime(2004, 5, 1)
    latest = (1, 2, 1.0, may, 5)
    for change in (
        latest,
        (1, 2, 0.0, march, 6),
        (1, 2, 0.0, None, 7),
        (1, 2, 0.0, may, 4),
    ):
        table.merge(spark.createDataFrame([change], LABEL_CHANGES_SCHEMA))
        assert_same_rows(table.read().collect(), [latest, (None, 2, 9.0, None, None)])
    assert len(list((tmp_path / "snapshots").iterdir())) == 3

    with pytest.raises(Exception, match="cut short"):
        table.merge(
            inject_failure(
                spark.createDataFrame([(1, 2, 0.0, may, 8)], LABEL_CHANGES_SCHEMA),
                "label",
            )
        )
    assert latest in table.read().collect()


@pytest.mark.parametrize("job", [ingest.upsert_papers, ingest.merge_pair_labels])
def test_merge_is_idempotent(spark, awkward_dir, tmp_path, job):
    first_result = job(spark, awkward_dir, str(tmp_path)).collect()
    assert_same_rows(job(spark, awkward_dir, str(tmp_path)).collect(), first_result)


def assert_store_matches_rebuild(spark, store_dir, data_dir):
    updated_examples_cte = inputs_sql.examples_cte(
        inputs_sql.TRAINING_PAIRS, "updated_papers"
    )
    tables = Tables(spark, data_dir)
    pairs = tables.train_pairs.filter(has_binary_label())
    stored = ExampleStore(pairs, tables.papers, store_dir).read()
    rebuild_sql = (
        f"WITH {inputs_sql.LATEST_UPDATES_CTE}, {updated_examples_cte} {EXAMPLES_SQL}"
    )
    assert_matches_sql(stored.drop("features", "revision"), data_dir, rebuild_sql)


def test_refreshed_examples_match_rebuild_with_original_vocabularies(
    spark, awkward_dir, tmp_path
):
    results = []
    for _ in range(2):
        results.append(
            features.refresh_pair_features(spark, awkward_dir, str(tmp_path)).collect()
        )
        assert_store_matches_rebuild(spark, str(tmp_path), awkward_dir)
    assert_same_rows(*results)
    assert list(VersionedTable(spark, f"{tmp_path}/renewals").versions()) == [1]
    original = (
        VersionedTable(spark, f"{tmp_path}/examples")
        .read(0)
        .drop("features", "revision")
    )
    assert_matches_sql(
        original, awkward_dir, f"WITH {inputs_sql.TRAINING_EXAMPLES_CTE} {EXAMPLES_SQL}"
    )


def test_update_batches_accumulate_and_write_only_affected_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(merged, "MERGES_PER_SNAPSHOT", 2)

    def make_update(update_id, paper_id, month, year):
        fields = year, "Star", None, None, "halo " * month
        return update_id, paper_id, datetime(2004, month, 1), *fields

    def write_inputs(name, updates):
        (tmp_path / name).mkdir()
        return write_tables(tmp_path / name, **tables | {"paper_updates": updates})

    tables = build_edge_case_tables()
    store_dir = f"{tmp_path}/store"
    all_updates = []
    tables["train_pairs"] += [(1, 2, 1.0), (3, 2, 0.0)]
    batches = [
        ([make_update(1, 1, 3, 2003), make_update(2, 3, 3, None)], {1, 3}),
        ([make_update(3, 2, 4, 1995), make_update(4, 1, 2, 1990)], {2}),
        ([make_update(5, 3, 5, 1999)], {3}),
    ]
    for revision, (batch, changed_ids) in enumerate(batches, 1):
        features.refresh_pair_features(
            spark, write_inputs(f"new{revision}", batch), store_dir
        )
        all_updates += batch
        assert_store_matches_rebuild(
            spark, store_dir, write_inputs(f"all{revision}", all_updates)
        )
        written = (
            VersionedTable(spark, f"{store_dir}/renewals").read(revision).collect()
        )
        assert all(
            {row.source_id, row.target_id, row.paper_id} & changed_ids
            for row in written
        )
    assert sorted(VersionedTable(spark, f"{store_dir}/examples").versions()) == [0, 2]


def test_vectors_are_stored_for_papers_without_terms(spark, awkward_dir, tmp_path):
    text.count_vectors(spark, awkward_dir, str(tmp_path / "out"))
    stored = spark.read.parquet(f"{tmp_path}/out/vectors")
    assert stored.count() == len(run_sql(awkward_dir, "FROM papers"))
    assert stored.filter("paper_id = 500").first().abstract == ({}, 0)


def fake_cluster_session(settings):
    context = Mock(master="yarn", **{"getCheckpointDir.return_value": None})
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_cluster_uses_configured_checkpoint_dir():
    spark = fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
    workspace.get_shared_folder(spark)
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_cluster_never_falls_back_to_local_checkpoint_dir():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(fake_cluster_session({}))

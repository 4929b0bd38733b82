"""Tests for streaming jobs, including recovery after a mid-batch failure."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from queue import Queue

import pytest

from pairlink import schemas
from pairlink.operators.skew import is_broadcastable
from pairlink.plans import evaluation_sql, inputs_sql, text_sql
from pairlink.sources.versioned import VersionedTable
from pairlink.streaming import backfills, backfills_sql, jobs
from pairlink.streaming.feed import FileFeed
from tests.brute_force import query_examples, log_loss
from tests.support import assert_matches_sql, configured


@pytest.fixture
def interrupted(spark, awkward_dir, tmp_path, monkeypatch):
    """Return a runner that fails a backfill after writing version 1 of a table, then reruns it."""

    def fail_and_restart(backfill, table_name):
        original_write = VersionedTable.write

        def write_and_fail(table, version, *args, **kwargs):
            original_write(table, version, *args, **kwargs)
            if version == 1 and table.folder.endswith(table_name):
                raise RuntimeError("power cut")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="power cut"
        ):
            patch.setattr(VersionedTable, "write", write_and_fail)
            backfill(spark, awkward_dir, str(tmp_path))
        assert not spark.streams.active
        return backfill(spark, awkward_dir, str(tmp_path))

    return fail_and_restart


@pytest.mark.parametrize(
    ("backfill", "table_name", "definition"),
    [
        (backfills.stream_score_candidates, "scored", backfills_sql.CANDIDATE_SCORES),
        (backfills.stream_network_accuracy, "totals", evaluation_sql.OVERALL_ACCURACY),
        (backfills.stream_vocabulary, "vocabularies", text_sql.SHARED_VOCABULARIES),
        (backfills.stream_paper_upserts, "changes", backfills_sql.CURRENT_CATALOGUE),
    ],
    ids=["scores", "accuracy", "vocabulary", "catalogue"],
)
def test_restart_preserves_exactly_once_output(
    interrupted, awkward_dir, backfill, table_name, definition
):
    assert_matches_sql(interrupted(backfill, table_name), awkward_dir, definition)


def test_intake_tables_are_consistent_after_failure_between_writes(
    spark, interrupted, awkward_dir, tmp_path
):
    daily_df = interrupted(backfills.stream_labelled_pair_intake, "accepted")
    assert_matches_sql(daily_df, awkward_dir, backfills_sql.DAILY_INTAKE)
    links, non_links, rejected = daily_df.groupBy().sum().first()
    assert (
        VersionedTable(spark, f"{tmp_path}/accepted").appended().count()
        == links + non_links
    )
    assert (
        VersionedTable(spark, f"{tmp_path}/quarantine").appended().count() == rejected
    )


def test_model_is_saved_per_batch_without_double_counting(
    spark, interrupted, awkward_dir, tmp_path
):
    [report] = interrupted(backfills.stream_update_link_model, "tally").collect()
    train = query_examples(awkward_dir, inputs_sql.TRAINING_EXAMPLES_CTE)
    assert report.n_pairs == len(train)
    assert report.log_loss == pytest.approx(log_loss(train, report[1:5]))
    assert sorted(VersionedTable(spark, f"{tmp_path}/model").versions()) == [0, 1, 2]


def test_rerunning_completed_backfill_is_idempotent(spark, awkward_dir, tmp_path):
    for _ in range(2):
        daily_df = backfills.stream_labelled_pair_intake(
            spark, awkward_dir, str(tmp_path)
        )
        assert_matches_sql(daily_df, awkward_dir, backfills_sql.DAILY_INTAKE)


def test_term_retains_counts_from_batches_before_reaching_min_df(spark, tmp_path):
    feed = FileFeed(spark, f"{tmp_path}/inbox")
    published = []
    for abstracts in (["late late late early", "early"], ["late"], ["other"]):
        papers = [(0, None, None, None, None, abstract) for abstract in abstracts]
        spark.createDataFrame(papers, schemas.PAPERS).write.mode("append").parquet(
            feed.folder
        )
        jobs.track_vocabularies(feed, str(tmp_path), size=1, min_df=2)
        [row] = VersionedTable(spark, f"{tmp_path}/vocabularies").latest().collect()
        published.append((row.term, row.term_count))
    assert published == [("early", 2), ("late", 4), ("late", 4)]


def test_feed_with_trigger_interval_runs_until_stopped(spark, tmp_path):
    feed = FileFeed(spark, f"{tmp_path}/inbox", interval="100 milliseconds")
    batch_sizes = Queue()

    def append_rows(n_rows):
        spark.range(n_rows, numPartitions=1).write.mode("append").parquet(feed.folder)

    append_rows(2)
    with ThreadPoolExecutor() as pool:
        stream = feed.read("id BIGINT")
        job = pool.submit(
            feed.run, stream, lambda df, _: batch_sizes.put(df.count()), str(tmp_path)
        )
        try:
            assert batch_sizes.get(timeout=120) == 2
            append_rows(3)
            assert batch_sizes.get(timeout=120) == 3
            spark.streams.active[0].processAllAvailable()
        finally:
            for query in spark.streams.active:
                query.stop()
        job.result(timeout=120)


def test_feed_reads_late_arriving_file_with_old_mtime(spark, tmp_path):
    feed = FileFeed(spark, f"{tmp_path}/inbox")
    batch_sizes = []
    for n_rows, mtime in ((2, time.time()), (3, time.time() - 400 * 86_400)):
        batch_dir = tmp_path / "inbox" / str(n_rows)
        spark.range(n_rows, numPartitions=1).write.parquet(str(batch_dir))
        os.utime(next(batch_dir.glob("part-*")), (mtime, mtime))
        feed.run(
            feed.read("id BIGINT"),
            lambda df, _: batch_sizes.append(df.count()),
            str(tmp_path),
        )
    assert batch_sizes == [2, 3]


def test_broadcast_check_uses_micro_batch_size(spark, tmp_path):
    feed = FileFeed(spark, f"{tmp_path}/inbox")
    broadcastable = []
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "50k"}):
        for n_rows in (10, 100_000):
            spark.range(n_rows).write.mode("append").parquet(feed.folder)
            stream = feed.read("id BIGINT")
            feed.run(
                stream,
                lambda df, _: broadcastable.append(is_broadcastable(df)),
                str(tmp_path),
            )
    assert broadcastable == [True, False]

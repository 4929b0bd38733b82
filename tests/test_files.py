"""Tests for reading and writing text files. The malformed lines are synthetic."""

from functools import partial

import pandas as pd
import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from pairlink import cli, schemas
from pairlink.plans import ingest
from pairlink.sources import delimited, lines
from pairlink.sources.tables import Tables
from tests.awkward_tables import EDGE_CASE_TEXTS, PAPER_LINES
from tests.support import configured

FIELDS = st.none() | st.text('a é;,"\\#\t\n\r\x00\ufeff', max_size=5)


@pytest.fixture
def file_of(tmp_path):
    def write(content):
        (tmp_path / "input").write_text(content)
        return str(tmp_path / "input")

    return write


@given(st.lists(st.tuples(FIELDS, FIELDS, FIELDS, FIELDS), min_size=40))
@example([(text,) * 4 for text in EDGE_CASE_TEXTS])
def test_papers_round_trip_through_delimited_file(spark, tmp_path_factory, texts):
    path = str(tmp_path_factory.mktemp("export") / "papers")
    rows = [(n - 3, None if n % 2 else -n, *fields) for n, fields in enumerate(texts)]
    delimited.write_papers(spark.createDataFrame(rows, schemas.PAPERS), path)
    expected = [tuple(None if value == "" else value for value in row) for row in rows]
    papers = delimited.read_papers(spark, path, multiline=True)
    assert sorted(papers.collect()) == expected


def test_reads_pair_files_with_and_without_labels(spark, file_of):
    labelled = delimited.read_pairs(spark, file_of("2,1,1\n03,2,0.0\n"))
    assert labelled.collect() == [(2, 1, 1), (3, 2, 0)]
    assert delimited.read_pairs(
        spark, file_of("2 1\n"), " ", labelled=False
    ).collect() == [(2, 1)]


def test_read_edges_skips_comments(spark, file_of):
    edges = delimited.read_edges(spark, file_of("# from\tto\n1\t2\n\n2\t1\n"))
    assert edges.collect() == [(1, 2), (2, 1)]


@pytest.mark.parametrize("content", ["1,2\n", "1,2,1,1\n", "1,x,1\n"])
def test_strict_readers_fail_on_malformed_line(spark, file_of, content):
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        delimited.read_pairs(spark, file_of(content)).collect()


@pytest.mark.parametrize("content", ["1;1995;a;b;c;d;e\n", "1;1995;a;b;c\n"])
def test_wrong_field_count_fails_when_selecting_column_subset(spark, file_of, content):
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        delimited.read_papers(spark, file_of(content)).select("abstract").collect()


def test_import_creates_table_and_quarantines_with_line_numbers(
    spark, file_of, tmp_path
):
    command = [
        "import",
        "train_pairs",
        file_of("1,2,1\n\n3,4,yes\r\n5,6,0\r\n"),
        str(tmp_path),
    ]
    cli.main(command)
    assert sorted(Tables(spark, str(tmp_path)).train_pairs.collect()) == [
        (1, 2, 1),
        (5, 6, 0),
    ]
    rejected = spark.read.parquet(f"{tmp_path}/train_pairs.rejected/quarantine")
    assert sorted(rejected.collect()) == [
        (2, "", "bad_shape"),
        (3, "3,4,yes", "bad_label"),
    ]
    with pytest.raises(FileExistsError):
        cli.main(command)


def test_ordered_file_round_trip_preserves_order_across_partitions(
    spark, tmp_path, as_if_large
):
    numbers = spark.range(600_000, 0, -1)
    output_dir = tmp_path / "ordered"
    delimited.write_ordered_file(
        numbers, col("id").cast("string"), ["id"], str(output_dir)
    )
    [file] = output_dir.glob("part-*")
    assert file.read_text() == "".join(f"{n}\n" for n in range(1, 600_001))
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "300k"}):
        numbered_lines = lines.read_lines(spark, str(output_dir))
        assert (
            numbered_lines.where("cast(line_id AS STRING) = raw_line").count()
            == 600_000
        )


def test_lines_are_numbered_across_files_in_file_name_order(spark, tmp_path):
    for name, content in {"b": "2\n3\n4", "a": "1\n", "c": "", "d": "5\n6\n"}.items():
        (tmp_path / name).write_text(content)
    single_task_conf = {
        "spark.sql.files.minPartitionNum": "1",
        "spark.sql.files.openCostInBytes": "0",
    }
    with configured(spark, single_task_conf):
        numbered_lines = lines.read_lines(spark, str(tmp_path)).collect()
    assert sorted(numbered_lines) == [(n, str(n)) for n in range(1, 7)]


def test_invalid_paper_lines_are_quarantined_with_raw_text(
    spark, awkward_dir, tmp_path
):
    results = ingest.read_paper_file(
        spark, awkward_dir, str(tmp_path / "out")
    ).collect()
    quarantine = pd.read_parquet(tmp_path / "out" / "quarantine")
    assert set(quarantine.itertuples(index=False)) == {
        (row.line_id, PAPER_LINES[row.line_id], row.status)
        for row in results
        if row.status != "ok"
    }
    papers = pd.read_parquet(tmp_path / "out" / "accepted").set_index("paper_id")
    assert sorted(papers.index) == [1, 1, 2, 3, 4, 7, 8, 2**63 - 1]
    assert list(papers.loc[2, "title":]) == [
        "a;b",
        'say "hi"',
        "back\\",
        "keep \\n \\x; this",
    ]


def test_edge_list_comments_and_blank_lines_are_not_quarantined(
    spark, awkward_dir, tmp_path
):
    ingest.read_network_file(spark, awkward_dir, str(tmp_path / "out"))
    quarantined = set(pd.read_parquet(tmp_path / "out" / "quarantine").raw_line)
    assert {"1\t2\t", "1 2"} <= quarantined and not {
        None,
        "",
        "# 1\t2",
        "1\t2",
    } & quarantined


def test_every_validated_pair_is_accepted_or_quarantined(spark, awkward_dir, tmp_path):
    validate = partial(ingest.validate_pairs, spark, awkward_dir, str(tmp_path / "out"))
    status_counts = {
        (row.split, row.status): row.n_rows for row in validate().collect()
    }
    accepted = pd.read_parquet(tmp_path / "out" / "accepted").assign(status="ok")
    stored = pd.concat([accepted, pd.read_parquet(tmp_path / "out" / "quarantine")])
    assert stored.groupby(["split", "status"]).size().to_dict() == status_counts
    with pytest.raises(FileExistsError):
        validate()

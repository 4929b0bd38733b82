"""End-to-end job tests, from input files to predictions."""

from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from pairlink import cli
from pairlink.operators import linking
from pairlink.plans import (
    evaluation,
    features_sql,
    inputs_sql,
    pairs_sql,
    prediction,
    training,
)
from pairlink.schemas import PAIR_KEY, PAIRS
from pairlink.sources.tables import Tables
from tests.brute_force import (
    FEATURES,
    query_examples,
    probabilities,
    roc_auc,
    fit_reference_model,
)
from tests.support import assert_same_rows, run_sql


def run_sql_with_empty_as_null(data_dir: str, sql: str) -> pd.DataFrame:
    """Run a query with empty titles and abstracts set to null, as after a text file round trip."""
    papers_sql = f"""
        SELECT * REPLACE (nullif(title, '') AS title, nullif(abstract, '') AS abstract)
        FROM '{data_dir}/papers.parquet'"""
    return run_sql(data_dir, f"WITH papers AS ({papers_sql}) FROM ({sql})").to_pandas()


def select_rows(table: pd.DataFrame, columns) -> list[tuple]:
    return list(table[list(columns)].itertuples(index=False, name=None))


def list_part_files(output_dir: Path) -> list[Path]:
    return sorted(output_dir.glob("part-*"))


def read_output_lines(output_dir: Path) -> list[str]:
    return [
        line
        for file in list_part_files(output_dir)
        for line in file.read_text().splitlines()
    ]


def assert_is_f1_curve(
    curve: pd.DataFrame, scores: np.ndarray, labels: pd.Series
) -> None:
    """Check counts exactly and thresholds within the tolerance of ten solver iterations."""
    curve = curve.sort_values("threshold", ascending=False)
    n_predicted = (curve.tp + curve.fp).to_numpy()
    assert (np.diff(n_predicted) > 0).all() and n_predicted[-1] == len(labels)
    assert set(curve.tp + curve.fn) == {labels.sum()}
    assert set(curve.fp + curve.tn) == {len(labels) - labels.sum()}
    np.testing.assert_allclose(
        curve.threshold, np.sort(scores)[::-1][n_predicted - 1], atol=0.005
    )
    np.testing.assert_allclose(curve.f1, 2 * curve.tp / (n_predicted + labels.sum()))


@pytest.mark.parametrize(
    ("job", "definition"),
    [
        (prediction.predict_links, features_sql.SHARED_EXAMPLES),
        (prediction.predict_links_per_side, features_sql.PER_SIDE_EXAMPLES),
    ],
    ids=["shared", "per_side"],
)
def test_labelled_job_scores_and_writes_every_test_pair(
    spark, data_dir, tmp_path, job, definition
):
    output_dir = tmp_path / "out"
    scored = job(spark, data_dir, str(output_dir)).toPandas()
    examples = run_sql_with_empty_as_null(data_dir, definition)
    train = examples.query("split == 'train'")
    test = examples.query("split == 'test'")
    columns = [*PAIR_KEY, "label", *FEATURES]
    reference_model = fit_reference_model(train, 0.3, 0.8)
    assert_same_rows(select_rows(scored, columns), select_rows(test, columns))
    np.testing.assert_allclose(
        scored.score, probabilities(scored, reference_model), atol=0.005
    )
    assert (scored.prediction == (scored.score > 0.5)).all()

    curves = dict(list(pd.read_parquet(output_dir / "f1_curves").groupby("split")))
    assert_is_f1_curve(
        curves["train"], probabilities(train, reference_model), train.label
    )
    assert_is_f1_curve(curves["test"], scored.score, scored.label)
    true_positives = scored.groupby("score").label.sum()[::-1].cumsum()
    assert (
        dict(zip(curves["test"].threshold, curves["test"].tp))
        == true_positives.to_dict()
    )

    output_lines = read_output_lines(output_dir / "predictions")
    predictions = sorted(select_rows(scored, [*PAIR_KEY, "prediction"]))
    if job is prediction.predict_links:
        assert sorted(output_lines) == sorted(
            ",".join(map(str, row)) for row in predictions
        )
    else:
        assert len(list_part_files(output_dir / "predictions")) == 1
        assert output_lines == [str(row[-1]) for row in predictions]


def test_candidate_job_needs_no_labels(spark, data_dir, tmp_path):
    scored = prediction.predict_candidate_links(
        spark, data_dir, str(tmp_path / "out")
    ).toPandas()
    train, candidates = (
        run_sql_with_empty_as_null(data_dir, f"WITH {cte} FROM examples").sort_values(
            list(PAIR_KEY)
        )
        for cte in (inputs_sql.TRAINING_EXAMPLES_CTE, inputs_sql.CANDIDATE_EXAMPLES_CTE)
    )
    scored = scored.sort_values(list(PAIR_KEY))
    assert select_rows(scored, PAIR_KEY) == select_rows(candidates, PAIR_KEY)
    expected = probabilities(candidates, fit_reference_model(train, 0.3, 0.8))
    np.testing.assert_allclose(scored.score, expected, atol=0.005)
    assert set(scored.prediction) == {0, 1}
    assert len(read_output_lines(tmp_path / "out" / "predictions")) == len(scored)


def test_trained_curves_cover_both_splits(spark, data_dir):
    curves = evaluation.trained_f1_curves(spark, data_dir).toPandas()
    examples = query_examples(data_dir, inputs_sql.LABELLED_EXAMPLES_CTE)
    reference_model = fit_reference_model(examples.query("split == 'train'"), 0.3, 0.8)
    for split, rows in examples.groupby("split"):
        assert_is_f1_curve(
            curves[curves.split == split],
            probabilities(rows, reference_model),
            rows.label,
        )


def test_network_accuracy_matches_converged_model(spark, data_dir):
    [report] = evaluation.evaluate_against_network(spark, data_dir).collect()
    candidates = query_examples(
        data_dir, inputs_sql.examples_cte(pairs_sql.LABELLED_CANDIDATES)
    )
    train = query_examples(data_dir, inputs_sql.TRAINING_EXAMPLES_CTE)
    scores = probabilities(candidates, fit_reference_model(train, 0.3, 0.8))
    n_borderline = (np.abs(scores - 0.5) < 1e-4).sum()
    assert (report.n_pairs, report.n_linked) == (
        len(candidates),
        candidates.label.sum(),
    )
    assert abs(report.n_predicted - (scores > 0.5).sum()) <= n_borderline
    assert (
        abs(report.n_correct - ((scores > 0.5) == candidates.label).sum())
        <= n_borderline
    )
    assert report.accuracy == report.n_correct / report.n_pairs


def test_mode_comparison_metrics_match_reported_models(spark, data_dir):
    comparison = evaluation.compare_vocabulary_modes(spark, data_dir)
    reports = {row.vocab_mode: row for row in comparison.collect()}
    queries = {
        "shared": features_sql.SHARED_EXAMPLES,
        "per_side": features_sql.PER_SIDE_EXAMPLES,
    }
    predictions = {}
    for mode, query in queries.items():
        examples = run_sql(data_dir, query).to_pandas()
        report = reports[mode]
        test = examples.query("split == 'test'").sort_values([*PAIR_KEY, "label"])
        scores = probabilities(test, report[1:5])
        reference_model = fit_reference_model(
            examples.query("split == 'train'"), 0.3, 0.8
        )
        np.testing.assert_allclose(
            scores, probabilities(test, reference_model), atol=0.005
        )
        predictions[mode], linked = scores > 0.5, test.label.to_numpy() == 1
    changed = predictions["shared"] != predictions["per_side"]
    for mode, predicted in predictions.items():
        report = reports[mode]
        assert (report.tp, report.tn) == (
            (predicted & linked).sum(),
            (~predicted & ~linked).sum(),
        )
        assert report.f1 == pytest.approx(
            2 * report.tp / (predicted.sum() + linked.sum())
        )
        assert report.best_f1 >= report.f1
        assert report.n_changed == changed.sum()
        assert report.n_changed_right == (changed & (predicted == linked)).sum()


def test_rich_features_outperform_year_diff_baseline_on_held_out_pairs(spark, data_dir):
    keys = [*PAIR_KEY, "label"]
    scored = (
        prediction.predict_links_rich_features(spark, data_dir)
        .toPandas()
        .sort_values(keys)
    )
    test = query_examples(data_dir, inputs_sql.LABELLED_EXAMPLES_CTE).query(
        "split == 'test'"
    )
    assert select_rows(scored, keys) == sorted(select_rows(test, keys))
    assert (
        scored.score.between(0, 1).all()
        and (scored.prediction == (scored.score > 0.5)).all()
    )
    assert (scored.groupby(list(PAIR_KEY)).score.nunique() == 1).all()
    assert roc_auc(scored.score, scored.label) > roc_auc(-test.year_diff, test.label)


def test_test_labels_do_not_affect_the_model(spark, small_dir):
    tables = Tables(spark, small_dir)
    flipped = tables.test_pairs.withColumn("label", 1 - col("label"))
    original_report, flipped_report = (
        linking.learn_and_predict(
            tables.papers, tables.train_pairs, test
        ).fit.model.report()
        for test in (tables.test_pairs, flipped)
    )
    assert original_report == pytest.approx(flipped_report)


@pytest.mark.parametrize(
    "job",
    [
        prediction.predict_links,
        prediction.predict_links_per_side,
        prediction.predict_candidate_links,
        prediction.score_candidates,
        prediction.write_prediction_file,
        training.train_link_model,
    ],
)
def test_existing_output_dir_raises_and_is_not_modified(
    spark, small_dir, tmp_path, job
):
    (tmp_path / "earlier").write_text("kept")
    with pytest.raises(FileExistsError):
        job(spark, small_dir, str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["earlier"]


@pytest.mark.parametrize("mode", linking.VOCAB_MODES)
def test_cli_predicts_and_evaluates_files_with_string_ids(
    spark, tmp_path, capsys, mode
):
    files = {
        "papers": (
            '7;1995;"Gauge; theory";A;J;gauge field\n'
            "007;2003;Strings;B;;string\n"
            "x;1995;Gauge;;;gauge\n"
        ),
        "train": "x,7,1\n7,x,1\n007,7,0\nx,007,0\n",
        "test": "x,7\nx,007\nx,missing\n",
    }
    for name, content in files.items():
        (tmp_path / name).write_text(content)
    paths = [str(tmp_path / name) for name in (*files, "out")]
    options = ["--unlabelled", "--id-type=string", "--min-df=1", f"--vocab-mode={mode}"]
    cli.main(["predict", *paths, *options])
    assert sorted(read_output_lines(tmp_path / "out" / "predictions")) == [
        "x,007,0.0",
        "x,7,1.0",
    ]

    (tmp_path / "network").write_text("# citing\tcited\nx\t7\nx\t7\n007\tx\n")
    cli.main(
        [
            "evaluate",
            f"{paths[-1]}/predictions",
            f"{tmp_path}/network",
            "--id-type=string",
        ]
    )
    assert "|1|0|0|1|1.0|" in capsys.readouterr().out.replace(" ", "")


def test_cli_accepts_custom_separators(spark, tmp_path):
    files = {
        "papers": "1|2000|a|||x\n2|2000|a|||x\n3|1990|b|||y\n",
        "train": "1 2 1\n2 1 1\n1 3 0\n3 2 0\n",
        "test": "1 2 1\n2 3 0\n",
    }
    for name, content in files.items():
        (tmp_path / name).write_text(content)
    paths = [str(tmp_path / name) for name in (*files, "out")]
    cli.main(["predict", *paths, "--paper-sep=|", "--pair-sep= "])
    assert sorted(read_output_lines(tmp_path / "out" / "predictions")) == [
        "1,2,1.0",
        "2,3,0.0",
    ]

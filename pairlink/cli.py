"""Command-line interface for processing text files and running jobs on Parquet tables."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from pairlink.operators.linking import SHARED, VOCAB_MODES, FeatureSettings
from pairlink.operators.model import DEFAULT_FIT, FitSettings
from pairlink.plans import (
    evaluation,
    features,
    graph,
    ingest,
    pairs,
    prediction,
    search,
    text,
    training,
)
from pairlink.session import build_session
from pairlink.sources import delimited
from pairlink.streaming import backfills

_JOB_MODULES = (
    ingest,
    pairs,
    text,
    features,
    training,
    prediction,
    evaluation,
    graph,
    search,
    backfills,
)


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions whose first parameters are ``(spark, data_dir)``, by name."""
    return {
        name: job
        for module in _JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job) and not name.startswith("_")
        if list(inspect.signature(job).parameters)[:2] == ["spark", "data_dir"]
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    arguments = _build_parser().parse_args(argv)
    arguments.command(arguments)


def _predict(arguments: argparse.Namespace) -> None:
    prediction.predict_from_files(
        build_session(),
        arguments.papers,
        arguments.train,
        arguments.test,
        arguments.output,
        labelled=not arguments.unlabelled,
        bare_file=arguments.bare_file,
        multiline=arguments.multiline,
        id_type=arguments.id_type,
        paper_sep=arguments.paper_sep,
        pair_sep=arguments.pair_sep,
        feature_settings=FeatureSettings(
            arguments.vocab_mode, arguments.vocab_size, arguments.min_df
        ),
        fit_settings=FitSettings(
            arguments.penalty, arguments.l1_share, arguments.max_iterations
        ),
    )


def _evaluate(arguments: argparse.Namespace) -> None:
    evaluation.evaluate_from_files(
        build_session(), arguments.predictions, arguments.network, arguments.id_type
    ).show()


def _import(arguments: argparse.Namespace) -> None:
    ingest.import_file(
        build_session(), arguments.table, arguments.path, arguments.data_dir
    ).show()


def _run(arguments: argparse.Namespace) -> None:
    job = get_jobs()[arguments.job]
    options = {name: vars(arguments)[name] for name in ("output", "model_folder")}
    options = {name: value for name, value in options.items() if value is not None}
    if unsupported := options.keys() - inspect.signature(job).parameters.keys():
        raise SystemExit(
            f"{arguments.job} takes no --{unsupported.pop().replace('_', '-')}"
        )
    result_df = job(build_session(), arguments.data_dir, **options)
    if arguments.result:
        result_df.write.parquet(arguments.result)
    else:
        result_df.show()


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in get_jobs().items():
        print(f"{name}\n    {inspect.getdoc(job).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "pairlink", description="Predict citation links with Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    predict = subparsers.add_parser(
        "predict", help="learn from text files and decide the test pairs"
    )
    predict.set_defaults(command=_predict)
    add = predict.add_argument
    add("papers", help="lines of id;year;title;authors;journal;abstract")
    add("train", help="lines of source,target,label")
    add(
        "test",
        help="lines of source,target,label, or of source,target with --unlabelled",
    )
    add("output", help="a folder that does not exist yet")
    add("--unlabelled", action="store_true", help="the test pairs have no labels")
    add(
        "--bare-file",
        action="store_true",
        help="write one ordered file of 0.0 and 1.0 lines",
    )
    add(
        "--multiline",
        action="store_true",
        help="quoted paper fields may hold line breaks",
    )
    add(
        "--paper-sep",
        default=delimited.PAPER_SEPARATOR,
        help="between the fields of a paper",
    )
    add(
        "--pair-sep",
        default=delimited.PAIR_SEPARATOR,
        help="between the fields of a pair",
    )
    add("--vocab-mode", choices=VOCAB_MODES, default=SHARED.vocab_mode)
    add("--vocab-size", type=int, default=SHARED.vocab_size)
    add("--min-df", type=int, default=SHARED.min_df)
    add("--penalty", type=float, default=DEFAULT_FIT.penalty)
    add("--l1-share", type=float, default=DEFAULT_FIT.l1_share)
    add("--max-iterations", type=int, default=DEFAULT_FIT.max_iterations)

    evaluate = subparsers.add_parser(
        "evaluate", help="judge predictions by the true network"
    )
    evaluate.set_defaults(command=_evaluate)
    evaluate.add_argument("predictions", help="lines of source,target,prediction")
    evaluate.add_argument(
        "network", help="lines of source, tab, target; '#' starts a comment"
    )

    for subparser in (predict, evaluate):
        subparser.add_argument(
            "--id-type", choices=("bigint", "string"), default="bigint"
        )

    load = subparsers.add_parser(
        "import", help="make text files a table, setting bad lines aside"
    )
    load.set_defaults(command=_import)
    load.add_argument("table", choices=ingest.FILE_TABLES)
    load.add_argument("path", help="a text file, or a folder of them")
    load.add_argument(
        "data_dir", help="the folder of tables, which must not have that one yet"
    )

    run = subparsers.add_parser("run", help="run one job on a folder of Parquet tables")
    run.set_defaults(command=_run)
    add = run.add_argument
    add(
        "job",
        choices=get_jobs(),
        metavar="job",
        help="one of the names that 'jobs' lists",
    )
    add("data_dir", help="the folder of tables")
    add("--output", help="where the job keeps what it stores")
    add("--model-folder", help="a folder written by train_link_model")
    add(
        "--result",
        help="write the returned rows here as Parquet instead of showing the first 20",
    )

    subparsers.add_parser("jobs", help="list the jobs").set_defaults(command=_list_jobs)
    return parser

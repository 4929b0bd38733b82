"""Run one corpus job on a data folder and write its report as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from pairlink.llm import jobs
from pairlink.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected job."""
    jobs_by_name = {
        name: job
        for name, job in inspect.getmembers(jobs, inspect.isfunction)
        if job.__module__ == jobs.__name__ and not name.startswith("_")
    }
    parser = argparse.ArgumentParser("pairlink.llm", description=__doc__)
    parser.add_argument("job", choices=jobs_by_name)
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("result", help="a folder that does not exist yet")
    arguments = parser.parse_args(argv)
    jobs_by_name[arguments.job](build_session(), arguments.data_dir).write.parquet(
        arguments.result
    )


if __name__ == "__main__":
    main()

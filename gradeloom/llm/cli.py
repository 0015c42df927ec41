"""Run a corpus job on a folder of Parquet tables, and write its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from gradeloom.catalog import discover_jobs
from gradeloom.llm import jobs
from gradeloom.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified on the command line."""
    parser = argparse.ArgumentParser(prog="gradeloom.llm", description=__doc__)
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in discover_jobs(jobs).items():
        doc = inspect.getdoc(job)
        summary = doc.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=doc)
        subparser.add_argument("data_dir", help="the folder that holds <table>.parquet")
        subparser.add_argument(
            "out_dir", help="a folder for the result, which must not exist yet"
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        subparser.set_defaults(job=job)
    options = parser.parse_args(argv)
    options.job(build_session(options.master), options.data_dir).write.parquet(
        options.out_dir
    )

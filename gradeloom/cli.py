"""Run a grading job on a folder of Parquet tables."""

import argparse
import inspect
from collections.abc import Sequence
from datetime import datetime
from pathlib import Path

from gradeloom.catalog import JOBS
from gradeloom.policy import Policy
from gradeloom.session import build_session
from gradeloom.sinks.stored_table import overwrite_table
from gradeloom.workspace import resolve_output_dir


def _read_policy(path: str) -> Policy:
    return Policy.from_json(Path(path).read_text(encoding="utf-8"))


_TIME_OPTION = {"type": datetime.fromisoformat, "metavar": "TIME"}
_COUNT_OPTION = {"type": int, "metavar": "N"}

# argparse settings for each job option. A subcommand exposes only the options its job accepts.
_OPTIONS = {
    "policy": {
        "type": _read_policy,
        "metavar": "FILE",
        "help": "the term's conventions, as JSON",
    },
    "folders": {"metavar": "DIR", "help": "read uploads from DIR/<course_id>/"},
    "attendance_sheets": {
        "metavar": "DIR",
        "help": "read filled-in forms from DIR/<course_id>/",
    },
    "run_at": _TIME_OPTION | {"help": "the time that names the output"},
    "first_run_before": _TIME_OPTION
    | {"help": "let a first run take the files older than this"},
    "late_from": _TIME_OPTION | {"help": "when the grades were published"},
    "files_per_batch": _COUNT_OPTION | {"help": "the most input files in one batch"},
    "take_corrections": {
        "action": "store_true",
        "help": "let a later upload replace a known file",
    },
    "graces": _COUNT_OPTION | {"nargs": "+", "help": "grace periods in seconds"},
    "percentiles": _COUNT_OPTION
    | {"nargs": "+", "help": "the percentiles to estimate"},
    "window_minutes": _COUNT_OPTION | {"help": "the length of a window"},
    "gap_minutes": _COUNT_OPTION | {"help": "the longest pause within a session"},
    "bins": _COUNT_OPTION | {"help": "the number of bins"},
    "groups": _COUNT_OPTION | {"help": "the most groups to form"},
    "size": _COUNT_OPTION | {"help": "how many attempts to draw per course and reason"},
    "seed": _COUNT_OPTION | {"help": "the random seed"},
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(prog="gradeloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.add_argument("data_dir", help="the folder that holds <table>.parquet")
        subparser.add_argument("--out-dir", metavar="DIR", help="where the results go")
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        for option in inspect.getfullargspec(job).kwonlyargs:
            if option in _OPTIONS:
                flag = "--" + option.replace("_", "-")
                subparser.add_argument(
                    flag, default=argparse.SUPPRESS, **_OPTIONS[option]
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and write its result to the table ``<out-dir>/results/<job>``."""
    options = vars(build_parser().parse_args(argv))
    name = options.pop("job")
    data_dir = options.pop("data_dir")
    spark = build_session(options.pop("master"))
    out_dir = resolve_output_dir(spark, options.pop("out_dir"))
    if "out_dir" in inspect.signature(JOBS[name]).parameters:
        options["out_dir"] = out_dir
    result_df = overwrite_table(
        JOBS[name](spark, data_dir, **options), out_dir, f"results/{name}"
    )
    result_df.show()
    print(f"{result_df.count()} rows in {out_dir}/results/{name}")

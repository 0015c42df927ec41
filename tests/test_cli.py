"""Test the CLI and the job list in the README."""

from pathlib import Path

import pytest

from gradeloom import CourseTables, cli
from gradeloom.catalog import JOBS


def test_settings_csv_allows_missing_columns_but_rejects_unknown_columns(
    spark, tmp_path
):
    (tmp_path / "courses.csv").write_text("course_id,enforce_version\n7,false\n")
    (course,) = CourseTables(spark, str(tmp_path)).courses.collect()
    assert (course.course_id, course.enforce_version, course.grace_seconds) == (
        7,
        False,
        None,
    )
    (tmp_path / "courses.csv").write_text("course_id,grace\n7,300\n")
    with pytest.raises(ValueError, match="grace"):
        CourseTables(spark, str(tmp_path)).courses.collect()


def test_job_rejects_options_of_other_jobs():
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(["class_list", "data", "--bins", "3"])


def test_help_and_readme_list_every_job():
    usage = cli.build_parser().format_help()
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [
        name for name in JOBS if name not in usage or f"`{name}`" not in readme
    ] == []

"""Test the example course's results and output files against manually calculated values."""

import json

import pytest
from gradeloom.plans import prerelease, rosters
from tests.support.example_course import make_email, make_example_course
from tests.support.tables import select_sorted, collect_rows, write_tables

LATE = "Submit after deadline"
TUESDAY = "quiz_exports/2.10.1.xlsx"
MONDAY = "quiz_exports/1.9.1.xlsx"


@pytest.fixture(scope="module")
def enforced(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("enforced"), **make_example_course())


def collect_points_by_user(grades_df) -> dict:
    return {
        row["user_id"]: row["points"]
        for row in collect_rows(grades_df)
        if row["points"] is not None
    }


def test_problem_with_only_late_submissions_is_excluded_from_denominator(
    spark, enforced
):
    actual = collect_rows(prerelease.uncounted_problems(spark, enforced))
    columns = ("path", "problem_id", "submitters", "counted_problems")
    assert select_sorted(actual, *columns) == [(TUESDAY, "13", 1, 2)]


def test_writes_invite_file(spark, enforced, tmp_path):
    rosters.build_invites(spark, enforced, out_dir=tmp_path)
    separator = "-" * 24
    assert (tmp_path / "invites" / "1" / "invites.txt").read_text() == "".join(
        f"\n\n{separator}\nCRS101 2022F - QUIZ {slot}\n\n{separator}\n{', '.join(map(make_email, invitees))}\n\n"
        for slot, invitees in (("2.10", "abcd"), ("2.9", "e"))
    )


def test_writes_attendance_sheet_files(spark, enforced, tmp_path):
    rosters.build_attendance_sheets(spark, enforced, out_dir=tmp_path)
    sheets = sorted((tmp_path / "attendance_sheets" / "1").iterdir())
    assert [sheet.name for sheet in sheets] == [
        "PRA0101.csv",
        "PRA0102.csv",
        "PRA0103.csv",
    ]
    assert sheets[2].read_text().splitlines() == [
        "Email,Login,StudentNum,Practical,Present?,Time out,Comments",
        "e@example.edu,e,1000000007,PRA0103,,,",
        ",,1000000008,PRA0103,,,",
    ]

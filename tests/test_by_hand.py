"""Test jobs on the example course against manually calculated expected rows."""

from datetime import datetime
from math import sqrt

import pytest

from gradeloom.catalog import JOBS
from tests.support.example_course import make_email, make_example_course_with_homework
from tests.support.tables import select_sorted, collect_rows, write_tables

A, B, C, D, E, X = map(make_email, "abcdex")
TUESDAY = "quiz_exports/2.10.1.xlsx"
MONDAY = "quiz_exports/1.9.1.xlsx"
SECOND_VERSION_PATH = "quiz_exports/2.10.2.xlsx"
LATE = "Submit after deadline"
ABSENT = "Attendance"
MISMATCH = "Quiz version mismatch"


@pytest.fixture
def tables():
    return make_example_course_with_homework()


@pytest.fixture
def check(spark, tmp_path, tables):
    def assert_job_output(job: str, columns: str, *expected: tuple) -> None:
        result_df = JOBS[job](spark, write_tables(tmp_path / job, **tables))
        actual = select_sorted(collect_rows(result_df), *columns.split())
        expected_approx = [
            [pytest.approx(v) if isinstance(v, float) else v for v in row]
            for row in expected
        ]
        assert list(map(list, actual)) == expected_approx

    return assert_job_output


@pytest.fixture
def two_versions(tables):
    """Set up students c and d as present, with high scores on a second quiz version."""
    tables["attendance"][2]["present_raw"] = "Y"
    base_attempt = tables["quiz_attempts"][0] | {"path": SECOND_VERSION_PATH}
    tables["quiz_attempts"].append(base_attempt | {"email": C, "score_raw": "90%"})
    tables["quiz_attempts"].append(
        base_attempt | {"email": D, "score_raw": "100%", "row_no": 1}
    )


def test_grade_history_and_term_totals(check):
    first_run_at = datetime(2022, 11, 1)
    second_run_at = datetime(2022, 11, 2)
    check(
        "grade_history",
        "row_no run_id old_points new_points action valid_from valid_to",
        (2, 1, None, 15.0, "inserted", first_run_at, None),
        (3, 1, None, 8.75, "inserted", first_run_at, second_run_at),
        (3, 2, 8.75, None, "erased", second_run_at, None),
        (4, 1, 4.0, None, "erased", first_run_at, None),
        (5, 2, None, 20.0, "inserted", second_run_at, None),
    )
    ungraded = (0, 2, 0.0, 0.0, None)
    check(
        "term_totals",
        "user_id graded missing earned possible fraction",
        *(("a", 2, 0, 22.5, 30.0, 0.75), ("b", 1, 1, 6.0, 10.0, 0.6), ("c", *ungraded)),
        *(("d", 1, 1, 20.0, 20.0, 1.0), ("e", *ungraded), ("f", *ungraded)),
    )


def test_grade_changes_preview(check, tables):
    tables["gradebook"][2]["cells"][0], tables["gradebook"][3]["cells"][0] = "9", "EX"
    check(
        "grade_changes",
        "user_id old_points new_points effect",
        *(
            ("a", 9.0, 7.5, "lowered"),
            ("b", None, 6.0, "replaced_text"),
            ("c", None, None, "none"),
        ),
        *(
            ("d", None, None, "none"),
            ("e", 7.0, None, "erased"),
            ("f", None, None, "none"),
        ),
    )


def test_prerelease_checks(check, tables):
    tables["attendance"][0]["time_out_raw"] = "22:40"
    tables["roster"].append(
        tables["roster"][0] | {"row_no": 9, "email": make_email("a2")}
    )
    tables["quiz_attempts"][9]["score_raw"] = "90%"
    check(
        "suspect_sign_outs",
        "email path seconds_into_slot finding",
        (A, MONDAY, 49_200, "after_slot"),
        (A, TUESDAY, 45_600, "twelve_hours_off"),
        (B, MONDAY, 5400, "after_slot"),
    )
    check(
        "conflicting_import_lines",
        "user_id lines blank_lines highest",
        ("a", 2, 1, 9.0),
    )
    check(
        "early_attempt_impact",
        "email old_total new_total effect",
        (A, 0.9, 2.5 / 3, "lowered"),
    )


MISSING_FILES_REPORT = (
    "missing_quiz_files",
    "slot version finding students without_total rejected_files",
)


def test_reports_missing_quiz_file(check):
    check(*MISSING_FILES_REPORT, ("2.10", "2", "missing", 1, 1, 0))


def test_reports_rejected_file_with_student_graded_in_another_slot(
    check, tables, two_versions
):
    tables["quiz_attempts"][0]["score_raw"] = "n/a"
    del tables["quiz_attempts"][10]
    check(*MISSING_FILES_REPORT, ("2.10", "1", "rejected", 2, 1, 1))


def test_reports_non_numeric_day_only_when_student_has_no_total(check, tables):
    for row in tables["timetable"]:
        row["day_raw"] = "Tuesday"
    check(*MISSING_FILES_REPORT, ("T.10", "2", "unresolved", 1, 1, 0))

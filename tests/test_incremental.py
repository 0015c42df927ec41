"""Test incremental jobs that resume from stored results: interruptions, restarts and reruns."""

from datetime import datetime

import pytest
from gradeloom.plans import incremental, rosters
from tests.support.example_course import make_example_course
from tests.support.odd_records import generate_edge_case_records
from tests.support.tables import (
    select_sorted,
    run_duckdb_query,
    collect_rows,
    read_stored_rows,
    write_tables,
)


def get_file_key(record: dict) -> tuple:
    return record["course_id"], record["path"]


@pytest.fixture(scope="module")
def arrivals(odd_dir) -> dict:
    sql = "SELECT course_id, path, max(received_at) AS arrival FROM quiz_attempts GROUP BY ALL"
    return {
        get_file_key(file): file["arrival"] for file in run_duckdb_query(odd_dir, sql)
    }


def test_corrected_file_is_rescored_only_when_corrections_are_enabled(spark, tmp_path):
    malformed = make_example_course()
    corrected = make_example_course()
    malformed["quiz_attempts"][0]["score_raw"] = "n/a"
    corrected["quiz_attempts"][0]["received_at"] = datetime(2022, 10, 25)
    run_summaries = []
    for n, (tables, take_corrections) in enumerate(
        [(malformed, False), (corrected, False), (corrected, True)]
    ):
        summary_df = incremental.resume_quiz_grading(
            spark,
            write_tables(tmp_path / str(n), **tables),
            out_dir=tmp_path,
            first_run_before=None,
            take_corrections=take_corrections,
        )
        run_summaries.append(
            select_sorted(collect_rows(summary_df), "run_no", "status", "sittings")
        )
    assert (
        run_summaries[0] == run_summaries[1] == [(1, "rejected", 0), (1, "scored", 2)]
    )
    assert run_summaries[2] == [(1, "scored", 2), (3, "scored", 3)]


def test_attendance_sheet_refresh_is_idempotent(spark, odd_dir, tmp_path):
    rosters.refresh_attendance_sheets(spark, odd_dir, out_dir=tmp_path)
    first_run = read_stored_rows(spark, tmp_path / "attendance")
    data_dir = write_tables(
        tmp_path / "in", **generate_edge_case_records() | {"attendance": first_run}
    )
    second_run = collect_rows(rosters.refresh_attendance_sheets(spark, data_dir))

    columns = (
        "course_id",
        "sheet",
        "row_no",
        "email",
        "present_raw",
        "time_out_raw",
        "comments",
    )
    assert select_sorted(second_run, *columns) == select_sorted(first_run, *columns)
    assert "added" in {row["action"] for row in first_run} - {
        row["action"] for row in second_run
    }

"""Test returned attendance sheets, mixed sources and corrected uploads.

Expected results are calculated manually. The malformed files are synthetic.
"""

import pytest

from gradeloom.plans import intake, rosters
from tests.support.example_course import (
    make_email,
    make_example_course,
    make_example_course_with_homework,
)
from tests.support.files import make_csv, make_upload, make_workbook
from tests.support.tables import (
    select_sorted,
    collect_rows,
    read_stored_rows,
    write_tables,
)
from tests.test_from_files import to_sheet_rows

TUESDAY = "quiz_exports/2.10.1.xlsx"
MONDAY = "quiz_exports/1.9.1.xlsx"
EXPORT_PATH = "score_exports/each.csv"
FORM_HEADERS = ["Email", "StudentNum", "Present?", "Time out"]


def make_example_files(tables: dict | None = None) -> dict[str, bytes]:
    tables = tables or make_example_course_with_homework()
    cells = [[column["header"] for column in tables["gradebook_columns"]]]
    cells += [row["cells"] for row in tables["gradebook"]]
    identities = to_sheet_rows(tables["gradebook"], "gradebook")
    files = {
        "gradebook.csv": make_csv(
            [identity + grades for identity, grades in zip(identities, cells)]
        ),
        "roster.csv": make_csv(to_sheet_rows(tables["roster"], "roster")),
        "timetable.csv": make_csv(
            to_sheet_rows(tables["timetable"], "timetable"), "\t"
        ),
        "attendance.xlsx": make_workbook(
            {"All": to_sheet_rows(tables["attendance"], "attendance")}
        ),
        EXPORT_PATH: make_csv(to_sheet_rows(tables["problem_scores"], "per_problem")),
    }
    for path in (TUESDAY, MONDAY):
        attempts = [
            attempt for attempt in tables["quiz_attempts"] if attempt["path"] == path
        ]
        files[path] = make_workbook({"Sheet": to_sheet_rows(attempts, "quiz")})
    return files


def make_uploads(course_id: int, files: dict[str, bytes | None]) -> list[dict]:
    return [
        make_upload(course_id, *file) for file in files.items() if file[1] is not None
    ]


def courses(*course_ids: int) -> list[dict]:
    return [
        make_example_course()["courses"][0] | {"course_id": course_id}
        for course_id in course_ids
    ]


def collect_points_by_user(grades_df) -> dict:
    return {
        row["user_id"]: row["points"]
        for row in collect_rows(grades_df)
        if row["points"] is not None
    }


def test_attendance_sheets_are_unioned_by_name_from_table_or_folders(spark, tmp_path):
    files = {
        "attendance/A (1).csv": b"\xef\xbb\xbfTime out,Present?,x,StudentNum,Email\r\n"
        b'9:40, Y,1,4.1E+09,"a\nb"\r\n\r\n,,,,\r\n,no,,17\r\n',
        "attendance/B.csv": b"Email;StudentNum;Present?;Time out\n",
        "attendance/C.csv": b"",
    }
    files |= dict.fromkeys(
        ["attendance/.csv", "attendance/old/A.csv", "attendance/D.CSV"], b""
    )
    data_dir = write_tables(tmp_path / "in", attendance_files=make_uploads(1, files))
    for path, content in files.items():
        (tmp_path / "term" / "1" / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "term" / "1" / path).write_bytes(content)

    for folders in (None, str(tmp_path / "term")):
        attendance_df = intake.read_attendance_sheet_files(
            spark, data_dir, folders=folders, out_dir=tmp_path
        )
        assert select_sorted(
            collect_rows(attendance_df),
            "sheet",
            "row_no",
            "email",
            "student_num",
            "present_raw",
        ) == [
            ("A (1)", 0, "a\nb", None, " Y"),
            ("A (1)", 1, None, None, None),
            ("A (1)", 2, None, 17, "no"),
        ]
        assert select_sorted(
            read_stored_rows(spark, tmp_path / "quarantined_files"), "path", "reason"
        ) == [
            ("attendance/B.csv", "missing_header"),
            ("attendance/C.csv", "unreadable"),
        ]


def test_returned_sheets_are_reconciled_with_issued_sheets(spark, tmp_path):
    rows = [
        [make_email("a"), 1_000_000_009, "Y"],
        [make_email("b"), "01000000002"],
        [make_email("c")],
        [None, 5],
    ]
    sheets = {
        "attendance/PRA0101.csv": make_csv([FORM_HEADERS, *rows, rows[1]]),
        "attendance/PRA0102.csv": make_csv([FORM_HEADERS]),
        "attendance/Extra.csv": make_csv([FORM_HEADERS, [make_email("x")]]),
        "attendance/Torn.csv": b"",
    }
    uploads = make_uploads(1, sheets) + make_uploads(2, sheets)
    data_dir = write_tables(tmp_path, attendance_files=uploads, **make_example_course())

    result_df = rosters.reconcile_returned_sheets(spark, data_dir)

    assert select_sorted(collect_rows(result_df), *result_df.columns) == [
        (1, "Extra", "not_issued", 0, 1, 1, 0, 0, 0),
        (1, "PRA0101", "filled", 2, 5, 1, 0, 0, 1),
        (1, "PRA0102", "unmarked", 2, 0, 0, 2, 1, 0),
        (1, "PRA0103", "not_returned", 2, 0, 0, 1, 1, 0),
        (1, "Torn", "unusable", 0, 0, 0, 0, 0, 0),
    ]

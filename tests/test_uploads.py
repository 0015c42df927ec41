"""Tests for reading uploaded files. All files, including the corrupt ones, are synthetic."""

from datetime import time

from gradeloom import Policy
from gradeloom.plans import intake
from gradeloom.sources.decoding import read_workbook_sheets
from tests.support.files import (
    RawCell,
    make_zip_archive,
    make_csv,
    make_upload,
    make_workbook,
)
from tests.support.tables import (
    select_sorted,
    collect_rows,
    read_stored_rows,
    write_tables,
)

ROSTER_CSV = b"Login,Email,Student Number\nu1,a@example.edu,1\n"
QUIZ_HEADERS = [
    *("Student Email", "Problem ID", "% Score", "Submitted Time"),
    *("Problem Title", "Student Name", "Assignment Title"),
]
QUIZ_WORKBOOK = make_workbook(
    {"Attempts": [QUIZ_HEADERS, ["a@example.edu"]], "Other": [["x"], ["y"], ["z"]]}
)
SPLIT_HEADER_SHEETS = {
    "A": [["Email", "StudentNum"], ["a", 1]],
    "B": [["Present?", "Time out"], ["Y"]],
}
BLANK_FIRST_SHEET_WORKBOOK = make_workbook({"A": [], "B": [QUIZ_HEADERS]})
MIXED_LAYOUT_CSV = b"Problem ID,SID,Login,Total Score,Max Points\n"

# Each case is (path, content, expected kind, expected status, expected data row count).
FILE_CASES = [
    ("roster.csv", ROSTER_CSV + b"\n\n,,\n", "roster", "ok", 2),
    ("roster.csv", b"Login,Email,Student Number", "roster", "ok", 0),
    ("roster.csv", b"", "roster", "unreadable", None),
    ("roster.csv", ROSTER_CSV.decode().encode("utf-16"), "roster", "unreadable", None),
    ("roster.csv", ROSTER_CSV + b"caf\xe9,,\n", "roster", "unreadable", None),
    (
        "roster.csv",
        ROSTER_CSV.replace(b"Email", b"email"),
        "roster",
        "missing_header",
        None,
    ),
    ("roster.csv", b"\xef\xbb\xbf", "roster", "missing_header", None),
    ("Roster.csv", ROSTER_CSV, "other", "ignored", None),
    ("quiz_exports/notes + 100%.txt", b"", "other", "ignored", None),
    ("timetable.csv", b"Section,Day,Time\n", "timetable", "missing_header", None),
    ("quiz_exports/any name + é #1.xlsx", QUIZ_WORKBOOK, "quiz", "ok", 1),
    ("quiz_exports/_old.xlsx", QUIZ_WORKBOOK, "quiz", "ok", 1),
    ("quiz_exports/cut.xlsx", QUIZ_WORKBOOK[:-30], "quiz", "unreadable", None),
    (
        "quiz_exports/hole.xlsx",
        QUIZ_WORKBOOK[:80] + bytes(20) + QUIZ_WORKBOOK[100:],
        "quiz",
        "unreadable",
        None,
    ),
    ("quiz_exports/~$lock.xlsx", b"\x05staff", "quiz", "unreadable", None),
    (
        "quiz_exports/zip.xlsx",
        make_zip_archive({"a.txt": "text"}),
        "quiz",
        "unreadable",
        None,
    ),
    (
        "quiz_exports/blank.xlsx",
        BLANK_FIRST_SHEET_WORKBOOK,
        "quiz",
        "missing_header",
        None,
    ),
    ("attendance.xlsx", make_workbook(SPLIT_HEADER_SHEETS), "attendance", "ok", 2),
    ("score_exports/poll.csv", b"Name,Answer\nA,B\n", "scores", "missing_header", None),
    ("score_exports/x.csv", MIXED_LAYOUT_CSV, "scores", "missing_header", None),
]


def write_uploaded_files(data_dir, files: dict[str, bytes]) -> str:
    return write_tables(
        data_dir, course_files=[make_upload(1, *file) for file in files.items()]
    )


def assert_file_validation_results(spark, validation_df, out_dir):
    columns = ("course_id", "path", "size_bytes", "kind", "status", "data_rows")
    expected = [
        (n, path, len(content), *result)
        for n, (path, content, *result) in enumerate(FILE_CASES)
    ]
    assert select_sorted(collect_rows(validation_df), *columns) == expected
    assert select_sorted(
        read_stored_rows(spark, out_dir / "quarantined_files"), "course_id", "reason"
    ) == [
        (n, status) for n, *_, status, _ in expected if status not in ("ok", "ignored")
    ]


def test_classifies_and_validates_files_from_table(spark, tmp_path):
    files = [
        make_upload(n, path, content)
        for n, (path, content, *_) in enumerate(FILE_CASES)
    ]
    data_dir = write_tables(tmp_path / "in", course_files=files)
    validation_df = intake.check_course_files(spark, data_dir, out_dir=tmp_path)
    assert_file_validation_results(spark, validation_df, tmp_path)


def test_classifies_and_validates_files_from_course_directories(spark, tmp_path):
    root = tmp_path / "all courses+"
    for n, (path, content, *_) in [*enumerate(FILE_CASES), ("archive", FILE_CASES[0])]:
        (root / str(n) / path).parent.mkdir(parents=True)
        (root / str(n) / path).write_bytes(content)
    validation_df = intake.check_course_files(
        spark, "unused", folders=str(root), out_dir=tmp_path
    )
    assert_file_validation_results(spark, validation_df, tmp_path)


def test_gradebook_preserves_order_whitespace_and_custom_columns(spark, tmp_path):
    content = (
        "\N{BYTE ORDER MARK}"
        'ID,"Quiz, 1 (123456)",Student,,SIS User ID,SIS Login ID,Section,Integration ID,ID\r\n'
        ",,,,,,,,\r\n"
        "\r\n"
        ",10,    Points Possible\r\n"
        '7,EX,"Lee, ""Al""\r\nJr",note,u1,l1,S,4100000009.0,8,beyond\r\n'
    )
    data_dir = write_uploaded_files(tmp_path, {"gradebook.csv": content.encode()})
    rows = collect_rows(intake.read_gradebook_files(spark, data_dir))
    assert select_sorted(
        rows, "row_no", "is_student", "student", "id", "integration_id", "cells"
    ) == [
        (0, False, None, None, None, [None, None, None]),
        (1, False, "    Points Possible", None, None, ["10", None, None]),
        (2, True, 'Lee, "Al"\r\nJr', "7", 4100000009.0, ["EX", "note", "8"]),
    ]
    assert all(row["headers"] == ["Quiz, 1 (123456)", None, "ID"] for row in rows)


def test_roster_rows_are_numbered_across_blocks_with_custom_login_header(
    spark, tmp_path
):
    input_rows = [
        [str(n) if n % 2 else f"{n}.0", f" U{n}", "x" * 200_000 * (n == 3)]
        for n in range(30)
    ]
    content = make_csv([["Student Number", "NetID", "Email"], *input_rows])
    data_dir = write_uploaded_files(tmp_path, {"roster.csv": content})
    rows = collect_rows(
        intake.read_roster_files(spark, data_dir, policy=Policy(login_header="NetID"))
    )
    assert select_sorted(rows, "row_no", "student_num", "user_id", "email") == [
        (n, n if n % 2 else None, login, email or None)
        for n, (_, login, email) in enumerate(input_rows)
    ]


def test_timetable_is_split_on_tabs_only(spark, tmp_path):
    content = b"Time\tRoom\tSection\tDay\n9:00 AM\t1\tPRA0101, north\t\n"
    rows = collect_rows(
        intake.read_timetable_files(
            spark, write_uploaded_files(tmp_path, {"timetable.csv": content})
        )
    )
    assert select_sorted(rows, "section_raw", "day_raw", "time_raw") == [
        ("PRA0101, north", None, "9:00 AM")
    ]


def test_attendance_sheets_are_unioned_by_column_name(spark, tmp_path):
    sheets = {
        "PRA0102": [
            ["Email", "StudentNum", "Present?", "Time out", "Comments"],
            ["a@example.edu", 4100000001.0, True, time(10, 30), " two\r\nlines "],
            [],
            ["", None, ""],
            [None, "17", 1, "9:40", None, "beyond"],
        ],
        "Empty": [],
        "R&D": [["Present?", "StudentNum"], [False, 2.5]],
    }
    data_dir = write_uploaded_files(
        tmp_path, {"attendance.xlsx": make_workbook(sheets)}
    )
    rows = collect_rows(intake.read_attendance_workbooks(spark, data_dir))
    value_columns = ("email", "student_num", "present_raw", "time_out_raw", "comments")
    assert select_sorted(rows, "sheet", "row_no", *value_columns) == [
        (
            "PRA0102",
            0,
            "a@example.edu",
            4100000001,
            "TRUE",
            "10:30:00",
            " two\r\nlines ",
        ),
        ("PRA0102", 1, None, 17, "1", "9:40", None),
        ("R&D", 0, None, None, "FALSE", None, None),
    ]


def test_score_exports_parse_identically_from_csv_and_xlsx(spark, tmp_path):
    totals = [
        ["Max Points", "Login", "SID", "Total Score"],
        [40, "u1", 41, -2.5],
        [40, None, 42, "EX"],
    ]
    answers = [
        ["SID", "% Score", "Problem ID", "Student Email"],
        [41, "50%", 7, "a@example.edu"],
    ]
    files = {}
    for name, cells in {"totals": totals, "answers": answers}.items():
        files[f"score_exports/{name}.csv"] = make_csv(cells)
        files[f"score_exports/{name}.xlsx"] = make_workbook(
            {"First": cells, "Second": [["x"]]}
        )
        files[f"score_exports/{name} inline.xlsx"] = make_workbook(
            {"First": cells}, inline=True
        )
    scores_df = intake.read_score_exports(spark, write_uploaded_files(tmp_path, files))
    assert select_sorted(collect_rows(scores_df), *scores_df.columns[2:]) == (
        3 * [(0, "per_problem", "a@example.edu", "7", "50%", None, None, None, None)]
        + 3 * [(0, "totals", None, None, None, "41", "u1", -2.5, 40.0)]
        + 3 * [(1, "totals", None, None, None, "42", None, None, 40.0)]
    )


def test_workbook_cells_read_as_text():
    cells = {
        "><v>4.100000001E9</v>": "4100000001",
        "><v>123456789012345678</v>": "123456789012345678",
        's="1"><v>0.4374999</v>': "10:30:00",
        's="2"><v>0.75</v>': "18:00:00",
        's="3"><v>0.75</v>': "0.75",
        't="str"><f>A1</f><v> result</v>': " result",
        't="inlineStr"><is><t>word</t><rPh><t>hint</t></rPh></is>': "word",
        's="1">': None,
    }
    content = make_workbook({"Sheet": [list(map(RawCell, cells))]})
    sheets = {
        name: list(rows)
        for name, rows in read_workbook_sheets(content, all_sheets=False)
    }
    assert sheets == {"Sheet": [list(cells.values())]}


def test_file_stays_quarantined_until_read_successfully(spark, tmp_path):
    corrupt_dir = write_uploaded_files(
        tmp_path / "broken", {"roster.csv": b"", "quiz_exports/a.xlsx": b""}
    )
    fixed_dir = write_uploaded_files(
        tmp_path / "mended", {"roster.csv": b"", "quiz_exports/a.xlsx": QUIZ_WORKBOOK}
    )
    intake.check_course_files(spark, corrupt_dir, out_dir=tmp_path)
    intake.read_quiz_workbooks(spark, fixed_dir, out_dir=tmp_path)
    assert select_sorted(
        read_stored_rows(spark, tmp_path / "quarantined_files"), "path"
    ) == [("roster.csv",)]

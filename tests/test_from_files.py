"""Test that file-based workflows match the reference SQL run on the same records."""

import csv
import math
from collections import defaultdict

import pytest

from gradeloom.plans import intake
from gradeloom.policy import DEFAULT_POLICY
from gradeloom.sources.layouts import build_layouts
from tests.support.files import make_csv, make_upload, make_workbook
from tests.support.odd_records import HEADERS, generate_edge_case_records
from tests.support.tables import (
    assert_same_rows,
    run_duckdb_query,
    collect_rows,
    write_tables,
)

LAYOUTS = build_layouts(DEFAULT_POLICY)

# IDs of the edge-case courses that have no gradebook, roster, timetable or attendance.
NO_GRADEBOOK = 10
NO_ROSTER = 11
NO_TIMETABLE = 12
NO_ATTENDANCE = 13


def to_stored_value(value):
    """Convert empty strings and non-finite floats to None, as a file round trip does."""
    return (
        None
        if value == "" or isinstance(value, float) and not math.isfinite(value)
        else value
    )


def group_and_renumber(
    records: list[dict], *key_columns: str
) -> dict[tuple, list[dict]]:
    """Group records by file or sheet, updating values and row_no in place to match the reader."""
    groups = defaultdict(list)
    for record in records:
        group = groups[tuple(record[column] for column in key_columns)]
        record.update(
            {name: to_stored_value(value) for name, value in record.items()},
            row_no=len(group),
        )
        group.append(record)
    return groups


def to_sheet_rows(records: list[dict], layout: str) -> list[list]:
    headers = LAYOUTS[layout].headers
    return [
        list(headers.values()),
        *([record.get(name) for name in headers] for record in records),
    ]


def generate_files(records: dict[str, list[dict]]):
    for (course_id,), rows in group_and_renumber(
        records["gradebook"], "course_id"
    ).items():
        cells = [HEADERS, *(row.get("cells") or [] for row in rows)]
        wide_rows = [
            identity + grades
            for identity, grades in zip(to_sheet_rows(rows, "gradebook"), cells)
        ]
        yield make_upload(course_id, "gradebook.csv", make_csv(wide_rows))
    for table, delimiter in (("roster", ","), ("timetable", "\t")):
        for (course_id,), rows in group_and_renumber(
            records[table], "course_id"
        ).items():
            yield make_upload(
                course_id,
                f"{table}.csv",
                make_csv(to_sheet_rows(rows, table), delimiter),
            )
    workbooks = defaultdict(dict)
    for (course_id, sheet), rows in group_and_renumber(
        records["attendance"], "course_id", "sheet"
    ).items():
        workbooks[course_id][sheet] = to_sheet_rows(rows, "attendance")
    yield from (
        make_upload(course_id, "attendance.xlsx", make_workbook(workbooks[course_id]))
        for course_id in workbooks
    )
    export_layouts = {
        "quiz_attempts": "quiz",
        "problem_scores": "per_problem",
        "total_scores": "totals",
    }
    for table, layout in export_layouts.items():
        for (course_id, path), rows in group_and_renumber(
            records[table], "course_id", "path"
        ).items():
            cells = to_sheet_rows(rows, layout)
            content = (
                make_csv(cells)
                if path.endswith(".csv")
                else make_workbook({"Sheet": cells})
            )
            yield make_upload(course_id, path, content)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    """Write the edge-case records as tables and files, omitting cases files cannot represent."""
    records = generate_edge_case_records(seed=2)
    course_ids = {row["course_id"] for row in records["gradebook"]}
    first_rows = [{"course_id": course_id, "row_no": 0} for course_id in course_ids]
    records["gradebook"] = first_rows + [
        row for row in records["gradebook"] if row["row_no"] > 0
    ]
    records["gradebook_columns"] = [
        {"course_id": course_id, "col_no": n, "header": header}
        for course_id in course_ids
        for n, header in enumerate(HEADERS)
    ]
    records["total_scores"] = [
        row for row in records["total_scores"] if "/a." not in row["path"]
    ]
    for row in records["attendance"]:
        row["student_num"] = row["student_num"] and abs(row["student_num"])
    files = list(generate_files(records))
    return write_tables(tmp_path_factory.mktemp("both"), course_files=files, **records)


def exclude_courses(records: list[dict], *course_ids: int) -> list[dict]:
    return [record for record in records if record["course_id"] not in course_ids]


def test_parsed_quiz_workbooks_match_attempts_table(spark, data_dir):
    expected = run_duckdb_query(
        data_dir, "SELECT * EXCLUDE (received_at) FROM quiz_attempts"
    )
    assert_same_rows(
        collect_rows(intake.read_quiz_workbooks(spark, data_dir)), expected
    )

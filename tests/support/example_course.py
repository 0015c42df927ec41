"""A synthetic course whose quiz is small enough to grade by hand.

The quiz is worth 10 points and has a 300-second grace period. File 2.10.1 covers 10:00 to 11:00 on
11 October, and file 1.9.1 covers 9:00 to 10:00 on 17 October, because its scheduled Monday was a
holiday. Student f is not on the roster, and student x is not in the gradebook.
"""

from datetime import datetime

HEADER = "Quiz 1.5 (123456)"

_STUDENT_NUMBERS = {"a": 1, "b": 2, "c": 4, "d": 5, "e": 7, "f": 8, "x": 10}
_ATTENDANCE_MARKS = {"a": "Y", "b": "1", "c": "no", "d": "yes", "e": None, "x": "TRUE"}
_ATTEMPTS = [
    ("2.10.1", "a", "11", "Loops inside functions", "50%", "11 10:10:00"),
    ("2.10.1", "a", "11", "Loops inside functions", "100%", "11 10:20:00"),
    ("2.10.1", "a", "12", "For loops", "50%", "11 11:05:00"),
    ("2.10.1", "a", "13", "Plotting B", "100%", "11 11:05:01"),
    ("2.10.1", "b", "11", "Loops inside functions", "80%", "11 10:20:00"),
    ("2.10.1", "b", "12", "For loops", "100%", "11 10:36:00"),
    ("2.10.1", "c", "11", "Loops inside functions", "100%", "11 10:15:00"),
    ("2.10.1", "d", "12", "For loops", "60%", "11 10:15:00"),
    ("2.10.1", "x", "11", "Loops inside functions", "40%", "11 10:15:00"),
    ("1.9.1", "a", "21", "Matrix indexing", "20%", "17 08:00:00"),
    ("1.9.1", "b", "21", "Matrix indexing", "60%", "17 10:20:00"),
]


def make_email(who: str) -> str:
    return f"{who}@example.edu"


def _make_person(who: str) -> dict:
    return {
        "user_id": who,
        "email": make_email(who),
        "student_num": 1_000_000_000 + _STUDENT_NUMBERS[who],
    }


def make_example_course(enforced: bool = True) -> dict[str, list[dict]]:
    """Build the course's tables, with attendance and version rules enforced or only logged."""
    enforcement_flags = {"enforce_attendance": enforced, "enforce_version": enforced}
    students = [
        {
            "student": f"Student, {user_id.upper()}",
            "id": str(n + 1),
            "user_id": user_id,
            "login_id": user_id,
            "section": f"CRS101-F-PRA010{n // 2 + 1}-20229",
            "integration_id": 1e9 + _STUDENT_NUMBERS[user_id],
            "cells": ["7" if user_id == "e" else None],
        }
        for n, user_id in enumerate("abcdef")
    ]
    tables = {
        "courses": [
            {"code": "CRS101", "quiz_assignment_id": "123456", "grace_seconds": 300.0}
            | enforcement_flags
        ],
        "gradebook_columns": [{"col_no": 0, "header": HEADER}],
        "gradebook": [
            {"cells": ["Manual Posting"]},
            {"student": "    Points Possible", "cells": ["10"]},
            *students,
        ],
        "roster": [_make_person(user_id) for user_id in "abcdex"],
        "timetable": [
            {
                "section_raw": f"PRA010{n} Lab",
                "day_raw": "2-Tue",
                "time_raw": f"{time} AM",
            }
            for n, time in enumerate(["10:00", "10:10", "9:00"], start=1)
        ],
        "attendance": [
            _make_person(user_id)
            | {"sheet": "PRA0101", "present_raw": mark}
            | {"time_out_raw": "10:30:00" if user_id == "b" else None}
            for user_id, mark in _ATTENDANCE_MARKS.items()
        ],
        "quiz_attempts": [
            {
                "path": f"quiz_exports/{file_stem}.xlsx",
                "email": make_email(user_id),
                "problem_id": problem_id,
                "problem_title": title,
                "score_raw": score,
                "submitted_raw": f"2022-10-{time} EDT",
                "received_at": datetime(2022, 10, 18),
            }
            for file_stem, user_id, problem_id, title, score, time in _ATTEMPTS
        ],
    }
    return {
        name: [
            {"course_id": 1, "row_no": n} | record for n, record in enumerate(records)
        ]
        for name, records in tables.items()
    }


def make_example_course_with_homework() -> dict[str, list[dict]]:
    """Build the course with a 20-point homework, on which student c has 4 points before any import.

    Run 1 imports a per-problem export into it and run 2 a totals export. Run 3 matches no column.
    """
    tables = make_example_course()
    tables["gradebook_columns"].append(
        {"course_id": 1, "col_no": 1, "header": "Homework (222222)"}
    )
    for row in tables["gradebook"]:
        row["cells"].append({1: "20", 4: "4"}.get(row["row_no"]))
    problem_scores = [
        ("a", "1", "100%"),
        ("a", "2", "50%"),
        ("b", "1", "87.5%"),
        ("x", "2", "10%"),
    ]
    runs = [("each.csv", "222222"), ("sums.csv", "2222"), ("each.csv", "999999")]
    import_tables = {
        "problem_scores": [
            {
                "path": "each.csv",
                "email": make_email(user_id),
                "problem_id": problem_id,
                "score_raw": score,
            }
            for user_id, problem_id, score in problem_scores
        ],
        "total_scores": [
            {
                "path": "sums.csv",
                "user_id": user_id,
                "total_score": total,
                "max_points": 40.0,
            }
            for user_id, total in (("a", 30.0), ("d", 44.0))
        ],
        "import_runs": [
            {
                "run_id": n,
                "path": path,
                "assignment_id": assignment_id,
                "run_at": datetime(2022, 11, n),
            }
            for n, (path, assignment_id) in enumerate(runs, start=1)
        ],
    }
    return tables | {
        name: [
            {"course_id": 1, "row_no": n} | record for n, record in enumerate(records)
        ]
        for name, records in import_tables.items()
    }

"""Generate small courses full of edge-case records. All people and texts are synthetic.

Values are sampled from short lists, so duplicate, missing and mismatched keys are common.
"""

import random
from collections import defaultdict
from datetime import datetime, timedelta

NAN, INF = float("nan"), float("inf")

LOGINS = [f"u{n}" for n in range(12)]
EMAILS = [f"{login}@example.edu" for login in LOGINS]
EDGE_CASE_EMAILS = [
    None,
    "",
    " u1@example.edu",
    "U2@example.edu",
    "ü3@example.edu",
    "u😀@example.edu",
]
NAMES = [
    "Lee, Ann",
    '  "Bo" Chan',
    "two\nlines",
    "cr\r\nlf",
    "Zoë 😀",
    "back\\slash",
    "",
    None,
]
HEADERS = [
    "Quiz: A/B (111111)",
    'Essay "draft", 1.5 (222222)',
    "Quiz: A/B (111111) copy",
    "Résumé (333333)",
    "Lab (44444)",
    "111111 first (555555)",
    "Notes",
    None,
]
SECTIONS = [
    "X-F-LEC0101-20229 and X-F-PRA0101-20229",
    "X-F-PRA0101-20229",
    "X-F-PRA0102-20229 and X-F-PRA0101-20229",
    "X-F-PRA0103-20229",
]
TITLES = [
    "Loops inside functions",
    "FOR LOOPS",
    "While loops",
    "Plotting B",
    "Recursion",
    None,
]
SCORES = ["0%", "25%", "50%", "100%", "100%", "87.5%", "33.33 % ", " 120", "-5%"]
QUIZ_FILES = ["2.10.1", "2.10.2", "1.9.3", "02.09.1.retake", "3.23.2"]


class _CourseGenerator:
    """Generate one course's records. Only ``faulty`` courses have unparseable scores and times."""

    def __init__(self, course_id: int, seed: int):
        self.course_id = course_id
        self.faulty = course_id % 3 == 0
        self.random = random.Random(seed * 1000 + course_id)

    def draw(
        self, common_values: list, edge_cases: list = (), edge_case_rate: float = 0.15
    ):
        return self.random.choice(
            edge_cases
            if edge_cases and self.random.random() < edge_case_rate
            else common_values
        )

    def fault(self, valid_values: list, malformed_values: list):
        return self.draw(valid_values, malformed_values, 0.012 if self.faulty else 0)

    def some(self, values: list, num_extra: int) -> list:
        """Drop two random values, add ``num_extra`` resampled from the full list, and shuffle."""
        sampled = self.random.sample(values, len(values) - 2) + self.random.sample(
            values, num_extra
        )
        return self.random.sample(sampled, len(sampled))

    def courses(self):
        yield {
            "code": self.draw(["ABC101"], [None, "100%"], 0.4),
            "faculty": self.draw(["ART", "SCI", None]),
            "quiz_assignment_id": self.draw(
                ["111111", "(111111)", "1111", "44444"], ["Quiz", ""]
            ),
            "grace_seconds": self.draw([0.0, 300.0, 90.5, -60.0, None, NAN, INF]),
            "enforce_attendance": [False, None, False, True][self.course_id % 4],
            "enforce_version": [False, False, True, None][self.course_id % 4],
        }

    def gradebook_columns(self):
        return ({"col_no": n, "header": header} for n, header in enumerate(HEADERS))

    def gradebook(self):
        if self.draw([True], [False]):
            yield {"row_no": 0, "cells": self.draw([["Held, back", None, ""], None])}
        points = [
            self.draw(["10", " 12.5 ", "20"], ["0", "n/a", None, "-4"]) for _ in HEADERS
        ]
        yield {"row_no": 1, "student": "    Points Possible", "cells": points}
        for index, login in enumerate(self.some([*LOGINS, None], 2)):
            cells = [
                self.draw(["7", "10", "2.5", None], ["EX", "7,5", "", " 3"])
                for _ in HEADERS
            ]
            yield {
                "row_no": 2 + index + index // 4,
                "student": self.draw(NAMES),
                "id": self.draw([str(index)], [None]),
                "user_id": login,
                "login_id": login,
                "section": self.draw(SECTIONS, [None, "X-f-pra0101-20229"]),
                "integration_id": self.draw(
                    [4.1e9 + index], [None, NAN, 2.5, -3.5, 1e19], 0.3
                ),
                "cells": self.draw([cells], [cells[:2], None]),
            }

    def roster(self):
        for row_no, n in enumerate(self.some(range(len(LOGINS)), 3)):
            yield {
                "row_no": row_no,
                "user_id": self.draw([LOGINS[n]], [None, "U1", LOGINS[n - 1]], 0.1),
                "email": self.draw(
                    [EMAILS[n]], [None, None, "", EMAILS[n - 1], "u😁@example.edu"]
                ),
                "student_num": self.draw([4_100_000_000 + n], [None]),
            }

    def timetable(self):
        for row_no, section in enumerate(
            ["PRA0101 Lab", "PRA0102", "PRA0101", "PRA0103", None]
        ):
            yield {
                "row_no": row_no,
                "section_raw": self.draw([section], ["LEC"]),
                "day_raw": self.draw(
                    ["2-Tue", "2-Tue", "1-Mon"], ["Tuesday", "", None, "😀day"]
                ),
                "time_raw": self.draw(
                    ["10:00 AM", "10:30 am", "9:00 AM", "12:00 AM", "02:10 pM"],
                    ["TBA", "14:00", "0:30 AM", "9:00 AM\n", None],
                ),
            }

    def attendance(self):
        for row_no, n in enumerate(self.some(range(len(EMAILS)), 4)):
            sign_out_times = [
                None,
                None,
                None,
                "",
                "10:30",
                "9:40:30",
                "23:59:59",
                "10:45:00",
            ]
            yield {
                "sheet": self.draw(["PRA0101", "PRA0102"]),
                "row_no": row_no,
                "email": self.draw([EMAILS[n]], EDGE_CASE_EMAILS, 0.1),
                "student_num": self.draw([4_100_000_000 + n // 2], [None, -3, 9]),
                "present_raw": self.draw(
                    ["Y", "yes", "1.00", "tRUE"], [None, " y", "1.", "no"]
                ),
                "time_out_raw": self.fault(sign_out_times, ["left early", "24:00"]),
                "comments": self.draw([None], ["came\nlate"]),
            }

    def quiz_attempts(self):
        for file_stem in [
            *QUIZ_FILES,
            *(["quiz", "2.10.4", "2.10"] if self.faulty else []),
        ]:
            day, hour = (
                map(int, file_stem.split(".")[:2]) if "." in file_stem else (2, 10)
            )
            quiz_start = datetime(2022, 10, 17 if day == 1 else 9 + day, hour)
            received_at = self.draw(
                [datetime(2022, 10, day) for day in (14, 15, 19, 20, 30)]
            )
            for row_no in range(self.draw([3, 40, 60])):
                submitted_at = quiz_start + timedelta(
                    seconds=self.draw([-60, 0, 600, 1200, 1800, 3600, 3690])
                )
                submitted_at += timedelta(seconds=self.draw([0], [1, 300, 86_400 * 30]))
                attempt = {
                    "path": f"quiz_exports/{file_stem}.xlsx",
                    "row_no": row_no * 2,
                    "student_name": self.draw(NAMES),
                    "email": self.draw(EMAILS[:2] * 3 + EMAILS[:10], EDGE_CASE_EMAILS),
                    "assignment_title": self.draw(["Quiz 1"], [None]),
                    "problem_id": self.draw(["p1", "p1", "p2", "p3"], ["p4", "", None]),
                    "problem_title": self.draw(TITLES),
                    "score_raw": self.fault(SCORES, [None, "n/a", "%", "1e2%"]),
                    "submitted_raw": self.fault(
                        [f"{submitted_at} EDT", f"{submitted_at}\n😀ab"],
                        [None, f"{submitted_at}", "2022-02-30 10:00:00 EDT"],
                    ),
                    "received_at": received_at - timedelta(days=self.draw([0], [1])),
                }
                yield from [attempt] * self.draw([1], [2, 3])

    def problem_scores(self):
        for path in ("a.csv", "b.xlsx", "repeats.csv"):
            emails = EMAILS[:9] + EDGE_CASE_EMAILS[:3]
            score_keys = [(email, n) for email in emails for n in ("1", "2", None)]
            score_keys = self.some(score_keys, 6 if path == "repeats.csv" else 0)[3:]
            score_keys += [(None, "9"), (None, "9"), (EMAILS[9], None)]
            for row_no, (email, problem_id) in enumerate(score_keys):
                yield {
                    "path": f"score_exports/{path}",
                    "row_no": row_no,
                    "email": email,
                    "problem_id": problem_id,
                    "score_raw": self.fault(SCORES, [None, "pending", "9" * 19]),
                }

    def total_scores(self):
        for path in ("c.csv", "d.xlsx", "twice.csv", "a.csv"):
            logins = self.some(LOGINS, 3 if path in ("twice.csv", "a.csv") else 0)
            for row_no, login in enumerate([*logins, None, None, "U1"]):
                yield {
                    "path": f"score_exports/{path}",
                    "row_no": row_no,
                    "sid": str(row_no),
                    "user_id": login,
                    "total_score": self.draw(
                        [30.0, 45.0, -4.0, 0.0, 12.25], [None, NAN, INF]
                    ),
                    "max_points": self.draw([40.0, 40.0, 0.0], [None, NAN, -10.0]),
                }

    def import_runs(self):
        paths = ["a.csv", "b.xlsx", "c.csv", "d.xlsx"] * 2 + [
            "repeats.csv",
            "twice.csv",
            "no.csv",
        ]
        for n, path in enumerate(self.some(paths, 1)):
            yield {
                "run_id": self.course_id * 100 + n,
                "path": f"score_exports/{path}",
                "assignment_id": self.draw(
                    ["222222", "2222", "111111", "44444"], ["9", None]
                ),
                "run_at": datetime(2022, 11, self.draw([1, 2, 6]), 1, 30),
            }


def generate_edge_case_records(seed: int = 1) -> dict[str, list[dict]]:
    """Generate records for 16 courses. Each of the last nine has no rows in one table."""
    table_names = [
        *(
            "courses",
            "gradebook_columns",
            "gradebook",
            "roster",
            "timetable",
            "attendance",
        ),
        *("quiz_attempts", "problem_scores", "total_scores", "import_runs"),
    ]
    missing_table_by_course = dict(enumerate(table_names[:-1], start=8))
    records = defaultdict(list)
    for course_id in range(1, 17):
        generator = _CourseGenerator(course_id, seed)
        for table_name in table_names:
            if missing_table_by_course.get(course_id) != table_name:
                rows = getattr(generator, table_name)()
                records[table_name] += [{"course_id": course_id} | row for row in rows]
    return dict(records)

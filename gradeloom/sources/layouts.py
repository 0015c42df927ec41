"""Mappings from table columns to file headers for each kind of uploaded file."""

from dataclasses import dataclass, field

from gradeloom.operators.exports import PER_PROBLEM, TOTALS
from gradeloom.operators.gradebook import IDENTITY_HEADERS
from gradeloom.policy import Policy


@dataclass(frozen=True)
class Layout:
    """Column name -> header mappings for a file's required and optional columns."""

    needed: dict[str, str]
    optional: dict[str, str] = field(default_factory=dict)

    @property
    def headers(self) -> dict[str, str]:
        """The combined mapping of required and optional columns."""
        return self.needed | self.optional


def build_layouts(policy: Policy) -> dict[str, Layout]:
    """Return all layouts by name. Score exports have two; other layouts are keyed by file kind."""
    login_headers = {"user_id": policy.login_header}
    score_headers = {
        "email": "Student Email",
        "problem_id": "Problem ID",
        "score_raw": "% Score",
    }
    attempt_headers = {
        "submitted_raw": "Submitted Time",
        "problem_title": "Problem Title",
        "student_name": "Student Name",
        "assignment_title": "Assignment Title",
    }
    attendance_headers = {
        "email": "Email",
        "student_num": "StudentNum",
        "present_raw": "Present?",
        "time_out_raw": "Time out",
    }
    totals_headers = {
        "sid": "SID",
        "total_score": "Total Score",
        "max_points": "Max Points",
    }
    return {
        "gradebook": Layout(IDENTITY_HEADERS | {"integration_id": "Integration ID"}),
        "roster": Layout(
            login_headers | {"email": "Email", "student_num": "Student Number"}
        ),
        "timetable": Layout(
            {"section_raw": "Section", "day_raw": "Day", "time_raw": "Time"}
        ),
        "attendance": Layout(
            attendance_headers,
            login_headers | {"practical": "Practical", "comments": "Comments"},
        ),
        "quiz": Layout(score_headers | attempt_headers),
        PER_PROBLEM: Layout(score_headers),
        TOTALS: Layout(totals_headers | login_headers),
    }

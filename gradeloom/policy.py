"""Term-level configuration shared by all courses."""

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field
from datetime import date
from typing import Literal

# Last digits of the student numbers assigned to each quiz version.
VERSION_DIGITS = {"1": (0, 1, 2, 3), "2": (4, 5, 6), "3": (7, 8, 9)}

# Standard question names. A title that matches several maps to the first match in this list.
QUESTIONS = ("Functions", "Conditional", "Debugging", "Loops", "Indexing", "Plotting")


@dataclass(frozen=True)
class Policy:
    """Calendar, naming and parsing settings; the defaults describe autumn 2022.

    Per-course settings (grace period, which rules are enforced, the quiz's gradebook column) are
    stored in the ``courses`` table.

    Attributes:
        version_digits: Quiz version -> last digits of the student numbers assigned to it.
        questions: Standard question names that problem titles are matched against.
        week_start: Base date for the day numbers in quiz file names.
        moved_days: Scheduled day number -> actual day number, e.g. for a holiday Monday.
        slot_minutes: Duration of a quiz slot.
        percent_reading: ``decimal`` parses ``87.5%`` as 87.5. ``digits`` keeps only the digits and
            parses it as 875; use it only to reproduce grades that were published that way.
        practical_pattern: Regular expression whose first group is the practical in a section list.
        invite_title: Text between the course code and the slot in an invite banner.
        login_header: Header of the login column in rosters, attendance sheets and totals exports.
    """

    version_digits: Mapping[str, tuple[int, ...]] = field(
        default_factory=VERSION_DIGITS.copy
    )
    questions: tuple[str, ...] = QUESTIONS
    week_start: date = date(2022, 10, 9)
    moved_days: Mapping[int, int] = field(default_factory=lambda: {1: 8})
    slot_minutes: int = 60
    percent_reading: Literal["decimal", "digits"] = "decimal"
    practical_pattern: str = r"F-(PRA[0-9]{4})-2022"
    invite_title: str = "2022F - QUIZ"
    login_header: str = "Login"

    def __post_init__(self) -> None:
        if not self.version_digits or not self.questions:
            raise ValueError(
                "a policy needs at least one quiz version and one question"
            )
        digits = [digit for group in self.version_digits.values() for digit in group]
        if len(digits) != len(set(digits)):
            raise ValueError("each last digit may belong to one quiz version only")
        if self.percent_reading not in ("decimal", "digits"):
            raise ValueError(f"unknown percent reading {self.percent_reading!r}")

    def to_json(self) -> str:
        """Serialize the policy to the JSON object stored alongside the grades."""
        return json.dumps(asdict(self), default=str)

    @classmethod
    def from_json(cls, text: str) -> "Policy":
        """Deserialize a policy from a JSON object; omitted attributes keep their defaults."""
        parsers = {
            "version_digits": lambda raw: {
                version: tuple(raw[version]) for version in raw
            },
            "questions": tuple,
            "week_start": date.fromisoformat,
            "moved_days": lambda raw: {int(day): raw[day] for day in raw},
        }
        config = json.loads(text)
        return cls(
            **config
            | {name: parsers[name](config[name]) for name in parsers.keys() & config}
        )


DEFAULT_POLICY = Policy()

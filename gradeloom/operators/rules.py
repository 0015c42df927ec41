"""Attempt validation rules: deadline, attendance and quiz version.

Each attempt is validated against its course's settings, once per attendance record of its
submitter. The cutoff is inclusive and there is no lower bound. A submitter with no attendance
record fails the attendance and version rules. Validation adds ``due_at``, ``cutoff`` (``due_at``
plus the grace period), one flag per rule (``late``, ``absent``, ``wrong_version``) and ``valid``.

The attempt log is shuffled at most once. If the tables keyed by course or file are small enough to
broadcast, they are joined directly to the log. Otherwise they are joined to its distinct keys,
along with attendance, and the result is joined back to the log in a single join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradeloom.functions.clock import (
    to_bounded_interval,
    due_time,
    to_interval,
    seconds_past,
    clamp_timestamp,
)
from gradeloom.functions.columns import is_false_or_null
from gradeloom.functions.numbers import finite_or_null
from gradeloom.operators.attempts import RejectionCode
from gradeloom.operators.joins import (
    skew_safe_left_join,
    null_safe_join,
    join_aggregated,
    semi_join,
)
from gradeloom.operators.keys import COURSE_KEY, FILE, PERSON_KEY, SITTING_KEY
from gradeloom.policy import DEFAULT_POLICY, Policy
from gradeloom.sizing import fits_broadcast

# Audit labels for rule failures, in evaluation order, and the suffix for rules that a course logs
# but does not enforce.
LATE = "Submit after deadline"
ABSENT = "Attendance"
WRONG_VERSION = "Quiz version mismatch"
IGNORED_SUFFIX = " (ignored)"

REASONS = (
    LATE,
    ABSENT,
    ABSENT + IGNORED_SUFFIX,
    WRONG_VERSION,
    WRONG_VERSION + IGNORED_SUFFIX,
)

ENFORCEMENT_FLAGS = ["enforce_attendance", "enforce_version"]

# Columns that ``build_failure_audit`` needs from a validated attempt, besides the sitting key.
_EVIDENCE_COLUMNS = [
    *(
        "row_no",
        "student_name",
        "student_num",
        "submitted_at",
        "score_raw",
        "problem_title",
    ),
    *(
        "assignment_title",
        "present",
        "cutoff",
        "late",
        "absent",
        "wrong_version",
        *ENFORCEMENT_FLAGS,
    ),
]


def fill_default_settings(courses: DataFrame) -> DataFrame:
    """Fill missing course settings with defaults: no grace period and both rules enforced."""
    grace = F.zeroifnull(finite_or_null(F.col("grace_seconds")))
    return courses.withColumn("grace_seconds", grace).fillna(True, ENFORCEMENT_FLAGS)


def passes_enforced_rules(
    late: Column, enforce_attendance: Column, enforce_version: Column
) -> Column:
    """Return whether a validated attempt passes every rule enforced by the given settings."""
    absent = F.col("absent")
    wrong_version = F.col("wrong_version")
    return ~(late | (absent & enforce_attendance) | (wrong_version & enforce_version))


def validate_for_scoring(
    attempts: DataFrame,
    attendance: DataFrame,
    courses: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Validate parsed attempts so that aggregating them by person needs no second shuffle.

    ``attendance`` must already be reduced to a few records per person. An attempt without an email
    is never counted, so it may be validated without its course's settings.
    """
    settings = _select_rule_settings(courses)

    def join_lookups(df: DataFrame) -> DataFrame:
        return df.join(settings, COURSE_KEY, "left").join(
            attendance, PERSON_KEY, "left"
        )

    if fits_broadcast(settings):
        return _evaluate_rules(join_lookups(attempts), policy)
    people = join_lookups(attempts.select(PERSON_KEY).distinct())
    return _evaluate_rules(
        join_aggregated(attempts, people, PERSON_KEY, "left"), policy
    )


def validate_for_audit(
    attempts: DataFrame,
    attendance: DataFrame,
    courses: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    *,
    rejected: DataFrame | None = None,
    people: DataFrame | None = None,
) -> DataFrame:
    """Validate parsed attempts, optionally excluding ``rejected`` files or limiting to ``people``."""
    settings = _select_rule_settings(courses)

    def join_lookups(df: DataFrame) -> DataFrame:
        if rejected is not None:
            df = df.join(rejected, FILE, "left_anti")
        if people is not None:
            df = semi_join(df, people, PERSON_KEY)
        return skew_safe_left_join(
            df.join(settings, COURSE_KEY, "left"), attendance, PERSON_KEY
        )

    if fits_broadcast(settings) and (rejected is None or fits_broadcast(rejected)):
        return _evaluate_rules(join_lookups(attempts), policy)
    sittings = join_lookups(attempts.select(SITTING_KEY).distinct())
    return _evaluate_rules(null_safe_join(attempts, sittings, SITTING_KEY), policy)


def add_failure_reasons(validated: DataFrame) -> DataFrame:
    """Add ``reasons``: each row's failures in rule order, up to the first one that is enforced."""

    def reason_label(reason: str, enforcement_flag: str) -> Column:
        return F.when(F.col(enforcement_flag), reason).otherwise(
            reason + IGNORED_SUFFIX
        )

    absent = F.col("absent")
    wrong_version = F.col("wrong_version")
    absence_label = reason_label(ABSENT, "enforce_attendance")
    mismatch_label = reason_label(WRONG_VERSION, "enforce_version")
    reasons = (
        F.when(F.col("late"), F.lit([LATE]))
        .when(
            absent & wrong_version & ~F.col("enforce_attendance"),
            F.array(absence_label, mismatch_label),
        )
        .when(absent, F.array(absence_label))
        .when(wrong_version, F.array(mismatch_label))
        .otherwise(F.array())
    )
    return validated.withColumn("reasons", reasons)


def append_failure_rows(validated: DataFrame) -> DataFrame:
    """Append a copy of each attempt that fails a rule, with ``failed`` and ``evidence`` set."""
    has_failure = F.col("late") | F.col("absent") | F.col("wrong_version")
    failed_flags = F.when(has_failure, F.lit([False, True])).otherwise(F.lit([False]))
    evidence = F.when(F.col("failed"), F.struct(*_EVIDENCE_COLUMNS))
    return validated.withColumn("failed", F.explode(failed_flags)).withColumn(
        "evidence", evidence
    )


def build_failure_audit(validated: DataFrame) -> DataFrame:
    """Build one audit row per logged failure, with the details staff need for grade disputes."""
    return add_failure_reasons(validated).select(
        *FILE,
        "row_no",
        "student_name",
        "email",
        F.col("student_num").cast("string"),
        F.explode("reasons").alias("reason"),
        "submitted_at",
        "score_raw",
        "problem_title",
        "assignment_title",
        "present",
        "cutoff",
        seconds_past(F.col("submitted_at"), F.col("cutoff")).alias("seconds_past_due"),
    )


def _select_rule_settings(courses: DataFrame) -> DataFrame:
    grace = to_bounded_interval(F.col("grace_seconds")).alias("grace")
    return fill_default_settings(courses).select(*COURSE_KEY, grace, *ENFORCEMENT_FLAGS)


def _evaluate_rules(attempts: DataFrame, policy: Policy) -> DataFrame:
    rule_cols = {
        "due_at": due_time(F.col("slot_start"), F.col("signed_out"), policy),
        "absent": is_false_or_null(F.col("present")),
        "wrong_version": is_false_or_null(
            F.col("assigned_version") == F.col("version")
        ),
        "fault": F.coalesce(
            "fault", F.when(F.col("bad_time_out"), RejectionCode.BAD_TIME_OUT)
        ),
    }
    return (
        attempts.fillna(True, ENFORCEMENT_FLAGS)
        .withColumns(rule_cols)
        .withColumn(
            "cutoff",
            clamp_timestamp(F.col("due_at") + F.coalesce("grace", to_interval(0))),
        )
        .withColumn("late", F.col("submitted_at") > F.col("cutoff"))
        .withColumn(
            "valid",
            passes_enforced_rules(F.col("late"), *map(F.col, ENFORCEMENT_FLAGS)),
        )
    )

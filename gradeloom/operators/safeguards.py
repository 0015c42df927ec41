"""Sanity checks for grades that follow the rules but are likely unintended."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeloom.functions.clock import format_time_of_day
from gradeloom.functions.columns import is_false_or_null
from gradeloom.functions.numbers import is_higher_grade
from gradeloom.functions.text import slot_name
from gradeloom.operators.attempts import parse_file_names
from gradeloom.operators.joins import join_aggregated
from gradeloom.operators.keys import (
    FILE,
    LOGIN_KEY,
    PERSON_KEY,
    PROBLEM_KEY,
    SITTING_KEY,
    SLOT_KEY,
)
from gradeloom.operators.scoring import most_severe_fault
from gradeloom.policy import DEFAULT_POLICY, Policy
from gradeloom.workspace import materialize

_SECONDS_PER_HOUR = 3600


def find_uncounted_problems(answers: DataFrame) -> DataFrame:
    """Find problems in graded files that were attempted but have no counted attempts.

    ``submitters`` is the number of people who attempted the problem, and ``counted_problems`` is
    the denominator of the file's totals.
    """
    problems = materialize(
        answers.groupBy(PROBLEM_KEY).agg(
            most_severe_fault(),
            F.count("email").alias("submitters"),
            (F.count("percent") > 0).alias("counted"),
        )
    )
    graded_files = (
        problems.groupBy(FILE)
        .agg(most_severe_fault(), F.count_if("counted").alias("counted_problems"))
        .where(F.isnull("fault") & (F.col("counted_problems") > 0))
    )
    uncounted = problems.where(~F.col("counted") & F.isnotnull("problem_id"))
    return join_aggregated(uncounted, graded_files, FILE).select(
        *PROBLEM_KEY, "submitters", "counted_problems"
    )


def find_sign_outs_outside_slots(
    attempts: DataFrame, attendance: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find each sitting's distinct sign-out times outside its slot, classified by ``finding``."""
    slot_seconds = policy.slot_minutes * 60
    slot_offset = F.col("signed_out") - F.col("hour") % 24 * _SECONDS_PER_HOUR
    am_pm_swapped_offset = slot_offset - F.signum(slot_offset) * 12 * _SECONDS_PER_HOUR
    finding = (
        F.when(am_pm_swapped_offset.between(0, slot_seconds), "twelve_hours_off")
        .when(slot_offset < 0, "before_slot")
        .otherwise("after_slot")
    )
    sign_outs = (
        attendance.where(F.isnotnull("time_out_raw"))
        .select(*PERSON_KEY, "signed_out")
        .distinct()
    )
    return (
        parse_file_names(attempts.select(SITTING_KEY).distinct())
        .join(sign_outs, PERSON_KEY)
        .where(~slot_offset.between(0, slot_seconds))
        .select(
            *SITTING_KEY,
            format_time_of_day(F.col("signed_out")).alias("time_out"),
            slot_offset.alias("seconds_into_slot"),
            finding.alias("finding"),
        )
    )


def find_missing_quiz_files(
    answers: DataFrame,
    totals: DataFrame,
    attendance: DataFrame,
    slots: DataFrame,
    roster: DataFrame,
) -> DataFrame:
    """Find slot and version pairs that have ``students`` marked present but no usable quiz file.

    ``finding`` is ``missing`` or ``rejected``, and ``without_total`` counts the affected students
    with no entry in ``totals`` from any other file. A slot with a non-numeric day cannot match a
    file name, so it is marked ``unresolved`` and reported only if a student has no total.
    ``slots`` is the output of ``login_slots``.
    """
    slot_version_key = [*SLOT_KEY, "version"]
    present_students = (
        attendance.where(F.col("present") & F.isnotnull("student_num"))
        .select(*PERSON_KEY, F.col("assigned_version").alias("version"))
        .distinct()
        .join(totals, PERSON_KEY, "left")
    )
    received_files = (
        parse_file_names(answers.groupBy(FILE).agg(most_severe_fault()))
        .withColumn("slot", slot_name(F.col("day"), F.col("hour")))
        .groupBy(slot_version_key)
        .agg(
            F.count("fault").alias("rejected_files"),
            F.max(F.isnull("fault")).alias("usable"),
        )
    )
    is_resolved = F.col("slot").rlike(r"\A[0-9]")
    finding = (
        F.when(~is_resolved, "unresolved")
        .when(F.col("rejected_files") > 0, "rejected")
        .otherwise("missing")
    )
    ungraded_email = F.when(F.isnull("best_total"), F.col("email"))
    return (
        roster.join(slots, LOGIN_KEY)
        .join(present_students, PERSON_KEY)
        .groupBy(slot_version_key)
        .agg(
            F.count_distinct("email").alias("students"),
            F.count_distinct(ungraded_email).alias("without_total"),
        )
        .join(received_files, slot_version_key, "left")
        .where(
            is_false_or_null(F.col("usable"))
            & (is_resolved | (F.col("without_total") > 0))
        )
        .fillna(0, ["rejected_files"])
        .select(
            *slot_version_key,
            finding.alias("finding"),
            "students",
            "without_total",
            "rejected_files",
        )
    )


def find_conflicting_grades(grades: DataFrame) -> DataFrame:
    """Find duplicate logins in an import table whose points differ or are null in only some rows."""
    partly_blank = F.col("blank_lines").between(1, F.col("lines") - 1)
    return (
        grades.where(F.isnotnull("user_id"))
        .groupBy(LOGIN_KEY)
        .agg(
            F.count("*").alias("lines"),
            F.count_if(F.isnull("points")).alias("blank_lines"),
            F.min("points").alias("lowest"),
            F.max("points").alias("highest"),
        )
        .where(is_higher_grade(F.col("highest"), F.col("lowest")) | partly_blank)
    )

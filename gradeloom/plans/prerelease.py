"""Checks to run before quiz grades are released."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeloom.operators import gradebook, rosters, safeguards, typos, what_if
from gradeloom.operators.attendance import parse_lines
from gradeloom.operators.joins import semi_join
from gradeloom.operators.keys import COURSE_KEY
from gradeloom.plans.quiz_run import QuizRun
from gradeloom.policy import DEFAULT_POLICY, Policy
from gradeloom.sources.tables import CourseTables
from gradeloom.workspace import materialize


def grade_changes(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Preview how uploading quiz grades would change each cell, especially which it would clear."""
    run = QuizRun(CourseTables(spark, data_dir), policy)
    return gradebook.preview_changes(run.grades, run.tables.gradebook)


def missing_quiz_files(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find slots and versions that have recorded attendance but no valid quiz file.

    A missing or rejected export would otherwise clear the grades of that whole group. A slot
    whose day is given by name matches no file, and is reported only if a student has no total.
    """
    tables = CourseTables(spark, data_dir)
    run = QuizRun(tables, policy)
    slots = rosters.login_slots(tables.gradebook, tables.timetable, policy)
    return safeguards.find_missing_quiz_files(
        run.tally, run.best_totals, run.lines, slots, tables.roster
    )


def uncounted_problems(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find problems that are excluded from a file's totals because they have no valid attempts.

    All students in that file are then graded out of fewer problems than the quiz contained.
    """
    return safeguards.find_uncounted_problems(
        QuizRun(CourseTables(spark, data_dir), policy).tally
    )


def suspect_sign_outs(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find sign-out times that fall outside a slot in which the student took the quiz.

    The sign-out time is the student's deadline, so entering ``2:40`` for ``14:40`` marks all their
    attempts late, and the reverse error extends the deadline into the night.
    """
    tables = CourseTables(spark, data_dir)
    attendance = parse_lines(tables.attendance, policy)
    return safeguards.find_sign_outs_outside_slots(
        tables.quiz_attempts, attendance, policy
    )


def conflicting_import_lines(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find students who appear more than once in a quiz import file with conflicting points.

    This happens when a login has two roster emails, and it is undefined which row takes effect.
    """
    return safeguards.find_conflicting_grades(
        QuizRun(CourseTables(spark, data_dir), policy).grades
    )


def email_correction_impact(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Report whose quiz totals would change if unambiguous email typos were corrected.

    An unmatched email is corrected if it has a unique closest roster email within edit distance 1.
    Only courses with a correction are graded, and both scenarios are evaluated in a single pass.
    """
    tables = CourseTables(spark, data_dir)
    suggestions = typos.suggest_emails(tables.quiz_attempts, tables.roster)
    corrections = materialize(typos.get_unambiguous_corrections(suggestions))
    affected_course_attempts = semi_join(tables.quiz_attempts, corrections, COURSE_KEY)
    tables = tables.replace(
        quiz_attempts=typos.append_corrected_attempts(
            affected_course_attempts, corrections
        )
    )
    scenarios = (
        what_if.build_grading_scenario(is_part=F.col(name))
        for name in ("as_typed", "as_meant")
    )
    return what_if.compare_grading_scenarios(
        QuizRun(tables, policy).check(), *scenarios
    )


def early_attempt_impact(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Report whose quiz totals would change if attempts before the slot start were excluded.

    The deadline rule has no lower bound, so it does not detect a quiz that was opened early.
    """
    checked = QuizRun(CourseTables(spark, data_dir), policy).check()
    strict_scenario = what_if.build_grading_scenario(
        counts=F.col("submitted_at") >= F.col("slot_start")
    )
    return what_if.compare_grading_scenarios(
        checked, what_if.build_grading_scenario(), strict_scenario
    )


def percent_regrade_impact(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Report whose quiz totals change when percent parsing switches from digits-only to decimal.

    Run this before regrading a quiz that was published using the digits-only parser.
    """
    checked = QuizRun(CourseTables(spark, data_dir), policy).check()
    return what_if.compare_parsing_modes(checked, old="digits", new="decimal")

"""Data quality checks that catch errors in course records before they affect grades."""

from pyspark.sql import DataFrame, SparkSession

from gradeloom.operators import identity, quality, typos
from gradeloom.operators.attendance import parse_lines, summarize_sheets
from gradeloom.operators.rosters import parse_timetable
from gradeloom.sources.tables import CourseTables


def percent_reading_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find score strings that are unparseable or that the digits-only parser gets wrong.

    That parser treats ``87.5%`` as 875 percent, so files graded with it may need regrading.
    """
    tables = CourseTables(spark, data_dir)
    return quality.compare_percent_parsers(
        quiz_attempts=tables.quiz_attempts, problem_scores=tables.problem_scores
    )


def repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate join keys that would fan out student, invitation or audit rows."""
    tables = CourseTables(spark, data_dir)
    slots = parse_timetable(tables.timetable)
    attendance = parse_lines(tables.attendance)
    return quality.find_duplicate_keys(
        tables.gradebook, tables.roster, slots, attendance
    )


def enrolment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each email appears in the roster, gradebook, attendance and submissions."""
    tables = CourseTables(spark, data_dir)
    attendance = parse_lines(tables.attendance)
    return quality.reconcile_enrolment(
        tables.gradebook, tables.roster, attendance, tables.quiz_attempts
    )


def attendance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each attendance sheet and count the entries that conflict with submissions."""
    tables = CourseTables(spark, data_dir)
    return summarize_sheets(parse_lines(tables.attendance), tables.quiz_attempts)


def suggest_email_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest likely roster matches for each unmatched submitter email.

    ``distance`` is 0 for a difference in case or spacing only, and 1 for a single-character edit.
    """
    tables = CourseTables(spark, data_dir)
    return typos.suggest_emails(tables.quiz_attempts, tables.roster)


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve identities across course rosters by shared login, email or student number.

    A cluster with multiple logins, emails or student numbers indicates an alias or mislinked rows.
    """
    return identity.cluster_roster(CourseTables(spark, data_dir).roster)

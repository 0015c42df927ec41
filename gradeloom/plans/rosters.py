"""Quiz preparation jobs: per-slot invite lists and attendance forms."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeloom.operators import attendance, rosters
from gradeloom.operators.joins import semi_join
from gradeloom.operators.keys import COURSE_KEY, STUDENT_ROW_KEY
from gradeloom.plans.intake import load_forms
from gradeloom.policy import DEFAULT_POLICY, Policy
from gradeloom.sinks.roster_files import write_attendance_sheets, write_invites
from gradeloom.sinks.stored_table import overwrite_table
from gradeloom.sources.tables import CourseTables
from gradeloom.workspace import materialize, resolve_output_dir


def timetable_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each timetable line into a practical code and a day-and-hour slot such as ``2.9``."""
    return rosters.parse_timetable(CourseTables(spark, data_dir).timetable)


def class_list(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Join gradebook, roster and timetable into a list of students with email and slot.

    Unmatched students are kept, and duplicate join keys produce one row per match.
    """
    output_columns = ("email", "user_id", "student_num", "practical", "slot")
    return build_class_list(CourseTables(spark, data_dir), policy).select(
        *STUDENT_ROW_KEY, "roster_row", "timetable_row", *output_columns
    )


def students_missing_email(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """List the students who cannot be invited or graded because they have no roster email."""
    return rosters.missing_emails(
        build_class_list(CourseTables(spark, data_dir), policy)
    )


def build_invites(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Build each slot's list of emails to invite; sections that meet at the same time share one.

    Writes ``invites/<course_id>/invites.txt``.
    """
    return publish_invites(
        CourseTables(spark, data_dir), resolve_output_dir(spark, out_dir), policy
    )


def build_attendance_sheets(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Generate the blank attendance forms that staff fill in, one sheet per practical.

    Writes ``attendance_sheets/<course_id>/<practical>.csv``, overwriting any existing form, so
    staff should fill in copies.
    """
    return publish_attendance_sheets(
        CourseTables(spark, data_dir), resolve_output_dir(spark, out_dir), policy
    )


def refresh_attendance_sheets(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Add newly enrolled students to the attendance sheets, preserving existing staff entries.

    The merged sheets are written to the ``attendance`` table with all attendance columns.
    """
    tables = CourseTables(spark, data_dir)
    students = rosters.list_students(tables.gradebook, tables.roster, policy)
    merged = rosters.refresh_sheets(tables.attendance, students)
    stored = overwrite_table(merged, resolve_output_dir(spark, out_dir), "attendance")
    return stored.drop("user_id", "student_num", "practical")


def reconcile_returned_sheets(
    spark: SparkSession,
    data_dir: str,
    *,
    folders: str | None = None,
    attendance_sheets: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Reconcile the returned attendance forms against those issued, per sheet.

    A missing form, a deleted line or an altered student number leaves students ungraded. Emails
    are counted as ``added`` to a sheet, ``removed`` from it, ``lost`` from all the course's forms,
    or ``renumbered``. See ``load_forms`` for the input locations.
    """
    tables = CourseTables(spark, data_dir)
    forms = load_forms(tables, folders, attendance_sheets, policy)
    issued = (
        rosters.list_students(tables.gradebook, tables.roster, policy)
        .withColumnRenamed("practical", "sheet")
        .withColumn("student_num", F.col("student_num").cast("bigint"))
        .dropna(subset="sheet")
    )
    sheets = attendance.compare_forms(issued, forms.attendance(), forms.forms())
    return semi_join(sheets, tables.gradebook, COURSE_KEY)


def wrong_slot_sittings(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find the students who took the quiz in a slot that they were not invited to."""
    tables = CourseTables(spark, data_dir)
    slots = rosters.login_slots(tables.gradebook, tables.timetable, policy)
    return rosters.find_wrong_slots(tables.quiz_attempts, slots, tables.roster)


def slot_clashes(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find the students whose quizzes in different courses fall in the same slot."""
    tables = CourseTables(spark, data_dir)
    slots = rosters.login_slots(tables.gradebook, tables.timetable, policy)
    return rosters.find_clashes(slots, tables.roster)


def build_class_list(tables: CourseTables, policy: Policy) -> DataFrame:
    """Join every student to their roster lines and timetable slots."""
    students = rosters.list_students(tables.gradebook, tables.roster, policy)
    return rosters.attach_slots(students, tables.timetable)


def publish_invites(tables: CourseTables, out_dir: str, policy: Policy) -> DataFrame:
    """Write the invite files and return one row per slot."""
    blocks = rosters.invite_blocks(
        build_class_list(tables, policy), tables.courses, policy
    )
    write_invites(blocks, f"{out_dir}/invites")
    return rosters.invite_lists(blocks)


def publish_attendance_sheets(
    tables: CourseTables, out_dir: str, policy: Policy
) -> DataFrame:
    """Write the blank attendance sheets and return their lines."""
    students = rosters.list_students(tables.gradebook, tables.roster, policy)
    forms = materialize(rosters.blank_forms(students))
    write_attendance_sheets(forms, f"{out_dir}/attendance_sheets", policy)
    return forms

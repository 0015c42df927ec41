"""Validate and ingest uploaded course files.

Each job reads the ``course_files`` table, or, if ``folders`` is given, the same files from
``<folders>/<course_id>/``. Invalid files are reported and never fail the job.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeloom.operators.joins import anti_join
from gradeloom.operators.keys import COURSE_KEY, FILE
from gradeloom.policy import DEFAULT_POLICY, Policy
from gradeloom.sinks.stored_table import KeyedTable
from gradeloom.sources.folders import (
    UploadedFiles,
    list_files_in_folders,
    list_files_in_table,
)
from gradeloom.sources.tables import CourseTables
from gradeloom.sources.uploads import (
    FORM_FOLDER,
    Uploads,
    decode_files,
    decode_returned_sheets,
)
from gradeloom.workspace import materialize, resolve_output_dir


def check_course_files(
    spark: SparkSession,
    data_dir: str,
    *,
    folders: str | None = None,
    out_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Classify uploaded files and report those that are unreadable or missing a required header.

    Failed files are written to the ``quarantined_files`` table with the failure reason.
    """
    blocks = decode_files(course_files(spark, data_dir, folders), policy=policy)
    uploads = Uploads(materialize(blocks.where("leads_file").drop("rows")), policy)
    quarantine_failed_uploads(uploads, resolve_output_dir(spark, out_dir))
    return uploads.statuses().drop("received_at")


def read_gradebook_files(
    spark: SparkSession, data_dir: str, *, folders: str | None = None
) -> DataFrame:
    """Load the gradebook exports, preserving row order, metadata rows and each course's columns."""
    return Uploads(
        decode_files(course_files(spark, data_dir, folders), ["gradebook"])
    ).gradebook()


def read_roster_files(
    spark: SparkSession,
    data_dir: str,
    *,
    folders: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Load the roster files into one typed table of logins, emails and student numbers."""
    blocks = decode_files(course_files(spark, data_dir, folders), ["roster"], policy)
    return Uploads(blocks, policy).roster()


def read_timetable_files(
    spark: SparkSession, data_dir: str, *, folders: str | None = None
) -> DataFrame:
    """Load the timetable files, which are tab-delimited despite their CSV extension."""
    return Uploads(
        decode_files(course_files(spark, data_dir, folders), ["timetable"])
    ).timetable()


def read_score_exports(
    spark: SparkSession,
    data_dir: str,
    *,
    folders: str | None = None,
    out_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Load CSV or workbook score exports, detecting the per-problem or totals layout from headers.

    Exports that are unreadable or match neither layout go to the ``quarantined_files`` table.
    """
    uploads = load_uploads(course_files(spark, data_dir, folders), ["scores"], policy)
    quarantine_failed_uploads(uploads, resolve_output_dir(spark, out_dir))
    return uploads.scores()


def read_quiz_workbooks(
    spark: SparkSession,
    data_dir: str,
    *,
    folders: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Load the first sheet of every quiz workbook into one attempt log.

    Workbooks that fail to load go to the ``quarantined_files`` table.
    """
    uploads = load_uploads(course_files(spark, data_dir, folders), ["quiz"])
    quarantine_failed_uploads(uploads, resolve_output_dir(spark, out_dir))
    return uploads.quiz_attempts().drop("received_at")


def read_attendance_workbooks(
    spark: SparkSession,
    data_dir: str,
    *,
    folders: str | None = None,
    out_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Union all attendance workbook sheets by column name, reading mixed-type cells as strings.

    Workbooks that fail to load go to the ``quarantined_files`` table.
    """
    uploads = load_uploads(
        course_files(spark, data_dir, folders), ["attendance"], policy
    )
    quarantine_failed_uploads(uploads, resolve_output_dir(spark, out_dir))
    return uploads.attendance()


def read_attendance_sheet_files(
    spark: SparkSession,
    data_dir: str,
    *,
    folders: str | None = None,
    attendance_sheets: str | None = None,
    out_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Union the completed attendance forms (one CSV per practical) by column name.

    See ``load_forms`` for the source locations. Invalid forms go to ``quarantined_files``.
    """
    forms = load_forms(
        CourseTables(spark, data_dir), folders, attendance_sheets, policy
    )
    quarantine_failed_uploads(forms, resolve_output_dir(spark, out_dir))
    return forms.attendance()


def course_files(
    spark: SparkSession, data_dir: str, folders: str | None
) -> UploadedFiles:
    """List uploaded files from ``folders`` if given, otherwise from the table in ``data_dir``."""
    if folders:
        return list_files_in_folders(spark, folders)
    return list_files_in_table(CourseTables(spark, data_dir).course_files)


def load_uploads(
    files: UploadedFiles, kinds: Collection[str], policy: Policy = DEFAULT_POLICY
) -> Uploads:
    """Decode the files of the given kinds and materialize the result for reuse within a job."""
    return Uploads(materialize(decode_files(files, kinds, policy), ["kind"]), policy)


def load_forms(
    tables: CourseTables,
    folders: str | None = None,
    attendance_sheets: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> Uploads:
    """Decode the completed attendance forms from the first configured source.

    In order of precedence: ``<attendance_sheets>/<course_id>/<sheet>.csv`` (the output layout of
    blank forms), ``<folders>/<course_id>/attendance/<sheet>.csv``, and the ``attendance_files``
    table.
    """
    root = attendance_sheets or folders
    subfolder = "" if attendance_sheets else FORM_FOLDER
    if root:
        files = list_files_in_folders(tables.spark, root)
    else:
        files = list_files_in_table(tables.attendance_files)
    return Uploads(
        materialize(decode_returned_sheets(files, subfolder, policy)), policy
    )


def load_returned_sheets(
    tables: CourseTables, folder: str, out_dir: str, policy: Policy = DEFAULT_POLICY
) -> tuple[CourseTables, DataFrame]:
    """Return ``tables`` with attendance loaded from ``<folder>/<course_id>/<practical>.csv``.

    Every student on an unreadable form would count as absent, so such forms are quarantined and
    their courses are skipped, as are courses with no forms. The skipped courses are also returned,
    with the same schema as ``Uploads.lacking``.
    """
    forms = load_forms(tables, attendance_sheets=folder, policy=policy)
    quarantine_failed_uploads(forms, out_dir)
    failed_courses = (
        forms.failures()
        .groupBy(*COURSE_KEY, "kind")
        .agg(F.max("reason").alias("reason"))
    )
    skipped_courses = materialize(
        forms.lacking(tables.courses, ["attendance"]).union(failed_courses).distinct()
    )
    courses = anti_join(tables.courses, skipped_courses, COURSE_KEY)
    return (
        tables.replace(attendance=forms.attendance(), courses=courses),
        skipped_courses,
    )


def quarantine_failed_uploads(uploads: Uploads, out_dir: str) -> None:
    """Upsert failed files into ``quarantined_files`` and delete entries for files that now pass."""
    table = KeyedTable(
        uploads.blocks.sparkSession, f"{out_dir}/quarantined_files", key=FILE
    )
    table.upsert(uploads.failures(), clearing=uploads.statuses())

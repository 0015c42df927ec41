"""Transformations for the gradebook export's rows, assignment columns and grades."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeloom.functions.columns import is_false_or_null
from gradeloom.functions.numbers import parse_points, is_same_grade
from gradeloom.functions.text import assignment_id
from gradeloom.operators.joins import skew_safe_left_join, join_aggregated, semi_join
from gradeloom.operators.keys import (
    CELL_KEY,
    COLUMN_KEY,
    COURSE_KEY,
    LOGIN_KEY,
    PERSON_KEY,
    STUDENT_ROW_KEY,
)
from gradeloom.operators.ordering import add_row_numbers

# Student identity columns, mapped to their headers in gradebook files.
IDENTITY_HEADERS = {
    "student": "Student",
    "id": "ID",
    "user_id": "SIS User ID",
    "login_id": "SIS Login ID",
    "section": "Section",
}
IDENTITY_COLUMNS = list(IDENTITY_HEADERS)

# An export starts with two metadata rows; the second holds the points possible.
POINTS_ROW = 1
FIRST_STUDENT_ROW = 2


def filter_student_rows(gradebook: DataFrame) -> DataFrame:
    """Return the student rows, excluding metadata rows."""
    return gradebook.where(F.col("row_no") >= FIRST_STUDENT_ROW)


def get_metadata_rows(gradebook: DataFrame) -> DataFrame:
    """Return the leading metadata rows, which an import file must also include."""
    return gradebook.where(F.col("row_no").between(0, FIRST_STUDENT_ROW - 1))


def join_roster_emails(gradebook: DataFrame, roster: DataFrame) -> DataFrame:
    """Join student rows to the roster on login, adding each match's ``email`` and ``roster_row``.

    Students missing from the roster are kept, with nulls.
    """
    emails = roster.select(*LOGIN_KEY, F.col("row_no").alias("roster_row"), "email")
    return skew_safe_left_join(filter_student_rows(gradebook), emails, LOGIN_KEY)


def get_enrolled_emails(gradebook: DataFrame, roster: DataFrame) -> DataFrame:
    """Return the roster rows that have an email and match a gradebook student."""
    return semi_join(
        roster.where(F.isnotnull("email")), filter_student_rows(gradebook), LOGIN_KEY
    )


def add_points_possible(columns: DataFrame, gradebook: DataFrame) -> DataFrame:
    """Add ``points_possible`` to gradebook columns; null if the value is missing or non-numeric."""
    points_possible = (
        gradebook.where(F.col("row_no") == POINTS_ROW)
        .select(*COURSE_KEY, F.posexplode("cells").alias("col_no", "cell"))
        .select(*COLUMN_KEY, parse_points(F.col("cell")).alias("points_possible"))
    )
    return columns.join(points_possible, COLUMN_KEY, "left")


def get_assignment_columns(columns: DataFrame, gradebook: DataFrame) -> DataFrame:
    """The columns whose header carries an assignment id, with that id and the points possible."""
    return add_points_possible(_with_assignment_id(columns), gradebook)


def build_assignment_menu(columns: DataFrame, gradebook: DataFrame) -> DataFrame:
    """Return the assignment columns with a 1-based ``menu_no`` per course, ordered by header."""
    menu = add_row_numbers(
        _with_assignment_id(columns), COURSE_KEY, ["header", "col_no"], "place"
    )
    menu_no = (F.col("place") + 1).cast("int").alias("menu_no")
    return add_points_possible(menu, gradebook).select(
        *COLUMN_KEY, "header", "assignment_id", menu_no, "points_possible"
    )


def resolve_columns(
    requests: DataFrame, columns: DataFrame, gradebook: DataFrame
) -> DataFrame:
    """Match each request to the first header that contains but does not start with ``wanted``.

    Adds ``col_no``, ``header``, ``points_possible`` and ``status`` (``ok``, ``no_column`` or
    ``no_points``). To avoid comparing requests with every column in their course, headers are
    exploded into substrings of the lengths requested in that course, which allows an equi-join.
    """
    join_key = [*COURSE_KEY, "wanted"]
    header = F.col("header")
    search_length = F.col("width")
    non_empty_requests = requests.where(F.col("wanted") != "")
    search_lengths = non_empty_requests.select(
        *COURSE_KEY, F.length("wanted").alias("width")
    ).distinct()
    substrings = (
        columns.join(search_lengths, COURSE_KEY)
        .where(F.length(header) > search_length)
        .withColumn(
            "start",
            F.explode(F.sequence(F.lit(2), F.length(header) - search_length + 1)),
        )
        .withColumn("wanted", F.substring(header, F.col("start"), search_length))
        .where(~F.startswith(header, "wanted"))
    )
    first_matches = (
        semi_join(substrings, non_empty_requests, join_key)
        .groupBy(join_key)
        .agg(F.min("col_no").alias("col_no"))
    )
    resolved = join_aggregated(requests, first_matches, join_key, "left").join(
        columns, COLUMN_KEY, "left"
    )
    status = (
        F.when(F.isnull("col_no"), "no_column")
        .when(F.isnull("points_possible"), "no_points")
        .otherwise("ok")
    )
    return add_points_possible(resolved, gradebook).withColumn("status", status)


def get_existing_grades(columns: DataFrame, gradebook: DataFrame) -> DataFrame:
    """Return each non-null student assignment cell as raw text, ``points`` and ``fraction``."""
    fraction = F.try_divide("points", "points_possible").alias("fraction")
    cells = (
        filter_student_rows(gradebook)
        .select(
            *STUDENT_ROW_KEY,
            "user_id",
            F.posexplode("cells").alias("col_no", "cell_raw"),
        )
        .where(F.isnotnull("cell_raw"))
        .join(_with_assignment_id(columns), COLUMN_KEY)
    )
    return (
        add_points_possible(cells, gradebook)
        .withColumn("points", parse_points(F.col("cell_raw")))
        .select(*CELL_KEY, "user_id", "assignment_id", "cell_raw", "points", fraction)
    )


def get_existing_points(columns: DataFrame, gradebook: DataFrame) -> DataFrame:
    """Return the ``points`` of each student assignment cell that has a numeric value."""
    return (
        get_existing_grades(columns, gradebook)
        .where(F.isnotnull("points"))
        .select(*CELL_KEY, "points")
    )


def scale_totals_to_points(
    students: DataFrame, targets: DataFrame, best_totals: DataFrame
) -> DataFrame:
    """Scale each student's best total to the points possible in their course's target column.

    ``students`` comes from ``join_roster_emails``. A missing total gives null rather than zero,
    regardless of the existing gradebook value. Points are neither rounded nor clipped.
    """
    points = (F.col("best_total") * F.col("points_possible")).alias("points")
    return (
        join_aggregated(students, best_totals, PERSON_KEY, "left")
        .join(targets, COURSE_KEY)
        .select(
            *STUDENT_ROW_KEY,
            "roster_row",
            *IDENTITY_COLUMNS,
            "email",
            "col_no",
            "header",
            points,
        )
    )


def get_max_points_per_cell(grades: DataFrame) -> DataFrame:
    """Return the maximum ``points`` per cell, since a student may have several emails."""
    return grades.groupBy(CELL_KEY).agg(F.max("points").alias("points"))


def preview_changes(grades: DataFrame, gradebook: DataFrame) -> DataFrame:
    """Classify the ``effect`` that uploading ``grades`` would have on each student's current cell."""
    old_points = F.col("old_points")
    new_points = F.col("new_points")
    was_blank = is_false_or_null(F.col("old_raw") != "")
    change_type = (
        F.when(was_blank & new_points.isNull(), "none")
        .when(was_blank, "added")
        .when(new_points.isNull(), "erased")
        .when(old_points.isNull(), "replaced_text")
        .when(is_same_grade(new_points, old_points), "same")
        .when(new_points > old_points, "raised")
        .otherwise("lowered")
    )
    return (
        get_max_points_per_cell(grades)
        .withColumnRenamed("points", "new_points")
        .join(gradebook, STUDENT_ROW_KEY)
        .withColumn("old_raw", F.get("cells", "col_no"))
        .withColumn("old_points", parse_points(F.col("old_raw")))
        .select(
            *STUDENT_ROW_KEY,
            "user_id",
            "old_raw",
            old_points,
            new_points,
            change_type.alias("effect"),
        )
    )


def compute_term_totals(
    cells: DataFrame, columns: DataFrame, gradebook: DataFrame
) -> DataFrame:
    """Compute each student's total over assignments with positive points possible.

    Blanks are never treated as zero: they count as ``missing`` and are excluded from ``possible``.
    """
    gradable_assignments = get_assignment_columns(columns, gradebook).where(
        F.col("points_possible") > 0
    )
    student_totals = (
        cells.where(F.isnotnull("points"))
        .join(gradable_assignments, COLUMN_KEY)
        .groupBy(STUDENT_ROW_KEY)
        .agg(
            F.count("*").alias("graded"),
            F.sum("points").alias("earned"),
            F.sum("points_possible").alias("possible"),
        )
    )
    assignment_counts = gradable_assignments.groupBy(COURSE_KEY).agg(
        F.count("*").alias("assigned")
    )
    students = filter_student_rows(gradebook).join(
        student_totals, STUDENT_ROW_KEY, "left"
    )
    return (
        join_aggregated(students, assignment_counts, COURSE_KEY, "left")
        .fillna(0, ["graded", "assigned", "earned", "possible"])
        .select(
            *STUDENT_ROW_KEY,
            "user_id",
            "graded",
            (F.col("assigned") - F.col("graded")).alias("missing"),
            "earned",
            "possible",
            F.try_divide("earned", "possible").alias("fraction"),
        )
    )


def _with_assignment_id(columns: DataFrame) -> DataFrame:
    columns_with_id = columns.withColumn(
        "assignment_id", assignment_id(F.col("header"))
    )
    return columns_with_id.where(F.isnotnull("assignment_id"))

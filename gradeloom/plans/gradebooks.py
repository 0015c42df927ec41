"""Gradebook jobs: list columns and grades, and apply changes from imports and the quiz."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeloom.operators import gradebook, history
from gradeloom.operators.keys import COURSE_KEY
from gradeloom.plans.import_batch import ImportBatch
from gradeloom.plans.quiz_run import QuizRun
from gradeloom.plans.stored_gradebook import StoredGradebook
from gradeloom.policy import DEFAULT_POLICY, Policy
from gradeloom.sources.tables import CourseTables
from gradeloom.workspace import resolve_output_dir, run_concurrently


def assignment_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the assignment columns that an import can target in each gradebook.

    ``menu_no`` numbers the columns within each course, ordered by header.
    """
    tables = CourseTables(spark, data_dir)
    return gradebook.build_assignment_menu(tables.gradebook_columns, tables.gradebook)


def resolve_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the target column, if any, and its points possible for each quiz and import run."""
    tables = CourseTables(spark, data_dir)
    quizzes = tables.courses.select(
        F.lit("quiz").alias("kind"),
        *COURSE_KEY,
        F.col("quiz_assignment_id").alias("wanted"),
    )
    runs = tables.import_runs.select(
        F.lit("import").alias("kind"),
        *COURSE_KEY,
        "run_id",
        F.col("assignment_id").alias("wanted"),
    )
    requests = runs.unionByName(quizzes, allowMissingColumns=True)
    resolved = gradebook.resolve_columns(
        requests, tables.gradebook_columns, tables.gradebook
    )
    return resolved.select(
        *runs.columns, "col_no", "header", "points_possible", "status"
    )


def gradebook_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the wide gradebooks, whose columns differ, into one long table of existing grades."""
    tables = CourseTables(spark, data_dir)
    return gradebook.get_existing_grades(tables.gradebook_columns, tables.gradebook)


def upsert_gradebook(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Upsert all accepted imports into the stored ``gradebook`` table and return it.

    The latest run for each column takes precedence, and its blank values clear existing grades.
    The job is idempotent.
    """
    tables = CourseTables(spark, data_dir)
    stored_gradebook = StoredGradebook(
        tables.spark, f"{resolve_output_dir(spark, out_dir)}/gradebook"
    )
    batch, _ = run_concurrently(
        spark,
        lambda: ImportBatch(tables, policy),
        lambda: stored_gradebook.start_from(tables),
    )
    stored_gradebook.merge(batch)
    return stored_gradebook.cells()


def grade_history(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Report which import run set, updated or cleared each grade, with the validity interval."""
    tables = CourseTables(spark, data_dir)
    batch = ImportBatch(tables, policy)
    initial_cells = gradebook.get_existing_points(
        tables.gradebook_columns, tables.gradebook
    )
    return history.build_change_history(
        initial_cells, batch.accepted, batch.cells(batch.accepted)
    )


def term_totals(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Apply all imports, then the quiz, to existing grades and compute term-to-date totals."""
    tables = CourseTables(spark, data_dir)
    quiz = QuizRun(tables, policy)
    batch, quiz_grades = run_concurrently(
        spark, lambda: ImportBatch(tables, policy), lambda: quiz.grades
    )
    latest_runs = history.get_latest_runs(batch.accepted)
    cells = gradebook.get_existing_grades(tables.gradebook_columns, tables.gradebook)
    cells = history.replace_columns(cells, latest_runs, batch.cells(latest_runs))
    cells = history.replace_columns(
        cells, quiz.targets, gradebook.get_max_points_per_cell(quiz_grades)
    )
    return gradebook.compute_term_totals(
        cells, tables.gradebook_columns, tables.gradebook
    )

"""Import run ordering and gradebook change history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gradeloom.functions.columns import is_false_or_null
from gradeloom.functions.numbers import is_same_grade
from gradeloom.operators.joins import join_aggregated
from gradeloom.operators.keys import CELL_KEY, COLUMN_KEY
from gradeloom.operators.ordering import add_row_numbers
from gradeloom.workspace import materialize

# Runs are applied in request order, with the run id as a tiebreaker.
RUN_ORDER = ["run_at", "run_id"]


def get_latest_runs(runs: DataFrame) -> DataFrame:
    """Return the latest run for each gradebook column.

    Spark keeps only the latest run per column in each task before the shuffle.
    """
    latest_first = Window.partitionBy(COLUMN_KEY).orderBy(*map(F.desc, RUN_ORDER))
    ranked = runs.withColumn("rank", F.row_number().over(latest_first))
    return ranked.where(F.col("rank") == 1).drop("rank")


def replace_columns(
    cells: DataFrame, columns: DataFrame, new_cells: DataFrame
) -> DataFrame:
    """Overwrite the given distinct gradebook ``columns`` in ``cells`` with ``new_cells``."""
    unchanged_cells = join_aggregated(cells, columns, COLUMN_KEY, "left_anti")
    return unchanged_cells.select(*CELL_KEY, "points").unionByName(
        new_cells.select(*CELL_KEY, "points")
    )


def build_change_history(
    initial_cells: DataFrame, runs: DataFrame, run_cells: DataFrame
) -> DataFrame:
    """Return one row per cell and accepted run that inserts, updates or erases it.

    The runs on each column are numbered as steps. A value written by a step is that step's new
    value and the next step's old value, so the cost scales with the number of existing grades and
    blank cells are never processed.
    """
    steps = materialize(
        add_row_numbers(
            runs.select(*COLUMN_KEY, *RUN_ORDER), COLUMN_KEY, RUN_ORDER, "step"
        )
    )
    step = F.col("step")
    source_step = F.col("set_by")
    points = F.col("points")
    cell_versions = (
        run_cells.join(steps.select("run_id", step.alias("set_by")), "run_id")
        .select(*CELL_KEY, points, source_step)
        .unionByName(initial_cells.withColumn("set_by", F.lit(-1)))
    )
    old = F.col("old_points")
    new = F.col("new_points")
    action = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "erased")
        .otherwise("updated")
    )
    return (
        cell_versions.withColumn(
            "step", F.explode(F.array(source_step, source_step + 1))
        )
        .groupBy(*CELL_KEY, step)
        .agg(
            F.max(F.when(source_step < step, points)).alias("old_points"),
            F.max(F.when(source_step == step, points)).alias("new_points"),
        )
        .where(is_false_or_null(is_same_grade(old, new)))
        .join(steps, [*COLUMN_KEY, "step"])
        .select(
            *CELL_KEY,
            "run_id",
            old,
            new,
            action.alias("action"),
            F.col("run_at").alias("valid_from"),
            F.lead("run_at")
            .over(Window.partitionBy(CELL_KEY).orderBy(step))
            .alias("valid_to"),
        )
    )

"""A persistent gradebook table that import runs are merged into."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeloom.operators.gradebook import get_existing_points
from gradeloom.operators.history import RUN_ORDER, get_latest_runs
from gradeloom.operators.keys import CELL_KEY, COLUMN_KEY
from gradeloom.plans.import_batch import ImportBatch
from gradeloom.sinks.stored_table import KeyedTable
from gradeloom.sources.tables import CourseTables

_COLUMN_VERSION_KEY = [*COLUMN_KEY, *RUN_ORDER]


class StoredGradebook:
    """Stores the gradebook cells that have points, each with the run that wrote it.

    A run replaces its whole gradebook column in one atomic commit, so an interrupted job leaves no
    partial update, and a merge writes only the changed columns. Each column also has a version row
    with no student, which records its latest run. That row blocks older runs even after a run has
    cleared every cell, so merges are idempotent and order-independent.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._table = KeyedTable(spark, path, key=COLUMN_KEY, bucket_by=COLUMN_KEY)

    def start_from(self, tables: CourseTables) -> None:
        """Initialize the table from the gradebook export, unless it already exists."""
        if not self._table.exists():
            null = F.lit(None)
            null_run_columns = {
                "run_id": null.cast("bigint"),
                "run_at": null.cast("timestamp_ntz"),
            }
            cells = get_existing_points(tables.gradebook_columns, tables.gradebook)
            self._table.upsert(cells.withColumns(null_run_columns))

    def merge(self, batch: ImportBatch) -> None:
        """Upsert each column's latest accepted run, unless a newer one has already been applied."""
        existing_rows = self._table.matching(batch.accepted, COLUMN_KEY)
        applied_runs = existing_rows.where(F.isnull("row_no")).select(
            _COLUMN_VERSION_KEY
        )
        candidate_runs = batch.accepted.unionByName(
            applied_runs, allowMissingColumns=True
        )
        new_runs = get_latest_runs(candidate_runs).join(
            applied_runs, "run_id", "left_anti"
        )
        cells = batch.cells(new_runs)
        self._table.upsert(
            cells.unionByName(
                new_runs.select(_COLUMN_VERSION_KEY), allowMissingColumns=True
            )
        )

    def cells(self) -> DataFrame:
        """Return the current grades; ``run_id`` is null for those that no run has updated."""
        return (
            self._table.read()
            .where(F.isnotnull("row_no"))
            .select(*CELL_KEY, "points", "run_id")
        )

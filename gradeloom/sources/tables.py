"""Input table schemas and readers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gradeloom import filesystem
from gradeloom.session import bind_to_job_session, get_job_session
from gradeloom.sizing import (
    get_parallelism,
    tune_partitions_for_sort,
    scale_shuffle_partitions_for,
)

SCHEMAS = {
    "courses": """course_id BIGINT, code STRING, faculty STRING, quiz_assignment_id STRING,
        grace_seconds DOUBLE, enforce_attendance BOOLEAN, enforce_version BOOLEAN""",
    "import_runs": """run_id BIGINT, course_id BIGINT, path STRING, assignment_id STRING,
        run_at TIMESTAMP_NTZ""",
    "gradebook_columns": "course_id BIGINT, col_no INT, header STRING",
    "gradebook": """course_id BIGINT, row_no BIGINT, student STRING, id STRING, user_id STRING,
        login_id STRING, section STRING, integration_id DOUBLE, cells ARRAY<STRING>""",
    "roster": "course_id BIGINT, row_no BIGINT, user_id STRING, email STRING, student_num BIGINT",
    "timetable": """course_id BIGINT, row_no BIGINT, section_raw STRING, day_raw STRING,
        time_raw STRING""",
    "attendance": """course_id BIGINT, sheet STRING, row_no BIGINT, email STRING, user_id STRING,
        student_num BIGINT, practical STRING, present_raw STRING, time_out_raw STRING,
        comments STRING""",
    "quiz_attempts": """course_id BIGINT, path STRING, row_no BIGINT, student_name STRING,
        email STRING, assignment_title STRING, problem_id STRING, problem_title STRING,
        score_raw STRING, submitted_raw STRING, received_at TIMESTAMP_NTZ""",
    "problem_scores": """course_id BIGINT, path STRING, row_no BIGINT, email STRING,
        problem_id STRING, score_raw STRING""",
    "total_scores": """course_id BIGINT, path STRING, row_no BIGINT, sid STRING, user_id STRING,
        total_score DOUBLE, max_points DOUBLE""",
    "course_files": "course_id BIGINT, path STRING, content BINARY, received_at TIMESTAMP_NTZ",
    "attendance_files": "course_id BIGINT, path STRING, content BINARY, received_at TIMESTAMP_NTZ",
    "course_reuploads": """upload_id BIGINT, course_id BIGINT, path STRING, content BINARY,
        received_at TIMESTAMP_NTZ""",
}

# Control tables that specify what to process. Staff maintain them, so CSV is also accepted.
REQUEST_TABLES = ("courses", "import_runs")

# Maximum input per core in a streaming micro-batch, regardless of backlog size.
BATCH_BYTES_PER_CORE = 256 * 2**20


def get_column_names(table: str) -> list[str]:
    """Return the column names of a table in ``SCHEMAS``, in schema order."""
    return StructType.fromDDL(SCHEMAS[table]).names


class CourseTables:
    """Input tables for any number of courses, with one attribute per table in ``SCHEMAS``.

    Each table is read from ``<folder>/<name>.parquet`` on first access, unless overridden by a
    DataFrame keyword argument. ``REQUEST_TABLES`` are read from ``<folder>/<name>.csv`` if it
    exists. The CSV may contain any subset of the table's columns; missing columns are null.

    Attributes:
        spark: The job-scoped session used to read the tables. See ``get_job_session``.
    """

    courses: DataFrame
    import_runs: DataFrame
    gradebook_columns: DataFrame
    gradebook: DataFrame
    roster: DataFrame
    timetable: DataFrame
    attendance: DataFrame
    quiz_attempts: DataFrame
    problem_scores: DataFrame
    total_scores: DataFrame
    course_files: DataFrame
    attendance_files: DataFrame
    course_reuploads: DataFrame

    def __init__(
        self, spark: SparkSession, folder: str | None = None, **given: DataFrame
    ):
        if unknown_tables := given.keys() - SCHEMAS.keys():
            raise ValueError(f"unknown tables: {', '.join(sorted(unknown_tables))}")
        self.spark = get_job_session(spark)
        self.folder = folder
        self._tables = {
            name: bind_to_job_session(table, self.spark)
            for name, table in given.items()
        }
        for name, table in self._tables.items():
            if table is not given[name]:
                scale_shuffle_partitions_for(table)

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._tables:
            self._tables[name] = self._read(name)
            scale_shuffle_partitions_for(self._tables[name])
        return self._tables[name]

    def replace(self, **tables: DataFrame) -> "CourseTables":
        """Return a copy with the given tables replaced."""
        return CourseTables(self.spark, self.folder, **(self._tables | tables))

    def stream(
        self, name: str, files_per_batch: int | None = None, *, sorts_rows: bool = False
    ) -> DataFrame:
        """Stream a table's Parquet files as they arrive, in bounded micro-batches.

        Shuffle partitions are scaled to the folder's current size. Set ``sorts_rows`` to reduce
        the input per task for jobs that sort, since they hold a task's entire input in memory.
        """
        backlog = self.spark.read.schema(SCHEMAS[name]).parquet(self._path(name))
        scale_shuffle_partitions_for(backlog)
        if sorts_rows:
            tune_partitions_for_sort(backlog)
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        else:
            reader = reader.option(
                "maxBytesPerTrigger", BATCH_BYTES_PER_CORE * get_parallelism(self.spark)
            )
        if filesystem.is_file(self.spark.sparkContext, self._path(name)):
            # The file source only accepts directories and globs, so use a glob for a single file.
            return reader.parquet(self._path("{" + name + "}"))
        return reader.parquet(self._path(name))

    def _read(self, name: str) -> DataFrame:
        csv_path = self._path(name, "csv")
        if name not in REQUEST_TABLES or not filesystem.is_file(
            self.spark.sparkContext, csv_path
        ):
            return self.spark.read.schema(SCHEMAS[name]).parquet(self._path(name))
        raw_df = self.spark.read.csv(csv_path, header=True, escape='"')
        schema = StructType.fromDDL(SCHEMAS[name])
        if unknown_columns := set(raw_df.columns) - set(schema.names):
            raise ValueError(
                f"unknown columns in {csv_path}: {', '.join(sorted(unknown_columns))}"
            )
        missing_columns = {
            column: F.lit(None)
            for column in schema.names
            if column not in raw_df.columns
        }
        typed_columns = (F.col(field.name).cast(field.dataType) for field in schema)
        return raw_df.withColumns(missing_columns).select(*typed_columns)

    def _path(self, name: str, extension: str = "parquet") -> str:
        if self.folder is None:
            raise ValueError(
                f"table {name} was not given, and there is no folder to read it from"
            )
        return f"{self.folder}/{name}.{extension}"

"""Exactly-once streaming ingestion of quiz attempts and workbooks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeloom.operators.attempts import (
    GRADED_COLUMNS,
    rejection_reason,
    parse_attempts,
)
from gradeloom.operators.joins import anti_join
from gradeloom.operators.keys import FILE
from gradeloom.plans.intake import load_uploads
from gradeloom.policy import DEFAULT_POLICY, Policy
from gradeloom.sinks.stored_table import KeyedTable, StoredTable
from gradeloom.sources.folders import list_files_in_table
from gradeloom.sources.tables import CourseTables
from gradeloom.sources.uploads import path_filters_by_kind
from gradeloom.streaming.runner import catch_up
from gradeloom.workspace import resolve_output_dir

_TYPED_ATTEMPTS_SCHEMA = """course_id BIGINT, path STRING, row_no BIGINT, email STRING, problem_id STRING,
    version STRING, slot_start TIMESTAMP_NTZ, score DOUBLE, submitted_at TIMESTAMP_NTZ,
    quarantined BOOLEAN, reason STRING, raw STRUCT<score_raw: STRING, submitted_raw: STRING>"""
_WORKBOOK_LOG_SCHEMA = """course_id BIGINT, path STRING, received_at TIMESTAMP_NTZ, status STRING,
    stored_rows BIGINT, submitters BIGINT"""


def stream_attempt_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Deduplicate and parse incoming attempts, and append them to the ``typed_attempts`` table.

    Malformed rows are flagged as ``quarantined`` and stored with a ``reason`` and their ``raw``
    text; other rows in the same file load normally. The query is stateless: each micro-batch is
    deduplicated with an anti join against the stored rows for the same files.
    """
    tables = CourseTables(spark, data_dir)
    path = f"{resolve_output_dir(spark, out_dir)}/typed_attempts"
    attempts_table = StoredTable(
        tables.spark, path, bucket_by=FILE, schema=_TYPED_ATTEMPTS_SCHEMA
    )

    def append_new_attempts(attempts: DataFrame, batch_id: int) -> None:
        row_key = [*FILE, "row_no"]
        is_malformed = F.isnotnull("fault")
        new_attempts = anti_join(
            attempts.dropDuplicates(row_key),
            attempts_table.matching(attempts, FILE),
            row_key,
        )
        typed_attempts = parse_attempts(new_attempts, policy).select(
            *row_key,
            *("email", "problem_id", "version", "slot_start", "score", "submitted_at"),
            is_malformed.alias("quarantined"),
            rejection_reason(F.col("fault")).alias("reason"),
            F.when(is_malformed, F.struct("score_raw", "submitted_raw")).alias("raw"),
        )
        attempts_table.append(typed_attempts, batch_id)

    attempts = tables.stream("quiz_attempts", files_per_batch, sorts_rows=True)
    catch_up(attempts.select(GRADED_COLUMNS), append_new_attempts, path)
    return attempts_table.read().drop("reason", "raw")


def stream_workbook_intake(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    take_corrections: bool = False,
) -> DataFrame:
    """Load each uploaded quiz workbook into the ``quiz_attempts`` table and log its status.

    Returns the ``workbook_log`` table. Failed workbooks are logged without stopping the stream.
    Paths already in the log are skipped unless ``take_corrections`` is set, in which case a later
    upload fully replaces the earlier one.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    tables = CourseTables(spark, data_dir)
    job_spark = tables.spark
    attempts_table = KeyedTable(job_spark, f"{out_dir}/quiz_attempts", FILE)
    log_table = KeyedTable(
        job_spark,
        f"{out_dir}/workbook_log",
        FILE,
        bucket_by=FILE,
        schema=_WORKBOOK_LOG_SCHEMA,
    )

    def load_workbooks(files: DataFrame, batch_id: int) -> None:
        logged_files = log_table.matching(files, FILE).select(
            *FILE, F.col("received_at").alias("logged_at")
        )
        is_correction = F.lit(take_corrections) & (
            F.col("received_at") > F.col("logged_at")
        )
        agg_func = F.max if take_corrections else F.min
        files_to_load = (
            files.join(logged_files, FILE, "left")
            .where(F.isnull("logged_at") | is_correction)
            .groupBy(FILE)
            .agg(agg_func(F.struct("received_at", "content")).alias("upload"))
            .select(*FILE, "upload.*")
        )
        uploads = load_uploads(list_files_in_table(files_to_load), ["quiz"])
        attempts = uploads.quiz_attempts()
        counts = attempts.groupBy(FILE).agg(
            F.count("*").alias("stored_rows"),
            F.count_distinct("email").alias("submitters"),
        )
        statuses = uploads.statuses().select(*FILE, "received_at", "status")
        attempts_table.upsert(attempts, statuses, batch_id)
        log_table.upsert(
            statuses.join(counts, FILE, "left").fillna(0), commit_no=batch_id
        )

    files = tables.stream("course_files", files_per_batch)
    catch_up(
        files.where(path_filters_by_kind()["quiz"]), load_workbooks, log_table.path
    )
    return log_table.read()

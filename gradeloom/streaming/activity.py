"""Streaming jobs that monitor quiz activity as attempt logs arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeloom.functions.clock import seconds_past
from gradeloom.operators.attempts import GRADED_COLUMNS, parse_attempts
from gradeloom.operators.keys import FILE, PERSON_KEY
from gradeloom.operators.sessions import build_activity_spans, merge_spans
from gradeloom.plans.quiz_run import QuizRun
from gradeloom.policy import DEFAULT_POLICY, Policy
from gradeloom.sinks.stored_table import KeyedTable, StoredTable
from gradeloom.sources.tables import CourseTables
from gradeloom.streaming.runner import catch_up
from gradeloom.workspace import materialize, resolve_output_dir

_LATE_ATTEMPTS_SCHEMA = """course_id BIGINT, path STRING, row_no BIGINT, email STRING,
    submitted_at TIMESTAMP_NTZ, cutoff TIMESTAMP_NTZ, seconds_past_due DOUBLE"""
_SUBMISSION_LOAD_SCHEMA = """course_id BIGINT, window_start TIMESTAMP_NTZ, attempts BIGINT,
    full_marks BIGINT, mean_score DOUBLE"""
_WORK_SESSIONS_SCHEMA = """course_id BIGINT, email STRING, first_at TIMESTAMP_NTZ, last_at TIMESTAMP_NTZ,
    attempts BIGINT"""


def stream_late_attempts(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Append attempts submitted after their cutoff to the ``late_attempts`` table.

    Rows are evaluated individually: no file is rejected, and an unparseable sign-out time is
    treated as missing.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    tables = CourseTables(spark, data_dir)
    audit_table = StoredTable(
        tables.spark, f"{out_dir}/late_attempts", schema=_LATE_ATTEMPTS_SCHEMA
    )

    def append_late_attempts(attempts: DataFrame, batch_id: int) -> None:
        evaluated_attempts = QuizRun(
            tables.replace(quiz_attempts=attempts), policy
        ).verdicts()
        seconds_past_due = seconds_past(F.col("submitted_at"), F.col("cutoff")).alias(
            "seconds_past_due"
        )
        columns = (*FILE, "row_no", "email", "submitted_at", "cutoff", seconds_past_due)
        audit_table.append(evaluated_attempts.where("late").select(*columns), batch_id)

    attempts = tables.stream("quiz_attempts", files_per_batch)
    catch_up(attempts.select(GRADED_COLUMNS), append_late_attempts, audit_table.path)
    return audit_table.read()


def stream_submission_load(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    window_minutes: int = 5,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Count submissions per course in tumbling windows to reveal outages and deadline spikes.

    Each micro-batch upserts its updated windows into the ``submission_load`` table.
    """
    tables = CourseTables(spark, data_dir)
    path = f"{resolve_output_dir(spark, out_dir)}/submission_load"
    load_table = KeyedTable(
        tables.spark,
        path,
        ["course_id", "window_start"],
        schema=_SUBMISSION_LOAD_SCHEMA,
    )
    attempts = tables.stream("quiz_attempts", files_per_batch)
    window_stats = (
        parse_attempts(attempts, policy)
        .groupBy("course_id", F.window("submitted_at", f"{window_minutes} minutes"))
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(F.col("score") >= 1).alias("full_marks"),
            F.avg("score").alias("mean_score"),
        )
        .withColumn("window_start", F.col("window.start"))
        .select(*load_table.key, "attempts", "full_marks", "mean_score")
    )

    def upsert_windows(updated_windows: DataFrame, batch_id: int) -> None:
        # Spark only commits aggregation state if the batch is consumed, so materialize it even
        # when its output has already been written.
        load_table.upsert(materialize(updated_windows), commit_no=batch_id)

    catch_up(window_stats, upsert_windows, path, output_mode="update")
    return load_table.read()


def stream_work_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    gap_minutes: int = 20,
) -> DataFrame:
    """Sessionize each student's attempts to reveal repeat sittings and resumed work.

    A session ends after a gap longer than ``gap_minutes``. Late-arriving rows can extend or merge
    sessions, so each micro-batch rewrites its students' sessions in the ``work_sessions`` table.
    """
    tables = CourseTables(spark, data_dir)
    path = f"{resolve_output_dir(spark, out_dir)}/work_sessions"
    sessions_table = KeyedTable(
        tables.spark,
        path,
        PERSON_KEY,
        bucket_by=PERSON_KEY,
        schema=_WORK_SESSIONS_SCHEMA,
    )

    def upsert_sessions(attempts: DataFrame, batch_id: int) -> None:
        spans = build_activity_spans(attempts, gap_minutes)
        if sessions_table.exists():
            spans = materialize(spans)
            spans = spans.unionByName(sessions_table.matching(spans, PERSON_KEY))
        sessions_table.upsert(merge_spans(spans, gap_minutes), commit_no=batch_id)

    attempts = tables.stream("quiz_attempts", files_per_batch)
    submission_times = parse_attempts(attempts).select(*PERSON_KEY, "submitted_at")
    catch_up(submission_times, upsert_sessions, sessions_table.path)
    return sessions_table.read()

"""Streaming results match batch results regardless of arrival order, batching and restarts."""

import random
import re
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from gradeloom import sizing
from gradeloom.catalog import JOBS
from gradeloom.sinks.stored_table import KeyedTable
from gradeloom.sources import tables as sources
from gradeloom.streaming import activity, grades, ingest
from tests.support.example_course import make_email, make_example_course
from tests.support.files import make_upload, make_workbook
from tests.support.odd_records import generate_edge_case_records
from tests.support.tables import (
    add_parquet_file,
    assert_same_rows,
    run_reference_sql,
    select_sorted,
    collect_rows,
    read_stored_rows,
    write_tables,
)
from tests.test_uploads import QUIZ_HEADERS

STREAMED_TABLES = {
    "stream_attempt_ingest": "quiz_attempts",
    "stream_late_attempts": "quiz_attempts",
    "stream_submission_load": "quiz_attempts",
    "stream_work_sessions": "quiz_attempts",
    "stream_quiz_grades": "quiz_attempts",
    "stream_gradebook_upserts": "import_runs",
}


def uncommit_last_batch(out_dir) -> None:
    """Delete the latest checkpoint commit to simulate a crash after writing the batch's output."""
    (commits_dir,) = out_dir.glob("*_checkpoint/commits")
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def stream_in_batches_with_replay(spark, name: str, folder) -> list[tuple]:
    """Stream a table randomly split into three files, restarting with a replay before the last.

    Return the (actual, expected) rows for each run.
    """
    records = generate_edge_case_records(seed=3)
    table = STREAMED_TABLES[name]
    shuffled_rows = random.Random(0).sample(records[table], len(records[table]))
    data_dir = write_tables(folder / "in", **records | {table: shuffled_rows[0::3]})
    comparisons = []
    for file_index in (1, 2):
        add_parquet_file(data_dir, table, shuffled_rows[file_index::3])
        result_df = JOBS[name](
            spark, data_dir, out_dir=folder / "out", files_per_batch=1
        )
        comparisons.append((collect_rows(result_df), run_reference_sql(data_dir, name)))
        uncommit_last_batch(folder / "out")
    return comparisons


@pytest.fixture(scope="module")
def deliveries(spark, tmp_path_factory):
    with ThreadPoolExecutor(len(STREAMED_TABLES)) as pool:
        return {
            name: pool.submit(
                stream_in_batches_with_replay,
                spark,
                name,
                tmp_path_factory.mktemp(name),
            )
            for name in STREAMED_TABLES
        }


def test_new_rows_lower_and_retract_totals_with_crash_recovery(spark, tmp_path):
    tables = make_example_course()
    data_dir = write_tables(tmp_path / "in", **tables)
    first_attempt = tables["quiz_attempts"][0]
    original_upsert = KeyedTable.upsert

    def run_and_get_totals() -> dict:
        rows = collect_rows(
            grades.stream_quiz_grades(spark, data_dir, out_dir=tmp_path)
        )
        return {row["email"][0]: row["best_total"] for row in rows}

    def fail_on_totals_upsert(table, *args):
        if table.path.endswith("quiz_best_totals"):
            raise InterruptedError
        original_upsert(table, *args)

    assert run_and_get_totals() == {"a": 0.75, "b": 0.6, "x": 0.2}
    add_parquet_file(
        data_dir, "quiz_attempts", [first_attempt | {"row_no": 20, "problem_id": "14"}]
    )
    assert run_and_get_totals() == pytest.approx({"a": 2 / 3, "b": 0.6, "x": 0.4 / 3})
    add_parquet_file(
        data_dir, "quiz_attempts", [first_attempt | {"row_no": 21, "score_raw": "n/a"}]
    )
    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "upsert", fail_on_totals_upsert)
        run_and_get_totals()
    assert run_and_get_totals() == {"a": 0.2, "b": 0.6}


def test_ingest_deduplicates_and_quarantines_invalid_rows_with_raw_values(
    spark, tmp_path
):
    valid_row = make_example_course()["quiz_attempts"][0] | {"email": None}
    invalid_row = valid_row | {"row_no": 1, "score_raw": "n/a"}
    data_dir = write_tables(
        tmp_path / "in", quiz_attempts=[valid_row, invalid_row] * 15_000
    )

    typed_rows = collect_rows(
        ingest.stream_attempt_ingest(spark, data_dir, out_dir=tmp_path)
    )

    assert select_sorted(typed_rows, "row_no", "score", "quarantined") == [
        (0, 0.5, False),
        (1, None, True),
    ]
    (quarantined_row,) = (
        row
        for row in read_stored_rows(spark, tmp_path / "typed_attempts")
        if row["quarantined"]
    )
    assert quarantined_row["reason"] == "bad_score"
    assert quarantined_row["raw"] == {
        "score_raw": "n/a",
        "submitted_raw": invalid_row["submitted_raw"],
    }


def test_larger_backlog_increases_task_count_not_task_size(
    spark, tmp_path, monkeypatch
):
    base_attempt = make_example_course()["quiz_attempts"][0]
    rows_per_file = 50
    num_files = 12
    for course_id in range(num_files):
        attempts = [
            base_attempt | {"course_id": course_id, "row_no": n}
            for n in range(rows_per_file)
        ]
        add_parquet_file(tmp_path, "quiz_attempts", attempts)
    min_file_bytes = min(
        file.stat().st_size for file in tmp_path.glob("quiz_attempts.parquet/*")
    )
    monkeypatch.setattr(sizing, "HELD_BYTES_PER_TASK", min_file_bytes, raising=False)
    rows_per_task = []
    shuffle_partitions = []
    original_catch_up = ingest.catch_up

    def catch_up_with_metrics(stream, handler, path):
        def measure_and_handle(batch_df, batch_id):
            task_counts_df = (
                batch_df.selectExpr("spark_partition_id() AS task")
                .groupBy("task")
                .count()
            )
            rows_per_task.extend(task["count"] for task in collect_rows(task_counts_df))
            shuffle_partitions.append(
                sizing.get_shuffle_partitions(batch_df.sparkSession)
            )
            handler(batch_df, batch_id)

        original_catch_up(stream, measure_and_handle, path)

    monkeypatch.setattr(ingest, "catch_up", catch_up_with_metrics)

    typed_rows = collect_rows(
        ingest.stream_attempt_ingest(spark, str(tmp_path), out_dir=tmp_path / "out")
    )

    assert (max(rows_per_task), shuffle_partitions) == (rows_per_file, [num_files])
    assert_same_rows(
        typed_rows, run_reference_sql(str(tmp_path), "stream_attempt_ingest")
    )


def test_late_row_merges_two_sessions_at_exact_gap_limit(spark, tmp_path):
    def make_attempts(*times: str) -> list[dict]:
        base_attempt = make_example_course()["quiz_attempts"][0]
        return [
            base_attempt | {"submitted_raw": f"2022-10-11 {time} EDT"} for time in times
        ]

    def run_and_get_sessions() -> list[tuple]:
        rows = collect_rows(
            activity.stream_work_sessions(spark, data_dir, out_dir=tmp_path)
        )
        sessions = select_sorted(rows, "first_at", "last_at", "attempts")
        return [
            (f"{first_at:%X}", f"{last_at:%X}", count)
            for first_at, last_at, count in sessions
        ]

    data_dir = write_tables(
        tmp_path, quiz_attempts=make_attempts("10:00:00", "10:40:00", "11:00:01")
    )
    assert len(run_and_get_sessions()) == 3
    add_parquet_file(data_dir, "quiz_attempts", make_attempts("10:20:00"))
    assert run_and_get_sessions() == [
        ("10:00:00", "10:40:00", 3),
        ("11:00:01", "11:00:01", 1),
    ]


def test_workbooks_are_loaded_once_and_failures_are_logged(spark, tmp_path):
    rows = [[make_email("a"), 1], [make_email("a"), 2], [make_email("b"), 1], [None, 1]]
    valid_upload = make_upload(
        1, "quiz_exports/good.xlsx", make_workbook({"Sheet": [QUIZ_HEADERS, *rows]})
    )
    # The corrupt workbook is synthetic test data.
    truncated_upload = make_upload(
        1, "quiz_exports/cut.xlsx", valid_upload["content"][:100]
    )
    data_dir = write_tables(
        tmp_path / "in",
        course_files=[
            valid_upload,
            truncated_upload,
            make_upload(1, "roster.csv", b""),
        ],
    )
    ingest.stream_workbook_intake(spark, data_dir, out_dir=tmp_path)
    uncommit_last_batch(tmp_path)
    header_only_upload = make_upload(
        2, "quiz_exports/bare.xlsx", make_workbook({"Sheet": [QUIZ_HEADERS]})
    )
    wrong_header_upload = make_upload(
        2, "quiz_exports/other.xlsx", make_workbook({"Sheet": [["Name"], ["A"]]})
    )
    add_parquet_file(
        data_dir,
        "course_files",
        [header_only_upload, wrong_header_upload, valid_upload],
    )
    log = collect_rows(ingest.stream_workbook_intake(spark, data_dir, out_dir=tmp_path))

    assert select_sorted(log, "path", "status", "stored_rows", "submitters") == [
        ("quiz_exports/bare.xlsx", "ok", 0, 0),
        ("quiz_exports/cut.xlsx", "unreadable", 0, 0),
        ("quiz_exports/good.xlsx", "ok", 4, 2),
        ("quiz_exports/other.xlsx", "missing_header", 0, 0),
    ]
    assert {row["received_at"] for row in log} == {valid_upload["received_at"]}
    assert select_sorted(
        read_stored_rows(spark, tmp_path / "quiz_attempts"), "row_no"
    ) == [(0,), (1,), (2,), (3,)]


def test_newer_workbook_replaces_original_only_when_corrections_are_enabled(
    spark, tmp_path
):
    def make_quiz_upload(day: int, *students: str) -> dict:
        content = make_workbook(
            {"Sheet": [QUIZ_HEADERS, *([make_email(student)] for student in students)]}
        )
        return make_upload(1, "quiz_exports/a.xlsx", content) | {
            "received_at": datetime(2022, 10, day)
        }

    data_dir = write_tables(tmp_path / "in")
    snapshots = []
    uploads = [
        (make_quiz_upload(12, "a", "b"), False),
        (make_quiz_upload(13, "c"), False),
        (make_quiz_upload(15, "d"), True),
    ]
    for upload, take_corrections in [*uploads, (make_quiz_upload(14, "e"), True)]:
        add_parquet_file(data_dir, "course_files", [upload])
        ingest.stream_workbook_intake(
            spark, data_dir, out_dir=tmp_path, take_corrections=take_corrections
        )
        attempts = read_stored_rows(spark, tmp_path / "quiz_attempts")
        snapshots.append("".join(sorted(row["email"][0] for row in attempts)))
    assert snapshots == ["ab", "ab", "d", "d"]


@pytest.mark.parametrize("name", [*STREAMED_TABLES, "stream_workbook_intake"])
def test_stream_returns_no_rows_before_first_file_arrives(spark, tmp_path, name):
    table = STREAMED_TABLES.get(name, "course_files")
    for other_table in sources.SCHEMAS.keys() - {table}:
        add_parquet_file(tmp_path, other_table, [])
    (tmp_path / f"{table}.parquet").mkdir()

    before_df = JOBS[name](spark, str(tmp_path), out_dir=tmp_path / "out")
    add_parquet_file(tmp_path, table, [])
    after_df = JOBS[name](spark, str(tmp_path), out_dir=tmp_path / "out")

    assert collect_rows(before_df) == [] and before_df.dtypes == after_df.dtypes


def test_partition_and_batch_counts_scale_with_source_size(
    spark, tmp_path, monkeypatch
):
    attempts = make_example_course()["quiz_attempts"]
    data_dir = write_tables(tmp_path / "in", quiz_attempts=attempts)
    add_parquet_file(data_dir, "quiz_attempts", attempts)
    total_bytes = sum(
        file.stat().st_size for file in tmp_path.glob("in/quiz_attempts.parquet/*")
    )
    monkeypatch.setattr(sizing, "INPUT_BYTES_PER_PARTITION", total_bytes // 11)
    monkeypatch.setattr(sources, "BATCH_BYTES_PER_CORE", 1)

    activity.stream_submission_load(spark, data_dir, out_dir=tmp_path)

    assert len(list(tmp_path.glob("*_checkpoint/state/0/[0-9]*"))) == 11
    assert len(list(tmp_path.glob("*_checkpoint/commits/[0-9]*"))) == 2

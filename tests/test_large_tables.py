"""Test the query plans used for large tables by forcing them on small inputs."""

import re
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from gradeloom import CourseTables, sizing
from gradeloom.operators import joins, ordering, rules, scoring
from gradeloom.plans.quiz_run import QuizRun
from gradeloom.session import get_job_session
from tests.support.jobs import JOBS_WITH_REFERENCE_SQL, run_jobs_concurrently
from tests.support.tables import (
    assert_same_rows,
    run_reference_sql,
    select_sorted,
    collect_rows,
)

UNSCALABLE_OPERATORS_PATTERN = (
    "Broadcast|CartesianProduct|SinglePartition|BatchEvalPython"
)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_attempt_shuffles(df: DataFrame) -> int:
    """Count shuffles of the attempts table, which must be the plan's leftmost input."""
    plan_above_scan, _, scan = get_physical_plan(df).partition("FileScan")
    assert "submitted_raw" in scan.splitlines()[0]
    return plan_above_scan.count("Exchange")


@pytest.fixture(scope="module")
def large(spark):
    """Yield a session that treats every table as large."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(sizing, "ONE_TASK_BYTES", 0)
        patch.setattr(sizing, "ONE_TASK_ROWS", 2)
        yield session


@pytest.fixture(scope="module")
def results_and_plans(large, odd_dir):
    """Return results of jobs with reference SQL and plans of all DataFrames they write or return."""
    plans = []
    df_class = type(large.range(0))
    original_write = DataFrameWriter.parquet
    original_collect = df_class.toArrow

    def record_write(writer, path):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, path)

    def record_collect(df):
        plans.append(get_physical_plan(df))
        return original_collect(df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", record_write)
        patch.setattr(df_class, "toArrow", record_collect)
        return run_jobs_concurrently(large, odd_dir, JOBS_WITH_REFERENCE_SQL), plans


def test_plans_contain_no_unscalable_operators(results_and_plans):
    _, plans = results_and_plans
    assert len(plans) > len(JOBS_WITH_REFERENCE_SQL)
    assert [
        operator
        for plan in plans
        for operator in re.findall(UNSCALABLE_OPERATORS_PATTERN, plan)
    ] == []


def test_attempts_are_shuffled_once_and_columns_are_pruned(large, odd_dir, monkeypatch):
    monkeypatch.setattr(sizing, "ONE_TASK_ROWS", 1000)
    run = QuizRun(CourseTables(large, odd_dir))
    aggregated_df = scoring.aggregate_answers(run.check())
    audit_df = rules.build_failure_audit(
        run.verdicts(run.rejected, run.ungraded_sittings)
    )

    assert (
        count_attempt_shuffles(aggregated_df),
        count_attempt_shuffles(audit_df),
    ) == (1, 1)
    assert not re.search(
        "student_name|problem_title|comments", get_physical_plan(aggregated_df)
    )


def test_shuffle_partitions_scale_with_largest_input_in_job_session_only(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr(sizing, "INPUT_BYTES_PER_PARTITION", 1000)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "5m")
    original_conf = session.conf.getAll
    tables = CourseTables(session, sample_dir)

    tables.quiz_attempts.join(tables.roster, "email")

    attempts_bytes = Path(sample_dir, "quiz_attempts.parquet").stat().st_size
    assert sizing.get_shuffle_partitions(tables.spark) == attempts_bytes // 1000
    assert tables.spark.conf.get("spark.sql.files.maxPartitionBytes") == "5m"
    assert session.conf.getAll == original_conf


@pytest.fixture
def skewed(large):
    """Return 30,000 rows, a third with key 0, with AQE thresholds low enough for a skew join."""
    session = large.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    join_key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    return (
        get_job_session(session)
        .range(30_000, numPartitions=8)
        .withColumn("key", join_key)
    )


@pytest.mark.parametrize(
    "join", [joins.join_aggregated, joins.semi_join, joins.anti_join]
)
def test_skewed_partition_is_split_when_joining_to_own_aggregate(skewed, join):
    joined_df = join(skewed, skewed.groupBy("key").count(), ["key"])
    assert len(joined_df.collect()) == (0 if join is joins.anti_join else 30_000)
    assert "skew=true" in get_physical_plan(joined_df)


def test_skewed_partition_is_split_on_right_side_of_left_join(skewed):
    joined_df = joins.skew_safe_left_join(
        skewed.sparkSession.range(4).toDF("key"), skewed, ["key"]
    )
    expected = [(0, n) for n in range(0, 30_000, 3)] + [(1, 1), (2, 2), (3, None)]
    assert sorted(joined_df.collect()) == expected
    assert "skew=true" in get_physical_plan(joined_df)


def test_null_safe_join_matches_nulls_only_to_nulls(large):
    left_df = large.sql(
        "SELECT * FROM VALUES (NULL, 1), ('', 2), ('a', 3) AS t(key, one)"
    )
    right_df = large.sql(
        "SELECT * FROM VALUES (NULL, 10), ('', 20), ('b', 30) AS t(key, other)"
    )
    joined_rows = collect_rows(joins.null_safe_join(left_df, right_df, ["key"]))
    assert select_sorted(joined_rows, "key", "one", "other") == [
        (None, 1, 10),
        ("", 2, 20),
    ]


def test_running_aggregates_carry_across_blocks_of_large_group(large):
    group = F.when(F.col("id") < 200, F.col("id") % 2).otherwise(F.col("id"))
    value = F.when(F.col("id") % 7 > 0, F.col("id") * 37 % 101 - 50)
    df = large.range(210).withColumns({"group": group, "value": value})
    aggregates = {
        "total": ordering.running_sum(F.col("value")),
        "highest": ordering.running_max(F.col("value")),
    }

    result_df = ordering.add_running_aggregates(
        df, ["group"], [F.desc("id")], **aggregates
    )

    records, expected = collect_rows(df), []
    for record in records:
        preceding_values = [
            other["value"]
            for other in records[record["id"] + 1 :]
            if other["group"] == record["group"] and other["value"] is not None
        ]
        expected.append(
            record
            | {
                "total": sum(preceding_values),
                "highest": max(preceding_values, default=None),
            }
        )
    assert_same_rows(collect_rows(result_df), expected)
    assert "block" in get_physical_plan(result_df)

"""Streaming jobs that incrementally update stored grades from attempts and import requests."""

from functools import cache

from pyspark.sql import DataFrame, SparkSession

from gradeloom.operators import scoring
from gradeloom.operators.attempts import GRADED_COLUMNS
from gradeloom.operators.exports import aggregate_exports
from gradeloom.operators.keys import FILE, PERSON_KEY, SITTING_KEY
from gradeloom.plans.import_batch import ImportBatch
from gradeloom.plans.quiz_run import QuizRun
from gradeloom.plans.stored_gradebook import StoredGradebook
from gradeloom.policy import DEFAULT_POLICY, Policy
from gradeloom.sinks.stored_table import KeyedTable, StoredTable
from gradeloom.sources.tables import CourseTables
from gradeloom.streaming.runner import catch_up
from gradeloom.workspace import materialize, resolve_output_dir, run_concurrently

_BEST_TOTALS_SCHEMA = (
    "course_id BIGINT, email STRING, best_total DOUBLE, sittings BIGINT"
)


def stream_quiz_grades(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Incrementally update each student's best quiz total in the ``quiz_best_totals`` table.

    A new row can add a problem to its file or cause the file to be rejected, which changes every
    total in that file. Each micro-batch therefore recomputes totals for the affected files, using
    stored aggregates rather than raw attempts, then updates the best totals of their students.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    tables = CourseTables(spark, data_dir)
    job_spark = tables.spark
    aggregates_table = StoredTable(job_spark, f"{out_dir}/quiz_tallies", bucket_by=FILE)
    sittings_table = KeyedTable(
        job_spark, f"{out_dir}/quiz_sittings", SITTING_KEY, bucket_by=PERSON_KEY
    )
    best_totals_table = KeyedTable(
        job_spark, f"{out_dir}/quiz_best_totals", PERSON_KEY, schema=_BEST_TOTALS_SCHEMA
    )

    def update_totals(attempts: DataFrame, batch_id: int) -> None:
        aggregates = QuizRun(tables.replace(quiz_attempts=attempts), policy).tally
        aggregates_table.append(aggregates, batch_id)
        if batch_id > 0:
            aggregates = materialize(
                scoring.merge_answer_aggregates(
                    aggregates_table.matching(aggregates, FILE)
                )
            )
        sitting_keys = (
            scoring.get_scored_answers(aggregates).select(SITTING_KEY).distinct()
        )
        sittings_table.upsert(
            scoring.compute_sitting_totals(aggregates), sitting_keys, batch_id
        )
        person_keys = sitting_keys.select(PERSON_KEY).distinct()
        best_totals_table.upsert(
            scoring.best_totals(sittings_table.matching(person_keys, PERSON_KEY)),
            person_keys,
            batch_id,
        )

    attempts = tables.stream("quiz_attempts", files_per_batch)
    catch_up(attempts.select(GRADED_COLUMNS), update_totals, best_totals_table.path)
    return best_totals_table.read()


def stream_gradebook_upserts(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Upsert grades into the ``gradebook`` table from import requests, in any arrival order.

    A run that arrives after a newer run for the same gradebook column is a no-op. Rejected runs
    are appended to ``refused_run_log``. Exports are read once and aggregated into
    ``export_tallies``, where each micro-batch looks up the rows for its files.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    tables = CourseTables(spark, data_dir)
    gradebook = StoredGradebook(tables.spark, f"{out_dir}/gradebook")
    rejected_runs_table = StoredTable(tables.spark, f"{out_dir}/refused_run_log")

    @cache
    def get_aggregates_table() -> StoredTable:
        table = StoredTable(tables.spark, f"{out_dir}/export_tallies", bucket_by=FILE)
        table.replace(
            aggregate_exports(tables.problem_scores, tables.total_scores, policy)
        )
        return table

    def apply_import_runs(runs: DataFrame, batch_id: int) -> None:
        aggregates = get_aggregates_table().matching(runs, FILE)
        batch = ImportBatch(tables.replace(import_runs=runs), policy, tally=aggregates)
        run_concurrently(
            spark,
            lambda: gradebook.merge(batch),
            lambda: rejected_runs_table.append(batch.refused, batch_id),
        )

    gradebook.start_from(tables)
    catch_up(
        tables.stream("import_runs", files_per_batch), apply_import_runs, gradebook.path
    )
    return gradebook.cells()

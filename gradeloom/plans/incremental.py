"""Grade quiz files incrementally, skipping files that have already been processed."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeloom.functions.clock import timestamp_ntz_literal
from gradeloom.operators import scoring
from gradeloom.operators.joins import anti_join
from gradeloom.operators.keys import FILE, PERSON_KEY
from gradeloom.plans.quiz_run import QuizRun
from gradeloom.policy import DEFAULT_POLICY, Policy
from gradeloom.sinks.stored_table import KeyedTable
from gradeloom.sources.tables import CourseTables
from gradeloom.workspace import materialize, resolve_output_dir, run_concurrently

# The end of the quiz week, and the start of the day on which the term's grades are published.
FIRST_RUN_CUTOFF = datetime(2022, 10, 15)
PUBLICATION_CUTOFF = datetime(2022, 10, 20)


class GradingLedger:
    """Persisted sitting totals and a log of processed files.

    Totals are written before the log. If a run fails between the two writes, the next run
    reprocesses the same files. Totals are overwritten per file, so none are lost or duplicated.
    """

    def __init__(self, spark: SparkSession, out_dir: str):
        self.totals = KeyedTable(spark, f"{out_dir}/sitting_totals", key=FILE)
        self.finished = KeyedTable(spark, f"{out_dir}/finished_files", key=FILE)

    def grade_new_files(
        self,
        tables: CourseTables,
        policy: Policy = DEFAULT_POLICY,
        take_corrections: bool = False,
    ) -> None:
        """Score or reject all unprocessed files in a new run.

        With ``take_corrections``, files re-uploaded since they were processed are treated as new.
        """
        run_no = (self.finished.last_commit() or 0) + 1
        attempts = tables.quiz_attempts
        pending_files = attempts.groupBy(FILE).agg(
            F.max("received_at").alias("received_at")
        )
        if run_no > 1:
            join_keys = [*FILE, "received_at"] if take_corrections else FILE
            pending_files = materialize(
                anti_join(pending_files, self.finished.read(), join_keys)
            )
            tables = tables.replace(
                quiz_attempts=attempts.join(pending_files, FILE, "left_semi")
            )
        run = QuizRun(tables, policy)
        file_statuses = run.tally.groupBy(FILE).agg(
            F.lit(run_no).alias("run_no"),
            F.when(F.count("fault") > 0, "rejected")
            .otherwise("scored")
            .alias("status"),
        )
        self.totals.upsert(run.sittings, clearing=file_statuses)
        self.finished.upsert(file_statuses.join(pending_files, FILE), commit_no=run_no)

    def sitting_totals(self) -> DataFrame:
        """Return the stored totals with each student's best total across all processed files."""
        return scoring.add_best_total(self.totals.read())

    def summary(self) -> DataFrame:
        """Return each processed file's run number, status, sitting count and mean total."""
        totals_by_file = self.totals.read().groupBy(FILE)
        file_stats = totals_by_file.agg(
            F.count("*").alias("sittings"), F.avg("total").alias("mean_total")
        )
        processed_files = self.finished.read().drop("received_at")
        return processed_files.join(file_stats, FILE, "left").fillna(0, ["sittings"])


def resume_quiz_grading(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    first_run_before: datetime | None = FIRST_RUN_CUTOFF,
    take_corrections: bool = False,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Score unprocessed quiz files and report which run processed each file.

    For a new ``out_dir``, an initial run processes the files received before ``first_run_before``.
    The next run relies only on the state persisted in the ``sitting_totals`` and
    ``finished_files`` tables. With ``take_corrections``, a processed file is rescored if a later
    upload has replaced its rows.
    """
    tables = CourseTables(spark, data_dir)
    ledger = GradingLedger(tables.spark, resolve_output_dir(spark, out_dir))
    if first_run_before and not ledger.finished.exists():
        early_tables, _ = _split_by_arrival(tables, first_run_before)
        ledger.grade_new_files(early_tables, policy)
    ledger.grade_new_files(tables, policy, take_corrections)
    return ledger.summary()


def regrade_late_files(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    late_from: datetime = PUBLICATION_CUTOFF,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Merge late-arriving quiz files into the published best totals and report the changes.

    Earlier files are scored only if the ``best_totals`` table does not exist yet. Totals never
    decrease, so the merge is idempotent.
    """
    early_tables, late_tables = _split_by_arrival(
        CourseTables(spark, data_dir), late_from
    )
    published = KeyedTable(
        late_tables.spark,
        f"{resolve_output_dir(spark, out_dir)}/best_totals",
        key=PERSON_KEY,
    )

    def publish_initial_totals() -> None:
        if not published.exists():
            published.upsert(QuizRun(early_tables, policy).best_totals.drop("sittings"))

    late_totals, _ = run_concurrently(
        spark, lambda: QuizRun(late_tables, policy).best_totals, publish_initial_totals
    )
    changes = materialize(scoring.merge_best_totals(published.read(), late_totals))
    updates = changes.where(~F.equal_null("new_total", "old_total"))
    published.upsert(
        updates.select(*PERSON_KEY, F.col("new_total").alias("best_total"))
    )
    return changes


def _split_by_arrival(
    tables: CourseTables, cutoff: datetime
) -> tuple[CourseTables, CourseTables]:
    """Split ``tables`` by quiz file: files fully received before ``cutoff``, and the rest."""
    attempts = tables.quiz_attempts
    late_rows = attempts.where(F.col("received_at") >= timestamp_ntz_literal(cutoff))
    late_files = materialize(late_rows.select(FILE).distinct())
    return (
        tables.replace(quiz_attempts=attempts.join(late_files, FILE, "left_anti")),
        tables.replace(quiz_attempts=attempts.join(late_files, FILE, "left_semi")),
    )

"""Reconciliation of missing quiz grades and attempt outcomes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gradeloom.functions.clock import to_interval
from gradeloom.operators.attendance import count_weighted_attempts
from gradeloom.operators.joins import join_aggregated, anti_join
from gradeloom.operators.keys import COURSE_KEY, FILE, PERSON_KEY, SITTING_KEY
from gradeloom.operators.ordering import concat_ordered
from gradeloom.operators.rules import LATE, REASONS, add_failure_reasons
from gradeloom.operators.scoring import aggregate_answers
from gradeloom.workspace import materialize

# Reasons for a missing grade other than a rule failure.
FILE_REJECTED = "File rejected"
NOT_IN_GRADEBOOK = "Not in gradebook"
NO_SUBMISSION = "No submission"


def ungraded_sittings(
    submissions: DataFrame, grades: DataFrame, targets: DataFrame
) -> DataFrame:
    """Return sittings of ungraded submitters in courses with a target column. 0 counts as graded."""
    sittings = submissions.where(F.isnotnull("email")).select(SITTING_KEY).distinct()
    graded = grades.where(F.isnotnull("points"))
    return anti_join(sittings, graded, PERSON_KEY).join(
        targets, COURSE_KEY, "left_semi"
    )


def find_non_submitters(students: DataFrame, submissions: DataFrame) -> DataFrame:
    """Return the emails of ``students`` with no attempts, valid or invalid."""
    emails = students.where(F.isnotnull("email")).select(PERSON_KEY).distinct()
    return emails.join(
        submissions.select(PERSON_KEY).distinct(), PERSON_KEY, "left_anti"
    )


def aggregate_answers_with_reasons(validated: DataFrame) -> DataFrame:
    """Aggregate answers, adding a ``failures`` bitmask with one bit per entry in ``REASONS``.

    The reasons match those from an audit against every attendance record. Records other than those
    used for scoring can only add a missed deadline caused by an earlier sign-out.
    """
    earliest_cutoff = F.col("cutoff") - to_interval(
        F.col("signed_out") - F.col("first_out")
    )
    failure_flags = {reason: F.array_contains("reasons", reason) for reason in REASONS}
    failure_flags[LATE] |= F.col("submitted_at") > earliest_cutoff
    bitmask = sum(
        F.when(failure_flags[reason], 1 << n).otherwise(0)
        for n, reason in enumerate(REASONS)
    )
    return aggregate_answers(
        add_failure_reasons(validated), F.bit_or(bitmask).alias("failures")
    )


def extract_failure_reasons(
    answers: DataFrame, sittings: DataFrame, rejected_files: DataFrame
) -> DataFrame:
    """Decode the failure bitmask into ``reason`` rows for the given sittings in accepted files.

    ``answers`` is the output of ``aggregate_answers_with_reasons``.
    """
    bits = (F.getbit("failures", F.lit(n)) == 1 for n in range(len(REASONS)))
    reasons = F.array_compact(F.array(*map(F.when, bits, REASONS)))
    accepted_sittings = sittings.join(rejected_files, FILE, "left_anti")
    failed_answers = answers.where(F.col("failures") != 0).join(
        accepted_sittings, SITTING_KEY, "left_semi"
    )
    return failed_answers.select(*SITTING_KEY, F.explode(reasons).alias("reason"))


def concat_reasons_per_person(failures: DataFrame) -> DataFrame:
    """Concatenate each person's distinct ``reasons``, ordered by first file and then by rule."""
    reason = F.col("reason")
    rule_no = F.array_position(F.lit(list(REASONS)), reason)
    return (
        failures.groupBy(*PERSON_KEY, reason)
        .agg(F.min("path").alias("path"))
        .groupBy(PERSON_KEY)
        .agg(concat_ordered(reason, ["path", rule_no], ", ").alias("reasons"))
    )


def explain_ungraded(
    ungraded: DataFrame,
    non_submitters: DataFrame,
    audit: DataFrame,
    rejected_files: DataFrame,
) -> DataFrame:
    """Return one row per ``ungraded`` sitting and per non-submitter, with the person's reasons.

    A submitter with no rule failures and no rejected files was scored, so their email must have
    no matching gradebook row.
    """
    in_rejected_file = ungraded.join(rejected_files, FILE, "left_semi")
    failures = audit.select(*SITTING_KEY, "reason").unionByName(
        in_rejected_file.withColumn("reason", F.lit(FILE_REJECTED))
    )
    return (
        join_aggregated(
            ungraded, concat_reasons_per_person(failures), PERSON_KEY, "left"
        )
        .fillna(NOT_IN_GRADEBOOK, ["reasons"])
        .select(*PERSON_KEY, "path", "reasons")
        .unionByName(
            non_submitters.withColumn("reasons", F.lit(NO_SUBMISSION)),
            allowMissingColumns=True,
        )
    )


def compute_attempt_funnel(validated: DataFrame, attempts: DataFrame) -> DataFrame:
    """Count each course's attempts by outcome.

    ``validated`` holds all attempts, including those in rejected files, validated against weighted
    attendance records.
    """
    late = F.col("late")
    valid = F.col("valid")
    rejected = F.col("rejected")
    dropped_as_absent = ~late & F.col("absent") & F.col("enforce_attendance")
    outcomes = {
        "checked": F.lit(True),
        "late": late,
        "absent": dropped_as_absent,
        "wrong_version": ~(valid | late | dropped_as_absent),
        "valid": valid,
        "warned": valid & (F.col("absent") | F.col("wrong_version")),
    }
    file_outcomes = validated.groupBy(FILE).agg(
        (F.count("fault") > 0).alias("rejected"),
        *(
            count_weighted_attempts(outcome).alias(name)
            for name, outcome in outcomes.items()
        ),
    )
    row_counts = attempts.groupBy(FILE).agg(F.count("*").alias("file_rows"))
    return (
        file_outcomes.join(row_counts, FILE)
        .groupBy(COURSE_KEY)
        .agg(
            F.count("*").alias("files"),
            F.sum("file_rows").alias("input_rows"),
            F.count_if(rejected).alias("rejected_files"),
            F.sum(F.when(rejected, F.col("file_rows")).otherwise(0)).alias(
                "rejected_rows"
            ),
            *(
                F.sum(F.when(rejected, 0).otherwise(F.col(name))).alias(name)
                for name in outcomes
            ),
        )
    )


def sample_audit(audit: DataFrame, size: int, seed: int) -> DataFrame:
    """Uniformly sample up to ``size`` distinct attempts per course and reason.

    Attempts are ranked by a hash of their key, so the sample is deterministic. Each task keeps only
    the ``size`` lowest hashes per stratum before the shuffle, which avoids shuffling whole strata.
    """
    stratum_key = [*COURSE_KEY, "reason"]
    attempt_key = ["path", "row_no"]
    candidates = materialize(
        audit.select(*stratum_key, *attempt_key, "email").distinct()
    )
    stratum_sizes = candidates.groupBy(stratum_key).agg(
        F.count("*").alias("population")
    )
    sample_hash = F.xxhash64(F.lit(seed), *stratum_key, *attempt_key)
    sample_window = Window.partitionBy(stratum_key).orderBy(sample_hash, *attempt_key)
    return (
        candidates.withColumn("draw_no", F.row_number().over(sample_window))
        .where(F.col("draw_no") <= size)
        .join(stratum_sizes, stratum_key)
        .select(*stratum_key, "draw_no", "population", *attempt_key, "email")
    )

"""Aggregate validated attempts into quiz totals.

The best score is selected at two levels: a student's best attempt per problem within a file, then
their best file total. Problems from different files are never combined. A *sitting* is one email
in one file.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradeloom.functions.numbers import percent_to_fraction, is_higher_grade
from gradeloom.functions.text import quiz_version
from gradeloom.operators.attempts import rejection_reason
from gradeloom.operators.joins import join_aggregated
from gradeloom.operators.keys import ANSWER_KEY, FILE, PERSON_KEY, SITTING_KEY


def value_if_counted(col_name: str, is_valid: Column | None = None) -> Column:
    """Return column ``col_name`` for counted attempts, and null otherwise so aggregates skip it.

    An attempt counts if it is valid and has a non-null email and problem ID. Validity comes from
    the ``is_valid`` predicate if given, and from the ``valid`` column otherwise.
    """
    is_valid = F.col("valid") if is_valid is None else is_valid
    return F.when(
        is_valid & F.isnotnull("email") & F.isnotnull("problem_id"), F.col(col_name)
    )


def most_severe_fault() -> Column:
    """Return the aggregate expression that rolls row-level faults up to the file level."""
    return F.min("fault").alias("fault")


def aggregate_answers(
    checked: DataFrame, *measures: Column, apart: Sequence[str] = ()
) -> DataFrame:
    """Compute the best ``percent`` and any extra ``measures`` per file, email and problem.

    Answers without a counted attempt are retained with their most severe ``fault``, so a single
    pass over the log also identifies all submitters and the files to reject. ``apart`` lists
    additional grouping columns.
    """
    best_percent = F.max(value_if_counted("percent")).alias("percent")
    return checked.groupBy(*ANSWER_KEY, *apart).agg(
        most_severe_fault(), best_percent, *measures
    )


def aggregate_answers_with_tries(checked: DataFrame) -> DataFrame:
    """Aggregate answers, including the number of ``tries`` and the best attempt's ``row_no``.

    Duplicate rows count once, and ties go to the lowest row number. Attempts are counted using
    64-bit bitmaps of row numbers, which allows partial aggregation within each task.
    """
    row_no = F.col("row_no")
    percent = F.col("percent")
    row_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod(row_no, 64).cast("int")
    )
    # Encode score, then row, as one exact numeric key. A struct would force a sort-based aggregate.
    scaled_percent = percent * 10 ** checked.schema["percent"].dataType.scale
    sort_key = scaled_percent.cast("decimal(18, 0)") * Decimal(10**19) - row_no
    agg_exprs = (
        most_severe_fault(),
        F.max(percent).alias("percent"),
        F.max_by(row_no, "merit").alias("row_no"),
    )
    return (
        checked.withColumn("percent", value_if_counted("percent"))
        .withColumn("merit", sort_key)
        .groupBy(*ANSWER_KEY, F.shiftright(row_no, 6).alias("word"))
        .agg(
            *agg_exprs,
            F.bit_or(F.when(percent.isNotNull(), row_mask).otherwise(0)).alias("bits")
        )
        .withColumn("merit", sort_key)
        .groupBy(ANSWER_KEY)
        .agg(*agg_exprs, F.sum(F.bit_count("bits")).alias("tries"))
    )


def merge_answer_aggregates(partial_aggregates: DataFrame) -> DataFrame:
    """Merge partial answer aggregates into the aggregates for the full attempt log."""
    return partial_aggregates.groupBy(ANSWER_KEY).agg(
        most_severe_fault(), F.max("percent").alias("percent")
    )


def find_rejected_files(answer_aggregates: DataFrame) -> DataFrame:
    """Return the files that contain a row with a fault, with the rejection ``reason``."""
    reason = rejection_reason(F.min("fault")).alias("reason")
    return answer_aggregates.where(F.isnotnull("fault")).groupBy(FILE).agg(reason)


def exclude_rejected_files(df: DataFrame, answer_aggregates: DataFrame) -> DataFrame:
    """Filter out the rows of ``df`` whose file has a fault in ``answer_aggregates``."""
    return join_aggregated(
        df, find_rejected_files(answer_aggregates), FILE, "left_anti"
    )


def get_scored_answers(answer_aggregates: DataFrame) -> DataFrame:
    """Return the best ``score`` of each answer with a counted attempt, even in rejected files."""
    return answer_aggregates.where(F.isnotnull("percent")).withColumn(
        "score", percent_to_fraction(F.col("percent"))
    )


def compute_sitting_totals(answer_aggregates: DataFrame) -> DataFrame:
    """Compute each sitting's ``total``: its summed best scores divided by the file's problem count.

    The count covers problems with at least one counted attempt from any student. A skipped problem
    scores 0, and a problem that nobody answered on time is excluded for all students.
    """
    is_scored = F.isnotnull("percent")
    problem_count = F.count_distinct(F.when(is_scored, F.col("problem_id"))).alias(
        "problems"
    )
    accepted_files = (
        answer_aggregates.groupBy(FILE)
        .agg(most_severe_fault(), problem_count)
        .where(F.isnull("fault"))
        .withColumn("version", quiz_version(F.col("path")))
    )
    sitting_sums = (
        answer_aggregates.where(is_scored)
        .groupBy(SITTING_KEY)
        .agg(F.count("*").alias("answered"), F.sum("percent").alias("percent"))
    )
    total = percent_to_fraction(F.col("percent"), F.col("problems")).alias("total")
    return join_aggregated(sitting_sums, accepted_files, FILE).select(
        *SITTING_KEY, "version", "answered", "problems", total
    )


def best_totals(sittings: DataFrame) -> DataFrame:
    """Compute each person's ``best_total`` and number of ``sittings`` per course."""
    return sittings.groupBy(PERSON_KEY).agg(
        F.max("total").alias("best_total"), F.count("*").alias("sittings")
    )


def add_best_total(sittings: DataFrame) -> DataFrame:
    """Add the person's ``best_total`` to each sitting. This reads ``sittings`` twice."""
    return join_aggregated(sittings, best_totals(sittings), PERSON_KEY).select(
        *sittings.columns, "best_total"
    )


def merge_best_totals(published_totals: DataFrame, new_totals: DataFrame) -> DataFrame:
    """Return the result of merging each new best total with the published one, keeping the max."""
    old_total = F.col("old_total")
    merged_total = F.greatest("old_total", "best_total")
    action = (
        F.when(old_total.isNull(), "inserted")
        .when(is_higher_grade(merged_total, old_total), "raised")
        .otherwise("kept")
    )
    return new_totals.join(
        published_totals.withColumnRenamed("best_total", "old_total"),
        PERSON_KEY,
        "left",
    ).select(
        *PERSON_KEY, old_total, merged_total.alias("new_total"), action.alias("action")
    )

"""Data quality checks for course record errors that cause missing or incorrect grades."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeloom.functions.columns import is_false_or_null
from gradeloom.functions.numbers import percent_to_fraction, parse_percent
from gradeloom.operators.gradebook import get_enrolled_emails, filter_student_rows
from gradeloom.operators.keys import COURSE_KEY, FILE, PERSON_KEY

# Nearly every score is an integer percentage, which both parsers handle correctly.
_INTEGER_PERCENT_PATTERN = r"\A[0-9]{1,9}%\z"


def compare_percent_parsers(**sources: DataFrame) -> DataFrame:
    """Find raw scores in ``sources`` on which the decimal and digits parsers do not agree."""
    raw_score = F.col("score_raw")
    score_dfs = (
        df.select(F.lit(name).alias("source"), *FILE, raw_score)
        for name, df in sources.items()
    )
    return (
        reduce(DataFrame.unionByName, score_dfs)
        .where(is_false_or_null(raw_score.rlike(_INTEGER_PERCENT_PATTERN)))
        .groupBy("source", *FILE, raw_score)
        .agg(
            percent_to_fraction(parse_percent(raw_score, "decimal")).alias(
                "decimal_score"
            ),
            percent_to_fraction(parse_percent(raw_score, "digits")).alias(
                "digits_score"
            ),
            F.count("*").alias("occurrences"),
        )
        .where(is_false_or_null(F.col("decimal_score") == F.col("digits_score")))
    )


def find_duplicate_keys(
    gradebook: DataFrame, roster: DataFrame, slots: DataFrame, attendance: DataFrame
) -> DataFrame:
    """Find duplicate join keys within each course and flag those with conflicting values.

    ``slots`` is the parsed timetable and ``attendance`` holds the parsed attendance records.
    """
    attendance_values = F.struct("present", "signed_out", "student_num").cast("string")
    lookups = (
        ("gradebook", filter_student_rows(gradebook), "user_id", "section"),
        ("roster", roster, "user_id", "email"),
        ("roster", roster, "email", "user_id"),
        ("attendance", attendance, "email", attendance_values),
        ("timetable", slots, "practical", "slot"),
    )
    group_key = [*COURSE_KEY, "key_name", "key_value"]
    lookup_dfs = (
        df.select(*COURSE_KEY, F.lit(f"{name}.{key_col}"), key_col, value_col).toDF(
            *group_key, "found"
        )
        for name, df, key_col, value_col in lookups
    )
    return (
        reduce(DataFrame.unionByName, lookup_dfs)
        .where(F.isnotnull("key_value"))
        .groupBy(*group_key, "found")
        .count()
        .groupBy(group_key)
        .agg(
            F.sum("count").alias("occurrences"), (F.count("*") > 1).alias("conflicting")
        )
        .where(F.col("occurrences") > 1)
    )


def reconcile_enrolment(
    gradebook: DataFrame, roster: DataFrame, attendance: DataFrame, attempts: DataFrame
) -> DataFrame:
    """Flag which sources contain each email in a course."""
    sources = {
        "in_roster": roster,
        "in_gradebook": get_enrolled_emails(gradebook, roster),
        "on_sheet": attendance,
        "marked_present": attendance.where("present"),
        "submitted": attempts,
    }
    tagged_dfs = (
        df.select(*PERSON_KEY, F.lit(flag).alias("witness"))
        for flag, df in sources.items()
    )
    return (
        reduce(DataFrame.unionByName, tagged_dfs)
        .where(F.isnotnull("email"))
        .groupBy(PERSON_KEY)
        .agg(*(F.max(F.col("witness") == flag).alias(flag) for flag in sources))
        .withColumn("consistent", F.least(*sources))
    )

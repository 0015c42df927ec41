"""Parse the raw attempt log and identify files that cannot be graded."""

from enum import IntEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradeloom.functions.clock import parse_submitted_time, slot_start
from gradeloom.functions.columns import first_match, literal_at
from gradeloom.functions.numbers import percent_to_fraction, parse_percent
from gradeloom.functions.text import split_part, quiz_file_name
from gradeloom.operators.joins import join_aggregated
from gradeloom.operators.keys import FILE, PERSON_KEY, SITTING_KEY
from gradeloom.policy import DEFAULT_POLICY, Policy

# Columns required for parsing and grading. Spark cannot prune columns in streaming micro-batches.
GRADED_COLUMNS = [*SITTING_KEY, "row_no", "problem_id", "score_raw", "submitted_raw"]


class RejectionCode(IntEnum):
    """Reason for rejecting a file. Lower values are more severe."""

    BAD_NAME = 0
    UNKNOWN_VERSION = 1
    BAD_SCORE = 2
    BAD_TIME = 3
    BAD_TIME_OUT = 4


def rejection_reason(rejection_code: Column) -> Column:
    """Map a ``RejectionCode`` to its label in reports, such as ``bad_score``."""
    return literal_at((member.name.lower() for member in RejectionCode), rejection_code)


def parse_file_names(df: DataFrame) -> DataFrame:
    """Add ``day``, ``hour`` and ``version`` parsed from ``path``, or nulls if it is unparseable."""
    day, hour, version = (
        split_part(F.col("file_name"), ".", position) for position in (1, 2, 3)
    )
    return (
        df.withColumn("file_name", quiz_file_name(F.col("path")))
        .withColumns(
            {"day": day.cast("int"), "hour": hour.cast("int"), "version": version}
        )
        .drop("file_name")
    )


def parse_attempts(attempts: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Add typed columns to every attempt; unparseable values become null.

    ``day``, ``hour``, ``version`` and ``slot_start`` come from the file name. ``percent`` is the
    exact score and ``score`` its fraction. ``fault`` is the row's most severe ``RejectionCode``,
    if any.
    """
    parsed_columns = {
        "slot_start": slot_start(F.col("day"), F.col("hour"), policy),
        "percent": parse_percent(F.col("score_raw"), policy.percent_reading),
        "submitted_at": parse_submitted_time(F.col("submitted_raw")),
    }
    rejection_code = (
        _file_name_rejection_code(policy)
        .when(F.isnull("percent"), RejectionCode.BAD_SCORE)
        .when(F.isnull("submitted_at"), RejectionCode.BAD_TIME)
    )
    return (
        parse_file_names(attempts)
        .withColumns(parsed_columns)
        .withColumns(
            {"score": percent_to_fraction(F.col("percent")), "fault": rejection_code}
        )
    )


def inspect_files(
    parsed_attempts: DataFrame, lines: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return one row per quiz file with its rejection ``reason``, which is null for valid files.

    One invalid row rejects its whole file, so a file is never partially applied. An unparseable
    sign-out time in the attendance ``lines`` invalidates every attempt by that person. Only
    per-sitting aggregates are shuffled, and file names are parsed once per file.
    """
    row_no = F.col("row_no")
    first_row = F.col("first_row")
    sitting_stats = parsed_attempts.groupBy(SITTING_KEY).agg(
        F.count("*").alias("rows"),
        F.min(row_no).alias("first_row"),
        F.min(F.when(F.isnull("percent"), row_no)).alias("first_bad_score"),
        F.min(F.when(F.isnull("submitted_at"), row_no)).alias("first_bad_time"),
    )
    invalid_sign_outs = (
        lines.where("bad_time_out").select(*PERSON_KEY, "bad_time_out").distinct()
    )
    file_stats = (
        join_aggregated(sitting_stats, invalid_sign_outs, PERSON_KEY, "left")
        .groupBy(FILE)
        .agg(
            F.sum("rows").alias("file_rows"),
            F.min(first_row).alias("first_row"),
            F.min("first_bad_score").alias("first_bad_score"),
            F.min("first_bad_time").alias("first_bad_time"),
            F.min(F.when(F.col("bad_time_out"), first_row)).alias("first_bad_time_out"),
        )
    )
    codes_by_column = {
        "first_bad_score": RejectionCode.BAD_SCORE,
        "first_bad_time": RejectionCode.BAD_TIME,
        "first_bad_time_out": RejectionCode.BAD_TIME_OUT,
    }
    name_rejection_code = _file_name_rejection_code(policy)
    row_rejection_code = first_match(
        (F.isnotnull(column), code) for column, code in codes_by_column.items()
    )
    return parse_file_names(file_stats).select(
        *FILE,
        rejection_reason(F.coalesce(name_rejection_code, row_rejection_code)).alias(
            "reason"
        ),
        "file_rows",
        F.coalesce(
            F.when(name_rejection_code.isNotNull(), first_row), *codes_by_column
        ).alias("first_bad_row"),
    )


def _file_name_rejection_code(policy: Policy) -> Column:
    is_known_version = F.col("version").isin(list(policy.version_digits))
    return F.when(F.isnull("day"), RejectionCode.BAD_NAME).when(
        ~is_known_version, RejectionCode.UNKNOWN_VERSION
    )

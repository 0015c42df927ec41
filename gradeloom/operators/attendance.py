"""Parse, aggregate and reconcile manually entered quiz attendance."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradeloom.functions.clock import parse_time_of_day, format_time_of_day
from gradeloom.functions.text import assigned_version, is_present
from gradeloom.operators.joins import join_aggregated
from gradeloom.operators.keys import PERSON_KEY, SHEET_KEY
from gradeloom.policy import DEFAULT_POLICY, Policy


def parse_lines(attendance: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Add typed columns to every attendance line.

    The sign-out time is added as seconds since midnight (``signed_out``) and as text
    (``time_out``). ``bad_time_out`` flags lines where it is non-empty but unparseable.
    """
    time_out_raw = F.col("time_out_raw")
    signed_out = F.col("signed_out")
    parsed_columns = {
        "present": is_present(F.col("present_raw")),
        "assigned_version": assigned_version(F.col("student_num"), policy),
        "signed_out": parse_time_of_day(time_out_raw),
    }
    derived_columns = {
        "time_out": format_time_of_day(signed_out),
        "bad_time_out": (time_out_raw != "").eqNullSafe(True) & signed_out.isNull(),
    }
    return attendance.withColumns(parsed_columns).withColumns(derived_columns)


def select_rule_columns(lines: DataFrame) -> DataFrame:
    """Select the columns the rules need, keeping all lines so audits can show every discrepancy."""
    return lines.select(
        *PERSON_KEY,
        "present",
        "student_num",
        "assigned_version",
        "signed_out",
        "bad_time_out"
    )


def reduce_to_deciding_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate each person's parsed lines to those that determine whether an attempt counts.

    An attempt counts if any line accepts it, so among lines that differ only in sign-out time the
    latest is kept. However often a person is listed, at most one line remains per attendance mark,
    version and deadline type, which bounds the fan-out of the join with their attempts.
    ``first_out`` is the earliest sign-out time, after which an audit would flag an attempt as late.
    """
    no_sign_out = F.isnull("signed_out").alias("stayed")
    return (
        lines.groupBy(*PERSON_KEY, "present", "assigned_version", no_sign_out)
        .agg(
            F.max("signed_out").alias("signed_out"),
            F.min("signed_out").alias("first_out"),
            F.max("bad_time_out").alias("bad_time_out"),
        )
        .drop("stayed")
    )


def aggregate_weighted_lines(lines: DataFrame) -> DataFrame:
    """Group and count parsed lines that the rules treat alike; see ``count_weighted_attempts``."""
    return lines.groupBy(*PERSON_KEY, "present", "assigned_version", "signed_out").agg(
        F.max("bad_time_out").alias("bad_time_out"), F.count("*").alias("lines")
    )


def count_weighted_attempts(condition: Column) -> Column:
    """Count matching attempts, weighted by the line counts from ``aggregate_weighted_lines``."""
    return F.sum(F.when(condition, F.coalesce("lines", F.lit(1))).otherwise(0))


def summarize_sheets(lines: DataFrame, attempts: DataFrame) -> DataFrame:
    """Count each sheet's parsed lines and the attendance marks that conflict with submissions."""
    submitters = (
        attempts.select(PERSON_KEY).distinct().withColumn("submitted", F.lit(True))
    )
    present = F.col("present")
    submitted = F.isnotnull("submitted")
    return (
        join_aggregated(lines, submitters, PERSON_KEY, "left")
        .groupBy(SHEET_KEY)
        .agg(
            F.count("*").alias("listed"),
            F.count_if(present).alias("present"),
            F.count("signed_out").alias("signed_out"),
            F.count_if("bad_time_out").alias("bad_time_outs"),
            F.count_if(present & ~submitted).alias("present_no_attempt"),
            F.count_if(~present & submitted).alias("absent_with_attempt"),
        )
    )


def compare_forms(
    issued: DataFrame, returned: DataFrame, forms: DataFrame
) -> DataFrame:
    """Reconcile ``issued`` and ``returned`` lines into a status and change counts per sheet.

    Both have the sheet key, ``email`` and ``student_num``; ``returned`` also has ``present_raw``.
    ``forms`` lists every returned sheet and whether it is ``usable``.
    """
    was_issued = F.col("issued_lines") > 0
    was_returned = F.col("returned_lines") > 0
    sums = [
        F.sum(name).alias(name) for name in ("issued_lines", "returned_lines", "marks")
    ]
    line_key = [*SHEET_KEY, "email", "student_num"]
    has_mark = F.isnotnull("present_raw").cast("int")
    lines = issued.select(*line_key, F.lit(1), F.lit(0), F.lit(0)).union(
        returned.select(*line_key, F.lit(0), F.lit(1), has_mark)
    )
    person_stats = (
        lines.toDF(*line_key, "issued_lines", "returned_lines", "marks")
        .groupBy(line_key)
        .agg(*sums)
        .groupBy(*SHEET_KEY, "email")
        .agg(
            *sums,
            F.max(F.isnotnull("student_num") & (was_issued != was_returned)).alias(
                "renumbered"
            )
        )
    )
    on_any_form = (
        returned.select(PERSON_KEY).distinct().withColumn("on_any_form", F.lit(True))
    )
    changes = {
        "added": was_returned & ~was_issued,
        "removed": was_issued & ~was_returned,
        "lost": was_issued & F.isnull("on_any_form"),
        "renumbered": was_issued & was_returned & F.col("renumbered"),
    }
    change_counts = (
        F.count_if(F.isnotnull("email") & condition).alias(name)
        for name, condition in changes.items()
    )
    status = (
        F.when(F.isnull("usable"), "not_returned")
        .when(~F.col("usable"), "unusable")
        .when(~was_issued, "not_issued")
        .when(F.col("marks") == 0, "unmarked")
        .otherwise("filled")
    )
    return (
        join_aggregated(person_stats, on_any_form, PERSON_KEY, "left")
        .groupBy(SHEET_KEY)
        .agg(*sums, *change_counts)
        .join(forms, SHEET_KEY, "full")
        .fillna(0)
        .select(
            *SHEET_KEY,
            status.alias("status"),
            "issued_lines",
            "returned_lines",
            *changes
        )
    )

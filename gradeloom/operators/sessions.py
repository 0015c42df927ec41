"""Sessionize each person's attempts using an inactivity gap."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gradeloom.functions.clock import to_interval, period_number
from gradeloom.operators.keys import PERSON_KEY
from gradeloom.operators.ordering import preceding_rows_window


def build_activity_spans(parsed_attempts: DataFrame, gap_minutes: int) -> DataFrame:
    """Pre-aggregate attempts into one span per person and tumbling window of ``gap_minutes``.

    Attempts in the same window always belong to the same session. This limits the input of
    ``merge_spans`` to one row per person and window, regardless of the number of attempts.
    """
    submitted_at = F.col("submitted_at")
    return (
        parsed_attempts.where(F.isnotnull("email"))
        .groupBy(*PERSON_KEY, period_number(submitted_at, gap_minutes).alias("period"))
        .agg(
            F.min(submitted_at).alias("first_at"),
            F.max(submitted_at).alias("last_at"),
            F.count(submitted_at).alias("attempts"),
        )
        .where(F.col("attempts") > 0)
        .drop("period")
    )


def merge_spans(spans: DataFrame, gap_minutes: int) -> DataFrame:
    """Merge each person's spans into sessions if they overlap or are at most ``gap_minutes`` apart.

    Sessions have the same schema as spans, so stored sessions can be merged with new ones.
    """
    session_timeout_at = F.max("last_at").over(
        preceding_rows_window(PERSON_KEY, ["first_at"])
    ) + to_interval(gap_minutes * 60)
    cumulative_window = Window.partitionBy(PERSON_KEY).orderBy("first_at")
    return (
        spans.withColumn("opens", F.col("first_at") > session_timeout_at)
        .withColumn("session_no", F.count_if("opens").over(cumulative_window))
        .groupBy(*PERSON_KEY, "session_no")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("attempts").alias("attempts"),
        )
        .drop("session_no")
    )

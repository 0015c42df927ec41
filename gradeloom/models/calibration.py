"""Calibration of questions and courses onto common scales, linked by shared students."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeloom.models.effects import fit_item_effects
from gradeloom.models.effects.families import LEAST_SQUARES, LOGISTIC
from gradeloom.workspace import materialize


def fit_rasch_model(responses: DataFrame) -> DataFrame:
    """Fit a Rasch model to question responses, counting only full marks as a pass.

    An item is one question in one quiz version of a course. ``pass_chance`` is the probability that
    a person of average ability passes it.
    """
    item = F.struct("course_id", "version", "question").alias("item")
    observations = materialize(
        responses.groupBy(F.col("email").alias("person"), item).agg(
            F.count("*").alias("trials"),
            F.count_if(F.col("score") >= 1).alias("outcome"),
        )
    )
    return fit_item_effects(observations, LOGISTIC).select(
        "item.*",
        F.col("trials").alias("responses"),
        F.col("outcome").alias("passes"),
        LOGISTIC.mean(F.col("effect"), F.exp).alias("pass_chance"),
    )


def adjust_course_means(grades: DataFrame) -> DataFrame:
    """Decompose each student's mean ``fraction`` in a course into student and course effects.

    ``adjusted_mean`` is the expected grade of an average student in the course.
    """
    means = materialize(
        grades.where(F.isnotnull("user_id"))
        .groupBy(F.col("user_id").alias("person"), F.col("course_id").alias("item"))
        .agg(F.avg("fraction").alias("fraction"))
        .where(F.isnotnull("fraction"))
    )
    grand_mean = means.agg(F.avg("fraction")).first()[0] or 0.0
    centred = means.withColumns(
        {"trials": F.lit(1), "outcome": F.col("fraction") - grand_mean}
    )
    return fit_item_effects(centred, LEAST_SQUARES).select(
        F.col("item").alias("course_id"),
        F.col("trials").alias("students"),
        (grand_mean + F.col("outcome") / F.col("trials")).alias("raw_mean"),
        (grand_mean + F.col("effect")).alias("adjusted_mean"),
    )

"""Predict quiz totals and absences from homework. Courses are never split across folds."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeloom.functions.numbers import percent_to_fraction, clip_unit, parse_percent
from gradeloom.models.cross_fitting import assign_fold, predict_out_of_fold
from gradeloom.operators.joins import join_aggregated, semi_join
from gradeloom.operators.keys import COURSE_KEY, PERSON_KEY
from gradeloom.workspace import materialize

# Regularization keeps the fit well defined with few training examples or collinear features.
_RIDGE_PENALTY = 0.001

# Fallback prediction when there is no training data.
_DEFAULT_ESTIMATE = 0.5


def build_homework_features(problem_scores: DataFrame) -> DataFrame:
    """Build one row of model features per email in the per-problem exports.

    Unparseable scores are treated as missing. Features are null for anyone with no valid score.
    """
    score = F.col("score")
    person_stats = materialize(
        problem_scores.where(F.isnotnull("email"))
        .withColumn("fraction", percent_to_fraction(parse_percent(F.col("score_raw"))))
        .withColumn("score", clip_unit(F.col("fraction")))
        .groupBy(PERSON_KEY)
        .agg(
            F.count(score).alias("answers"),
            F.count_distinct("path").alias("exports"),
            F.avg(score).alias("mean_score"),
            F.avg((score == 1).cast("double")).alias("full_share"),
            F.avg((score == 0).cast("double")).alias("zero_share"),
        )
    )
    course_stats = person_stats.groupBy(COURSE_KEY).agg(
        F.avg("mean_score").alias("course_mean"),
        F.max("answers").alias("most_answers"),
        F.max("exports").alias("most_exports"),
    )
    mean_score = F.col("mean_score")
    log_answer_count = F.log1p("answers")
    features = {
        "has_homework": F.lit(1.0),
        "mean_score": mean_score,
        "squared_score": mean_score * mean_score,
        "score_by_effort": mean_score * log_answer_count,
        "effort": log_answer_count,
        "full_share": F.col("full_share"),
        "zero_share": F.col("zero_share"),
        "course_mean": F.col("course_mean"),
        "share_answered": F.try_divide("answers", "most_answers"),
        "share_handed_in": F.try_divide("exports", "most_exports"),
    }
    has_scores = F.col("answers") > 0
    return join_aggregated(person_stats, course_stats, COURSE_KEY).select(
        *PERSON_KEY,
        *(F.when(has_scores, value).alias(name) for name, value in features.items()),
    )


def predict_totals(best_totals: DataFrame, homework_features: DataFrame) -> DataFrame:
    """Return the ``actual`` and ``predicted`` quiz total for everyone with a total or homework."""

    def fit_predict(train_df: DataFrame, holdout_df: DataFrame) -> DataFrame:
        regression = LinearRegression(
            regParam=_RIDGE_PENALTY, solver="normal", predictionCol="estimate"
        )
        return regression.fit(train_df).transform(holdout_df)

    labels = best_totals.select(
        *PERSON_KEY, clip_unit(F.col("best_total")).alias("label")
    )
    dataset = _with_features(labels, homework_features, "full")
    return predict_out_of_fold(dataset, fit_predict, F.lit(_DEFAULT_ESTIMATE)).select(
        *PERSON_KEY,
        F.col("label").alias("actual"),
        "fold",
        clip_unit(F.col("estimate")).alias("predicted"),
    )


def label_absences(enrolled: DataFrame, attempts: DataFrame) -> DataFrame:
    """Label enrolled emails 1 if they did not submit, else 0. Skip courses with no submissions."""
    submitters = materialize(attempts.select(PERSON_KEY).distinct())
    return (
        semi_join(enrolled.select(PERSON_KEY).distinct(), submitters, COURSE_KEY)
        .join(submitters.withColumn("label", F.lit(0.0)), PERSON_KEY, "left")
        .fillna(1.0, ["label"])
    )


def predict_absences(labels: DataFrame, homework_features: DataFrame) -> DataFrame:
    """Predict the ``risk`` of no submission for each person from ``label_absences``."""

    def fit_predict(train_df: DataFrame, holdout_df: DataFrame) -> DataFrame:
        # With so few features, Newton's method needs a tenth of the passes that L-BFGS takes.
        regression = GeneralizedLinearRegression(
            family="binomial",
            regParam=_RIDGE_PENALTY,
            tol=1e-3,
            maxIter=10,
            predictionCol="estimate",
        )
        return regression.fit(train_df).transform(holdout_df)

    dataset = _with_features(labels, homework_features, "left")
    return predict_out_of_fold(dataset, fit_predict, F.lit(_DEFAULT_ESTIMATE)).select(
        *PERSON_KEY,
        (F.col("label") == 1).alias("no_submission"),
        "fold",
        F.col("estimate").alias("risk"),
    )


def _with_features(
    labels: DataFrame, homework_features: DataFrame, how: str
) -> DataFrame:
    feature_array = F.array(
        *(
            F.zeroifnull(name)
            for name in homework_features.columns
            if name not in PERSON_KEY
        )
    )
    dataset = labels.join(homework_features, PERSON_KEY, how).select(
        *PERSON_KEY,
        "label",
        assign_fold("course_id").alias("fold"),
        feature_array.alias("inputs"),
    )
    return materialize(dataset).withColumn("features", array_to_vector("inputs"))

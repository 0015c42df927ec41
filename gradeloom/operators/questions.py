"""Map differently numbered quiz problems to standard questions for comparison across files."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradeloom.functions.numbers import percent_to_fraction
from gradeloom.functions.text import question_name, question_number, quiz_version
from gradeloom.operators.joins import join_aggregated
from gradeloom.operators.keys import FILE, PERSON_KEY, PROBLEM_KEY, SITTING_KEY
from gradeloom.operators.scoring import (
    most_severe_fault,
    value_if_counted,
    exclude_rejected_files,
    get_scored_answers,
    aggregate_answers,
)
from gradeloom.policy import DEFAULT_POLICY, Policy
from gradeloom.workspace import materialize


def aggregate_answers_with_questions(
    checked: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    *measures: Column,
    apart: Sequence[str] = (),
) -> DataFrame:
    """Aggregate answers, adding the first counted row (``first_row``) and its question number."""
    counted_row = value_if_counted("row_no")
    return aggregate_answers(
        checked,
        F.min(counted_row).alias("first_row"),
        F.min_by(question_number(F.col("problem_title"), policy), counted_row).alias(
            "question_no"
        ),
        *measures,
        apart=apart,
    )


def label_problems(checked: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Label each problem with the ``title`` and ``question`` from its first counted attempt."""
    titles = materialize(
        checked.groupBy(*PROBLEM_KEY, "problem_title").agg(
            most_severe_fault(), F.min(value_if_counted("row_no")).alias("first_row")
        )
    )
    return (
        exclude_rejected_files(titles.where(F.isnotnull("first_row")), titles)
        .groupBy(PROBLEM_KEY)
        .agg(F.min_by("problem_title", "first_row").alias("title"))
        .withColumn(
            "question", question_name(question_number(F.col("title"), policy), policy)
        )
    )


def score_questions(answers: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Compute each sitting's ``total`` and its standard question ``scores`` in policy order.

    A score is null if the file has no problem for that question. Otherwise it is the maximum over
    those problems, with skipped problems scoring 0. ``answers`` is the output of
    ``aggregate_answers_with_questions``.
    """
    question_filters = [
        F.col("question_no") == number for number in range(len(policy.questions))
    ]
    count_per_question = F.array(*map(F.count_if, question_filters))
    best_per_question = F.array(
        *(F.max(F.when(cond, F.col("score"))) for cond in question_filters)
    )
    question = F.coalesce("question_no", F.lit(-1))
    answer_question = F.when(F.isnotnull("percent"), question)
    problems = materialize(
        answers.groupBy(PROBLEM_KEY).agg(
            most_severe_fault(),
            F.min("first_row").alias("first_row"),
            F.min_by("question_no", "first_row").alias("question_no"),
            F.min(answer_question).alias("lowest"),
            F.max(answer_question).alias("highest"),
        )
    )
    # An answer's question number only needs overriding when its problem has multiple titles.
    retitled = problems.where(
        (F.col("lowest") != question) | (F.col("highest") != question)
    )
    label_overrides = materialize(
        retitled.select(*PROBLEM_KEY, question.alias("label"))
    )
    files = (
        problems.groupBy(FILE)
        .agg(
            most_severe_fault(),
            F.count("first_row").alias("problems"),
            count_per_question.alias("asked"),
        )
        .where(F.isnull("fault"))
    )
    sittings = (
        get_scored_answers(answers)
        .join(label_overrides, PROBLEM_KEY, "left")
        .withColumn("question_no", F.coalesce("label", "question_no"))
        .groupBy(SITTING_KEY)
        .agg(
            F.sum("percent").alias("percent"),
            count_per_question.alias("answered"),
            best_per_question.alias("best"),
        )
    )
    return join_aggregated(sittings, files, FILE).select(
        *SITTING_KEY,
        F.array(*map(_question_score, range(len(policy.questions)))).alias("scores"),
        percent_to_fraction(F.col("percent"), F.col("problems")).alias("total"),
    )


def build_score_matrix(
    scored_sittings: DataFrame, roster: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Pivot ``score_questions`` output to one column per question.

    The student number comes from each person's first roster row.
    """
    student_nums = roster.groupBy(PERSON_KEY).agg(
        F.min_by("student_num", "row_no").alias("student_num")
    )
    score_cols = (
        F.get("scores", n).alias(name.lower())
        for n, name in enumerate(policy.questions)
    )
    return join_aggregated(scored_sittings, student_nums, PERSON_KEY, "left").select(
        *SITTING_KEY, *score_cols, "total", "student_num"
    )


def explode_question_scores(
    scored_sittings: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Explode ``score_questions`` output to one row per sitting and question in its file."""
    return (
        scored_sittings.withColumn("version", quiz_version(F.col("path")))
        .select(
            *SITTING_KEY,
            "version",
            F.posexplode("scores").alias("question_no", "score"),
        )
        .where(F.isnotnull("score"))
        .withColumn("question", question_name(F.col("question_no"), policy))
    )


def _question_score(number: int) -> Column:
    best_score = F.get("best", number)
    has_skipped_problem = F.get("answered", number) < F.get("asked", number)
    return F.when(has_skipped_problem, F.greatest(best_score, F.lit(0.0))).otherwise(
        best_score
    )

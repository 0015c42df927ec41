"""Jobs that train models on data from multiple courses."""

from pyspark.sql import DataFrame, SparkSession

from gradeloom.models import calibration, homework, profiles, titles
from gradeloom.operators.gradebook import get_enrolled_emails, get_existing_grades
from gradeloom.operators.questions import explode_question_scores
from gradeloom.plans.quiz_run import QuizRun
from gradeloom.policy import DEFAULT_POLICY, Policy
from gradeloom.sources.tables import CourseTables
from gradeloom.workspace import run_concurrently


def rasch_difficulty(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Calibrate question difficulty across courses and versions, adjusting for student ability."""
    run = QuizRun.with_questions(CourseTables(spark, data_dir), policy)
    return calibration.fit_rasch_model(
        explode_question_scores(run.question_scores, policy)
    )


def course_leniency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each course's leniency, adjusting for its students' grades in other courses."""
    tables = CourseTables(spark, data_dir)
    grades = get_existing_grades(tables.gradebook_columns, tables.gradebook)
    return calibration.adjust_course_means(grades)


def predict_quiz_total(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Predict quiz totals from homework to impute excused students' results and flag outliers.

    Predictions for each course come from a ridge regression trained on other courses.
    """
    tables = CourseTables(spark, data_dir)
    totals, features = run_concurrently(
        spark,
        lambda: QuizRun(tables, policy).best_totals,
        lambda: homework.build_homework_features(tables.problem_scores),
    )
    return homework.predict_totals(totals, features)


def predict_no_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict from homework features who is likely to miss the quiz, so staff can remind them.

    Predictions for each course come from a logistic regression trained on other courses.
    """
    tables = CourseTables(spark, data_dir)
    enrolled = get_enrolled_emails(tables.gradebook, tables.roster)
    absence_labels, features = run_concurrently(
        spark,
        lambda: homework.label_absences(enrolled, tables.quiz_attempts),
        lambda: homework.build_homework_features(tables.problem_scores),
    )
    return homework.predict_absences(absence_labels, features)


def classify_problem_titles(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Predict the standard question for unlabelled titles, training on titles that name one."""
    return titles.classify_titles(CourseTables(spark, data_dir).quiz_attempts, policy)


def cluster_skill_profiles(
    spark: SparkSession,
    data_dir: str,
    *,
    groups: int = 4,
    seed: int = 0,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Cluster students by their relative weaknesses on standard questions, to plan reviews."""
    run = QuizRun.with_questions(CourseTables(spark, data_dir), policy)
    skill_profiles = profiles.build_skill_profiles(run.question_scores, policy)
    return profiles.cluster_profiles(skill_profiles, groups, seed)

"""Test fitted models against dense solutions and predictions against held-out labels."""

from datetime import datetime

import numpy as np
import pandas as pd
import pytest

from gradeloom.models.effects import broadcast, fit_item_effects, joined
from gradeloom.models.effects.families import LEAST_SQUARES
from gradeloom.plans import modelling
from gradeloom.policy import QUESTIONS
from tests.support.example_course import make_example_course
from tests.support.odd_records import generate_edge_case_records
from tests.support.tables import (
    run_reference_sql,
    select_sorted,
    run_duckdb_query,
    collect_rows,
    write_tables,
)


def build_design_matrix(people: list, items: list) -> tuple[np.ndarray, dict]:
    """Return a dense one-hot design matrix of people and items, and each item's column index."""
    features = [
        *(("person", person) for person in people),
        *(("item", item) for item in items),
    ]
    column_indices = {feature: n for n, feature in enumerate(dict.fromkeys(features))}
    matrix = np.zeros((len(people), len(column_indices)))
    for row, (person, item) in enumerate(zip(people, items)):
        matrix[
            row, [column_indices["person", person], column_indices["item", item]]
        ] = 1
    return matrix, {item: column_indices["item", item] for item in items}


def solve_reference_ridge(data_dir: str) -> tuple[pd.DataFrame, dict]:
    """Return each student's mean fraction per course and each course's ridge-adjusted mean."""
    grades = pd.DataFrame(run_reference_sql(data_dir, "gradebook_grades"))
    means = (
        grades.groupby(["course_id", "user_id"]).fraction.mean().dropna().reset_index()
    )
    matrix, column_by_course = build_design_matrix(
        list(means.user_id), list(means.course_id)
    )
    global_mean = means.fraction.mean()
    normal_matrix = matrix.T @ matrix + np.eye(matrix.shape[1])
    effects = np.linalg.solve(normal_matrix, matrix.T @ (means.fraction - global_mean))
    return means, {
        course_id: global_mean + effects[column]
        for course_id, column in column_by_course.items()
    }


def assert_no_course_spans_folds(predictions: pd.DataFrame) -> None:
    assert predictions.fold.nunique() > 1
    assert (predictions.groupby("course_id").fold.nunique() == 1).all()


@pytest.fixture(params=["broadcast", "joined"])
def each_solver(request, monkeypatch):
    """Run the test with the broadcast solver on multiple blocks, then the join-based solver."""
    monkeypatch.setattr(broadcast, "LINKS_PER_BLOCK", 40)
    if request.param == "joined":
        monkeypatch.setattr("gradeloom.models.effects.MAX_BROADCAST_ITEMS", 0)


@pytest.mark.usefixtures("each_solver")
def test_leniency_matches_dense_ridge_solution(spark, odd_dir):
    means, adjusted_means = solve_reference_ridge(odd_dir)

    fitted = {
        row["course_id"]: row
        for row in collect_rows(modelling.course_leniency(spark, odd_dir))
    }

    assert fitted.keys() == adjusted_means.keys()
    for course_id, fractions in means.groupby("course_id").fraction:
        assert fitted[course_id]["students"] == len(fractions)
        assert fitted[course_id]["raw_mean"] == pytest.approx(fractions.mean())
        assert fitted[course_id]["adjusted_mean"] == pytest.approx(
            adjusted_means[course_id], abs=1e-9
        )


def test_high_cardinality_item_effects_are_not_collected_to_driver(spark, monkeypatch):
    observations_df = spark.range(150_000).selectExpr(
        "id AS person", "id AS item", "1 AS trials", "id % 7 AS outcome"
    )
    row_counts = []

    def track_row_counts(action):
        def collect_and_count(df):
            row_counts.append(len(result := action(df)))
            return result

        return collect_and_count

    for name in ("collect", "toArrow", "toPandas"):
        monkeypatch.setattr(
            type(observations_df),
            name,
            track_row_counts(getattr(type(observations_df), name)),
        )

    effects_df = fit_item_effects(observations_df, LEAST_SQUARES)

    assert max(row_counts) == 1
    # With one observation each, the person effect, item effect and residual split the outcome evenly.
    effects = effects_df.sort("item").toArrow()["effect"].to_numpy()
    np.testing.assert_allclose(effects, np.arange(150_000) % 7 / 3, rtol=0, atol=1e-9)


def test_fit_with_many_blocks_and_shards_matches_dense_solution(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr("gradeloom.models.effects.MAX_BROADCAST_ITEMS", 0)
    monkeypatch.setattr(joined, "LINKS_PER_BLOCK", 5)
    monkeypatch.setattr(joined, "ITEMS_PER_SHARD", 2)

    fitted = collect_rows(modelling.course_leniency(spark, odd_dir))

    _, expected = solve_reference_ridge(odd_dir)
    assert dict(select_sorted(fitted, "course_id", "adjusted_mean")) == pytest.approx(
        expected, abs=1e-9
    )


def test_leniency_converges_with_extreme_outlier(spark, tmp_path):
    records = generate_edge_case_records()
    student = next(row for row in records["gradebook"] if row.get("user_id"))
    student["cells"] = ["999999999"] * 4
    data_dir = write_tables(tmp_path, **records)

    fitted = collect_rows(modelling.course_leniency(spark, data_dir))

    _, expected = solve_reference_ridge(data_dir)
    assert max(expected.values()) > 1e5
    assert dict(select_sorted(fitted, "course_id", "adjusted_mean")) == pytest.approx(
        expected, rel=1e-8
    )


def test_no_label_leakage_from_held_out_fold(spark, odd_dir, tmp_path):
    before = collect_rows(
        modelling.predict_no_submission(spark, odd_dir).where("fold = 0")
    )
    records = generate_edge_case_records()
    held_out_course_ids = {row["course_id"] for row in before}
    for attempt in records["quiz_attempts"]:
        if attempt["course_id"] in held_out_course_ids:
            attempt["email"] = None
    predictions_df = modelling.predict_no_submission(
        spark, write_tables(tmp_path, **records)
    )
    after = collect_rows(predictions_df.where("fold = 0"))

    assert after and all(row["no_submission"] for row in after)
    sorted_runs = (
        select_sorted(run, "course_id", "email", "risk") for run in (before, after)
    )
    risks = [[risk for *_, risk in rows] for rows in sorted_runs]
    assert risks[1] == pytest.approx(risks[0])


@pytest.mark.parametrize(
    "job, column",
    [
        (modelling.predict_quiz_total, "predicted"),
        (modelling.predict_no_submission, "risk"),
    ],
)
def test_single_course_falls_back_to_default_prediction(spark, tmp_path, job, column):
    predictions = collect_rows(
        job(spark, write_tables(tmp_path, **make_example_course()))
    )
    assert {row[column] for row in predictions} == {0.5}


def test_titles_are_classified_from_non_keyword_tokens(spark, sample_dir):
    titles = pd.DataFrame(
        collect_rows(modelling.classify_problem_titles(spark, sample_dir))
    )

    sql = "SELECT DISTINCT problem_title FROM quiz_attempts WHERE problem_title IS NOT NULL"
    expected = sorted(row["problem_title"] for row in run_duckdb_query(sample_dir, sql))
    assert sorted(titles.problem_title) == expected
    assert (
        titles.predicted.isin(QUESTIONS).all() and titles.confidence.between(0, 1).all()
    )
    labelled_titles = titles.dropna(subset="question")
    assert (labelled_titles.predicted == labelled_titles.question).mean() >= 0.8


def test_titles_are_classified_when_few_classes_are_present(spark, tmp_path):
    titles = [
        f"{text} {n}" for text in ("Loops: repeat", "axis PLOTTING") for n in range(9)
    ]
    base_attempt = {
        "course_id": 1,
        "path": "a",
        "row_no": 0,
        "received_at": datetime(2022, 10, 12),
    }
    attempts = [
        base_attempt | {"problem_title": title}
        for title in [*titles, "Repeat!", "axis", ""]
    ]
    data_dir = write_tables(tmp_path, quiz_attempts=attempts)
    rows = collect_rows(modelling.classify_problem_titles(spark, data_dir))

    predicted = dict(select_sorted(rows, "problem_title", "predicted"))
    assert (predicted["Repeat!"], predicted["axis"]) == ("Loops", "Plotting")
    assert predicted[""] in ("Loops", "Plotting")


def test_clustering_handles_fewer_students_than_clusters(spark, tmp_path):
    data_dir = write_tables(tmp_path, **make_example_course())
    clustered_rows = collect_rows(modelling.cluster_skill_profiles(spark, data_dir))
    assert len(clustered_rows) == 3
    assert all(row["centre"] == pytest.approx(row["profile"]) for row in clustered_rows)

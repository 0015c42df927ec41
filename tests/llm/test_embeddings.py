"""Test near-duplicate vector detection against brute force, and quantization error bounds."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from gradeloom.llm import embeddings, jobs
from gradeloom.llm.binary_codes import Quantizer, l2_normalize
from gradeloom.llm.embeddings import CosineSettings, find_near_duplicate_vectors
from tests.llm.corpus import (
    compute_reference_components,
    run_reference_sql,
    table,
    write_corpus,
)
from tests.support.tables import assert_same_rows, select_sorted, collect_rows

VECTORS_SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT"
RESULT_COLUMNS = ("vec_id", "n_links", "component_id", "kept")
NAN, INF = float("nan"), float("inf")


def make_pairs_with_cosine(
    cosine: float, count: int, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    base, noise = np.random.default_rng(0).standard_normal((2, count, dimensions))
    base = l2_normalize(base)
    orthogonal = l2_normalize(noise - base * (noise * base).sum(axis=1, keepdims=True))
    return base, cosine * base + np.sqrt(1 - cosine**2) * orthogonal


def make_clustered_vectors() -> list[tuple]:
    """Generate noisy clusters with many near-threshold pairs; one holds a third of the rows."""
    rng = np.random.default_rng(1)
    centroids = rng.standard_normal((60, 32))[np.maximum(rng.integers(-30, 60, 600), 0)]
    vectors = (centroids + 0.28 * rng.standard_normal(centroids.shape)).astype(
        np.float32
    )
    vectors[::9] = vectors[0]
    return [(n, vector.tolist(), int(n % 5 == 0)) for n, vector in enumerate(vectors)]


def deduplicate_brute_force(records: list[tuple]) -> list[tuple]:
    ids, vectors, labels = map(np.array, zip(*records))
    unit_vectors = l2_normalize(vectors)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & (ids[:, None] != ids)
    )
    component_ids = compute_reference_components(
        ids.tolist(), np.argwhere(np.triu(adjacency)).tolist()
    )
    return [
        (n, adjacency[n].sum(), component_ids[n], component_ids[n] == n)
        for n in ids.tolist()
    ]


@pytest.mark.parametrize("dimensions", [3, 64, 70])
@pytest.mark.parametrize("cosine", [0.0, 0.93])
def test_estimates_are_unbiased_and_within_error_bounds(dimensions, cosine):
    vectors, queries = make_pairs_with_cosine(cosine, 1, dimensions)
    z_scores = []
    for seed in range(400):
        quantizer = Quantizer(dimensions, seed)
        codes, factors = quantizer.encode(vectors)
        error = (
            quantizer.estimate(codes, factors, quantizer.rotate(queries))[0, 0] - cosine
        )
        z_scores.append(error / quantizer.standard_error(factors, cosine)[0])
    assert abs(np.mean(z_scores)) < 0.2 and np.std(z_scores) == pytest.approx(
        1, abs=0.15
    )
    assert np.abs(z_scores).max() < CosineSettings().confidence


def test_binary_codes_prune_nearly_all_unrelated_pairs():
    (vectors, queries), quantizer = make_pairs_with_cosine(0, 300, 64), Quantizer(64)
    codes, factors = quantizer.encode(vectors)
    thresholds = 0.93 - CosineSettings().confidence * quantizer.standard_error(
        factors, 0.93
    )
    estimates = quantizer.estimate(codes, factors, quantizer.rotate(queries))
    assert (estimates >= thresholds[:, None]).mean() < 1e-3


@pytest.mark.parametrize("block", [2048, 130, 300])
def test_matches_brute_force_for_any_block_size(spark, monkeypatch, block):
    monkeypatch.setattr(embeddings, "BLOCK_VECTORS", block)
    actual = collect_rows(
        find_near_duplicate_vectors(
            table(spark, make_clustered_vectors(), VECTORS_SCHEMA)
        )
    )
    assert select_sorted(actual, *RESULT_COLUMNS) == deduplicate_brute_force(
        make_clustered_vectors()
    )


def test_lsh_banding_finds_each_pair_once_in_large_group(spark, monkeypatch):
    original_banding = embeddings._cheapest_banding
    monkeypatch.setattr(embeddings, "BLOCK_VECTORS", 30)
    monkeypatch.setattr(
        embeddings,
        "_cheapest_banding",
        lambda n, settings: original_banding(n * 10**4, settings),
    )
    assert (
        spark.range(1)
        .select(original_banding(F.lit(10**6), CosineSettings()))
        .first()[0]
        .bands
        > 20
    )

    actual = select_sorted(
        collect_rows(
            find_near_duplicate_vectors(
                table(spark, make_clustered_vectors(), VECTORS_SCHEMA)
            )
        ),
        *RESULT_COLUMNS
    )

    expected = deduplicate_brute_force(make_clustered_vectors())
    assert all(
        actual_row[1] <= expected_row[1]
        for actual_row, expected_row in zip(actual, expected)
    )
    assert sum(row[1] for row in actual) >= 0.999 * sum(row[1] for row in expected)


def test_edge_case_vectors_match_reference_sql(spark, tmp_path):
    invalid_vectors = [None, [], [0, 0], [1, None], [1, NAN], [INF, 1]] * 2
    valid_vectors = [
        [1, 0],
        [1, -0.0],
        [3e38, 1e38],
        [1e-40, 0],
        [1, 0.4],
        [-1, 0],
        [1, 0, 0],
        [2],
        [5],
    ]
    records = [
        (n, vector, 1) for n, vector in enumerate(invalid_vectors + valid_vectors)
    ]
    records += [(-1, [1, 0], None), (-2, [1, 0], None), (-3, [1, 0], 2)]
    data_dir = write_corpus(tmp_path, embeddings=table(spark, records, VECTORS_SCHEMA))

    actual = collect_rows(jobs.embedding_duplicates(spark, data_dir))

    assert_same_rows(
        actual, run_reference_sql(data_dir, "embedding_duplicates", "embeddings")
    )
    near_duplicates = [
        row for row in select_sorted(actual, *RESULT_COLUMNS[:3]) if row[1]
    ]
    assert near_duplicates == [
        *(
            (12, 3, 12),
            (13, 3, 12),
            (14, 4, 12),
            (15, 3, 12),
            (16, 1, 12),
            (19, 1, 19),
            (20, 1, 19),
        )
    ]


def test_sample_data_matches_reference_sql(spark, sample_dir):
    actual = collect_rows(jobs.embedding_duplicates(spark, sample_dir))
    assert_same_rows(
        actual, run_reference_sql(sample_dir, "embedding_duplicates", "embeddings")
    )


def test_handles_null_and_duplicate_ids_column_collisions_and_no_labels(spark):
    records = [(1, [1, 0], 1), (1, [1, 0], 1), (2, [2, 0], None), (None, [1, 0], 1)]
    colliding_columns = dict.fromkeys(["id", "vector", "kept", "node"], F.lit("mine"))
    vectors = table(
        spark, records, VECTORS_SCHEMA.replace("FLOAT", "DOUBLE")
    ).withColumns(colliding_columns)
    actual = select_sorted(
        collect_rows(find_near_duplicate_vectors(vectors, label_col=None)),
        *RESULT_COLUMNS
    )
    assert actual == [
        (None, 0, None, True),
        (1, 1, 1, True),
        (1, 1, 1, True),
        (2, 1, 1, False),
    ]
    assert collect_rows(find_near_duplicate_vectors(vectors.limit(0))) == []

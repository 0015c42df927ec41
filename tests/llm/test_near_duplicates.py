"""Tests for near-duplicate detection against a brute-force reference, and for its signatures."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gradeloom.llm import jobs, linking, near_duplicates
from gradeloom.llm import shingles as sets
from gradeloom.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from gradeloom.workspace import materialize
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    compute_reference_components,
    run_reference_sql,
    make_documents_df,
    generate_text,
    replace_random_words,
    make_shingles,
    table,
)
from tests.support.tables import assert_same_rows, select_sorted, collect_rows

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def make_edge_case_texts() -> list[str | None]:
    rng = random.Random(0)
    original = generate_text(rng, 120)
    passage = generate_text(rng, 70)
    long_text = generate_text(rng, 60_000)
    chain = [generate_text(rng, 100)]
    for _ in range(25):
        chain.append(replace_random_words(rng, chain[-1], 2))
    texts = [replace_random_words(rng, original, rng.randint(0, 7)) for _ in range(150)]
    texts += [f"{passage} {generate_text(rng, rng.randint(3, 60))}" for _ in range(120)]
    texts += [
        *chain,
        long_text,
        replace_random_words(rng, long_text, 500),
        long_text[:100_000],
        *[original.upper()] * 40,
    ]
    # A Jaccard similarity of 3/4 is exactly at the threshold, and 2/3 is below it.
    texts += ["a b c d e f g", "a b c d e f g h", "p q r s t u", "p q r s t u v"]
    texts += [
        None,
        None,
        "",
        " \t",
        "a b",
        "A\n b ",
        "a b c",
        "É",
        "é",
        "a\u00a0b",
        "la " * 99,
    ]
    return rng.sample(texts, len(texts))


def deduplicate_brute_force(texts: list[str | None]) -> list[tuple]:
    shingles = [make_shingles(text) for text in texts]
    edges = [
        (a, b)
        for a, b in combinations(range(len(shingles)), 2)
        if (overlap := len(shingles[a] & shingles[b]))
        and 4 * overlap >= 3 * (len(shingles[a]) + len(shingles[b]) - overlap)
    ]
    component_ids = compute_reference_components(range(len(shingles)), edges)
    return [
        (n, len(shingles[n]), component_ids[n], component_ids[n] == n)
        for n in range(len(shingles))
    ]


def compute_reference_superminhash(elements: np.ndarray, size: int) -> list[int]:
    """Compute SuperMinHash with a full permutation per element and no early termination."""
    signature = [2**64 - 1] * size
    for state in sets._mix64(elements):
        permutation = list(range(size))
        offsets = np.arange(1, size + 1, dtype=np.uint64) * np.uint64(
            sets._GOLDEN_GAMMA
        )
        for rank, random_bits in enumerate(sets._mix64(state + offsets).tolist()):
            swap_index = rank + ((random_bits >> 32) * (size - rank) >> 32)
            permutation[rank], permutation[swap_index] = (
                permutation[swap_index],
                permutation[rank],
            )
            signature[permutation[rank]] = min(
                signature[permutation[rank]], rank << 32 | random_bits % 2**32
            )
    return signature


def test_early_termination_does_not_change_signatures():
    rng = np.random.default_rng(0)
    hash_sets = [
        rng.integers(0, 2**64, count, np.uint64) for count in (1, 0, 2, 9, 40, 600)
    ]
    assert sets.superminhash(hash_sets, 32).tolist() == [
        compute_reference_superminhash(hashes, 32) for hashes in hash_sets
    ]


def test_superminhash_is_unbiased_with_lower_variance_than_minhash():
    hashes = np.random.default_rng(1).integers(0, 2**64, (1500, 60), np.uint64)
    left, right = (
        sets.superminhash(list(subset), 128)
        for subset in (hashes[:, :45], hashes[:, 15:])
    )
    jaccard_estimates = (left == right).mean(axis=1)
    assert jaccard_estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert jaccard_estimates.var() < 0.65 * 0.5 * 0.5 / 128


def test_intersection_sizes_are_exact_with_small_batches(monkeypatch):
    monkeypatch.setattr(sets, "_CELLS_PER_STEP", 500)
    texts = [text for text in make_edge_case_texts() if text and len(text) < 2000][:40]
    hash_sets = sets.shingle_sets(pa.array(texts), 5)
    overlaps = sets.intersection_sizes(
        np.concatenate(hash_sets), np.array([len(hashes) for hashes in hash_sets])
    )
    for a, b in combinations(range(len(texts)), 2):
        assert overlaps[a, b] == len(make_shingles(texts[a]) & make_shingles(texts[b]))


def test_tiles_are_bounded_and_cover_all_unresolved_pairs(spark):
    records = [(0, n, 1, n >= 30) for n in range(120)] + [
        (1, 7, 1, False),
        (2, 8, 1, True),
    ]
    members_df = table(
        spark, records, "group INT, id BIGINT, weight INT, settled BOOLEAN"
    )
    assignments = select_sorted(
        collect_rows(linking.assign_tiles(members_df, ["group"], 10)), "tile", "id"
    )
    covered_pairs = {
        (a, b)
        for (tile_a, a), (tile_b, b) in combinations(assignments, 2)
        if tile_a == tile_b
    }
    assert covered_pairs >= {(a, b) for a, b in combinations(range(120), 2) if a < 30}
    tile_sizes = Counter(tile for tile, _ in assignments)
    assert len(tile_sizes) == 3 + 3 * 9 and max(tile_sizes.values()) < 40


def test_connected_components_merge_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(linking, "EDGE_BYTES_PER_TASK", 1)
    rng = random.Random(0)
    edges = [
        tuple(sorted(rng.sample(range(-100, 200), 2), reverse=True)) for _ in range(200)
    ]
    edges_df = materialize(table(spark, edges, linking.EDGE_SCHEMA).repartition(6))
    expected = {
        (a, b)
        for a, b in compute_reference_components(range(-100, 200), edges).items()
        if a != b
    }
    assert (
        set(select_sorted(collect_rows(linking.unite(edges_df)), "node", "parent"))
        == expected
    )


@pytest.mark.parametrize("crowded", [False, True])
def test_components_match_brute_force(spark, monkeypatch, crowded):
    if crowded:
        monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 8)
        monkeypatch.setattr(near_duplicates, "CROWDED_BLOCKS", 1)
    texts = make_edge_case_texts()
    actual = collect_rows(find_near_duplicates(make_documents_df(spark, texts)))
    assert select_sorted(actual, *RESULT_COLUMNS) == deduplicate_brute_force(texts)


def test_oversized_bucket_sharing_only_a_passage_skips_pairwise_comparison(
    spark, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "CROWDED_BLOCKS", 0)
    original_compare = near_duplicates._compare
    member_counts = []

    def spy_compare(groups_df, *args):
        member_counts.append(groups_df.count())
        return original_compare(groups_df, *args)

    monkeypatch.setattr(near_duplicates, "_compare", spy_compare)
    rng = random.Random(1)
    passage = generate_text(rng, 80)
    docs_df = make_documents_df(
        spark, [f"{passage} {generate_text(rng, 25)}" for _ in range(200)]
    )
    assert find_near_duplicates(docs_df).where("kept").count() == 200
    assert member_counts[0] >= 200 and member_counts[1] == 0


def test_sample_matches_reference_sql(spark, sample_dir):
    actual = collect_rows(jobs.text_duplicates(spark, sample_dir))
    assert_same_rows(
        actual, run_reference_sql(sample_dir, "text_duplicates", "documents")
    )


def test_handles_null_and_duplicate_ids_and_column_name_collisions(spark):
    records = [
        (1, "one text"),
        (1, "one text"),
        (2, "One  text"),
        (None, "one text"),
        (3, None),
    ]
    records += [(5, "other words"), (5, "one text"), (4, "other words")]
    colliding_columns = dict.fromkeys(
        ["id", "kept", "row", "matched", "digest"], F.lit("mine")
    )
    docs_df = table(spark, records, DOCUMENTS_SCHEMA).withColumns(colliding_columns)

    components = select_sorted(
        collect_rows(find_near_duplicates(docs_df)), "doc_id", "component_id"
    )
    deduplicated_df = drop_near_duplicates(docs_df)

    assert components == [
        (None, None),
        (1, 1),
        (1, 1),
        (2, 1),
        (3, 3),
        (4, 1),
        (5, 1),
        (5, 1),
    ]
    assert deduplicated_df.columns == docs_df.columns
    assert select_sorted(collect_rows(deduplicated_df), "doc_id", "id") == [
        (None, "mine"),
        (1, "mine"),
        (3, "mine"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(find_near_duplicates(make_documents_df(spark, []))) == []

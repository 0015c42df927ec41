"""Test curriculum targets against iterative reallocation, and positions against schedules."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from gradeloom.llm import jobs
from gradeloom.llm.mixing import (
    add_sequence_numbers,
    plan_curriculum,
    build_training_order,
)
from tests.llm.corpus import DOCUMENTS_SCHEMA, read_records, table, write_corpus
from tests.support.tables import select_sorted, collect_rows

DOC_SIZES_SCHEMA = "doc_id BIGINT, source STRING, size BIGINT"
SCHEDULES_SCHEMA = "source STRING, schedule ARRAY<DOUBLE>"


def compute_reference_allocation(source_sizes: dict) -> dict:
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[n % 3] for n, source in enumerate(sources)}
    capped_targets = {}
    while True:
        tokens_per_weight = (
            1.5 * sum(source_sizes.values()) - sum(capped_targets.values())
        ) / sum(weights.values())
        if not (
            over_cap := [
                source
                for source in weights
                if tokens_per_weight * weights[source] > 2 * source_sizes[source]
            ]
        ):
            return capped_targets | {
                source: tokens_per_weight * weight for source, weight in weights.items()
            }
        for source in over_cap:
            capped_targets[source] = 2 * source_sizes[source]
            del weights[source]


def assert_standard_mix(spark, data_dir: str) -> None:
    docs = {row["doc_id"]: row for row in read_records(data_dir, "documents")}
    mix_rows = collect_rows(jobs.source_mix(spark, data_dir))
    assert sorted(row["doc_id"] for row in mix_rows) == sorted(docs)
    rows_by_source = defaultdict(list)
    for row in mix_rows:
        doc = docs[row["doc_id"]]
        assert row["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", doc["text"] or ""))
        rows_by_source[doc["source"]].append(row)
    source_sizes = {
        source: sum(row["size"] for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    for source, target in compute_reference_allocation(source_sizes).items():
        source_rows = rows_by_source[source]
        assert {row["source_size"] for row in source_rows} == {source_sizes[source]}
        assert [row["target"] for row in source_rows] == pytest.approx(
            [target] * len(source_rows)
        )
        max_doc_size = max(row["size"] for row in source_rows)
        assert (
            abs(sum(row["taken"] for row in source_rows) - target)
            <= max_doc_size / 2 + 1e-6
        )
        copy_counts = [
            row["taken"] / row["size"] for row in source_rows if row["size"]
        ] or [0]
        assert (
            set(copy_counts) <= {0, 1, 2} and max(copy_counts) - min(copy_counts) <= 1
        )
    assert collect_rows(jobs.source_mix(spark, data_dir)) == mix_rows


def test_sample_data_matches_reference_allocation(spark, sample_dir):
    assert_standard_mix(spark, sample_dir)


def test_handles_skewed_null_and_empty_sources(spark, tmp_path):
    rng = random.Random(0)
    sources = rng.choices(
        ["a", "B", "é", "\uffff", "😀", "", None], [1, 9, 3, 1, 30, 2, 5], k=400
    )
    records = [
        (n, "w " * rng.randint(0, 50), None, source) for n, source in enumerate(sources)
    ]
    records += [(-1, None, None, "silent"), (-2, "w\n" * 200_000, None, "long")]
    assert_standard_mix(
        spark, write_corpus(tmp_path, documents=table(spark, records, DOCUMENTS_SCHEMA))
    )


def test_cumulative_token_counts_follow_schedule(spark):
    schedules = {
        "fading": [3, 0],
        "late": [0, 0, 2, 4],
        "gap": [2, 0, 0, 2],
        "flat": [1],
    }
    docs = table(
        spark,
        [(n, source, 1 + n % 3) for source in schedules for n in range(900)],
        DOC_SIZES_SCHEMA,
    )
    plan = plan_curriculum(
        docs, table(spark, list(schedules.items()), SCHEDULES_SCHEMA)
    )

    ordered_rows = collect_rows(build_training_order(plan))

    assert [row["position"] for row in ordered_rows] == sorted(
        row["position"] for row in ordered_rows
    )
    positions = np.linspace(0, 1, 3001)
    cumulative_weights = {
        source: np.cumsum(
            np.interp(positions, np.linspace(0, 1, len(weights)), weights)
        )
        for source, weights in schedules.items()
    }
    scale = 4 * 1800 / sum(curve[-1] for curve in cumulative_weights.values())
    for step in (300, 1000, 1500, 2400, 3000):
        actual_tokens = Counter()
        for row in ordered_rows:
            actual_tokens[row["source"]] += row["size"] * (
                row["position"] <= positions[step]
            )
        expected_tokens = {
            source: curve[step] * scale for source, curve in cumulative_weights.items()
        }
        assert actual_tokens == pytest.approx(expected_tokens, abs=4)


def test_sequence_numbers_preserve_order_across_files(spark, tmp_path):
    spark.range(1000).repartitionByRange(7, "id").sortWithinPartitions(
        "id"
    ).write.option("maxRecordsPerFile", 60).parquet(str(tmp_path / "mix"))
    numbered_rows = collect_rows(
        add_sequence_numbers(spark.read.parquet(str(tmp_path / "mix")))
    )
    assert select_sorted(numbered_rows, "id", "sequence_no") == [
        (n, n) for n in range(1000)
    ]
    assert collect_rows(add_sequence_numbers(spark.range(1))) == [
        {"id": 0, "sequence_no": None}
    ]


def test_positions_match_hand_computed_values(spark):
    docs = table(spark, [(1, "a", 10)], DOC_SIZES_SCHEMA)
    (row,) = collect_rows(
        plan_curriculum(
            docs, table(spark, [("a", [0, 1])], SCHEDULES_SCHEMA), budget_share=9
        )
    )
    assert row["target"] == 20 and row["positions"] == pytest.approx(
        [0.25**0.5, 0.75**0.5]
    )


def test_handles_edge_case_inputs_and_column_collisions(spark):
    records = [(None, "a", 4)] * 4 + [
        (1, "a", None),
        (2, "a", -3),
        (3, "b", 8),
        (4, "c", 8),
    ]
    colliding_columns = dict.fromkeys(
        ["row", "block", "offset", "weight", "target"], F.lit("mine")
    )
    docs = table(spark, [*records, (5, "d", 0)], DOC_SIZES_SCHEMA).withColumns(
        colliding_columns
    )
    schedules = [
        ("a", [1, None]),
        ("a", [0.5]),
        ("c", [-1, 0]),
        ("d", []),
        ("unused", None),
    ]
    schedules = table(spark, schedules, SCHEDULES_SCHEMA)

    plan_rows = collect_rows(plan_curriculum(docs, schedules, budget_share=0.75))

    assert {row["block"] for row in plan_rows} == {"mine"}
    with_copy_counts = [row | {"copies": len(row["positions"])} for row in plan_rows]
    assert select_sorted(with_copy_counts, "doc_id", "target", "copies") == [
        *((None, 24, 1), (None, 24, 1), (None, 24, 2), (None, 24, 2)),
        *((1, 24, 0), (2, 24, 0), (3, 0, 0), (4, 0, 0), (5, 0, 0)),
    ]
    assert (
        collect_rows(build_training_order(plan_curriculum(docs.limit(0), schedules)))
        == []
    )

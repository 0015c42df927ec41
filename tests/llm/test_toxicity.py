"""Tests for the toxicity classifier: numerical correctness, held-out accuracy and thresholds."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gradeloom.llm import jobs, text_cnn, toxicity
from gradeloom.llm.text_cnn import CnnSettings, hash_words, train_cnn
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    TOXIC_WORDS,
    make_documents_df,
    generate_text,
    read_records,
    replace_random_words,
    table,
    write_corpus,
)
from tests.support.tables import select_sorted, collect_rows

LABELS_SCHEMA = "doc_id BIGINT, toxic INT"
FAST_CNN_SETTINGS = CnnSettings(steps=150)


def make_labeled_examples(seed: int, count: int) -> tuple[list[str], list[bool]]:
    rng = random.Random(seed)
    labels = [n % 5 == 0 for n in range(count)]
    texts = [
        replace_random_words(
            rng, generate_text(rng, rng.randint(5, 90)), 2 * is_toxic, TOXIC_WORDS
        )
        for is_toxic in labels
    ]
    return texts, labels


def hash_texts(texts: list[str]) -> list[np.ndarray]:
    buckets, counts = hash_words(pa.array(texts))
    return np.split(buckets, np.cumsum(counts)[:-1])


@pytest.fixture(scope="module")
def network():
    texts, labels = make_labeled_examples(0, 300)
    return train_cnn(hash_texts(texts), np.array(labels), FAST_CNN_SETTINGS)


def test_classifies_held_out_texts_correctly(network):
    texts, labels = make_labeled_examples(1, 300)
    assert list(network.score(pa.array(texts)) >= 0.7) == labels


def test_detection_is_robust_to_case_punctuation_and_suffixes(network):
    scores = network.score(
        pa.array(["ka,GRUMBO!ki", "ka snarfles wretchets ki", "ka ki ku", ""])
    )
    assert list(scores >= 0.7) == [True, True, False, False]


def test_learns_to_flag_only_texts_with_multiple_toxic_words():
    def make_noisy_examples(seed: int) -> tuple[list[str], list[bool]]:
        rng = random.Random(seed)
        toxic_word_counts = [3, 3, 1, *[0] * 7] * 60
        texts = [
            replace_random_words(rng, generate_text(rng, 200), count, TOXIC_WORDS)
            for count in toxic_word_counts
        ]
        return texts, [count > 1 for count in toxic_word_counts]

    (train_texts, train_labels), (test_texts, expected) = make_noisy_examples(
        6
    ), make_noisy_examples(7)

    flagged = (
        train_cnn(hash_texts(train_texts), np.array(train_labels)).score(
            pa.array(test_texts)
        )
        >= 0.7
    )

    assert list(flagged) == expected


def test_scores_are_independent_of_batch_contents_and_chunk_size(network, monkeypatch):
    texts = ["", *make_labeled_examples(2, 20)[0], "", "grumbo"]
    unbatched_scores = [network.score(pa.array([text]))[0] for text in texts]
    monkeypatch.setattr(text_cnn, "_PLACES_PER_STEP", 7)
    assert network.score(pa.array(texts)) == pytest.approx(unbatched_scores, abs=1e-6)


@pytest.mark.parametrize(
    "weights", ["filters", "filter_biases", "output", "embeddings"]
)
def test_training_step_matches_numerical_gradient(weights):
    texts, labels = make_labeled_examples(3, 10)
    labels, inputs = np.array(labels), pa.array(texts)
    model, baseline = (
        train_cnn(hash_texts(texts), labels, CnnSettings(steps=0)) for _ in range(2)
    )
    padding = np.zeros((model.reach - 1, text_cnn.BUCKETS_PER_WORD), np.int32)
    padded = [
        np.vstack([model.rows_of(buckets), padding]) for buckets in hash_texts(texts)
    ]
    model.learn(padded, labels, rate=1)
    gradient = getattr(baseline, weights) - getattr(model, weights)
    max_grad_index = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)

    def perturb_and_compute_loss(delta: float) -> float:
        getattr(baseline, weights)[max_grad_index] += delta
        return -np.log(
            np.where(labels, baseline.score(inputs), 1 - baseline.score(inputs))
        ).mean()

    assert (
        perturb_and_compute_loss(1e-4) - perturb_and_compute_loss(-2e-4)
    ) / 2e-4 == pytest.approx(gradient[max_grad_index], rel=0.05)


def test_scores_edge_case_rows_without_truncating_long_texts(spark, network):
    long_text = generate_text(random.Random(0), 200_000)
    texts = [
        None,
        "",
        "?!",
        long_text,
        long_text + " grumbo snarfle",
        "grumbo snarfle",
        "grumbo snarfle",
    ]
    docs_df = make_documents_df(spark, texts).withColumn("score", F.lit("mine"))

    scores = [
        row.score
        for row in toxicity.score_toxicity(docs_df, network).sort("doc_id").collect()
    ]

    assert [score >= 0.7 for score in scores] == [False] * 4 + [True] * 3
    assert scores[0] == scores[1] == scores[2] and scores[5] == pytest.approx(scores[6])


def test_calibrates_thresholds_per_language(spark):
    examples = [("shy", 0.1, 0), ("shy", 0.42, 1), ("loud", 0.82, 0), ("loud", 0.99, 1)]
    examples += [("plain", 0.1, 0), ("plain", 0.9, 1), (None, 0.1, 0), (None, 0.5, 1)]
    records = [*examples * 5, ("rare", 0.7, 0), ("rare", 0.4, 1)]
    labeled_scores_df = table(
        spark,
        [(n, *record) for n, record in enumerate(records)],
        "doc_id BIGINT, lang STRING, score DOUBLE, toxic INT",
    ).withColumns({"threshold": F.lit("mine"), "row": F.lit(1)})

    actual = collect_rows(
        toxicity.flag_toxic(
            labeled_scores_df,
            toxicity.calibrate_thresholds(labeled_scores_df, labeled_scores_df),
        )
    )

    thresholds = {row["lang"]: row["threshold"] for row in actual}
    assert thresholds == {
        "shy": 0.4,
        "loud": 0.85,
        "plain": 0.7,
        None: 0.7,
        "rare": 0.7,
    }
    assert {(row["lang"], row["score"]) for row in actual if row["flagged"]} == {
        *(("shy", 0.42), ("loud", 0.99), ("plain", 0.9), ("rare", 0.7))
    }


def test_drops_toxic_rows_with_null_or_duplicate_ids(spark):
    texts, labels = make_labeled_examples(4, 200)
    edge_cases = [
        (None, "ka grumbo ki snarfle"),
        (None, "ka ki ku"),
        (1, "wretchet grumbo"),
        (500, None),
    ]
    docs_df = table(
        spark, [*enumerate(texts), *edge_cases, *edge_cases], DOCUMENTS_SCHEMA
    ).withColumn("key", F.lit(1))
    label_rows = [*enumerate(map(int, labels)), (0, 0), (None, 1), (2, None)]

    filtered_df = toxicity.drop_toxic(
        docs_df, table(spark, label_rows, LABELS_SCHEMA), settings=FAST_CNN_SETTINGS
    )

    clean_texts = [text for text, is_toxic in zip(texts, labels) if not is_toxic] + [
        "ka ki ku",
        None,
    ] * 2
    assert filtered_df.columns == docs_df.columns
    assert sorted(
        (row["text"] for row in collect_rows(filtered_df)), key=str
    ) == sorted(clean_texts, key=str)


def test_training_sample_respects_document_and_word_limits(spark, monkeypatch):
    texts, labels = make_labeled_examples(5, 200)
    docs_df = make_documents_df(spark, texts)
    labels_df = table(spark, [*enumerate(map(int, labels))], LABELS_SCHEMA)
    monkeypatch.setattr(toxicity, "train_cnn", lambda texts, labels, _: (texts, labels))

    doc_limited_sample, sampled_labels = toxicity.train_toxicity(
        docs_df, labels_df, max_documents=20
    )
    word_limited_sample, _ = toxicity.train_toxicity(docs_df, labels_df, max_words=1000)

    assert (len(doc_limited_sample), sampled_labels.sum()) == (20, 5)
    assert 800 < sum(map(len, word_limited_sample)) <= 1000


def test_flags_nothing_with_empty_labels_or_documents(spark):
    empty_labels_df = table(spark, [], LABELS_SCHEMA)
    (row,) = collect_rows(
        toxicity.detect_toxicity(make_documents_df(spark, ["grumbo"]), empty_labels_df)
    )
    assert row["score"] < 0.1 and not row["flagged"]
    assert (
        collect_rows(
            toxicity.detect_toxicity(make_documents_df(spark, []), empty_labels_df)
        )
        == []
    )


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    true_labels = {
        row["doc_id"]: row["toxic"] for row in read_records(sample_dir, "labels")
    }
    held_out_ids = {
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 3 == 1
    }
    flipped_labels = [
        (doc_id, 1 - toxic if doc_id in held_out_ids else toxic)
        for doc_id, toxic in true_labels.items()
    ]
    flipped_dir = write_corpus(
        tmp_path,
        documents=spark.read.parquet(f"{sample_dir}/documents.parquet"),
        labels=table(spark, flipped_labels, LABELS_SCHEMA),
    )

    original_rows, flipped_rows = (
        collect_rows(jobs.toxicity_scores(spark, data_dir))
        for data_dir in (sample_dir, flipped_dir)
    )

    original_scores, flipped_scores = (
        dict(select_sorted(rows, "doc_id", "score"))
        for rows in (original_rows, flipped_rows)
    )
    assert original_scores == pytest.approx(flipped_scores)
    held_out_rows = [
        row for row in original_rows if row["held_out"] and row["doc_id"] in true_labels
    ]
    assert {row["doc_id"] for row in held_out_rows} == held_out_ids
    assert (
        np.mean(
            [row["predicted"] == true_labels[row["doc_id"]] for row in held_out_rows]
        )
        > 0.9
    )

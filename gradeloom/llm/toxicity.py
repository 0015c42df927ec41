"""Toxicity detection with a convolutional classifier and per-language thresholds.

``train_toxicity`` fits the model on a bounded sample, ``score_toxicity`` applies it to full texts,
``calibrate_thresholds`` tunes each language's threshold on all labelled scores, and ``flag_toxic``
applies the thresholds. Text is the model's only input.

Null text is scored as empty. Labels with a null id or value are ignored, and a document with
multiple labels is toxic if any of them is. Duplicate rows get identical results. Other columns are
passed through, unless an output column of the same name overwrites them.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradeloom.llm.batches import map_texts, to_list_array
from gradeloom.llm.columns import pack_rows, unpack_rows
from gradeloom.llm.text_cnn import (
    BUCKETS_PER_WORD,
    CnnSettings,
    TextCnn,
    hash_words,
    train_cnn,
)
from gradeloom.operators.joins import join_aggregated, semi_join, anti_join
from gradeloom.sizing import repartition_if_small
from gradeloom.workspace import materialize, release

DEFAULT_THRESHOLD = 0.7
_CANDIDATE_THRESHOLDS = tuple(percent / 100 for percent in range(30, 100, 5))

# Toxic documents are rare, so this fraction of the training sample is reserved for them.
_TOXIC_SHARE = 0.25


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_documents: int = 8_000,
    max_words: int = 3_000_000,
    settings: CnnSettings = CnnSettings(),
) -> TextCnn:
    """Train a model on the ``text`` of documents whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    Documents are sampled by hash, deduplicated by text and never truncated. The sample is capped at
    ``max_documents`` texts and ``max_words`` total words, which also bounds the size of the model
    shipped to every task.
    """
    doc_labels = materialize(_deduplicate_labels(semi_join(labels, docs, ["doc_id"])))
    sample_key = F.xxhash64("doc_id", F.lit(settings.seed))
    toxic_quota = int(max_documents * _TOXIC_SHARE)
    toxic = doc_labels.where("toxic").orderBy(sample_key).limit(toxic_quota)
    non_toxic = (
        doc_labels.where("NOT toxic")
        .orderBy(sample_key)
        .limit(max_documents - toxic_quota)
    )
    buckets = map_texts(F.col("text"), lambda: _bucket_lists, "ARRAY<INT>")
    sample = materialize(
        docs.select("doc_id", "text")
        .join(F.broadcast(toxic.union(non_toxic)), "doc_id")
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
        .select("toxic", F.xxhash64("text").alias("draw"), buckets.alias("buckets"))
    )
    model = _fit(_limit_to_word_budget(sample, max_words).toArrow(), settings)
    release(doc_labels, sample)
    pa.default_memory_pool().release_unused()
    return model


def score_toxicity(
    docs: DataFrame, model: TextCnn, text_col: str = "text"
) -> DataFrame:
    """Add ``score``, the probability from 0 to 1 that the full, untruncated text is toxic."""

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(texts))

    return docs.withColumn(
        "score", map_texts(F.col(text_col), lambda: score_batch, "DOUBLE")
    )


def calibrate_thresholds(
    scored: DataFrame, labels: DataFrame, min_examples: int = 5
) -> DataFrame:
    """Return the ``threshold`` with the best F1 for each ``lang``, over all its labelled scores.

    Ties are broken by proximity to ``DEFAULT_THRESHOLD``. Languages with fewer than
    ``min_examples`` documents in either class are omitted.
    """
    toxic = F.col("toxic")

    def evaluate(threshold: float) -> Column:
        flagged = F.col("score") >= threshold
        f1 = F.try_divide(
            2 * F.count_if(flagged & toxic), F.count_if(flagged) + F.count_if(toxic)
        )
        tiebreak = F.lit(-abs(threshold - DEFAULT_THRESHOLD))
        return F.struct(
            f1.alias("f1"), tiebreak.alias("nearness"), F.lit(threshold).alias("value")
        )

    return (
        join_aggregated(
            scored.select("doc_id", "lang", "score"),
            _deduplicate_labels(labels),
            ["doc_id"],
        )
        .where(F.isnotnull("lang"))
        .groupBy("lang")
        .agg(
            F.greatest(*map(evaluate, _CANDIDATE_THRESHOLDS))["value"].alias(
                "threshold"
            ),
            F.least(F.count_if(toxic), F.count_if(~toxic)).alias("examples"),
        )
        .where(F.col("examples") >= min_examples)
        .drop("examples")
    )


def flag_toxic(scored: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add the ``threshold`` for each row's ``lang``, and ``flagged`` (``score >= threshold``).

    Null or unknown languages fall back to ``DEFAULT_THRESHOLD``.
    """
    classified = (
        pack_rows(scored, lang=F.col("lang"), score=F.col("score"))
        .join(materialize(thresholds), "lang", "left")
        .fillna({"threshold": DEFAULT_THRESHOLD})
        .withColumn("flagged", F.col("score") >= F.col("threshold"))
    )
    return unpack_rows(classified, "threshold", "flagged")


def detect_toxicity(docs: DataFrame, labels: DataFrame, **train_kwargs) -> DataFrame:
    """Run training, scoring and calibration end to end, without shuffling the corpus.

    Returns ``doc_id``, ``lang``, ``text_hash``, ``score``, ``threshold`` and ``flagged``.
    """
    model = train_toxicity(docs, labels, **train_kwargs)
    scored = materialize(
        score_toxicity(repartition_if_small(docs), model).select(
            *_document_key_columns(), "score"
        )
    )
    return flag_toxic(scored, calibrate_thresholds(scored, labels))


def drop_toxic(docs: DataFrame, labels: DataFrame, **train_kwargs) -> DataFrame:
    """Drop the rows flagged by ``detect_toxicity``. Safe for null and duplicate ids."""
    results = detect_toxicity(docs, labels, **train_kwargs)
    flagged = results.where("flagged").select(
        F.struct("doc_id", "lang", "text_hash").alias("key")
    )
    return unpack_rows(
        anti_join(
            pack_rows(docs, key=F.struct(*_document_key_columns())), flagged, ["key"]
        )
    )


def _document_key_columns() -> list[Column]:
    return [F.col("doc_id"), F.col("lang"), F.xxhash64("text").alias("text_hash")]


def _deduplicate_labels(labels: DataFrame) -> DataFrame:
    valid_labels = labels.select("doc_id", F.col("toxic").cast("boolean")).dropna()
    return valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))


def _bucket_lists(texts: pa.Array) -> pa.Array:
    buckets, counts = hash_words(texts)
    return to_list_array(buckets.ravel(), BUCKETS_PER_WORD * counts)


def _fit(sample: pa.Table, settings: CnnSettings) -> TextCnn:
    order = np.argsort(sample["draw"].to_numpy())
    buckets = sample["buckets"]
    texts = [buckets[i].values.to_numpy().reshape(-1, BUCKETS_PER_WORD) for i in order]
    return train_cnn(texts, np.array(sample["toxic"], bool)[order], settings)


def _limit_to_word_budget(sample: DataFrame, max_words: int) -> DataFrame:
    """Greedily select documents in hash order, within each class's share of ``max_words``."""
    budget = {True: max_words * _TOXIC_SHARE, False: max_words * (1 - _TOXIC_SHARE)}
    sizes = sample.select(
        "draw", "toxic", F.size("buckets") / BUCKETS_PER_WORD
    ).collect()
    selected = []
    for text_hash, toxic, num_words in sorted(sizes):
        if num_words <= budget[toxic]:
            budget[toxic] -= num_words
            selected.append(text_hash)
    keys = sample.sparkSession.createDataFrame(
        pa.table({"draw": pa.array(selected, pa.int64())})
    )
    return sample.join(F.broadcast(keys), "draw", "left_semi")

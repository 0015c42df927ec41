"""Tests for language identification: held-out accuracy, rejection and edge cases."""

import random
import zlib

import pytest
from pyspark.sql import functions as F

from gradeloom.llm import jobs
from gradeloom.llm.language import identify_languages, train_dictionaries
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    SYLLABLES,
    make_documents_df,
    generate_text,
    read_records,
    table,
)
from tests.support.tables import select_sorted, collect_rows


@pytest.fixture(scope="module")
def known(spark):
    rng = random.Random(0)
    records = [
        (n, generate_text(rng, 80, lang), lang)
        for n, lang in enumerate([*SYLLABLES, "bb"] * 60)
    ]
    invalid_records = [
        (None, None, "dd"),
        (900, "12 34", "dd"),
        (901, "unlabelled words", None),
    ]
    return table(spark, records + invalid_records + records[:1] * 500, DOCUMENTS_SCHEMA)


@pytest.fixture(scope="module")
def dictionaries(known):
    return train_dictionaries(known)


def verdicts(spark, texts, dictionaries, **options) -> list[tuple]:
    predictions = collect_rows(
        identify_languages(make_documents_df(spark, texts), dictionaries, **options)
    )
    assert all(0 <= row["score"] <= 1 for row in predictions)
    return [
        row[1:] for row in select_sorted(predictions, "doc_id", "lang_pred", "rejected")
    ]


def test_training_ignores_invalid_and_duplicate_rows(dictionaries):
    assert set(dictionaries) == set(SYLLABLES) and next(iter(dictionaries)) == "bb"


def test_training_sample_is_bounded_and_deterministic(known):
    small_dictionaries = train_dictionaries(
        known, dictionary_chars=2000, max_languages=2
    )
    assert len(small_dictionaries) == 2 and all(
        len(text.decode()) < 2500 for text in small_dictionaries.values()
    )
    assert small_dictionaries == train_dictionaries(
        known.repartition(5), dictionary_chars=2000, max_languages=2
    )


def test_identifies_unseen_texts_of_any_length_and_case(spark, dictionaries):
    rng = random.Random(1)
    cases = [(lang, num_words) for lang in SYLLABLES for num_words in (8, 40, 50_000)]
    texts = [generate_text(rng, num_words, lang) for lang, num_words in cases]
    uppercase_texts = [text.upper().replace(" ", "!! ") for text in texts]
    expected = [(lang, False) for lang, _ in cases]
    assert verdicts(spark, texts + uppercase_texts, dictionaries) == expected * 2


def test_scores_full_text_and_rejects_evenly_mixed_languages(spark, dictionaries):
    rng = random.Random(2)
    mixed_texts = [
        f"{generate_text(rng, n, 'aa')} {generate_text(rng, 2000 - n, 'cc')}"
        for n in range(400, 1801, 10)
    ]
    predictions = verdicts(spark, mixed_texts, dictionaries)
    assert (predictions[0], predictions[-1]) == (("cc", False), ("aa", False))
    assert 0 < sum(rejected for _, rejected in predictions) < 20


def test_tie_resolves_to_most_frequent_language_and_is_rejected(spark, dictionaries):
    assert verdicts(spark, ["мир и труд"] * 2, dictionaries) == [("bb", True)] * 2


def test_texts_without_letters_are_undetermined(spark, dictionaries):
    assert (
        verdicts(spark, [None, "", " \n", "12 + 3 😀"], dictionaries)
        == [("und", True)] * 4
    )


def test_handles_empty_input_and_zero_or_one_language(spark, dictionaries):
    assert train_dictionaries(make_documents_df(spark, [])) == {}
    assert verdicts(spark, [], dictionaries) == []
    assert verdicts(spark, ["kaki"], {}) == [("und", True)]
    assert verdicts(spark, ["kaki"], {"aa": dictionaries["aa"]}) == [("aa", False)]


def test_overwrites_only_output_columns_on_name_collision(known, dictionaries):
    docs = known.withColumns(dict.fromkeys(["score", "draw", "texts"], F.lit("mine")))
    assert train_dictionaries(docs) == dictionaries
    dtypes = dict(identify_languages(docs, dictionaries).dtypes)
    assert (dtypes["score"], dtypes["draw"]) == ("double", "string")


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_records(sample_dir, "documents")
    }
    held_out = [
        row
        for row in collect_rows(jobs.document_languages(spark, sample_dir))
        if row["held_out"]
    ]
    expected_ids = {
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    assert {row["doc_id"] for row in held_out} == expected_ids
    assert sum(
        row["lang_pred"] == true_labels[row["doc_id"]] for row in held_out
    ) > 0.95 * len(expected_ids)
    assert sum(row["rejected"] for row in held_out) < 0.03 * len(expected_ids)

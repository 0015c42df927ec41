"""Test license scanning against a brute-force phrase search and hand-computed spans."""

import random
import re

import pytest
from pyspark.sql import functions as F

from gradeloom.llm import jobs
from gradeloom.llm.license_templates import BASE_PHRASES, NOTICES, Template
from gradeloom.llm.licenses import WORD_PATTERN, scan_licenses
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    ascii_lower,
    make_documents_df,
    get_physical_plan,
    read_records,
    table,
    write_corpus,
)
from tests.support.tables import select_sorted, collect_rows

ALPHABET_TEMPLATE = Template("abc", "a b c d e f g h i j k l m n o p q r s t", 0.7)


def find_licenses_brute_force(doc_id: int, text: str | None) -> tuple:
    words = re.findall(WORD_PATTERN, ascii_lower(text))
    matches = [
        (start, label)
        for label, phrase, _ in BASE_PHRASES
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    start_bounds = min(starts, default=None), max(starts, default=None)
    return doc_id, len(words), len(matches), *start_bounds, ",".join(labels)


def assert_job_matches_brute_force(spark, data_dir: str) -> None:
    findings = jobs.license_findings(spark, data_dir)
    records = collect_rows(findings)
    expected = [
        find_licenses_brute_force(row["doc_id"], row["text"])
        for row in read_records(data_dir, "documents")
    ]
    assert select_sorted(records, *findings.columns[:6]) == sorted(expected)
    for row in records:
        assert set(row["base_labels"].split(",")) - {""} <= set(
            row["labels"].split(",")
        )
        assert (row["score"] > 0) == bool(row["labels"]) and row["score"] <= 1
    assert not re.search(
        "Python|Pandas|Arrow|RDD|Cartesian|NestedLoop", get_physical_plan(findings)
    )


def collect_spans(
    spark, texts: list[str], templates: list[Template]
) -> list[list[tuple]]:
    rows = collect_rows(
        scan_licenses(make_documents_df(spark, texts), templates).orderBy("doc_id")
    )
    return [
        select_sorted(row["spans"], "first_word", "last_word", "score", "verbatim")
        for row in rows
    ]


def test_sample_data_matches_brute_force(spark, sample_dir):
    assert_job_matches_brute_force(spark, sample_dir)


def test_random_and_edge_case_texts_match_brute_force(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        "under the",
        "MIT",
        "License",
        "apache license",
        "version 2",
        "cc",
        "BY-NC",
        "é",
        "_",
    ]
    texts = [rng.choice(" \n.,").join(rng.choices(fragments, k=60)) for _ in range(150)]
    texts += [
        None,
        "",
        "...",
        "cc by",
        "cc by nc",
        "cc by nc " * 3,
        "under the MİT license",
    ]
    texts += ["écc by nc", "cc\u00a0by nc", "filler " * 300_000 + "CC_BY_NC"]
    assert_job_matches_brute_force(
        spark, write_corpus(tmp_path, documents=make_documents_df(spark, texts))
    )


def test_alignment_tolerates_small_insertions_and_deletions(spark):
    texts = [
        "x " + ALPHABET_TEMPLATE.text,
        ALPHABET_TEMPLATE.text.replace("j", "j x x x x"),
        ALPHABET_TEMPLATE.text.replace("j k ", ""),
        ALPHABET_TEMPLATE.text.replace("j", "x"),
        ALPHABET_TEMPLATE.text.replace("j", "j x x x x x"),
        ALPHABET_TEMPLATE.text[:19],
        ALPHABET_TEMPLATE.text + " " + ALPHABET_TEMPLATE.text,
    ]
    assert collect_spans(spark, texts, [ALPHABET_TEMPLATE]) == [
        [(1, 20, 1.0, True)],
        [(0, 23, 20 / 24, False)],
        [(0, 17, 18 / 20, False)],
        [(0, 19, 19 / 20, False)],
        [],
        [],
        [(0, 19, 1.0, True), (20, 39, 1.0, True)],
    ]


def test_detects_reworded_notice(spark):
    text = "Intro. " + NOTICES[0].text.replace("free of charge", "at no cost whatever")
    (row,) = collect_rows(scan_licenses(make_documents_df(spark, [text])))
    assert select_sorted(row["spans"], "label", "first_word", "verbatim") == [
        ("mit", 1, False)
    ]


def test_handles_duplicate_rows_null_ids_and_column_collisions(spark):
    records = [(1, "cc by nc")] * 3 + [
        (1, "other text"),
        (None, "x cc by nc"),
        (None, None),
    ]
    colliding_columns = dict.fromkeys(
        ["id", "hash", "words", "label", "spans"], F.lit(0)
    )
    actual = collect_rows(
        scan_licenses(
            table(spark, records, DOCUMENTS_SCHEMA).withColumns(colliding_columns)
        )
    )
    with_span_counts = [row | {"spans": len(row["spans"])} for row in actual]
    expected = [(None, 0, 0), (None, 4, 1), (1, 2, 0), (1, 3, 1)]
    assert select_sorted(with_span_counts, "doc_id", "n_words", "spans") == expected
    assert collect_rows(scan_licenses(make_documents_df(spark, []))) == []


def test_rejects_template_shorter_than_ngram_size(spark):
    with pytest.raises(Exception, match="at least 3 words"):
        collect_spans(spark, ["a b"], [Template("short", "a b")])

"""End-to-end pipeline tests on a synthetic corpus, and edge-case tests for each stage."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from gradeloom.llm import pieces
from gradeloom.llm.tables import COLUMNS
from gradeloom.workspace import materialize
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    TOXIC_WORDS,
    SYLLABLES,
    generate_text,
    replace_random_words,
    table,
    write_corpus,
)
from tests.support.tables import select_sorted, collect_rows

CLEAN, TOXIC = range(240), range(300, 360)
UNCLEAR, COPIES = range(400, 404), range(500, 530)


@pytest.fixture(scope="module")
def records() -> list[tuple]:
    rng, langs = random.Random(0), list(SYLLABLES)
    texts = {n: generate_text(rng, 100, langs[n % 3]) for n in [*CLEAN, *TOXIC]}
    texts |= {n: replace_random_words(rng, texts[n], 3, TOXIC_WORDS) for n in TOXIC}
    texts |= dict(zip(UNCLEAR, [None, "", "1 2 3", "мир и труд"]))
    texts |= {n: replace_random_words(rng, texts[n % 6], n % 2) for n in COPIES}
    return [
        (
            n,
            text,
            None if n in UNCLEAR else langs[n % 3],
            ["web", "books", None, "web"][n % 4],
        )
        for n, text in texts.items()
    ]


@pytest.fixture(scope="module")
def data_dir(spark, records, tmp_path_factory) -> str:
    labels = [(n, int(n in TOXIC)) for n in [*CLEAN, *TOXIC] if n % 2]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=table(spark, records, DOCUMENTS_SCHEMA),
        labels=table(spark, labels, "doc_id BIGINT, toxic INT"),
    )


@pytest.fixture(scope="module")
def outputs(spark, data_dir) -> list:
    stage_dfs = [spark.read.parquet(f"{data_dir}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], data_dir)))
    return stage_dfs[1:]


def ids(docs_df) -> list[int]:
    return sorted(row["doc_id"] for row in collect_rows(docs_df))


def test_each_filter_drops_only_its_target_documents(outputs):
    assert ids(outputs[0]) == [*CLEAN, *TOXIC, *COPIES]
    assert ids(outputs[1]) == [*CLEAN, *COPIES]
    assert ids(outputs[2]) == [*CLEAN]
    assert all(
        tuple(docs_df.columns) == COLUMNS["documents"] for docs_df in outputs[:-1]
    )


def test_source_mix_produces_expected_counts(outputs):
    # Of a 360-document budget, books is capped at 120; web and null split the remainder 2:1.
    source_counts = Counter(row["source"] for row in collect_rows(outputs[3]))
    assert source_counts == {"books": 120, "web": 160, None: 80}


def test_pipeline_output_decodes_to_mixed_documents_in_order(spark, data_dir, outputs):
    decoded_df = pieces.decode_pieces(
        corpus_pipeline.run(spark, data_dir), pieces.read_model()
    )
    assert select_sorted(collect_rows(decoded_df), "doc_id", "text") == select_sorted(
        collect_rows(outputs[3]), "doc_id", "text"
    )
    mixed_rows = collect_rows(
        dict(corpus_pipeline.STAGES)["source_mix"](spark, outputs[2], data_dir)
    )
    expected_order = [(n, row["doc_id"]) for n, row in enumerate(mixed_rows)]
    assert (
        select_sorted(collect_rows(decoded_df), "sequence_no", "doc_id")
        == expected_order
    )


@pytest.mark.parametrize(
    ("name", "expected"),
    {
        "language_id": 4,
        "toxicity": 6,
        "near_dedup": 5,
        "source_mix": 7,
        "sentencepiece": 6,
    }.items(),
)
def test_stage_handles_edge_case_rows_and_empty_input(spark, data_dir, name, expected):
    stage = dict(corpus_pipeline.STAGES)[name]
    rng = random.Random(1)
    edge_cases = [
        (None,),
        (900, ""),
        (None, generate_text(rng, 30)),
        (901, generate_text(rng, 100_000), "aa", "long"),
    ]
    edge_cases += [(902, generate_text(rng, 30), "aa")] * 2
    colliding_columns = (
        "score rejected flagged kept size position token_ids row id".split()
    )
    docs_df = table(spark, edge_cases, DOCUMENTS_SCHEMA).withColumns(
        dict.fromkeys(colliding_columns, F.lit("mine"))
    )

    assert len(collect_rows(stage(spark, docs_df, data_dir))) == expected
    assert collect_rows(stage(spark, docs_df.limit(0), data_dir)) == []

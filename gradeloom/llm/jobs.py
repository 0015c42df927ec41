"""Jobs that apply each corpus operator to a full table. Each takes ``(spark, data_dir)``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeloom.llm import (
    embeddings,
    language,
    licenses,
    mixing,
    near_duplicates,
    pieces,
    toxicity,
)
from gradeloom.llm.columns import create_literal_df, in_fold, word_count
from gradeloom.llm.fingerprints import estimate_distinct_shingles, fingerprint_documents
from gradeloom.llm.html_text import extract_main_text
from gradeloom.llm.license_templates import BASE_PHRASES
from gradeloom.llm.tables import read_corpus_table
from gradeloom.llm.urls import ALLOW, BLOCK, RULE_SCHEMA, filter_urls
from gradeloom.operators.ordering import add_row_numbers
from gradeloom.sizing import repartition_if_small
from gradeloom.workspace import materialize

# Default URL rules as (verdict, host, path).
URL_RULES = (
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
)

# Standard mix settings. Schedules are assigned to sources round-robin; their mean weights are 5, 2
# and 1, and the mix becomes more uniform towards the end. The budget is 150% of the corpus, and
# each document is sampled at most twice.
SCHEDULES = ((6.0, 4.0), (1.5, 2.5), (0.5, 1.5))
BUDGET_SHARE = 1.5
MAX_REPEATS = 2


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, training on two thirds of the labels.

    ``held_out`` marks the third reserved for evaluation. ``predicted`` uses the default threshold,
    while ``flagged`` uses the per-language ``threshold``.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(F.col("doc_id"), folds=3, fold=1)
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels").where(~held_out)
    predicted = (F.col("score") >= toxicity.DEFAULT_THRESHOLD).cast("int")
    return toxicity.detect_toxicity(docs, labels).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "threshold",
        "flagged",
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan every document for license text and summarize the match positions and labels.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` cover only ``BASE_PHRASES``
    matches, using their start positions. ``labels`` and the maximum ``score`` cover all ``spans``.
    """

    def format_labels(spans: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(spans["label"])), ",")

    base_spans = F.filter("spans", lambda span: span["template"] < len(BASE_PHRASES))
    return licenses.scan_licenses(
        repartition_if_small(read_corpus_table(spark, data_dir, "documents"))
    ).select(
        "doc_id",
        "n_words",
        F.size(base_spans).cast("long").alias("n_base"),
        F.array_min(base_spans["first_word"]).alias("first_word"),
        F.array_max(base_spans["first_word"]).alias("last_word"),
        format_labels(base_spans).alias("base_labels"),
        format_labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max("spans.score"), F.lit(0.0)).alias("score"),
        "spans",
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings within each label that have a cosine similarity of at least 0.93."""
    return embeddings.find_near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings")
    )


def url_verdicts(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: Sequence[tuple[str, str, str]] = URL_RULES
) -> DataFrame:
    """Mark each page URL as allowed or blocked. URLs that match no rule are allowed."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return filter_urls(
        pages, create_literal_df(pages.sparkSession, rules, RULE_SCHEMA)
    ).drop("url")


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents that share at least 75% of their five-word shingles."""
    return near_duplicates.find_near_duplicates(
        read_corpus_table(spark, data_dir, "documents")
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's sketch and estimate its distinct shingle count."""
    docs = fingerprint_documents(
        repartition_if_small(read_corpus_table(spark, data_dir, "documents"))
    )
    return docs.select(
        "doc_id",
        "sketch",
        estimate_distinct_shingles(F.col("sketch")).alias("n_shingles"),
    )


def plan_standard_mix(doc_sizes: DataFrame) -> DataFrame:
    """Plan the standard mix for documents with a ``size`` column.

    ``SCHEDULES`` are assigned round-robin to sources sorted by name, with nulls last.
    """
    sources = materialize(doc_sizes.select("source", F.lit(0).alias("mix")).distinct())
    schedule_idx = (F.col("turn") % len(SCHEDULES)).cast("int")
    schedules = add_row_numbers(
        sources, ["mix"], [F.asc_nulls_last("source")], "turn"
    ).select(
        "source",
        F.get(F.lit([list(s) for s in SCHEDULES]), schedule_idx).alias("schedule"),
    )
    return mixing.plan_curriculum(
        doc_sizes, schedules, budget_share=BUDGET_SHARE, max_repeats=MAX_REPEATS
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and positions in the standard mix.

    Documents are sorted by their first position, with unsampled documents last.
    """
    docs = repartition_if_small(read_corpus_table(spark, data_dir, "documents"))
    doc_sizes = materialize(
        docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    )
    sampled_words = (F.col("size") * F.size("positions")).alias("taken")
    return (
        plan_standard_mix(doc_sizes)
        .select(
            "doc_id",
            "size",
            "source_size",
            "target",
            sampled_words,
            "source",
            "positions",
        )
        .orderBy(F.get("positions", 0).asc_nulls_last(), "doc_id")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, training on three quarters of them.

    ``held_out`` marks the quarter reserved for evaluation.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(F.col("doc_id"), folds=4, fold=2)
    dictionaries = language.train_dictionaries(docs.where(~held_out))
    return language.identify_languages(repartition_if_small(docs), dictionaries).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "margin", "rejected"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's article text, stripping menus, ads, comments and markup."""
    pages = extract_main_text(
        repartition_if_small(read_corpus_table(spark, data_dir, "pages"))
    )
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def document_tokens(
    spark: SparkSession, data_dir: str, *, model_path: str | None = None
) -> DataFrame:
    """Tokenize every document with SentencePiece and verify the encoding and round trip."""
    docs = repartition_if_small(read_corpus_table(spark, data_dir, "documents"))
    encoded = pieces.encode_pieces(docs, pieces.read_model(model_path))
    return encoded.select("doc_id", "n_tokens", "token_ids", "parity", "round_trip")

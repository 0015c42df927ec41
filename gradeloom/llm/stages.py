"""Pipeline stages that turn raw documents into training tokens, and a runner for them.

A stage is a function of ``(spark, docs, data_dir)``. It fits any models it needs on ``docs``,
processes texts without truncation, and returns no rows for empty input. Every stage but the last
returns the ``documents`` schema; extra columns are dropped regardless of their names.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeloom.llm import language, mixing, near_duplicates, pieces, toxicity
from gradeloom.llm.columns import word_count
from gradeloom.llm.jobs import plan_standard_mix
from gradeloom.llm.tables import COLUMNS, as_corpus_table, read_corpus_table
from gradeloom.sizing import repartition_if_small
from gradeloom.workspace import materialize_with_cleanup, release

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_DOCUMENT_COLUMNS = COLUMNS["documents"]


def drop_undetermined_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents whose language cannot be identified, including null and letterless texts.

    Language dictionaries are trained on rows with a ``lang`` label. If there are none, only texts
    without letters are dropped. Duplicate rows are either all kept or all dropped.
    """
    docs = _as_documents_table(docs)
    dictionaries = language.train_dictionaries(docs)
    if not dictionaries:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    identified = language.identify_languages(
        repartition_if_small(docs), dictionaries
    ).where("NOT rejected")
    return identified.select(*_DOCUMENT_COLUMNS)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that score at or above their language's toxicity threshold.

    The classifier is trained on the ``labels`` table in ``data_dir``; if either class has no
    examples, all documents are kept. Null text is scored as empty. Duplicate rows are either all
    kept or all dropped.
    """
    docs = _as_documents_table(docs)
    return toxicity.drop_toxic(
        docs, read_corpus_table(docs.sparkSession, data_dir, "labels")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    Rows with null or blank text or a null id never match other documents. Identical rows are
    deduplicated to one.
    """
    return near_duplicates.drop_near_duplicates(_as_documents_table(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample documents according to the standard mix and return them in training order.

    A null source is treated as its own source, texts with no words are excluded, and duplicate rows
    count as separate documents.
    """
    sized = _as_documents_table(docs).withColumn("size", word_count(F.col("text")))
    return mixing.build_training_order(plan_standard_mix(sized)).select(
        *_DOCUMENT_COLUMNS
    )


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace each text with its verified SentencePiece ids; null or empty text yields none.

    All rows are kept, including duplicates. ``sequence_no`` is the position in the training order.
    """
    numbered = mixing.add_sequence_numbers(_as_documents_table(docs))
    return pieces.encode_pieces(
        repartition_if_small(numbered), pieces.read_model()
    ).drop("text")


def run_stages(
    spark: SparkSession, data_dir: str, stages: Sequence[tuple[str, Stage]]
) -> DataFrame:
    """Run the named stages in order on the ``documents`` table in ``data_dir``.

    Each stage's output is checkpointed as Parquet in the shared directory, so losing an executor
    requires recomputing at most part of one stage.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    for _, stage in stages:
        session = docs.sparkSession
        previous = docs
        docs = materialize_with_cleanup(
            session, partial(stage, session, docs, data_dir)
        )
        release(previous)
    return docs


def _as_documents_table(docs: DataFrame) -> DataFrame:
    return as_corpus_table(docs, "documents")

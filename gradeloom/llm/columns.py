"""Column expressions and DataFrame helpers shared by the corpus operators."""

import string
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: Column, pattern: str = _WORD_PATTERN) -> Column:
    """Extract words, delimited by ASCII whitespace by default. Null yields an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), 0)


def word_count(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return F.size(split_words(text)).cast("long")


def ngrams(items: Column, n: int) -> Column:
    """Return all n-grams of an array as structs.

    A non-empty array shorter than ``n`` yields a single n-gram padded with nulls.
    """
    num_ngrams = F.greatest(F.size(items) - n + 1, F.lit(1))
    return F.arrays_zip(
        *(F.slice(items, offset + 1, num_ngrams) for offset in range(n))
    )


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often it is referenced."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def in_fold(key: Column, folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of the key as a string, modulo ``folds``, equals ``fold``."""
    return F.crc32(key.cast("string").cast("binary")) % folds == fold


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame from plan literals, so reading it requires no Python workers."""
    structs = (F.struct(*map(F.lit, row)) for row in rows)
    return spark.range(1).select(
        F.inline(F.array(*structs).cast(f"ARRAY<STRUCT<{schema}>>"))
    )


def pack_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions with ``columns``."""
    temp_cols = (value.alias(name) for name, value in columns.items())
    return df.select(F.struct("*").alias("row"), *temp_cols)


def unpack_rows(df: DataFrame, *result_cols: str) -> DataFrame:
    """Undo ``pack_rows``, keeping ``result_cols`` in place of original columns of the same name."""
    row_cols = (
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_cols
    )
    return df.select(
        *(F.col("row")[name].alias(name) for name in row_cols), *result_cols
    )

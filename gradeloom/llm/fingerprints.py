"""Document fingerprinting with bottom-k sketches, using only built-in DataFrame functions.

A sketch is the sorted array of the ``k`` smallest distinct hashes of a text's word shingles, which
makes it a random sample that is consistent across texts (Broder, "On the resemblance and
containment of documents", 1997). A sketch with fewer than ``k`` hashes holds the full set, so its
estimates are exact. Only sketches with the same ``k`` can be compared or merged.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradeloom.llm.columns import ascii_lower, let, ngrams, split_words

SKETCH_SIZE = 128
SHINGLE_WORDS = 5

_MAX_HASH = 2**63 - 1


def sketch_text(
    text: Column, k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute the sketch of a full text, after lowercasing A-Z and splitting on whitespace.

    A text shorter than ``shingle_words`` yields a single shingle. A null or blank text yields none.
    """
    word_hashes = F.transform(
        split_words(ascii_lower(text)), lambda word: F.xxhash64(word)
    )
    shingles = let(word_hashes, lambda hashes: ngrams(hashes, shingle_words))
    return _bottom_k(F.transform(shingles, lambda shingle: F.xxhash64(shingle)), k)


def fingerprint_documents(
    docs: DataFrame,
    *,
    k: int = SKETCH_SIZE,
    shingle_words: int = SHINGLE_WORDS,
    text_col: str = "text",
    sketch_col: str = "sketch",
) -> DataFrame:
    """Add a sketch column. Identical texts, including null and empty ones, get identical sketches.

    Rows are not deduplicated. An existing ``sketch_col`` column is overwritten.
    """
    return docs.withColumn(sketch_col, sketch_text(F.col(text_col), k, shingle_words))


def merge(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Merge two sketches into the sketch of the union of their shingles.

    Merging chunks that overlap by ``shingle_words - 1`` words gives the sketch of the full text.
    """
    return _bottom_k(F.concat(left, right), k)


def merge_sketches(
    sketches: DataFrame,
    keys: Sequence[str],
    *,
    k: int = SKETCH_SIZE,
    sketch_col: str = "sketch",
) -> DataFrame:
    """Merge the sketches in each group, such as the chunks of a book or all texts from a source.

    Each task emits at most ``k`` hashes per group, regardless of group size. Null keys are grouped
    like any other value, and null sketches are treated as empty.
    """
    rank = F.dense_rank().over(
        Window.partitionBy("key").orderBy(F.asc_nulls_last("hash"))
    )
    return (
        sketches.select(
            F.struct(*keys).alias("key"), F.explode_outer(sketch_col).alias("hash")
        )
        .distinct()
        .withColumn("rank", rank)
        .where(F.col("rank") <= k)
        .groupBy("key")
        .agg(F.sort_array(F.collect_list("hash")).alias("merged"))
        .select("key.*", F.col("merged").alias(sketch_col))
    )


def estimate_distinct_shingles(sketch: Column, k: int = SKETCH_SIZE) -> Column:
    """Return an unbiased estimate of a text's distinct shingle count from its sketch."""
    range_fraction = (
        F.try_element_at(sketch, F.lit(k)).cast("double") + 2.0**63
    ) / 2.0**64
    return F.coalesce((k - 1) / range_fraction, F.size(sketch).cast("double"))


def estimate_jaccard(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the Jaccard similarity of two texts' shingle sets, or return 1 if both are empty."""
    n_union = _count_in_shared_range(F.array_union(left, right), left, right, k)
    return F.when(n_union == 0, 1.0).otherwise(
        F.size(F.array_intersect(left, right)) / n_union
    )


def estimate_containment(part: Column, whole: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the fraction of shingles in ``part`` that also occur in ``whole``.

    Returns 1 if ``part`` is empty. Returns null if ``whole`` is so much larger that no hash of
    ``part`` falls in the range covered by its sketch.
    """
    n_shared = F.size(F.array_intersect(part, whole))
    estimate = F.try_divide(n_shared, _count_in_shared_range(part, part, whole, k))
    return F.when(F.size(part) == 0, 1.0).otherwise(estimate)


def to_hex(sketch: Column) -> Column:
    """Encode a sketch as a hex string with 16 digits per hash."""
    return F.lower(
        F.array_join(F.transform(sketch, lambda x: F.lpad(F.hex(x), 16, "0")), "")
    )


def _bottom_k(hashes: Column, k: int) -> Column:
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, k)


def _count_in_shared_range(
    hashes: Column, left: Column, right: Column, k: int
) -> Column:
    """Count the ``hashes`` that fall in the range fully covered by both sketches."""
    kth_hashes = (F.try_element_at(sketch, F.lit(k)) for sketch in (left, right))
    upper_bound = F.least(*kth_hashes, F.lit(_MAX_HASH))
    return let(
        upper_bound,
        lambda bound: F.size(F.filter(hashes, lambda value: value <= bound)),
    )

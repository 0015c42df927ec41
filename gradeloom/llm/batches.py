"""Working on Arrow batches of texts inside a task, a bounded amount of text at a time."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_BYTES = 2**20

TextBatchFn = Callable[[pa.Array], pa.Array]


class WordIndex(NamedTuple):
    """The words of several texts.

    Attributes:
        distinct: Each different word once.
        codes: The place in ``distinct`` of every word, text after text.
        counts: How many words each text has.
    """

    distinct: pa.Array
    codes: np.ndarray
    counts: np.ndarray


def map_texts(
    text: Column,
    start: Callable[[], TextBatchFn],
    returns: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """A column that Python computes from whole texts.

    Each task calls ``start`` once, and hands the function that it gets about ``slice_bytes`` of
    text at a time. Null arrives as the empty text, and bytes that are no UTF-8 as U+FFFD.
    """

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        task = start()
        for texts in batches:
            for first, end in slice_bounds(texts, slice_bytes):
                yield task(texts[first:end])
        # The worker lives on, and Arrow would keep its peak of memory for good.
        pa.default_memory_pool().release_unused()

    return F.arrow_udf(compute, returns)(F.make_valid_utf8(F.coalesce(text, F.lit(""))))


def slice_bounds(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[tuple[int, int]]:
    """Cut texts into runs that exceed ``slice_bytes`` by no more than their last text."""
    slice_no = start_offsets(pc.binary_length(texts).to_numpy()) // slice_bytes
    return pairwise(np.flatnonzero(np.diff(slice_no, prepend=-1, append=-1)).tolist())


def start_offsets(counts: np.ndarray) -> np.ndarray:
    """Where each of several runs starts if they lie end to end."""
    return np.cumsum(counts, dtype=np.int64) - counts


def parent_indices(counts: np.ndarray) -> np.ndarray:
    """The number of the run that each item belongs to, for runs that lie end to end."""
    return np.repeat(np.arange(len(counts)), counts)


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Runs that lie end to end, as an Arrow list each."""
    return pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(counts)), pa.int32()), values
    )


def index_words(split_texts: pa.ListArray) -> WordIndex:
    """Number the words of texts that were split into lists. Empty strings are no words."""
    pieces = split_texts.flatten()
    is_word = pc.greater(pc.binary_length(pieces), 0)
    owners = pc.list_parent_indices(split_texts).filter(is_word).to_numpy()
    coded = pieces.filter(is_word).dictionary_encode()
    counts = np.bincount(owners, minlength=len(split_texts))
    return WordIndex(coded.dictionary, coded.indices.to_numpy(), counts)


def pad_segments(values: np.ndarray, counts: np.ndarray, padding: int) -> np.ndarray:
    """Runs that lie end to end, with ``padding`` zeros after each."""
    padded = np.zeros(
        (len(values) + padding * len(counts), *values.shape[1:]), values.dtype
    )
    padded[np.arange(len(values)) + padding * parent_indices(counts)] = values
    return padded


def to_utf8_bytes(strings: pa.Array) -> np.ndarray:
    """The UTF-8 bytes of each string."""
    return strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, to_utf8_bytes(strings)), np.uint64, len(strings)
    )

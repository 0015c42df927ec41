"""Compression-based language identification.

Each language has a Zstandard raw-content dictionary consisting of sample text. A document is
compressed with every dictionary and assigned the language with the smallest output. A small margin
over the runner-up indicates mixed languages, an unknown language or non-prose content.
"""

from collections.abc import Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gradeloom.llm.batches import to_utf8_bytes, map_texts

UNDETERMINED = "und"

_RESULT_SCHEMA = "lang_pred STRING, score DOUBLE, margin DOUBLE, rejected BOOLEAN"
_NON_LETTER_PATTERN = r" ?[^\pL\pM ][^\pL\pM]*"

# Length of the passage that each sampled document contributes to a dictionary.
_PASSAGE_CHARS = 400

# Compress in chunks of this size, or a long text would match itself rather than the dictionary.
_PART_BYTES = 1024

# Zstandard does not search for matches in the last input bytes, which make up most of a short text.
_PADDING = bytes(24)

# Softmax temperature: this many extra compressed bytes make a language e times less likely.
_BYTES_PER_NAT = 1.5


def train_dictionaries(
    docs: DataFrame,
    *,
    dictionary_chars: int = 2**18,
    max_languages: int = 256,
    text_col: str = "text",
    lang_col: str = "lang",
) -> dict[str, bytes]:
    """Build a compression dictionary for each language, ordered by descending frequency.

    Rows with a null language or no letters are ignored, and duplicate texts count once. The sample
    is bounded to ``dictionary_chars`` of passages, hash-sampled from distinct texts, for each of
    the ``max_languages`` most frequent languages.
    """
    target_passages = max(1, dictionary_chars // _PASSAGE_CHARS)
    text, text_hash = F.col("text"), F.col("draw")
    valid_docs = (
        docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
        .where(F.isnotnull("lang") & text.rlike(r"\p{L}"))
        .withColumn("draw", F.shiftrightunsigned(F.xxhash64(text), 1))
    )
    top_languages = (
        valid_docs.groupBy("lang")
        .agg(F.approx_count_distinct(text_hash).alias("texts"))
        .orderBy(F.desc("texts"), "lang")
        .limit(max_languages)
    )
    # Use longer passages for languages with few texts.
    length = F.greatest(
        F.ceil(dictionary_chars / F.col("texts")), F.lit(_PASSAGE_CHARS)
    )
    start = text_hash % F.greatest(F.length(text) - length + 1, F.lit(1)) + 1
    running_chars = F.sum(F.length("passage")).over(
        Window.partitionBy("lang").orderBy(text_hash)
    )
    samples = (
        valid_docs.join(F.broadcast(top_languages), "lang")
        .where(text_hash / 2.0**63 < 3 * target_passages / F.col("texts"))
        .select(
            "lang",
            "texts",
            text_hash,
            F.substring(text, start, length).alias("passage"),
        )
        .distinct()
        .withColumn("fits", running_chars - F.length("passage") < dictionary_chars)
        .where("fits")
        .groupBy("lang", "texts")
        .agg(
            F.make_valid_utf8(
                F.array_join(F.sort_array(F.collect_list("passage")), " ")
            )
        )
        .collect()
    )
    samples.sort(key=lambda row: (-row.texts, row.lang))
    return {
        lang: _normalize_texts(pa.array([passages]))[0] for lang, _, passages in samples
    }


def identify_languages(
    docs: DataFrame,
    dictionaries: Mapping[str, bytes],
    *,
    min_margin: float = 0.01,
    text_col: str = "text",
) -> DataFrame:
    """Add the predicted language and confidence columns, based on each row's full text.

    ``lang_pred`` is the language that compresses the text best, with ties broken by dictionary
    order. ``score`` is the confidence, from 0 to 1. ``margin`` is the fraction of bytes saved
    relative to the runner-up (1 if there is none), and ``rejected`` is true if it is below
    ``min_margin``. Texts that are null or have no letters are labeled ``und`` and rejected, with a
    score and margin of 0. The same applies to every text if ``dictionaries`` is empty.

    Rows are classified independently, so duplicates get identical results. Other columns are
    preserved, but any with the same name as an output column are overwritten.
    """
    classifier_factory = partial(_LanguageClassifier, dict(dictionaries), min_margin)
    prediction = map_texts(F.col(text_col), classifier_factory, _RESULT_SCHEMA)
    output_cols = ("lang_pred", "score", "margin", "rejected")
    return docs.withColumns({name: prediction[name] for name in output_cols})


class _LanguageClassifier:
    """Per-task classifier that holds one compressor for each language."""

    def __init__(self, dictionaries: dict[str, bytes], min_margin: float):
        self.names = np.array([*dictionaries, UNDETERMINED], object)
        self.compressors = [
            _build_compressor(content) for content in dictionaries.values()
        ]
        self.min_margin = min_margin

    def __call__(self, texts: pa.Array) -> pa.Array:
        has_letter = np.array(pc.match_substring_regex(texts, r"\pL"), bool)
        valid = has_letter & bool(self.compressors)
        best = np.full(len(texts), -1)
        score = np.zeros(len(texts))
        margin = np.zeros(len(texts))
        if valid.any():
            sizes = np.array(
                [self._sizes(text) for text in _normalize_texts(texts.filter(valid))]
            )
            ranked = np.sort(sizes, axis=1)
            best[valid] = sizes.argmin(axis=1)
            score[valid] = 1 / np.exp((ranked[:, :1] - ranked) / _BYTES_PER_NAT).sum(
                axis=1
            )
            margin[valid] = (
                1 - ranked[:, 0] / ranked[:, 1] if len(self.compressors) > 1 else 1
            )
        rejected = ~valid | (margin < self.min_margin)
        return pa.StructArray.from_arrays(
            [pa.array(self.names[best], pa.string()), score, margin, rejected],
            ["lang_pred", "score", "margin", "rejected"],
        )

    def _sizes(self, text: bytes) -> list[int]:
        chunks = [
            text[i : i + _PART_BYTES] + _PADDING
            for i in range(0, len(text), _PART_BYTES)
        ]
        return [
            sum(len(cctx.compress(chunk)) for chunk in chunks)
            for cctx in self.compressors
        ]


def _normalize_texts(texts: pa.Array) -> np.ndarray:
    """Lowercase the texts, replace digits and punctuation with spaces, and encode as UTF-8."""
    return to_utf8_bytes(
        pc.replace_substring_regex(pc.utf8_lower(texts), _NON_LETTER_PATTERN, " ")
    )


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    # Short matches of a syllable or two are the most informative, and the match tables must be
    # large enough to index the dictionary.
    parameters = zstandard.ZstdCompressionParameters(
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
        strategy=zstandard.STRATEGY_LAZY,
        min_match=4,
        search_log=4,
        hash_log=17,
        chain_log=17,
        window_log=22,
    )
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)

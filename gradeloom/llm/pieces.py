"""SentencePiece encoding and decoding built on the tokenizers library.

If two characters are never adjacent in any piece, no token can span them. Text can therefore be
split at these boundaries into *segments*, mostly words, without changing its token ids. Each task
encodes a batch's distinct segments once, on multiple threads, and reassembles the ids per text.
This also makes it cheap enough to verify every text against the sentencepiece library.
"""

import os
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeloom.llm.batches import (
    to_utf8_bytes,
    map_texts,
    parent_indices,
    slice_bounds,
    start_offsets,
    to_list_array,
)
from gradeloom.llm.piece_model import (
    CONTROL,
    NORMAL,
    USER_DEFINED,
    PieceModel,
    build_normalizer,
    build_tokenizer,
    parse_model,
    build_decode_table,
    disable_normalizer,
)

DEFAULT_MODEL = "piece_bpe_32k.model"

# Larger slices have a higher share of duplicate segments, which are encoded only once.
_SLICE_BYTES = 4 * 2**20

# Steps that do not benefit from deduplication run on smaller chunks to reduce memory use.
_PART_BYTES = 2**18

# Limit the batch size, since both libraries have a high memory overhead per item.
_SEGMENTS_PER_CALL = 4000


def read_model(path: str | None = None) -> bytes:
    """Read and validate a model file, defaulting to ``DEFAULT_MODEL`` in ``TOKENIZER_DIR``.

    The returned bytes are serialized with the tasks, so the file is needed only on the driver.
    """
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("name a SentencePiece model file, or set TOKENIZER_DIR")
    content = Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    ).read_bytes()
    parse_model(content)
    return content


def encode_pieces(
    docs: DataFrame,
    model: bytes,
    *,
    verify: bool = True,
    threads: int = 2,
    text_col: str = "text"
) -> DataFrame:
    """Tokenize each full text, adding ``token_ids`` (without BOS or EOS tokens) and ``n_tokens``.

    With ``verify``, also add ``parity`` (whether the ids match the sentencepiece library's) and
    ``round_trip`` (whether decoding them reproduces the text). ``round_trip`` is false when
    encoding is lossy, for example if the text contains a literal U+2581 space marker.

    Null text is treated as empty and yields no ids. Control piece names are encoded as plain text.
    Duplicate rows get identical results. Other columns are preserved, but output columns overwrite
    existing columns of the same name. ``threads`` is the thread count per Python worker.
    """
    output_cols = ["token_ids", *(["parity", "round_trip"] if verify else [])]
    output_schema = (
        "token_ids ARRAY<INT>" + ", parity BOOLEAN, round_trip BOOLEAN" * verify
    )
    encoder_factory = partial(_Encoder, model, threads, verify)
    result = map_texts(F.col(text_col), encoder_factory, output_schema, _SLICE_BYTES)
    encoded = docs.withColumns({name: result[name] for name in output_cols})
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("long"))


def decode_pieces(df: DataFrame, model: bytes, ids_col: str = "token_ids") -> DataFrame:
    """Decode each array of token ids into ``text``, overwriting any existing column of that name.

    Control, null and out-of-vocabulary ids are skipped, and a null array decodes to an empty
    string. Byte pieces that are not valid UTF-8 become U+FFFD.
    """

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(_Decoder(parse_model(model)), batches)

    return df.withColumn("text", F.arrow_udf(decode, "STRING")(F.col(ids_col)))


class _Decoder:
    """Decodes token ids with a lookup table whose second half is used for each text's first token."""

    def __init__(self, model: PieceModel):
        self.size = len(model.pieces)
        self.table = pa.array(
            build_decode_table(model, False) + build_decode_table(model, True),
            pa.binary(),
        )
        self.is_text = np.array(
            [piece.kind != CONTROL for piece in model.pieces] + [False]
        )

    def __call__(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        is_text = self.is_text[ids.clip(-1, self.size)]
        end_offsets = np.cumsum(id_lists.value_lengths().fill_null(0).to_numpy())
        counts = np.diff(
            end_offsets - np.searchsorted(np.flatnonzero(~is_text), end_offsets),
            prepend=0,
        )
        ids = ids[is_text]
        ids[start_offsets(counts)[counts > 0]] += self.size
        joined = to_utf8_bytes(
            pc.binary_join(to_list_array(self.table.take(ids), counts), b"")
        )
        return pa.array((text.decode(errors="replace") for text in joined), pa.string())


class _Encoder:
    """Encodes batches of texts and optionally verifies them against the sentencepiece library."""

    def __init__(self, content: bytes, threads: int, verify: bool):
        # By default, tokenizers starts one thread per CPU core in every Python worker.
        os.environ.setdefault("RAYON_NUM_THREADS", str(threads))
        self.model = parse_model(content)
        self.tokenizer = build_tokenizer(self.model)
        self.decode = _Decoder(self.model)
        self.normalizer = build_normalizer(self.model)
        self.cuts = _build_split_table(self.model)
        self.verify = verify
        if verify:
            model_without_normalizer = disable_normalizer(content)
            self.original = sentencepiece.SentencePieceProcessor(model_proto=content)
            self.bare_original = sentencepiece.SentencePieceProcessor(
                model_proto=model_without_normalizer
            )

    def __call__(self, texts: pa.Array) -> pa.Array:
        chunks = [texts[start:end] for start, end in slice_bounds(texts, _PART_BYTES)]
        normalized = [
            self._normalize(chunk, self.normalizer.normalize_str) for chunk in chunks
        ]
        segments, bounds = zip(*map(self._segments, normalized))
        dict_encoded = pa.concat_arrays(segments).dictionary_encode()
        token_lookup, segment_parity = self._encode(dict_encoded.dictionary)
        indices = np.split(
            dict_encoded.indices.to_numpy(),
            np.cumsum([len(array) for array in segments]),
        )
        results = []
        for chunk, chunk_normalized, chunk_bounds, chunk_indices in zip(
            chunks, normalized, bounds, indices
        ):
            segment_tokens = token_lookup.take(chunk_indices)
            ids = pa.ListArray.from_arrays(
                segment_tokens.offsets.take(chunk_bounds), segment_tokens.values
            )
            fields = {"token_ids": ids}
            if self.verify:
                expected = self._normalize(chunk, self.original.normalize)
                parity = np.array(pc.equal(chunk_normalized, expected))
                parity[
                    parent_indices(np.diff(chunk_bounds))[
                        ~segment_parity[chunk_indices]
                    ]
                ] = False
                fields |= {
                    "parity": parity,
                    "round_trip": pc.equal(self.decode(ids), chunk),
                }
            results.append(
                pa.StructArray.from_arrays(list(fields.values()), list(fields))
            )
        return pa.concat_arrays(results)

    @staticmethod
    def _normalize(texts: pa.Array, normalize: Callable[[str], str]) -> pa.Array:
        return pa.array(map(normalize, texts.to_pylist()), pa.string())

    def _segments(self, normalized: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return a flat array of all texts' segments, and each text's offsets into that array."""
        content = b"".join(to_utf8_bytes(normalized))
        values = np.frombuffer(content, np.uint8)
        text_bounds = np.append(0, np.cumsum(pc.binary_length(normalized).to_numpy()))
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[1:-1] = self.cuts[values[:-1], values[1:]]
        is_boundary[text_bounds] = True
        offsets = np.flatnonzero(is_boundary).astype(np.int32)
        buffers = pa.py_buffer(offsets), pa.py_buffer(content)
        segments = pa.StringArray.from_buffers(len(offsets) - 1, *buffers)
        return segments, np.searchsorted(offsets, text_bounds)

    def _encode(self, segments: pa.Array) -> tuple[pa.ListArray, np.ndarray]:
        """Return each segment's token ids and whether they match the sentencepiece library's."""
        id_lists = []
        parity = np.ones(len(segments), bool)
        for start in range(0, max(len(segments), 1), _SEGMENTS_PER_CALL):
            batch = (
                segments[start : start + _SEGMENTS_PER_CALL].to_numpy(False).tolist()
            )
            ids = [encoding.ids for encoding in self.tokenizer.encode_batch_fast(batch)]
            id_lists.append(pa.array(ids, pa.list_(pa.int32())))
            if self.verify:
                expected = self.bare_original.encode(batch, num_threads=1)
                parity[start : start + len(batch)] = list(
                    map(list.__eq__, ids, expected)
                )
        return pa.concat_arrays(id_lists), parity


def _build_split_table(model: PieceModel) -> np.ndarray:
    """Build a lookup table of the byte pairs between which normalized text can safely be split."""
    can_split = np.ones((256, 256), bool)
    texts = [
        piece.text.encode()
        for piece in model.pieces
        if piece.kind in (NORMAL, USER_DEFINED)
    ]
    # 0xFF is a safe separator because it never occurs in valid UTF-8.
    joined = np.frombuffer(b"\xff".join(texts), np.uint8)
    can_split[joined[:-1], joined[1:]] = False
    can_split[:, 0x80:0xC0] = False
    if not model.byte_fallback:
        # Consecutive unknown characters merge into one token, so split only after a known one.
        is_known = np.isin(
            np.arange(256), [text[0] for text in texts if len(text) == 1]
        )
        can_split[~is_known] = False
    return can_split

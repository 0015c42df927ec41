"""Parse a SentencePiece model file and rebuild it with the tokenizers library."""

import struct
from collections.abc import Iterator
from typing import NamedTuple

from tokenizers import AddedToken, Regex, Tokenizer, models, normalizers

# The character that represents a space within pieces.
SPACE_MARKER = "▁"

# Piece types, model types and field numbers from the SentencePiece protobuf schema.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_ALGORITHM = 3
_MARKER_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_ADD_PREFIX = 3
_TRIM_SPACES = 4
_MARK_SPACES = 5

# Protobuf wire types, and the byte sizes of the fixed-width types.
_VARINT, _DELIMITED = 0, 2
_FIXED_BYTES = {1: 8, 5: 4}


class Piece(NamedTuple):
    """A vocabulary entry. Its token id is its index in the vocabulary."""

    text: str
    score: float
    kind: int


class PieceModel(NamedTuple):
    """The vocabulary and the encoding and decoding settings from a model file."""

    pieces: list[Piece]
    algorithm: int
    byte_fallback: bool
    unknown_surface: str
    character_map: bytes
    add_prefix: bool
    trim_spaces: bool


def parse_model(content: bytes) -> PieceModel:
    """Parse the bytes of a ``.model`` file. Raise ``ValueError`` if it is invalid or unsupported."""
    pieces, trainer, normalizer = [], {}, {}
    try:
        for field_number, message in _iter_protobuf_fields(content):
            if field_number == _PIECES:
                piece = dict(_iter_protobuf_fields(message))
                (score,) = struct.unpack("<f", piece.get(_SCORE, bytes(4)))
                pieces.append(
                    Piece(piece[_TEXT].decode(), score, piece.get(_KIND, NORMAL))
                )
            elif field_number in (_TRAINER, _NORMALIZER):
                (trainer if field_number == _TRAINER else normalizer).update(
                    _iter_protobuf_fields(message)
                )
    except (LookupError, TypeError, struct.error) as error:
        raise ValueError("not a SentencePiece model") from error
    if not any(piece.kind == UNKNOWN for piece in pieces):
        raise ValueError("not a SentencePiece model: it has no piece for unknown text")
    if trainer.get(_ALGORITHM, UNIGRAM) not in (UNIGRAM, BPE):
        raise ValueError("only unigram and BPE models can be rebuilt")
    if trainer.get(_MARKER_AS_SUFFIX) or not normalizer.get(_MARK_SPACES, True):
        raise ValueError("only models that mark the start of a word can be rebuilt")
    return PieceModel(
        pieces,
        trainer.get(_ALGORITHM, UNIGRAM),
        bool(trainer.get(_BYTE_FALLBACK)),
        trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()).decode(),
        normalizer.get(_CHARACTER_MAP, b""),
        bool(normalizer.get(_ADD_PREFIX, True)),
        bool(normalizer.get(_TRIM_SPACES, True)),
    )


def disable_normalizer(content: bytes) -> bytes:
    """Disable a model's normalization by appending protobuf fields that override earlier values."""
    overrides = bytes([_CHARACTER_MAP << 3 | _DELIMITED, 0, _ADD_PREFIX << 3, 0])
    overrides += bytes([_TRIM_SPACES << 3, 0])
    return content + bytes([_NORMALIZER << 3 | _DELIMITED, len(overrides)]) + overrides


def build_normalizer(model: PieceModel) -> normalizers.Normalizer:
    """Build a normalizer that applies the character map, whitespace rules and space markers."""
    steps = (
        [normalizers.Precompiled(model.character_map)] if model.character_map else []
    )
    if model.trim_spaces:
        steps.append(
            normalizers.Replace(Regex(rf"\A +|[ {SPACE_MARKER}]+\z|(?<= ) +"), "")
        )
    if model.add_prefix:
        steps.append(normalizers.Prepend(SPACE_MARKER))
    return normalizers.Sequence([*steps, normalizers.Replace(" ", SPACE_MARKER)])


def build_tokenizer(model: PieceModel) -> Tokenizer:
    """Build a tokenizer for text that is already normalized."""
    unk_id = next(
        token_id for token_id, piece in enumerate(model.pieces) if piece.kind == UNKNOWN
    )
    build_model = (
        _build_unigram_model if model.algorithm == UNIGRAM else _build_bpe_model
    )
    tokenizer = Tokenizer(build_model(model, unk_id))
    user_tokens = (piece.text for piece in model.pieces if piece.kind == USER_DEFINED)
    tokenizer.add_tokens([AddedToken(text, normalized=False) for text in user_tokens])
    return tokenizer


def build_decode_table(model: PieceModel, is_first_token: bool) -> list[bytes]:
    """Return each id's decoded bytes, stripping the normalizer's prefix marker from first tokens."""

    def decode_piece(piece: Piece) -> bytes:
        if piece.kind == BYTE:
            return bytes([int(piece.text.strip("<>"), 16)])
        if piece.kind in (UNKNOWN, CONTROL):
            return model.unknown_surface.encode() if piece.kind == UNKNOWN else b""
        has_prefix = is_first_token and (model.add_prefix or model.trim_spaces)
        return (
            piece.text.removeprefix(SPACE_MARKER * has_prefix)
            .replace(SPACE_MARKER, " ")
            .encode()
        )

    return list(map(decode_piece, model.pieces))


def _build_unigram_model(model: PieceModel, unknown: int) -> models.Model:
    # Score control and byte pieces below any character-by-character encoding of their names.
    # Otherwise the tokenizers library would match those names in ordinary text.
    max_length = max(len(piece.text) for piece in model.pieces)
    penalty_score = (min(piece.score for piece in model.pieces) - 1) * (max_length + 1)
    vocab = [
        (text, score if kind == NORMAL else penalty_score)
        for text, score, kind in model.pieces
    ]
    return models.Unigram(vocab, unknown, model.byte_fallback)


def _build_bpe_model(model: PieceModel, unknown: int) -> models.Model:
    """Build a BPE model, deriving merges from the vocabulary because model files store none.

    Two pieces merge if their concatenation is also a piece, highest score first. Ties go to the
    leftmost pair, which is the one with the longer left piece.
    """
    scores = {piece.text: piece.score for piece in model.pieces if piece.kind == NORMAL}
    ranked_merges = sorted(
        (-score, -split, text[:split], text[split:])
        for text, score in scores.items()
        for split in range(1, len(text))
        if text[:split] in scores and text[split:] in scores
    )
    return models.BPE(
        {piece.text: token_id for token_id, piece in enumerate(model.pieces)},
        [(left, right) for _, _, left, right in ranked_merges],
        cache_capacity=0,
        unk_token=model.pieces[unknown].text,
        fuse_unk=True,
        byte_fallback=model.byte_fallback,
    )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    pos = 0
    while pos < len(message):
        key, pos = _read_varint(message, pos)
        field_number, wire_type = divmod(key, 8)
        if wire_type == _VARINT:
            value, pos = _read_varint(message, pos)
        else:
            is_delimited = wire_type == _DELIMITED
            size, pos = (
                _read_varint(message, pos)
                if is_delimited
                else (_FIXED_BYTES[wire_type], pos)
            )
            value, pos = message[pos : pos + size], pos + size
        yield field_number, value


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while message[pos] & 0x80:
        value |= (message[pos] & 0x7F) << shift
        pos, shift = pos + 1, shift + 7
    return value | message[pos] << shift, pos + 1

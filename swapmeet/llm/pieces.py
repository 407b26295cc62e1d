"""SentencePiece encoding and decoding of a corpus using the model's transducer. Neither requires a shuffle."""

from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import size
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from swapmeet.llm.arrays import (
    as_text,
    sizes_to_offsets,
    flatten_bytes,
    flatten_code_points,
    unflatten_bytes,
    to_list_array,
)
from swapmeet.llm.frames import derive_columns
from swapmeet.llm.normaliser import WORD_MARK, CharacterMap, Normaliser
from swapmeet.llm.transducer import Lexicon, MergeGrammar, shortest_path

# Each distinct word is encoded once per chunk, so larger chunks save work, but the lattice takes 60x the chunk size.
_CHUNK_BYTES = 3 << 19
_SPACE = ord(" ")
_UTF8_LENGTH_LIMITS = [0, 0x80, 0x800, 0x10000]


@dataclass(frozen=True)
class PieceModel:
    """A compiled model. ``weights`` and ``spellings`` are indexed by piece id, and ``byte_ids``, if set, by byte value."""

    normaliser: Normaliser
    lexicon: Lexicon
    grammar: MergeGrammar | None
    weights: np.ndarray
    byte_ids: np.ndarray | None
    spellings: pa.Array
    pieces_span_words: bool


def load_piece_model(path: str | Path) -> PieceModel:
    """Load and compile a BPE or unigram ``.model`` file. Only the calling process needs access to the file.

    The model must have a piece for the word marker and for every character in its pieces. Models with user-defined
    or unused pieces, or with end-of-word markers, are rejected because the encoding would differ from SentencePiece.
    """
    model = ModelProto.FromString(Path(path).read_bytes())
    piece_types = ModelProto.SentencePiece
    trainer_spec = model.trainer_spec
    normalizer_spec = model.normalizer_spec
    pieces = list(enumerate(model.pieces))
    piece_to_id = {
        entry.piece.replace(WORD_MARK, " "): piece_id
        for piece_id, entry in pieces
        if entry.type == piece_types.NORMAL
    }
    byte_ids = {
        int(entry.piece[1:-1], 16): piece_id
        for piece_id, entry in pieces
        if entry.type == piece_types.BYTE
    }
    checks = {
        "is neither BPE nor unigram": trainer_spec.model_type
        not in (TrainerSpec.BPE, TrainerSpec.UNIGRAM),
        "lacks a piece of its byte fallback": trainer_spec.byte_fallback
        and len(byte_ids) != 256,
        "does not mark the starts of words": trainer_spec.treat_whitespace_as_suffix
        or not normalizer_spec.escape_whitespaces,
        "has user-defined or unused pieces": any(
            e.type in (piece_types.USER_DEFINED, piece_types.UNUSED)
            for e in model.pieces
        ),
        "lacks a character of its own pieces": not set(" ".join(piece_to_id))
        <= piece_to_id.keys(),
    }
    if any(checks.values()):
        raise ValueError(
            f"{path} "
            + " and ".join(message for message, failed in checks.items() if failed)
        )

    scores = [entry.score for entry in model.pieces]
    grammar = (
        MergeGrammar(piece_to_id, scores)
        if trainer_spec.model_type == TrainerSpec.BPE
        else None
    )
    reachable_pieces = {
        text: piece_id
        for text, piece_id in piece_to_id.items()
        if not grammar or text not in grammar.unreachable
    }
    id_to_bytes = {
        piece_id: text.encode() for text, piece_id in piece_to_id.items()
    } | {trainer_spec.unk_id: trainer_spec.unk_surface.encode()}
    id_to_bytes |= {piece_id: bytes([byte]) for byte, piece_id in byte_ids.items()}
    character_map = (
        CharacterMap(normalizer_spec.precompiled_charsmap)
        if normalizer_spec.precompiled_charsmap
        else None
    )
    return PieceModel(
        normaliser=Normaliser(
            normalizer_spec.remove_extra_whitespaces,
            normalizer_spec.add_dummy_prefix,
            character_map,
        ),
        lexicon=Lexicon(reachable_pieces, fallback=trainer_spec.unk_id),
        grammar=grammar,
        weights=np.ones(len(scores)) if grammar else -np.array(scores),
        byte_ids=(
            np.array([byte_ids[byte] for byte in range(256)], np.int32)
            if trainer_spec.byte_fallback
            else None
        ),
        spellings=pa.array(
            [id_to_bytes.get(piece_id, b"") for piece_id, _ in pieces],
            pa.large_binary(),
        ),
        pieces_span_words=any(" " in text.lstrip(" ") for text in piece_to_id),
    )


def encode_texts(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Encode ``text`` with SentencePiece, adding the columns ``ids``, ``n_tokens`` and ``round_trips``.

    A null or empty text has no ids. ``round_trips`` indicates whether decoding reproduces the text. It does
    unless normalisation changes characters or spaces, the text has unknown characters and the model has no byte
    fallback, or the text contains the word marker U+2581 itself, which decodes as a space.
    """
    encoded = derive_columns(
        docs,
        partial(_encode, model),
        "ids array<int>, round_trips boolean",
        chunk_bytes=_CHUNK_BYTES,
    )
    return encoded.withColumn("n_tokens", size("ids").cast("long"))


def decode_ids(df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each row's ``ids`` into a ``text`` column.

    Null lists and control ids decode to an empty string. Null or out-of-range ids decode as the unknown piece,
    and byte pieces that are not valid UTF-8 decode as U+FFFD.
    """
    return derive_columns(
        df, lambda ids: {"text": _decode(model, ids)}, "text string", ["ids"]
    )


def _encode(model: PieceModel, texts: pa.Array) -> dict:
    data, text_offsets = flatten_bytes(model.normaliser.apply(texts))
    is_boundary = np.zeros(len(data) + 1, bool)
    if not model.pieces_span_words:
        is_boundary[1:-1] = (data[1:] == _SPACE) & (data[:-1] != _SPACE)
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = unflatten_bytes(data, word_offsets).dictionary_encode()
    ids_per_word = _encode_words(model, words.dictionary).take(words.indices)
    ids = to_list_array(
        ids_per_word.flatten(),
        ids_per_word.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)],
    )
    return {"ids": ids, "round_trips": pc.equal(_decode(model, ids), texts)}


def _encode_words(model: PieceModel, words: pa.Array) -> pa.ListArray:
    code_points, offsets = flatten_code_points(words)
    unk_id = model.lexicon.fallback
    lattice = model.lexicon.compose(code_points, offsets)
    starts, piece_ids = shortest_path(
        lattice, len(code_points), model.weights, model.grammar, unk_id
    )
    if model.byte_ids is None:
        # Collapse consecutive unknown characters into a single piece.
        keep_mask = (
            (piece_ids != unk_id)
            | (np.roll(piece_ids, 1) != unk_id)
            | np.isin(starts, offsets)
        )
        return to_list_array(
            piece_ids[keep_mask], np.searchsorted(starts[keep_mask], offsets)
        )

    unknown_chars = code_points[starts[piece_ids == unk_id]]
    id_counts = np.ones(len(piece_ids), np.int64)
    id_counts[piece_ids == unk_id] = np.searchsorted(
        _UTF8_LENGTH_LIMITS, unknown_chars, side="right"
    )
    ids = np.repeat(piece_ids, id_counts)
    ids[ids == unk_id] = model.byte_ids[
        np.frombuffer(unknown_chars.tobytes().decode("utf-32-le").encode(), np.uint8)
    ]
    return to_list_array(
        ids, sizes_to_offsets(id_counts)[np.searchsorted(starts, offsets)]
    )


def _decode(model: PieceModel, id_lists: pa.ListArray) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    valid_ids = np.where(
        (ids >= 0) & (ids < len(model.spellings)), ids, model.lexicon.fallback
    )
    data, piece_offsets = flatten_bytes(model.spellings.take(valid_ids))
    list_offsets = sizes_to_offsets(
        pc.list_value_length(id_lists).fill_null(0).to_numpy()
    )
    return model.normaliser.invert(
        as_text(unflatten_bytes(data, piece_offsets[list_offsets]))
    )

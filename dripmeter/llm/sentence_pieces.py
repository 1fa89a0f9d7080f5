"""SentencePiece encoding and decoding for unigram and BPE models.

The ``sentencepiece`` library loads the vocabulary and normalises text. Each task then pre-tokenizes
its texts and segments the distinct words with a shared-prefix Viterbi search (see ``viterbi``).
"""

import re
import string
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from dripmeter.llm.arrays import (
    sizes_to_offsets,
    chunk_slices,
    concat_ranges,
    segment_sums,
)
from dripmeter.llm.strings import ByteStrings
from dripmeter.llm.tasks import WorkerLocal, map_texts
from dripmeter.llm.viterbi import MergeScores, Segmenter, UnigramScores
from dripmeter.llm.vocabulary import WordCache, split_at

SPACE_MARKER = "▁"
BYTES_PER_CHUNK = 3 << 20
IDS_PER_CHUNK = 1 << 20

# Field numbers and enum values in the SentencePiece model protobuf.
_PIECES, _TRAINER_SPEC, _PIECE_TYPE, _MODEL_TYPE = 1, 2, 3, 3
_UNIGRAM, _BPE = 1, 2
_NORMAL, _USER_DEFINED, _UNUSED = 1, 4, 5

_INVALID_BYTE = re.compile("[\udc80-\udcff]")


class SentencePieces:
    """Column functions backed by a serialized ``.model`` file. None of them requires a shuffle.

    Null and empty texts encode to an empty array. A null array decodes to an empty string, and a
    null or out-of-vocabulary id decodes as the unknown token. Decoding returns the normalised
    text, with any literal space marker replaced by a space.
    """

    def __init__(self, spark: SparkSession, model: bytes):
        _read_model_types(model)
        self._codec = WorkerLocal(spark, PieceCodec, model)

    def encode(self, text: Column) -> Column:
        codec = self._codec

        def encode(texts: ByteStrings) -> pa.Array:
            return codec.get().encode(texts)

        return map_texts(text, encode, "array<int>", BYTES_PER_CHUNK)

    def decode(self, ids: Column) -> Column:
        codec = self._codec

        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                for rows in chunk_slices(
                    batch.value_lengths().fill_null(0).to_numpy(), IDS_PER_CHUNK
                ):
                    yield codec.get().decode(batch[rows])

        return F.arrow_udf(decode, "string")(ids)

    def round_trip(self, text: Column) -> Column:
        """Encode and decode in one pass, returning a struct of ``ids`` and ``decoded`` text."""
        codec = self._codec

        def encode_decode(texts: ByteStrings) -> pa.Array:
            ids = codec.get().encode(texts)
            return pa.StructArray.from_arrays(
                [ids, codec.get().decode(ids)], ["ids", "decoded"]
            )

        return map_texts(
            text, encode_decode, "ids array<int>, decoded string", BYTES_PER_CHUNK
        )


class PieceCodec:
    def __init__(self, model: bytes):
        self._library = sp = SentencePieceProcessor(model_proto=model)
        model_type, piece_types = _read_model_types(model)
        pieces = sp.id_to_piece(list(range(len(piece_types))))
        self._ids = {
            pieces[i]: [i]
            for i, piece_type in enumerate(piece_types)
            if piece_type == _NORMAL
        }
        self._byte_ids = {
            int(p[1:-1], 16): i for i, p in enumerate(pieces) if sp.is_byte(i)
        }
        self._unknown = sp.unk_id()

        scores = {
            piece: sp.get_score(piece_id) for piece, (piece_id,) in self._ids.items()
        }
        self._segmenter = Segmenter(
            (MergeScores if model_type == _BPE else UnigramScores)(scores)
        )
        self._memo = WordCache(self._encode_words)

        # Pre-tokenize only at boundaries that no vocabulary piece can span.
        self._splits_at_marks = not any(
            SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in scores
        )
        self._splits = np.zeros((256, 256), bool)
        self._splits[:, list(string.punctuation.encode())] = True
        for left, right in {
            pair for piece in scores for pair in pairwise(piece.encode())
        }:
            self._splits[left, right] = False

        # Decoding table: the surface form of every id, followed by their start-of-text forms.
        surfaces = [
            piece.replace(SPACE_MARKER, " ").encode() if piece in scores else b""
            for piece in pieces
        ]
        surfaces[self._unknown] = sp.decode([self._unknown]).encode()
        for byte, piece_id in self._byte_ids.items():
            surfaces[piece_id] = bytes([byte])
        start_surfaces = [
            (
                sp.decode([piece_id]).encode()
                if piece.startswith(SPACE_MARKER)
                else surfaces[piece_id]
            )
            for piece_id, piece in enumerate(pieces)
        ]
        self._surfaces = ByteStrings.of(surfaces + start_surfaces)
        # A model that trims whitespace uses start-of-text forms until its output is non-empty.
        trims_spaces = not sp.decode(self._ids.get(SPACE_MARKER, []) * 2)
        self._ends_start = (
            ByteStrings.of(start_surfaces if trims_spaces else surfaces).sizes > 0
        )

    def encode(self, texts: ByteStrings) -> pa.Array:
        normalized = [
            self._library.normalize(text) for text in texts.arrow().to_pylist()
        ]
        words, offsets = self._marked_words(ByteStrings.of(normalized))
        ids_per_word = self._memo.look_up(words)
        ids = ids_per_word.flatten().to_numpy()
        offsets = ids_per_word.offsets.to_numpy()[offsets]
        if not self._byte_ids:
            # Collapse consecutive unknown characters into a single unknown token.
            keep_mask = (ids != self._unknown) | (np.roll(ids, 1) != self._unknown)
            keep_mask[offsets[offsets < len(ids)]] = True
            ids = ids[keep_mask]
            offsets = sizes_to_offsets(segment_sums(keep_mask, offsets))
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)

    def decode(self, sequences: pa.ListArray) -> pa.Array:
        vocab_size = len(self._surfaces) // 2
        offsets = sizes_to_offsets(sequences.value_lengths().fill_null(0).to_numpy())
        ids = sequences.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < vocab_size), ids, self._unknown)

        nonempty = np.append(np.flatnonzero(self._ends_start[ids]), len(ids))
        prefix_ends = np.minimum(
            nonempty[np.searchsorted(nonempty, offsets[:-1])] + 1, offsets[1:]
        )
        ids[concat_ranges(offsets[:-1], prefix_ends - offsets[:-1])] += vocab_size
        surfaces = ByteStrings.of(self._surfaces.arrow().take(ids))
        texts = ByteStrings(surfaces.data, surfaces.offsets[offsets]).arrow()
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            escaped = (
                text.decode(errors="surrogateescape") for text in texts.to_pylist()
            )
            return pa.array([_INVALID_BYTE.sub("\ufffd", text) for text in escaped])

    def _marked_words(self, texts: ByteStrings) -> tuple[ByteStrings, np.ndarray]:
        data = texts.data
        is_boundary = np.zeros(len(texts.data), bool)
        is_boundary[1:] = self._splits.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        if self._splits_at_marks:
            first, second, third = SPACE_MARKER.encode()
            is_marker = (
                (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
            )
            is_boundary[3:-2] |= is_marker[3:] & ~is_marker[:-3]
        return split_at(texts, is_boundary)

    def _encode_words(self, sorted_words: list[bytes]) -> pa.Array:
        ids, offsets = [], [0]
        for pieces in self._segmenter.segment(word.decode() for word in sorted_words):
            for piece in pieces:
                ids += self._ids.get(piece) or self._fallback(piece)
            offsets.append(len(ids))
        return pa.ListArray.from_arrays(
            np.array(offsets, np.int32), np.array(ids, np.int32)
        )

    def _fallback(self, character: str) -> list[int]:
        if self._byte_ids:
            return [self._byte_ids[byte] for byte in character.encode()]
        return [self._unknown]


def _read_model_types(model: bytes) -> tuple[int, list[int]]:
    """Parse and validate the model type and piece types, which the library does not expose."""
    fields = list(_fields(model))
    trainer_spec = b"".join(
        value for number, value in fields if number == _TRAINER_SPEC
    )
    model_type = dict(_fields(trainer_spec)).get(_MODEL_TYPE, _UNIGRAM)
    piece_types = [
        dict(_fields(v)).get(_PIECE_TYPE, _NORMAL) for n, v in fields if n == _PIECES
    ]
    if model_type not in (_UNIGRAM, _BPE) or {_USER_DEFINED, _UNUSED} & set(
        piece_types
    ):
        raise ValueError(
            "expected a unigram or BPE model without user-defined or unused pieces"
        )
    return model_type, piece_types


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a serialized protobuf message."""
    pos = 0

    def read_varint() -> int:
        nonlocal pos
        value = shift = 0
        while message[pos] & 0x80:
            value, shift, pos = (
                value | (message[pos] & 0x7F) << shift,
                shift + 7,
                pos + 1,
            )
        pos += 1
        return value | message[pos - 1] << shift

    while pos < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else 8 if wire_type == 1 else 4
            pos += size
            yield field_number, message[pos - size : pos]

"""Shared tokenization utilities: vocabulary loading, word splitting and per-word caching."""

import os
import string
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from dripmeter.llm.arrays import chunk_slices
from dripmeter.llm.strings import ByteStrings, is_space

MEMO_BYTES = 16 << 20
NEW_WORD_BYTES = 1 << 16

# Used to check that a tokenizer produces the same tokens word by word as it does for the full text.
_TRIAL_TEXT = "It's a  test,\n\n of 12,345 words.\t(Déjà vu!) x_y\u00a0 z;\r\nEnd.\n"


def read_vocabulary(name: str, folder: str | None = None) -> bytes:
    """Read a tokenizer file from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"give the folder of {name}, or set TOKENIZER_DIR")
    return Path(folder, name).read_bytes()


class WordCache:
    """Computes a value once per distinct word and caches the first ``MEMO_BYTES`` of words.

    Frequent words tend to appear early, so they get cached without an eviction policy.
    """

    def __init__(self, compute_fn: Callable[[list[bytes]], pa.Array]):
        self._compute = compute_fn
        self._words = pa.array([], pa.large_binary())
        self._values = compute_fn([])

    def look_up(self, words: ByteStrings) -> pa.Array:
        """Return each word's value. Cache misses are passed to ``compute_fn`` in sorted order."""
        num_cached = len(self._words)
        encoded = pa.concat_arrays([self._words, words.arrow()]).dictionary_encode()
        order = pc.sort_indices(encoded.dictionary[num_cached:]).to_numpy()
        misses = encoded.dictionary[num_cached:].take(order)
        chunks = chunk_slices(ByteStrings.of(misses).sizes, NEW_WORD_BYTES)
        computed = [
            self._compute(misses[chunk].to_numpy(False).tolist()) for chunk in chunks
        ]
        computed = pa.concat_arrays([self._values[:0], *computed]).take(
            np.argsort(order)
        )
        values = pa.concat_arrays([self._values, computed])

        limit = (
            np.searchsorted(
                ByteStrings.of(encoded.dictionary).offsets, MEMO_BYTES, "right"
            )
            - 1
        )
        self._words, self._values = encoded.dictionary[:limit], values[:limit]
        return values.take(encoded.indices[num_cached:])


def split_at(
    texts: ByteStrings, split_mask: np.ndarray
) -> tuple[ByteStrings, np.ndarray]:
    """Split before each flagged byte. Return the words and each text's offset into them."""
    split_mask = np.append(split_mask, True)
    split_mask[texts.offsets] = True
    word_offsets = np.flatnonzero(split_mask)
    return ByteStrings(texts.data, word_offsets), np.searchsorted(
        word_offsets, texts.offsets
    )


class WordSplitter:
    """Splits texts only at boundaries that a word-based pre-tokenizer uses in any context.

    Splits occur before whitespace that follows non-whitespace, and between an ASCII letter and a
    punctuation character that does not appear in any special token.
    """

    def __init__(self, tokenizer: Tokenizer):
        special = "".join(
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        punctuation_bytes = [
            ord(char) for char in string.punctuation if char not in special
        ]
        self._is_mark = np.isin(np.arange(256), punctuation_bytes)

        def encode(text: str) -> list[int]:
            return tokenizer.encode(text, add_special_tokens=False).ids

        words = (
            self.split(ByteStrings.of([_TRIAL_TEXT.encode()]))[0].arrow().to_pylist()
        )
        ids_match = [id_ for word in words for id_ in encode(word.decode())] == encode(
            _TRIAL_TEXT
        )
        if not ids_match or any(char.isspace() for char in special):
            raise ValueError("this tokenizer's tokens reach across words")
        self._spelling = _letter_translation_table(tokenizer)

    def spell_if_plain(self, word: bytes) -> str | None:
        """Return the pre-tokenized form of a space followed by ASCII letters, otherwise ``None``.

        Most words take this fast path. Normalising and splitting them costs more than merging.
        """
        if self._spelling and word[0] == 0x20 and word[1:].isalpha():
            return word.decode().translate(self._spelling)
        return None

    def split(self, texts: ByteStrings) -> tuple[ByteStrings, np.ndarray]:
        data = texts.data
        space_mask = is_space(texts.data)
        lowercased = data[:-1] | 0x20
        is_alpha = (lowercased >= ord("a")) & (lowercased <= ord("z"))
        # Non-ASCII whitespace starts with one of these UTF-8 bytes. Skipping a split is harmless.
        maybe_space = space_mask.copy()
        maybe_space[1:] |= data[:-1] == 0xC2
        maybe_space[2:] |= (data[:-2] >= 0xE1) & (data[:-2] <= 0xE3)

        split_mask = np.zeros(len(data), bool)
        split_mask[1:] = (space_mask[1:] & ~maybe_space[:-1]) | (
            self._is_mark[data[1:]] & is_alpha
        )
        return split_at(texts, split_mask)


def _letter_translation_table(tokenizer: Tokenizer) -> dict[int, str | None] | None:
    """Map a leading space and ASCII letters to their pre-tokenized form, if kept as one piece."""
    letters = string.ascii_letters
    normalizer = tokenizer.normalizer
    word = normalizer.normalize_str(f" {letters}") if normalizer else f" {letters}"
    pieces = (
        tokenizer.pre_tokenizer.pre_tokenize_str(word)
        if tokenizer.pre_tokenizer
        else []
    )
    added_tokens = (
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    if len(pieces) != 1 or any(content.isalpha() for content in added_tokens):
        return None
    prefix = pieces[0][0][: -len(letters)]
    mapped_letters = pieces[0][0][-len(letters) :]
    if mapped_letters.lower() != letters.lower():
        return None
    return str.maketrans(letters, mapped_letters) | {0x20: prefix or None}


def load_tokenizer(content: bytes) -> Tokenizer:
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer

"""Count BPE tokens without materializing them, as each word's symbol count minus its merge count."""

import json
import re
from heapq import heapify, heappop, heappush
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dripmeter.llm.arrays import segment_sums
from dripmeter.llm.columns import TEXT
from dripmeter.llm.strings import ByteStrings
from dripmeter.llm.tasks import WorkerLocal, map_texts
from dripmeter.llm.vocabulary import WordCache, WordSplitter, load_tokenizer

# Unsupported tokenizer options: with any of these set, merges alone do not determine the count.
_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)
_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")


def with_token_count(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """Add ``n_tokens`` using ``vocabulary``, the JSON definition of a byte-level BPE tokenizer.

    Counts match the ``tokenizers`` library without added BOS or EOS tokens; a special token in the
    text counts as one token. Null and empty texts have zero tokens, and ids are ignored.
    No shuffle is needed, and a word of n bytes takes O(n log n) time.
    """
    TokenCounter(vocabulary)
    counter = WorkerLocal(docs.sparkSession, TokenCounter, vocabulary)
    counts = map_texts(F.col(TEXT), lambda texts: counter.get().count(texts), "long")
    return docs.withColumn("n_tokens", counts)


def count_bpe_tokens(word: str, ranks: dict[tuple[str, str], int]) -> int:
    """Count the tokens left after applying all merges, lowest rank first and leftmost on ties.

    Symbols are stored in a doubly linked list and candidate pairs in a heap. A pair changed by an
    earlier merge no longer matches the rank it was pushed with, so it is skipped as stale.
    """
    get_rank, size = ranks.get, len(word)
    pairs = enumerate(map(get_rank, pairwise(word)))
    heap = [(rank, left) for left, rank in pairs if rank is not None]
    heapify(heap)
    # The empty string is the sentinel for both ends of the list and the tombstone for merged symbols.
    symbols = [*word, ""]
    next_idx = list(range(1, size + 2))
    prev_idx = list(range(-1, size))
    num_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_idx[left]
        if get_rank((symbols[left], symbols[right])) != rank:
            continue
        num_merges += 1
        symbols[left] = merged = symbols[left] + symbols[right]
        symbols[right] = ""
        before, after = prev_idx[left], next_idx[right]
        next_idx[left], prev_idx[after] = after, left
        if (rank := get_rank((symbols[before], merged))) is not None:
            heappush(heap, (rank, before))
        if (rank := get_rank((merged, symbols[after]))) is not None:
            heappush(heap, (rank, left))
    return size - num_merges


class TokenCounter:
    def __init__(self, vocabulary: bytes):
        settings = json.loads(vocabulary)
        tokenizer = load_tokenizer(vocabulary)
        model = settings["model"]
        added_tokens = settings["added_tokens"]
        if (
            model["type"] != "BPE"
            or settings["normalizer"]
            or (settings["pre_tokenizer"] or {}).get("type") != "ByteLevel"
            or any(model.get(option) for option in _MODEL_OPTIONS)
            or any(token[option] for token in added_tokens for option in _TOKEN_OPTIONS)
        ):
            raise ValueError("only plain byte-level BPE tokenizers can be counted")
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._ranks = {tuple(pair): rank for rank, pair in enumerate(pairs)}
        longest_first = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )
        self._special = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")
        self._pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        self._splitter, self._memo = WordSplitter(tokenizer), WordCache(
            self._count_words
        )

    def count(self, texts: ByteStrings) -> pa.Array:
        words, offsets = self._splitter.split(texts)
        return pa.array(segment_sums(self._memo.look_up(words).to_numpy(), offsets))

    def _count_words(self, words: list[bytes]) -> pa.Array:
        return pa.array([self._count_word(word) for word in words], pa.int32())

    def _count_word(self, word: bytes) -> int:
        segments = self._special.split(word.decode(errors="replace"))
        count = len(segments) - 1
        for segment in segments:
            for symbols, _ in self._pre_tokenize(segment):
                count += count_bpe_tokens(symbols, self._ranks)
        return count

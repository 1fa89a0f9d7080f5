"""Pack tokenized documents into as few training sequences as possible, without unnecessary splits.

The planner needs only the length histogram (see ``bin_plan``), so packing is global. The n-th piece
of a given length is then assigned to the plan's n-th slot for that length.
"""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dripmeter.llm.arrays import sizes_to_offsets, parent_indices, concat_ranges
from dripmeter.llm.bin_plan import BinPattern, plan_bins
from dripmeter.llm.columns import ID, TEXT, doc_id, unpack_row, row_struct
from dripmeter.llm.strings import ByteStrings
from dripmeter.llm.tasks import WorkerLocal, iter_text_chunks
from dripmeter.llm.vocabulary import WordCache, WordSplitter, load_tokenizer
from dripmeter.session import get_shuffle_partitions
from dripmeter.sources.scratch import materialize

PIECES_PER_LANE = 1 << 20

_PLACEMENT_COLUMNS = [
    "length",
    "first_rank",
    "stop_rank",
    "copies",
    "first_sequence",
    "first_offset",
]


def tokenize_and_split(
    docs: DataFrame, tokenizer_json: bytes, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split into pieces of at most ``capacity`` tokens.

    Returns doc_id, piece (zero-based), start, length, and ``ids`` as little-endian uint32 values.
    Null or empty text yields one piece containing only ``end_id``. Rows are split independently,
    including those with null or duplicate ids.
    """
    WordSplitter(load_tokenizer(tokenizer_json))
    encoder = WorkerLocal(docs.sparkSession, _Encoder, tokenizer_json)

    def tokenize_batches(batches):
        for batch in batches:
            for rows, texts in iter_text_chunks(batch[TEXT]):
                token_ids, offsets = encoder.get().encode(texts)
                token_ids = np.insert(token_ids, offsets[1:], end_id)
                sizes = np.diff(offsets) + 1
                piece_counts = -(-sizes // capacity)
                doc_idx = parent_indices(piece_counts)
                piece_idx = concat_ranges(0, piece_counts)
                lengths = np.minimum(sizes[doc_idx] - piece_idx * capacity, capacity)
                packed = ByteStrings(
                    token_ids.astype("<u4").view(np.uint8),
                    4 * sizes_to_offsets(lengths),
                )
                yield pa.record_batch(
                    {
                        ID: batch[ID][rows].take(doc_idx),
                        "piece": piece_idx.astype(np.int32),
                        "start": piece_idx * capacity,
                        "length": lengths,
                        "ids": packed.arrow().cast(pa.binary()),
                    }
                )

    schema = f"{ID} long, piece int, start long, length long, ids binary"
    return docs.select(doc_id(), F.col(TEXT).cast("binary").alias(TEXT)).mapInArrow(
        tokenize_batches, schema
    )


def pack(
    pieces: DataFrame, capacity: int = 2048, per_lane: int = PIECES_PER_LANE
) -> DataFrame:
    """Add ``sequence_id`` and a contiguous ``offset`` to rows with doc_id, piece and ``length``.

    Lengths must be between 1 and ``capacity``. To avoid skew when ranking, pieces of the same
    length are salted into buckets (``lane``) of at most ``per_lane`` rows or the average partition
    size, whichever is smaller. Ties and duplicate rows each get their own slot. The placement table
    is broadcast: it has at most one row per length and pattern, both bounded by ``capacity``.
    """
    keyed = pieces.select(ID, "piece", F.col("length").cast("long"), row_struct())
    materialized = materialize(keyed, "pieces")
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in materialized.groupBy(valid_length).count().collect():
        if length is None:
            raise ValueError(f"{count} pieces have no length from 1 to {capacity}")
        histogram[length] = count
    placements = pieces.sparkSession.createDataFrame(
        _build_placements(plan_bins(histogram))
    )

    rows_per_partition = math.ceil(
        (histogram.sum() + 1) / get_shuffle_partitions(pieces.sparkSession)
    )
    ranked = _rank_within_length(
        materialized, int(histogram.max()) // min(per_lane, rows_per_partition) + 1
    )
    rank = F.col("rank")
    assigned = ranked.join(F.broadcast(placements), "length")
    assigned = assigned.where(
        (rank >= F.col("first_rank")) & (rank < F.col("stop_rank"))
    )
    new_columns = {
        "sequence_id": F.expr("first_sequence + (rank - first_rank) div copies"),
        "offset": F.expr("first_offset + (rank - first_rank) % copies * length"),
    }
    return unpack_row(assigned, new_columns)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Combine packed pieces into one row per ``sequence_id`` with ``ids`` and piece ``offsets``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts")
    token_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    sequences = packed.groupBy("sequence_id").agg(parts)
    return sequences.withColumns(
        {"ids": token_ids, "offsets": F.col("parts.offset")}
    ).drop("parts")


class _Encoder:
    def __init__(self, tokenizer_json: bytes):
        self._tokenizer = load_tokenizer(tokenizer_json)
        self._splitter, self._memo = WordSplitter(self._tokenizer), WordCache(
            self._encode_words
        )

    def encode(self, texts: ByteStrings) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and each text's offset into them."""
        words, offsets = self._splitter.split(texts)
        word_tokens = self._memo.look_up(words)
        return word_tokens.flatten().to_numpy(), word_tokens.offsets.to_numpy()[
            offsets
        ].astype(np.int64)

    def _encode_words(self, words: list[bytes]) -> pa.Array:
        tokenize = self._tokenizer.model.tokenize
        token_ids = []
        offsets = [0]
        for word in words:
            if pretokenized := self._splitter.spell_if_plain(word):
                token_ids += [token.id for token in tokenize(pretokenized)]
            else:
                text = word.decode(errors="replace")
                token_ids += self._tokenizer.encode(text, add_special_tokens=False).ids
            offsets.append(len(token_ids))
        return pa.ListArray.from_arrays(
            np.array(offsets, np.int32), np.array(token_ids, np.uint32)
        )


def _rank_within_length(pieces: DataFrame, num_salts: int) -> DataFrame:
    """Add each piece's zero-based ``rank`` among pieces of the same length."""
    pieces = pieces.withColumn(
        "lane", F.pmod(F.xxhash64(ID, "piece"), F.lit(num_salts))
    )
    base_rank = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - F.col("count")
    offsets = (
        pieces.groupBy("length", "lane")
        .count()
        .withColumn("base", base_rank)
        .drop("count")
    )
    local_rank = F.row_number().over(
        Window.partitionBy("length", "lane").orderBy(ID, "piece")
    )
    return pieces.join(offsets, ["length", "lane"]).withColumn(
        "rank", F.col("base") + local_rank - 1
    )


def _build_placements(plan: list[BinPattern]) -> pa.Table:
    """Map each (pattern, length) to its rank range, first sequence and first offset."""
    rows = []
    next_rank = Counter()
    next_sequence_id = 0
    for pattern in plan:
        offset = 0
        for length, copies in pattern.contents:
            first_rank = next_rank[length]
            next_rank[length] += copies * pattern.bins
            rows.append(
                (
                    length,
                    first_rank,
                    next_rank[length],
                    copies,
                    next_sequence_id,
                    offset,
                )
            )
            offset += copies * length
        next_sequence_id += pattern.bins
    columns = np.array(rows, np.int64).reshape(-1, len(_PLACEMENT_COLUMNS)).T.copy()
    return pa.table(list(columns), _PLACEMENT_COLUMNS)

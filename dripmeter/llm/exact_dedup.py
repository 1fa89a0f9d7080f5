"""Batched exact deduplication using a perfect hash index of previously seen digests.

Each batch is reduced to its distinct digests, so a text with millions of duplicates needs only one
lookup. Indexed digests resolve to the existing canonical document (``winner``); the rest form new
groups. To guard against hash collisions, each duplicate is compared byte for byte with its
canonical document before it is dropped.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dripmeter.llm.columns import (
    ID,
    TEXT,
    descending_batches,
    doc_id,
    row_struct,
    text_or_empty,
)
from dripmeter.llm.digest_index import DigestIndex
from dripmeter.sources.filesystem import Location
from dripmeter.sources.scratch import materialize, temporary_folder
from dripmeter.sources.tables import save

Digest = Callable[[Column], Column]


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def find_exact_duplicates(
    docs: DataFrame, num_batches: int = 2, digest: Digest = sha256
) -> DataFrame:
    """Return doc_id, keep_id, group_size, kept and the 32-byte text digest for each row.

    The largest id among identical texts is kept, so batches are id ranges in descending order.
    Null text is treated as empty. Duplicate rows each count toward the group size and get the same
    result. Rows with a null id are always kept, with a group size of 1 and a null ``keep_id``.
    """
    with temporary_folder(docs.sparkSession, "digests") as work_dir:
        texts = _with_digest(docs, digest)
        keys = save(texts.drop(TEXT), work_dir / "keys")
        seen_groups: list[DataFrame] = []
        for batch_id, batch in enumerate(descending_batches(keys, num_batches)):
            groups = _max_id_per_digest(batch)
            if seen_groups:
                history = reduce(DataFrame.union, seen_groups)
                index = DigestIndex.build(history, work_dir / f"index-{batch_id}")
                groups = _unindexed_groups(groups, index)
            seen_groups.append(save(groups, work_dir / f"admitted-{batch_id}"))
        return _resolve_duplicates(
            keys, reduce(DataFrame.union, seen_groups), texts, work_dir
        )


def build_history_index(
    history: DataFrame, folder: Location, digest: Digest = sha256
) -> DigestIndex:
    """Write a digest index of the corpus to a new folder, for deduplicating later batches."""
    return DigestIndex.build(_max_id_per_digest(_with_digest(history, digest)), folder)


def extend_index(
    index: DigestIndex, batch: DataFrame, folder: Location, digest: Digest = sha256
) -> DigestIndex:
    """Write an index of the existing entries plus the unseen texts in ``batch`` to a new folder."""
    with temporary_folder(batch.sparkSession, "digests") as work_dir:
        groups = save(
            _max_id_per_digest(_with_digest(batch, digest)), work_dir / "groups"
        )
        new_entries = save(_unindexed_groups(groups, index), work_dir / "added")
        return DigestIndex.build(index.entries().union(new_entries), folder)


def find_batch_duplicates(
    batch: DataFrame, history: DataFrame, index: DigestIndex, digest: Digest = sha256
) -> DataFrame:
    """Find exact duplicates in a new ``batch``, preferring documents in the indexed ``history``.

    Returns the same columns as ``find_exact_duplicates``. ``group_size`` counts only batch rows.
    """
    with temporary_folder(batch.sparkSession, "digests") as work_dir:
        texts = _with_digest(batch, digest)
        keys = save(texts.drop(TEXT), work_dir / "keys")
        canonical_ids = index.resolve(_max_id_per_digest(keys)).drop("known")
        return _resolve_duplicates(
            keys, canonical_ids, texts.union(_with_digest(history, digest)), work_dir
        )


def deduplicate_exact(docs: DataFrame, num_batches: int = 2) -> DataFrame:
    """Return one row per distinct text, plus all rows with a null id. Rows are not modified."""
    kept_keys = (
        find_exact_duplicates(docs, num_batches)
        .where("kept")
        .select(ID, "digest")
        .distinct()
    )
    rows = docs.select(doc_id(), sha256(text_or_empty()).alias("digest"), row_struct())
    deduped = rows.join(kept_keys.hint("merge"), [ID, "digest"], "semi").dropDuplicates(
        [ID, "digest"]
    )
    return deduped.select("row.*").union(docs.where(F.col(ID).isNull()))


def _with_digest(docs: DataFrame, digest: Digest) -> DataFrame:
    return docs.select(
        doc_id(), digest(text_or_empty()).alias("digest"), text_or_empty()
    )


def _max_id_per_digest(keys: DataFrame) -> DataFrame:
    return (
        keys.where(F.col(ID).isNotNull())
        .groupBy("digest")
        .agg(F.max(ID).alias("winner"))
    )


def _unindexed_groups(groups: DataFrame, index: DigestIndex) -> DataFrame:
    return index.resolve(groups).where(~F.col("known")).drop("known")


def _resolve_duplicates(
    keys: DataFrame, canonical_ids: DataFrame, texts: DataFrame, work_dir: Location
) -> DataFrame:
    matches = save(keys.join(canonical_ids, "digest", "left"), work_dir / "claims")
    resolved = matches.join(
        _resolve_hash_collisions(matches, texts, work_dir), [ID, "digest"], "left"
    )
    keep_id = F.when(F.col(ID).isNotNull(), F.coalesce("own_winner", "winner")).alias(
        "keep_id"
    )
    assignments = materialize(resolved.select(ID, keep_id, "digest"), "copies")
    group_keys = ["keep_id", "digest"]
    group_sizes = materialize(
        assignments.groupBy(*group_keys).count().where("count > 1"), "copy-groups"
    )
    return assignments.join(group_sizes, group_keys, "left").select(
        ID,
        "keep_id",
        F.coalesce("count", F.lit(1)).alias("group_size"),
        F.col(ID).eqNullSafe(F.col("keep_id")).alias("kept"),
        "digest",
    )


def _resolve_hash_collisions(
    matches: DataFrame, texts: DataFrame, work_dir: Location
) -> DataFrame:
    """Return a corrected id (``own_winner``) for matches that differ from their canonical text."""
    candidates = matches.where(F.col(ID) != F.col("winner"))
    lookup_keys = candidates.unionByName(
        candidates.withColumn(ID, F.col("winner"))
    ).distinct()
    matched_texts = save(
        texts.join(lookup_keys.hint("shuffle_hash"), [ID, "digest"]), work_dir / "texts"
    )

    is_canonical = F.col(ID) == F.col("winner")
    canonical = matched_texts.where(is_canonical).select(
        "winner", "digest", F.col(TEXT).alias("original")
    )
    canonical = save(canonical.distinct(), work_dir / "originals")
    text_pairs = matched_texts.where(~is_canonical).join(
        canonical, ["winner", "digest"]
    )
    collisions = text_pairs.where(F.col(TEXT) != F.col("original")).select(
        ID, "digest", TEXT
    )
    collisions = save(collisions, work_dir / "mismatches")
    max_ids = collisions.groupBy(TEXT).agg(F.max(ID).alias("own_winner"))
    return (
        collisions.join(max_ids, TEXT)
        .groupBy(ID, "digest")
        .agg(F.max("own_winner").alias("own_winner"))
    )

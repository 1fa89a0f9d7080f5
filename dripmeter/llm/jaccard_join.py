"""Near-duplicate detection: an exact Jaccard self-join on word shingles with prefix filtering.

Shingle frequencies are counted over the whole corpus. Documents whose prefix contains only shingles
unique to them are pruned; the rest get token-combination signatures (see ``prefixes``). Documents
that share a signature become candidate pairs, which are verified against the actual shingles.

A cluster of near duplicates would produce a quadratic number of pairs, so no pairs are generated
within an already connected component. Each document is first compared with the representative of
each of its signatures. The remaining cross-component pairs are then verified in increasingly large
samples until none are left, so no edge between two components is missed.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dripmeter.llm.columns import ID, TEXT, doc_id, text_or_empty
from dripmeter.llm.components import components, save_narrow_table
from dripmeter.llm.prefixes import PrefixScheme
from dripmeter.llm.shards import NULL_ID, ShardLayout, Shard, ShardedCorpus
from dripmeter.llm.shingles import hashed_shingle_sets, shingle_set
from dripmeter.llm.strings import ByteStrings
from dripmeter.llm.tally import HashCounts, Occurrences, count_repeated_hashes
from dripmeter.session import get_shuffle_partitions
from dripmeter.sources.filesystem import Location
from dripmeter.sources.scratch import materialize, temporary_folder
from dripmeter.sources.tables import save

# Approximate pairs per document for each signature. The quota grows by this factor on each pass.
PAIR_QUOTA = 16
# Number of shingles a verification task holds in memory as Python sets at one time.
TILE_SHINGLES = 1 << 19

_DESCRIPTION = (
    "size long, original long, signatures array<struct<signature: long, spare: long>>"
)


@dataclass(frozen=True)
class NearDuplicates:
    """Near-duplicate ``groups`` (doc_id, n_shingles, component_id) and their verified ``links``.

    Links span each group and have ``pivot`` and ``member`` ids plus ``intersection`` and ``union``
    sizes. Exact duplicates belong to their original's group without needing a link.
    """

    groups: DataFrame
    links: DataFrame


def near_copies(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    class_limits: tuple[int, ...] = (32, 4096),
    layout: ShardLayout = ShardLayout(),
) -> NearDuplicates:
    """Group documents connected by a Jaccard similarity of at least ``threshold``.

    Similarity is computed on sets of ``width``-word shingles (see ``shingles``), and each group is
    identified by its smallest id. Shingles with a frequency up to the first of ``class_limits`` are
    indexed individually, those up to the next limit in pairs, and so on.

    Every input row appears in the output. Rows with null text or no words match nothing. Rows with
    a null id also match nothing and get a null group. Rows with the same id are in the same group.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError("width must be positive, and threshold above 0 and at most 1")
    shards = ShardedCorpus(docs.select(doc_id(), text_or_empty()), layout)
    ratio = Fraction(threshold).limit_denominator(10**6)
    join = _JaccardJoin(width, PrefixScheme(ratio, class_limits), shards.count)
    annotated = shards.annotate(
        join.describe, count_repeated_hashes(shards, join.shingles), _DESCRIPTION
    )

    with temporary_folder(docs.sparkSession, "near-copies") as work_dir:
        candidate_text = F.when(F.size("signatures") > 0, F.col(TEXT))
        doc_sets = save(annotated.withColumn(TEXT, candidate_text), work_dir / "sets")
        links, roots = _build_similarity_graph(doc_sets, join, work_dir)
        groups = doc_sets.join(roots, F.col(ID) == F.col("node"), "left").select(
            ID,
            F.col("size").alias("n_shingles"),
            F.coalesce("root", ID).alias("component_id"),
        )
        return NearDuplicates(
            materialize(groups, "near-groups"), materialize(links, "near-links")
        )


def deduplicate_similar(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep rows with the smallest id in their group or a null id. Rows are not modified."""
    groups = near_copies(docs, width, threshold).groups
    duplicate_ids = groups.where(F.col(ID) != F.col("component_id")).select(
        F.col(ID).alias("later")
    )
    return docs.join(
        duplicate_ids.hint("shuffle_hash"), docs[ID] == duplicate_ids["later"], "anti"
    )


@dataclass(frozen=True)
class _JaccardJoin:
    width: int
    scheme: PrefixScheme
    shard_count: int

    def shingles(self, shard: Shard) -> Iterator[Occurrences]:
        distinct_texts = ByteStrings.of(shard.texts.arrow().unique())
        yield hashed_shingle_sets(distinct_texts, self.width)[0], True

    def describe(self, shard: Shard) -> list:
        """Compute set size, original id and signatures for each row.

        Only the first occurrence of a text in the shard gets signatures.
        """
        encoded = shard.texts.arrow().dictionary_encode()
        text_codes = encoded.indices.to_numpy()
        first_rows = np.unique(text_codes, return_index=True)[1]
        tokens, offsets = hashed_shingle_sets(
            ByteStrings.of(encoded.dictionary), self.width
        )
        frequencies = HashCounts(shard.inbox, self.shard_count).of(tokens)

        postings = self.scheme.signatures(tokens, frequencies, offsets)
        set_ids, signatures, max_overlaps = postings[
            :, shard.ids[first_rows[postings[0]]] != NULL_ID
        ].copy()
        signature_lists = pa.LargeListArray.from_arrays(
            np.searchsorted(first_rows[set_ids], np.arange(len(text_codes) + 1)),
            pa.StructArray.from_arrays(
                [signatures, max_overlaps], ["signature", "spare"]
            ),
        )
        sizes = np.diff(offsets)[text_codes]
        return [
            sizes,
            np.where(sizes > 0, shard.ids[first_rows[text_codes]], shard.ids),
            signature_lists,
        ]

    def verify(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the candidate pairs that meet the Jaccard threshold.

        Within a tile, member rows must come first so their shingle sets can be cached. Each pivot
        row then lists the members to compare it with.
        """
        threshold = self.scheme.threshold
        current_tile = None
        member_sets = {}
        for batch in batches:
            links = []
            for tile, row_id, text, members in zip(
                *(c.to_pylist() for c in batch.columns)
            ):
                if tile != current_tile:
                    current_tile = tile
                    member_sets = defaultdict(list)
                shingles = shingle_set(text, self.width)
                if members is None:
                    member_sets[row_id].append(shingles)
                    continue
                for member in members:
                    for member_shingles in member_sets[member]:
                        overlap = len(shingles & member_shingles)
                        union_size = len(shingles) + len(member_shingles) - overlap
                        if (
                            overlap * threshold.denominator
                            >= union_size * threshold.numerator
                        ):
                            links.append((row_id, member, overlap, union_size))
            columns = np.array(links, np.int64).reshape(-1, 4).T.copy()
            yield pa.record_batch(
                list(columns), ["pivot", "member", "intersection", "union"]
            )


def _build_similarity_graph(
    doc_sets: DataFrame, join: _JaccardJoin, work_dir: Location
) -> tuple[DataFrame, DataFrame]:
    """Return the verified links and the connected components of links and exact duplicates."""
    threshold = join.scheme.threshold
    exact_duplicates = doc_sets.where(F.col(ID) != F.col("original")).select(
        ID, "original"
    )
    candidates = doc_sets.where(F.size("signatures") > 0)
    num_shingles, num_signatures = candidates.agg(
        F.sum("size"), F.sum(F.size("signatures"))
    ).first()
    num_tiles = max(
        (num_shingles or 0) // TILE_SHINGLES + 1,
        get_shuffle_partitions(doc_sets.sparkSession),
    )

    def checkpoint(df: DataFrame, name: str) -> DataFrame:
        return save_narrow_table(df, work_dir / name, num_signatures or 0)

    pairs = checkpoint(
        _pairs_with_representative(_build_postings(doc_sets), threshold).distinct(),
        "pairs",
    )
    links = checkpoint(_verify_pairs(pairs, doc_sets, num_tiles, join), "links")
    roots = components(
        links.select("pivot", "member").union(exact_duplicates), work_dir / "roots"
    )
    postings = _build_postings(_assign_groups(candidates, roots))
    for step in count(1):
        rates = checkpoint(
            _pivot_sampling_rates(postings, threshold, PAIR_QUOTA**step),
            f"rates-{step}",
        )
        if rates.isEmpty():
            break
        postings = checkpoint(postings.join(rates, "signature"), f"postings-{step}")
        pairs = checkpoint(
            _pairs_across_groups(postings, threshold).distinct(), f"pairs-{step}"
        )
        postings = postings.where(F.col("rate") < 1).drop("rate")
        if not pairs.isEmpty():
            pairs = checkpoint(_orient_pairs_by_degree(pairs), f"turned-{step}")
            new_links = checkpoint(
                _verify_pairs(pairs, doc_sets, num_tiles, join), f"links-{step}"
            )
            if not new_links.isEmpty():
                links = links.union(new_links)
                edges = roots.union(new_links.select("pivot", "member"))
                roots = components(edges, work_dir / f"roots-{step}")
                postings = _assign_groups(postings, roots)
        if rates.where(F.col("rate") < 1).isEmpty():
            break
    return links, roots


def _build_postings(doc_sets: DataFrame) -> DataFrame:
    """Explode documents to one row per signature, including the document's previous signature."""

    def with_previous(entry: Column, index: Column) -> Column:
        return entry.withField("previous", F.get("signatures", index - 1)["signature"])

    postings = doc_sets.select("*", F.inline(F.transform("signatures", with_previous)))
    return postings.drop("signatures", "original", TEXT)


def _assign_groups(df: DataFrame, roots: DataFrame) -> DataFrame:
    df = df.join(roots, F.col(ID) == F.col("node"), "left")
    return df.withColumn("group", F.coalesce("root", ID)).drop("node", "root")


def _meets_threshold(
    overlap: Column, total_size: Column, threshold: Fraction
) -> Column:
    """Check whether two sets with this ``overlap`` and combined size meet the Jaccard threshold."""
    return (
        overlap * (threshold.numerator + threshold.denominator)
        >= total_size * threshold.numerator
    )


def _may_meet_threshold(threshold: Fraction) -> Column:
    max_overlap = F.least("spare", "pivot_spare")
    return _meets_threshold(max_overlap, F.col("size") + F.col("pivot_size"), threshold)


def _shares_previous_signature() -> Column:
    """Check whether a pair shares its previous signature, and so is already covered by it."""
    return F.coalesce(F.col("previous") == F.col("pivot_previous"), F.lit(False))


def _in_short_prefix(threshold: Fraction) -> Column:
    """Check whether a posting is in the shorter prefix used for the smaller set of a pair."""
    return _meets_threshold(F.col("spare"), 2 * F.col("size"), threshold)


def _pivot_columns() -> list[Column]:
    aliased_cols = (
        F.col(name).alias(f"pivot_{name}") for name in ("size", "spare", "previous")
    )
    return [F.col(ID).alias("pivot"), *aliased_cols]


def _pairs_with_representative(postings: DataFrame, threshold: Fraction) -> DataFrame:
    """Pair each signature's documents with a representative.

    The representative has the smallest fraction of rarer shingles preceding that signature.
    """
    sort_key = F.struct(
        (F.col("spare") / F.col("size")).alias("share"), *_pivot_columns()
    )
    is_shared = (F.count("*") > 1).alias("is_shared")
    pivots = postings.groupBy("signature").agg(F.max(sort_key).alias("best"), is_shared)
    pivots = pivots.where("is_shared").select("signature", "best.*").hint("rebalance")
    pairs = postings.join(pivots, "signature").where(F.col(ID) != F.col("pivot"))
    return pairs.where(_may_meet_threshold(threshold)).select(
        "pivot", F.col(ID).alias("member")
    )


def _pivot_sampling_rates(
    postings: DataFrame, threshold: Fraction, quota: int
) -> DataFrame:
    """Return the fraction of pairs that fits the quota for each signature spanning groups."""
    groups = postings.groupBy("signature", "group").agg(
        F.count("*").cast("double").alias("members"),
        F.count_if(_in_short_prefix(threshold)).alias("pivots"),
    )
    num_cross_pairs = F.sum("pivots") * F.sum("members") - F.sum(
        F.col("pivots") * F.col("members")
    )
    rate = F.try_divide(F.sum("members") * float(quota), num_cross_pairs).alias("rate")
    return groups.groupBy("signature").agg(rate).where(F.col("rate").isNotNull())


def _pairs_across_groups(postings: DataFrame, threshold: Fraction) -> DataFrame:
    """Hash-sample pivots at each signature's rate and pair them with its members in other groups.

    Members are first pruned using best-case bounds over each group's pivots.
    """
    sample_key = F.shiftrightunsigned(F.xxhash64(ID), 11) / 2.0**53
    pivots = postings.where(_in_short_prefix(threshold) & (sample_key < F.col("rate")))
    pivots = pivots.select(
        "signature", F.col("group").alias("pivot_group"), *_pivot_columns()
    )

    previous = F.col("pivot_previous")
    all_same_previous = (F.count(previous) == F.count("*")) & (
        F.min(previous) == F.max(previous)
    )
    group_bounds = pivots.groupBy("signature", "pivot_group").agg(
        F.min("pivot_size").alias("pivot_size"),
        F.max("pivot_spare").alias("pivot_spare"),
        F.when(all_same_previous, F.min(previous)).alias("pivot_previous"),
    )
    is_candidate = (
        (F.col("pivot_size") <= F.col("size"))
        & _may_meet_threshold(threshold)
        & ~_shares_previous_signature()
    )
    cross_group = postings.join(group_bounds, "signature").where(
        F.col("group") != F.col("pivot_group")
    )
    cross_group = cross_group.where(is_candidate).select(
        *postings.columns, "pivot_group"
    )
    pairs = cross_group.join(pivots, ["signature", "pivot_group"]).where(is_candidate)
    return pairs.select("pivot", F.col(ID).alias("member"))


def _orient_pairs_by_degree(pairs: DataFrame) -> DataFrame:
    """Make each pair's higher-degree endpoint the pivot, as pivot work is spread across tiles."""
    degrees = (
        pairs.select(F.explode(F.array("pivot", "member")).alias(ID))
        .groupBy(ID)
        .count()
    )
    for endpoint in ("pivot", "member"):
        pairs = pairs.join(
            degrees.hint("rebalance").toDF(endpoint, f"{endpoint}_pairs"), endpoint
        )
    should_swap = F.col("member_pairs") > F.col("pivot_pairs")
    return pairs.select(
        F.when(should_swap, pairs["member"]).otherwise(pairs["pivot"]).alias("pivot"),
        F.when(should_swap, pairs["pivot"]).otherwise(pairs["member"]).alias("member"),
    )


def _verify_pairs(
    pairs: DataFrame, doc_sets: DataFrame, num_tiles: int, join: _JaccardJoin
) -> DataFrame:
    """Return the pairs that meet the similarity threshold.

    Each member's text is sent to one tile, and each pivot's once per tile containing its members.
    """
    pairs = pairs.withColumn("tile", F.pmod(F.xxhash64("member"), F.lit(num_tiles)))
    members = pairs.select("tile", F.col("member").alias(ID)).distinct()
    pivots = pairs.groupBy("tile", F.col("pivot").alias(ID))
    pivots = pivots.agg(F.collect_list("member").alias("members"))
    texts = doc_sets.where(F.col(TEXT).isNotNull())
    rows = members.unionByName(pivots, allowMissingColumns=True).join(texts, ID)
    rows = rows.select("tile", ID, F.col(TEXT).cast("binary"), "members").repartition(
        "tile"
    )
    rows = rows.sortWithinPartitions("tile", F.col("members").isNotNull())
    return rows.mapInArrow(
        join.verify, "pivot long, member long, intersection long, union long"
    )

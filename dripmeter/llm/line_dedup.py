"""Remove boilerplate lines, such as menus and notices, using native DataFrame operations.

Only 128-bit line hashes are counted, in levelled sorted runs (see ``line_runs``). Document text is
shuffled once, to join it with the line numbers to drop.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dripmeter.llm.columns import (
    ID,
    TEXT,
    descending_batches,
    doc_id,
    unpack_row,
    row_struct,
    text_or_empty,
)
from dripmeter.llm.line_runs import LineRuns
from dripmeter.session import get_shuffle_partitions
from dripmeter.sources.scratch import materialize, temporary_folder
from dripmeter.sources.tables import save

HASHES_PER_BUCKET = 1 << 22

_WHITE_SPACE = " \t\n\v\f\r"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def remove_common_lines(
    docs: DataFrame, min_length: int = 40, min_documents: int = 5, batches: int = 4
) -> DataFrame:
    """Remove lines shared by at least ``min_documents`` ids from all but the largest of those ids.

    Text is split on line feeds. Lines are compared after trimming ASCII whitespace and lowercasing
    A-Z, and only if at least ``min_length`` characters remain. Adds ``n_lines``, ``n_dropped`` and
    ``kept`` (the remaining text). Null text counts as one empty line. Rows with the same id count
    as one document. Rows with a null id are not counted and keep all their lines.
    """
    spark = docs.sparkSession
    with temporary_folder(spark, "lines") as work_dir:
        lines = save(hash_lines(docs, min_length), work_dir / "lines")
        num_buckets = max(
            lines.count() // HASHES_PER_BUCKET, get_shuffle_partitions(spark)
        )
        runs = LineRuns(work_dir / "runs", num_buckets)
        for batch_id, batch in enumerate(descending_batches(lines, batches)):
            runs.add(batch_id, aggregate_line_hashes(batch))
        common_hashes = runs.entries().where(F.col("documents") >= min_documents)
        lines_to_drop = materialize(
            lost_lines(lines, save(common_hashes, work_dir / "common")), "lost-lines"
        )
    return drop_lines(docs, lines_to_drop)


def hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """Return doc_id, ``version``, line ``number`` and ``hash`` for each sufficiently long line.

    ``version`` distinguishes different texts with the same id.
    """
    texts = docs.select(doc_id(), text_or_empty()).where(F.col(ID).isNotNull())
    lines = texts.withColumn("version", _text_hash()).select(
        ID, "version", F.posexplode(F.split(TEXT, "\n")).alias("number", "line")
    )
    lines = lines.withColumn("line", F.btrim("line", F.lit(_WHITE_SPACE)))
    digest = F.unhex(F.substring(F.sha2(_lower_ascii(F.col("line")), 256), 1, 32))
    long_lines = lines.where(F.length("line") >= min_length)
    return long_lines.select(ID, "version", "number", digest.alias("hash"))


def aggregate_line_hashes(lines: DataFrame) -> DataFrame:
    """Build a ``LineRuns`` batch with the distinct id count and largest id for each hash."""
    aggregations = F.count_distinct(ID).alias("documents"), F.max(ID).alias("owner")
    return lines.groupBy("hash").agg(*aggregations)


def lost_lines(lines: DataFrame, common_hashes: DataFrame) -> DataFrame:
    """Return the line ``numbers`` to drop per text: common lines owned by another document."""
    duplicates = lines.join(common_hashes, "hash").where(F.col(ID) != F.col("owner"))
    return duplicates.groupBy(ID, "version").agg(
        F.collect_set("number").alias("numbers")
    )


def drop_lines(docs: DataFrame, lines_to_drop: DataFrame) -> DataFrame:
    """Add ``n_lines``, ``n_dropped`` and ``kept``, given the result of ``lost_lines``."""
    rows = docs.select(doc_id(), _text_hash().alias("version"), row_struct())
    rows = rows.join(lines_to_drop.hint("shuffle_hash"), [ID, "version"], "left")
    rows = rows.withColumn(TEXT, F.col("row")[TEXT])
    rows = rows.select(
        "row", "numbers", text_or_empty(), F.split(text_or_empty(), "\n").alias("lines")
    )

    lines = F.col("lines")
    drop_indices = F.col("numbers")
    keep_indices = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), drop_indices)
    cleaned_text = F.array_join(
        F.transform(keep_indices, lambda index: F.get(lines, index)), "\n"
    )
    new_columns = {
        "n_lines": F.size(lines).cast("long"),
        "n_dropped": F.coalesce(F.array_size(drop_indices), F.lit(0)).cast("long"),
        "kept": F.when(drop_indices.isNull(), F.col(TEXT)).otherwise(cleaned_text),
    }
    return unpack_row(rows, new_columns)


def _text_hash() -> Column:
    return F.xxhash64(text_or_empty())


def _lower_ascii(text: Column) -> Column:
    """Lowercase A-Z only. ``lower`` is much faster, but would also change non-ASCII letters."""
    is_ascii = F.length(text) == F.octet_length(text)
    translated = F.translate(text, _UPPER_CASE, _UPPER_CASE.lower())
    return F.when(is_ascii, F.lower(text)).otherwise(translated)

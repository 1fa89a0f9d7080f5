"""Synthetic documents for the tests."""

import random
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.llm.plain import Document

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "x",
    "  It's   spaced\tout,\r\n\r\nisn't it?  ",
    "Déjà vu, DÉJÀ VU; Straße İstanbul ΣΊΣΥΦΟΣ e\u0301 \u0301x",
    "日本語のテキスト。 🙂🙃 👩\u200d👩\u200d👧 \U0010ffff",
    "no\u00a0 break\u2003 em\u3000 wide\u0085 next\u2028 line\x1c \x1f end\u00a0\n\nx",
    "nul\x00byte \x00\x00\x00 \ufeffmark \ufffd",
    "a<|endoftext|>b <|endoftext|> <|startoftext|>, <|endoftext| <s></s> <unk> <0x41>",
    "1234567 3.14 1,000,000 x2 we'll I'M 'tis rock'n'roll a.b,c;d (e) [f] --- ... !!!",
    "ab" * 3000,
    " " * 70 + "indented" + " " * 33,
]

# Names that the operators use for their own columns.
CONFLICTING_COLUMN_NAMES = """
    hash digest shard others row bytes line lines number numbers version count size group node root
    rank lane base later label draw winner original signatures piece length ids score kept removed
    n_words n_removed n_lines n_dropped n_tokens keep_id component_id sequence_id offset
""".split()


def create_documents_df(spark: SparkSession, docs: list[Document]) -> DataFrame:
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    rows = [dict(zip(schema.names, doc)) for doc in docs]
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def with_extra_columns(docs_df: DataFrame) -> DataFrame:
    extra_columns = {name: F.lit(f"own {name}") for name in CONFLICTING_COLUMN_NAMES}
    extra_columns["seen.at"] = F.lit(datetime(2025, 3, 9, 12, 30))
    extra_columns["tags"] = F.create_map(F.lit("id"), F.array("doc_id"))
    return docs_df.select(
        "*", *(column.alias(name) for name, column in extra_columns.items())
    )


def make_edge_case_documents() -> list[Document]:
    """Return edge-case texts, null IDs, a duplicate row, one ID with two texts and extreme IDs."""
    passage = generate_text(random.Random(0), 80)
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (None, passage),
        (None, None),
        (100, passage),
        (100, passage),
        (101, "some opening words " + passage),
        (101, generate_text(random.Random(1), 30)),
        (-(2**63), generate_text(random.Random(2), 40)),
        (2**63 - 2, generate_text(random.Random(2), 40)),
    ]


def generate_text(rng: random.Random, num_words: int, vocab_size: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def generate_overlapping_documents(
    seed: int, num_docs: int, vocab_size: int
) -> list[Document]:
    """Generate documents with random IDs that mix new words with slices of earlier texts."""
    rng, texts = random.Random(seed), []
    for _ in range(num_docs):
        parts = []
        for _ in range(rng.randrange(5)):
            source = rng.choice(texts) if texts and rng.random() < 0.6 else ""
            start = rng.randrange(len(source) + 1) * rng.randrange(2)
            excerpt = source[start : start + rng.randrange(300)]
            parts.append(excerpt or generate_text(rng, rng.randrange(30), vocab_size))
        texts.append(rng.choice([" ", "\n", " é\t"]).join(parts))
    return list(zip(rng.sample(range(-num_docs, 9 * num_docs), num_docs), texts))


def load_documents(data_dir: str) -> list[Document]:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))

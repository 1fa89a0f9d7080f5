"""Tests for the pipeline and its operators on synthetic cases, empty tables and extra columns."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from dripmeter.llm.line_dedup import remove_common_lines
from dripmeter.llm.quality import with_score
from dripmeter.llm.queries import COUNTING_VOCABULARY, quality_model, read_table
from dripmeter.llm.substring_dedup import remove_repeated_passages
from dripmeter.llm.suffix_dedup import remove_repeated_bytes
from dripmeter.llm.token_counts import with_token_count
from dripmeter.llm.vocabulary import read_vocabulary
from dripmeter.sources.tables import save
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    with_extra_columns,
)
from tests.support.compare import collect_sorted_rows

CLEAN, JUNK = range(60), range(60, 80)
COPY, NEAR_COPY, QUOTING, EXCERPT = range(80, 84)

ANNOTATORS = {
    "score": lambda df, data_dir: with_score(df, quality_model(df, data_dir)),
    "removed kept": lambda df, _: remove_repeated_bytes(df),
    "n_words n_removed removed kept": lambda df, _: remove_repeated_passages(df),
    "n_tokens": lambda df, _: with_token_count(
        df, read_vocabulary(COUNTING_VOCABULARY)
    ),
    "n_lines n_dropped kept": lambda df, _: remove_common_lines(df, batches=2),
}


@pytest.fixture(scope="module")
def texts() -> list[str]:
    """Return synthetic clean and junk texts, followed by one case per kind of deduplication."""
    rng = random.Random(0)
    texts = [generate_text(rng, 100) + " \n\n" + generate_text(rng, 100) for _ in CLEAN]
    texts += [generate_text(rng, 100).upper().replace(" ", "$$$ ") for _ in JUNK]
    passage = " ".join(texts[2].split()[20:80])
    short_passage = " ".join(texts[3].split()[:20])
    quoting_text = f"{generate_text(rng, 70)}\n{passage} {short_passage}"
    return [*texts, texts[0], texts[1].replace(" ", " edit ", 1), quoting_text, passage]


@pytest.fixture(scope="module")
def planted_dir(tmp_path_factory, texts) -> str:
    data_dir = tmp_path_factory.mktemp("corpus")
    documents = {
        "doc_id": range(len(texts)),
        "text": texts,
        "n_chars": list(map(len, texts)),
    }
    labels = {"doc_id": [*CLEAN, *JUNK], "quality": [1] * len(CLEAN) + [0] * len(JUNK)}
    pq.write_table(pa.table(documents), data_dir / "documents.parquet")
    pq.write_table(pa.table(labels), data_dir / "labels.parquet")
    return str(data_dir)


def run_stages_separately(spark, docs_df, data_dir: str, output_dir) -> list:
    stage_dfs = [docs_df]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(save(stage(spark, stage_dfs[-1], data_dir), output_dir / name))
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs[:-1])
    return stage_dfs


def test_each_stage_removes_only_expected_documents(spark, planted_dir, texts, folder):
    docs_df = read_table(spark, planted_dir, "documents")
    stage_dfs = run_stages_separately(spark, docs_df, planted_dir, folder)
    ids_by_stage = [
        {doc_id for (doc_id,) in collect_sorted_rows(df, "doc_id")} for df in stage_dfs
    ]
    dropped_ids = [
        before - after for before, after in zip(ids_by_stage, ids_by_stage[1:])
    ]
    assert dropped_ids == [set(JUNK), {0}, {NEAR_COPY}, {EXCERPT}, set()]

    expected_texts = dict(enumerate(texts)) | {
        QUOTING: texts[QUOTING].replace(texts[EXCERPT] + " ", "")
    }
    expected_rows = [
        (doc_id, expected_texts[doc_id], len(expected_texts[doc_id]))
        for doc_id in sorted(ids_by_stage[-1])
    ]
    assert collect_sorted_rows(stage_dfs[-2]) == expected_rows
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, planted_dir)
    ) == collect_sorted_rows(stage_dfs[-1])


def test_stages_handle_edge_case_rows_and_conflicting_column_names(
    spark, planted_dir, folder
):
    docs_df = with_extra_columns(create_documents_df(spark, make_edge_case_documents()))
    *_, cleaned_df, packed_df = run_stages_separately(
        spark, docs_df, planted_dir, folder
    )
    passthrough_columns = [name for name in docs_df.columns if name != "text"]
    input_rows = [
        [row[name] for name in passthrough_columns] for row in docs_df.collect()
    ]
    assert all(
        [row[name] for name in passthrough_columns] in input_rows
        for row in cleaned_df.collect()
    )
    assert packed_df.where("piece = 0").count() == cleaned_df.count() > 10


def test_stages_handle_empty_table(spark, planted_dir, folder):
    assert run_stages_separately(
        spark, create_documents_df(spark, []), planted_dir, folder
    )[-1].isEmpty()


@pytest.mark.parametrize("added", ANNOTATORS)
def test_operators_overwrite_output_columns_and_preserve_others(
    spark, planted_dir, added
):
    docs_df = with_extra_columns(
        create_documents_df(spark, [(1, "some text"), (2, None)])
    )
    result_df = ANNOTATORS[added](docs_df, planted_dir)
    assert sorted(result_df.columns) == sorted(docs_df.columns)
    for before, after in zip(
        docs_df.orderBy("doc_id").collect(), result_df.orderBy("doc_id").collect()
    ):
        assert {name for name in docs_df.columns if before[name] != after[name]} == set(
            added.split()
        )
    assert (
        ANNOTATORS[added](create_documents_df(spark, []), planted_dir).collect() == []
    )

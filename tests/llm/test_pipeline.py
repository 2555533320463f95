"""End-to-end tests for the corpus pipeline, using synthetic documents that exercise every stage."""

from itertools import pairwise

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fareline.llm.queries import read_table
from fareline.sources.workspace import materialize
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    replace_words,
    generate_text,
    create_df,
    with_conflicting_columns,
)

QUESTION = generate_text(999, 30)
CLEAN_DOCS = {doc_id: generate_text(doc_id, 60 + doc_id) for doc_id in range(120)}
LOW_QUALITY_DOCS = {
    doc_id: " | ".join(generate_text(doc_id, 80).split()) for doc_id in range(200, 240)
}
DUPLICATE_DOCS = {300: CLEAN_DOCS[100], 301: replace_words(CLEAN_DOCS[110], 2, seed=0)}
CONTAMINATED_DOCS = {
    400: f"{generate_text(400, 50)} {replace_words(QUESTION, 3, seed=0)}"
}
PII_DOCS = {500: f"{generate_text(500, 90)} ann@example.org"}
EDGE_CASE_DOCS = {
    None: generate_text(600, 70),
    601: generate_text(601, 50_000),
    602: None,
    603: "",
}


def write_corpus(spark, corpus_dir, texts):
    rows = [
        (doc_id, text, None if doc_id in (None, 7) else f"source{doc_id % 3}")
        for doc_id, text in texts
    ]
    documents_df = create_df(
        spark, rows, "doc_id long, text string, source string"
    ).withColumn("n_chars", F.length("text").cast("long"))
    with_conflicting_columns(documents_df).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    labels = [
        (doc_id, int(doc_id in CLEAN_DOCS)) for doc_id in CLEAN_DOCS | LOW_QUALITY_DOCS
    ]
    create_df(spark, labels, "doc_id long, quality int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    create_df(spark, [(1, QUESTION)], "item_id long, text string").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    texts = [
        *(
            CLEAN_DOCS
            | LOW_QUALITY_DOCS
            | DUPLICATE_DOCS
            | CONTAMINATED_DOCS
            | PII_DOCS
            | EDGE_CASE_DOCS
        ).items(),
        (5, CLEAN_DOCS[5]),
    ]
    corpus_dir = write_corpus(spark, tmp_path_factory.mktemp("corpus"), texts)
    stage_outputs = {
        "input": (documents_df := read_table(spark, corpus_dir, "documents"))
    }
    for name, stage in corpus_pipeline.STAGES:
        stage_outputs[name] = documents_df = materialize(
            stage(spark, documents_df, corpus_dir), name
        )
    return stage_outputs


def collect_regular_doc_ids(documents_df):
    return {row.doc_id for row in documents_df.collect()} - set(EDGE_CASE_DOCS)


def test_each_stage_drops_only_expected_documents(outputs):
    doc_ids_by_stage = [
        collect_regular_doc_ids(outputs[name])
        for name in (
            "input",
            "quality",
            "near_duplicates",
            "decontamination",
            "personal_data",
        )
    ]
    dropped_ids = [before - after for before, after in pairwise(doc_ids_by_stage)]
    assert dropped_ids == [
        set(LOW_QUALITY_DOCS),
        set(DUPLICATE_DOCS),
        set(CONTAMINATED_DOCS),
        set(),
    ]
    assert (
        outputs["near_duplicates"].filter("doc_id = 5 OR doc_id IS NULL").count() == 2
    )


def test_all_stages_except_last_preserve_schema(outputs):
    assert all(
        outputs[name].dtypes == outputs["input"].dtypes
        for name, _ in corpus_pipeline.STAGES[:-1]
    )


def test_masking_changes_only_personal_data(outputs):
    masked_text = PII_DOCS[500].replace("ann@example.org", "[EMAIL]")
    changed_df = outputs["personal_data"].exceptAll(outputs["decontamination"])
    assert collect_sorted_rows(changed_df, "doc_id", "text", "n_chars") == [
        (500, masked_text, len(masked_text))
    ]


def test_mixing_assigns_contiguous_offsets_to_cleaned_documents(outputs):
    mixed_rows = outputs["mixing"].orderBy("position").collect()
    assert {(row.doc_id, row.text) for row in mixed_rows} <= set(
        collect_sorted_rows(outputs["personal_data"], "doc_id", "text")
    )
    assert [row.position for row in mixed_rows] == [
        0,
        *(row.position + len(row.text.split()) for row in mixed_rows[:-1]),
    ]


def test_empty_corpus_returns_empty_mix(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).collect() == []

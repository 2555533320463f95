"""Tests for the corpus queries, using the generated tables."""

import hashlib
import html
import re

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from fareline.llm import __main__ as command
from fareline.llm import queries
from tests.comparing import sort_rows, collect_sorted_rows
from tests.llm import test_near_duplicates, test_personal_data, test_similar_vectors
from tests.llm.corpus import words_of


@pytest.fixture(scope="module")
def read(data_dir):
    def read_as_dict(table_name, key_col, value_col):
        table = pq.read_table(f"{data_dir}/{table_name}.parquet")
        return dict(
            zip(table[key_col].to_pylist(), table[value_col].to_pylist(), strict=True)
        )

    return read_as_dict


@pytest.fixture(scope="module")
def texts(read):
    return read("documents", "doc_id", "text")


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.repeated_passage_removal, queries.REPEATED_PASSAGE_REMOVAL_SQL),
        (queries.archived_pages, queries.ARCHIVED_PAGES_SQL),
    ],
    ids=["repeated_passages", "archives"],
)
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    connection = duckdb.connect()
    for table_name in ("documents", "pages"):
        connection.register(
            table_name, pq.read_table(f"{data_dir}/{table_name}.parquet")
        )
    result_df = query(spark, data_dir)
    expected = connection.sql(sql)
    assert result_df.columns == expected.columns
    assert collect_sorted_rows(result_df) == sort_rows(expected.fetchall())


def test_main_text_matches_article_content(spark, data_dir, read):
    articles = {
        page_id: re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        for page_id, page in read("pages", "page_id", "html").items()
    }
    article_texts = {
        page_id: " ".join(words_of(html.unescape(re.sub("<[^>]*>", " ", article))))
        for page_id, article in articles.items()
    }
    expected = sort_rows(
        (page_id, text, len(text)) for page_id, text in article_texts.items()
    )
    assert (
        collect_sorted_rows(
            queries.page_main_text(spark, data_dir), "page_id", "text", "n_chars"
        )
        == expected
    )


def test_near_duplicate_documents(spark, data_dir, texts):
    assert collect_sorted_rows(
        queries.near_duplicate_documents(spark, data_dir)
    ) == test_near_duplicates.brute_force_near_duplicates(texts.items())


def test_near_duplicate_embeddings(spark, data_dir, read):
    vectors = np.array(
        [
            vector
            for _, vector in sorted(read("embeddings", "vec_id", "embedding").items())
        ]
    )
    assert collect_sorted_rows(
        queries.near_duplicate_embeddings(spark, data_dir)
    ) == test_similar_vectors.brute_force_similar_vectors(vectors)


def test_flags_documents_containing_benchmark_items_as_contaminated(
    spark, data_dir, read, texts
):
    def normalize_text(text):
        return " ".join(re.findall(r"\w+", text.lower()))

    benchmark_items = [
        normalize_text(item) for item in read("benchmark", "item_id", "text").values()
    ]
    expected = sort_rows(
        (doc_id, any(item in text for item in benchmark_items))
        for doc_id, text in zip(texts, map(normalize_text, texts.values()), strict=True)
    )
    assert (
        collect_sorted_rows(
            queries.benchmark_contamination(spark, data_dir), "doc_id", "contaminated"
        )
        == expected
    )


def test_certain_pii_spans_are_counted_and_included_in_output(spark, data_dir, texts):
    result_rows = queries.personal_data_spans(spark, data_dir).collect()
    assert sorted(row.doc_id for row in result_rows) == sorted(texts)
    for row in result_rows:
        certain_spans = [
            f"{pii_type}:{start}:{end}"
            for pii_type, start, end, _ in test_personal_data.find_expected_matches(
                texts[row.doc_id]
            )
        ]
        assert row[1:5] == tuple(
            sum(span.startswith(pii_type) for span in certain_spans)
            for pii_type in ("email", "ip", "card", "phone")
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(certain_spans).encode()).hexdigest()
        )
        assert set(certain_spans) <= set(row.spans.split(","))
        assert not row.spans or re.search(r"\d\d", texts[row.doc_id])


def test_quality_predictions_match_held_out_labels(spark, data_dir, read):
    labels = read("labels", "doc_id", "quality")
    held_out_rows = [
        row
        for row in queries.quality_scores(spark, data_dir).collect()
        if row.held_out and row.doc_id in labels
    ]
    assert (
        np.mean([row.predicted == labels[row.doc_id] for row in held_out_rows]) >= 0.93
    )


def test_source_mix_matches_corpus_word_count(spark, data_dir, texts):
    mixed_rows = queries.source_mix(spark, data_dir).collect()
    word_counts = {doc_id: len(words_of(text)) for doc_id, text in texts.items()}
    assert {row.doc_id: row.size for row in mixed_rows} == word_counts
    assert (
        abs(sum(row.taken for row in mixed_rows) - sum(word_counts.values()))
        <= max(word_counts.values()) / 2
    )


def test_cli_writes_output_and_reports_missing_table(
    spark, data_dir, tmp_path, capsys, read
):
    def run_cli(input_dir):
        return command.run(
            spark,
            command.parse_args(
                ["page_main_text", "--data", input_dir, "--output", f"{tmp_path}/out"]
            ),
        )

    assert run_cli(data_dir) == 0
    assert spark.read.parquet(f"{tmp_path}/out").count() == len(
        read("pages", "page_id", "url")
    )
    assert (
        run_cli(f"{tmp_path}/nowhere") == 1
        and "pages.parquet" in capsys.readouterr().err
    )

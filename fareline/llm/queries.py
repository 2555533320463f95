"""Corpus queries that run each operator on a directory of tables with its production settings.

The directory contains ``documents``, ``pages``, ``embeddings``, ``labels`` and ``benchmark`` as ``<name>.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.llm import (
    captures,
    decontamination,
    html_text,
    mixing,
    near_duplicates,
    personal_data,
    quality,
    repeated_passages,
    similar_vectors,
)
from fareline.llm.boosting import FlatTrees
from fareline.llm.personal_spans import CERTAIN_KINDS
from fareline.llm.warc_reader import read_warc
from fareline.llm.warc_writer import PAGE_ID_FIELD, write_warc
from fareline.sources import storage
from fareline.sources.workspace import new_work_dir

SOURCE_WEIGHTS = (5, 2, 1)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    path = f"{data_dir}/{name}.parquet"
    storage.require_inputs_exist(spark, path)
    return spark.read.parquet(path)


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing boilerplate."""
    pages = html_text.with_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents and flag the one to keep in each group."""
    return near_duplicates.near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages and return each document's word counts and a digest of the remaining words."""
    cleaned = repeated_passages.remove_repeated_passages(
        read_table(spark, data_dir, "documents")
    )
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"\s{2,}|[\t-\r]", " ")
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


REPEATED_PASSAGE_REMOVAL_SQL = r"""
    WITH words AS (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
        FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents)
    ), windows AS (
        SELECT *, if(count(*) OVER ahead = 35, md5(string_agg(word, ' ') OVER ahead), NULL) AS content
        FROM words WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
    ), judged AS (
        SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS removed
        FROM (SELECT *, count(content) OVER (PARTITION BY content) > 1 AS repeated FROM windows)
    )
    SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
        sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
    FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count, its group, and whether to keep it."""
    return similar_vectors.similar_vector_groups(
        read_table(spark, data_dir, "embeddings")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report the best match for each."""
    documents = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    best_match = F.get("matches", 0)
    return decontamination.with_benchmark_matches(documents, benchmark).select(
        "doc_id",
        (F.size("matches") > 0).alias("contaminated"),
        F.size("matches").cast("long").alias("n_items"),
        best_match["item_id"].alias("item_id"),
        F.coalesce(best_match["score"], F.lit(0.0)).alias("score"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the pages through WARC archives that deduplicate large payloads."""
    archive_dir = new_work_dir(spark, "archives")
    write_warc(read_table(spark, data_dir, "pages"), archive_dir)
    resolved = captures.resolve_revisits(
        captures.assemble_captures(read_warc(spark, archive_dir, payloads=False))
    )

    def extract_page_id(metadata_col: str) -> Column:
        return F.regexp_extract(
            f"{metadata_col}.head", f"{PAGE_ID_FIELD}: (\\S+)", 1
        ).try_cast("long")

    return resolved.select(
        extract_page_id("metadata").alias("page_id"),
        "response.payload_bytes",
        "response.payload_digest",
        "response.record_type",
        extract_page_id("original_metadata").alias("refers_to"),
    )


ARCHIVED_PAGES_SQL = """
    SELECT page_id, payload_bytes, payload_digest, if(original = page_id, 'response', 'revisit') AS record_type,
        nullif(original, page_id) AS refers_to
    FROM (
        SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest,
            if(payload_bytes >= 1000, max(page_id) OVER (PARTITION BY html), page_id) AS original
        FROM pages
    )
"""


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest of the spans marked ``certain``, plus a list of all spans."""
    documents = read_table(spark, data_dir, "documents")
    annotated = personal_data.with_personal_data(
        documents, personal_data.fit_span_model(documents)
    )
    certain_spans = F.filter("spans", lambda span: span["certain"])

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(certain_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    digest = F.sha2(format_spans(certain_spans), 256)
    all_spans = format_spans(F.col("spans"))
    return annotated.select(
        "doc_id",
        *map(count_spans, CERTAIN_KINDS),
        digest.alias("base_sha256"),
        all_spans.alias("spans"),
    )


def quality_model(documents: DataFrame, data_dir: str) -> FlatTrees | None:
    """Fit the quality classifier on the labels in ``data_dir``, excluding the holdout set."""
    labels = read_table(documents.sparkSession, data_dir, "labels")
    return quality.fit_quality_model(documents, labels.filter(~quality.is_held_out()))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether it was held out from training."""
    documents = read_table(spark, data_dir, "documents")
    scored = quality.with_quality(documents, quality_model(documents, data_dir))
    return scored.select(
        "doc_id", quality.is_held_out().alias("held_out"), "score", "predicted"
    )


def weighted_mix(documents: DataFrame) -> mixing.TrainingMix:
    """Build a training mix the size of the corpus, assigning ``SOURCE_WEIGHTS`` to sources round-robin."""
    sizes = mixing.measure_documents(documents)
    return mixing.mix_sources(
        sizes, mixing.assign_cyclic_weights(sizes, SOURCE_WEIGHTS)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    mix = weighted_mix(read_table(spark, data_dir, "documents"))
    return mix.documents.select("doc_id", "size", "source_size", "target", "taken")

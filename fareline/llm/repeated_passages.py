"""Remove passages that occur more than once in a corpus, using one FM-index per shard.

Querying every shard's index with every document would be quadratic, so the corpus is sharded by content:
all occurrences of a word window go to the same shard.

1. Each window is anchored by its minimizer. A window with a unique anchor cannot be a duplicate.
2. Each remaining anchor is assigned an owner, one of the locations where it occurs. Adjacent windows of a
   duplicated passage then share an owner and are shuffled to its shard as one segment.
3. Each shard is indexed, and its segments are streamed through the index. Wherever the matching statistics
   reach the window length, that window is repeated. The comparison uses words rather than hashes.

A skewed owner, such as a notice in a third of all documents, is split across several shards. Each shard passes
its distinct windows to another round, which uses whole windows as anchors. Every such round at least halves
the remaining windows, so nothing is dropped and shard size does not grow with the corpus.
"""

import math
from dataclasses import dataclass
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.llm import passage_shards as shards
from fareline.llm.lookups import join_lookup
from fareline.llm.tasks import (
    flat_map_texts,
    map_texts,
    unique_column_name,
    sanitize_text,
)
from fareline.sources.workspace import broadcast_if_small, materialize


@dataclass(frozen=True)
class RepeatConfig:
    """Search settings. Only ``window``, the minimum passage length in words, affects the result."""

    window: int = 35
    shard_words: int = 250_000

    def __post_init__(self) -> None:
        if not 0 < 4 * self.window <= self.shard_words:
            raise ValueError(
                "A shard must hold at least four windows of at least one word"
            )


def remove_repeated_passages(
    documents: DataFrame, config: RepeatConfig = RepeatConfig(), text_col: str = "text"
) -> DataFrame:
    """Remove every word covered by a window that occurs more than once in the corpus.

    All occurrences are removed, including repeats within a document, and windows are matched on the original
    input. The remaining text keeps its whitespace. Adds n_words, n_removed and ``removed``, the removed word
    ranges (start, end exclusive), replacing any existing columns with those names.

    All rows are preserved. Null text stays null and has zero words. Duplicate rows count as repeats, so they lose
    all their words if they are at least one window long. IDs are ignored, texts are searched in full regardless
    of length, and empty input produces empty output.
    """
    digest_col = unique_column_name(documents, "digest")
    spans_col = unique_column_name(documents, "stretches")
    spans = find_repeated_spans(documents, config, text_col).groupBy("digest")
    spans = materialize(
        spans.agg(F.collect_list(F.struct("first", "words")).alias("stretches")),
        "repeats",
    )
    keyed = documents.withColumn(digest_col, text_digest(text_col))
    joined = join_lookup(keyed, spans.toDF(digest_col, spans_col), digest_col, "left")
    schema = "text string, n_words long, n_removed long, removed array<struct<start: long, end: long>>"
    result = map_texts(
        documents.sparkSession,
        shards.cut_out,
        schema,
        sanitize_text(text_col),
        F.col(spans_col),
    )
    stats = {
        name: F.col(spans_col)[name] for name in ("n_words", "n_removed", "removed")
    }
    cleaned_text = F.when(F.col(text_col).isNotNull(), F.col(spans_col)["text"])
    return (
        joined.withColumn(spans_col, result)
        .withColumns({text_col: cleaned_text, **stats})
        .drop(digest_col, spans_col)
    )


def text_digest(text_col: str) -> Column:
    """Return a text's key in ``find_repeated_spans``. Exact duplicates share a key, so they are searched only once."""
    return F.unhex(F.sha1(sanitize_text(text_col)))


def find_repeated_spans(
    documents: DataFrame, config: RepeatConfig = RepeatConfig(), text_col: str = "text"
) -> DataFrame:
    """Return spans (digest, first, words) that together cover exactly the repeated windows. Spans may overlap."""
    passages = documents.select(
        text_digest(text_col), F.lit(0), sanitize_text(text_col)
    ).toDF("digest", "first", "text")
    round_results = [
        _run_search_round(passages, config, anchor_words=math.ceil(config.window / 4))
    ]
    while not (
        passages := round_results[-1].filter("text IS NOT NULL").drop("words")
    ).isEmpty():
        round_results.append(
            _run_search_round(passages, config, anchor_words=config.window)
        )
    return reduce(DataFrame.union, round_results).filter("text IS NULL").drop("text")


def _run_search_round(
    passages: DataFrame, config: RepeatConfig, anchor_words: int
) -> DataFrame:
    passages = passages.withColumn("passage", F.xxhash64("digest", "first"))
    find_anchors = partial(shards.anchor_windows, config.window, anchor_words)
    runs = materialize(
        flat_map_texts(
            passages.select("passage", "text"), find_anchors, shards.ANCHOR_SCHEMA
        ),
        "anchors",
    )
    spans = materialize(_owned_spans(runs, config), "spans")

    word_count = F.sum(F.col("end") - F.col("start") + config.window - 1)
    flat_spans = spans.select(F.inline("spans"))
    shard_count = max(
        flat_spans.agg(F.ceil(word_count / config.shard_words)).first()[0] or 0, 1
    )
    skewed = (
        flat_spans.groupBy("owner")
        .agg(F.ceil(word_count / config.shard_words).alias("parts"))
        .filter("parts > 1")
    )

    candidates = join_lookup(passages, spans, "passage", "inner")
    segments = flat_map_texts(
        candidates, partial(shards.cut_pieces, config.window), shards.PIECE_SCHEMA
    )
    segments = segments.groupBy(segments.columns).agg(F.count("*").alias("copies"))
    salt = F.pmod(F.xxhash64("digest", "first"), F.coalesce("parts", F.lit(1)))
    sharded = segments.join(
        broadcast_if_small(materialize(skewed, "heavy-owners")), "owner", "left"
    ).select(
        F.pmod(F.xxhash64("owner", salt), F.lit(shard_count)).alias("shard"),
        F.col("parts").isNotNull().alias("split"),
        *("digest", "first", "text", "copies"),
    )

    def search(shard: pa.Table) -> pa.Table:
        return shards.search_shard(config.window, shard)

    return materialize(
        sharded.groupBy("shard").applyInArrow(search, shards.FINDING_SCHEMA),
        "stretches",
    )


def _owned_spans(runs: DataFrame, config: RepeatConfig) -> DataFrame:
    """Return each passage's spans (start, end, owner) of windows whose anchor occurs more than once."""
    # Each location is short enough that its distinct windows fill at most a quarter of a shard.
    location = F.xxhash64(
        "passage", F.floor(F.col("start") / (config.shard_words // (4 * config.window)))
    )
    occurrences = F.sum(F.col("recurs").cast("int") + 1)
    anchors = runs.groupBy("anchor").agg(
        F.min(location).alias("owner"), occurrences.alias("times")
    )
    anchor_owners = materialize(
        anchors.filter("times > 1").drop("times"), "anchor-owners"
    )

    span = F.struct("start", (F.col("start") + F.col("windows")).alias("end"), "owner")
    candidate_runs = join_lookup(runs, anchor_owners, "anchor", "inner")
    runs_by_passage = candidate_runs.groupBy("passage").agg(
        F.sort_array(F.collect_set(span)).alias("runs")
    )

    def is_boundary(left: Column, right: Column) -> Column:
        return ~(
            left["end"].eqNullSafe(right["start"])
            & left["owner"].eqNullSafe(right["owner"])
        )

    first_runs = F.filter(
        "runs", lambda run, index: is_boundary(F.get("runs", index - 1), run)
    )
    last_runs = F.filter(
        "runs", lambda run, index: is_boundary(run, F.get("runs", index + 1))
    )
    merged = F.zip_with(
        first_runs, last_runs, lambda first, last: first.withField("end", last["end"])
    )
    return runs_by_passage.select("passage", merged.alias("spans"))

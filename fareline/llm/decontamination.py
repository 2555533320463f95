"""Detect benchmark contamination in training documents, including edited and paraphrased copies.

Rare n-grams from the benchmark items serve as seeds and are joined to their occurrences in the corpus. When a
document contains two seeds from the same item, Smith-Waterman alignment scores the surrounding passage.

Text is lowercased and stripped of punctuation before comparison.
"""

import string
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareline.llm.alignment import MATCH, align_near_seeds
from fareline.llm.arrays import counts_to_bounds, group_indices
from fareline.llm.bit_filter import BitFilter
from fareline.llm.lookups import join_lookup
from fareline.llm.tasks import (
    flat_map_texts,
    map_texts,
    unique_column_name,
    sanitize_text,
)
from fareline.llm.words import TokenizedTexts, split_words
from fareline.sources.workspace import broadcast_if_small, materialize

_PUNCTUATION_AS_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)


@dataclass(frozen=True)
class MatchingConfig:
    """Thresholds for seed selection and match detection.

    An n-gram is rare if the product of its words' corpus frequencies is at most ``max_chance``. Using word rather than
    n-gram frequencies keeps an item detectable no matter how often it was copied. Every item also keeps its
    ``min_seeds`` rarest n-grams.

    A passage yields seeds no matter how many items share it, unless it is an instruction: text that makes up less than
    ``min_share`` of the item, has at most ``max_instruction_words`` words, and occurs in more than ``max_items`` items.

    A passage matches if it reaches ``min_share`` of the item's maximum alignment score, or the score of
    ``enough_words`` consecutive matching words.
    """

    seed_words: int = 3
    max_chance: float = 1e-6
    max_items: int = 20
    min_seeds: int = 8
    min_share: float = 0.5
    enough_words: int = 13
    max_instruction_words: int = 30


def with_benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    matching: MatchingConfig = MatchingConfig(),
    text_col: str = "text",
) -> DataFrame:
    """Add a ``matches`` column listing the ``benchmark`` items (item_id, text) found in each document.

    Each match has the item_id, a score (1 for a complete, exact copy) and the passage's start and end word offsets.
    Matches are sorted by descending score, then item_id. An existing ``matches`` column is replaced.

    All rows are preserved, including duplicates, and texts are searched in full. Null or empty texts have no matches.
    Items that are null or shorter than a seed never match; items with identical words are reported under the lowest id.
    An empty benchmark produces no matches, and empty input produces empty output.
    """
    items = _distinct_items(benchmark, matching)
    texts = documents.select(
        F.xxhash64(text_col).alias("text_key"), sanitize_text(text_col).alias("text")
    )
    candidates = _find_candidates(
        texts, _select_seed_ngrams(items, texts, matching), items, matching
    )

    key_col = unique_column_name(documents, "text_key")
    candidates_col = unique_column_name(documents, "candidates")
    joined = join_lookup(
        documents.withColumn(key_col, F.xxhash64(text_col)),
        candidates.toDF(key_col, candidates_col),
        key_col,
        "left",
    )
    id_type = items.schema["item_id"].dataType.simpleString()
    return_type = (
        f"array<struct<item_id: {id_type}, score: double, start: long, end: long>>"
    )
    candidate_text = F.when(F.col(candidates_col).isNotNull(), sanitize_text(text_col))
    matches = map_texts(
        documents.sparkSession,
        partial(_align_candidates, matching),
        return_type,
        candidate_text,
        F.col(candidates_col),
    )
    return joined.withColumn("matches", matches).drop(key_col, candidates_col)


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    matching: MatchingConfig = MatchingConfig(),
    text_col: str = "text",
) -> DataFrame:
    """Return the documents that match no benchmark item, with their columns unchanged."""
    nested = documents.select(F.struct("*").alias("document"))
    matched = with_benchmark_matches(
        nested, benchmark, matching, f"document.{text_col}"
    )
    return matched.filter(F.size("matches") == 0).select("document.*")


def _distinct_items(benchmark: DataFrame, matching: MatchingConfig) -> DataFrame:
    """Return the deduplicated items as (item, item_id, words), where ``item`` is a surrogate key."""
    word_hashes = map_texts(
        benchmark.sparkSession, _word_hash_lists, "array<long>", sanitize_text("text")
    )
    deduped = (
        benchmark.select("item_id", word_hashes.alias("words"))
        .groupBy("words")
        .agg(F.min("item_id").alias("item_id"))
    )
    searchable = deduped.filter(F.size("words") >= matching.seed_words)
    return materialize(
        searchable.withColumn("item", F.monotonically_increasing_id()),
        "benchmark-items",
    )


def _select_seed_ngrams(
    items: DataFrame, texts: DataFrame, matching: MatchingConfig
) -> DataFrame:
    """Return the rare n-grams as (gram, item, offset, only), where ``only`` flags items with a single n-gram."""
    item_words = items.select(
        "item",
        F.size("words").alias("length"),
        F.posexplode("words").alias("offset", "word"),
    )
    count_words = partial(_count_words, BitFilter.of(item_words, "word"))
    word_counts = flat_map_texts(
        texts.select("text"), count_words, "word long, times long"
    )
    word_counts = materialize(
        word_counts.groupBy("word").agg(F.sum("times").alias("times")), "word-counts"
    )
    total_words = word_counts.agg(F.sum("times")).first()[0] or 0

    ngram_window = (
        Window.partitionBy("item")
        .orderBy("offset")
        .rowsBetween(0, matching.seed_words - 1)
    )
    frequency = (F.coalesce("times", F.lit(0)) + 1) / (total_words + 1)
    ngrams = item_words.join(broadcast_if_small(word_counts), "word", "left").select(
        "item",
        "offset",
        "length",
        (F.col("length") == matching.seed_words).alias("only"),
        F.collect_list("word").over(ngram_window).alias("words"),
        F.product(frequency).over(ngram_window).alias("chance"),
    )
    ngrams = (
        ngrams.filter(F.size("words") == matching.seed_words)
        .withColumn("gram", _ngram_key("words"))
        .drop("words")
    )
    ngrams = materialize(ngrams, "benchmark-grams")

    def rank_ngrams(preferred: Column) -> Column:
        return F.row_number().over(
            Window.partitionBy("item").orderBy(
                "is_instruction", ~preferred, "chance", "offset"
            )
        )

    # Rank twice so that shared passages and item-specific n-grams both get seeds.
    best_rank = F.least(
        rank_ngrams(F.col("in_passage")), rank_ngrams(~F.col("is_shared"))
    )
    ranked = _with_passage_flag(
        _with_shared_flags(ngrams, matching), matching
    ).withColumn("rank", best_rank)
    is_rare = ~F.col("is_instruction") & (F.col("chance") <= matching.max_chance)
    seeds = ranked.filter(is_rare | (F.col("rank") <= matching.min_seeds))
    return materialize(seeds.select("gram", "item", "offset", "only"), "seeds")


def _with_shared_flags(ngrams: DataFrame, matching: MatchingConfig) -> DataFrame:
    """Flag n-grams that occur in many items (``is_shared``) or are part of their item's instruction (``is_instruction``).

    An item's words are counted cumulatively, most widely shared first, while the count stays within the instruction
    limits. This distinguishes a benchmark-wide instruction from a passage that follows it in only some items.
    """
    item_counts = ngrams.groupBy("gram").agg(F.count_distinct("item").alias("sharers"))
    item_counts = broadcast_if_small(
        materialize(
            item_counts.filter(F.col("sharers") > matching.max_items), "shared-grams"
        )
    )
    word_position = F.explode(
        F.sequence("offset", F.col("offset") + matching.seed_words - 1)
    )
    words = ngrams.join(item_counts, "gram").withColumn("place", word_position)
    words = words.groupBy("item", "length", "place").agg(
        F.max("sharers").alias("sharers")
    )
    counted = words.withColumn(
        "so_far",
        F.count("*").over(Window.partitionBy("item").orderBy(F.desc("sharers"))),
    )
    cum_count = F.col("so_far")
    within_limits = counted.filter(
        (cum_count < matching.min_share * F.col("length"))
        & (cum_count <= matching.max_instruction_words)
    )
    instructions = materialize(
        within_limits.groupBy("item").agg(F.min("sharers").alias("least_sharers")),
        "instructions",
    )
    joined = ngrams.join(item_counts, "gram", "left").join(
        broadcast_if_small(instructions), "item", "left"
    )
    is_instruction = F.coalesce(
        F.col("sharers") >= F.col("least_sharers"), F.lit(False)
    )
    return joined.withColumns(
        {"is_shared": F.col("sharers").isNotNull(), "is_instruction": is_instruction}
    )


def _with_passage_flag(ngrams: DataFrame, matching: MatchingConfig) -> DataFrame:
    """Add ``in_passage``, which flags n-grams in a run of ``enough_words`` shared words, excluding instructions."""
    window = Window.partitionBy("item").orderBy("offset")
    lookahead = max(matching.enough_words - matching.seed_words, 0)
    shared_count = F.count_if(F.col("is_shared") & ~F.col("is_instruction")).over(
        window.rowsBetween(0, lookahead)
    )
    with_starts = ngrams.withColumn("opens_passage", shared_count > lookahead)
    return with_starts.withColumn(
        "in_passage", F.bool_or("opens_passage").over(window.rowsBetween(-lookahead, 0))
    )


def _find_candidates(
    texts: DataFrame, seeds: DataFrame, items: DataFrame, matching: MatchingConfig
) -> DataFrame:
    """Return the candidate items (id, words and seed hit diagonals) for each text that needs alignment."""
    find_seeds = partial(_find_ngrams, BitFilter.of(seeds, "gram"), matching.seed_words)
    hits = flat_map_texts(
        texts, find_seeds, "text_key long, position long, gram long"
    ).join(broadcast_if_small(seeds), "gram")
    pairs = hits.groupBy("text_key", "item").agg(
        F.collect_set(F.col("position") - F.col("offset")).alias("diagonals"),
        ((F.min("offset") < F.max("offset")) | F.bool_or("only")).alias("is_seeded"),
    )
    pairs_by_text = (
        pairs.filter("is_seeded")
        .join(broadcast_if_small(items), "item")
        .groupBy("text_key")
    )
    candidate_items = F.collect_list(F.struct("item_id", "words", "diagonals"))
    return materialize(pairs_by_text.agg(candidate_items.alias("items")), "candidates")


def _tokenize_normalized(texts: pa.Array) -> TokenizedTexts:
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pN\pM]", " "
    )
    return split_words(normalized, _PUNCTUATION_AS_SPACE)


def _word_hash_lists(texts: pa.Array) -> pa.Array:
    tokens = _tokenize_normalized(texts)
    return pa.ListArray.from_arrays(tokens.bounds, tokens.hashes.view(np.int64))


def _count_words(wanted: BitFilter, texts: pa.RecordBatch) -> pa.RecordBatch:
    """Count each word that passes the ``wanted`` filter. All other words are totaled under a null key."""
    hashes = _tokenize_normalized(texts["text"]).hashes.view(np.int64)
    words, counts = np.unique(hashes[wanted.passes(hashes)], return_counts=True)
    word_keys = pa.concat_arrays([pa.array(words), pa.nulls(1, pa.int64())])
    return pa.record_batch(
        {"word": word_keys, "times": np.append(counts, len(hashes) - counts.sum())}
    )


def _ngram_key(words_col: str) -> Column:
    """Combine word hashes into an n-gram key. Must match the key computed in ``_find_ngrams``."""
    return F.aggregate(
        words_col,
        F.lit(0).cast("long"),
        lambda acc, word: F.shiftleft(acc, 1).bitwiseXOR(word),
    )


def _find_ngrams(wanted: BitFilter, size: int, texts: pa.RecordBatch) -> pa.RecordBatch:
    tokens = _tokenize_normalized(texts["text"])
    text_idx, starts = tokens.ngram_starts(size)
    ngram_keys = np.zeros(len(starts), np.int64)
    for offset in range(size):
        ngram_keys = ngram_keys << 1 ^ tokens.hashes.view(np.int64)[starts + offset]
    is_hit = wanted.passes(ngram_keys)
    text_idx, positions = (
        text_idx[is_hit],
        starts[is_hit] - tokens.bounds[text_idx[is_hit]],
    )
    return pa.record_batch(
        {
            "text_key": texts["text_key"].take(text_idx),
            "position": positions,
            "gram": ngram_keys[is_hit],
        }
    )


def _align_candidates(
    matching: MatchingConfig, texts: pa.Array, candidates: pa.ListArray
) -> pa.ListArray:
    tokens = _tokenize_normalized(texts)
    items = candidates.flatten()
    text_idx = group_indices(candidates.value_lengths().fill_null(0).to_numpy())
    item_lengths = items.field("words").value_lengths().to_numpy()
    documents = np.split(tokens.hashes.view(np.int64), tokens.bounds[1:-1])
    alignments = [
        align_near_seeds(
            item_words.values.to_numpy(), documents[idx], diagonals.values.to_numpy()
        )
        for idx, item_words, diagonals in zip(
            text_idx, items.field("words"), items.field("diagonals"), strict=True
        )
    ]
    score, start, end = np.array(alignments, np.int64).reshape(-1, 3).T
    match_idx = np.flatnonzero(
        score
        >= MATCH * np.minimum(matching.min_share * item_lengths, matching.enough_words)
    )
    norm_score = score / (MATCH * item_lengths)
    results = pa.table(
        {
            "text": text_idx,
            "item_id": items.field("item_id"),
            "score": norm_score,
            "start": start,
            "end": end,
        }
    )
    results = results.take(match_idx).sort_by(
        [("text", "ascending"), ("score", "descending"), ("item_id", "ascending")]
    )
    fields = [column.combine_chunks() for column in results.columns[1:]]
    matches = pa.StructArray.from_arrays(fields, results.column_names[1:])
    return pa.ListArray.from_arrays(
        counts_to_bounds(np.bincount(text_idx[match_idx], minlength=len(texts))),
        matches,
    )

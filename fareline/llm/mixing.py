"""Mix sources according to target weights using weighted fair queueing.

Each source is a queue of shuffled documents, repeated for several epochs. A document's virtual finish time is
its source's cumulative word count up to that document, divided by the source's target. Sorting all queues by
finish time interleaves them so that every contiguous range has the target proportions. The mix is that
ordering truncated at the budget.

Only ids and sizes are shuffled, and each source is distributed across all tasks regardless of its size.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.llm.running_totals import with_running_totals
from fareline.llm.tasks import map_texts
from fareline.llm.words import count_words
from fareline.sources.workspace import broadcast_if_small, materialize


@dataclass(frozen=True)
class TrainingMix:
    """The sampling order and per-document statistics of a training mix.

    ``order`` has one row per sampled occurrence of a document: doc_id, source, content, size, epoch (zero-based),
    finish_time and position (its word offset in the mix). ``documents`` has one row per input row: doc_id, source,
    size, source_size, target (of its source) and taken (the words it contributes across all epochs).
    """

    order: DataFrame
    documents: DataFrame

    def uses_of(
        self,
        documents: DataFrame,
        id_col: str = "doc_id",
        source_col: str = "source",
        text_col: str = "text",
    ) -> DataFrame:
        """Return the original row for each occurrence in the mix, adding or replacing size, epoch and position."""
        # Unlike the id, its hash is never null, so the join can reuse the partitioning from deduplication.
        join_keys = ["id_hash", "content"]
        id_hash = F.xxhash64(id_col).alias("id_hash")
        keyed_docs = documents.select(
            id_hash,
            _content_hash(source_col, text_col),
            F.struct("*").alias("document"),
        )
        occurrences = keyed_docs.dropDuplicates(join_keys).join(
            self.order.withColumn("id_hash", F.xxhash64("doc_id")), join_keys
        )
        added_cols = ("size", "epoch", "position")
        passthrough_cols = [
            F.col("document")[name].alias(name)
            for name in documents.columns
            if name.lower() not in added_cols
        ]
        return occurrences.select(*passthrough_cols, *added_cols)


def measure_documents(
    documents: DataFrame,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """Materialize each row's doc_id, source, size in words (0 for null), content hash and unique ``row`` id."""
    word_count = map_texts(
        documents.sparkSession, count_words, "long", F.col(text_col).cast("string")
    )
    aliased_cols = F.col(id_col).alias("doc_id"), F.col(source_col).alias("source")
    sizes = documents.select(
        *aliased_cols, _content_hash(source_col, text_col), word_count.alias("size")
    )
    return materialize(
        sizes.withColumn("row", F.monotonically_increasing_id()), "document-sizes"
    )


def assign_cyclic_weights(sizes: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in ``cycle`` to sources round-robin, in code point order with nulls last."""
    sources = sizes.select("source").distinct()
    ranked_sources = with_running_totals(
        sources, [F.col("source").asc_nulls_last()], {"rank": F.lit(1)}
    )
    weight = F.lit([float(value) for value in cycle])[
        ((F.col("rank") - 1) % len(cycle)).cast("int")
    ]
    return ranked_sources.select("source", weight.alias("weight"))


def mix_sources(
    sizes: DataFrame,
    weights: DataFrame,
    budget: int | None = None,
    max_epochs: int = 3,
    seed: int = 0,
) -> TrainingMix:
    """Mix the output of ``measure_documents`` according to ``weights`` (source, weight), up to ``budget`` words.

    The budget defaults to the total word count. A source's target is its share of the budget, capped at
    ``max_epochs`` times its size; the excess is redistributed by weight. Documents are never truncated:
    the one that crosses the budget is included if at least half of it fits. The result is deterministic.

    Null is treated as a regular source. Sources without a positive weight are not sampled, and duplicate weight
    entries are summed. Documents without words are never sampled. Duplicate rows and rows with a null id count as
    separate documents. Ties in finish time are broken by source, and empty input produces an empty mix.
    """
    if budget is None:
        budget = sizes.agg(F.sum("size")).first()[0] or 0
    source_targets = _compute_source_targets(sizes, weights, budget, max_epochs)

    shuffle_order = [
        F.col("source").asc_nulls_last(),
        F.xxhash64(F.lit(seed), "doc_id", "content"),
        "row",
    ]
    queued_docs = _join_sources(
        with_running_totals(
            sizes.filter("size > 0"), shuffle_order, {"through": F.col("size")}
        ),
        source_targets,
    )
    cumulative_source_words = (
        F.col("through") - F.col("words_before") + F.col("epoch") * F.col("source_size")
    )
    occurrences = (
        queued_docs.filter("target > 0")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1))))
        .withColumn("finish_time", cumulative_source_words / F.col("target"))
        .select("row", "doc_id", "source", "content", "size", "epoch", "finish_time")
    )
    schedule = with_running_totals(
        occurrences, ["finish_time", "source"], {"through": F.col("size")}
    )
    within_budget = schedule.filter(2 * F.col("through") - F.col("size") <= 2 * budget)
    order = within_budget.withColumn("position", F.col("through") - F.col("size")).drop(
        "through"
    )

    sampled_word_counts = order.groupBy("row").agg(F.sum("size").alias("taken"))
    documents = _join_sources(
        sizes.join(sampled_word_counts, "row", "left"), source_targets
    ).fillna({"taken": 0})
    return TrainingMix(
        order.drop("row"),
        documents.select("doc_id", "source", "size", "source_size", "target", "taken"),
    )


def _compute_source_targets(
    sizes: DataFrame, weights: DataFrame, budget: int, max_epochs: int
) -> DataFrame:
    """Compute each source's size and target, and the total word count of the preceding sources.

    Targets are allocated by water-filling: sources are exhausted in order of words per unit weight. Assuming that
    all earlier sources are exhausted gives a candidate level for each source: the remaining budget divided by
    the remaining weight. The largest candidate is the actual level.
    """
    positive_weights = weights.filter(F.col("weight") > 0).select(
        "source", F.col("weight").cast("double")
    )
    totals = (
        sizes.select("source", "size")
        .unionByName(positive_weights, allowMissingColumns=True)
        .groupBy("source")
    )
    totals = totals.agg(
        F.sum("size").alias("source_size"), F.sum("weight").alias("weight")
    )
    totals = materialize(totals.filter("source_size IS NOT NULL"), "source-sizes")

    weighted_sources = totals.filter("weight > 0")
    weight = F.col("weight")
    capacity = F.col("source_size") * max_epochs
    total_capacity = weighted_sources.agg(F.sum(capacity)).first()[0] or 0
    reverse_exhaustion_order = [(capacity / weight).desc(), "source"]
    running_totals = with_running_totals(
        weighted_sources,
        reverse_exhaustion_order,
        {"supplies": capacity, "weights": weight},
    )
    words_per_weight = (
        running_totals.agg(
            F.max((budget - total_capacity + F.col("supplies")) / F.col("weights"))
        ).first()[0]
        or 0.0
    )

    cumulative_sizes = with_running_totals(
        totals, [F.col("source").asc_nulls_last()], {"through": F.col("source_size")}
    )
    targets = cumulative_sizes.select(
        F.col("source").alias("listed_source"),
        "source_size",
        F.least(
            capacity.cast("double"), F.coalesce(weight, F.lit(0.0)) * words_per_weight
        ).alias("target"),
        (F.col("through") - F.col("source_size")).alias("words_before"),
    )
    return materialize(targets, "source-targets")


def _join_sources(df: DataFrame, source_targets: DataFrame) -> DataFrame:
    join_condition = F.col("source").eqNullSafe(F.col("listed_source"))
    return df.join(broadcast_if_small(source_targets), join_condition).drop(
        "listed_source"
    )


def _content_hash(source_col: str, text_col: str) -> Column:
    return F.xxhash64(source_col, text_col).alias("content")

"""Filter documents by quality using gradient-boosted trees trained on text statistics."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.errors import InvalidInputError
from fareline.llm.boosting import BoostingConfig, FlatTrees, fit_trees
from fareline.llm.tasks import map_texts, sanitize_text
from fareline.llm.text_statistics import STATISTICS, text_statistics
from fareline.sources import storage
from fareline.sources.workspace import broadcast_if_small, materialize


def is_held_out(id_col: str = "doc_id") -> Column:
    """Flag a deterministic 25% of ids as the holdout set for evaluation. Null ids are never held out."""
    return F.coalesce(
        F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2, F.lit(False)
    )


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = 50_000,
    config: BoostingConfig = BoostingConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> FlatTrees | None:
    """Fit a model to predict ``label_col`` (1 good, 0 bad) from text alone. Return None if no document is labeled.

    At most ``max_examples`` labeled documents are sampled by id hash. Features are computed on the executors,
    so no text is collected to the driver. The model does not depend on row order.

    Labels that are null, are neither 0 nor 1, or have a null id are ignored. Duplicate rows count once, and an id
    with conflicting labels counts as bad. If an id has several texts, one is chosen deterministically.
    """
    valid_labels = labels.filter(
        F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1)
    )
    labels_by_id = valid_labels.groupBy(F.col(id_col).alias("id")).agg(
        F.min(label_col).cast("double").alias("label")
    )
    matched_labels = labels_by_id.join(
        documents.select(F.col(id_col).alias("id")), "id", "left_semi"
    )
    sampled_labels = materialize(
        matched_labels.orderBy(F.xxhash64("id"), "id").limit(max_examples),
        "quality-labels",
    )

    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    statistics = map_texts(
        documents.sparkSession,
        _statistics_as_lists,
        "array<double>",
        sanitize_text("text"),
    )
    labeled_features = texts.join(broadcast_if_small(sampled_labels), "id").select(
        "id", "label", statistics.alias("statistics")
    )
    examples = (
        labeled_features.groupBy("id", "label")
        .agg(F.min("statistics").alias("statistics"))
        .toArrow()
        .sort_by("id")
    )
    if not examples.num_rows:
        return None
    feature_matrix = (
        examples["statistics"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(STATISTICS))
    )
    return fit_trees(feature_matrix, examples["label"].to_numpy(), config)


def with_quality(
    documents: DataFrame,
    model: FlatTrees | None,
    threshold: float = 0.7,
    text_col: str = "text",
) -> DataFrame:
    """Add ``score`` (the probability that a document is good) and ``predicted`` (1 if score >= ``threshold``, else 0).

    Replaces any existing columns with those names and requires no shuffle. Each row is scored on its full text,
    with null treated as empty. If ``model`` is None, every document scores 1. Duplicate rows are preserved,
    and empty input produces no rows.
    """

    def predict_probabilities(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(text_statistics(texts)))

    spark = documents.sparkSession
    score = (
        F.lit(1.0)
        if model is None
        else map_texts(spark, predict_probabilities, "double", sanitize_text(text_col))
    )
    return documents.withColumn("score", score).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )


def drop_low_quality(
    documents: DataFrame,
    model: FlatTrees | None,
    threshold: float = 0.7,
    text_col: str = "text",
) -> DataFrame:
    """Keep the documents that ``with_quality`` scores at or above ``threshold``, with columns unchanged."""
    nested_docs = documents.select(
        F.struct("*").alias("document"), F.col(text_col).alias("text")
    )
    return (
        with_quality(nested_docs, model, threshold)
        .filter("predicted = 1")
        .select("document.*")
    )


def save_quality_model(spark: SparkSession, model: FlatTrees, path: str) -> None:
    """Save a model as a single JSON file."""
    arrays = {
        name: getattr(model, name).tolist()
        for name in ("features", "thresholds", "leaves")
    }
    storage.write_metadata(
        spark, path, {"statistics": STATISTICS, "base": model.base, **arrays}
    )


def load_quality_model(spark: SparkSession, path: str) -> FlatTrees:
    """Load a saved model, raising ``InvalidInputError`` if it was trained on different features."""
    metadata = storage.read_metadata(spark, path)
    if tuple(metadata.get("statistics", ())) != STATISTICS:
        raise InvalidInputError(f"{path} is not a quality model of this version")
    return FlatTrees(
        metadata["base"],
        np.array(metadata["features"]),
        np.array(metadata["thresholds"]),
        np.array(metadata["leaves"]),
    )


def _statistics_as_lists(texts: pa.Array) -> pa.Array:
    values = text_statistics(texts).ravel()
    return pa.ListArray.from_arrays(
        np.arange(0, len(values) + 1, len(STATISTICS)), values
    )

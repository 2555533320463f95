"""Build a training mix from raw documents: filter, deduplicate, decontaminate, mask PII and mix.

Every stage takes (spark, docs, sf_dir), where ``sf_dir`` also contains the ``labels`` and ``benchmark`` tables.
Each stage processes the full output of the previous one, and all but the last preserve the input columns.
Stages never truncate text, pass extra columns through regardless of their names, and support empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.llm.decontamination import drop_contaminated
from fareline.llm.near_duplicates import drop_near_duplicates
from fareline.llm.personal_data import fit_span_model, mask_personal_data
from fareline.llm.quality import drop_low_quality
from fareline.llm.queries import quality_model, read_table, weighted_mix
from fareline.llm.tasks import unique_column_name
from fareline.sources.workspace import materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Null text is scored as an empty string.

    If no document has a training label, all documents are kept.
    """
    return drop_low_quality(docs, quality_model(docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate rows, keeping the lowest id per near-duplicate cluster. Rows with no words or no id are kept."""
    return drop_near_duplicates(docs)


def remove_benchmark_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a copy of a benchmark item. Rows with null or empty text are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_personal_details(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with its entity type and update n_chars where the text changed. No rows are dropped."""
    original_text_col = unique_column_name(docs, "unmasked")
    masked = mask_personal_data(
        docs.withColumn(original_text_col, F.col("text")), fit_span_model(docs)
    )
    n_chars = F.when(
        F.col("text") != F.col(original_text_col), F.length("text")
    ).otherwise(F.col("n_chars"))
    return masked.withColumn("n_chars", n_chars).drop(original_text_col)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the training mix: one row per document occurrence, with its size, epoch and word offset.

    Existing columns with those names are overwritten. Documents with no words are excluded, and a null source is
    treated as a source of its own.
    """
    return weighted_mix(docs).uses_of(docs)


STAGES = [
    ("quality", filter_by_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_copies),
    ("personal_data", mask_personal_details),
    ("mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs

"""Group WARC records into captures: a response with its request and metadata.

A capture's records may appear in any order and in different files. They are linked only by WARC-Concurrent-To,
which may point in either direction, or from a metadata record to the request.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.sources.workspace import broadcast_if_small, materialize

# Record types that contain the captured content.
CONTENT_TYPES = ("response", "revisit", "resource")
COMPANION_TYPES = ("request", "metadata")
PAYLOAD_COLUMNS = ("payload", "payload_bytes", "payload_digest", "payload_codings")


def with_capture_id(records_df: DataFrame) -> DataFrame:
    """Add ``capture_id``, the id of the associated content record, to materialized ``read_warc`` output.

    A request or metadata record is assigned to the nearest content record linked by WARC-Concurrent-To, directly or
    through one intermediate record, with ties broken by lowest id. All other records use their own id.
    """
    references_df = records_df.select(
        "record_id", F.explode("concurrent_to").alias("other")
    )
    links_df = references_df.union(references_df.select("other", "record_id"))
    content_ids_df = records_df.filter(
        F.col("record_type").isin(*CONTENT_TYPES)
    ).select(F.col("record_id").alias("other"))
    one_hop_df = (
        links_df.join(content_ids_df, "other", "left_semi")
        .groupBy("record_id")
        .agg(F.min("other").alias("nearest"))
    )
    one_hop_df = materialize(one_hop_df, "concurrent-records")

    is_companion = F.col("record_type").isin(*COMPANION_TYPES)
    companion_ids_df = records_df.filter(is_companion).select("record_id")
    unmatched_df = materialize(
        companion_ids_df.join(one_hop_df, "record_id", "left_anti"), "loose-records"
    )
    matched_df = one_hop_df
    if not unmatched_df.isEmpty():
        unmatched_links_df = links_df.join(
            broadcast_if_small(unmatched_df), "record_id", "left_semi"
        )
        two_hop_df = unmatched_links_df.join(
            one_hop_df.toDF("other", "nearest"), "other"
        )
        matched_df = one_hop_df.union(
            two_hop_df.groupBy("record_id").agg(F.min("nearest"))
        )
    capture_id = F.coalesce(F.when(is_companion, F.col("nearest")), "record_id")
    return (
        records_df.drop("nearest")
        .join(matched_df, "record_id", "left")
        .withColumn("capture_id", capture_id)
        .drop("nearest")
    )


def assemble_captures(records_df: DataFrame) -> DataFrame:
    """Aggregate ``read_warc`` output into one nested row per capture, evaluating the input only once.

    Each row has capture_id, target_uri, date, the structs request, response and metadata, and n_request and
    n_metadata. Missing records are null, so a request without a response is still a capture. To keep rows small,
    only the earliest request and metadata records are nested, though all are counted; use ``with_capture_id``
    to list them all. Duplicate records do not produce duplicate captures. Records of other types and records
    without an id are dropped.
    """
    struct_fields = (
        "date",
        "record_id",
        "record_type",
        "file",
        "target_uri",
        "refers_to",
        "head",
        *PAYLOAD_COLUMNS,
    )
    is_capture_record = F.col("record_id").isNotNull() & F.col("record_type").isin(
        *CONTENT_TYPES, *COMPANION_TYPES
    )
    assigned_df = with_capture_id(
        materialize(
            records_df.filter(is_capture_record).select(
                *struct_fields, "concurrent_to"
            ),
            "archive-records",
        )
    )

    def get_earliest_record(*record_types: str) -> Column:
        return F.min(
            F.when(F.col("record_type").isin(*record_types), F.struct(*struct_fields))
        )

    captures_df = assigned_df.groupBy("capture_id").agg(
        get_earliest_record("request").alias("request"),
        get_earliest_record(*CONTENT_TYPES).alias("response"),
        get_earliest_record("metadata").alias("metadata"),
        *(
            F.count_if(F.col("record_type") == record_type).alias(f"n_{record_type}")
            for record_type in COMPANION_TYPES
        ),
    )
    shared_cols = [
        F.coalesce(f"response.{name}", f"request.{name}", f"metadata.{name}").alias(
            name
        )
        for name in ("target_uri", "date")
    ]
    return materialize(
        captures_df.select("capture_id", *shared_cols, *captures_df.columns[1:]),
        "captures",
    )


def resolve_revisits(captures_df: DataFrame) -> DataFrame:
    """Fill each revisit's payload from the response it references, adding its metadata as ``original_metadata``.

    If the referenced response is not in the input, the revisit's payload, size, digest and codings are null.
    """
    is_revisit = F.col("response.record_type") == "revisit"
    references_df = captures_df.filter(is_revisit).select(
        F.col("response.refers_to").alias("capture_id")
    )
    referenced_ids_df = materialize(references_df.distinct(), "revisited")
    original_struct = F.struct(
        "capture_id", "metadata", *(f"response.{name}" for name in PAYLOAD_COLUMNS)
    )
    originals_df = captures_df.filter(~is_revisit).join(
        broadcast_if_small(referenced_ids_df), "capture_id", "left_semi"
    )
    originals_df = materialize(
        originals_df.select(original_struct.alias("original")), "originals"
    )

    response = F.col("response")
    for name in PAYLOAD_COLUMNS:
        resolved_value = F.when(is_revisit, F.col("original")[name]).otherwise(
            F.col("response")[name]
        )
        response = response.withField(name, resolved_value)
    # Non-revisit captures fall back to their own id to avoid skew on a null join key.
    keys_match = F.coalesce("response.refers_to", "capture_id") == F.col(
        "original.capture_id"
    )
    joined_df = captures_df.drop("original").join(
        broadcast_if_small(originals_df), keys_match & is_revisit, "left"
    )
    return joined_df.withColumns(
        {"response": response, "original_metadata": F.col("original.metadata")}
    ).drop("original")

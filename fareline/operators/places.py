"""Resolve free-text place names to zones.

Text is trimmed and lower-cased, and an alias is replaced once by its target. It then resolves to
the lowest location id whose name equals it, else the lowest whose name contains it, else to the
fallback zone.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareline.functions.parsing import normalize_place
from fareline.operators.zones import require_unique_ids, with_zone_name
from fareline.sources.workspace import broadcast_if_small, materialize

FALLBACK_LOCATION = 1
PLACE_FIELDS = ("origin", "destination", "zone_name")


def build_place_index(zones: DataFrame, aliases: DataFrame) -> DataFrame:
    """Map every ``place_text`` that matches a zone to its ``locationid`` and ``match_kind``.

    The index holds the aliases and all substrings of zone names. Precomputing them turns "contains"
    into an equi-join, so a request costs one hash lookup regardless of the number of zones. The
    index is materialized so that its actual size determines whether it is broadcast.
    """
    name = F.col("name")
    substrings = (
        zones.select("locationid", F.lower("zone_name").alias("name"))
        .filter(name != "")
        .withColumn("start", F.explode(F.sequence(F.lit(1), F.length(name))))
        .withColumn(
            "size", F.explode(F.sequence(F.lit(1), F.length(name) - F.col("start") + 1))
        )
        .select(
            "locationid",
            F.substring(name, F.col("start"), F.col("size")).alias("fragment"),
            (F.col("size") == F.length(name)).alias("is_whole"),
        )
    )
    alias_targets = broadcast_if_small(
        aliases.select("alias_text", F.lower("zone_name").alias("target"))
    )
    direct_matches = substrings.join(
        alias_targets, F.col("fragment") == F.col("alias_text"), "left_anti"
    )
    alias_matches = substrings.join(alias_targets, F.col("fragment") == F.col("target"))
    exact_id = F.min(F.when(F.col("is_whole"), F.col("locationid")))
    match_kind = (
        F.when(F.count("alias_text") > 0, "alias")
        .when(exact_id.isNotNull(), "exact")
        .otherwise("contains")
    )
    index = (
        direct_matches.unionByName(alias_matches, allowMissingColumns=True)
        .groupBy(F.coalesce("alias_text", "fragment").alias("place_text"))
        .agg(
            F.coalesce(exact_id, F.min("locationid")).alias("locationid"),
            match_kind.alias("match_kind"),
        )
    )
    return materialize(index, "place-index")


def with_location(
    df: DataFrame, place_index: DataFrame, text_col: str, output_col: str = "locationid"
) -> DataFrame:
    """Resolve ``text_col`` against the place index, adding ``output_col`` and ``match_kind``."""
    lookup = place_index.toDF("indexed_text", "indexed_location", "indexed_kind")
    resolved_cols = {
        output_col: F.coalesce("indexed_location", F.lit(FALLBACK_LOCATION)),
        "match_kind": F.coalesce("indexed_kind", F.lit("fallback")),
    }
    return (
        df.join(
            broadcast_if_small(lookup),
            normalize_place(text_col) == F.col("indexed_text"),
            "left",
        )
        .withColumns(resolved_cols)
        .drop(*lookup.columns)
    )


def resolve_requests(
    requests: DataFrame, place_index: DataFrame, zones: DataFrame
) -> DataFrame:
    """Return the matched zone and match kind, with one row per request and non-null place field."""
    place_texts = requests.unpivot(
        "request_id", list(PLACE_FIELDS), "field", "text"
    ).dropna(subset="text")
    resolved = with_zone_name(
        with_location(place_texts, place_index, "text"), zones, "matched_zone"
    )
    return resolved.select(
        "request_id", "field", "locationid", "matched_zone", "match_kind"
    )


def rank_unresolved_texts(requests: DataFrame, place_index: DataFrame) -> DataFrame:
    """Rank the non-blank place texts that match no zone by frequency."""
    texts = F.array(*(normalize_place(field) for field in PLACE_FIELDS))
    is_first_in_request = (
        F.array_position("texts", F.col("place_text")) == F.col("position") + 1
    )
    usage = (
        requests.select("requested_at", texts.alias("texts"))
        .select("*", F.posexplode("texts").alias("position", "place_text"))
        .filter(F.col("place_text") != "")
        .join(
            broadcast_if_small(place_index.select("place_text")),
            "place_text",
            "left_anti",
        )
        .groupBy("place_text")
        .agg(
            F.count("*").alias("uses"),
            F.count_if(is_first_in_request).alias("requests"),
            F.max("requested_at").alias("last_seen"),
        )
    )
    usage = materialize(usage, "unresolved-places")
    ranks = materialize(_rank_usage_counts(usage), "use-ranks")
    return usage.join(broadcast_if_small(ranks), "uses").select(
        *usage.columns, "use_rank"
    )


def audit_lookup(
    zones: DataFrame, aliases: DataFrame, raw_trips: DataFrame
) -> DataFrame:
    """Report per zone how many zones share its name, whether the name resolves to it, and its raw pickups."""
    require_unique_ids(zones)
    pickups = raw_trips.groupBy(F.col("pulocationid").alias("locationid")).agg(
        F.count("*").alias("pickups")
    )
    same_name_count = F.count("zone_name").over(
        Window.partitionBy(F.lower("zone_name"))
    )
    return (
        with_location(
            zones, build_place_index(zones, aliases), "zone_name", "resolved_id"
        )
        .join(pickups, "locationid", "left")
        .select(
            "locationid",
            "zone_name",
            same_name_count.alias("same_name_zones"),
            "resolved_id",
            (F.col("resolved_id") == F.col("locationid")).alias("is_reachable"),
            F.coalesce("pickups", F.lit(0)).alias("pickups"),
        )
    )


def _rank_usage_counts(usage: DataFrame) -> DataFrame:
    """Rank each usage count as one plus the number of texts with a higher count.

    Ranks are computed from a histogram of the counts to avoid sorting the texts. The histogram is
    partitioned into bands by bit length, and each band is offset by the total of all higher bands.
    """
    histogram = (
        usage.groupBy("uses")
        .agg(F.count("*").alias("texts"))
        .withColumn("band", F.length(F.bin("uses")))
    )
    band_offsets = (
        histogram.select(
            F.explode(F.sequence(F.lit(0), F.col("band") - 1)).alias("band"), "texts"
        )
        .groupBy("band")
        .agg(F.sum("texts").alias("texts"))
    )
    running_total = F.sum("texts").over(
        Window.partitionBy("band").orderBy(F.desc_nulls_first("uses"))
    )
    return (
        histogram.unionByName(band_offsets, allowMissingColumns=True)
        .select("uses", (running_total - F.col("texts") + 1).alias("use_rank"))
        .dropna(subset="uses")
    )

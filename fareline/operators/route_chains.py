"""Estimate distances for zone pairs with no trip history using shortest paths over observed routes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.operators.routes import DEFAULT_MILES, ROUTE_KEYS
from fareline.sources.workspace import broadcast_if_small, materialize

# Upper bound on the relative floating-point error from summing the same edges in a different order.
RELATIVE_TOLERANCE = 1e-13


def build_distance_matrix(routes: DataFrame, zones: DataFrame) -> DataFrame:
    """Return a distance for every ordered pair of distinct zones in the lookup.

    An observed pair keeps its mean distance, even if a shorter path exists. Any other pair gets the
    shortest path over observed routes, or the default if there is none. The output size, and all
    work after computing the route means, scale with the number of zones rather than trips.
    """
    edges = materialize(_build_edges(routes, zones), "route-legs")
    shortest_paths = compute_shortest_paths(edges).withColumnRenamed(
        "length", "chained"
    )
    distance_source = (
        F.when(F.col("length").isNotNull(), "history")
        .when(F.col("chained").isNotNull(), "chain")
        .otherwise("default")
    )
    return (
        _build_zone_pairs(zones)
        .join(edges, ROUTE_KEYS, "left")
        .join(shortest_paths, ROUTE_KEYS, "left")
        .select(
            *ROUTE_KEYS,
            F.coalesce("length", "chained", F.lit(DEFAULT_MILES)).alias("distance"),
            distance_source.alias("distance_source"),
        )
    )


def compute_shortest_paths(edges: DataFrame) -> DataFrame:
    """Compute the shortest path ``length`` for all pairs of locations connected by directed edges.

    Each iteration extends the newly improved paths by all known paths, roughly doubling the number
    of hops covered, until convergence. Each iteration is materialized to shared storage, so a lost
    executor causes at most one iteration to be recomputed.
    """
    paths = edges.withColumn("improved", F.lit(True))
    while not paths.filter("improved").isEmpty():
        paths = materialize(_relax_paths(paths), "route-chains")
    return paths.drop("improved")


def _relax_paths(paths: DataFrame) -> DataFrame:
    # The join fans out a small input, so repartition first to spread the work across the cluster.
    num_partitions = paths.sparkSession.sparkContext.defaultParallelism
    prefixes = paths.filter("improved").select(
        "pulocationid", F.col("dolocationid").alias("via"), "length"
    )
    suffixes = paths.select(
        F.col("pulocationid").alias("via"),
        "dolocationid",
        F.col("length").alias("rest"),
    )
    candidates = (
        prefixes.repartition(num_partitions, "pulocationid")
        .join(broadcast_if_small(suffixes), "via")
        .filter(F.col("pulocationid") != F.col("dolocationid"))
        .select(*ROUTE_KEYS, (F.col("length") + F.col("rest")).alias("offered"))
    )
    current_len = F.min("length")
    candidate_len = F.min("offered")
    is_improved = current_len.isNull() | (
        candidate_len < current_len * (1 - RELATIVE_TOLERANCE)
    ).eqNullSafe(True)
    return (
        paths.unionByName(candidates, allowMissingColumns=True)
        .groupBy(*ROUTE_KEYS)
        .agg(
            F.least(current_len, candidate_len).alias("length"),
            is_improved.alias("improved"),
        )
    )


def _build_edges(routes: DataFrame, zones: DataFrame) -> DataFrame:
    edges = routes.filter(F.col("pulocationid") != F.col("dolocationid"))
    for key in ROUTE_KEYS:
        edges = edges.join(
            broadcast_if_small(zones.select(F.col("locationid").alias(key))),
            key,
            "left_semi",
        )
    return edges.select(*ROUTE_KEYS, F.col("avg_distance").alias("length"))


def _build_zone_pairs(zones: DataFrame) -> DataFrame:
    location_ids = zones.agg(F.collect_set("locationid")).scalar()
    return (
        zones.select(
            F.col("locationid").alias("pulocationid"),
            location_ids.alias("destinations"),
        )
        .select("pulocationid", F.explode("destinations").alias("dolocationid"))
        .filter(F.col("pulocationid") != F.col("dolocationid"))
    )

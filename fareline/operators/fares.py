"""Fare reports by pickup location and time of day."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareline.functions.labels import time_bin_conditions
from fareline.functions.measures import to_millionths
from fareline.operators.trips import join_boroughs, with_fare_deviation
from fareline.sources.workspace import materialize_sketches

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# A quantile's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 2000

# Number of trip ID hash buckets per top-N rank; more buckets give a tighter cutoff.
BUCKETS_PER_RANK = 16


def mean_fare_by_location(raw_trips: DataFrame) -> DataFrame:
    """Compute the mean total fare per pickup location ID from raw, uncleaned trips."""
    trips_with_location = raw_trips.filter(F.col("pulocationid").isNotNull())
    return trips_with_location.groupBy("pulocationid").agg(
        F.avg("total_amount").alias("avg_fare")
    )


def mean_fare_by_borough(zoned: DataFrame) -> DataFrame:
    """Compute the mean total fare per pickup borough. Unknown boroughs are grouped under null."""
    return zoned.groupBy("pu_borough").agg(F.avg("total_amount").alias("avg_fare"))


def fare_volatility(zoned: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute the deviation of total fares from the borough mean, for rush hour and off-peak trips."""
    return (
        with_fare_deviation(_filter_non_null_totals(zoned), zones)
        .groupBy("pu_borough", "time_bin")
        .agg(
            F.count("*").alias("trips"),
            F.avg("total_amount").alias("avg_fare"),
            F.max("borough_avg_fare").alias("borough_avg_fare"),
            F.avg(F.abs("fare_deviation")).alias("mean_abs_deviation"),
            F.sqrt(F.avg(F.pow("fare_deviation", 2))).alias("rms_deviation"),
        )
    )


def top_deviations(zoned: DataFrame, zones: DataFrame, top_n: int = 20) -> DataFrame:
    """Return each borough's ``top_n`` most expensive trips, keeping the highest total per borough and trip ID.

    The pass that computes the borough means also finds the maximum total in each trip ID hash bucket.
    Buckets are disjoint, so at least N trips have a total at or above the Nth highest bucket maximum.
    Only trips that meet this cutoff are shuffled, and the result is still exact.
    """
    trips_with_fare = _filter_non_null_totals(zoned)
    bucket_stats = trips_with_fare.groupBy(
        "pu_borough", F.pmod(F.xxhash64("trip_id"), F.lit(top_n * BUCKETS_PER_RANK))
    ).agg(
        F.count("*").alias("trips"),
        F.sum("total_amount").alias("amount"),
        F.max("total_amount").alias("highest"),
    )
    borough_stats = bucket_stats.groupBy("pu_borough").agg(
        (F.sum("amount") / F.sum("trips")).alias("borough_avg_fare"),
        F.get(F.sort_array(F.collect_list("highest"), asc=False), top_n - 1).alias(
            "cut_off"
        ),
    )
    rank_window = Window.partitionBy("pu_borough").orderBy(
        F.desc("total_amount"), "trip_id"
    )
    return (
        join_boroughs(trips_with_fare, borough_stats, zones)
        .filter(F.col("cut_off").isNull() | (F.col("total_amount") >= F.col("cut_off")))
        .groupBy("pu_borough", "trip_id")
        .agg(
            F.max("total_amount").alias("total_amount"),
            F.max("borough_avg_fare").alias("borough_avg_fare"),
        )
        .select(
            "pu_borough",
            F.row_number().over(rank_window).alias("position"),
            "trip_id",
            "total_amount",
            "borough_avg_fare",
            (F.col("total_amount") - F.col("borough_avg_fare")).alias("fare_deviation"),
        )
        .filter(F.col("position") <= top_n)
    )


def rush_premium(zoned: DataFrame) -> DataFrame:
    """Compare the rush hour and off-peak fare per mile for each pickup zone."""
    conditions = time_bin_conditions()
    amount = to_millionths("total_amount")
    miles = to_millionths("trip_distance")
    trip_counts = [
        F.count_if(condition).alias(f"{name}_trips")
        for name, condition in conditions.items()
    ]
    fares_per_mile = [
        F.try_divide(
            F.sum(F.when(condition, amount)), F.sum(F.when(condition, miles))
        ).alias(f"{name}_per_mile")
        for name, condition in conditions.items()
    ]
    return (
        _filter_non_null_totals(zoned)
        .groupBy("pu_zone")
        .agg(*trip_counts, *fares_per_mile)
        .withColumn("premium_ratio", F.try_divide("rush_per_mile", "off_peak_per_mile"))
    )


def fare_quantiles(zoned: DataFrame) -> DataFrame:
    """Compute approximate total fare quantiles per pickup zone and time bin, using mergeable sketches."""
    sketch = F.percentile_approx(
        "total_amount", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    grouped = _filter_non_null_totals(zoned).groupBy("pu_zone", "time_bin")
    quantiles_df = grouped.agg(F.count("*").alias("trips"), sketch.alias("quantiles"))
    quantile_cols = {
        name: F.col("quantiles")[index] for index, name in enumerate(QUANTILES)
    }
    return (
        materialize_sketches(quantiles_df, "fare-quantiles")
        .withColumns(quantile_cols)
        .drop("quantiles")
    )


def _filter_non_null_totals(trips: DataFrame) -> DataFrame:
    # Drop the borough means and deviations stored with the cleaned trips, since these reports recompute them.
    return trips.filter(F.col("total_amount").isNotNull()).drop(
        "borough_avg_fare", "fare_deviation"
    )

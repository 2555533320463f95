"""Trip statistics per route, an ordered pair of pickup and drop-off locations.

*History* is the trip data used by the fare tools: charged trips, each counted once per weather
report for its pickup date. The ``weight`` column holds the number of such records a row represents.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareline.functions.labels import has_route, month_of
from fareline.functions.measures import mean_from_millionths, to_millionths
from fareline.operators.sampling import TEST, with_stable_split
from fareline.operators.weather import daily_means, join_on_date
from fareline.sources import schemas
from fareline.sources.tables import literal_table
from fareline.sources.workspace import broadcast_if_small, materialize_sketches

ROUTE_KEYS = ["pulocationid", "dolocationid"]

# Fallback distance for routes with no trip history.
DEFAULT_MILES = 5.0

# 2^14 HyperLogLog registers estimate distinct routes with a standard error below 1%.
SKETCH_BITS = 14


def build_history_from_pairs(trip_reports: DataFrame) -> DataFrame:
    """Build history from trips joined to weather reports, such as the integrated table."""
    return trip_reports.dropna(subset=["total_amount", "trip_distance"]).withColumn(
        "weight", F.lit(1)
    )


def build_weighted_history(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Build history without weather readings: one row per trip, weighted by its date's report count."""
    weights = daily_means(weather).select(
        "weather_date", F.col("weather_rows").alias("weight")
    )
    return join_on_date(trips.filter(F.col("total_amount").isNotNull()), weights)


def aggregate_route_totals(history: DataFrame, *extra_keys: str) -> DataFrame:
    """Compute the weighted row count and total ``miles``, in millionths, by route and ``extra_keys``."""
    return (
        history.filter(has_route())
        .groupBy(*extra_keys, *ROUTE_KEYS)
        .agg(
            F.sum("weight").alias("history_rows"),
            F.sum(to_millionths("trip_distance") * F.col("weight")).alias("miles"),
        )
    )


def route_distances(history: DataFrame) -> DataFrame:
    """Compute the mean distance of each observed route, used as a fallback for quotes."""
    avg_distance = mean_from_millionths(F.col("miles"), F.col("history_rows"))
    return aggregate_route_totals(history).select(
        *ROUTE_KEYS, "history_rows", avg_distance.alias("avg_distance")
    )


def with_route_mean(df: DataFrame, routes: DataFrame) -> DataFrame:
    """Add ``avg_distance`` from a materialized route distance table; null for unmatched routes."""
    return df.join(
        broadcast_if_small(routes.select(*ROUTE_KEYS, "avg_distance")),
        ROUTE_KEYS,
        "left",
    )


def backtest_distances(history: DataFrame) -> DataFrame:
    """Evaluate the distance estimates used for quotes against actual distances in the test set.

    A single scan pre-aggregates each route to one row for its training trips and one row per
    distinct test distance, keeping window partitions small even for the busiest route.
    """
    route_totals = aggregate_route_totals(
        with_stable_split(history).withColumn(
            "driven", F.when(F.col("split") == TEST, F.col("trip_distance"))
        ),
        "driven",
    )
    row_count = F.col("history_rows")
    error = F.col("error")
    training_mean = F.when(
        F.col("driven").isNull(), mean_from_millionths(F.col("miles"), row_count)
    )
    distance_source = F.when(F.col("assumed").isNull(), "default").otherwise("history")
    return (
        route_totals.withColumn(
            "assumed", F.max(training_mean).over(Window.partitionBy(*ROUTE_KEYS))
        )
        .filter(F.col("driven").isNotNull())
        .withColumn(
            "error", F.coalesce("assumed", F.lit(DEFAULT_MILES)) - F.col("driven")
        )
        .groupBy(distance_source.alias("distance_source"))
        .agg(
            F.sum(row_count).alias("test_rows"),
            F.count_distinct(*ROUTE_KEYS).alias("routes"),
            (F.sum(row_count * error) / F.sum(row_count)).alias("mean_error"),
            (F.sum(row_count * F.abs(error)) / F.sum(row_count)).alias(
                "mean_abs_error"
            ),
            F.sqrt(F.sum(row_count * error * error) / F.sum(row_count)).alias("rmse"),
        )
    )


def cheapest_observed_hours(trips: DataFrame) -> DataFrame:
    """Find each route's cheapest hour of day by mean total amount, breaking ties by earliest hour."""
    hourly_prices = (
        trips.filter(has_route() & (F.col("total_amount") > 0))
        .groupBy(*ROUTE_KEYS, "hour")
        .agg(
            F.count("hour").alias("trips"),
            F.sum(to_millionths("total_amount")).alias("amount"),
        )
        .filter(F.col("trips") > 0)
        # Sum exactly and divide once, so hours with the same decimal mean get the same double.
        .withColumn("price", mean_from_millionths(F.col("amount"), F.col("trips")))
    )
    cheapest = F.min(F.struct("price", "hour", "trips"))
    return hourly_prices.groupBy(*ROUTE_KEYS).agg(
        F.count("*").cast("int").alias("hours_observed"),
        cheapest["hour"].alias("cheapest_hour"),
        cheapest["trips"].alias("cheapest_hour_trips"),
        cheapest["price"].alias("cheapest_price"),
        F.max("price").alias("dearest_price"),
    )


def busiest_routes(valid_trips: DataFrame, share_denominator: int = 1000) -> DataFrame:
    """Return the routes that account for at least ``1 / share_denominator`` of all trips.

    Partial aggregation emits one counter per route per task, which costs no more than a
    frequent-items sketch of the same accuracy, so exact counts are used.
    """
    counts = (
        valid_trips.filter(has_route())
        .groupBy(*ROUTE_KEYS)
        .agg(F.count("*").alias("approx_trips"))
    )
    with_total = counts.withColumn(
        "total_trips", counts.agg(F.sum("approx_trips")).scalar()
    )
    return with_total.filter(
        F.col("approx_trips") * share_denominator >= F.col("total_trips")
    )


def estimate_distinct_routes(trips: DataFrame) -> DataFrame:
    """Count trips and estimate distinct routes per day, per month and overall.

    HyperLogLog sketches are built once per day, then merged for the monthly and overall estimates.
    """
    daily_sketches = (
        trips.filter(has_route())
        .groupBy("join_date")
        .agg(
            F.count("join_date").alias("trips"),
            F.hll_sketch_agg(F.xxhash64(*ROUTE_KEYS), SKETCH_BITS).alias("sketch"),
        )
        .filter(F.col("trips") > 0)
    )
    starts = {
        "day": F.col("join_date"),
        "month": month_of("join_date"),
        "all": F.lit(None).cast("date"),
    }
    periods = [
        F.struct(F.lit(name).alias("period"), start.alias("period_start"))
        for name, start in starts.items()
    ]
    # Ensure the overall row exists even when there are no trips.
    overall = literal_table(
        trips.sparkSession,
        [("all", 0)],
        schemas.schema(period=schemas.STRING, trips=schemas.BIGINT),
    )
    return (
        materialize_sketches(daily_sketches, "route-sketches")
        .select(F.inline(F.array(*periods)), "trips", "sketch")
        .unionByName(overall, allowMissingColumns=True)
        .groupBy("period", "period_start")
        .agg(
            F.sum("trips").alias("trips"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_routes"),
        )
    )

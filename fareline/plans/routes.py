"""Queries on route distances, prices and trip volume."""

from pyspark.sql import DataFrame, SparkSession

from fareline.operators import routes
from fareline.operators.route_chains import build_distance_matrix
from fareline.operators.sampling import SEED
from fareline.operators.trips import build_timed_trips, filter_valid_trips
from fareline.operators.weather import join_weather_reports
from fareline.plans.sql_views import build_statement
from fareline.sources.tables import DataFolder


def route_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean trip distance per route, used as the fallback distance for quotes."""
    return routes.route_distances(_history(DataFolder(spark, data_dir)))


ROUTE_DISTANCES_SQL = build_statement("SELECT * FROM route_means")


def sampled_route_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate route distances from a 50% Bernoulli sample of the route history."""
    data = DataFolder(spark, data_dir)
    history_df = routes.build_history_from_pairs(
        join_weather_reports(build_timed_trips(data.trips), data.weather)
    )
    return routes.route_distances(history_df.sample(0.5, SEED)).withColumnRenamed(
        "history_rows", "sample_rows"
    )


def route_distance_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the distance estimates used for quotes against actual distances in the test set."""
    return routes.backtest_distances(_history(DataFolder(spark, data_dir)))


ROUTE_DISTANCE_BACKTEST_SQL = build_statement("""
    SELECT if(learned IS NULL, 'default', 'history') AS distance_source, count(*) AS test_rows,
        count(DISTINCT (pulocationid, dolocationid)) AS routes, avg(miss) AS mean_error,
        avg(abs(miss)) AS mean_abs_error, sqrt(avg(miss * miss)) AS rmse
    FROM (
        SELECT *, coalesce(learned, 5) - trip_distance AS miss
        FROM route_history LEFT JOIN (
            SELECT pulocationid, dolocationid, avg(trip_distance) AS learned
            FROM route_history WHERE bucket < 80 GROUP BY ALL
        ) USING (pulocationid, dolocationid)
        WHERE bucket >= 80
    )
    GROUP BY 1
""")


def route_distance_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone pair's observed distance, falling back to the shortest path and then the default."""
    data = DataFolder(spark, data_dir)
    return build_distance_matrix(routes.route_distances(_history(data)), data.zones)


def route_cheapest_observed_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each route's cheapest hour by mean total amount paid, to validate travel-time recommendations."""
    return routes.cheapest_observed_hours(
        build_timed_trips(DataFolder(spark, data_dir).trips)
    )


ROUTE_CHEAPEST_OBSERVED_HOUR_SQL = build_statement("""
    WITH prices AS (
        SELECT pulocationid, dolocationid, hour, count(*) AS n, sum(total_amount::DECIMAL(28, 12)) AS paid
        FROM valid_trips
        WHERE total_amount > 0 AND hour IS NOT NULL AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL
        GROUP BY ALL
    )
    SELECT pulocationid, dolocationid, count(*)::INTEGER AS hours_observed, a.hour AS cheapest_hour,
        a.n AS cheapest_hour_trips, a.paid / a.n AS cheapest_price, max(b.paid / b.n) AS dearest_price
    FROM prices a JOIN prices b USING (pulocationid, dolocationid)
    GROUP BY pulocationid, dolocationid, a.hour, a.n, a.paid
    HAVING bool_and((a.paid * b.n, a.hour) <= (b.paid * a.n, b.hour))
""")


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct route count per day, per month and overall."""
    return routes.estimate_distinct_routes(
        build_timed_trips(DataFolder(spark, data_dir).trips)
    )


def approx_busiest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routes that account for at least 0.1% of all trips."""
    return routes.busiest_routes(filter_valid_trips(DataFolder(spark, data_dir).trips))


APPROX_BUSIEST_ROUTES_SQL = build_statement("""
    SELECT pulocationid, dolocationid, count(*) AS approx_trips,
        (sum(count(*)) OVER ())::BIGINT AS total_trips
    FROM valid_trips WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
    GROUP BY pulocationid, dolocationid
    QUALIFY approx_trips * 1000 >= total_trips
""")


def _history(data: DataFolder) -> DataFrame:
    return routes.build_weighted_history(build_timed_trips(data.trips), data.weather)

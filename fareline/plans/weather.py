"""Queries on the weather and its effect on trips."""

from pyspark.sql import DataFrame, SparkSession

from fareline.jobs.cleaning import clean_trips
from fareline.jobs.integration import integrate_weather
from fareline.operators import insights, weather, weather_effects
from fareline.operators.trips import build_timed_trips, with_zone
from fareline.plans.sql_views import build_statement, two_decimal_mean_sql
from fareline.sources.tables import DataFolder
from fareline.sources.warehouse import Warehouse
from fareline.sources.workspace import new_work_dir


def load_weather_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse station readings as numbers, impute missing values and add rain, temperature and snow categories."""
    return weather.classify_readings(DataFolder(spark, data_dir).weather)


LOAD_WEATHER_READINGS_SQL = build_statement("""
    SELECT station, weather_date, coalesce(r.tavg, 0) AS tavg, coalesce(r.prcp, 0) AS prcp,
        coalesce(r.snow, 0) AS snow,
        (r.tavg IS NULL)::INTEGER + (r.prcp IS NULL)::INTEGER + (r.snow IS NULL)::INTEGER AS filled_readings,
        if(r.prcp > 0.1, 'Rainy', 'Clear') AS condition,
        coalesce(trunc(r.tavg / 10)::INTEGER * 10, 0) AS temp_bin, coalesce(r.snow > 0, false) AS is_snowy
    FROM raw_readings r
""")


def weather_integration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run cleaning and the weather join, returning one row per valid trip and weather report for its pickup date."""
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse(new_work_dir(spark, "integration"))
    clean_trips(spark, data.path("taxi_trips"), data.path("taxi_zones"), warehouse)
    return integrate_weather(spark, data.path("daily_weather"), warehouse)


WEATHER_INTEGRATION_JOB_SQL = build_statement("""
    SELECT trip_id, trip_distance, passenger_count, hour, day_of_week, tavg, prcp, snow, total_amount,
        pulocationid, dolocationid, pu_zone
    FROM trip_pairs
""")


def weather_join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the weather join drops, preserves or fans out each date's trips."""
    return weather.join_coverage(*_load_trips_and_weather(spark, data_dir))


WEATHER_JOIN_COVERAGE_SQL = build_statement("""
    SELECT join_date, count(trip_id) AS trips, count(station) AS weather_rows,
        count(DISTINCT station) AS stations, trips * weather_rows AS joined_rows,
        CASE WHEN trips = 0 THEN 'no_trips' WHEN weather_rows = 0 THEN 'dropped'
            WHEN weather_rows = 1 THEN 'kept' ELSE 'multiplied' END AS effect
    FROM (
        SELECT join_date, trip_id, NULL AS station FROM valid_trips
        UNION ALL SELECT weather_date, NULL, station FROM daily_weather
    )
    WHERE join_date IS NOT NULL
    GROUP BY join_date
""")


def trips_with_daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join trips to their pickup date's readings, averaged across stations to give one row per trip."""
    joined_df = weather.with_daily_weather(*_load_trips_and_weather(spark, data_dir))
    return joined_df.select(
        "trip_id",
        "join_date",
        "trip_distance",
        "total_amount",
        "weather_rows",
        *weather.MEASURES,
    )


TRIPS_WITH_DAILY_WEATHER_SQL = build_statement("""
    SELECT trip_id, join_date, trip_distance, total_amount, weather_rows,
        coalesce(tavg, 0) AS tavg, coalesce(prcp, 0) AS prcp, coalesce(snow, 0) AS snow
    FROM valid_trips JOIN weather_days ON weather_date = join_date
""")


def rain_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trip-weather pair count, mean distance and mean total fare for rainy and clear weather."""
    return insights.rain_impact(_load_trip_weather_totals(spark, data_dir))


RAIN_IMPACT_SQL = build_statement(f"""
    SELECT condition, count(*) AS total_trips, {two_decimal_mean_sql("trip_distance")} AS avg_distance,
        {two_decimal_mean_sql("total_amount")} AS avg_fare
    FROM trip_pairs GROUP BY condition
""")


def temperature_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trip-weather pair count and mean total fare per ten-degree bin, coldest first."""
    return insights.temperature_demand(_load_trip_weather_totals(spark, data_dir))


TEMPERATURE_DEMAND_SQL = build_statement(f"""
    SELECT temp_bin, count(*) AS trip_count, {two_decimal_mean_sql("total_amount")} AS avg_fare
    FROM trip_pairs GROUP BY temp_bin ORDER BY temp_bin
""")


def snow_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean total fare and count of trip-weather pairs with snowfall."""
    return insights.snow_impact(_load_trip_weather_totals(spark, data_dir))


SNOW_IMPACT_SQL = build_statement("""
    SELECT avg(total_amount) AS avg_fare_snowy_day, count(*) AS snow_trips FROM trip_pairs WHERE snow > 0
""")


def weather_impact_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weather tool's metrics: rain's effect on trip distance and the peak-demand temperature bin."""
    return insights.weather_stats(_load_trip_weather_totals(spark, data_dir))


WEATHER_IMPACT_STATS_SQL = build_statement("""
    WITH peak AS (SELECT temp_bin, count(*) AS n FROM trip_pairs GROUP BY 1 ORDER BY n DESC, temp_bin LIMIT 1)
    SELECT avg(trip_distance) FILTER (prcp > 0.1) AS rainy_avg_distance,
        avg(trip_distance) FILTER (prcp <= 0.1) AS clear_avg_distance,
        100 * (rainy_avg_distance - clear_avg_distance) / clear_avg_distance AS distance_change_pct,
        (SELECT temp_bin FROM peak) AS peak_temp_bin, (SELECT n FROM peak) AS peak_trips
    FROM trip_pairs
""")


def rain_impact_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare trips per day, mean distance and mean total fare on rainy and clear days per pickup borough."""
    data = DataFolder(spark, data_dir)
    return weather_effects.rain_impact_by_borough(
        with_zone(build_timed_trips(data.trips), data.zones), data.weather
    )


RAIN_IMPACT_BY_BOROUGH_SQL = build_statement("""
    SELECT pu_borough, condition, days, count(*) AS trips, count(*) / days AS trips_per_day,
        avg(trip_distance) AS avg_distance, avg(total_amount) AS avg_fare
    FROM zoned_trips
    JOIN (SELECT *, count(*) OVER (PARTITION BY condition) AS days FROM weather_days)
        ON weather_date = join_date
    GROUP BY pu_borough, condition, days
""")


def trips_per_day_by_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trips per day by temperature bin, so that common temperatures are not mistaken for high demand."""
    return weather_effects.daily_demand_by_temperature(
        *_load_trips_and_weather(spark, data_dir)
    )


TRIPS_PER_DAY_BY_TEMPERATURE_SQL = build_statement("""
    SELECT trunc(round(tavg, 6) / 10)::INTEGER * 10 AS temp_bin, count(*) AS days, sum(n)::BIGINT AS trips,
        avg(n) AS trips_per_day, min(n) AS min_daily_trips, max(n) AS max_daily_trips
    FROM (
        SELECT weather_date, tavg, count(trip_id) AS n
        FROM weather_days LEFT JOIN valid_trips ON join_date = weather_date GROUP BY ALL
    )
    GROUP BY ALL
""")


def demand_weather_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each pickup location's daily trip count with temperature, rain and snow."""
    return weather_effects.demand_correlation(*_load_trips_and_weather(spark, data_dir))


DEMAND_WEATHER_CORRELATION_SQL = build_statement("""
    SELECT pulocationid, measure, count(x) AS days, coalesce(sum(y), 0)::BIGINT AS trips,
        if(max(x) - min(x) > 1e-9 AND min(y) < max(y), corr(y, x), NULL) AS correlation,
        if(max(x) - min(x) > 1e-9, regr_slope(y, x), NULL) AS slope
    FROM (
        SELECT l.pulocationid, measure, weather_date, x, count(trip_id) AS y
        FROM (
            SELECT DISTINCT pulocationid, unnest(['tavg', 'prcp', 'snow']) AS measure
            FROM valid_trips WHERE pulocationid IS NOT NULL
        ) l
        LEFT JOIN (FROM weather_days UNPIVOT (x FOR measure IN (tavg, prcp, snow))) USING (measure)
        LEFT JOIN valid_trips t ON t.pulocationid = l.pulocationid AND join_date = weather_date
        GROUP BY ALL
    )
    GROUP BY ALL
""")


def route_rain_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the observed rain premium per route, for comparison with the models' predicted rain effect."""
    return weather_effects.route_rain_premium(*_load_trips_and_weather(spark, data_dir))


ROUTE_RAIN_PREMIUM_SQL = build_statement("""
    SELECT pulocationid, dolocationid,
        count(*) FILTER (condition = 'Rainy') AS rainy_trips,
        count(*) FILTER (condition = 'Clear') AS clear_trips,
        avg(total_amount) FILTER (condition = 'Rainy') AS rainy_avg_fare,
        avg(total_amount) FILTER (condition = 'Clear') AS clear_avg_fare,
        rainy_avg_fare / clear_avg_fare AS premium_ratio
    FROM valid_trips JOIN weather_days ON weather_date = join_date
    WHERE total_amount > 0 AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL
    GROUP BY pulocationid, dolocationid
    HAVING rainy_trips > 0 AND clear_trips > 0
""")


def weather_trip_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean trip duration and speed per pickup hour on snowy, rainy and clear days."""
    return weather_effects.speeds_by_weather(*_load_trips_and_weather(spark, data_dir))


WEATHER_TRIP_SPEEDS_SQL = build_statement("""
    SELECT if(round(snow, 6) > 0, 'Snowy', condition) AS condition, hour, count(*) AS trips,
        avg(seconds / 60) AS avg_minutes, 3600 * sum(trip_distance) / sum(seconds) AS mph
    FROM valid_trips JOIN weather_days ON weather_date = join_date
    WHERE seconds BETWEEN 1 AND 10800
    GROUP BY 1, 2
""")


def _load_trips_and_weather(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    data = DataFolder(spark, data_dir)
    return build_timed_trips(data.trips), data.weather


def _load_trip_weather_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.aggregate_trip_weather_totals(
        *_load_trips_and_weather(spark, data_dir)
    )

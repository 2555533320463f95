"""Baseline model queries used to benchmark the fare models."""

from pyspark.sql import DataFrame, SparkSession

from fareline.models import baselines
from fareline.plans.features import split_trips
from fareline.plans.sql_views import build_statement
from fareline.sources.tables import DataFolder


def _linear_regression_sql(train_filter: str, eval_filter: str) -> str:
    return f"""
        WITH line AS (
            SELECT count(*) AS fit_rows, count(DISTINCT trip_distance) > 1 AS is_defined,
                if(is_defined, regr_slope(total_amount, trip_distance), NULL) AS slope,
                if(is_defined, regr_intercept(total_amount, trip_distance), NULL) AS intercept
            FROM trip_model_rows WHERE {train_filter}
        ), errors AS (
            SELECT count(*) AS measured_rows, nullif(var_pop(total_amount), 0) AS variance,
                avg((total_amount - (SELECT intercept FROM line)
                    - (SELECT slope FROM line) * trip_distance) ** 2) AS mse
            FROM trip_model_rows WHERE {eval_filter}
        )
        SELECT * FROM line POSITIONAL JOIN errors
    """


def distance_fare_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of total amount on trip distance and evaluate it on the test set."""
    return baselines.distance_tariff(split_trips(DataFolder(spark, data_dir)))


DISTANCE_FARE_REGRESSION_SQL = build_statement(f"""
    SELECT fit_rows AS train_rows, measured_rows AS test_rows, slope, intercept, sqrt(mse) AS rmse,
        1 - mse / variance AS r2
    FROM ({_linear_regression_sql("bucket < 80", "bucket >= 80")})
""")


def distance_fare_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two-fold cross-validation of the distance regression on the training set."""
    return baselines.cross_validated_tariff(split_trips(DataFolder(spark, data_dir)))


_EVEN_FOLD = "bucket < 80 AND bucket % 2 = 0"
_ODD_FOLD = "bucket < 80 AND bucket % 2 = 1"

DISTANCE_FARE_CROSS_VALIDATION_SQL = build_statement(f"""
    SELECT fold, fit_rows, measured_rows AS validation_rows, slope, intercept, sqrt(mse) AS rmse,
        if(count(mse) OVER () = 2, avg(sqrt(mse)) OVER (), NULL) AS cv_rmse
    FROM (
        SELECT 0 AS fold, * FROM ({_linear_regression_sql(_ODD_FOLD, _EVEN_FOLD)})
        UNION ALL SELECT 1, * FROM ({_linear_regression_sql(_EVEN_FOLD, _ODD_FOLD)})
    )
""")


def mean_fare_baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the overall, pickup borough and pickup zone mean baselines on the test set."""
    return baselines.mean_baselines(split_trips(DataFolder(spark, data_dir)))


MEAN_FARE_BASELINE_METRICS_SQL = build_statement("""
    WITH predictions AS (
        SELECT split, total_amount, avg(learned) OVER () AS overall,
            coalesce(avg(learned) OVER (PARTITION BY pu_borough), overall) AS borough,
            coalesce(avg(learned) OVER (PARTITION BY pu_zone), overall) AS zone
        FROM (SELECT *, if(split = 'train', total_amount, NULL) AS learned FROM trip_model_rows)
    )
    SELECT baseline, count(total_amount) AS test_rows, sqrt(avg((total_amount - predicted) ** 2)) AS rmse,
        1 - rmse * rmse / nullif(var_pop(total_amount), 0) AS r2
    FROM (SELECT unnest(['overall', 'borough', 'zone']) AS baseline)
    LEFT JOIN (
        FROM predictions UNPIVOT INCLUDE NULLS (predicted FOR baseline IN (overall, borough, zone))
        WHERE split = 'test'
    ) USING (baseline)
    GROUP BY baseline
""")

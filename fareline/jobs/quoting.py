"""Build the artifacts used by the fare tools: quote models, route distances and the price grid."""

from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from fareline.concurrency import run_concurrently
from fareline.jobs.integration import read_integrated
from fareline.models.quote_training import (
    QUOTE_FEATURES,
    fit_quote_model,
    prepare_quote_model_rows,
)
from fareline.models.quotes import WEATHER, price_grid
from fareline.models.training import score
from fareline.operators.routes import build_history_from_pairs, route_distances
from fareline.operators.sampling import exact_sample
from fareline.sources import schemas
from fareline.sources.schemas import BIGINT, DOUBLE, INT, STRING
from fareline.sources.sinks import load_model, read_output, save_model, write_table
from fareline.sources.tables import literal_table
from fareline.sources.warehouse import Warehouse

BUILD_REPORT_SCHEMA = schemas.schema(
    model=STRING,
    feature_count=INT,
    train_rows=BIGINT,
    routes=BIGINT,
    train_rmse=DOUBLE,
    train_r2=DOUBLE,
)


def build_quote_models(
    spark: SparkSession, warehouse: Warehouse, fraction: float = 1.0
) -> DataFrame:
    """Build and save both quote models and the route distances from the integrated table; return training metrics.

    Models are trained on a random ``fraction`` of the rows (all by default). Route distances always use all rows.
    """
    integrated_df = read_integrated(spark, warehouse)
    history = build_history_from_pairs(
        integrated_df if fraction == 1 else exact_sample(integrated_df, fraction)
    )
    route_count = publish_route_distances(
        build_history_from_pairs(integrated_df), warehouse
    ).count()

    def train_and_evaluate(name: str) -> tuple:
        metrics = score(
            publish_quote_model(history, name, warehouse),
            prepare_quote_model_rows(history, name),
        )
        return (
            name,
            len(QUOTE_FEATURES[name].numbers),
            metrics.rows,
            route_count,
            metrics.rmse,
            metrics.r2,
        )

    report_rows = run_concurrently(
        spark, [partial(train_and_evaluate, name) for name in QUOTE_FEATURES]
    )
    return literal_table(spark, report_rows, BUILD_REPORT_SCHEMA)


def publish_quote_model(
    history: DataFrame, name: str, warehouse: Warehouse
) -> PipelineModel:
    """Fit and save the basic or the weather quote model."""
    model = fit_quote_model(history, name)
    save_model(history.sparkSession, model, warehouse.quote_model(name))
    return model


def publish_route_distances(history: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write the mean distance per route and return the stored table."""
    write_table(route_distances(history), warehouse.route_distances)
    return read_route_distances(history.sparkSession, warehouse)


def read_route_distances(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Read the stored mean distance per route."""
    return read_output(spark, warehouse.route_distances, schemas.ROUTE_DISTANCES_SCHEMA)


def build_price_grid(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Write and return the saved weather model's predicted price for every route, hour and rain condition."""
    grid_df = price_grid(
        read_route_distances(spark, warehouse),
        load_model(spark, warehouse.quote_model(WEATHER)),
    )
    write_table(grid_df, warehouse.price_grid)
    return read_output(spark, warehouse.price_grid, grid_df.schema)

"""Read stored reports and export warehouse tables as CSV."""

from pyspark.sql import DataFrame, SparkSession

from fareline.jobs.integration import INSIGHTS
from fareline.jobs.retraining import RETRAINING_REPORT
from fareline.jobs.training import (
    FARE_MODELS_REPORT,
    FOREST_SEARCH_REPORT,
    WEATHER_MODEL_REPORT,
)
from fareline.sources.sinks import read_csv_output, read_output, write_csv
from fareline.sources.storage import require_no_overlap
from fareline.sources.warehouse import Warehouse

REPORTS = (
    *INSIGHTS,
    FARE_MODELS_REPORT,
    WEATHER_MODEL_REPORT,
    FOREST_SEARCH_REPORT,
    RETRAINING_REPORT,
)
TABLES = (
    "cleaned_trips",
    "integrated_data",
    "zone_metrics",
    "route_distances",
    "price_grid",
    "demand_forecasts",
)


def read_report(spark: SparkSession, warehouse: Warehouse, report: str) -> DataFrame:
    """Read a stored weather insight or training report with all columns as strings."""
    return read_csv_output(spark, warehouse.report(report))


def export_table(
    spark: SparkSession,
    warehouse: Warehouse,
    output_path: str,
    table: str = "cleaned_trips",
) -> DataFrame:
    """Hand a stored table over as headed CSV with all its columns, replacing an earlier export."""
    source_path = getattr(warehouse, table)
    require_no_overlap(spark, output_path, source_path)
    return export_rows(read_output(spark, source_path), output_path)


def export_rows(df: DataFrame, output_path: str) -> DataFrame:
    """Overwrite the CSV export at ``output_path`` and return the data read back from it."""
    write_csv(df, output_path)
    return read_csv_output(df.sparkSession, output_path, df.schema)

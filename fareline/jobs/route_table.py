"""Incrementally update the route distance table in monthly batches, without rereading older trips."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.functions.measures import mean_from_millionths
from fareline.operators.routes import (
    ROUTE_KEYS,
    aggregate_route_totals,
    build_weighted_history,
)
from fareline.operators.trips import build_timed_trips
from fareline.sources.batches import Batch, MonthlyBatches
from fareline.sources.deliveries import BATCH_COLUMN, Delivery, find_delivery
from fareline.sources.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    INT,
    ROUTE_DISTANCES_SCHEMA,
    STRING,
    schema,
)
from fareline.sources.tables import read_weather

TOTALS_SCHEMA = schema(
    pulocationid=BIGINT, dolocationid=BIGINT, history_rows=BIGINT, miles=DOUBLE
)
STAGED_SCHEMA = schema(TOTALS_SCHEMA, source_file=STRING, month=DATE)
STORED_SCHEMA = schema(
    TOTALS_SCHEMA,
    avg_distance=DOUBLE,
    new_rows=BIGINT,
    action=STRING,
    batch_month=DATE,
    batch=INT,
)


class RouteTable:
    """Mean distance per route, stored with the row count and distance sum so that batches merge exactly.

    Each batch writes a full post-merge snapshot, with ``action`` set on the routes it changed.
    Across all batches those rows form the change log, so the table and its log are
    committed atomically and are always consistent.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.batches = MonthlyBatches(spark, path)

    def stage(self, delivery: Delivery, weather_df: DataFrame) -> None:
        """Stage a delivery's route totals per month and source file, retracting the totals of superseded files."""
        history_df = build_weighted_history(
            build_timed_trips(delivery.trips.withColumnRenamed(BATCH_COLUMN, "month")),
            weather_df,
        )
        totals_df = aggregate_route_totals(history_df, "source_file", "month")
        if delivery.superseded:
            staged_df = self.batches.read(
                [batch.folder for batch in self.batches.staged], STAGED_SCHEMA
            )
            superseded_df = staged_df.filter(
                F.col("source_file").isin(delivery.superseded)
            )
            negated_sums = [
                (-F.sum(name)).alias(name) for name in ("history_rows", "miles")
            ]
            totals_df = totals_df.unionByName(
                superseded_df.groupBy("source_file", "month", *ROUTE_KEYS).agg(
                    *negated_sums
                )
            )
        self.batches.stage(delivery, totals_df.withColumn(BATCH_COLUMN, F.col("month")))

    def merge(self, batch: Batch) -> None:
        """Merge a staged batch into the table. Idempotent: an already applied batch is skipped."""
        if not self.batches.is_next(batch):
            return
        updates_df = self.batches.read([batch.folder], TOTALS_SCHEMA)
        updates_df = updates_df.withColumns(
            {"new_rows": F.col("history_rows"), "new_miles": F.col("miles")}
        )
        total_rows = F.sum("history_rows")
        new_rows = F.sum("new_rows")
        action = (
            F.when(total_rows == 0, "delete")
            .when(new_rows == total_rows, "insert")
            .otherwise("update")
        )
        merged_df = (
            self._routes()
            .select(*TOTALS_SCHEMA.names)
            .unionByName(updates_df, allowMissingColumns=True)
            .groupBy(*ROUTE_KEYS)
            .agg(
                total_rows.alias("history_rows"),
                F.sum("miles").alias("miles"),
                mean_from_millionths(F.sum("miles"), total_rows).alias("avg_distance"),
                new_rows.alias("new_rows"),
                F.when((new_rows != 0) | (F.sum("new_miles") != 0), action).alias(
                    "action"
                ),
            )
            .withColumns(
                {
                    BATCH_COLUMN: F.lit(batch.month),
                    "batch": F.lit(len(self.batches.commits)),
                }
            )
        )
        self.batches.commit(batch, tables=[self.batches.write(merged_df, "routes")])

    def read(self) -> DataFrame:
        """Return the mean distance per route as of the latest committed batch."""
        return self._routes().select(*ROUTE_DISTANCES_SCHEMA.names)

    def change_log(self) -> DataFrame:
        """Return one row per batch and changed route, with its post-merge values.

        ``batch`` is the commit sequence number; a month with late-arriving files has multiple batches.
        """
        snapshots_df = self.batches.read(
            [table for commit in self.batches.commits for table in commit["tables"]],
            STORED_SCHEMA,
        )
        changes_df = snapshots_df.dropna(subset="action")
        return changes_df.select(
            "batch",
            BATCH_COLUMN,
            *ROUTE_KEYS,
            "action",
            "new_rows",
            "history_rows",
            "avg_distance",
        )

    def _routes(self) -> DataFrame:
        return self.batches.read(
            self.batches.state.get("tables", []), STORED_SCHEMA
        ).filter(F.col("history_rows") > 0)


def merge_routes(
    spark: SparkSession,
    trips_path: str,
    weather_path: str,
    output_path: str,
    before: date | None = None,
) -> DataFrame:
    """Merge new source files into the route table in monthly batches and return the change log."""
    table = RouteTable(spark, output_path)
    if delivery := find_delivery(spark, trips_path, table.batches.seen_files):
        table.stage(delivery, read_weather(spark, weather_path))
    for batch in table.batches.due(before):
        table.merge(batch)
    return table.change_log()

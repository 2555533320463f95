"""Compute global running totals without moving the whole table to a single partition."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareline.llm.tasks import unique_column_name
from fareline.sources.workspace import materialize


def with_running_totals(
    df: DataFrame, order_by: Sequence[Column | str], totals: Mapping[str, Column]
) -> DataFrame:
    """Add a column for each entry in ``totals`` with the cumulative sum of its expression through the current row.

    Rows are range-partitioned by ``order_by``. Each partition is summed independently and offset by the total of
    the preceding partitions. Partitions are materialized because Spark resamples range boundaries on every run.
    """
    partition_col = unique_column_name(df, "range")
    offset_col = unique_column_name(df, "before")
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn(
            partition_col, F.spark_partition_id()
        ),
        "ranges",
    )
    subtotals = partitioned.groupBy(partition_col).agg(
        *(F.sum(value).alias(name) for name, value in totals.items())
    )
    preceding_window = Window.orderBy(partition_col).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offset_exprs = [
        F.coalesce(F.sum(name).over(preceding_window), F.lit(0)).alias(name)
        for name in totals
    ]
    # Safe to broadcast: one row per shuffle partition, regardless of table size.
    offsets = F.broadcast(
        subtotals.select(partition_col, F.struct(*offset_exprs).alias(offset_col))
    )
    running_window = (
        Window.partitionBy(partition_col)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        name: F.col(offset_col)[name] + F.sum(value).over(running_window)
        for name, value in totals.items()
    }
    return (
        partitioned.join(offsets, partition_col)
        .withColumns(running_totals)
        .drop(partition_col, offset_col)
    )

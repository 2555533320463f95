"""Refit a model over expanding date windows."""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.models import trees
from fareline.models.features import LABEL, FeatureSet, row_weight
from fareline.models.placement import Census, sort_globally, task_count
from fareline.models.training import FittedModel, Placed, TrainingSet


class ExpandingWindow(NamedTuple):
    """Training ``rows`` dated before ``end``. Windows covered by the ``shared`` dataset need no separate shuffle."""

    rows: DataFrame
    features: FeatureSet
    end: date
    census: Census
    shared: Placed | None

    def fit(self, estimator: Estimator) -> PipelineModel:
        """Fit a model on this window. It matches a ``TrainingSet`` fit on the same rows, up to rounding."""
        spark = self.rows.sparkSession
        features = self.features
        if self.shared is None or not (
            isinstance(estimator, GBTRegressor) and trees.can_grow(estimator)
        ):
            return TrainingSet(self.rows, features).fit(estimator)
        num_tasks = task_count(self.census.rows, len(features.numbers))
        ensemble = trees.fit_boosted_trees_before(
            spark, estimator, self.shared.files(), features.numbers, self.end, num_tasks
        )
        return FittedModel(
            features.fit_encoding(self.rows),
            features,
            *trees.finish(spark, estimator, *ensemble)
        )


def build_expanding_windows(
    df: DataFrame, features: FeatureSet, date_col: str, end_dates: Sequence[date]
) -> list[ExpandingWindow]:
    """Build one window per end date from a materialized table, sharing a single count, shuffle and sort.

    Windows with zone features, or skewed by duplicate rows that must be redistributed, are partitioned separately.
    """
    if not end_dates:
        return []
    df = df.select(
        *features.columns,
        LABEL,
        row_weight(df).alias("weight"),
        F.col(date_col).alias("date")
    )
    num_features = len(features.numbers)
    stats = Census.before_each(df, end_dates)
    shared_ends = [
        end
        for end in end_dates
        if stats[end].rows
        and not (features.has_zone or stats[end].floods(num_features))
    ]
    shared = {}
    if shared_ends:
        num_tasks = task_count(stats[max(shared_ends)].rows, num_features)
        sorted_df = sort_globally(
            df.filter(F.col("date") < max(shared_ends)), num_tasks
        )
        shared = dict.fromkeys(shared_ends, Placed.write(sorted_df, num_tasks))
    return [
        ExpandingWindow(
            df.filter(F.col("date") < end), features, end, stats[end], shared.get(end)
        )
        for end in end_dates
    ]

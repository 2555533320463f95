"""Baselines for evaluating fare models: linear regression on distance, and mean predictors.

Both the fit and the held-out error are computed from sufficient statistics, so each baseline scans the data once.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fareline.functions.measures import variance_or_null
from fareline.models.features import LABEL
from fareline.operators.sampling import TEST, TRAIN


def distance_tariff(split_df: DataFrame) -> DataFrame:
    """Regress total fare on distance and return one row with the least-squares coefficients and test metrics."""
    train, test = F.col(TRAIN), F.col(TEST)
    slope, intercept = _fit_line(train)
    mse = _mean_squared_error(slope, intercept, test)
    return _compute_moments(split_df, F.col("split"), (TRAIN, TEST)).select(
        _row_count(train).alias("train_rows"),
        _row_count(test).alias("test_rows"),
        slope.alias("slope"),
        intercept.alias("intercept"),
        F.sqrt(mse).alias("rmse"),
        (1 - F.try_divide(mse, test["total_variance"])).alias("r2"),
    )


def cross_validated_tariff(split_df: DataFrame) -> DataFrame:
    """Run two-fold cross-validation of the distance baseline on the training set, with one row per validation fold."""
    folds = []
    for fold in (0, 1):
        validation = F.col(f"fold_{fold}")
        train = F.col(f"fold_{1 - fold}")
        slope, intercept = _fit_line(train)
        folds.append(
            F.struct(
                F.lit(fold).alias("fold"),
                _row_count(train).alias("fit_rows"),
                _row_count(validation).alias("validation_rows"),
                slope.alias("slope"),
                intercept.alias("intercept"),
                F.sqrt(_mean_squared_error(slope, intercept, validation)).alias("rmse"),
            )
        )
    mean_rmse = sum(fold["rmse"] for fold in folds) / len(folds)
    moments_df = _compute_moments(
        split_df, F.concat(F.lit("fold_"), "fold"), ("fold_0", "fold_1")
    )
    return moments_df.select(F.inline(F.array(*folds)), mean_rmse.alias("cv_rmse"))


def mean_baselines(split_df: DataFrame) -> DataFrame:
    """Return test metrics for predicting the training mean overall, per pickup borough and per zone.

    Groups with no training rows fall back to the overall mean.
    """
    groupings = {
        "overall": F.lit(""),
        "borough": F.col("pu_borough"),
        "zone": F.col("pu_zone"),
    }
    group_keys = [
        F.struct(F.lit(name).alias("baseline"), key.alias("key"))
        for name, key in groupings.items()
    ]
    group_window = Window.partitionBy("baseline", "key")
    baseline_window = Window.partitionBy("baseline")
    mse = _mean_squared_deviation("predicted")
    variance = F.when(
        F.min("test_lowest") < F.max("test_highest"),
        _mean_squared_deviation("test_mean"),
    )
    metrics_df = (
        _aggregate_zone_stats(split_df)
        .select("*", F.inline(F.array(*group_keys)))
        .withColumn("test_mean", _pooled_mean(TEST, baseline_window))
        .withColumn(
            "predicted",
            F.coalesce(
                _pooled_mean(TRAIN, group_window), _pooled_mean(TRAIN, baseline_window)
            ),
        )
        .groupBy("baseline")
        .agg(
            F.sum("test_rows").alias("test_rows"),
            F.sqrt(mse).alias("rmse"),
            (1 - F.try_divide(mse, variance)).alias("r2"),
        )
    )
    baselines_df = split_df.sparkSession.tvf.explode(F.lit(list(groupings))).toDF(
        "baseline"
    )
    return baselines_df.join(metrics_df, "baseline", "left").fillna({"test_rows": 0})


def _aggregate_zone_stats(split_df: DataFrame) -> DataFrame:
    """Aggregate the label statistics needed by the mean baselines, with one row per borough and zone name."""
    train_label, test_label = (
        F.when(F.col("split") == split, F.col(LABEL)) for split in (TRAIN, TEST)
    )
    return split_df.groupBy("pu_borough", "pu_zone").agg(
        F.count(train_label).alias("train_rows"),
        F.sum(train_label).alias("train_sum"),
        F.count(test_label).alias("test_rows"),
        F.sum(test_label).alias("test_sum"),
        F.var_pop(test_label).alias("test_variance"),
        F.min(test_label).alias("test_lowest"),
        F.max(test_label).alias("test_highest"),
    )


def _pooled_mean(split: str, window: WindowSpec) -> Column:
    return F.try_divide(
        F.sum(f"{split}_sum").over(window), F.sum(f"{split}_rows").over(window)
    )


def _mean_squared_deviation(reference_col: str) -> Column:
    """Compute the test labels' mean squared deviation from ``reference_col`` using per-zone variance and bias."""
    bias = F.try_divide("test_sum", "test_rows") - F.col(reference_col)
    return F.try_divide(
        F.sum(F.col("test_rows") * (F.col("test_variance") + bias * bias)),
        F.sum("test_rows"),
    )


def _compute_moments(
    df: DataFrame, split_col: Column, names: Iterable[str]
) -> DataFrame:
    """Return one row with a struct of means and covariances for each named split, or null for an empty split."""
    miles = F.col("trip_distance")
    total = F.col(LABEL)
    moments = F.struct(
        F.count("*").alias("rows"),
        F.avg(miles).alias("mean_miles"),
        F.avg(total).alias("mean_total"),
        variance_or_null(miles).alias("miles_variance"),
        variance_or_null(total).alias("total_variance"),
        F.covar_pop(miles, total).alias("covariance"),
    )
    moments_df = df.groupBy(split_col.alias("part")).agg(moments.alias("moments"))
    return moments_df.agg(
        *(
            F.first(F.when(F.col("part") == name, F.col("moments")), True).alias(name)
            for name in names
        )
    )


def _row_count(moments: Column) -> Column:
    return F.coalesce(moments["rows"], F.lit(0))


def _fit_line(moments: Column) -> tuple[Column, Column]:
    slope = F.try_divide(moments["covariance"], moments["miles_variance"])
    return slope, moments["mean_total"] - slope * moments["mean_miles"]


def _mean_squared_error(slope: Column, intercept: Column, moments: Column) -> Column:
    """Compute the MSE of a linear fit as the squared mean residual plus the residual variance."""
    bias = moments["mean_total"] - intercept - slope * moments["mean_miles"]
    miles_var, total_var = (
        F.coalesce(moments[name], F.lit(0.0))
        for name in ("miles_variance", "total_variance")
    )
    variance = total_var - 2 * slope * moments["covariance"] + slope * slope * miles_var
    return bias * bias + F.greatest(variance, F.lit(0.0))

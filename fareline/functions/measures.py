"""Aggregates and arithmetic shared by the reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLION = 1_000_000
SECONDS_PER_HOUR = 3600


def to_millionths(amount_col: str) -> Column:
    """Scale dollars or miles to millionths, giving an integer value for amounts with up to six decimal places.

    Doubles add integer values exactly, so sums are independent of row order at a fraction of the
    cost of decimal arithmetic. Amounts with more decimal places, and sums above nine billion dollars
    or miles, fall back to ordinary double precision.
    """
    scaled = f"{amount_col} * {MILLION}"
    return F.expr(
        f"if(rint({scaled}) / {MILLION} = {amount_col}, rint({scaled}), {scaled})"
    )


def mean_from_millionths(total_millionths: Column, count: Column) -> Column:
    """Compute the mean from a sum in millionths and a count. Return null if the count is zero."""
    return F.try_divide(total_millionths, count * float(MILLION))


def mean_to_two_decimals(total_millionths_col: str, count_col: str) -> Column:
    """Aggregate partial sums and counts into a mean with two decimal places, rounding half away from zero.

    Integer division avoids floating-point error: a mean of exactly 1.005 must not become 1.00499999.
    """
    total = F.sum(F.col(total_millionths_col).cast("decimal(38,0)"))
    divisor = F.nullif(F.sum(count_col), F.lit(0)).cast("decimal(20,0)") * (
        MILLION // 100
    )
    hundredths = F.call_function("div", F.abs(total) * 2 + divisor, divisor * 2)
    return F.when(total < 0, -hundredths).otherwise(hundredths) / 100


def miles_per_hour(miles: Column, seconds: Column) -> Column:
    """Compute speed in miles per hour. Return null if the duration is zero."""
    return F.try_divide(miles, seconds / SECONDS_PER_HOUR)


def variance_or_null(values: Column) -> Column:
    """Compute population variance. Return null for constant values, where it would be only floating-point noise."""
    return F.when(F.min(values) < F.max(values), F.var_pop(values))


def rmse(actual: Column, predicted: Column) -> Column:
    """Compute the root mean squared error."""
    return F.sqrt(_mean_squared_error(actual, predicted))


def r_squared(actual: Column, predicted: Column) -> Column:
    """Compute the coefficient of determination. Return null if the actual values are constant."""
    return 1 - F.try_divide(
        _mean_squared_error(actual, predicted), variance_or_null(actual)
    )


def _mean_squared_error(actual: Column, predicted: Column) -> Column:
    return F.avg(F.pow(actual - predicted, 2))

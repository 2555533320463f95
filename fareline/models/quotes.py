"""Fare quotes for DataFrames of requests.

``routed_df`` holds requests with the columns added by ``operators.requests.with_route``. Quoting only adds
columns to each row and needs no shuffle, so it also works on streaming DataFrames.
"""

from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.functions import replies
from fareline.functions.formatting import format_signed_dollars
from fareline.operators import requests as tools
from fareline.operators.routes import ROUTE_KEYS

BASIC, WEATHER = "basic", "weather"
QUOTE_MODELS = (BASIC, WEATHER)

_PRICE_COLUMN_BY_HOUR = {hour: f"price_at_{hour}" for hour in tools.CANDIDATE_HOURS}


def with_estimate(
    routed_df: DataFrame, model: PipelineModel, name: str, **assumed: Column | float
) -> DataFrame:
    """Add the column ``name`` with the predicted fare for each row's route and distance.

    ``assumed`` supplies ``hour`` and, for the weather model, ``prcp`` when the rows lack those columns.
    """
    input_df = routed_df.withColumns(_literal_inputs(assumed))
    return model.transform(input_df).select(
        *routed_df.columns, F.col("prediction").alias(name)
    )


def with_estimate_where(
    routed_df: DataFrame,
    condition: Column,
    model: PipelineModel,
    name: str,
    **assumed: Column | float,
) -> DataFrame:
    """Like ``with_estimate``, but only for rows matching ``condition``. Other rows get null and are never scored."""
    (assembler, regressor), inputs = model.stages, _literal_inputs(assumed)
    # Spark would run the assembler on every row, whereas this vector expression is inlined into the conditional branch.
    feature_columns = [
        inputs.get(column, F.col(column)).cast("double")
        for column in assembler.getInputCols()
    ]
    scored_df = regressor.transform(
        routed_df.withColumn(
            assembler.getOutputCol(), array_to_vector(F.array(*feature_columns))
        )
    )
    return scored_df.select(
        *routed_df.columns, F.when(condition, F.col("prediction")).alias(name)
    )


def basic_quotes(routed_df: DataFrame, basic_model: PipelineModel) -> DataFrame:
    """Return the estimate and reply for each basic fare request."""
    scored_df = with_estimate(
        _select_tool_requests(routed_df, tools.BASIC_FARE),
        basic_model,
        "estimate",
        hour=tools.DEFAULT_HOUR,
    )
    return scored_df.withColumn(
        "reply", replies.format_basic_fare(F.col("estimate"), F.col("distance"))
    )


def weather_quotes(routed_df: DataFrame, weather_model: PipelineModel) -> DataFrame:
    """Return the estimate and reply for each weather fare request, using its requested hour and weather."""
    requests_df = _select_tool_requests(
        routed_df,
        tools.WEATHER_FARE,
        tools.requested_hour().alias("hour"),
        tools.quoted_rain().alias("prcp"),
    )
    return with_estimate(requests_df, weather_model, "estimate").withColumn(
        "reply", replies.format_weather_fare(F.col("estimate"))
    )


def rain_comparisons(
    routed_df: DataFrame, basic_model: PipelineModel, weather_model: PipelineModel
) -> DataFrame:
    """Score each comparison request with the basic model, and with the weather model for rainy and dry conditions.

    ``impact`` is the value reported in the reply, and confounds rain with the difference between the two models.
    ``rain_effect`` compares two predictions from the same model, so it isolates the effect of rain.
    """
    hour = tools.COMPARISON_HOUR
    scored_df = with_estimate(
        _select_tool_requests(routed_df, tools.COMPARE_MODELS),
        basic_model,
        "basic_estimate",
        hour=hour,
    )
    scored_df = with_estimate(
        scored_df, weather_model, "rain_estimate", hour=hour, prcp=tools.RAIN_INCHES
    )
    scored_df = with_estimate(
        scored_df, weather_model, "dry_estimate", hour=hour, prcp=0.0
    )
    basic_estimate = F.col("basic_estimate")
    rain_estimate = F.col("rain_estimate")
    return scored_df.withColumns(
        {
            "impact": rain_estimate - basic_estimate,
            "rain_effect": rain_estimate - F.col("dry_estimate"),
            "impact_text": format_signed_dollars(rain_estimate - basic_estimate),
            "reply": replies.format_comparison(basic_estimate, rain_estimate),
        }
    )


def hourly_quotes(routed_df: DataFrame, weather_model: PipelineModel) -> DataFrame:
    """Return each travel-time request with its reply and a ``price_at_<hour>`` column for every candidate hour."""
    scored_df = _select_tool_requests(routed_df, tools.TRAVEL_TIME)
    for hour, price_column in _PRICE_COLUMN_BY_HOUR.items():
        scored_df = with_estimate(
            scored_df, weather_model, price_column, hour=hour, prcp=0.0
        )
    return scored_df.withColumn(
        "reply",
        replies.format_hourly_prices(
            {
                hour: F.col(price_column)
                for hour, price_column in _PRICE_COLUMN_BY_HOUR.items()
            }
        ),
    )


def cheapest_hours(routed_df: DataFrame, weather_model: PipelineModel) -> DataFrame:
    """Return one row per travel-time request and candidate hour, flagging the cheapest hour, including ties."""
    hourly_estimates = [
        F.struct(F.lit(hour).alias("hour"), F.col(price_column).alias("estimate"))
        for hour, price_column in _PRICE_COLUMN_BY_HOUR.items()
    ]
    is_cheapest = F.col("estimate") == F.least(*_PRICE_COLUMN_BY_HOUR.values())
    return (
        hourly_quotes(routed_df, weather_model)
        .select("*", F.inline(F.array(*hourly_estimates)))
        .select(
            "request_id",
            "hour",
            *ROUTE_KEYS,
            "distance",
            "estimate",
            is_cheapest.alias("is_cheapest"),
        )
    )


def price_grid(routes: DataFrame, weather_model: PipelineModel) -> DataFrame:
    """Return the weather model's estimate for every observed route at every hour, in dry and rainy conditions."""
    # Repartition the small routes table across the cluster before exploding it 48-fold.
    grid_df = (
        routes.repartition(
            routes.sparkSession.sparkContext.defaultParallelism, *ROUTE_KEYS
        )
        .withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
        .withColumn("is_rain", F.explode(F.lit([False, True])))
        .select(*ROUTE_KEYS, "hour", "is_rain", F.col("avg_distance").alias("distance"))
    )
    return with_estimate(
        grid_df,
        weather_model,
        "estimate",
        prcp=F.when(F.col("is_rain"), tools.RAIN_INCHES).otherwise(0.0),
    )


def _literal_inputs(assumed: dict[str, Column | float]) -> dict[str, Column]:
    inputs = {
        "trip_distance": F.col("distance"),
        "day_of_week": tools.QUOTE_WEEKDAY,
        **assumed,
    }
    return {column: F.lit(value) for column, value in inputs.items()}


def _select_tool_requests(
    routed_df: DataFrame, tool: str, *extra_columns: Column
) -> DataFrame:
    return routed_df.filter(tools.calls_tool(tool)).select(
        "request_id", *ROUTE_KEYS, "distance", *extra_columns
    )

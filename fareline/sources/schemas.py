"""Explicit schemas for the inputs and the intermediate tables shared between jobs."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
STRING = StringType()
DATE = DateType()
WALL_CLOCK = TimestampNTZType()


def schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by ``columns`` as nullable fields."""
    base_fields = [field for base_schema in base_schemas for field in base_schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Trip fields recorded by the taxi meter, in CSV export column order.
METER_RECORD_SCHEMA = schema(
    vendorid=INT,
    lpep_pickup_datetime=STRING,
    lpep_dropoff_datetime=STRING,
    store_and_fwd_flag=STRING,
    ratecodeid=INT,
    pulocationid=BIGINT,
    dolocationid=BIGINT,
    passenger_count=INT,
    trip_distance=DOUBLE,
    fare_amount=DOUBLE,
    extra=DOUBLE,
    tip_amount=DOUBLE,
    tolls_amount=DOUBLE,
    total_amount=DOUBLE,
    payment_type=INT,
)

TRIPS_SCHEMA = schema(
    schema(trip_id=BIGINT), METER_RECORD_SCHEMA, received_at=WALL_CLOCK
)

# If a source column is a native timestamp, it is kept under the mapped name alongside the string column.
NATIVE_TIMESTAMP_COLUMNS = {
    "lpep_pickup_datetime": "lpep_pickup_timestamp",
    "lpep_dropoff_datetime": "lpep_dropoff_timestamp",
}

ZONES_SCHEMA = schema(
    locationid=BIGINT, borough=STRING, zone_name=STRING, service_zone=STRING
)

ALIASES_SCHEMA = schema(alias_text=STRING, zone_name=STRING)

WEATHER_SCHEMA = schema(
    station=STRING,
    station_name=STRING,
    weather_date=DATE,
    tavg=STRING,
    tmax=STRING,
    tmin=STRING,
    prcp=STRING,
    snow=STRING,
)

REQUESTS_SCHEMA = schema(
    request_id=BIGINT,
    requested_at=WALL_CLOCK,
    tool_name=STRING,
    origin=STRING,
    destination=STRING,
    zone_name=STRING,
    distance_text=STRING,
    travel_hour=INT,
    weather=STRING,
)

CSV_LINES_SCHEMA = schema(
    line_id=BIGINT, file_name=STRING, line_no=BIGINT, line_text=STRING
)

ZONED_TRIPS_SCHEMA = schema(
    TRIPS_SCHEMA,
    parsed_datetime=WALL_CLOCK,
    join_date=DATE,
    hour=INT,
    day_of_week=INT,
    time_bin=STRING,
    pu_zone=STRING,
    pu_borough=STRING,
    do_zone=STRING,
    do_borough=STRING,
)

CLEANED_TRIPS_SCHEMA = schema(
    ZONED_TRIPS_SCHEMA, borough_avg_fare=DOUBLE, fare_deviation=DOUBLE
)

BOROUGH_SUMMARY_SCHEMA = schema(pu_borough=STRING, trips=BIGINT, avg_fare=DOUBLE)

ZONE_METRICS_SCHEMA = schema(pu_zone=STRING, trip_count=BIGINT, avg_fare=DOUBLE)

INTEGRATED_SCHEMA = schema(
    trip_id=BIGINT,
    trip_distance=DOUBLE,
    passenger_count=INT,
    hour=INT,
    day_of_week=INT,
    tavg=DOUBLE,
    prcp=DOUBLE,
    snow=DOUBLE,
    total_amount=DOUBLE,
    pulocationid=BIGINT,
    dolocationid=BIGINT,
    pu_zone=STRING,
)

WEATHER_STATS_SCHEMA = schema(
    rainy_avg_distance=DOUBLE,
    clear_avg_distance=DOUBLE,
    distance_change_pct=DOUBLE,
    peak_temp_bin=INT,
    peak_trips=BIGINT,
)

ROUTE_DISTANCES_SCHEMA = schema(
    pulocationid=BIGINT, dolocationid=BIGINT, history_rows=BIGINT, avg_distance=DOUBLE
)

REPLIES_SCHEMA = schema(
    request_id=BIGINT,
    tool_name=STRING,
    status=STRING,
    pulocationid=BIGINT,
    dolocationid=BIGINT,
    distance=DOUBLE,
    reply=STRING,
)

"""Readers for input tables stored as Parquet or as CSV with a header row."""

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DatetimeType,
    IntegralType,
    StructField,
    StructType,
)

from fareline.errors import InvalidInputError
from fareline.functions.parsing import (
    CSV_QUOTING,
    format_meter_time,
    finite_or_null,
    readable_integer,
    readable_number,
)
from fareline.sources import schemas, storage

# Aliases for New York City zones, used when no alias table is given.
DEFAULT_ALIASES = {
    "ewr": "Newark Airport",
    "newark": "Newark Airport",
    "jfk": "JFK Airport",
    "kennedy": "JFK Airport",
    "lga": "LaGuardia Airport",
    "laguardia": "LaGuardia Airport",
    "central park": "Central Park",
    "times square": "Times Sq/Theatre District",
    "manhattan": "Manhattan Valley",
    "chelsea": "West Chelsea/Hudson Yards",
    "harlem": "East Harlem North",
    "soho": "SoHo",
    "tribeca": "TriBeCa",
}

_TYPE_WIDENING_ORDER = (schemas.INT, schemas.BIGINT, schemas.DOUBLE, schemas.STRING)


@dataclass(frozen=True)
class SourceSpec:
    """Expected schema, required columns and column name synonyms of an external source."""

    schema: StructType
    required: tuple[str, ...]
    synonyms: Mapping[str, str] = field(default_factory=dict)

    def declared_names(self, header: Iterable[str]) -> list[str]:
        """Normalize source column names: trim, lowercase and map synonyms to their canonical names."""
        names = [name.strip().lower() for name in header]
        renames = {old: new for old, new in self.synonyms.items() if new not in names}
        return [renames.get(name, name) for name in names]


TRIP_SPEC = SourceSpec(
    schemas.TRIPS_SCHEMA,
    (
        "lpep_pickup_datetime",
        "pulocationid",
        "dolocationid",
        "trip_distance",
        "fare_amount",
        "total_amount",
    ),
)
RECEIVED_TRIP_SPEC = SourceSpec(
    schemas.TRIPS_SCHEMA, ("trip_id", "received_at", *TRIP_SPEC.required)
)
ZONE_SPEC = SourceSpec(
    schemas.ZONES_SCHEMA, ("locationid", "borough", "zone_name"), {"zone": "zone_name"}
)
ALIAS_SPEC = SourceSpec(schemas.ALIASES_SCHEMA, ("alias_text", "zone_name"))
WEATHER_SPEC = SourceSpec(
    schemas.WEATHER_SCHEMA,
    ("weather_date", "tavg", "prcp", "snow"),
    {"date": "weather_date", "name": "station_name"},
)
REQUEST_SPEC = SourceSpec(
    schemas.REQUESTS_SCHEMA,
    ("request_id", "tool_name"),
    {"distance": "distance_text", "hour": "travel_hour"},
)


def read_trips(
    spark: SparkSession, path: str, extra_types: str | None = None
) -> DataFrame:
    """Read raw trips, deriving ``trip_id`` from a row hash if the source has no such column.

    Native timestamps are preserved in the columns named by ``schemas.NATIVE_TIMESTAMP_COLUMNS``. Extra CSV columns
    remain strings unless ``extra_types`` is given as a DDL string (e.g. ``"mta_tax double"``, or empty). Extra columns
    it omits are then inferred as the narrowest type that fits all their values, which costs an additional scan.
    """
    df = _load(spark, path, TRIP_SPEC)
    if "trip_id" not in df.columns:
        df = df.withColumn("trip_id", F.xxhash64(F.struct("*")))
    if extra_types is not None and _is_csv(spark, path):
        df = _cast_extra_columns(
            df, StructType.fromDDL(extra_types) if extra_types else StructType()
        )
    return _conform_to_schema(_with_native_timestamps(df), TRIP_SPEC)


def read_received_trips(spark: SparkSession, path: str) -> DataFrame:
    """Read raw trips, requiring the ``trip_id`` and ``received_at`` columns that monthly batches need."""
    return _conform_to_schema(
        _with_native_timestamps(_load(spark, path, RECEIVED_TRIP_SPEC)),
        RECEIVED_TRIP_SPEC,
    )


def read_zones(spark: SparkSession, path: str) -> DataFrame:
    """Read the zone lookup table."""
    return _conform_to_schema(_load(spark, path, ZONE_SPEC), ZONE_SPEC)


def read_weather(spark: SparkSession, path: str) -> DataFrame:
    """Read daily weather station reports, leaving the measurements as strings."""
    return _conform_to_schema(_load(spark, path, WEATHER_SPEC), WEATHER_SPEC)


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    """Read tool call requests, one per row."""
    return _conform_to_schema(_load(spark, path, REQUEST_SPEC), REQUEST_SPEC).select(
        *schemas.REQUESTS_SCHEMA.names
    )


def read_aliases(spark: SparkSession, path: str | None) -> DataFrame:
    """Read zone aliases, falling back to ``DEFAULT_ALIASES`` if no path is given."""
    if path is None:
        return literal_table(spark, DEFAULT_ALIASES.items(), schemas.ALIASES_SCHEMA)
    return _conform_to_schema(_load(spark, path, ALIAS_SPEC), ALIAS_SPEC)


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Build a small DataFrame of literals, such as a training report, with a known size and no Python workers."""
    records_json = json.dumps(
        [dict(zip(schema.names, row, strict=True)) for row in rows]
    )
    return spark.tvf.inline(
        F.from_json(F.lit(records_json), ArrayType(schema), {"mode": "FAILFAST"})
    )


def read_if_present(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if it has not been created yet."""
    if not storage.exists(spark, path):
        return literal_table(spark, [], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def read_partitions(
    spark: SparkSession, base_path: str, paths: Sequence[str], schema: StructType
) -> DataFrame:
    """Read the given partition directories of a Parquet table without listing the others."""
    if not paths:
        return literal_table(spark, [], schema)
    return (
        spark.read.schema(schema)
        .option("basePath", base_path)
        .parquet(*paths)
        .select(*schema.names)
    )


@dataclass(frozen=True)
class DataFolder:
    """A directory of input tables stored as ``<name>.parquet`` with their declared schemas."""

    spark: SparkSession
    root: str

    def path(self, table: str) -> str:
        """Return the path of a table."""
        return f"{self.root}/{table}.parquet"

    @property
    def trips(self) -> DataFrame:
        return self._read("taxi_trips", schemas.TRIPS_SCHEMA)

    @property
    def zones(self) -> DataFrame:
        return self._read("taxi_zones", schemas.ZONES_SCHEMA)

    @property
    def aliases(self) -> DataFrame:
        return self._read("zone_aliases", schemas.ALIASES_SCHEMA)

    @property
    def weather(self) -> DataFrame:
        return self._read("daily_weather", schemas.WEATHER_SCHEMA)

    @property
    def requests(self) -> DataFrame:
        return self._read("fare_requests", schemas.REQUESTS_SCHEMA)

    @property
    def csv_lines(self) -> DataFrame:
        return self._read("trip_csv_lines", schemas.CSV_LINES_SCHEMA)

    def _read(self, table: str, schema: StructType) -> DataFrame:
        storage.require_inputs_exist(self.spark, self.path(table))
        return self.spark.read.schema(schema).parquet(self.path(table))


def _load(spark: SparkSession, path: str, spec: SourceSpec) -> DataFrame:
    """Load a source, normalizing and validating its column names. Only a header or footer is read eagerly."""
    storage.require_inputs_exist(spark, path)
    df = (
        _read_csv(spark, path, spec)
        if _is_csv(spark, path)
        else spark.read.parquet(path)
    )
    names = spec.declared_names(df.columns)
    missing = [name for name in spec.required if name not in names]
    if missing:
        raise InvalidInputError(f"{path} lacks the columns {', '.join(missing)}")
    return df.toDF(*names)


def _is_csv(spark: SparkSession, path: str) -> bool:
    return ".csv" in (storage.first_data_file(spark, path) or "").lower()


def _read_csv(spark: SparkSession, path: str, spec: SourceSpec) -> DataFrame:
    """Read CSV, parsing double columns and leaving the rest as strings for the more lenient ``_conform_to_schema``."""
    options = {**CSV_QUOTING, "header": True, "enforceSchema": False}
    header = spark.read.csv(path, **options).columns
    doubles = {
        column.name for column in spec.schema if column.dataType == schemas.DOUBLE
    }
    raw_doubles = [
        raw_name
        for raw_name, name in zip(header, spec.declared_names(header), strict=True)
        if name in doubles
    ]
    fields = [
        StructField(
            raw_name, schemas.DOUBLE if raw_name in raw_doubles else schemas.STRING
        )
        for raw_name in header
    ]
    df = spark.read.csv(path, StructType(fields), **options)
    return df.withColumns(
        {raw_name: finite_or_null(df[raw_name]) for raw_name in raw_doubles}
    )


def _with_native_timestamps(df: DataFrame) -> DataFrame:
    """Copy native timestamps to dedicated columns and format the original columns as strings."""
    datetime_cols = {
        column.name for column in df.schema if isinstance(column.dataType, DatetimeType)
    }
    native_cols = [
        name for name in schemas.NATIVE_TIMESTAMP_COLUMNS if name in datetime_cols
    ]
    native_df = df.withColumns(
        {
            schemas.NATIVE_TIMESTAMP_COLUMNS[name]: F.col(name).cast(schemas.WALL_CLOCK)
            for name in native_cols
        }
    )
    return native_df.withColumns(
        {
            name: format_meter_time(F.col(schemas.NATIVE_TIMESTAMP_COLUMNS[name]))
            for name in native_cols
        }
    )


def _cast_extra_columns(df: DataFrame, extra_schema: StructType) -> DataFrame:
    """Cast string columns outside the trip schema to their declared or inferred types."""
    quoted = {
        name: "`" + name.replace("`", "``") + "`"
        for name in df.columns
        if name not in schemas.TRIPS_SCHEMA.names
    }
    types = {column.name.lower(): column.dataType for column in extra_schema}
    if unknown := types.keys() - quoted.keys():
        raise InvalidInputError(
            f"The trips have no further columns named {', '.join(sorted(unknown))}"
        )
    if undeclared := [name for name in quoted if name not in types]:
        type_indices = df.agg(
            *(F.max(_narrowest_type_index(quoted[name])) for name in undeclared)
        ).first()
        for name, type_index in zip(undeclared, type_indices, strict=True):
            types[name] = (
                schemas.STRING
                if type_index is None
                else _TYPE_WIDENING_ORDER[type_index]
            )
    return df.withColumns(
        {
            name: F.expr(_cast_sql(quoted[name], schemas.STRING, dtype))
            for name, dtype in types.items()
        }
    )


def _narrowest_type_index(col_name: str) -> Column:
    """Return the index of the first type in ``_TYPE_WIDENING_ORDER`` that fits the value, or null for null input."""
    as_integer = readable_integer(col_name)
    # An integer wider than 64 bits would lose precision as a double.
    as_double = F.when(F.col(col_name).rlike("[.eE]"), readable_number(col_name))
    candidates = [as_integer.try_cast("int"), as_integer, as_double, F.col(col_name)]
    return F.coalesce(
        *(F.when(value.isNotNull(), index) for index, value in enumerate(candidates))
    )


def _conform_to_schema(df: DataFrame, spec: SourceSpec) -> DataFrame:
    """Cast columns to their declared types, add missing columns as nulls and pass extra columns through."""
    dtypes = {column.name: column.dataType for column in df.schema}
    casts = {
        column.name: _cast_sql(column.name, dtypes.get(column.name), column.dataType)
        for column in spec.schema
    }
    return df.withColumns(
        {name: F.expr(expr) for name, expr in casts.items() if expr != name}
    )


def _cast_sql(name: str, source_type: DataType | None, target_type: DataType) -> str:
    """Build a SQL expression that casts a column to ``target_type``, yielding null if the cast fails."""
    expr = "NULL" if source_type is None else name
    if source_type == schemas.STRING and isinstance(target_type, IntegralType):
        # DataFrame libraries write integer columns that contain nulls as 1.0, 2.0 and so on.
        expr = f"if(endswith({name}, '.0'), left({name}, length({name}) - 2), {name})"
    if source_type != target_type:
        expr = f"try_cast({expr} AS {target_type.simpleString()})"
    return expr

"""Shared SQL expressions and views for the DuckDB reference queries.

The reference SQL defines each query's expected result, favoring clarity over scalability, and shares
no code with the Spark implementation. Tests compare each Spark query with its reference SQL.
"""

import re


def number_sql(column: str) -> str:
    """Return SQL that parses ``column`` as a finite double, yielding null for invalid values."""
    pattern = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"
    cast_expr = f"try_cast(trim({column}) AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({column}, '{pattern}') AND isfinite({cast_expr}) THEN {cast_expr} END"


def integer_sql(column: str, sql_type: str = "BIGINT") -> str:
    """Return SQL that parses ``column`` as an integer, yielding null for invalid values."""
    return rf"CASE WHEN regexp_full_match({column}, ' *[+-]?\d+ *') THEN try_cast(trim({column}) AS {sql_type}) END"


def time_sql(column: str) -> str:
    """Return SQL that parses ``column`` as a meter timestamp, yielding null for invalid values."""
    pattern = r"\d\d/\d\d/\d{4} (0[1-9]|1[0-2]):[0-5]\d:[0-5]\d [AaPp][Mm]"
    return (
        f"CASE WHEN regexp_full_match({column}, '{pattern}') AND substr({column}, 7, 4) <> '0000'"
        f" THEN try_strptime(upper({column}), '%m/%d/%Y %I:%M:%S %p') END"
    )


def place_key_sql(column: str) -> str:
    """Return SQL that normalizes a place name by trimming whitespace and lowercasing it."""
    whitespace = r"[\t-\r\x{85}\p{Z}]+"
    return f"lower(regexp_replace({column}, '^{whitespace}|{whitespace}$', '', 'g'))"


def two_decimal_mean_sql(column: str) -> str:
    """Return SQL for the exact mean of ``column``, rounded half away from zero to two decimal places."""
    total = f"(sum({column}::DECIMAL(24, 6)) * 1000000)::HUGEINT"
    count = f"(count({column}) * 10000)"
    return f"(sign({total}) * ((2 * abs({total}) + {count}) // (2 * {count})))::DOUBLE / 100"


CSV_COLUMNS = {
    "vendorid": "INTEGER",
    "lpep_pickup_datetime": "VARCHAR",
    "lpep_dropoff_datetime": "VARCHAR",
    "store_and_fwd_flag": "VARCHAR",
    "ratecodeid": "INTEGER",
    "pulocationid": "BIGINT",
    "dolocationid": "BIGINT",
    "passenger_count": "INTEGER",
    "trip_distance": "DOUBLE",
    "fare_amount": "DOUBLE",
    "extra": "DOUBLE",
    "tip_amount": "DOUBLE",
    "tolls_amount": "DOUBLE",
    "total_amount": "DOUBLE",
    "payment_type": "INTEGER",
}


def _csv_field_sql(position: int, sql_type: str) -> str:
    field_expr = f"fields[{position}]"
    return {"VARCHAR": field_expr, "DOUBLE": number_sql(field_expr)}.get(
        sql_type
    ) or integer_sql(field_expr, sql_type)


_CSV_FIELD_PATTERN = '"(?:[^"]|"")*"|(?:[^,"]+(?:"[^,"]*"[^,"]*)*)?'
_TYPED_FIELDS_SQL = ", ".join(
    f"{_csv_field_sql(position, sql_type)} AS {name}"
    for position, (name, sql_type) in enumerate(CSV_COLUMNS.items(), 1)
)
_HAS_PARSE_ERROR_SQL = " OR ".join(
    f"(fields[{position}] IS NOT NULL AND {name} IS NULL)"
    for position, name in enumerate(CSV_COLUMNS, 1)
)

# Views are listed in dependency order: each may only reference views defined above it.
VIEWS = {
    "all_trips": f"""
        SELECT *,
            parsed_datetime::DATE AS join_date,
            hour(parsed_datetime)::INTEGER AS hour,
            (dayofweek(parsed_datetime) + 1)::INTEGER AS day_of_week,
            if(hour(parsed_datetime) BETWEEN 16 AND 19, 'Rush_Hour', 'Off_Peak') AS time_bin,
            date_diff('second', parsed_datetime, {time_sql("lpep_dropoff_datetime")}) AS seconds,
            (('0x' || left(md5(trip_id::VARCHAR), 8))::BIGINT % 100)::INTEGER AS bucket
        FROM (SELECT *, {time_sql("lpep_pickup_datetime")} AS parsed_datetime FROM taxi_trips)""",
    "valid_trips": "SELECT * FROM all_trips WHERE fare_amount > 0 AND trip_distance > 0",
    "zoned_trips": """
        SELECT t.*, p.zone_name AS pu_zone, p.borough AS pu_borough,
            d.zone_name AS do_zone, d.borough AS do_borough
        FROM valid_trips t
        LEFT JOIN taxi_zones p ON p.locationid = t.pulocationid
        LEFT JOIN taxi_zones d ON d.locationid = t.dolocationid""",
    "raw_readings": f"""
        SELECT station, weather_date, {number_sql("tavg")} AS tavg, {number_sql("prcp")} AS prcp,
            {number_sql("snow")} AS snow
        FROM daily_weather""",
    "filled_reports": """
        SELECT *, if(prcp > 0.1, 'Rainy', 'Clear') AS condition, trunc(tavg / 10)::INTEGER * 10 AS temp_bin
        FROM (
            SELECT station, weather_date, coalesce(tavg, 0) AS tavg, coalesce(prcp, 0) AS prcp,
                coalesce(snow, 0) AS snow
            FROM raw_readings
        )""",
    "weather_days": """
        SELECT weather_date, count(*) AS weather_rows, avg(tavg) AS tavg, avg(prcp) AS prcp, avg(snow) AS snow,
            if(round(avg(prcp), 6) > 0.1, 'Rainy', 'Clear') AS condition
        FROM raw_readings WHERE weather_date IS NOT NULL GROUP BY weather_date""",
    "trip_pairs": "SELECT * FROM zoned_trips JOIN filled_reports ON weather_date = join_date",
    "route_history": """
        SELECT * FROM trip_pairs
        WHERE total_amount IS NOT NULL AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL""",
    "route_means": """
        SELECT pulocationid, dolocationid, count(*) AS history_rows, avg(trip_distance) AS avg_distance
        FROM route_history GROUP BY ALL""",
    "rush_figures": """
        SELECT pu_zone, count(*) AS trip_count, avg(total_amount) AS avg_fare
        FROM zoned_trips WHERE hour BETWEEN 16 AND 19 GROUP BY pu_zone""",
    "trip_model_rows": """
        SELECT *, if(bucket < 80, 'train', 'test') AS split FROM zoned_trips
        WHERE total_amount > 0 AND hour IS NOT NULL AND passenger_count IS NOT NULL AND pu_zone IS NOT NULL""",
    "weather_model_rows": """
        SELECT *, if(bucket < 80, 'train', 'test') AS split FROM trip_pairs
        WHERE total_amount IS NOT NULL AND passenger_count IS NOT NULL AND pu_zone IS NOT NULL""",
    "typed_places": """
        SELECT request_id, requested_at, field, typed
        FROM fare_requests UNPIVOT (typed FOR field IN (origin, destination, zone_name))""",
    "place_searches": f"""
        SELECT typed, place_text, alias_text, nullif(coalesce(lower(zone_name), place_text), '') AS search
        FROM (
            SELECT typed, {place_key_sql("typed")} AS place_text
            FROM (SELECT typed FROM typed_places UNION SELECT zone_name FROM taxi_zones)
        ) LEFT JOIN zone_aliases ON alias_text = place_text""",
    "resolved_places": """
        SELECT typed, place_text, coalesce(equal_id, containing_id, 1) AS locationid,
            CASE WHEN containing_id IS NULL THEN 'fallback' WHEN alias_text IS NOT NULL THEN 'alias'
                WHEN equal_id IS NOT NULL THEN 'exact' ELSE 'contains' END AS match_kind
        FROM (
            SELECT typed, place_text, alias_text, min(locationid) AS containing_id,
                min(locationid) FILTER (lower(zone_name) = search) AS equal_id
            FROM place_searches LEFT JOIN taxi_zones ON contains(lower(zone_name), search)
            GROUP BY ALL
        )""",
    "zone_answers": """
        SELECT request_id, tool_name, id AS locationid, matched_zone,
            trip_count IS NOT NULL AS has_data, trip_count, avg_fare
        FROM (
            SELECT request_id, tool_name, coalesce(p.locationid, 1) AS id,
                if(z.locationid IS NULL, id::VARCHAR, z.zone_name) AS matched_zone
            FROM fare_requests r
            LEFT JOIN resolved_places p ON p.typed = r.zone_name
            LEFT JOIN taxi_zones z ON z.locationid = coalesce(p.locationid, 1)
        ) LEFT JOIN rush_figures ON pu_zone = matched_zone""",
    "split_lines": f"""
        SELECT *,
            CASE WHEN NOT starts_with(line_text, 'vendorid')
                AND regexp_full_match(line_text, '(?:{_CSV_FIELD_PATTERN})(?:,(?:{_CSV_FIELD_PATTERN})){{14}}')
            THEN [
                nullif(if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field), '')
                FOR field IN regexp_extract_all(line_text || ',', '({_CSV_FIELD_PATTERN}),', 1)
            ] END AS fields
        FROM trip_csv_lines""",
    "checked_lines": f"""
        SELECT *,
            CASE WHEN starts_with(line_text, 'vendorid') THEN 'header' WHEN trim(line_text, ' ') = '' THEN 'blank'
                WHEN fields IS NULL THEN 'field_count' WHEN {_HAS_PARSE_ERROR_SQL} THEN 'bad_number'
                ELSE 'ok' END AS status
        FROM (SELECT *, {_TYPED_FIELDS_SQL} FROM split_lines)""",
}


def build_statement(query: str) -> str:
    """Build a complete SQL statement by prepending the views that ``query`` depends on as CTEs."""
    ctes: list[str] = []
    for name, view_sql in reversed(VIEWS.items()):
        if re.search(rf"\b{name}\b", " ".join([query, *ctes])):
            ctes.insert(0, f"{name} AS ({view_sql})")
    return f"WITH {', '.join(ctes)}\nSELECT * FROM ({query})" if ctes else query

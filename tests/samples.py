"""Test data builders. All rows, including the malformed ones, are synthetic."""

import random
from datetime import date, datetime, timedelta
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fareline.operators.requests import ALL_TOOLS
from fareline.sources import schemas

SCHEMAS = {
    "taxi_trips": schemas.TRIPS_SCHEMA,
    "taxi_zones": schemas.ZONES_SCHEMA,
    "zone_aliases": schemas.ALIASES_SCHEMA,
    "daily_weather": schemas.WEATHER_SCHEMA,
    "fare_requests": schemas.REQUESTS_SCHEMA,
    "trip_csv_lines": schemas.CSV_LINES_SCHEMA,
}

TUESDAY = date(2024, 3, 5)
CSV_HEADER = ",".join(schemas.METER_RECORD_SCHEMA.names)


def format_meter_time(timestamp: datetime) -> str:
    return f"{timestamp:%m/%d/%Y %I:%M:%S} {'AM' if timestamp.hour < 12 else 'PM'}"


def make_trip(
    trip_id: int = 1, pickup: str | None = "03/05/2024 10:00:00 AM", **overrides
) -> dict:
    """Build a trip row, defaulting to a valid two-mile trip from zone 1 to zone 2 on Tuesday morning."""
    return {
        "trip_id": trip_id,
        "lpep_pickup_datetime": pickup,
        "lpep_dropoff_datetime": "03/05/2024 10:30:00 AM",
        "pulocationid": 1,
        "dolocationid": 2,
        "passenger_count": 1,
        "trip_distance": 2.0,
        "fare_amount": 8.0,
        "total_amount": 10.0,
        "received_at": datetime(2024, 3, 5, 10, 31),
    } | overrides


def make_zone(locationid: int, name: str | None, borough: str | None = "North") -> dict:
    return {"locationid": locationid, "zone_name": name, "borough": borough}


def alias(alias_text: str, zone_name: str) -> dict:
    return {"alias_text": alias_text, "zone_name": zone_name}


def report(day: date | None = TUESDAY, station: str = "A", **readings) -> dict:
    """Build a weather report row, defaulting to a mild, dry day."""
    return {
        "station": station,
        "weather_date": day,
        "tavg": "45",
        "prcp": "0",
        "snow": "0",
    } | readings


def make_tool_call(request_id: int, tool: str | None, **arguments) -> dict:
    return {
        "request_id": request_id,
        "requested_at": datetime(2024, 3, 5, 12),
        "tool_name": tool,
    } | arguments


def enumerate_strings(alphabet: str, longest: int = 4) -> list[str]:
    """Return all strings over ``alphabet`` with at most ``longest`` characters."""
    return [
        "".join(chars)
        for length in range(longest + 1)
        for chars in product(alphabet, repeat=length)
    ]


def make_csv_line(**overrides: str) -> str:
    """Build a CSV export line from a valid trip, overriding the given fields with raw text."""
    record = make_trip() | overrides
    return ",".join(
        str(record.get(name, "")) for name in schemas.METER_RECORD_SCHEMA.names
    )


def make_export_rows(lines_by_file: dict[str, list[str]]) -> list[dict]:
    """Build ``trip_csv_lines`` rows from a mapping of file names to lines."""
    numbered_lines = [
        (file_name, *line)
        for file_name, lines in lines_by_file.items()
        for line in enumerate(lines, 1)
    ]
    return [
        dict(zip(schemas.CSV_LINES_SCHEMA.names, (index, *line), strict=True))
        for index, line in enumerate(numbered_lines)
    ]


ZONES = [
    make_zone(1, "Harbour"),
    make_zone(2, "Old Town"),
    make_zone(3, "Airfield", "South"),
]


def create_df(
    spark: SparkSession, rows: list[dict], schema: StructType = schemas.TRIPS_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def write_file(
    path: Path, rows: list[dict], schema: StructType = schemas.TRIPS_SCHEMA
) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, schema), path)
    return str(path)


def write_tables(data_dir: Path, **rows: list[dict]) -> str:
    """Write all six input tables as Parquet. Tables omitted from ``rows`` are written empty."""
    for table, schema in SCHEMAS.items():
        write_file(data_dir / f"{table}.parquet", rows.get(table, []), schema)
    return str(data_dir)


def make_tariff_trips(count: int = 600) -> list[dict]:
    """Generate trips costing exactly $3 + $2.50 per mile, plus $4 from zone 1. Zone 3 has the fewest pickups."""
    rng = random.Random(1)
    trips = []
    for trip_id in range(count):
        miles = rng.randint(1, 30) / 2
        pickup_zone = rng.choice([1, 1, 1, 1, 2, 2, 3])
        pickup = datetime(2024, 3, rng.randint(4, 8), rng.randrange(24))
        trips.append(
            make_trip(
                trip_id,
                format_meter_time(pickup),
                pulocationid=pickup_zone,
                passenger_count=rng.randint(0, 4),
                trip_distance=miles,
                total_amount=3 + 2.5 * miles + 4 * (pickup_zone == 1),
            )
        )
    return trips


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Generate all six tables, sampling from small value sets so that edge cases occur in combination."""
    rng = random.Random(7)
    zones = [
        make_zone(2, "Old Town"),
        make_zone(3, "old town", "South"),
        make_zone(4, "Old Town", "south"),
        make_zone(5, 'Mill "Yards", East ', ""),
        make_zone(6, None, "South"),
        make_zone(7, "Éire Quay", None),
        make_zone(8, "Town"),
        make_zone(9, ""),
        make_zone(10, "Never\nVisited", "West"),
    ]
    aliases = [
        alias("town", "Éire"),
        alias("mill", "OLD TOWN"),
        alias("ghost", "Nowhere"),
        alias("hop", "mill"),
    ]
    days = [
        date(2024, 2, 29),
        date(2024, 3, 9),
        date(2024, 3, 10),
        date(2024, 11, 3),
        date(2024, 12, 31),
    ]
    return {
        "taxi_zones": zones,
        "zone_aliases": aliases,
        "taxi_trips": _make_edge_case_trips(rng, [*days, date(2009, 1, 1)]),
        "daily_weather": _make_edge_case_reports(rng, days),
        "fare_requests": _make_edge_case_calls(rng),
        "trip_csv_lines": _make_edge_case_lines(rng),
    }


def _make_edge_case_trips(rng: random.Random, days: list[date]) -> list[dict]:
    invalid_timestamps = [
        None,
        "",
        "02/30/2024 01:00:00 PM",
        "2024-03-09 10:00:00",
        "03/09/2024 13:00:00 PM",
    ]
    trips = []
    for _ in range(600):
        pickup = datetime.combine(rng.choice(days), datetime.min.time())
        pickup += timedelta(
            hours=rng.choice([0, 1, 2, 12, 15, 16, 19, 20, 23]),
            minutes=rng.choice([0, 59]),
        )
        dropoff = pickup + timedelta(
            seconds=rng.choice([-60, 0, 1, 900, 5400, 10800, 10801])
        )
        delay = timedelta(seconds=rng.choice([-1, 0, 3600, 86400, 86401]))
        trips.append(
            make_trip(
                rng.randrange(-5, 300),
                rng.choice(
                    [format_meter_time(pickup)] * 20
                    + [format_meter_time(pickup).lower()]
                    + invalid_timestamps
                ),
                lpep_dropoff_datetime=rng.choice(
                    [format_meter_time(dropoff)] * 20 + invalid_timestamps
                ),
                pulocationid=rng.choice(
                    [None, -1, 2, 2, 2, 3, 4, 5, 6, 7, 8, 9, 2**40]
                ),
                dolocationid=rng.choice([None, 1, 2, 2, 3, 7]),
                passenger_count=rng.choice([None, 0, 1, 1, 2, 6]),
                trip_distance=rng.choice(
                    [None, -1.0, 0.0, 0.01, 1.0, 1.01, 2.5, 2.5, 7.77, 12.0, 9999.99]
                ),
                fare_amount=rng.choice([None, -5.0, 0.0] + [7.5] * 12),
                total_amount=rng.choice(
                    [None, -9.99, 0.0, 0.1, 0.2, 0.3, 10.0, 10.01, 25.35, 123456.78]
                ),
                received_at=pickup + delay,
            )
        )
    duplicate_trip = make_trip(
        1000,
        "03/09/2024 05:00:00 PM",
        pulocationid=2,
        received_at=datetime(2024, 3, 9, 18),
    )
    outliers = [
        make_trip(1001, "01/01/0024 12:00:00 AM"),
        make_trip(1002, "12/31/9999 11:59:59 PM"),
        make_trip(
            1003,
            "03/09/2024 05:00:00 PM",
            dolocationid=9,
            trip_distance=1 / 3000,
            total_amount=1 / 7,
        ),
    ]
    return trips + trips[:30] + outliers + [duplicate_trip] * 315


def _make_edge_case_reports(rng: random.Random, days: list[date]) -> list[dict]:
    non_numeric_readings = [None, "", "T", "M", "NaN", "1,5"]
    random_reports = [
        report(
            rng.choice([*days[2:], date(2024, 7, 4), None]),
            rng.choice("ABC"),
            tavg=rng.choice(
                [*non_numeric_readings, "-14", "-9.5", "9.9", "10", " 49.9 ", "4e1"]
            ),
            prcp=rng.choice([*non_numeric_readings, "0", "0.10", ".11", "0.9", "1."]),
            snow=rng.choice([*non_numeric_readings, "0.0", "0.0", "2.5"]),
        )
        for _ in range(16)
    ]
    threshold_reports = [report(days[0], station, prcp="0.1") for station in "ABC"]
    non_numeric_report = report(days[1], tavg="M", prcp="T", snow=None)
    snow_report = report(days[-1], prcp="0.5", snow="4")
    return [
        *random_reports,
        *random_reports[:2],
        *threshold_reports,
        non_numeric_report,
        snow_report,
    ]


def _make_edge_case_calls(rng: random.Random) -> list[dict]:
    place_names = [
        None,
        "",
        " \t",
        "OLD TOWN",
        "\u00a0town\n",
        "own",
        "Mill",
        "hop",
        "ghost",
        "éire quay",
        "E\u0301ire",
    ]
    place_names += [
        "%",
        ".*",
        "east",
        'mill "yards", east ',
        "old  town",
        "r\nv",
        "old town " * 400,
    ]
    return [
        make_tool_call(
            request_id,
            rng.choice([*ALL_TOOLS, *ALL_TOOLS, None, "", "Compare_Models"]),
            requested_at=datetime(2024, 3, 10, rng.randrange(5), 30),
            origin=rng.choice(place_names),
            destination=rng.choice(place_names),
            zone_name=rng.choice(place_names),
            distance_text=rng.choice(
                [
                    None,
                    None,
                    None,
                    "",
                    " 3.5 ",
                    "-2",
                    "0",
                    "1e3",
                    "1e999",
                    "far",
                    "7d",
                    "NaN",
                ]
            ),
            travel_hour=rng.choice([None, -1, 0, 17, 1730]),
            weather=rng.choice([None, "", "Heavy RAIN", "snow", "snow grains"]),
        )
        for request_id in range(300)
    ]


def _make_edge_case_lines(rng: random.Random) -> list[dict]:
    malformed_lines = [
        "",
        "   ",
        CSV_HEADER,
        make_csv_line()[:30],
        make_csv_line() + ",1",
        make_csv_line().replace(",", ";"),
        "," * 14,
    ]
    values = [
        "",
        '""',
        " ",
        "3",
        '"3"',
        " 4 ",
        "-2",
        "1.5",
        "2147483648",
        "1e999",
        "two",
        '"1,204.4"',
        '"a""b"',
        '"x',
    ]
    fields = schemas.METER_RECORD_SCHEMA.names

    def generate_line() -> str:
        if rng.random() < 0.2:
            return rng.choice(malformed_lines)
        return make_csv_line(**{rng.choice(fields): rng.choice(values)})

    file_names = ["trips 2024-01.csv", "trips+02%.csv"]
    return make_export_rows(
        {
            file_name: [CSV_HEADER, *(generate_line() for _ in range(200))]
            for file_name in file_names
        }
        | {"bare": [CSV_HEADER]}
    )


def _to_arrow_table(rows: list[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))

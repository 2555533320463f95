"""Tests for column expressions, using plain Python as the reference."""

import random
import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from fareline.functions import formatting, labels, measures, parsing
from fareline.sources.schemas import DOUBLE, INT, STRING, schema
from tests.samples import create_df, enumerate_strings


def evaluate(spark, expression, values, data_type=STRING):
    """Evaluate the expression for each value of column ``x`` and return the results."""
    df = create_df(spark, [{"x": value} for value in values], schema(x=data_type))
    return [row[0] for row in df.select(expression).collect()]


def parse_time_strict(text):
    if not re.fullmatch(
        r"\d\d/\d\d/\d{4} \d\d:\d\d:[0-5]\d [ap]m", text or "", re.ASCII | re.IGNORECASE
    ):
        return None
    try:
        return datetime.strptime(text, "%m/%d/%Y %I:%M:%S %p")
    except ValueError:
        return None


def assert_parsing_matches_python(spark, texts):
    parsers = (
        parsing.readable_time,
        parsing.readable_date,
        parsing.readable_hour,
        parsing.readable_seconds,
    )
    for text, actual in zip(
        texts,
        evaluate(spark, F.struct(*(parser("x") for parser in parsers)), texts),
        strict=True,
    ):
        timestamp = parse_time_strict(text)
        expected = timestamp and (
            timestamp,
            timestamp.date(),
            timestamp.hour,
            (timestamp - datetime(1970, 1, 1)).total_seconds(),
        )
        assert tuple(actual) == (expected or (None,) * 4), text


def test_parses_only_valid_calendar_dates(spark):
    years = (0, 1900, 2000, 2023, 2024, 2096, 2100, 2400, 9999)
    dates = [
        f"{month:02}/{day:02}/{year:04}"
        for year in years
        for month in range(14)
        for day in range(33)
    ]
    assert_parsing_matches_python(spark, [f"{day} 11:59:59 PM" for day in dates])


def test_12_hour_time_parsing_ignores_dst_transitions(spark):
    times = [
        f"{hour:02}:30:00 {am_pm}"
        for hour in range(14)
        for am_pm in ("AM", "PM", "am", "pM")
    ]
    assert_parsing_matches_python(
        spark,
        [f"{day} {time}" for day in ("03/10/2024", "11/03/2024") for time in times],
    )


def test_timestamps_with_single_character_edits_are_parsed_strictly(spark):
    # Synthetic corruptions: replace, insert or delete a character at every position.
    valid = "02/28/2023 12:05:09 PM"
    replacements = ["", " ", "\n", "0", "3", "6", "9", "+", "/", "P", "\u0663"]
    texts = [
        valid[:pos] + char + valid[pos + num_deleted :]
        for pos in range(23)
        for char in replacements
        for num_deleted in (0, 1)
    ]
    assert_parsing_matches_python(spark, [*texts, None, ""])


def test_number_parsing(spark):
    valid = {
        "-2": -2.0,
        ".5": 0.5,
        "1.": 1.0,
        "+1.2e1": 12.0,
        "  7 ": 7.0,
        "1E-400": 0.0,
    }
    invalid = [
        None,
        "",
        " ",
        "T",
        "3,5",
        "$7",
        "NaN",
        "Infinity",
        "1e999",
        "7d",
        "0x10",
        "1 2",
        ".",
        "\t1",
        "1\n",
    ]
    parsed = evaluate(spark, parsing.readable_number("x"), [*valid, *invalid])
    assert parsed == [*valid.values(), *[None] * len(invalid)]


def test_integer_parsing(spark):
    expected = {
        " -07 ": -7,
        "+3": 3,
        str(2**63 - 1): 2**63 - 1,
        str(2**63): None,
        "1.0": None,
        "1e2": None,
        "": None,
    }
    assert evaluate(spark, parsing.readable_integer("x"), expected) == list(
        expected.values()
    )


@pytest.mark.parametrize(
    ("reader", "kind"),
    [(parsing.readable_number, float), (parsing.readable_integer, int)],
)
def test_numeric_parsing_matches_python_on_short_strings(spark, reader, kind):
    def parse_in_python(text):
        try:
            return kind(text)
        except ValueError:
            return None

    texts = enumerate_strings("+-.e10 ", longest=5)
    assert evaluate(spark, reader("x"), texts) == list(map(parse_in_python, texts))


def test_long_non_numeric_strings_parse_to_null(spark):
    assert evaluate(
        spark, parsing.readable_number("x"), ["1" * 1_000_000 + "x", " " * 1_000_000]
    ) == [None, None]


def test_normalize_place_only_lowercases_and_trims(spark):
    texts = ["\u00a0\t Old  TOWN\u3000\r\n", "ÉIRE", "E\u0301", "\u200bx", "\u2003"]
    assert evaluate(spark, parsing.normalize_place("x"), texts) == [
        "old  town",
        "éire",
        "e\u0301",
        "\u200bx",
        "",
    ]


def test_rush_hour_runs_from_16_to_19(spark):
    bins = evaluate(spark, labels.time_bin(F.col("x")), [15, 16, 19, 20, None], INT)
    assert bins == ["Off_Peak", "Rush_Hour", "Rush_Hour", "Off_Peak", "Off_Peak"]


def test_temperature_bands_truncate_toward_zero(spark):
    temperatures = [-14.0, -10.0, -9.9, -0.5, 9.9, 10.0, 49.9, None, 1e300]
    bands = evaluate(spark, labels.temperature_band(F.col("x")), temperatures, DOUBLE)
    assert bands == [-10, -10, 0, 0, 0, 10, 40, None, None]


@pytest.mark.parametrize("decimals", [1, 2])
def test_fixed_decimals_match_printf(spark, decimals):
    numbers = [
        *(thousandths / 1000 for thousandths in range(-1000, 20_000, 5)),
        1e-9,
        1234567.891,
        1e15,
    ]
    formatted = evaluate(
        spark, formatting.format_fixed(F.col("x"), decimals), numbers, DOUBLE
    )
    assert formatted == [f"{number:.{decimals}f}" for number in numbers]


def test_signed_dollars_use_plus_only_for_positive_amounts(spark):
    formatted = evaluate(
        spark, formatting.format_signed_dollars(F.col("x")), [1.2, 0.0, -0.456], DOUBLE
    )
    assert formatted == ["+$1.20", "-$0.00", "-$0.46"]


def test_rounded_means_match_decimal_arithmetic(spark):
    rng = random.Random(3)
    groups = [
        [Decimal(rng.randint(-300, 300)) / 100 for _ in range(rng.choice([2, 4]))]
        for _ in range(400)
    ]
    rows = [
        {"group": index, "x": float(amount)}
        for index, amounts in enumerate(groups)
        for amount in amounts
    ]
    means_df = (
        create_df(spark, [*rows, {"group": -1}], schema(group=INT, x=DOUBLE))
        .select(
            "group",
            measures.to_millionths("x").alias("total"),
            F.col("x").isNotNull().cast("int").alias("count"),
        )
        .groupBy("group")
        .agg(measures.mean_to_two_decimals("total", "count"))
    )
    expected = [
        (sum(amounts) / len(amounts)).quantize(Decimal("0.01"), ROUND_HALF_UP)
        for amounts in groups
    ]
    assert dict(means_df.collect()) == {
        -1: None,
        **dict(enumerate(map(float, expected))),
    }

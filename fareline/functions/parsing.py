"""Strict parsers for raw strings. Malformed input returns null and never fails a job.

The parsers take the name of a string column. Nearly every query uses them, so they are written as SQL
expressions, which need one JVM call instead of one per operator.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers prevent backtracking, so long invalid strings are rejected in linear time.
INTEGER_PATTERN = r" *+[+-]?+\d++ *+"
NUMBER_PATTERN = r" *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+"

# Meter timestamps use the format MM/dd/yyyy hh:mm:ss AM. The pattern also validates the calendar date, so a
# query can extract just the date or the hour instead of building a timestamp for every row.
_MONTH_AND_DAY = (
    r"(?:0[1-9]|1[0-2])/(?:0[1-9]|1\d|2[0-8])"
    r"|(?:0[13-9]|1[0-2])/(?:29|30)"
    r"|(?:0[13578]|1[02])/31"
)
_MULTIPLE_OF_FOUR = r"(?:0[48]|[2468][048]|[13579][26])"
_LEAP_DAY = rf"02/29/(?:\d\d{_MULTIPLE_OF_FOUR}|{_MULTIPLE_OF_FOUR}00)"
_TIME_OF_DAY = r"(?:0[1-9]|1[0-2]):[0-5]\d:[0-5]\d [AaPp][Mm]"
_METER_TIME = rf"(?:(?:{_MONTH_AND_DAY})/(?!0000)\d\d\d\d|{_LEAP_DAY}) {_TIME_OF_DAY}"

# Spark CSV reader and writer options that make a doubled quote the only escape sequence (RFC 4180).
CSV_QUOTING = {"escape": '"', "charToEscapeQuoteEscaping": '"'}

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def finite_or_null(number: Column) -> Column:
    """Replace infinity and NaN with null. Spark would otherwise order NaN above every other value."""
    return F.when(F.abs(number) < math.inf, number)


def readable_number(text: str) -> Column:
    """Parse a finite double with optional sign, decimal point and exponent, ignoring surrounding spaces."""
    cast_sql = f"try_cast({text} AS DOUBLE)"
    return F.expr(
        f"if({_full_match_sql(text, NUMBER_PATTERN)} AND abs({cast_sql}) < double('inf'), {cast_sql}, NULL)"
    )


def readable_integer(text: str) -> Column:
    """Parse a 64-bit integer, rejecting decimal points and exponents."""
    return F.expr(
        f"if({_full_match_sql(text, INTEGER_PATTERN)}, try_cast({text} AS BIGINT), NULL)"
    )


def is_valid_meter_time(text: str) -> Column:
    """Return whether the string exactly matches the meter timestamp format and has a valid calendar date."""
    return F.expr(_full_match_sql(text, _METER_TIME))


def readable_date(text: str) -> Column:
    """Extract the date from a meter timestamp."""
    return _from_meter_time(text, "make_date({year}, {month}, {day})")


def readable_hour(text: str) -> Column:
    """Extract the hour (0 to 23) from a meter timestamp."""
    return _from_meter_time(text, "{hour}")


def readable_time(text: str) -> Column:
    """Parse a meter timestamp as TIMESTAMP_NTZ, independent of the session time zone."""
    return _from_meter_time(
        text, "make_timestamp_ntz({year}, {month}, {day}, {hour}, {minute}, {second})"
    )


def readable_seconds(text: str) -> Column:
    """Parse a meter timestamp as timezone-naive epoch seconds, which are cheaper to subtract than timestamps."""
    epoch_hours_sql = "(unix_date(make_date({year}, {month}, {day})) * 24L + {hour})"
    return _from_meter_time(
        text, epoch_hours_sql + " * 3600 + {minute} * 60 + {second}"
    )


def format_meter_time(ts: Column) -> Column:
    """Format a TIMESTAMP_NTZ as a meter timestamp. ``date_format`` would convert it through the session time zone."""
    day, hour = ts.cast("date"), F.hour(ts)
    time_parts = (
        (hour + 11) % 12 + 1,
        F.minute(ts),
        F.second(ts),
        F.when(hour < 12, "AM").otherwise("PM"),
    )
    text = F.format_string(
        "%02d/%02d/%04d %02d:%02d:%02d %s",
        F.month(day),
        F.day(day),
        F.year(day),
        *time_parts,
    )
    return F.when(ts.isNotNull(), text)


def normalize_place(text: str) -> Column:
    """Trim and lowercase a user-entered place name for lookup."""
    return F.lower(F.btrim(text, F.lit(WHITE_SPACE)))


def _full_match_sql(text: str, pattern: str) -> str:
    return rf"{text} RLIKE r'\A(?:{pattern})\z'"


def _from_meter_time(text: str, formula: str) -> Column:
    def extract_int(position: int, width: int = 2) -> str:
        # Valid timestamps are ASCII, and slicing bytes is faster than slicing characters.
        return (
            f"try_cast(string(substring(binary({text}), {position}, {width})) AS INT)"
        )

    value_sql = formula.format(
        month=extract_int(1),
        day=extract_int(4),
        year=extract_int(7, width=4),
        hour=f"{extract_int(12)} % 12 + if(contains({text}, 'P') OR contains({text}, 'p'), 12, 0)",
        minute=extract_int(15),
        second=extract_int(18),
    )
    return F.expr(f"if({_full_match_sql(text, _METER_TIME)}, {value_sql}, NULL)")

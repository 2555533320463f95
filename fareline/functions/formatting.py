"""Number and string formatting for tool replies."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_template(template: str, *values: Column) -> Column:
    """Replace each ``{}`` with the next value. The template is split once on the driver, not per row."""
    first, *rest = template.split("{}")
    parts = [
        part
        for value, text in zip(values, rest, strict=True)
        for part in (value.cast("string"), F.lit(text))
    ]
    return F.concat(F.lit(first), *parts)


def format_fixed(number: Column, decimals: int) -> Column:
    """Format a double with fixed decimal places and no thousands separator, exactly matching C's ``%.nf``."""
    return F.call_function("format_number", number, F.lit("0." + "0" * decimals))


def format_dollars(amount: Column) -> Column:
    """Format a dollar amount, such as ``$12.50``."""
    return F.concat(F.lit("$"), format_fixed(amount, 2))


def format_signed_dollars(amount: Column) -> Column:
    """Format a signed dollar amount, such as ``+$1.20``. Zero and negative amounts get a minus sign."""
    return F.concat(
        F.when(amount > 0, "+").otherwise("-"), format_dollars(F.abs(amount))
    )

"""Strict parsers for scraped text. Malformed input becomes null and never fails a job."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, nanvl, substr, translate, trim, when

_PLAIN_DOLLARS = r"\A\$[0-9]++\.[0-9]++\z"
_PADDED_DECIMAL = r"\A *+-?[0-9]++(?:\.[0-9]++)? *+\z"
_WHOLE_NUMBER = r"\A-?[0-9]++\z"
_NUMBER = r"\A-?[0-9]++(?:\.[0-9]++)?(?:[eE][-+]?[0-9]++)?\z"
_ISO_DATE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_price(text: Column) -> Column:
    """Parse a price such as ``$1,200.00`` as a double.

    Dollar signs, commas and surrounding spaces are stripped. An empty result parses as 0;
    any other non-decimal value is null. The common format is tried first as a fast path that needs
    no cleanup, which halves the cost on calendar data.
    """
    stripped = translate(text, "$,", "")
    return (
        when(text.rlike(_PLAIN_DOLLARS), substr(text, lit(2)).cast("double"))
        .when(stripped.rlike(_PADDED_DECIMAL), stripped.cast("double"))
        .when(trim(stripped) == "", 0.0)
    )


def parse_availability(flag: Column) -> Column:
    """Parse ``t`` (available) as true and ``f`` (booked) as false. Anything but an exact match is null."""
    return when(flag.isin("t", "f"), flag == "t")


def parse_whole_number(text: Column) -> Column:
    """Parse an integer as a bigint without casting through double, so long IDs do not lose precision."""
    return when(text.rlike(_WHOLE_NUMBER), text.try_cast("bigint"))


def parse_number(text: Column) -> Column:
    """Parse a number in decimal or scientific notation. Literals such as ``Infinity`` become null."""
    return when(text.rlike(_NUMBER), text.try_cast("double"))


def parse_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date. Invalid dates become null."""
    return when(text.rlike(_ISO_DATE), text.try_cast("date"))


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null, since Spark sorts NaN above every number and propagates it through sums."""
    return nanvl(value, lit(None).cast("double"))

"""Small scalar helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# IANA time zone of each city, looked up by its exact, case-sensitive name.
CITY_TIMEZONES = {
    "Adelaide": "Australia/Adelaide",
    "Brisbane": "Australia/Brisbane",
    "Cairns": "Australia/Brisbane",
    "Gold Coast": "Australia/Brisbane",
    "Ipswich": "Australia/Brisbane",
    "Mackay": "Australia/Brisbane",
    "Rockhampton": "Australia/Brisbane",
    "Toowoomba": "Australia/Brisbane",
    "Townsville": "Australia/Brisbane",
    "Darwin": "Australia/Darwin",
    "Hobart": "Australia/Hobart",
    "Launceston": "Australia/Hobart",
    "Ballarat": "Australia/Melbourne",
    "Bendigo": "Australia/Melbourne",
    "Cranbourne": "Australia/Melbourne",
    "Geelong": "Australia/Melbourne",
    "Melbourne": "Australia/Melbourne",
    "Bunbury": "Australia/Perth",
    "Perth": "Australia/Perth",
    "Canberra": "Australia/Sydney",
    "Maitland": "Australia/Sydney",
    "Newcastle": "Australia/Sydney",
    "Sydney": "Australia/Sydney",
    "Wollongong": "Australia/Sydney",
}

# Zone of any name missing from the lookup, NULL included.
DEFAULT_TIMEZONE = "Australia/Sydney"


def col_of(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def city_timezone(
    name: Column | str,
    mapping: dict[str, str] | None = None,
    default: str = DEFAULT_TIMEZONE,
) -> Column:
    """Time zone of a city by exact name; unknown or NULL names get ``default``.

    A literal map lookup: evaluated in the JVM, no Python worker involved.
    """
    mapping = CITY_TIMEZONES if mapping is None else mapping
    pairs = [F.lit(x) for kv in sorted(mapping.items()) for x in kv]
    lookup = F.create_map(*pairs)
    return F.coalesce(F.try_element_at(lookup, col_of(name)), F.lit(default))


def id_text(c: Column | str) -> Column:
    """An id as decimal text (NULL stays NULL); never raises under ANSI mode."""
    return col_of(c).try_cast("string")


# A plain decimal number: optional sign, digits, optional fraction; blanks around.
DECIMAL_PATTERN = r"^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\s*$"


def parse_decimal_comma(c: Column | str) -> Column:
    """Degrees written with a decimal point or a decimal comma, else NULL.

    Only plain decimals count: 'NaN', 'Infinity' or exponents are not read.
    """
    text = F.translate(col_of(c), ",", ".")
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def local_time(utc: Column | str, tz: Column | str) -> Column:
    """UTC ``TIMESTAMP_NTZ`` shown as wall-clock time in ``tz`` (daylight saving applied).

    ``tz`` is a column of zone names; pass ``F.lit(name)`` for a constant zone.
    """
    return F.convert_timezone(F.lit("UTC"), col_of(tz), col_of(utc))


def event_day(ts: Column | str) -> Column:
    """The UTC calendar day of a time (not shifted to any city's zone)."""
    return F.to_date(col_of(ts))


def indicator(cond: Column) -> Column:
    """1 when ``cond`` holds, 0 when it is false or NULL."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def ordered_pair(a: Column | str, b: Column | str) -> tuple[Column, Column]:
    """(smaller, larger) of two texts, so direction does not matter."""
    a, b = col_of(a), col_of(b)
    return F.least(a, b), F.greatest(a, b)

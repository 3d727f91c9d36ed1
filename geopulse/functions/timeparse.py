"""Parsing the text time stamps of the event log.

Two readers exist because the log's two consumers read times differently:

* ``message_time`` reads the leading ``Y-M-D h:m:s`` of a text and ignores
  whatever follows, so fractions and zone offsets are dropped and the result
  is taken as UTC. ``T``-separated and date-only texts give NULL.
* ``action_time`` reads a whole ISO-like text: a date alone (midnight), or a
  date with ``h:m`` or ``h:m:s`` and an optional fraction (truncated to
  microseconds), then optionally ``Z`` or an offset, applied to reach UTC.

Both are plain column expressions (regular expressions and Spark's cast to
``TIMESTAMP_NTZ``): they run inside whole-stage code generation, never
raise under ANSI mode, and do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading date and time of a message stamp: year of four digits, the other
# parts of one or two digits, separated by exactly '-', one space and ':'.
MESSAGE_TIME_PATTERN = r"^(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{1,2}):(\d{1,2})"

# A whole action stamp, blanks allowed at either end.
ACTION_TIME_PATTERN = (
    r"^\s*(\d{4})-(\d{1,2})-(\d{1,2})"
    r"(?:[ T](\d{1,2}):(\d{1,2})(?::(\d{1,2})(?:\.(\d{1,9}))?)?)?"
    r"(Z|[+-]\d{1,2}(?::?\d{2})?)?\s*$"
)


# The date and time part of an action stamp (group 1), without blanks or zone.
_ACTION_MAIN = r"^\s*(\d{4}-\d{1,2}-\d{1,2}(?:[ T]\d{1,2}:\d{1,2}(?::\d{1,2}(?:\.\d{1,9})?)?)?)"

# A stamp that is nothing but that part, as most are.
_ACTION_PLAIN = r"^\d{4}-\d{1,2}-\d{1,2}(?:[ T]\d{1,2}:\d{1,2}(?::\d{1,2}(?:\.\d{1,9})?)?)?\z"


def message_time(text: Column | str) -> Column:
    """UTC ``TIMESTAMP_NTZ`` from the leading ``Y-M-D h:m:s`` of ``text``, else NULL.

    One regular-expression match extracts the prefix; Spark's own cast to
    ``TIMESTAMP_NTZ`` reads it (one- or two-digit fields) and rejects
    impossible dates and times.
    """
    text = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract(text, MESSAGE_TIME_PATTERN, 0).try_cast("timestamp_ntz")


def message_time_of(datetime: Column | str, message_ts: Column | str) -> Column:
    """The message time: that of ``datetime``, else that of ``message_ts``."""
    return F.coalesce(message_time(datetime), message_time(message_ts))


def message_time_source(datetime: Column | str, message_ts: Column | str) -> Column:
    """Which stamp gave the message time: 'datetime', 'message_ts' or NULL."""
    return (
        F.when(message_time(datetime).isNotNull(), F.lit("datetime"))
        .when(message_time(message_ts).isNotNull(), F.lit("message_ts"))
    )


def _offset_minutes(zone: Column) -> Column:
    """Minutes east of UTC of '', 'Z', '+h', '+hh', '+hhmm' or '+hh:mm'."""
    digits = F.regexp_replace(zone, r"[^0-9]", "")
    n = digits.try_cast("int")
    minutes = F.when(F.length(digits) > 2, F.floor(n / 100) * 60 + n % 100).otherwise(n * 60)
    sign = F.when(F.substring(zone, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    return F.when(zone.isin("", "Z"), F.lit(0)).otherwise(sign * minutes).cast("int")


def action_time(text: Column | str) -> Column:
    """UTC ``TIMESTAMP_NTZ`` of a whole ISO-like stamp with optional offset, else NULL.

    The whole text must match ``ACTION_TIME_PATTERN``; its date-time part is
    read by Spark's cast to ``TIMESTAMP_NTZ`` (which truncates fractions to
    microseconds and rejects impossible dates), then the offset is taken off.
    Stamps without blanks or zone go straight to the cast, which saves most of the time.
    """
    text = F.col(text) if isinstance(text, str) else text
    wall = F.regexp_extract(text, _ACTION_MAIN, 1).try_cast("timestamp_ntz")
    zone = F.regexp_extract(text, ACTION_TIME_PATTERN, 8)
    return F.when(text.rlike(_ACTION_PLAIN), text.try_cast("timestamp_ntz")).when(
        text.rlike(ACTION_TIME_PATTERN), F.timestamp_add("MINUTE", -_offset_minutes(zone), wall)
    )

"""Removing one account from raw events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def names_user(user: int) -> Column:
    """Whether a raw event names ``user`` as sender, receiver, reacting or subscribing user.

    Ids written as text may have blanks around them and end in '.0'. The event's type doesn't matter.
    """
    spelled = rf"^\s*{int(user)}(\.0)?\s*$"
    named = [F.col(f"event.{c}") == F.lit(int(user)) for c in ("message_from", "message_to")]
    named += [F.col(f"event.{c}").rlike(spelled) for c in ("reaction_from", "subscription_user")]
    found = F.lit(False)
    for condition in named:
        found = found | F.coalesce(condition, F.lit(False))
    return found


def without_user(events: DataFrame, user: int) -> DataFrame:
    """The events that don't name ``user``, unchanged."""
    return events.where(~names_user(user))

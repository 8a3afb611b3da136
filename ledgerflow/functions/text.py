"""Text and date helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def space_tokens(text: Column) -> Column:
    """Tokens of a text split at each U+0020 space and nowhere else.

    Empty tokens between two spaces or before a leading space are kept; empty tokens
    at the end are dropped.  A text made only of spaces has no token, the empty text
    has one empty token and a null text has none.  Tabs and newlines stay inside
    tokens.  (``rtrim`` removes only U+0020 and the split pattern is a single space.)
    """
    trimmed = F.rtrim(text)
    return (F.when(text == "", F.array(F.lit("")))
            .when(trimmed == "", F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, " ", -1)))


def alert_line(account_id: Column) -> Column:
    """The text an alert prints: ``Alert{id=N}``."""
    return F.concat(F.lit("Alert{id="), account_id.cast("string"), F.lit("}"))


def utc_date(ts: Column | str) -> Column:
    """The date of a timestamp in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86_400).cast("int"))


def written_date(text: Column) -> Column:
    """The date in a text that reads exactly ``yyyy-MM-dd HH:mm:ss`` or ``yyyy-MM-ddTHH:mm:ssZ``.

    Null for other forms, and for dates and times that don't exist.
    """
    time = "([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
    return F.when(text.rlike(rf"\A[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( {time}|T{time}Z)\z"),
                  F.substring(text, 1, 10).try_cast("date"))

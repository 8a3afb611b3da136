"""Card lines: headerless, unquoted comma-separated text with positional fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.schemas import CARD_FIELDS


def split_fields(line: Column) -> Column:
    """All comma-separated fields of a line; empty fields stay ``''``, trailing ones too."""
    return F.split(line, ",", -1)


def card_fields(parts: Column) -> list[Column]:
    """The eight card fields by position; a field past the end of the line is null."""
    return [F.get(parts, i).alias(name) for i, name in enumerate(CARD_FIELDS)]


def render_card_line(first_seven: list[Column], card_number: Column) -> Column:
    """Seven fields joined by ``,`` with null written as ``null``, then the card number if any."""
    base = F.concat_ws(",", *[F.coalesce(c, F.lit("null")) for c in first_seven])
    present = card_number.isNotNull() & (card_number != "")
    return F.when(present, F.concat(base, F.lit(","), card_number)).otherwise(base)

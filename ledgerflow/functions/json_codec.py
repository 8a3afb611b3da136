"""JSON codec of payment messages, as native column expressions.

Decoding is strict about shape and lenient about number form, as a message consumer
bound to the payment record is:

- the value must be exactly one JSON object (no trailing text, no second value),
  with standard JSON only (no single quotes, NaN, leading zeros or comments) and no
  name given twice;
- every field name must be one of the seven payment fields, case included;
- ``transId``, ``amount`` and ``totalAmount`` take a JSON integer, a JSON decimal cut
  toward zero, or a string holding such a number; anything else, or a value outside
  the 64-bit range, rejects the message.  No number passes through a double;
- the text fields are kept exactly as sent;
- a missing or null field is null, except ``transId``, which defaults to 0.

Decoding yields the typed fields and a ``fault`` that is null for accepted messages,
``'unknown_field'`` when the only fault is an unknown field name, and ``'malformed'``
otherwise.  Each message is parsed once, into variants.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.schemas import PAYMENT_FIELDS, PAYMENT_NUMBER_FIELDS

MALFORMED = "malformed"
UNKNOWN_FIELD = "unknown_field"

# A decimal number in plain or exponent form, as JSON writes it.
_NUMBER_TEXT = r"^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def message_text(value: Column) -> Column:
    """Message bytes as UTF-8 text; invalid byte sequences become U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def sealed(raw: Column) -> Column:
    """The text parsed as the first element of an array whose second is the text's checksum.

    The parser stops where a value ends, so text behind it would go unseen; here it takes the
    place of the checksum.  Null when the text is not JSON.
    """
    return F.try_parse_json(F.concat(F.lit("["), raw, F.lit(","), F.xxhash64(raw).cast("string"), F.lit("]")))


def message_object(raw: Column, parsed: Column) -> Column:
    """The fields of a ``sealed`` text by name; null when it is anything but one JSON object."""
    whole = F.try_variant_get(parsed, "$[1]", "long") == F.xxhash64(raw)
    return F.when(whole, F.try_variant_get(parsed, "$[0]", "map<string,variant>"))


def _whole_number(text: Column) -> Column:
    """Number text -> BIGINT cut toward zero; null when not a number or out of range."""
    # Digits beyond the decimal's scale are cut off, since a cast would round them.
    as_decimal = F.regexp_replace(text, r"(\.[0-9]{18})[0-9]+", "$1").try_cast("decimal(38,18)")
    return (F.when(text.rlike("^-?[0-9]{1,18}$"), text.try_cast("bigint"))
            .when(text.rlike(_NUMBER_TEXT), as_decimal.try_cast("bigint")))


def field_text(raw: Column, fields: Column, name: str) -> Column:
    """A field as text: the content of a string, or a number as it was sent; else null for text fields.

    Variants hold numbers with an exponent, or of more than 38 digits, as doubles.  Those are read
    from the message again; inside a string the quotes around the name would be escaped.
    """
    value = F.try_element_at(fields, F.lit(name))
    kind, text = F.schema_of_variant(value), value.try_cast("string")
    if name not in PAYMENT_NUMBER_FIELDS:
        return F.when(kind == "STRING", text)
    sent = F.regexp_extract(raw, rf'"{name}"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1)
    return F.when(kind == "DOUBLE", F.coalesce(F.nullif(sent, F.lit("")), text)).otherwise(text)


def typed_field(text: Column, name: str) -> Column:
    """A field from its text; null when a number field holds no number."""
    return _whole_number(text) if name in PAYMENT_NUMBER_FIELDS else text


def payment_fault(fields: Column, typed: dict[str, Column]) -> Column:
    """Null for an accepted message, else ``'unknown_field'`` or ``'malformed'``."""
    mistyped, known = F.lit(False), F.lit(0)
    for name, column in typed.items():
        value = F.try_element_at(fields, F.lit(name))
        mistyped = mistyped | (column.isNull() & value.isNotNull() & ~F.is_variant_null(value))
        known = known + value.isNotNull().cast("int")
    return (F.when(fields.isNull() | mistyped, F.lit(MALFORMED))
            .when(F.size(fields) > known, F.lit(UNKNOWN_FIELD)))


def encode_payment(*fields: Column) -> Column:
    """JSON text of one object holding the non-null fields under their own names.

    ``to_json`` leaves out null fields, writes numbers as JSON numbers and escapes
    text as JSON requires, so decoding the text again gives back the same fields.
    """
    return F.to_json(F.struct(*fields))

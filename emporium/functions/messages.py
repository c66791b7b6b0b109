"""Column expressions that read fields out of a landed JSON message.

Each message is parsed once into a ``VARIANT`` (``try_parse_json``), and its
fields are taken out together, each as a small variant of its own. Unlike
``from_json`` with a fixed schema, a variant keeps the JSON type of its
value, so the rules can tell a JSON integer ``6`` from the text ``"6"`` or the
decimal ``6.0``, and a malformed message from a message with one badly typed field.

Field names on the wire are kept as sent: ``timestamp``, ``kullanici_id``
(user), ``olay_tipi`` (event type), ``ilgili_id`` (related item) and the
nested ``raw_data`` object.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from emporium.functions.timecols import parse_utc_millis

# Wire names of the message fields, and the Silver column each one feeds.
WIRE_TIMESTAMP = "timestamp"
WIRE_USER = "kullanici_id"
WIRE_EVENT_TYPE = "olay_tipi"
WIRE_ITEM = "ilgili_id"
WIRE_RAW = "raw_data"
WIRE_INVOICE = "Invoice"
WIRE_STOCK_CODE = "StockCode"
WIRE_DESCRIPTION = "Description"
WIRE_QUANTITY = "Quantity"
WIRE_PRICE = "Price"
WIRE_COUNTRY = "Country"

# The fields of a message, each with whatever JSON value it has.
_RAW_FIELDS = ", ".join(f"{n}: variant" for n in [
    WIRE_INVOICE, WIRE_STOCK_CODE, WIRE_DESCRIPTION, WIRE_QUANTITY, WIRE_PRICE, WIRE_COUNTRY])
_FIELDS = ", ".join(f"{n}: variant" for n in [WIRE_TIMESTAMP, WIRE_USER, WIRE_EVENT_TYPE, WIRE_ITEM])
MESSAGE_TYPE = f"struct<{_FIELDS}, {WIRE_RAW}: struct<{_RAW_FIELDS}>>"

# JSON whitespace before the opening brace of an object.
_OBJECT_START = r"^[ \t\r\n]*\{"
# Follows the message in a list, to show where the message ends.
_END = "end"


def parse_message(value: Column | str) -> Column:
    """The message text and an end mark as a VARIANT list; null when that is not valid JSON.

    The parser stops after one value and ignores what follows it. Inside a
    list, text after the message is an error or adds values before the end mark.
    """
    v = F.col(value) if isinstance(value, str) else value
    return F.try_parse_json(F.concat(F.lit("["), v, F.lit(f',"{_END}"]')))


def whole_message(listed: Column) -> Column:
    """The fields of the message out of :func:`parse_message`; null when it is no object or other text followed it."""
    # A JSON null in third place is a value too, which only a missing place is not.
    alone = (F.try_variant_get(listed, "$[1]", "string") == F.lit(_END)) & F.try_variant_get(listed, "$[2]", "variant").isNull()
    return F.when(alone, F.try_variant_get(listed, "$[0]", MESSAGE_TYPE))


def is_object(value: Column | str, msg: Column) -> Column:
    """The message is a JSON object (valid JSON whose first token is ``{``)."""
    v = F.col(value) if isinstance(value, str) else value
    return v.rlike(_OBJECT_START) & msg.isNotNull()


def _field(msg: Column, names: tuple[str, ...]) -> Column:
    return reduce(Column.getField, names, msg)


def _get(field: Column, type_: str) -> Column:
    return F.try_variant_get(field, "$", type_)


def text_field(msg: Column, *names: str) -> Column:
    """A field as text when it is a JSON string; null when absent, null or of another type."""
    field = _field(msg, names)
    return F.when(F.schema_of_variant(field) == F.lit("STRING"), _get(field, "string"))


def id_field(msg: Column, *names: str) -> Column:
    """A field as text when it is a JSON string or number; a number becomes its decimal digits.

    Numbers of up to 38 digits are exact. Longer ones, and those written with
    an exponent, have the digits of the nearest double.
    """
    field = _field(msg, names)
    kind, text = F.schema_of_variant(field), _get(field, "string")
    as_written = kind.isin("STRING", "BIGINT") | kind.startswith("DECIMAL")
    fraction = F.regexp_replace(_get(field, "decimal(38,10)").cast("string"), r"\.?0+$", "")
    large = _get(field, "decimal(38,0)").cast("string")
    return F.when(as_written, text).when(kind == F.lit("DOUBLE"), F.coalesce(fraction, large, text))


def integer_field(msg: Column, *names: str, type_: str = "int") -> Column:
    """A field as an integer ``type_`` when it is a JSON integer in range; text, decimals and others give null."""
    field = _field(msg, names)
    return F.when(F.schema_of_variant(field) == F.lit("BIGINT"), _get(field, type_))


def number_field(msg: Column, *names: str, type_: str = "decimal(18,4)") -> Column:
    """A field cast to ``type_`` when it is a JSON number; text and others give null."""
    field = _field(msg, names)
    kind = F.schema_of_variant(field)
    is_number = (kind == F.lit("BIGINT")) | (kind == F.lit("DOUBLE")) | kind.startswith("DECIMAL")
    return F.when(is_number, _get(field, type_))


def event_ts(msg: Column) -> Column:
    return parse_utc_millis(text_field(msg, WIRE_TIMESTAMP))


def message_columns(msg: Column) -> dict[str, Column]:
    """Silver columns read from a parsed message, before amount and date."""
    return {
        "event_ts": event_ts(msg),
        "user_id": id_field(msg, WIRE_USER),
        "event_type": text_field(msg, WIRE_EVENT_TYPE),
        "item_id": text_field(msg, WIRE_ITEM),
        "invoice": text_field(msg, WIRE_RAW, WIRE_INVOICE),
        "stock_code": text_field(msg, WIRE_RAW, WIRE_STOCK_CODE),
        "description": text_field(msg, WIRE_RAW, WIRE_DESCRIPTION),
        "quantity": integer_field(msg, WIRE_RAW, WIRE_QUANTITY),
        "price": number_field(msg, WIRE_RAW, WIRE_PRICE),
    }


def country_field(msg: Column) -> Column:
    return text_field(msg, WIRE_RAW, WIRE_COUNTRY)

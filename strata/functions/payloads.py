"""Exchange-rate event bodies: UTF-8 JSON in a binary ``Body`` column.

The declared body schema is matched by exact, case-sensitive field path.  A
missing field, a JSON null, or any field of an unparsable, empty or NULL body
decodes to NULL; text is kept exactly as sent.  The rate is read as
``decimal(18,6)`` from a JSON number or from quoted numeric text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType, StructField, StructType

RATE_TYPE = DecimalType(18, 6)

EVENT_BODY_SCHEMA = StructType(
    [
        StructField("Id", StringType()),
        StructField("CurrencyCode", StringType()),
        StructField("CreatedDate", StringType()),
        StructField(
            "Data",
            StructType([StructField("IssueDate", StringType()), StructField("ExchangeRate", StringType())]),
        ),
    ]
)

# Leaf path of the body -> bronze column name.
BODY_FIELDS = {
    "Data.IssueDate": "IssueDate",
    "CreatedDate": "CreatedDate",
    "CurrencyCode": "CurrencyCode",
    "Id": "Id",
    "Data.ExchangeRate": "ExchangeRate",
}


def body_text(body: Column) -> Column:
    """The body as UTF-8 text."""
    return body.cast("string")


def is_json_object(text: Column) -> Column:
    """True for text holding one JSON object and nothing else; False for NULL, empty, invalid or other JSON.

    The keys are read without looking past the object, so the text must also be
    the only element of an array.
    """
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    return F.coalesce(F.json_object_keys(text).isNotNull() & alone, F.lit(False))


def decode_body(body: Column, schema: StructType = EVENT_BODY_SCHEMA) -> Column:
    """Parse the body to a struct of the declared schema.

    A body that is not a JSON object (invalid, truncated, empty, NULL, an
    array or a scalar) yields NULL in every field.  The object check is
    needed: on a truncated body ``from_json`` alone keeps the fields read
    before the break.
    """
    text = body_text(body)
    return F.when(is_json_object(text), F.from_json(text, schema, {"mode": "PERMISSIVE"}))


def flatten(decoded: Column, mapping: dict[str, str] = BODY_FIELDS) -> list[Column]:
    """One column per mapped leaf path of a decoded body."""
    out = []
    for path, alias in mapping.items():
        c = decoded
        for part in path.split("."):
            c = c.getField(part)
        if alias == "ExchangeRate":
            # Read as text first: the JSON reader takes "1,5" for 15.
            c = c.try_cast(RATE_TYPE)
        out.append(c.alias(alias))
    return out

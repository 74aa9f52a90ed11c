"""JSON payload expressions: sizes, numbers read from text, typed item arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def payload_length(body: Column) -> Column:
    """Element count of a JSON array, key count of a JSON object, else null."""
    keys = F.json_object_keys(body)
    return F.coalesce(F.json_array_length(body),
                      F.when(keys.isNotNull(), F.size(keys))).cast("int")


def whole_number(text: Column) -> Column:
    """Decimal text of a whole number as BIGINT; anything else gives null."""
    return F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("BIGINT"))


def json_string_field(body: Column, field: str) -> Column:
    """Top-level string field of a JSON object body; null for arrays or non-JSON."""
    return F.when(F.json_object_keys(body).isNotNull(),
                  F.get_json_object(body, f"$.{field}"))


def json_items(body: Column, item_schema: str) -> Column:
    """Parse a JSON array body into ``array<struct>`` of the fields named in ``item_schema``.

    Only the listed fields are materialised; a body that is not an array gives null.
    Every element gives an item: one that is not an object has null fields.
    """
    elements = F.from_json(body, "array<string>")
    return F.when(F.json_array_length(body).isNotNull(),
                  F.transform(elements, lambda element: F.from_json(element, f"struct<{item_schema}>")))

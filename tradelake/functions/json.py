"""JSON payloads of the order-item topic.

Payloads are decoded with ``from_json`` against the item schema.  Numbers
and flags are read typed, which gives null for a quoted number, a fraction in
an integer field or an overflow while the other fields still decode.  Text
fields are read as VARIANT and kept only when their JSON type is a string,
so a number never turns into text.  The text is parsed as the first element of a
JSON array whose second element carries a hash of the text.  Only if the array holds
these two was the text exactly one object: cut-off payloads, several objects, a stray
bracket and trailing text decode to nulls, never to partial rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# JSON kinds (as ``schema_of_variant`` names them) a column of each type accepts.
_ACCEPTED_KINDS = {
    "bigint": ("BIGINT",),
    "int": ("BIGINT",),
    "double": ("BIGINT", "DOUBLE", "DECIMAL"),
    "boolean": ("BOOLEAN",),
    "string": ("STRING",),
}


def payload_text(value: str | Column) -> Column:
    """Message bytes as UTF-8 text; bytes that are not valid UTF-8 give null."""
    col = F.col(value) if isinstance(value, str) else value
    return F.when(F.is_valid_utf8(col), col.cast("string"))


def field_kind(node: Column) -> Column:
    """The JSON kind of a VARIANT node, e.g. ``BIGINT``, ``DECIMAL(7,2)``, ``STRING``, ``VOID`` for JSON null."""
    return F.schema_of_variant(node)


def kind_accepted(kind: Column, data_type: T.DataType) -> Column:
    """True when a JSON node of ``kind`` may be cast to ``data_type``."""
    cond = F.lit(False)
    for k in _ACCEPTED_KINDS[data_type.simpleString()]:
        cond = cond | (kind.startswith(k) if k == "DECIMAL" else kind == F.lit(k))
    return cond


def payload_schema(schema: T.StructType, all_variant: bool = False) -> T.StructType:
    """The ``from_json`` schema of one object: text fields (or all fields) as VARIANT."""
    return T.StructType(
        [
            T.StructField(f.name, T.VariantType() if all_variant or isinstance(f.dataType, T.StringType) else f.dataType)
            for f in schema.fields
        ]
    )


def parse_payload(value: str | Column, schema: T.StructType, all_variant: bool = False) -> Column:
    """A one-element array with the payload parsed against ``schema`` (see :func:`payload_schema`).

    The element is null unless the payload is exactly one complete JSON object.  ``schema`` needs a field of whole numbers.  Being an array, the result can be
    expanded with ``inline`` or ``transform``, and either keeps the optimizer from repeating the parse for each field.
    """
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    text = payload_text(value)
    mark = next(f.name for f in schema.fields if isinstance(f.dataType, T.LongType))
    digest = F.xxhash64(text)
    framed = F.concat(F.lit("["), text, F.lit(f',{{"{mark}":'), digest.cast("string"), F.lit("}]"))
    elements = F.from_json(framed, T.ArrayType(payload_schema(schema, all_variant)), strict)

    def only_object(found: Column) -> Column:
        last = F.get(found, F.lit(1)).getField(mark)
        seen = F.try_variant_get(last, "$", "bigint") if all_variant else last
        return F.when((F.size(found) == 2) & (seen == digest), F.get(found, F.lit(0)))

    return F.transform(F.array(elements), only_object)


def typed_text(node: Column) -> Column:
    """A VARIANT node as text when it holds a JSON string, else null."""
    return F.when(field_kind(node) == "STRING", F.variant_get(node, "$", "string"))


def json_encode(*columns: str | Column) -> Column:
    """Serialise columns as one JSON object per row; null fields are written as JSON null."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})

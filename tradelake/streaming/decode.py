"""Turning topic messages into typed order-item rows.

The same functions serve a batch read of the topic and a streaming read:
they are stateless column expressions with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelake.functions.dates import parse_date
from tradelake.functions.json import field_kind, kind_accepted, parse_payload, typed_text
from tradelake.schemas import ORDER_ITEM_FIELDS, ORDER_ITEM_WIRE_SCHEMA


def _sql_type(data_type) -> str:
    return data_type.simpleString()


def decode_order_items(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One typed order-item row per message, repeats kept.

    Ids are 64-bit; money, discount and campaign id accept any JSON number;
    text is never trimmed.  A field that is absent, JSON null or of the wrong
    JSON type is null while the others still decode; extra fields are ignored.
    ``order_date`` becomes a date only when it is exactly ``yyyy-MM-dd``.  A
    null, cut-off or non-JSON payload gives a row of nulls.  Envelope columns
    named in ``keep`` (such as ``timestamp``, ``partition``, ``offset``) are
    carried along after the 18 item columns.
    """
    # Filters on the decoded columns stay above this expansion, so each payload is parsed once.
    parsed = messages.select(F.inline(parse_payload("value", ORDER_ITEM_WIRE_SCHEMA)), *keep)
    cols = []
    for name, data_type in ORDER_ITEM_FIELDS:
        col = F.col(name)
        if isinstance(data_type, T.StringType):
            col = typed_text(col)
        if name == "order_date":
            col = parse_date(col)
        cols.append(col.alias(name))
    return parsed.select(*cols, *keep)


QUARANTINE_REASONS = ("null_value", "not_json", "missing_field", "wrong_type", "bad_date")


def _field_problem(node: Column, data_type) -> Column:
    """0 = fine (or JSON null), 1 = absent, 2 = wrong JSON type or out of range."""
    kind = field_kind(node)
    fits = kind_accepted(kind, data_type) & F.try_variant_get(node, "$", _sql_type(data_type)).isNotNull()
    return F.when(node.isNull(), 1).when((kind == "VOID") | fits, 0).otherwise(2)


def _reason_of(item: Column, value: Column) -> Column:
    problems = F.array(*[_field_problem(item.getField(n), t) for n, t in ORDER_ITEM_FIELDS])
    date_text = typed_text(item.getField("order_date"))
    return (
        F.when(value.isNull(), "null_value")
        .when(item.isNull(), "not_json")
        .when(F.array_contains(problems, 1), "missing_field")
        .when(F.array_contains(problems, 2), "wrong_type")
        .when(date_text.isNotNull() & (date_text != "") & parse_date(date_text).isNull(), "bad_date")
    )


def quarantine_reason(value: str | Column = "value") -> Column:
    """Why a message cannot become a usable order item, or null when it can.

    Checked in order: ``null_value``, ``not_json`` (not exactly one complete
    JSON object in UTF-8), ``missing_field`` (one of the 18 fields absent),
    ``wrong_type`` (a field present with a JSON type, or a value, its column
    cannot take; JSON null is allowed), ``bad_date`` (``order_date`` neither
    blank nor ``yyyy-MM-dd`` naming a real day).  The payload is parsed once
    with every field as VARIANT.
    """
    raw = F.col(value) if isinstance(value, str) else value
    parsed = parse_payload(raw, ORDER_ITEM_WIRE_SCHEMA, all_variant=True)
    return F.element_at(F.transform(parsed, lambda item: _reason_of(item, raw)), 1)


def with_quarantine_reason(messages: DataFrame) -> DataFrame:
    """The messages with a ``reason`` column (see :func:`quarantine_reason`); null for good messages."""
    return messages.withColumn("reason", quarantine_reason("value"))


def bad_messages(messages: DataFrame) -> DataFrame:
    """Messages that cannot become a usable order item, with the first reason that applies."""
    return (
        with_quarantine_reason(messages)
        .filter(F.col("reason").isNotNull())
        .select("partition", "offset", "reason")
    )


def good_messages(messages: DataFrame) -> DataFrame:
    """Messages that decode into a usable order item, in their original envelope."""
    return with_quarantine_reason(messages).filter(F.col("reason").isNull()).drop("reason")


# ------------------------------------------------ DuckDB restatement for tests

_DUCK_KINDS = {
    "bigint": ("BIGINT", "UBIGINT"),
    "int": ("BIGINT", "UBIGINT"),
    "double": ("BIGINT", "UBIGINT", "DOUBLE"),
    "boolean": ("BOOLEAN",),
    "string": ("VARCHAR",),
}
_DUCK_TYPES = {"bigint": "BIGINT", "int": "INTEGER", "double": "DOUBLE", "boolean": "BOOLEAN", "string": "VARCHAR"}


def _duck_field(name: str, data_type) -> str:
    kind = _sql_type(data_type)
    kinds = ", ".join(f"'{k}'" for k in _DUCK_KINDS[kind])
    path = f"'$.{name}'"
    extract = f"json_extract_string(j, {path})" if kind == "string" else f"json_extract(j, {path})"
    value = f"CASE WHEN json_type(j, {path}) IN ({kinds}) THEN TRY_CAST({extract} AS {_DUCK_TYPES[kind]}) END"
    if name == "order_date":
        value = (
            f"CASE WHEN length({value}) = 10 AND regexp_full_match({value}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN TRY_CAST({value} AS DATE) END"
        )
    return f"{value} AS {name}"


def decoded_messages_sql(keep: tuple[str, ...] = ()) -> str:
    """DuckDB statement decoding ``item_messages`` row by row, as :func:`decode_order_items` does."""
    carried = "".join(f", \"{c}\"" for c in keep)
    fields = ",\n  ".join(_duck_field(n, t) for n, t in ORDER_ITEM_FIELDS)
    return f"""
SELECT
  {fields}{carried}
FROM (
  SELECT *, CASE WHEN json_type(j0) = 'OBJECT' THEN j0 END AS j
  FROM (SELECT *, CASE WHEN json_valid(decode(value)) THEN decode(value) END AS j0 FROM item_messages)
)"""


DECODED_MESSAGES_SQL = decoded_messages_sql()


def _duck_problem(name: str, data_type) -> str:
    kind = _sql_type(data_type)
    kinds = ", ".join(f"'{k}'" for k in _DUCK_KINDS[kind])
    path = f"'$.{name}'"
    extract = f"json_extract_string(j, {path})" if kind == "string" else f"json_extract(j, {path})"
    return (
        f"CASE WHEN json_type(j, {path}) IS NULL THEN 1 "
        f"WHEN json_type(j, {path}) = 'NULL' THEN 0 "
        f"WHEN json_type(j, {path}) IN ({kinds}) AND TRY_CAST({extract} AS {_DUCK_TYPES[kind]}) IS NOT NULL THEN 0 "
        f"ELSE 2 END"
    )


_DUCK_DATE_TEXT = "CASE WHEN json_type(j, '$.order_date') = 'VARCHAR' THEN json_extract_string(j, '$.order_date') END"

QUARANTINE_SQL = f"""
SELECT "partition", "offset", reason FROM (
  SELECT "partition", "offset",
    CASE
      WHEN value IS NULL THEN 'null_value'
      WHEN j IS NULL THEN 'not_json'
      WHEN list_contains([{", ".join(_duck_problem(n, t) for n, t in ORDER_ITEM_FIELDS)}], 1) THEN 'missing_field'
      WHEN list_contains([{", ".join(_duck_problem(n, t) for n, t in ORDER_ITEM_FIELDS)}], 2) THEN 'wrong_type'
      WHEN {_DUCK_DATE_TEXT} <> ''
           AND NOT (length({_DUCK_DATE_TEXT}) = 10
                    AND regexp_full_match({_DUCK_DATE_TEXT}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                    AND TRY_CAST({_DUCK_DATE_TEXT} AS DATE) IS NOT NULL)
        THEN 'bad_date'
    END AS reason
  FROM (
    SELECT *, CASE WHEN json_type(j0) = 'OBJECT' THEN j0 END AS j
    FROM (SELECT *, CASE WHEN json_valid(decode(value)) THEN decode(value) END AS j0 FROM item_messages)
  )
)
WHERE reason IS NOT NULL
"""

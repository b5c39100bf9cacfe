"""Incremental-load steps: change detection by key, the date cursor and merges.

The date cursor ("high-water mark") is the latest stored ``order_date`` that
reads as a date.  It is computed by one aggregation and brought back as a
single value, then applied as a literal so the filter reaches the scan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.functions.dates import date_of
from tradelake.operators.relational import dedupe_by_key, new_records, require_keys, union_by_name

_SIDE = "__side"


def order_date_mark_frame(stored: DataFrame, column: str = "order_date") -> DataFrame:
    """One row, ``max_order_date``: the latest stored date that reads as a date (null if none)."""
    return stored.agg(F.max(date_of(stored, column)).alias("max_order_date"))


def order_date_mark(stored: DataFrame, column: str = "order_date") -> dt.date | None:
    """The high-water mark as a value (one aggregated row comes back)."""
    return order_date_mark_frame(stored, column).first()["max_order_date"]


def rows_after_mark(incoming: DataFrame, mark: dt.date | None, column: str = "order_date") -> DataFrame:
    """Rows dated strictly after the mark; with no mark, every row."""
    if mark is None:
        return incoming
    return incoming.filter(date_of(incoming, column) > F.lit(mark))


def rows_from_mark(
    incoming: DataFrame,
    mark: dt.date | None,
    column: str = "order_date",
    stored: DataFrame | None = None,
    keys: Sequence[str] | None = None,
) -> DataFrame:
    """Rows dated on or after the mark.

    Without ``keys`` null dates are left out.  With ``keys`` (and the
    ``stored`` table) undated rows are admitted too and rows whose key is
    already stored are skipped; a null key matches nothing and passes.
    """
    day = date_of(incoming, column)
    if keys is None:
        return incoming if mark is None else incoming.filter(day >= F.lit(mark))
    picked = incoming if mark is None else incoming.filter(day.isNull() | (day >= F.lit(mark)))
    return new_records(picked, stored, keys)


def new_keys_delta(incoming: DataFrame, stored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert-only delta: one incoming row per non-null key that is not stored yet."""
    return dedupe_by_key(new_records(require_keys(incoming, keys), stored, keys), keys)


def merge_by_key(base: DataFrame, delta: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Union a table with a delta by column name and keep one row per key, the delta's version winning.

    All null-key rows together count as one key.  Among several rows on the
    winning side the survivor is fixed by the remaining columns.
    """
    marked = union_by_name(base.withColumn(_SIDE, F.lit(1)), delta.withColumn(_SIDE, F.lit(0)))
    return dedupe_by_key(marked, keys, prefer=[F.col(_SIDE)]).drop(_SIDE).select(*base.columns)


# Messages are ordered by their position on the topic: time, then partition, then offset.
MESSAGE_ORDER = ("timestamp", "partition", "offset")


def latest_message_rows(decoded: DataFrame, key: str = "order_item_id") -> DataFrame:
    """Per non-null key, the decoded row of its latest message (greatest timestamp, partition, offset).

    ``decoded`` carries the envelope columns of :data:`MESSAGE_ORDER`.  One
    aggregation with map-side combining; no group is collected whole.
    """
    keyed = decoded.filter(F.col(key).isNotNull())
    return dedupe_by_key(keyed, [key], prefer=[F.col(c) for c in MESSAGE_ORDER], latest=True)


def upsert_items(stored: DataFrame, decoded: DataFrame, key: str = "order_item_id") -> DataFrame:
    """Stored items updated by streamed ones: per id, the latest message's version, else a stored row.

    ``stored`` has the 18 item columns (``order_date`` typed by the silver
    rule); ``decoded`` additionally carries the message envelope.
    """
    item_columns = [c for c in decoded.columns if c not in MESSAGE_ORDER]
    streamed = require_keys(decoded, [key])
    stored_rows = require_keys(stored.withColumn("order_date", date_of(stored, "order_date")), [key])
    both = union_by_name(
        streamed.select(*item_columns, *MESSAGE_ORDER).withColumn(_SIDE, F.lit(1)),
        stored_rows.select(*item_columns)
        .withColumns({c: F.lit(None).cast(decoded.schema[c].dataType) for c in MESSAGE_ORDER})
        .withColumn(_SIDE, F.lit(0)),
    )
    order = [F.col(c) for c in (_SIDE, *MESSAGE_ORDER)]
    return dedupe_by_key(both, [key], prefer=order, latest=True).select(*item_columns)


def late_items(stored: DataFrame, decoded: DataFrame, mark: dt.date | None, key: str = "order_item_id") -> DataFrame:
    """Streamed items the date-mark load never picks up: new ids dated before the mark.

    One row per distinct (id, order_date); empty when there is no mark.
    """
    if mark is None:
        return decoded.select(key, "order_date").limit(0)
    early = decoded.filter(
        F.col(key).isNotNull() & F.col("order_date").isNotNull() & (F.col("order_date") < F.lit(mark))
    )
    return new_records(early.select(key, "order_date"), stored, [key]).distinct()


def status_changes(stored: DataFrame, decoded: DataFrame, key: str = "order_item_id") -> DataFrame:
    """Stored items whose latest streamed status is none of their stored statuses.

    ``stored_statuses`` is the sorted set of distinct non-null stored
    statuses of the id (bounded by the number of distinct status values).
    """
    latest = latest_message_rows(decoded.select(key, "item_status", *MESSAGE_ORDER), key).select(
        key, F.col("item_status").alias("stream_status")
    )
    statuses = (
        stored.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.array_sort(F.collect_set("item_status")).alias("stored_statuses"))
    )
    return (
        latest.join(statuses, key)
        .filter(F.col("stream_status").isNotNull() & ~F.array_contains("stored_statuses", F.col("stream_status")))
        .select(key, "stored_statuses", "stream_status")
    )

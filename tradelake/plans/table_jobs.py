"""Jobs over a folder of source tables.

Each ``run_*`` function takes a session and a folder holding the source
tables as ``<name>.parquet`` and returns its result as a DataFrame.  Jobs
that write do so in a fresh lake under the session's checkpoint root, so
runs never interfere; the result is read back from what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradelake.operators import audits
from tradelake.operators.cleaning import (
    clean_customers,
    clean_order_items,
    clean_products,
    clean_sellers,
    clean_user_accounts,
)
from tradelake.operators.incremental import (
    late_items,
    merge_by_key,
    order_date_mark,
    order_date_mark_frame,
    rows_after_mark,
    rows_from_mark,
    status_changes,
    upsert_items,
)
from tradelake.operators.relational import new_records, preview
from tradelake.plans import jobs
from tradelake.plans.lake import SOURCE_ENTITIES, Lake
from tradelake.plans.oracle_sql import silver_date_sql
from tradelake.plans.reports import GOLD_REPORTS, commission_by_product, daily_sales, gold_reports
from tradelake.plans.views import sql_over_views
from tradelake.schemas import LOAD_KEYS, REQUIRED_COLUMNS
from tradelake.session import run_folder
from tradelake.sinks.files import parquet_overwrite
from tradelake.sources.catalog import catalog_scan, list_databases
from tradelake.sources.files import parquet_scan, read_table
from tradelake.streaming.decode import decode_order_items, decoded_messages_sql
from tradelake.sinks.topic import TopicFolder
from tradelake.streaming.ingest import topic_batch


def _read(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, n) for n in names]


def _lake(spark: SparkSession, name: str) -> Lake:
    return Lake(run_folder(spark, name))


def topic_of(tables_dir: str) -> TopicFolder:
    """The order-item topic as kept among the source tables, in one file or a folder of files.

    A stream accepts a single file only through a pattern.
    """
    return TopicFolder(f"{tables_dir.rstrip('/')}/{{item_messages.parquet}}")


def decoded_messages(spark: SparkSession, tables_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return decode_order_items(topic_batch(spark, topic_of(tables_dir)), keep)


def staged_messages(spark: SparkSession, tables_dir: str, lake: Lake, keep: tuple[str, ...] = ()) -> DataFrame:
    """The topic decoded once into the lake's staging area.

    Jobs that filter, join and deduplicate decoded items read this copy, so
    each payload is parsed exactly once however the optimizer places the
    filters (as the landing folder does for the stream ingest).
    """
    path = lake.staging("decoded_messages")
    parquet_overwrite(decoded_messages(spark, tables_dir, keep), path)
    return parquet_scan(spark, path)


def report_targets(spark: SparkSession, lake: Lake, external: bool = False) -> jobs.ReportTargets:
    """Catalog targets of the five reports: database ``gold``, created inside the lake when missing."""
    return jobs.ReportTargets(
        database="gold",
        database_location=f"{lake.root}/warehouse/gold.db",
        locations={r: lake.gold(r) for r in GOLD_REPORTS} if external else None,
    )


# ---------------------------------------------------------------- cleaning


def run_clean_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_customers(*_read(spark, tables_dir, "customers"))


def run_clean_order_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_order_items(*_read(spark, tables_dir, "order_items"))


def run_clean_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_products(*_read(spark, tables_dir, "products"))


def run_clean_sellers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_sellers(*_read(spark, tables_dir, "sellers"))


def run_clean_user_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_user_accounts(*_read(spark, tables_dir, "user_accounts"))


def run_bronze_daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_sales(clean_order_items(*_read(spark, tables_dir, "order_items")))


# ------------------------------------------------------------------ audits


def run_duplicate_key_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    names = ("order_items", "customers", "products", "sellers")
    keys = {"order_items": "order_item_id", "customers": "customer_id", "products": "product_id", "sellers": "seller_id"}
    return audits.duplicate_key_audit({n: (read_table(spark, tables_dir, n), keys[n]) for n in names})


def run_orphan_item_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.orphan_items(*_read(spark, tables_dir, "order_items", "products", "customers"))


def run_unparseable_date_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    items, customers = _read(spark, tables_dir, "order_items", "customers")
    return audits.unparseable_dates(
        items, "order_items", ["order_date", "estimated_delivery_start", "estimated_delivery_end"]
    ).unionByName(audits.unparseable_dates(customers, "customers", ["dob", "registration_date"]))


def run_load_row_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    names = ("order_items", "customers", "products", "sellers")
    return audits.load_row_check({n: read_table(spark, tables_dir, n) for n in names}, REQUIRED_COLUMNS, LOAD_KEYS)


# ------------------------------------------------------------- incremental


def run_decode_order_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decoded_messages(spark, tables_dir)


def run_order_items_high_water_mark(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_date_mark_frame(*_read(spark, tables_dir, "order_items"))


def run_items_after_mark(spark: SparkSession, tables_dir: str) -> DataFrame:
    mark = order_date_mark(*_read(spark, tables_dir, "order_items"))
    return rows_after_mark(decoded_messages(spark, tables_dir), mark)


def run_items_from_mark(spark: SparkSession, tables_dir: str) -> DataFrame:
    mark = order_date_mark(*_read(spark, tables_dir, "order_items"))
    return rows_from_mark(decoded_messages(spark, tables_dir), mark)


def run_items_from_mark_new_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    stored = read_table(spark, tables_dir, "order_items")
    mark = order_date_mark(stored)
    decoded = staged_messages(spark, tables_dir, _lake(spark, "new_items"))
    return rows_from_mark(decoded, mark, stored=stored, keys=["order_item_id"])


def run_late_items_skipped_by_mark(spark: SparkSession, tables_dir: str) -> DataFrame:
    stored = read_table(spark, tables_dir, "order_items")
    decoded = staged_messages(spark, tables_dir, _lake(spark, "late_items"))
    return late_items(stored, decoded, order_date_mark(stored))


def run_stream_status_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    stored = read_table(spark, tables_dir, "order_items")
    return status_changes(stored, decoded_messages(spark, tables_dir, keep=("timestamp", "partition", "offset")))


def run_new_customer_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    stored, feed = _read(spark, tables_dir, "customers", "customer_feed")
    return new_records(feed, stored, ["customer_id"])


def _merged(spark: SparkSession, name: str, merged: DataFrame) -> DataFrame:
    lake = _lake(spark, name)
    parquet_overwrite(merged, lake.output(name))
    return parquet_scan(spark, lake.output(name))


def run_upsert_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    stored, feed = _read(spark, tables_dir, "customers", "customer_feed")
    return _merged(spark, "customers", merge_by_key(stored, feed, ["customer_id"]))


def run_upsert_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    stored, feed = _read(spark, tables_dir, "products", "product_feed")
    return _merged(spark, "products", merge_by_key(stored, feed, ["product_id"]))


def run_upsert_order_items_from_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    lake = _lake(spark, "order_items")
    stored = read_table(spark, tables_dir, "order_items")
    decoded = staged_messages(spark, tables_dir, lake, keep=("timestamp", "partition", "offset"))
    parquet_overwrite(upsert_items(stored, decoded), lake.output("order_items"))
    return parquet_scan(spark, lake.output("order_items"))


def _bronze_of(spark: SparkSession, tables_dir: str, name: str, entities: tuple[str, ...]) -> Lake:
    lake = _lake(spark, name)
    jobs.full_load(spark, {e: read_table(spark, tables_dir, e) for e in entities}, lake)
    return lake


def run_append_new_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    lake = _bronze_of(spark, tables_dir, "append_customers", ("customers",))
    return jobs.append_new_keys(read_table(spark, tables_dir, "customer_feed"), lake, "customers")


def run_append_new_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    lake = _bronze_of(spark, tables_dir, "append_products", ("products",))
    return jobs.append_new_keys(read_table(spark, tables_dir, "product_feed"), lake, "products")


# -------------------------------------------------------------------- loads


def run_full_load_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    lake = _lake(spark, "full_load")
    return jobs.full_load(spark, {e: read_table(spark, tables_dir, e) for e in SOURCE_ENTITIES}, lake)


def run_build_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    lake = _bronze_of(spark, tables_dir, "build_silver", ("customers", "order_items", "products", "sellers"))
    return jobs.build_silver(spark, lake)


def run_incremental_load_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    lake = _bronze_of(spark, tables_dir, "incremental_load", ("customers", "order_items", "products"))
    feeds = _read(spark, tables_dir, "customer_feed", "product_feed")
    return jobs.incremental_load(spark, lake, *feeds, staged_messages(spark, tables_dir, lake))


def run_publish_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    lake = _bronze_of(spark, tables_dir, "publish_gold", ("customers", "order_items", "products", "sellers"))
    jobs.build_silver(spark, lake)
    return jobs.publish_gold(spark, lake, report_targets(spark, lake))


def run_nightly_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    lake = _bronze_of(spark, tables_dir, "nightly_refresh", ("customers", "order_items", "products", "sellers"))
    feeds = _read(spark, tables_dir, "customer_feed", "product_feed")
    return jobs.nightly_refresh(
        spark, lake, *feeds, staged_messages(spark, tables_dir, lake), report_targets(spark, lake)
    )


def _reports_over_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    items, customers, products, sellers = _read(spark, tables_dir, "order_items", "customers", "products", "sellers")
    return gold_reports(items, customers, products, sellers)


def run_publish_reports_managed(spark: SparkSession, tables_dir: str) -> DataFrame:
    lake = _lake(spark, "publish_managed")
    return jobs.publish_reports(spark, _reports_over_tables(spark, tables_dir), report_targets(spark, lake))


def run_publish_reports_external(spark: SparkSession, tables_dir: str) -> DataFrame:
    lake = _lake(spark, "publish_external")
    targets = report_targets(spark, lake, external=True)
    return jobs.publish_reports(spark, _reports_over_tables(spark, tables_dir), targets)


def _publish_commission(spark: SparkSession, tables_dir: str, name: str) -> None:
    """The commission report alone, as a catalog table."""
    lake = _lake(spark, name)
    report = commission_by_product(*_read(spark, tables_dir, "order_items", "products"))
    targets = jobs.ReportTargets(
        database="gold",
        database_location=report_targets(spark, lake).database_location,
        tables={"commission_by_product": "commission_by_product"},
    )
    jobs.publish_reports(spark, {"commission_by_product": report}, targets)


def run_report_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    _publish_commission(spark, tables_dir, "report_preview")
    return preview(catalog_scan(spark, "gold.commission_by_product"), 10)


def run_list_databases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalog's databases, after the commission report was published to one of them."""
    _publish_commission(spark, tables_dir, "list_databases")
    return list_databases(spark)


def run_sql_over_silver_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver views named ``items``, ``customers``, ``products``, ``sellers`` answering a sales-by-city SQL."""
    items, customers, products, sellers = _read(spark, tables_dir, "order_items", "customers", "products", "sellers")
    silver = {
        "items": clean_order_items(items),
        "customers": clean_customers(customers),
        "products": clean_products(products),
        "sellers": clean_sellers(sellers),
    }
    return sql_over_views(spark, silver, SALES_BY_CITY_AND_STATUS)


SALES_BY_CITY_AND_STATUS = """
SELECT c.city, i.item_status, count(*) AS items,
       CAST(round(sum(CAST(i.line_total AS DECIMAL(20,2))), 2) AS DOUBLE) AS sales
FROM items i JOIN customers c ON i.customer_id = c.customer_id
GROUP BY c.city, i.item_status
"""


def run_extract_user_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The user table copied into bronze; the folder table stands in for the wide-column store."""
    lake = _lake(spark, "extract_users")
    parquet_overwrite(read_table(spark, tables_dir, "user_accounts"), lake.bronze("users"))
    return parquet_scan(spark, lake.bronze("users"))


def run_silver_users_from_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    lake = _lake(spark, "silver_users")
    parquet_overwrite(read_table(spark, tables_dir, "user_accounts"), lake.bronze("users"))
    parquet_overwrite(clean_user_accounts(parquet_scan(spark, lake.bronze("users"))), lake.silver("users"))
    return parquet_scan(spark, lake.silver("users"))


# ------------------------------------------- DuckDB restatements for tests

_KEYED = (("order_items", "order_item_id"), ("customers", "customer_id"), ("products", "product_id"), ("sellers", "seller_id"))

DUPLICATE_KEY_AUDIT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, CAST({k} AS VARCHAR) AS key_value,
       CAST(count(*) AS BIGINT) AS copies, CAST(count(DISTINCT t) AS BIGINT) AS versions
FROM {t} AS t WHERE {k} IS NOT NULL GROUP BY {k} HAVING count(*) >= 2"""
    for t, k in _KEYED
)

ORPHAN_ITEM_AUDIT_SQL = """
SELECT order_item_id, product_id, customer_id,
       product_id IS NULL OR product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL) AS missing_product,
       customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL) AS missing_customer
FROM order_items
WHERE (product_id IS NULL OR product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL))
   OR (customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL))
"""


def _date_audit_sql(table: str, column: str) -> str:
    blank = f"({column} IS NOT NULL AND trim({column}, ' ') = '')"
    return f"""SELECT '{table}' AS table_name, '{column}' AS column_name, CAST(count(*) AS BIGINT) AS total,
       CAST(count(*) FILTER (WHERE {column} IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE {blank}) AS BIGINT) AS blank,
       CAST(count(*) FILTER (WHERE {column} IS NOT NULL AND NOT {blank} AND ({silver_date_sql(column)}) IS NULL) AS BIGINT) AS invalid
FROM {table}"""


UNPARSEABLE_DATE_AUDIT_SQL = "\nUNION ALL\n".join(
    _date_audit_sql(t, c)
    for t, c in (
        ("order_items", "order_date"),
        ("order_items", "estimated_delivery_start"),
        ("order_items", "estimated_delivery_end"),
        ("customers", "dob"),
        ("customers", "registration_date"),
    )
)

ORDER_ITEMS_HIGH_WATER_MARK_SQL = f"SELECT max({silver_date_sql('order_date')}) AS max_order_date FROM order_items"

NEW_CUSTOMER_KEYS_SQL = """
SELECT f.* FROM customer_feed f
WHERE NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = f.customer_id)
"""

APPEND_NEW_CUSTOMERS_KEYS_SQL = """
SELECT DISTINCT f.customer_id FROM customer_feed f
WHERE f.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = f.customer_id)
"""

LOAD_ROW_CHECK_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, CAST([] AS VARCHAR[]) AS missing_columns, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE {k} IS NULL) AS BIGINT) AS null_keys FROM {t}"""
    for t, k in (("order_items", "order_id"), ("customers", "customer_id"), ("products", "product_id"), ("sellers", "seller_id"))
)

_DECODED = decoded_messages_sql()
_MARK = f"(SELECT max({silver_date_sql('order_date')}) FROM order_items)"

ITEMS_AFTER_MARK_SQL = f"SELECT * FROM ({_DECODED}) WHERE {_MARK} IS NULL OR order_date > {_MARK}"

ITEMS_FROM_MARK_SQL = f"SELECT * FROM ({_DECODED}) WHERE {_MARK} IS NULL OR order_date >= {_MARK}"

ITEMS_FROM_MARK_NEW_KEYS_SQL = f"""
SELECT * FROM ({_DECODED}) d
WHERE ({_MARK} IS NULL OR d.order_date IS NULL OR d.order_date >= {_MARK})
  AND NOT EXISTS (SELECT 1 FROM order_items s WHERE s.order_item_id = d.order_item_id)
"""

LATE_ITEMS_SKIPPED_BY_MARK_SQL = f"""
SELECT DISTINCT d.order_item_id, d.order_date FROM ({_DECODED}) d
WHERE d.order_item_id IS NOT NULL AND d.order_date IS NOT NULL AND d.order_date < {_MARK}
  AND NOT EXISTS (SELECT 1 FROM order_items s WHERE s.order_item_id = d.order_item_id)
"""

STREAM_STATUS_CHANGES_SQL = f"""
WITH d AS ({decoded_messages_sql(('timestamp', 'partition', 'offset'))}),
latest AS (
  SELECT order_item_id, item_status AS stream_status FROM (
    SELECT *, row_number() OVER (PARTITION BY order_item_id ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS rn
    FROM d WHERE order_item_id IS NOT NULL)
  WHERE rn = 1
),
stored AS (
  SELECT order_item_id,
         coalesce(list_sort(list(DISTINCT item_status) FILTER (WHERE item_status IS NOT NULL)), []) AS stored_statuses
  FROM order_items WHERE order_item_id IS NOT NULL GROUP BY order_item_id
)
SELECT l.order_item_id, s.stored_statuses, l.stream_status
FROM latest l JOIN stored s ON l.order_item_id = s.order_item_id
WHERE l.stream_status IS NOT NULL AND NOT list_contains(s.stored_statuses, l.stream_status)
"""

FULL_LOAD_BRONZE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{e}' AS entity, CAST(count(*) AS BIGINT) AS rows FROM {e}" for e in SOURCE_ENTITIES
)

BUILD_SILVER_SQL = """
SELECT 'customers' AS entity, CAST(count(DISTINCT customer_id) AS BIGINT) AS rows FROM customers
UNION ALL
SELECT 'order_items', CAST(count(DISTINCT order_item_id) + max(CASE WHEN order_item_id IS NULL THEN 1 ELSE 0 END) AS BIGINT)
FROM order_items WHERE order_id IS NOT NULL
UNION ALL
SELECT 'products', CAST(count(DISTINCT product_id) AS BIGINT) FROM products
UNION ALL
SELECT 'sellers', CAST(count(DISTINCT seller_id) AS BIGINT) FROM sellers
"""

INCREMENTAL_LOAD_BRONZE_SQL = f"""
SELECT 'customers' AS entity, CAST(count(DISTINCT customer_id) AS BIGINT) AS appended FROM customer_feed f
WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = f.customer_id)
UNION ALL
SELECT 'products', CAST(count(DISTINCT product_id) AS BIGINT) FROM product_feed f
WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = f.product_id)
UNION ALL
SELECT 'order_items', CAST(count(DISTINCT order_item_id) AS BIGINT) FROM ({_DECODED}) d
WHERE order_item_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM order_items s WHERE s.order_item_id = d.order_item_id)
  AND (d.order_date IS NULL OR {_MARK} IS NULL OR d.order_date >= {_MARK})
"""

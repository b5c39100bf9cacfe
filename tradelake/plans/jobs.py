"""End-to-end jobs: full load, incremental load, silver rebuild, gold publishing.

Jobs compose the operators and write through the sinks.  A failed read or
write raises and fails the job; nothing is logged and passed over.  Steps of
a multi-step job run in order and a later step never starts after a failure.
Each job returns a small summary DataFrame (one row per entity or report).
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelake.operators.cleaning import apply_rule
from tradelake.operators.incremental import new_keys_delta, order_date_mark, rows_from_mark
from tradelake.operators.relational import dedupe_by_key, new_records, require_keys
from tradelake.plans.lake import SILVER_ENTITIES, Lake
from tradelake.plans.reports import GOLD_REPORTS, gold_reports
from tradelake.schemas import ENTITY_KEYS, SILVER_RULES
from tradelake.sinks.catalog import ensure_database, external_table_overwrite, managed_table_overwrite
from tradelake.sinks.files import parquet_overwrite, stage_and_append
from tradelake.sinks.jdbc import jdbc_overwrite
from tradelake.sources.files import parquet_scan
from tradelake.sources.jdbc import JdbcConnection

_COUNTS = T.StructType([T.StructField("entity", T.StringType()), T.StructField("rows", T.LongType())])
_APPENDED = T.StructType([T.StructField("entity", T.StringType()), T.StructField("appended", T.LongType())])
_REPORT_ROWS = T.StructType([T.StructField("report", T.StringType()), T.StructField("rows", T.LongType())])


def _summary(spark: SparkSession, rows: list[tuple], schema: T.StructType) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Shape a delta like the stored table: same columns, order and types (dates become yyyy-MM-dd text).

    A column that the stored table lacks is an error, so new fields of a feed are never lost unnoticed.
    """
    unknown = sorted(set(df.columns) - set(schema.names))
    if unknown:
        raise ValueError(f"the stored table has no column for {unknown}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


# ------------------------------------------------------------------ full load


def full_load(spark: SparkSession, sources: Mapping[str, DataFrame], lake: Lake) -> DataFrame:
    """Snapshot each source, unchanged, into its own bronze folder, replacing earlier snapshots.

    Row counts come from the written files (Parquet footers), not from a
    second run of the source.
    """
    counts = []
    for entity, df in sources.items():
        parquet_overwrite(df, lake.bronze(entity))
        counts.append((entity, parquet_scan(spark, lake.bronze(entity)).count()))
    return _summary(spark, counts, _COUNTS)


# -------------------------------------------------------------------- silver


def build_silver(spark: SparkSession, lake: Lake, entities: tuple[str, ...] = SILVER_ENTITIES) -> DataFrame:
    """Rebuild the clean silver tables from bronze; bronze is only read.

    Returns, per entity, the rows written.  Rebuilding silver from its own
    output changes nothing.
    """
    counts = []
    for entity in entities:
        if lake.silver(entity) == lake.bronze(entity):
            raise ValueError("silver must not overwrite the bronze folder it reads")
        cleaned = apply_rule(parquet_scan(spark, lake.bronze(entity)), SILVER_RULES[entity])
        parquet_overwrite(cleaned, lake.silver(entity))
        counts.append((entity, parquet_scan(spark, lake.silver(entity)).count()))
    return _summary(spark, counts, _COUNTS)


def silver_tables(spark: SparkSession, lake: Lake) -> dict[str, DataFrame]:
    return {e: parquet_scan(spark, lake.silver(e)) for e in SILVER_ENTITIES}


# --------------------------------------------------------------- incremental


def append_new_keys(incoming: DataFrame, lake: Lake, entity: str) -> DataFrame:
    """Append incoming rows whose key is new to the entity's bronze folder, once per key.

    Null keys are skipped, and nothing is written when no key is new.
    Returns the appended rows.
    """
    spark = incoming.sparkSession
    stored = parquet_scan(spark, lake.bronze(entity))
    key = ENTITY_KEYS[entity]
    delta = conform(new_keys_delta(incoming, stored, [key]), stored.schema)
    return stage_and_append(delta, lake.staging(f"new_{entity}"), lake.bronze(entity))


def append_new_items(items: DataFrame, lake: Lake) -> DataFrame:
    """Append streamed items dated on or after the stored mark, or undated, whose id is not stored.

    One row per id; with no stored mark every such row qualifies.
    """
    spark = items.sparkSession
    stored = parquet_scan(spark, lake.bronze("order_items"))
    mark = order_date_mark(stored)
    picked = rows_from_mark(require_keys(items, ["order_item_id"]), mark, stored=stored, keys=["order_item_id"])
    delta = conform(dedupe_by_key(picked, ["order_item_id"]), stored.schema)
    return stage_and_append(delta, lake.staging("new_order_items"), lake.bronze("order_items"))


def incremental_load(
    spark: SparkSession,
    lake: Lake,
    customers: DataFrame,
    products: DataFrame,
    items: DataFrame,
    sellers: DataFrame | None = None,
) -> DataFrame:
    """Top up bronze with new customers, products and sellers, and streamed items from the stored mark.

    Without a seller feed the stored sellers stay as they are and have no row in the summary.
    A repeated run with the same input appends nothing.
    """
    appended = [
        ("customers", append_new_keys(customers, lake, "customers").count()),
        ("products", append_new_keys(products, lake, "products").count()),
        ("order_items", append_new_items(items, lake).count()),
    ]
    if sellers is not None:
        appended.append(("sellers", append_new_keys(sellers, lake, "sellers").count()))
    return _summary(spark, appended, _APPENDED)


# ---------------------------------------------------------------------- gold


@dataclass(frozen=True)
class ReportTargets:
    """Where each gold report goes.

    ``tables`` maps report to catalog table name (inside ``database``);
    ``locations`` makes them external tables at those paths; ``jdbc_tables``
    with ``jdbc`` also writes each report to its own database table.
    """

    database: str = "gold"
    database_location: str | None = None
    tables: Mapping[str, str] = field(default_factory=lambda: {r: r for r in GOLD_REPORTS})
    locations: Mapping[str, str] | None = None
    jdbc: JdbcConnection | None = None
    jdbc_tables: Mapping[str, str] | None = None

    def validate(self, reports: tuple[str, ...]) -> None:
        """Reject two reports aimed at one target before anything is written."""
        checks = [("catalog table", self.tables)]
        if self.locations is not None:
            checks.append(("location", self.locations))
        if self.jdbc is not None:
            if self.jdbc_tables is None:
                raise ValueError("a database connection needs one table per report")
            checks.append(("database table", self.jdbc_tables))
        for what, mapping in checks:
            missing = [r for r in reports if r not in mapping]
            if missing:
                raise ValueError(f"no {what} given for {missing}")
            targets = [mapping[r].rstrip("/").lower() for r in reports]
            if len(set(targets)) != len(targets):
                raise ValueError(f"two reports share a {what}: {sorted(targets)}")


def publish_reports(spark: SparkSession, reports: Mapping[str, DataFrame], targets: ReportTargets) -> DataFrame:
    """Write each report to its own catalog table (and database table), replacing older content.

    Each report is computed once: the database copy is written from the
    published catalog table, so both copies are equal.
    """
    names = tuple(reports)
    targets.validate(names)
    ensure_database(spark, targets.database, targets.database_location)
    counts = []
    for name in names:
        table = f"{targets.database}.{targets.tables[name]}"
        if targets.locations is not None:
            external_table_overwrite(reports[name], table, targets.locations[name])
        else:
            managed_table_overwrite(reports[name], table)
        published = spark.table(table)
        if targets.jdbc is not None:
            jdbc_overwrite(published, targets.jdbc, targets.jdbc_tables[name])
        counts.append((name, published.count()))
    return _summary(spark, counts, _REPORT_ROWS)


def publish_gold(spark: SparkSession, lake: Lake, targets: ReportTargets) -> DataFrame:
    """Compute the five reports from silver and publish each to its own targets."""
    targets.validate(GOLD_REPORTS)
    silver = silver_tables(spark, lake)
    reports = gold_reports(silver["order_items"], silver["customers"], silver["products"], silver["sellers"])
    return publish_reports(spark, reports, targets)


def nightly_refresh(
    spark: SparkSession,
    lake: Lake,
    customers: DataFrame,
    products: DataFrame,
    items: DataFrame,
    targets: ReportTargets,
    sellers: DataFrame | None = None,
) -> DataFrame:
    """Incremental load, silver rebuild and gold publishing, in that order, as one job."""
    incremental_load(spark, lake, customers, products, items, sellers)
    build_silver(spark, lake)
    return publish_gold(spark, lake, targets)


# ----------------------------------------------------------- day-by-day replay


def replay_by_day(spark: SparkSession, lake: Lake, decoded: DataFrame, day_column: str = "delivery_day") -> DataFrame:
    """Feed streamed items through the date-mark load one delivery day at a time.

    For each day, oldest first, the mark is the latest stored order date;
    that day's items whose id is not stored yet and whose date is on or
    after the mark (or null) are appended to bronze before the next day.

    The new-id check against the original store is done once for all days
    (one anti-join), and the surviving candidates are staged partitioned by
    day, so each iteration reads only its own day and checks only the ids
    appended on earlier days.  Each day costs three small jobs: build and
    stage its delta, one aggregate for the delta's size and latest date, and
    the append.  The loop runs once per calendar day, so its length is the
    replayed span, not the data volume.  Returns every appended row with its
    delivery day.
    """
    key = "order_item_id"
    store = lake.bronze("order_items")
    stored = parquet_scan(spark, store)
    candidates_path = lake.staging("replay_candidates")
    fresh = new_records(require_keys(decoded, [key]), stored, [key])
    parquet_overwrite(fresh, candidates_path, partition_by=[day_column])
    candidates = spark.read.schema(fresh.schema).parquet(candidates_path)
    days = [r[day_column] for r in candidates.select(day_column).distinct().orderBy(day_column).collect()]
    if not days:
        return decoded.limit(0)
    mark = order_date_mark(stored)
    appended_root = lake.staging("replay_appended")
    appended_days: list[str] = []
    for day in days:
        todays = candidates.filter(F.col(day_column) == F.lit(day)).drop(day_column)
        if mark is not None:
            todays = todays.filter(F.col("order_date").isNull() | (F.col("order_date") >= F.lit(mark)))
        if appended_days:
            todays = new_records(todays, spark.read.parquet(*appended_days), [key])
        delta_path = f"{appended_root}/{day_column}={day.isoformat()}"
        parquet_overwrite(dedupe_by_key(todays, [key]), delta_path)
        delta = parquet_scan(spark, delta_path)
        size, latest = delta.agg(F.count(F.lit(1)), F.max("order_date")).first()
        if size == 0:
            continue
        appended_days.append(delta_path)
        conform(delta, stored.schema).write.mode("append").parquet(store)
        if latest is not None and (mark is None or latest > mark):
            mark = latest
    return spark.read.parquet(appended_root).select(*decoded.columns)


# -------------------------------------------------------------- landing zone


def full_load_from_landing(spark: SparkSession, dimensions: Mapping[str, DataFrame], landing: DataFrame, lake: Lake) -> DataFrame:
    """Full load whose bronze order items are the committed rows of the stream's landing folder."""
    return full_load(spark, {**dimensions, "order_items": landing}, lake)

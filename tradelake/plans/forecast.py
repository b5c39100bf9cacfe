"""How many units of each product will sell in the next four weeks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.functions.dates import date_of
from tradelake.session import run_folder
from tradelake.sinks.files import parquet_overwrite
from tradelake.sources.files import parquet_scan, read_table

PERIOD_DAYS = 28
# How much each period weighs beside the one after it: from the last period alone to the mean of all.
DECAYS = (0.0, 0.3, 0.5, 0.7, 0.8, 0.9, 0.95, 1.0)
# Periods whose mean total is the level of all sales that is carried on.
LEVEL_PERIODS = 3


def _units(age: int) -> Column:
    """Units of the period that ended ``age`` periods ago."""
    return F.coalesce(F.element_at("history", F.lit(age)), F.lit(0)).cast("long")


def _expected(totals: list[int], first: int, decay: float) -> Column:
    """Units expected in the period after those of age ``first`` and more: the product's weighted share of all sales, times their recent level."""
    past = totals[first:]
    all_sold = sum(t * decay**i for i, t in enumerate(past))
    if not all_sold:
        return F.lit(0.0)
    recent = past[:LEVEL_PERIODS]

    def add(done: Column, period: Column) -> Column:
        weight = F.pow(F.lit(decay), period["key"] - first)
        return done + F.when(period["key"] >= first, period["value"] * weight).otherwise(0.0)

    sold = F.aggregate(F.array_sort(F.map_entries("history")), F.lit(0.0), add)
    return F.greatest(F.lit(0.0), sold / all_sold * (sum(recent) / len(recent)))


def _best_decay(history: DataFrame, totals: list[int], target: int) -> float:
    """The decay whose forecasts of the period ``target``, made from older periods, miss by the least over all products."""
    misses = [F.sum(F.abs(_expected(totals, target + 1, d) - _units(target))).alias(str(i)) for i, d in enumerate(DECAYS)]
    found = history.agg(*misses).first()
    return min(zip((m or 0.0 for m in found), DECAYS))[1]


def demand_forecast(items: DataFrame, products: DataFrame) -> DataFrame:
    """Per product: units ``sold`` in the last 28 days, a ``backtest`` forecast of them from earlier days only, and the ``forecast`` of the next 28 days.

    Completed items count.  Time is cut into periods of 28 days back from the latest order date, and a forecast is the product's share of all units sold, times their recent level, so that a growing shop
    doesn't pull forecasts down to its early days.  In the share each period weighs a fixed part of the one after it.  That part is learned: it is the one that would have forecast
    the last known period best over all products.  Products that never sold get 0.

    Items are summed per product and period before they move, so a product has at most one row for each period.
    """
    day = date_of(items, "order_date")
    dated = items.select("product_id", "item_status", "quantity", day.alias("day")).filter("day is not null")
    first, last = dated.agg(F.min("day"), F.max("day")).first()
    periods = (last - first).days // PERIOD_DAYS + 1 if last else 1
    age = F.floor(F.date_diff(F.lit(last).cast("date"), "day") / PERIOD_DAYS).cast("int")
    sums = dated.filter("item_status = 'Completed'").groupBy("product_id", age.alias("age")).agg(F.sum("quantity").alias("units"))
    history = sums.filter("units is not null").groupBy("product_id").agg(F.map_from_entries(F.collect_list(F.struct("age", "units"))).alias("history"))
    known = products.select("product_id").filter("product_id is not null").distinct().join(history, "product_id", "left")
    known = known.withColumn("history", F.coalesce("history", F.create_map().cast("map<int,bigint>")))

    spark = items.sparkSession
    path = run_folder(spark, "sales-history")
    parquet_overwrite(known, path)
    known = parquet_scan(spark, path)
    # One row for each period.
    sums = dict(known.select(F.explode("history").alias("age", "units")).groupBy("age").agg(F.sum("units")).collect())
    totals = [sums.get(i, 0) for i in range(periods)]
    # The backtest's decay is learned without the days that it forecasts.
    backtest = _expected(totals, 1, _best_decay(known, totals, 1))
    forecast = _expected(totals, 0, _best_decay(known, totals, 0))
    return known.select("product_id", _units(0).alias("sold"), backtest.alias("backtest"), forecast.alias("forecast"))


def run_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return demand_forecast(read_table(spark, tables_dir, "order_items"), read_table(spark, tables_dir, "products"))

"""How much faster products sell while a campaign runs on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.functions.dates import date_of
from tradelake.plans.oracle_sql import silver_date_sql
from tradelake.sources.files import read_table

# Days before a campaign that its sales are compared with.
DAYS_BEFORE = 28


def campaign_uplift(campaigns: DataFrame, product_campaigns: DataFrame, items: DataFrame) -> DataFrame:
    """Per campaign and product: days the campaign ran, units sold on them and in the four weeks before, and the ratio of the daily rates.

    All sales of the product count, whether or not they were made under the campaign.  A campaign runs until its end or, if that is
    earlier or open, the latest order date.  ``uplift`` is null where it never ran or nothing was sold before.

    Items are summed per product and day before anything is joined, so a product has at most one row a day however well it sells.
    """
    daily = items.select("product_id", date_of(items, "order_date").alias("day"), "quantity").filter("day is not null")
    latest = F.lit(daily.agg(F.max("day")).first()[0]).cast("date")
    daily = daily.groupBy("product_id", "day").agg(F.sum("quantity").alias("sold"))

    last = F.when(latest.isNotNull(), F.least("end_date", latest))
    days = F.greatest(F.lit(0), F.coalesce(F.date_diff(last, "start_date") + 1, F.lit(0)))
    runs = campaigns.select("campaign_id", "start_date", days.alias("days"))
    pairs = product_campaigns.select("campaign_id", "product_id").distinct().join(runs, "campaign_id")
    since = F.date_diff("day", "start_date")
    near = pairs.join(daily, "product_id").filter((since >= -DAYS_BEFORE) & (since < F.col("days")))
    sums = near.groupBy("campaign_id", "product_id").agg(
        F.sum(F.when(since >= 0, F.col("sold"))).alias("units"), F.sum(F.when(since < 0, F.col("sold"))).alias("units_before")
    )
    both = pairs.join(sums, ["campaign_id", "product_id"], "left").fillna(0, ["units", "units_before"])
    rate, rate_before = F.col("units") / F.col("days"), F.col("units_before") / DAYS_BEFORE
    uplift = F.when((F.col("days") > 0) & (F.col("units_before") != 0), rate / rate_before)
    return both.select("campaign_id", "product_id", "days", "units", "units_before", uplift.alias("uplift"))


CAMPAIGN_UPLIFT_SQL = f"""
WITH sold AS (SELECT product_id, {silver_date_sql('order_date')} AS day, quantity FROM order_items),
runs AS (
  SELECT campaign_id, start_date, least(coalesce(end_date, latest), latest) AS last
  FROM campaigns, (SELECT max(day) AS latest FROM sold)
),
pairs AS (SELECT DISTINCT campaign_id, product_id FROM product_campaigns),
sums AS (
  SELECT campaign_id, p.product_id, any_value(greatest(0, last - start_date + 1)) AS days,
         coalesce(sum(quantity) FILTER (WHERE day BETWEEN start_date AND last), 0) AS units,
         coalesce(sum(quantity) FILTER (WHERE day BETWEEN start_date - {DAYS_BEFORE} AND start_date - 1), 0) AS units_before
  FROM pairs p JOIN runs USING (campaign_id) LEFT JOIN sold s ON s.product_id = p.product_id
  GROUP BY ALL
)
SELECT campaign_id, product_id, CAST(days AS INTEGER) AS days, CAST(units AS BIGINT) AS units, CAST(units_before AS BIGINT) AS units_before,
       CASE WHEN days > 0 AND units_before <> 0 THEN (units / days) / (units_before / {DAYS_BEFORE}) END AS uplift
FROM sums
"""


def run_campaign_uplift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return campaign_uplift(*(read_table(spark, tables_dir, name) for name in ("campaigns", "product_campaigns", "order_items")))

"""How many customers come back in the months after their first purchase."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tradelake.functions.dates import date_of
from tradelake.plans.oracle_sql import silver_date_sql
from tradelake.sources.files import read_table

# Months that one whole number holds, a bit for each.
_SPAN = 60


def _bit(place: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), place.cast("int"))


def customer_cohorts(items: DataFrame) -> DataFrame:
    """Per month of first purchase and number of months since, the customers who buy then, and their share of the cohort.

    A customer buys in a month when a completed item of theirs is dated in it.  Rows without a readable date or a customer are left out.

    A customer's months are the bits of a whole number (one for every five years), which tasks merge by a bitwise or before anything moves.  So repeated rows change nothing, and a customer
    with very many items takes no more room than any other.
    """
    day = date_of(items, "order_date")
    month = F.year(day) * 12 + F.month(day) - 1
    bought = items.filter((F.col("item_status") == "Completed") & (F.col("customer_id") != "") & day.isNotNull()).select("customer_id", month.alias("month"))
    span, place = F.floor(F.col("month") / _SPAN).cast("int"), F.pmod("month", F.lit(_SPAN))
    spans = bought.groupBy("customer_id", span.alias("span")).agg(F.bit_or(_bit(place)).alias("bits"))
    every = F.sequence(F.lit(0), F.lit(_SPAN - 1))
    set_bits = F.filter(every, lambda i: F.col("bits").bitwiseAND(_bit(i)) != 0)
    months = F.transform(set_bits, lambda i: F.col("span") * _SPAN + i)
    customers = spans.groupBy("customer_id").agg(F.flatten(F.collect_list(months)).alias("months"))
    first = F.array_min("months")
    active = customers.select(first.alias("first"), F.explode("months").alias("month"))
    buyers = active.groupBy("first", (F.col("month") - F.col("first")).alias("months_since")).agg(F.count("*").alias("buyers"))
    # Every member of a cohort buys in its first month.
    size = F.first("buyers").over(Window.partitionBy("first").orderBy("months_since"))
    cohort = F.make_date(F.floor(F.col("first") / 12).cast("int"), (F.col("first") % 12 + 1).cast("int"), F.lit(1))
    sized = buyers.select(cohort.alias("cohort_month"), "months_since", "buyers", size.alias("cohort_size"))
    return sized.withColumn("retention", F.col("buyers") / F.col("cohort_size"))


CUSTOMER_COHORTS_SQL = f"""
WITH bought AS (
  SELECT DISTINCT customer_id, date_trunc('month', {silver_date_sql('order_date')})::DATE AS month
  FROM order_items
  WHERE item_status = 'Completed' AND customer_id <> '' AND {silver_date_sql('order_date')} IS NOT NULL
),
cohorts AS (SELECT customer_id, min(month) AS cohort_month FROM bought GROUP BY customer_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since, count(*) AS buyers,
       any_value(cohort_size) AS cohort_size, count(*) / any_value(cohort_size) AS retention
FROM bought JOIN cohorts USING (customer_id) JOIN sizes USING (cohort_month)
GROUP BY ALL
"""


def run_customer_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_cohorts(read_table(spark, tables_dir, "order_items"))

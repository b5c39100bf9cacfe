"""Customer records and user accounts that belong to one person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.functions.text import lower_text, trim_spaces
from tradelake.operators.components import smallest_connected
from tradelake.session import run_folder
from tradelake.sinks.files import parquet_overwrite
from tradelake.sources.files import parquet_scan, read_table


def unify_customers(customers: list[DataFrame], users: DataFrame) -> DataFrame:
    """The person behind every customer id (of all tables in ``customers``) and user id, with how many ids that person has.

    Ids that share an e-mail belong to one person, and so do those that a chain of shared e-mails connects.  E-mails are compared without
    outer spaces and letter case; null ones and those without ``@`` connect nothing.  ``person_id`` is the smallest ``source:id`` of the person.
    """
    tables = [(df, "customer", "customer_id") for df in customers] + [(users, "user", "user_id")]
    rows = None
    for df, source, key in tables:
        part = df.filter(F.col(key).isNotNull()).select(F.lit(source).alias("source"), F.col(key).alias("id"), lower_text(trim_spaces("email")).alias("email"))
        rows = part if rows is None else rows.union(part)
    spark = users.sparkSession
    path = run_folder(spark, "person-members")
    name = F.concat_ws(":", "source", "id")
    parquet_overwrite(rows.distinct().withColumn("member", name), path)
    rows = parquet_scan(spark, path)

    mails = rows.filter(F.col("email").contains("@")).select("member", "email")
    first = mails.groupBy("email").agg(F.min("member").alias("first"), F.count("*").alias("sharing")).filter("sharing > 1")
    persons = smallest_connected(mails.join(first, "email").select("member", "first"))
    members = rows.select("source", "id", "member").distinct().join(persons, F.col("member") == F.col("node"), "left")
    members = members.select("source", "id", F.coalesce("smallest", "member").alias("person_id"))
    sizes = members.groupBy("person_id").agg(F.count("*").alias("members"))
    return members.join(sizes, "person_id").select("source", "id", "person_id", "members")


PERSONS_SQL = """
WITH RECURSIVE records AS (
  SELECT 'customer' AS source, customer_id AS id, email FROM customers WHERE customer_id IS NOT NULL
  UNION SELECT 'customer', customer_id, email FROM customer_feed WHERE customer_id IS NOT NULL
  UNION SELECT 'user', user_id, email FROM user_accounts
),
mails AS (SELECT DISTINCT source || ':' || id AS member, lower(trim(email, ' ')) AS email FROM records WHERE email LIKE '%@%'),
links AS (SELECT DISTINCT a.member AS a, b.member AS b FROM mails a JOIN mails b USING (email)),
reached(member, other) AS (
  SELECT DISTINCT source || ':' || id, source || ':' || id FROM records
  UNION SELECT member, b FROM reached JOIN links ON other = a
),
persons AS (SELECT member, min(other) AS person_id, count(*) AS members FROM reached GROUP BY member)
SELECT DISTINCT source, id, person_id, members FROM records JOIN persons ON member = source || ':' || id
"""


def run_unify_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    customers = [read_table(spark, tables_dir, name) for name in ("customers", "customer_feed")]
    return unify_customers(customers, read_table(spark, tables_dir, "user_accounts"))

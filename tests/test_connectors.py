import pytest

from tradelake.plans.jobs import ReportTargets
from tradelake.plans.reports import GOLD_REPORTS
from tradelake.sinks.topic import as_messages
from tradelake.sources.jdbc import JdbcConnection, KeyRanges, jdbc_options
from tradelake.sources.widecolumn import cassandra_options


def test_partitioned_jdbc_options():
    # Made-up connection details for the test.
    conn = JdbcConnection("jdbc:postgresql://db.example:5432/shop", {"user": "reader", "password": "not-a-secret"})
    opts = jdbc_options(conn, "order_headers", KeyRanges("order_id", 1, 1_000_000, 16), fetchsize="10000")
    assert opts["partitionColumn"] == "order_id" and opts["numPartitions"] == "16"
    assert (opts["lowerBound"], opts["upperBound"]) == ("1", "1000000")
    assert opts["dbtable"] == "order_headers" and opts["fetchsize"] == "10000"
    assert "partitionColumn" not in jdbc_options(conn, "order_headers")
    with pytest.raises(ValueError):
        jdbc_options(conn, "order_headers", KeyRanges("order_id", 1, 10, 0))


def test_jdbc_targets_must_be_distinct():
    conn = JdbcConnection("jdbc:postgresql://db.example:5432/shop")
    with pytest.raises(ValueError):
        ReportTargets(jdbc=conn).validate(GOLD_REPORTS)
    with pytest.raises(ValueError):
        ReportTargets(jdbc=conn, jdbc_tables={r: "gold.reports" for r in GOLD_REPORTS}).validate(GOLD_REPORTS)
    ReportTargets(jdbc=conn, jdbc_tables={r: f"gold.{r}" for r in GOLD_REPORTS}).validate(GOLD_REPORTS)


def test_cassandra_options():
    assert cassandra_options("shop", "users") == {"keyspace": "shop", "table": "users"}


def test_messages_are_unkeyed_json(spark):
    df = spark.createDataFrame([(1, "a", None)], "order_item_id long, product_id string, quantity int")
    row = as_messages(df).first()
    assert row["key"] is None
    assert bytes(row["value"]).decode() == '{"order_item_id":1,"product_id":"a","quantity":null}'

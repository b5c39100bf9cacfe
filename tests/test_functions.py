import datetime as dt

from pyspark.sql import functions as F

from tradelake.functions import as_date, parse_date, ratio_half_up, trim_spaces, utc_day


def test_silver_date_rule(spark):
    rows = [
        ("2025-01-31", dt.date(2025, 1, 31)),
        ("2025-01-31 10:11:12", dt.date(2025, 1, 31)),
        ("2025-01-31T10:11", dt.date(2025, 1, 31)),
        ("2025-01-31x", None),
        ("2025/01/31", None),
        ("31/01/2025", None),
        ("2025-02-30", None),
        ("", None),
        (" 2025-01-31", None),
        (None, None),
    ]
    df = spark.createDataFrame(rows, "s string, expected date")
    got = df.select(as_date("s").alias("d"), "expected").collect()
    assert [r["d"] for r in got] == [r["expected"] for r in got]


def test_silver_rule_passes_dates_and_truncates_timestamps(spark):
    df = spark.sql("SELECT DATE'2025-03-01' AS d, TIMESTAMP'2025-03-01 23:59:59' AS t")
    row = df.select(as_date("d", df.schema["d"].dataType), as_date("t", df.schema["t"].dataType)).first()
    assert row[0] == dt.date(2025, 3, 1) and row[1] == dt.date(2025, 3, 1)


def test_wire_date_is_exact(spark):
    df = spark.createDataFrame([("2025-12-15",), ("2025-12-15 00:00:00",), ("",), ("2025-13-01",)], "s string")
    assert [r[0] for r in df.select(parse_date("s")).collect()] == [dt.date(2025, 12, 15), None, None, None]


def test_ratio_half_up_is_exact(spark):
    df = spark.createDataFrame(
        [(1, 8, 12.5), (1, 3, 33.33), (2, 3, 66.67), (-1, 8, -12.5), (5, 10, 50.0), (0, 0, None), (None, 4, None)],
        "n long, d long, expected double",
    )
    got = df.select(ratio_half_up(F.col("n") * 100, F.col("d")).alias("r"), "expected").collect()
    assert [r["r"] for r in got] == [r["expected"] for r in got]


def test_trim_spaces_keeps_tabs(spark):
    df = spark.createDataFrame([("  a b  ",), ("\ta\t",)], "s string")
    assert [r[0] for r in df.select(trim_spaces("s")).collect()] == ["a b", "\ta\t"]


def test_utc_day(spark):
    df = spark.sql("SELECT TIMESTAMP'2025-12-31 23:59:59.999999' AS ts")
    assert df.select(utc_day("ts")).first()[0] == dt.date(2025, 12, 31)


def test_utc_day_ignores_the_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        df = spark.sql("SELECT TIMESTAMP'2025-12-31 23:30:00 UTC' AS ts")
        assert df.select(utc_day("ts")).first()[0] == dt.date(2025, 12, 31)
        df = spark.sql("SELECT TIMESTAMP'2026-01-01 00:30:00 UTC' AS ts")
        assert df.select(utc_day("ts")).first()[0] == dt.date(2026, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)

import pytest

from stored_tables import tables
from tradelake.plans import jobs
from tradelake.plans.lake import SOURCE_ENTITIES, Lake
from tradelake.plans.reports import GOLD_REPORTS, gold_reports
from tradelake.sources.files import read_table
from tradelake.streaming.decode import decode_order_items


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _sources(spark, folder, names=SOURCE_ENTITIES):
    return {e: read_table(spark, folder, e) for e in names}


def test_full_load_snapshots_unchanged(spark, scratch):
    folder = tables("odd")
    lake = Lake(scratch)
    counts = dict(tuple(r) for r in jobs.full_load(spark, _sources(spark, folder), lake).collect())
    for entity in SOURCE_ENTITIES:
        src = read_table(spark, folder, entity)
        assert counts[entity] == src.count()
        assert _same(spark.read.parquet(lake.bronze(entity)), src)
    jobs.full_load(spark, _sources(spark, folder, ("campaigns",)), lake)
    assert spark.read.parquet(lake.bronze("campaigns")).count() == read_table(spark, folder, "campaigns").count()


def test_silver_then_incremental_then_rerun(spark, scratch):
    folder = tables("odd")
    lake = Lake(scratch)
    jobs.full_load(spark, _sources(spark, folder, ("customers", "order_items", "products", "sellers")), lake)
    built = dict(tuple(r) for r in jobs.build_silver(spark, lake).collect())
    items = read_table(spark, folder, "order_items")
    assert built["order_items"] == items.filter("order_id is not null").select("order_item_id").distinct().count()
    assert built["customers"] == read_table(spark, folder, "customers").filter("customer_id is not null").select("customer_id").distinct().count()
    decoded = decode_order_items(read_table(spark, folder, "item_messages"))
    feeds = [read_table(spark, folder, e) for e in ("customer_feed", "product_feed")]
    first = dict(tuple(r) for r in jobs.incremental_load(spark, lake, *feeds, decoded).collect())
    assert first["customers"] > 0 and first["products"] > 0 and first["order_items"] > 0
    again = Lake(lake.root)
    second = dict(tuple(r) for r in jobs.incremental_load(spark, again, *feeds, decoded).collect())
    assert second == {"customers": 0, "products": 0, "order_items": 0}
    bronze_items = spark.read.parquet(lake.bronze("order_items"))
    assert bronze_items.schema == items.schema


def test_silver_of_silver_is_unchanged(spark, scratch):
    folder = tables("odd")
    lake = Lake(scratch)
    jobs.full_load(spark, _sources(spark, folder, ("customers", "order_items", "products", "sellers")), lake)
    jobs.build_silver(spark, lake)
    again = Lake(f"{scratch}-again")
    jobs.full_load(spark, {e: spark.read.parquet(lake.silver(e)) for e in ("customers", "order_items", "products", "sellers")}, again)
    from tradelake.schemas import SILVER_RULES
    from tradelake.operators.cleaning import apply_rule

    for e in ("customers", "order_items", "products", "sellers"):
        silver = spark.read.parquet(lake.silver(e))
        assert _same(apply_rule(silver, SILVER_RULES[e]), silver)


def test_publishing_rejects_shared_targets(spark, scratch):
    lake = Lake(scratch)
    shared = {r: "same_table" for r in GOLD_REPORTS}
    with pytest.raises(ValueError):
        jobs.ReportTargets(tables=shared).validate(GOLD_REPORTS)
    with pytest.raises(ValueError):
        jobs.ReportTargets(locations={r: lake.gold("one") for r in GOLD_REPORTS}).validate(GOLD_REPORTS)


def test_published_tables_equal_reports(spark, scratch):
    folder = tables("sf0.001")
    lake = Lake(scratch)
    reports = gold_reports(*[read_table(spark, folder, e) for e in ("order_items", "customers", "products", "sellers")])
    targets = jobs.ReportTargets(
        database="gold_test",
        database_location=f"{scratch}/gold_test.db",
        locations={r: lake.gold(r) for r in GOLD_REPORTS},
    )
    counts = dict(tuple(r) for r in jobs.publish_reports(spark, reports, targets).collect())
    for name, df in reports.items():
        published = spark.table(f"gold_test.{name}")
        assert counts[name] == df.count()
        assert _same(published, df)


def test_replay_by_day_matches_brute_force(spark, scratch):
    import datetime as dt

    lake = Lake(scratch)
    stored = spark.createDataFrame(
        [(1, "2025-01-05"), (2, "2025-01-04")], "order_item_id long, order_date string"
    )
    jobs.full_load(spark, {"order_items": stored}, lake)
    D = dt.date
    decoded = spark.createDataFrame(
        [
            (3, D(2025, 1, 5), D(2025, 1, 6)),
            (4, D(2025, 1, 4), D(2025, 1, 6)),
            (5, D(2025, 1, 7), D(2025, 1, 7)),
            (6, D(2025, 1, 6), D(2025, 1, 8)),
            (3, D(2025, 1, 8), D(2025, 1, 8)),
            (7, None, D(2025, 1, 8)),
            (1, D(2025, 1, 9), D(2025, 1, 9)),
            (None, D(2025, 1, 9), D(2025, 1, 9)),
        ],
        "order_item_id long, order_date date, delivery_day date",
    )
    out = sorted((r[0], r[2]) for r in jobs.replay_by_day(spark, lake, decoded).collect())
    # Day 6: mark 01-05 -> 3 appended, 4 too early.  Day 7: 5 appended (mark 01-05).
    # Day 8: mark 01-07 -> 6 too early, 3 already stored, 7 undated.  Day 9: 1 already stored.
    assert out == [(3, D(2025, 1, 6)), (5, D(2025, 1, 7)), (7, D(2025, 1, 8))]
    assert spark.read.parquet(lake.bronze("order_items")).count() == 5


def test_published_report_rows_match_duckdb(spark):
    from stored_tables import duck, same_rows
    from tradelake.plans import table_jobs as T
    from tradelake.plans.reports import PUBLISHED_REPORT_ROWS_SQL

    folder = tables("odd")
    con = duck(folder)
    for run in (T.run_publish_reports_managed, T.run_publish_reports_external):
        ok, n = same_rows(run(spark, folder), con, PUBLISHED_REPORT_ROWS_SQL)
        assert ok and n == 5


def test_replay_with_nothing_new_appends_nothing(spark, scratch):
    import datetime as dt

    lake = Lake(scratch)
    stored = spark.createDataFrame([(1, "2025-01-05")], "order_item_id long, order_date string")
    jobs.full_load(spark, {"order_items": stored}, lake)
    decoded = spark.createDataFrame(
        [(1, dt.date(2025, 1, 6), dt.date(2025, 1, 6)), (None, None, dt.date(2025, 1, 6))],
        "order_item_id long, order_date date, delivery_day date",
    )
    assert jobs.replay_by_day(spark, lake, decoded).count() == 0
    assert spark.read.parquet(lake.bronze("order_items")).count() == 1


def test_empty_delta_leaves_the_target_untouched(spark, scratch):
    from tradelake.sinks.files import parquet_append_nonempty

    target = f"{scratch}/target"
    spark.createDataFrame([(1,)], "id long").write.parquet(target)
    files_before = sorted(spark.read.parquet(target).inputFiles())
    empty = spark.createDataFrame([], "id long")
    assert parquet_append_nonempty(empty, f"{scratch}/stage1", target) == 0
    assert sorted(spark.read.parquet(target).inputFiles()) == files_before
    assert parquet_append_nonempty(spark.createDataFrame([(2,)], "id long"), f"{scratch}/stage2", target) == 1
    assert sorted(r[0] for r in spark.read.parquet(target).collect()) == [1, 2]

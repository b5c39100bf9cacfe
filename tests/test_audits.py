import pytest

from stored_tables import duck, same_rows, tables
from tradelake.plans import table_jobs as T


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_audits_match_duckdb(spark, folder):
    con = duck(tables(folder))
    for run, sql in (
        (T.run_duplicate_key_audit, T.DUPLICATE_KEY_AUDIT_SQL),
        (T.run_orphan_item_audit, T.ORPHAN_ITEM_AUDIT_SQL),
        (T.run_unparseable_date_audit, T.UNPARSEABLE_DATE_AUDIT_SQL),
        (T.run_load_row_check, T.LOAD_ROW_CHECK_SQL),
    ):
        ok, n = same_rows(run(spark, tables(folder)), con, sql)
        assert ok and n > 0, run.__name__


def test_load_check_names_missing_columns(spark):
    from tradelake.operators.audits import load_row_check

    df = spark.createDataFrame([("S1",)], "seller_id string")
    row = load_row_check({"sellers": df}, {"sellers": ("seller_id", "shop_name")}, {"sellers": "seller_id"}).first()
    assert row["missing_columns"] == ["shop_name"] and row["rows"] == 1 and row["null_keys"] == 0
    row = load_row_check({"sellers": df}, {"sellers": ("shop_name",)}, {"sellers": "order_id"}).first()
    assert row["null_keys"] is None

from stored_tables import tables
from tradelake.__main__ import main


def test_command_line_runs_the_batch_jobs(spark, scratch, capsys):
    lake = f"{scratch}/lake"
    main(["full-load", "--tables", tables("sf0.001"), "--lake", lake])
    main(["silver", "--lake", lake])
    main(["gold", "--lake", lake, "--database", "gold_cli"])
    out = capsys.readouterr().out
    assert "order_items" in out and "below_average_sellers" in out
    assert spark.table("gold_cli.daily_sales").count() > 0

from tradelake.plans.lake import Lake
from tradelake.session import checkpoint_root, run_folder


def test_runs_live_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    a, b = run_folder(spark, "job"), run_folder(spark, "job")
    assert a.startswith(f"{root}/tradelake-runs/job-") and a != b


def test_lake_layout_names_folders_after_entities():
    lake = Lake("s3a://lake/shop", run_id="r1")
    assert lake.bronze("products") == "s3a://lake/shop/bronze/products"
    assert lake.silver("order_items") == "s3a://lake/shop/silver/order_items"
    assert lake.staging("new_products") == "s3a://lake/shop/_staging/r1/new_products"
    assert lake.output("customers") != lake.bronze("customers")

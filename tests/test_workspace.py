"""Shared-folder helpers used by every job that writes."""

from bazaar.workspace import cut_lineage, fresh_dir, shared_dir


def test_shared_dir_is_the_checkpoint_dir(spark):
    assert shared_dir(spark) == spark.sparkContext.getCheckpointDir().rstrip("/")


def test_fresh_dirs_are_unique_and_below_the_shared_dir(spark):
    a, b = fresh_dir(spark, "x"), fresh_dir(spark, "x")
    assert a != b and a.startswith(shared_dir(spark)) and b.startswith(shared_dir(spark))


def test_cut_lineage_keeps_rows_and_drops_the_plan(spark):
    df = spark.range(100).selectExpr("id", "id * 2 AS twice").where("id % 3 = 0")
    cut = cut_lineage(df, "lineage-test")
    assert sorted(map(tuple, cut.collect())) == sorted(map(tuple, df.collect()))
    plan = cut._jdf.queryExecution().optimizedPlan().toString()
    assert "Range" not in plan

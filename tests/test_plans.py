"""Physical plans: native expressions, pushed filters, pruned scans, bounded windows."""

import re
from padron.plans.directory import build_venue_directory, directory_rows


def _plan(df):
    spark = df.sparkSession
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")  # show whole scan schemas
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", before)


def test_directory_cleaning_is_native_and_pruned(spark, small_dir):
    plan = _plan(directory_rows(spark, small_dir))
    assert "EvalPython" not in plan
    scans = re.findall(r"PushedFilters: \[([^\]]*)\]", plan)
    assert len(scans) == 3 and all("fetch_id" in s for s in scans)
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and not any("observaciones" in s or "fuente" in s for s in schemas)


def test_directory_ids_window_only_over_partition_counts(spark, small_dir):
    # The only window in the id assignment runs over one row per shuffle partition,
    # on the broadcast side of the join; the rows themselves are never windowed.
    plan = _plan(build_venue_directory(spark, small_dir, "2024-06-09 08:00:00"))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    for line in plan.splitlines():
        if "Window [" in line:
            assert "_part" in line

"""Per-line rule jobs against SQL statements of what they return, on a scale sample and on odd rows."""

import pytest


def test_surrogate_ids_ignore_partitioning(spark, small_dir):
    from pyspark.sql import functions as F

    from padron.operators.ids import with_consecutive_ids
    base = spark.range(0, 5000).withColumn("k", (F.col("id") * 7919) % 5000)
    one = with_consecutive_ids(base.repartition(1), ["k"], "sid", 10, partitions=3)
    many = with_consecutive_ids(base.repartition(13), ["k"], "sid", 10, partitions=7)
    a = sorted((r.k, r.sid) for r in one.collect())
    b = sorted((r.k, r.sid) for r in many.collect())
    assert a == b
    assert [s for _, s in a] == list(range(10, 5010))
    assert all(s - k == 10 for k, s in a)

"""Reproducible stratified samples without moving a stratum into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stratified_sample(df: DataFrame, stratum: str, row_key: str, fraction: float, seed: int) -> DataFrame:
    """About ``fraction`` of each stratum (NULL is a stratum), at least one row per non-empty stratum.

    Each row draws a uniform number from a hash of ``seed`` and its key, so the same
    seed and input give the same sample on any partitioning.  Rows under
    ``fraction`` are kept, and the row with the smallest draw of every stratum is
    added; finding it is a partial aggregation, and it joins back on the unique row
    key, so no stratum is gathered into one task.
    """
    u = (F.xxhash64(F.lit(seed), F.col(row_key)).bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(float(1 << 53)))
    drawn = df.withColumn("_u", u)
    firsts = (drawn.groupBy(F.col(stratum).alias("_s"))
              .agg(F.min_by(F.col(row_key), F.col("_u")).alias("_first"))
              .select(F.col("_first").alias(row_key), F.lit(True).alias("_is_first")))
    kept = drawn.join(firsts, row_key, "left").where((F.col("_u") < fraction) | F.col("_is_first").isNotNull())
    return kept.drop("_u", "_is_first")

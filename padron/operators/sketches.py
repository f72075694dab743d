"""Bounded-memory summaries: distinct counts, quantiles and heavy hitters.

All three run as mergeable aggregates: each task keeps a fixed-size summary and
only summaries cross the shuffle, so a key holding a third of the rows costs no
more memory than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def approx_distinct_by(df: DataFrame, keys: list[str], value: Column, name: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct ``value`` per key (relative standard deviation ``rsd``)."""
    return df.groupBy(*keys).agg(F.approx_count_distinct(value, rsd).cast("bigint").alias(name))


def approx_quantiles_by(df: DataFrame, keys: list[str], value: str, quantiles: dict[str, float],
                        accuracy: int = 10000) -> DataFrame:
    """Greenwald-Khanna quantile estimates per key; each estimate is a value of the group."""
    q = F.percentile_approx(F.col(value), list(quantiles.values()), accuracy)
    agg = df.groupBy(*keys).agg(F.count(F.col(value)).alias("n"), q.alias("_q"))
    return agg.select(*keys, "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(quantiles)])


def heavy_hitters(df: DataFrame, key: str, min_share: float, candidate_share: float | None = None) -> DataFrame:
    """Keys holding at least ``min_share`` of the non-NULL rows, with their exact share.

    Candidates come from a frequent-items summary (Karp-Schenker-Papadimitriou), which
    keeps at most 1/``candidate_share`` counters per task and returns every key above
    that share, possibly with extras.  The candidates, bounded by that same number,
    are broadcast; one more pass counts each candidate exactly and all other rows
    together, which also gives the total.  Shares are exact and no key above
    ``min_share`` is missed.
    """
    rows = df.where(F.col(key).isNotNull()).select(key)
    support = candidate_share or min_share * 0.75
    candidates = (rows.stat.freqItems([key], support)
                  .select(F.explode(F.col(f"{key}_freqItems")).alias(key)).distinct()
                  .withColumn("_candidate", F.lit(True)))
    tally = (rows.join(F.broadcast(candidates), key, "left")
             .groupBy(F.when(F.col("_candidate"), F.col(key)).alias(key))
             .agg(F.count(F.lit(1)).alias("_k")))
    total = tally.agg(F.sum("_k").alias("_n"))
    return (tally.where(F.col(key).isNotNull()).crossJoin(F.broadcast(total))
            .select(key, (F.col("_k") / F.col("_n")).alias("share"))
            .where(F.col("share") >= min_share))

"""Mixing sources to target weights by drawing fixed-length blocks of words.

1.  Every source's texts form one stream of words, cut into blocks of ``block_words`` words.
2.  The mix is ``share`` times as many words as there are.  Sources get them by weight, but none more
    than ``max_repeats`` times its own words; what is above that is dealt to the others by weight.
3.  The mix is dealt out in output shards.  Each shard's block counts by source are a multinomial
    draw: every block draws its source by the sources' shares.  What a source has then got too much or too little over all shards is taken from or added to its shards in proportion, so its
    total is its target, rounded to a block.
4.  A source's slots are numbered over all shards and mapped to its blocks by a pseudorandom
    permutation of the block numbers; each pass over the source uses every block once.
5.  Blocks are joined with the documents by source and block number.

Running totals are taken within chunks of about the square root of all rows and then over the chunks,
so a source that holds most rows is not gathered into one task.  Everything is a DataFrame expression.

Defined results: a NULL or empty text has size 0 and nothing is taken of it; documents without a source
are a source of their own, the last in order; an empty table gives an empty result.  Only ``doc_id``,
``text`` and ``source`` are read.  The same rows give the same mix in every run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from padron.session import run_folder, written

WORD = r"[^\x20\x09-\x0D]+"
SHUFFLE_ROUNDS = 12


def _uniform(*parts: Column) -> Column:
    """A number in [0, 1) fixed by ``parts``."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / F.lit(float(1 << 53))


def permuted(index: Column, size: Column, key: Column, seed: int) -> Column:
    """A pseudorandom permutation of 0 .. size-1 by the swap-or-not shuffle, one permutation for each key."""
    def step(at: Column, turn: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(F.lit(seed), key, turn), size) - at, size)
        swap = F.xxhash64(F.lit(seed + 1), key, turn, F.greatest(at, partner)) % 2 == 0
        return F.when(swap, partner).otherwise(at)
    return F.aggregate(F.sequence(F.lit(1), F.lit(SHUFFLE_ROUNDS)), index.cast("long"), step)


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_repeats: int) -> DataFrame:
    """source, source_no, source_size and target for each source, from rows with source and size."""
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    rows = (by_source.withColumn("source_no", number)
            .withColumn("weight", F.element_at(F.array([F.lit(float(w)) for w in weights]),
                                               (F.col("source_no") % len(weights) + 1).cast("int")))
            .withColumn("most", F.lit(float(max_repeats)) * F.col("source_size"))
            .withColumn("level", F.col("most") / F.col("weight")))
    everything = Window.partitionBy()
    by_level = Window.orderBy("level", "source_no")
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    rows = (rows.withColumn("total", F.lit(share) * F.sum("source_size").over(everything))
            .withColumn("weight_left", F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing)))
            .withColumn("full", F.coalesce(F.sum("most").over(before), F.lit(0.0))
                        + F.col("level") * F.col("weight_left") <= F.col("total")))
    rest = F.col("total") - F.sum(F.when(F.col("full"), F.col("most")).otherwise(0.0)).over(everything)
    rest_weight = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(everything)
    return rows.select("source", "source_no", "source_size",
                       F.when(F.col("full"), F.col("most")).otherwise(rest * F.col("weight") / rest_weight)
                       .alias("target"))


def _spread(df: DataFrame, *by: str) -> DataFrame:
    """``df`` dealt over all shuffle partitions, also where it is small, before it grows."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *by)


def draw_blocks(targets: DataFrame, block_words: int, shard_blocks: int, seed: int) -> DataFrame:
    """shard, source_no, block: every block that an output shard takes."""
    blocks = F.ceil(F.col("source_size") / block_words)
    everything = Window.partitionBy()
    plan = (targets.where("source_size > 0").withColumn("blocks", blocks)
            .withColumn("slots", F.col("target") / F.col("source_size") * F.col("blocks"))
            .withColumn("all_slots", F.sum("slots").over(everything))
            .withColumn("shards", F.greatest(F.lit(1), F.ceil(F.col("all_slots") / shard_blocks))))
    one_shard = Window.partitionBy("shard").orderBy("source_no")
    in_shard = Window.partitionBy("shard")
    until = F.floor(F.col("all_slots") * (F.col("shard") + 1) / F.col("shards") + 0.5)
    start = F.floor(F.col("all_slots") * F.col("shard") / F.col("shards") + 0.5)
    shares = (plan.withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shards") - 1)))
              .withColumn("expected", (until - start) * F.col("slots") / F.col("all_slots"))
              .withColumn("draws", until - start)
              .withColumn("all", F.sum("expected").over(in_shard)).withColumn("high", F.sum("expected").over(one_shard)))
    def drawn(turn: Column) -> Column:
        at = _uniform(F.lit(seed), F.col("shard"), turn) * F.col("all")
        return (at >= F.col("high") - F.col("expected")) & (at < F.col("high"))
    turns = F.when(F.col("draws") > 0, F.sequence(F.lit(1).cast("long"), F.col("draws")))
    counts = shares.withColumn("count", F.coalesce(F.size(F.filter(turns, drawn)), F.lit(0)))
    source = Window.partitionBy("source_no")
    by_shard = source.orderBy("shard")
    until_here = by_shard.rowsBetween(Window.unboundedPreceding, 0)
    runs = (counts.withColumn("drawn", F.sum("count").over(source))
            .withColumn("reached", F.when(F.col("drawn") > 0, F.sum("count").over(until_here) / F.col("drawn"))
                        .otherwise((F.col("shard") + 1) / F.col("shards")))
            .withColumn("end", F.floor(F.round("slots") * F.col("reached") + 0.5))
            .withColumn("first", F.lag("end", 1, 0).over(by_shard))
            .where(F.col("end") > F.col("first")))
    slots = (_spread(runs, "source_no", "shard")
             .select("shard", "source_no", "blocks", F.explode(F.sequence("first", F.col("end") - 1)).alias("slot")))
    turn = F.floor(F.col("slot") / F.col("blocks"))
    return slots.select("shard", "source_no", permuted(F.col("slot") % F.col("blocks"), F.col("blocks"),
                                                       F.struct("source_no", turn), seed).alias("block"))


def place_documents(sizes: DataFrame, rows: int) -> DataFrame:
    """Adds ``start``, the document's first word in its source's stream (rows with source_no and size)."""
    chunks = max(1, round(rows ** 0.5))
    dealt = sizes.withColumn("chunk", F.pmod(F.xxhash64("doc_id"), F.lit(chunks)))
    earlier = (Window.partitionBy("source_no").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1))
    offsets = (dealt.groupBy("source_no", "chunk").agg(F.sum("size").alias("_chunk_size"))
               .withColumn("_offset", F.coalesce(F.sum("_chunk_size").over(earlier), F.lit(0))).drop("_chunk_size"))
    inside = (Window.partitionBy("source_no", "chunk").orderBy("doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    return (dealt.withColumn("_before", F.coalesce(F.sum("size").over(inside), F.lit(0)))
            .join(offsets, ["source_no", "chunk"])
            .withColumn("start", F.col("_offset") + F.col("_before")).drop("_offset", "_before", "chunk"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, max_repeats: int = 2,
                block_words: int = 128, shard_blocks: int = 4096, seed: int = 17) -> DataFrame:
    """One row per document: doc_id, size, source_size, target, taken (words the mix takes, repeats counted).

    Sources in code-point order get ``weights`` in turn.
    """
    spark = docs.sparkSession
    root = run_folder(spark, "mixing")
    sizes = written(docs.select("doc_id", "source", F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD))
                                .cast("long").alias("size")), f"{root}/sizes")
    targets = written(source_targets(sizes, weights, share, max_repeats), f"{root}/targets")
    numbered = (sizes.alias("d").join(targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")))
                .select("doc_id", "size", "source_no", "source_size", "target"))
    placed = place_documents(numbered, sizes.count())
    taken = (draw_blocks(targets, block_words, shard_blocks, seed)
             .groupBy("source_no", "block").agg(F.count("*").alias("times"))
             .hint("merge"))  # grows with the data, though it is made from a few rows
    start, end = F.col("start"), F.col("start") + F.col("size")
    parts = placed.withColumn("block", F.explode_outer(F.when(F.col("size") > 0, F.sequence(
        F.floor(start / block_words), F.floor((end - 1) / block_words)))))
    part = F.least(end, (F.col("block") + 1) * block_words) - F.greatest(start, F.col("block") * block_words)
    return (parts.join(taken, ["source_no", "block"], "left")
            .groupBy("doc_id", "size", "source_size", "target", "source_no", "start")
            .agg(F.coalesce(F.sum(part * F.col("times")), F.lit(0)).cast("long").alias("taken"))
            .select("doc_id", "size", "source_size", "target", "taken"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the training mix takes."""
    return mix_sources(spark.read.parquet(f"{tables_dir}/documents.parquet"))

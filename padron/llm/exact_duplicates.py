"""Exact duplicates by merging runs of text digests in a tree.

Documents are dealt over ``runs`` runs.  Each run first reduces to one entry per distinct digest:
the identifier that stays and the number of copies.  Then runs are merged ``fan_in`` at a time,
level by level, until one remains; every merge keeps the winning identifier of equal digests, so no
task ever holds a group of copies, however many rows share one text.  The answer travels back the
same way, by digest and run, which spreads the copies of one text over all runs.

Digests are SHA-256 values, and entries are merged only if the length in bytes and a second, 64-bit
digest agree as well.

Defined results: a NULL text counts as empty; all empty texts are copies of each other; rows that
repeat a doc_id are judged one by one and agree; an empty table gives an empty result.  Only
``doc_id`` and ``text`` are read, so other columns may have any name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from padron.session import run_folder, written

DIGEST = ("digest", "n_bytes", "second_digest")


def text_digests(docs: DataFrame, runs: int) -> DataFrame:
    """doc_id, the digests of its text and the run it is dealt to."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select("doc_id", F.unhex(F.sha2(text, 256)).alias("digest"), F.octet_length(text).alias("n_bytes"),
                       F.xxhash64(text).alias("second_digest"),
                       F.pmod(F.xxhash64("doc_id"), F.lit(runs)).cast("int").alias("run"))


def exact_duplicates(docs: DataFrame, keep: str = "largest", runs: int = 256, fan_in: int = 16) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    ``keep`` names which doc_id of equal texts stays, ``"largest"`` or ``"smallest"``.
    """
    if keep not in ("largest", "smallest"):
        raise ValueError(f"keep must be 'largest' or 'smallest', not {keep!r}")
    best = F.max if keep == "largest" else F.min
    spark = docs.sparkSession
    root = run_folder(spark, "exact-duplicates")
    digests = written(text_digests(docs, runs), f"{root}/digests")
    first = written(digests.groupBy(*DIGEST, "run").agg(best("doc_id").alias("keep_id"),
                                                        F.count("*").alias("group_size")), f"{root}/runs")
    merged, left = first, runs
    while left > 1:
        left = -(-left // fan_in)
        merged = (merged.withColumn("run", F.col("run") % left).groupBy(*DIGEST, "run")
                  .agg(best("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")))
    by_run = first.select(*DIGEST, "run").join(merged.drop("run"), list(DIGEST))
    return (digests.join(by_run, [*DIGEST, "run"])
            .select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays, the one with the largest doc_id."""
    return exact_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))

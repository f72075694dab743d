"""Consecutive surrogate ids at scale.

A global ``row_number()`` would pull every row into one task.  Instead rows are
range-partitioned and sorted on the ordering key, each row gets its position in
its partition, the per-partition row counts (one row per partition) are turned
into running offsets, and the offsets are broadcast back.  The result equals
``row_number()`` over the same order, whatever the input partitioning.

The rows are written to the shared folder first, since finding range bounds reads them
twice: whatever made them runs once.  The sorted rows, stamped with partition and
position, are written again before counting, so the bounds cannot change between the
counting job and the id assignment, not even when an executor is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from padron.operators.contracts import Contract, with_refusals
from padron.session import drop_written, run_folder, written_compiled


def with_consecutive_ids(df: DataFrame, order: list[Column | str], id_col: str = "id", start: int | Column = 1,
                         partitions: int | None = None) -> DataFrame:
    """Add ``id_col`` numbering rows ``start, start+1, ...`` in ``order`` (a total order).

    ``start`` may be a literal or a one-value Column expression; no gaps, no repeats.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    folder = run_folder(spark, "ids")
    rows = written_compiled(df, f"{folder}/rows")
    (rows.repartitionByRange(n, *order_cols)
     .sortWithinPartitions(*order_cols)
     .withColumn("_part", F.spark_partition_id())
     .withColumn("_pos", F.monotonically_increasing_id())
     .write.parquet(f"{folder}/sorted"))
    drop_written(spark, f"{folder}/rows")
    staged = spark.read.parquet(f"{folder}/sorted")
    # One row per partition: its size and first position; running sum gives the offset.
    per_part = staged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"), F.min("_pos").alias("_first"))
    offsets = per_part.withColumn(
        "_offset", F.coalesce(F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                              F.lit(0)))
    base = start if isinstance(start, Column) else F.lit(int(start))
    return (staged.join(F.broadcast(offsets.select("_part", "_offset", "_first")), "_part")
            .withColumn(id_col, (base + F.col("_offset") + F.col("_pos") - F.col("_first")).cast("bigint"))
            .drop("_part", "_pos", "_offset", "_first"))


def with_ids_refused_last(df: DataFrame, order: list[Column | str], id_col: str, start: int = 1,
                          refusing: Contract | None = None) -> DataFrame:
    """As above; rows that break a column check of ``refusing`` are marked ``refused`` and numbered after all others."""
    if refusing is None:
        return with_consecutive_ids(df, order, id_col, start)
    return with_consecutive_ids(with_refusals(df, refusing), ["refused", *order], id_col, start)

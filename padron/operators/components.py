"""Connected components of a node-key graph by minimum labels, hooking and pointer jumping.

Nodes are linked when they share a key (a telephone, an e-mail).  In each round

* every key takes the smallest label among its nodes and every node the smallest label among its
  keys;
* that smallest label is also passed to the node that the node was labelled with, so whole trees
  of nodes move at once;
* every node takes its label's label.

The number of rounds therefore grows with the logarithm of the longest chain, in whatever order
its nodes are numbered, and rounds continue until no label changes.  All steps are grouped minima
with map-side partial results: a key or label shared by a third of all nodes is reduced before the
shuffle, and no pairs of nodes are produced.  Labels are written to the shared folder each round,
which cuts the lineage and lets a lost executor recompute only the current round; labels of
earlier rounds are deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from padron.session import drop_written, run_folder, written


def connected_components(node_keys: DataFrame, nodes: DataFrame) -> DataFrame:
    """``node`` -> ``label`` (the smallest node of its component).

    ``node_keys`` has columns (node, key); ``nodes`` has column node and lists every
    node, linked or not.  ``node`` may be any orderable type (e.g. a struct).
    """
    spark = nodes.sparkSession
    root = run_folder(spark, "components")
    links = written(node_keys.where(F.col("key").isNotNull()).select("node", "key").distinct(), f"{root}/links")
    labels = written(nodes.select("node", F.col("node").alias("label")).distinct(), f"{root}/round-0")
    done = 0
    while True:
        key_min = links.join(labels, "node").groupBy("key").agg(F.min("label").alias("key_label"))
        found = links.join(key_min, "key").groupBy("node").agg(F.min("key_label").alias("found"))
        passed = (labels.join(found, "node").where(F.col("found") < F.col("label"))
                  .groupBy(F.col("label").alias("node")).agg(F.min("found").alias("passed")))
        moved = (labels.join(found, "node", "left").join(passed, "node", "left")
                 .select("node", F.col("label").alias("_old"), F.least("label", "found", "passed").alias("label")))
        moved = written(moved, f"{root}/moved-{done + 1}")
        roots = moved.select(F.col("node").alias("label"), F.col("label").alias("_next"))
        jumped = moved.join(roots, "label").select("node", F.col("_next").alias("label"),
                                                   (F.col("_next") < F.col("_old")).alias("_changed"))
        jumped = written(jumped, f"{root}/round-{done + 1}")
        changed = not jumped.where("_changed").isEmpty()
        drop_written(spark, f"{root}/moved-{done + 1}")
        drop_written(spark, f"{root}/round-{done}")
        done += 1
        labels = jumped.select("node", "label")
        if not changed:
            drop_written(spark, f"{root}/links")
            return labels

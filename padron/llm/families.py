"""Texts that hang together, among those that share sketch bands.

Of the texts that share a band, the smallest leads, and all that have a leader in common form a family.
Small families are compared whole and packed together.  Large ones are cut into blocks, each compared
within itself and with the leader, which joins most copies of one text; then only texts outside the
family's largest component are compared with the whole family.  So no task holds a large family, and the
work on a group of copies grows with its size, not its square.

Defined results: texts without a link are left out; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from padron.llm.words import mix, text_slices
from padron.operators.components import connected_components
from padron.session import run_folder, written_lean

BLOCK = 256
FEW = 8  # up to this many texts, a family's links are counted together with other families'
_SLAB = 4096

#: (row, element) of each text's distinct shingles, ordered by row.
Shingler = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def led_texts(node_keys: DataFrame, path: str) -> DataFrame:
    """(node, family) of the texts that share a key, each with the smallest text of each key; stored below ``path``."""
    leaders = (node_keys.groupBy("key").agg(F.min("node").alias("family"), F.max("node").alias("_last"))
               .where("family < _last").select("key", "family"))
    return written_lean(node_keys.join(written_lean(leaders, f"{path}/leaders"), "key").select("node", "family").distinct(),
                        f"{path}/led")


def linked_sets(row: np.ndarray, element: np.ndarray, rows: int, percent: int) -> np.ndarray:
    """The smallest row that each row hangs together with, over pairs with ``percent`` % of their union in common."""
    value, column, count = np.unique(element, return_inverse=True, return_counts=True)
    sizes = np.bincount(row, minlength=rows)
    shared = count > 1
    number = np.cumsum(shared) - 1
    use = shared[column]
    row, column = row[use], number[column[use]]
    common = np.zeros((rows, rows), np.float32)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for start in range(0, int(shared.sum()), _SLAB):
        at = slice(*np.searchsorted(column, (start, start + _SLAB)))
        has = np.zeros((rows, _SLAB), np.float32)
        has[row[at], column[at] - start] = 1
        common += has @ has.T
    union = sizes[:, None] + sizes[None, :] - common
    linked = (100 * common >= percent * union) & (common > 0)
    np.fill_diagonal(linked, True)
    label = np.arange(rows)
    while True:
        lowest = np.where(linked, label[None, :], rows).min(axis=1)
        lowest = np.minimum(lowest, lowest[lowest])
        if (lowest == label).all():
            return label
        label = lowest


def links_of_few(row: np.ndarray, element: np.ndarray, family: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Every two linked rows, the larger first, for many families of at most ``FEW`` neighbouring rows at once."""
    size = np.bincount(row, minlength=len(family))
    key = mix(element) + mix(family[row].astype(np.uint64) + np.uint64(1))
    order = np.argsort(key)
    key, row = key[order], row[order]
    common = np.zeros(len(family) * FEW, np.int64)
    for step in range(1, FEW):
        same = np.flatnonzero(key[step:] == key[:-step])
        one, other = row[same], row[same + step]
        together = family[one] == family[other]
        one, other = one[together], other[together]
        common += np.bincount(np.minimum(one, other) * FEW + np.abs(one - other), minlength=len(common))
    pair = np.flatnonzero(common)
    low, high, n = pair // FEW, pair // FEW + pair % FEW, common[pair]
    linked = 100 * n >= percent * (size[low] + size[high] - n)
    return high[linked], low[linked]


def compare_families(members: DataFrame, percent: int, shingler: Shingler) -> DataFrame:
    """(doc_id, other) links from rows with doc_id, text, family and the task they are compared in."""
    def compare(group: pa.Table) -> pa.Table:
        group = group.sort_by([("family", "ascending"), ("doc_id", "ascending")])
        doc = group.column("doc_id").to_numpy()
        _, first, family, n = np.unique(group.column("family").to_numpy(), return_index=True, return_inverse=True,
                                        return_counts=True)
        rows, shingles, before = [], [], 0
        for batch in group.select(["text"]).combine_chunks().to_batches():
            for part in text_slices(batch):
                row, shingle = shingler(part.column("text"))
                rows.append(row + before)
                shingles.append(shingle)
                before += part.num_rows
        row, shingle = np.concatenate(rows), np.concatenate(shingles)
        few = (n <= FEW)[family[row]]
        one, other = links_of_few(row[few], shingle[few], family, percent)
        ones, others = [one], [other]
        for start, end in zip(first[n > FEW], (first + n)[n > FEW]):
            at = slice(*np.searchsorted(row, (start, end)))
            ones.append(np.arange(start, end))
            others.append(start + linked_sets(row[at] - start, shingle[at], end - start, percent))
        one, other = doc[np.concatenate(ones)], doc[np.concatenate(others)]
        return pa.table({"doc_id": one[one != other], "other": other[one != other]})
    return members.groupBy("task", "first_block", "second_block").applyInArrow(compare, "doc_id long, other long")


def _blocks(members: str) -> Column:
    return F.ceil(F.col(members) / BLOCK)


def _every(blocks: Column) -> Column:
    return F.sequence(F.lit(0).cast("long"), blocks - 1)


def first_comparisons(families: DataFrame) -> DataFrame:
    """Whole small families, and each block of a large one together with its leader."""
    tasks = max(1, families.count() // BLOCK)
    blocks, small = _blocks("members"), F.col("members") <= BLOCK
    block = (F.when(small, F.array(F.lit(-1).cast("long"))).when(F.col("node") == F.col("family"), _every(blocks))
             .otherwise(F.array(F.pmod(F.xxhash64("node"), blocks))))
    return families.select(F.col("node").alias("doc_id"), "family",
                           F.when(small, F.pmod(F.xxhash64("family"), F.lit(tasks))).otherwise(F.col("family"))
                           .alias("task"), F.explode(block).alias("first_block"), F.lit(0).cast("long").alias("second_block"))


def further_comparisons(families: DataFrame, components: DataFrame) -> DataFrame:
    """Of large families, the texts outside the largest component in blocks, each with every block of the family."""
    member = (families.where(F.col("members") > BLOCK).join(components, "node", "left")
              .select("node", "family", "members", F.coalesce("label", "node").alias("label")))
    largest = (member.groupBy("family", "label").agg(F.count("*").alias("n"))
               .groupBy("family").agg(F.max(F.struct("n", "label")).alias("largest"), F.sum("n").alias("all"))
               .select("family", F.col("largest.label").alias("largest"), (F.col("all") - F.col("largest.n")).alias("apart"))
               .where("apart > 0"))
    member = member.join(largest, "family")
    place = F.xxhash64("node")
    one = member.where("label <> largest").select(
        "node", "family", F.pmod(place, _blocks("apart")).alias("first_block"),
        F.explode(_every(_blocks("members"))).alias("second_block"))
    other = member.select("node", "family", F.explode(_every(_blocks("apart"))).alias("first_block"),
                          F.pmod(place, _blocks("members")).alias("second_block"))
    return one.unionByName(other).distinct().select(F.col("node").alias("doc_id"), "family",
                                                    F.col("family").alias("task"), "first_block", "second_block")


def linked_components(led: DataFrame, docs: DataFrame, percent: int, shingler: Shingler) -> DataFrame:
    """(node, label) of texts that hang together, from (node, family) rows of ``led_texts`` and ``docs``' texts."""
    spark = docs.sparkSession
    root = run_folder(spark, "links")
    led = led.distinct()
    families = written_lean(led.join(led.groupBy("family").agg(F.count("*").alias("members")), "family"), f"{root}/families")
    texts = docs.select("doc_id", "text").hint("merge")  # how many rows are compared is not known beforehand

    def components(links: DataFrame) -> DataFrame:
        edges = links.select(F.col("doc_id").alias("node"), F.col("other").alias("key")).unionByName(
            links.select(F.col("other").alias("node"), F.col("other").alias("key")))
        return connected_components(edges, edges.select("node"))

    links = written_lean(compare_families(first_comparisons(families).join(texts, "doc_id"), percent, shingler),
                    f"{root}/first")
    found = components(links)
    further = written_lean(further_comparisons(families, found), f"{root}/apart")
    if further.isEmpty():
        return found
    more = written_lean(compare_families(further.join(texts, "doc_id"), percent, shingler), f"{root}/further")
    return components(links.unionByName(more))

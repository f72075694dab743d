"""What each document filter removes, alone and after others, in every order of filters.

Five filters have 32 subsets.  Whether a document survives a subset depends only on which filters it fails, so
each document becomes one 32-bit word with a bit for every subset that it survives.  Counting the set bits of all
words by position gives the survivors of every subset, and from those follows every step of all 120 orders without
running one of them.  Bits are counted with carry-save adders: three words of a weight become one of that weight
and one of twice the weight, so a few operations on whole arrays count many documents at once.  Tasks count their
own documents; Spark adds up 32 numbers for each part and label.

Defined results: a NULL text counts as empty, a NULL ``lang`` belongs to the part named by the empty string, and
documents without a label are neither good nor toxic.  Rows that repeat a doc_id are judged one by one; a copy of
the same document isn't a copy of a smaller one.  A row without a doc_id is never a copy.  An empty table gives an
empty result.  Only ``doc_id``, ``lang`` and ``text`` of the documents are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from padron.session import run_folder, written

#: The filter that needs other documents; the others judge a text by itself.
COPY = "E"
#: Who is counted: everybody, the good documents, the toxic ones.
GROUPS = ("all", "good", "toxic")


def text_failures() -> dict[str, Column]:
    """Filter letter -> condition under which a ``text`` (never NULL) fails it."""
    text = F.col("text")
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    return {
        "A": F.size(words) < 100,
        "B": 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 10 * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def failed_filters(docs: DataFrame, failures: dict[str, Column]) -> DataFrame:
    """doc_id, part and ``failed``: bit i is set where the document fails the i-th filter, the last one being copies."""
    bits = [F.when(failed, F.lit(1 << i)).otherwise(F.lit(0)) for i, failed in enumerate(failures.values())]
    judged = (docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"),
                          F.coalesce("text", F.lit("")).alias("text"))
              .select("doc_id", "part", F.unhex(F.sha2("text", 256)).alias("digest"),
                      sum(bits[1:], bits[0]).alias("failed")))
    judged = written(judged, f"{run_folder(docs.sparkSession, 'filter-audit')}/judged")
    # The first document of each text is found by a grouped minimum and joined by its own doc_id: no join on a text
    # that many documents share.
    firsts = (judged.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
              .withColumn("first", F.lit(True)))
    copy = F.col("doc_id").isNotNull() & F.col("first").isNull()
    return (judged.join(firsts, ["doc_id", "digest"], "left")
            .select("doc_id", "part", (F.col("failed") + F.when(copy, 1 << len(bits)).otherwise(0)).alias("failed")))


def survival_words(filters: int) -> np.ndarray:
    """For every set of failed filters, the word with bit s set where no filter of subset s is among them."""
    subset = np.arange(1 << filters, dtype=np.uint64)
    survives = (subset[:, None] & subset[None, :]) == 0
    return (survives.astype(np.uint64) << subset).sum(axis=1, dtype=np.uint64).astype(np.uint32)


def positional_popcount(words: np.ndarray) -> np.ndarray:
    """How many of the 32-bit ``words`` have each bit set, counted with carry-save adders."""
    counts, weight, place = np.zeros(32, np.int64), 1, np.arange(32, dtype=np.uint32)
    while len(words):
        carries = []
        while len(words) > 2:
            third = len(words) // 3
            a, b, c = words[:third], words[third:2 * third], words[2 * third:3 * third]
            half = a ^ b
            carries.append((a & b) | (half & c))
            words = np.concatenate((half ^ c, words[3 * third:]))
        counts += weight * ((words[:, None] >> place) & np.uint32(1)).sum(axis=0, dtype=np.int64)
        words, weight = np.concatenate(carries) if carries else words[:0], 2 * weight
    return counts


def subset_survivors(failed: DataFrame, filters: int) -> DataFrame:
    """part, group and ``survivors``, the number of its documents that survive each subset of filters.

    ``failed`` has columns part, failed, good and toxic.
    """
    table = survival_words(filters)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = batch.column("part").dictionary_encode()
            part, words = parts.indices.to_numpy(), table[batch.column("failed").to_numpy()]
            members = [np.ones(len(part), bool), *(batch.column(g).to_numpy(zero_copy_only=False) for g in GROUPS[1:])]
            order = np.argsort(part, kind="stable")
            runs = np.split(order, np.flatnonzero(np.diff(part[order])) + 1) if len(order) else []
            names, groups, counts = [], [], []
            for run in runs:
                for group, member in zip(GROUPS, members):
                    names.append(parts.dictionary[int(part[run[0]])].as_py())
                    groups.append(group)
                    counts.append(positional_popcount(words[run[member[run]]])[:1 << filters])
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(groups, pa.string()),
                                              pa.array(counts, pa.list_(pa.int64()))], ["part", "group", "counts"])
    counted = failed.select("part", "failed", *GROUPS[1:]).mapInArrow(
        count, "part string, group string, counts array<long>")
    return counted.groupBy("part", "group").agg(
        F.array(*[F.sum(F.col("counts")[s]) for s in range(1 << filters)]).alias("survivors"))


def audit_filters(docs: DataFrame, labels: DataFrame, failures: dict[str, Column] | None = None) -> DataFrame:
    """One row per part, order of filters and step: part, filter_order, step, kept, removed, redundant, unique_fails,
    good_lost, toxic_lost, shapley.

    ``failures`` maps up to four letters to conditions on ``text``; the filter of copies is added as ``E``.
    ``labels`` has doc_id, quality and toxic.  ``shapley`` adds up what a filter removes over all orders.
    """
    failures = failures or text_failures()
    letters = [*failures, COPY]
    marked = labels.groupBy("doc_id").agg(F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("good"),
                                          F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("toxic"))
    failed = failed_filters(docs, failures).join(marked, "doc_id", "left").fillna(False, ["good", "toxic"])
    survivors = (subset_survivors(failed, len(letters)).groupBy("part")
                 .agg(*[F.max(F.when(F.col("group") == g, F.col("survivors"))).alias(g) for g in GROUPS]))

    def left(group: str, subset: Column | int) -> Column:
        return F.element_at(group, (F.lit(subset) if isinstance(subset, int) else subset) + 1)

    def applied(steps: Column) -> Column:
        """The subset of filters that stand at one of the first ``steps`` places of the order."""
        bits = [F.when(F.instr("filter_order", x) <= steps, 1 << i).otherwise(0) for i, x in enumerate(letters)]
        return sum(bits[1:], bits[0])

    orders = F.split(F.lit(",".join("".join(p) for p in permutations(letters))), ",")
    everything = (1 << len(letters)) - 1
    steps = (survivors.select("*", F.explode(orders).alias("filter_order"))
             .select("*", F.explode(F.sequence(F.lit(1), F.lit(len(letters)))).alias("step"))
             .withColumn("before", applied(F.col("step") - 1)).withColumn("after", applied(F.col("step")))
             .withColumn("own", F.col("after") - F.col("before")))
    removed = left("all", F.col("before")) - left("all", F.col("after"))
    over_orders = Window.partitionBy("part", "own")  # one row for each order
    return steps.withColumn("removed", removed).select(
        "part", "filter_order", "step", left("all", F.col("after")).alias("kept"), "removed",
        (left("all", 0) - left("all", F.col("own")) - F.col("removed")).alias("redundant"),
        (left("all", F.lit(everything) - F.col("own")) - left("all", everything)).alias("unique_fails"),
        *[(left(g, F.col("before")) - left(g, F.col("after"))).alias(f"{g}_lost") for g in GROUPS[1:]],
        F.sum("removed").over(over_orders).alias("shapley"))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five text filters remove from every language, in each of their orders."""
    return audit_filters(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                         spark.read.parquet(f"{tables_dir}/labels.parquet"))

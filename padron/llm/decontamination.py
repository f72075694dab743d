"""Documents that quote benchmark items, found by suffix arrays over the training texts.

Texts are taken in shards of about a megabyte.  Each shard gets a suffix array: all positions of its words,
ordered by what follows (in the order of word fingerprints).  Every suffix of every benchmark item is then
searched by bisection, all suffixes at once and one word deeper at a time.  This gives the longest verbatim
match and all places of each window of ``window`` words; an item with fewer words is one window.

Benchmark items go to the tasks in blocks of bounded size; each block is one more step in the same pass
over the documents, which needs no shuffle.

Defined results: a NULL text has no words; items without words never occur; the windows of an item without
an item_id mark words but the item is not listed; items that repeat an item_id are one item; an empty
table of documents or of items gives an empty or a clean result.  Only ``doc_id`` and ``text``, and of the
benchmark ``item_id`` and ``text``, are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from padron.llm.words import ALPHANUMERIC, text_slices, words

BLOCK_BYTES = 8_000_000
FOUND = "n_words long, longest_match long, spans array<int>, items array<string>"


@dataclass(frozen=True)
class Items:
    """Words of a block of benchmark items, and each word's item and number of words to the item's end."""
    word: np.ndarray
    item: np.ndarray
    left: np.ndarray
    names: list[str | None]

    @classmethod
    def of(cls, names: list[str | None], texts: list[str | None]) -> Items:
        item, word = words(pa.array(texts, pa.large_string()), ALPHANUMERIC)
        return cls(word, item, np.searchsorted(item, item, "right") - np.arange(len(item)), names)


def suffix_array(rank: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``rank`` ordered by their next ``depth`` values or more (the end counts as lowest)."""
    n = len(rank)
    after = np.append(rank[1:], -1) + 1
    key = rank.astype(np.int64) * (n + 2) + after
    order = np.argsort(key, kind="stable")
    place, known = np.empty(n, np.int64), 2
    at, key = np.arange(n), key[order]
    while True:
        new = np.diff(key, prepend=key[:1] - 1) != 0
        place[order[at]] = np.maximum.accumulate(np.where(new, at, 0))
        tied = ~new | ~np.append(new[1:], True)  # only positions that still look alike are ordered further
        at = at[tied]
        if known >= depth or not len(at):
            return order
        position = order[at]
        after = np.where(position + known < n, place[np.minimum(position + known, n - 1)] + 1, 0)
        key = place[position] * (n + 2) + after
        turn = np.argsort(key, kind="stable")
        order[at], key, known = position[turn], key[turn], known * 2


def _bisect(text: np.ndarray, order: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray,
            wanted: np.ndarray) -> np.ndarray:
    """First place in each [low, high) whose suffix has a word of at least ``wanted`` at ``depth``."""
    low, high = low.copy(), high.copy()
    while (open_ := low < high).any():
        middle = (low + high) >> 1
        less = text[np.minimum(order[np.minimum(middle, len(order) - 1)] + depth, len(text) - 1)] < wanted
        low = np.where(open_ & less, middle + 1, low)
        high = np.where(open_ & ~less, middle, high)
    return low


def matches(text: np.ndarray, items: Items, window: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """(depth, item word, first and end place in the suffix array) with the array first, for depths from a
    full window on: what follows each item word occurs, ``depth`` words long, at those places."""
    vocabulary, rank = np.unique(text, return_inverse=True)
    order = suffix_array(rank, int(items.left.max(initial=1)))
    yield 0, order, order, order
    found = np.searchsorted(vocabulary, items.word)
    found = np.where((found < len(vocabulary)) & (vocabulary[np.minimum(found, len(vocabulary) - 1)] == items.word),
                     found, -1)
    starts = np.append(0, np.cumsum(np.bincount(rank, minlength=len(vocabulary))))
    whole = items.left == np.bincount(items.item)[items.item] if len(items.item) else items.left > 0
    at = np.flatnonzero((found >= 0) & ((items.left >= window) | whole))
    low, high = starts[found[at]], starts[found[at] + 1]
    depth = 1
    while len(at):
        full = np.minimum(items.left[at], window) <= depth
        if full.any():
            yield depth, at[full], low[full], high[full]
        going = items.left[at] > depth
        at, low, high = at[going], low[going], high[going]
        wanted = found[at + depth]
        low, high = (_bisect(rank, order, depth, low, high, wanted), _bisect(rank, order, depth, low, high, wanted + 1))
        going = (wanted >= 0) & (low < high)
        at, low, high, depth = at[going], low[going], high[going], depth + 1


def _spread(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(which range, place) for every place of every [low, high)."""
    size = high - low
    which = np.repeat(np.arange(len(low)), size)
    return which, np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + low[which]


def search_shard(texts: pa.Array, items: Items, window: int) -> dict[str, list]:
    """n_words, longest_match, spans (beginning and end of quoted words, in turn) and items for each text."""
    row, word = words(texts, ALPHANUMERIC)
    count = np.bincount(row, minlength=len(texts))
    first = np.cumsum(count) - count
    begin = first + np.arange(len(texts))  # a 0 after each text keeps matches from running into the next one
    text = np.zeros(len(word) + len(texts), np.uint64)
    text[np.arange(len(word)) + row] = word
    longest = np.zeros(len(texts), np.int64)
    marks = np.zeros(len(text) + 1, np.int64)
    quoted: list[np.ndarray] = []
    steps = matches(text, items, window)
    order = next(steps)[1] if len(word) and len(items.word) else None
    for depth, at, low, high in steps if order is not None else ():
        which, place = _spread(low, high)
        place, which = order[place], at[which]
        where = np.searchsorted(begin, place, "right") - 1
        np.maximum.at(longest, where, depth)
        new = depth == np.minimum(items.left[which], window)
        np.add.at(marks, place[new], 1)
        np.add.at(marks, place[new] + depth, -1)
        quoted.append(np.unique(where[new] * len(items.names) + items.item[which[new]]))
    inside = np.cumsum(marks) > 0
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    edge_row = np.searchsorted(begin, edges[::2], "right") - 1
    spans: list[list[int]] = [[] for _ in range(len(texts))]
    for r, a, b in zip(edge_row.tolist(), edges[::2].tolist(), edges[1::2].tolist()):
        spans[r] += [a - int(begin[r]), b - int(begin[r])]
    found: list[list[str]] = [[] for _ in range(len(texts))]
    for code in np.unique(np.concatenate(quoted)).tolist() if quoted else ():
        name = items.names[code % len(items.names)]
        if name is not None:
            found[code // len(items.names)].append(name)
    return {"n_words": count, "longest_match": longest, "spans": spans, "items": found}


def _joined_spans(a: list[int], b: list[int]) -> list[int]:
    """The union of two lists of spans."""
    joined: list[int] = []
    for start, end in sorted([*zip(a[::2], a[1::2]), *zip(b[::2], b[1::2])]):
        if joined and start <= joined[-1]:
            joined[-1] = max(joined[-1], end)
        else:
            joined += [start, end]
    return joined


def quoted_items(docs: DataFrame, benchmark: DataFrame, window: int = 13, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """doc_id with n_words, longest_match, spans of quoted words and the items quoted, for every document."""
    spark = docs.sparkSession
    kind = docs.schema["doc_id"].dataType.simpleString()
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    found = docs.select("doc_id", "text", F.lit(0).cast("long").alias("n_words"),
                        F.lit(0).cast("long").alias("longest_match"), F.array().cast("array<int>").alias("spans"),
                        F.array().cast("array<string>").alias("items"))
    for number in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == number).collect()
        block = spark.sparkContext.broadcast(Items.of([r.item_id for r in rows], [r.text for r in rows]))

        def search(batches: Iterator[pa.RecordBatch], block=block) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in text_slices(batch):
                    new = search_shard(part.column("text"), block.value, window)
                    before = part.select(["longest_match", "spans", "items"]).to_pydict()
                    yield pa.RecordBatch.from_arrays([
                        part.column("doc_id"), part.column("text"), pa.array(new["n_words"], pa.int64()),
                        pa.array(np.maximum(new["longest_match"], before["longest_match"]), pa.int64()),
                        pa.array([_joined_spans(a, b) if a else b for a, b in zip(before["spans"], new["spans"])],
                                 pa.list_(pa.int32())),
                        pa.array([a + b for a, b in zip(before["items"], new["items"])], pa.list_(pa.string()))],
                        ["doc_id", "text", "n_words", "longest_match", "spans", "items"])
        found = found.mapInArrow(search, f"doc_id {kind}, text string, {FOUND}")
    return found.drop("text")


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 13, percent: int = 5) -> DataFrame:
    """One row per document: doc_id, n_words, n_hit, n_items, items_sha256, contaminated, longest_match.

    A document is contaminated when at least ``percent`` % of its words lie in quoted windows.
    """
    hit = F.aggregate(F.sequence(F.lit(1), F.size("spans")), F.lit(0).cast("long"), lambda total, i: total + F.when(
        i % 2 == 0, F.element_at("spans", i)).otherwise(-F.element_at("spans", i)))
    items = F.array_sort(F.array_distinct("items"))
    return (quoted_items(docs, benchmark, window)
            .withColumn("n_hit", F.when(F.size("spans") > 0, hit).otherwise(0)).withColumn("items", items)
            .select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                    F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                    ((F.col("n_hit") > 0) & (100 * F.col("n_hit") >= percent * F.col("n_words")))
                    .alias("contaminated"), "longest_match"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document quotes the benchmark."""
    return contamination(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                         spark.read.parquet(f"{tables_dir}/benchmark.parquet"))

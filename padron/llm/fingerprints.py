"""Near duplicates by SimHash fingerprints, found with fuzzy hashing by the binary Golay code.

1.  Every text becomes a 64-bit fingerprint: a bit is set where most hashes of its word shingles have it set.  Texts
    with the same fingerprint are one from here on.
2.  A fingerprint is cut into three segments of at most 23 bits, the length of the Golay code.  Every 23-bit word lies
    within three bits of one codeword, so two words that differ in two bits or fewer lie within four bits of a common
    one: the word halfway between them has a codeword that close.  A segment is decoded to the numbers of all codewords
    within four bits, one or six.
3.  Four differing bits, dealt over three segments, leave one segment unharmed and another with two at most, or harm two
    segments in one bit and the third in two at most.  Keys for the first case join a whole segment with a codeword
    number of another.  Keys for the second join a codeword number of one segment with a half of each other segment,
    since one of two halves is unharmed.  So fingerprints that are to be linked always share a key.
4.  Fingerprints that share a key are compared.  Small groups are packed together; large ones are cut into blocks, and
    every two blocks meet in a task of their own.  A comparison returns what hangs together, never all pairs.

Defined results: a NULL text or one without words has the fingerprint zero and is linked like any other; a text with
fewer words than a shingle is one shingle; rows that repeat a doc_id give one row each; an empty table gives an empty
result.  Only ``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from padron.llm.words import mix
from padron.operators.components import connected_components
from padron.session import run_folder, written

SHINGLE_WORDS, SEED, DISTANCE = 4, 42, 4
SEGMENTS = ((0, 21), (21, 21), (42, 22))  # first bit and length of each segment
BLOCK = 1 << 15
_CHUNK = 1 << 16

#: Generator polynomial of the binary Golay code: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR = 0b110001110101


def fingerprint(text: str | None) -> int:
    """The 64-bit SimHash of a text's word shingles, as a signed number; A-Z count as a-z."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(SHINGLE_WORDS, len(words))
    hashes = np.fromiter((xxh64_intdigest(b" ".join(s), SEED) for s in zip(*(words[i:] for i in range(size)))),
                         np.dtype("<u8"))
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), _CHUNK):
        bits = np.unpackbits(hashes[i:i + _CHUNK].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame) -> DataFrame:
    """doc_id and the fingerprint of its text."""
    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py()) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.int64())],
                                             ["doc_id", "fingerprint"])
    return docs.select("doc_id", "text").mapInArrow(take, "doc_id long, fingerprint long")


def _remainders() -> np.ndarray:
    """Remainder by the generator of every message of 12 bits followed by 11 zeros: its check bits."""
    left = np.arange(1 << 12, dtype=np.int64) << 11
    for bit in range(22, 10, -1):
        left ^= np.where(left >> bit & 1, GENERATOR << (bit - 11), 0)
    return left


def _nearby_errors(check: np.ndarray) -> np.ndarray:
    """For every syndrome, the up to six patterns of four wrong bits or fewer that have it; the first fills the rest."""
    found: list[list[int]] = [[] for _ in range(1 << 11)]
    for wrong in range(5):
        for places in combinations(range(23), wrong):
            pattern = sum(1 << p for p in places)
            found[(pattern & 0x7FF) ^ int(check[pattern >> 11])].append(pattern)
    return np.array([f + f[:1] * (6 - len(f)) for f in found], np.int64)


_CHECK = _remainders()
_ERRORS = _nearby_errors(_CHECK)


def nearby_codewords(word: np.ndarray) -> np.ndarray:
    """n x 6 numbers of the codewords within four bits of each 23-bit word; a repeated number fills missing ones."""
    syndrome = (word & 0x7FF) ^ _CHECK[word >> 11]
    return (word[:, None] ^ _ERRORS[syndrome]) >> 11


def shared_keys(fingerprint: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, key) such that any two fingerprints within four bits of each other share a key."""
    value = fingerprint.view(np.uint64)
    parts = [((value >> np.uint64(at)) & np.uint64((1 << n) - 1)).astype(np.int64) for at, n in SEGMENTS]
    near = [nearby_codewords(p) for p in parts]
    single = [n[:, 1] == n[:, 0] for n in near]
    rows, keys, kind = [], [], 0

    def add(known: np.ndarray, fuzzy: int) -> None:
        nonlocal kind
        kind += 1
        key = mix(((known << 12)[:, None] | near[fuzzy]).astype(np.uint64) ^ np.uint64(kind << 58))
        use = np.ones(key.shape, bool)
        use[single[fuzzy], 1:] = False
        rows.append(np.nonzero(use)[0])
        keys.append(key[use])

    for whole, fuzzy in permutations(range(3), 2):
        add(parts[whole], fuzzy)
    for fuzzy in range(3):
        a, b = (i for i in range(3) if i != fuzzy)
        for half_a in (parts[a] & 0x7FF, parts[a] >> 11):
            for half_b in (parts[b] & 0x7FF, parts[b] >> 11):
                add(half_a << 11 | half_b, fuzzy)
    return np.concatenate(rows), np.concatenate(keys).view(np.int64)


def linked(value: np.ndarray, distance: int) -> np.ndarray:
    """For each number the first one that it hangs together with, over steps of at most ``distance`` differing bits.

    Whatever is linked leaves the comparison at once, so a dense group costs little more than its size.
    """
    first, left = np.arange(len(value)), np.arange(len(value))
    while len(left):
        seed, left = left[0], left[1:]
        waiting = [seed]
        while waiting and len(left):
            near = np.bitwise_count(value[left] ^ value[waiting.pop()]) <= distance
            waiting.extend(left[near])
            first[left[near]] = seed
            left = left[~near]
    return first


def compare_groups(members: DataFrame, distance: int) -> DataFrame:
    """(node, key) links from rows with fingerprint, group and the task and blocks they are compared in."""
    def compare(rows: pa.Table) -> pa.Table:
        group, value = rows.column("group").to_numpy(), rows.column("fingerprint").to_numpy()
        order = np.lexsort((value, group))
        group, value = group[order], value[order]
        bounds = np.append(np.flatnonzero(np.diff(group, prepend=~group[:1])), len(group))
        other = np.concatenate([value[a:b][linked(value[a:b].view(np.uint64), distance)]
                                for a, b in zip(bounds[:-1], bounds[1:])])
        found = np.unique(np.stack((value, other))[:, value != other], axis=1)
        return pa.table({"fingerprint": found[0], "other": found[1]})
    return members.groupBy("task", "first_block", "second_block").applyInArrow(compare, "fingerprint long, other long")


def near_fingerprints(prints: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """``fingerprint`` -> ``label``, equal for those that hang together; ``prints`` holds each fingerprint once."""
    if distance > DISTANCE:
        raise ValueError(f"keys are shared for up to {DISTANCE} differing bits")
    root = run_folder(prints.sparkSession, "fingerprints")

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            value = batch.column("fingerprint").to_numpy()
            row, key = shared_keys(value)
            yield pa.RecordBatch.from_arrays([pa.array(value[row]), pa.array(key)], ["fingerprint", "group"])
    # A fingerprint becomes about a hundred keys, so a task takes few of them; how many keys are shared isn't known
    # beforehand, so they are joined by a shuffle at every size.
    spread = prints.select("fingerprint").repartition(1 + prints.count() // BLOCK, "fingerprint")
    keys = spread.mapInArrow(expand, "fingerprint long, group long")
    sizes = written(keys.groupBy("group").agg(F.count("*").alias("members")).where("members > 1"), f"{root}/sizes")
    members = written(keys.hint("merge").join(sizes, "group"), f"{root}/members")

    tasks = max(1, members.count() // BLOCK)
    blocks = F.expr(f"(members + {BLOCK - 1}) div {BLOCK}")
    placed = (members.withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("fingerprint"), "blocks"))
              .withColumn("against", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
              .where("blocks = 1 or against != block")
              .select("fingerprint", "group",
                      F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("group"), F.lit(tasks)))
                      .otherwise(F.col("group")).alias("task"),
                      F.when(F.col("blocks") == 1, -1).otherwise(F.least("block", "against")).alias("first_block"),
                      F.when(F.col("blocks") == 1, -1).otherwise(F.greatest("block", "against"))
                      .alias("second_block")))
    links = written(compare_groups(placed, distance).distinct(), f"{root}/links")
    edges = links.select(F.col("fingerprint").alias("node"), F.col("other").alias("key")).unionByName(
        links.select(F.col("other").alias("node"), F.col("other").alias("key")))
    return connected_components(edges, edges.select("node")).withColumnRenamed("node", "fingerprint")


def near_duplicates_by_fingerprint(docs: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hexadecimal digits), component_id and kept.

    Documents are linked when their fingerprints differ in ``distance`` bits or fewer; a component is named by its
    smallest doc_id, which is the document to keep.
    """
    root = run_folder(docs.sparkSession, "simhash")
    found = written(fingerprints(docs), f"{root}/documents")
    prints = written(found.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), f"{root}/fingerprints")
    labelled = prints.join(near_fingerprints(prints, distance), "fingerprint", "left").withColumn(
        "label", F.coalesce("label", "fingerprint"))
    names = labelled.groupBy("label").agg(F.min("first_id").alias("component_id"))
    components = written(labelled.join(names, "label").select("fingerprint", "component_id"), f"{root}/components")
    return found.join(components, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id",
        (F.col("doc_id") == F.col("component_id")).alias("kept"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint and the component of near duplicates that it belongs to."""
    return near_duplicates_by_fingerprint(spark.read.parquet(f"{tables_dir}/documents.parquet"))

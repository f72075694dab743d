"""Near duplicates among whole documents by similarity sketches, banding and exact verification.

1.  Every text becomes its set of word shingles and a similarity sketch of that set (see ``sketches``).
    Texts with the same set are one representative from here on.
2.  The sketch is cut into bands.  Representatives that share a band form a family with the smallest of
    them.  With 30 bands of 5 coordinates, two sets as similar as the threshold share a band with a
    probability above 0.99999.
3.  Inside each family the full sets are compared (see ``families``).  The texts sent for a large family
    grow with its size, not its square, as long as most of it hangs together.
4.  Documents that hang together over any number of links are one component, named by its smallest
    doc_id.

Defined results: a NULL text or one without words has an empty set and is linked with nothing; rows
that repeat a doc_id are copies of one document and give one row each; an empty table gives an empty
result.  Only ``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from padron.llm.families import Shingler, led_texts, linked_components
from padron.llm.sketches import band_keys, set_keys, similarity_sketches, word_shingles
from padron.llm.words import text_slices, words
from padron.session import run_folder, written, written_lean

SHINGLE_WORDS, BANDS, BAND_SIZE = 5, 30, 5


def five_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(row, shingle) of five consecutive words."""
    return word_shingles(*words(texts), SHINGLE_WORDS)


def sketch_documents(docs: DataFrame, shingler: Shingler = five_words, n_bands: int = BANDS) -> DataFrame:
    """doc_id, n_shingles, set_key (equal for equal sets) and the bands of the sketch."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                row, shingle = shingler(part.column("text"))
                size, key = set_keys(row, shingle, part.num_rows)
                bands = band_keys(similarity_sketches(row, shingle, part.num_rows, n_bands * BAND_SIZE), n_bands)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(part.num_rows + 1, dtype=np.int32) * n_bands),
                                                 pa.array(bands.reshape(-1)))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(size), pa.array(key), lists],
                                                 ["doc_id", "n_shingles", "set_key", "bands"])
    return docs.select("doc_id", "text").mapInArrow(
        sketch, "doc_id long, n_shingles long, set_key long, bands array<long>")


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    Two documents are linked when their common shingles are at least ``percent`` % of all their shingles.
    """
    spark = docs.sparkSession
    root = run_folder(spark, "near-duplicates")
    sets = written(sketch_documents(docs), f"{root}/sets")
    some = sets.where("n_shingles > 0")
    first = written(some.groupBy("n_shingles", "set_key").agg(F.min("doc_id").alias("first_id"),
                                                              F.first("bands").alias("bands")), f"{root}/first")
    bands = first.select(F.col("first_id").alias("node"), F.explode("bands").alias("key"))
    led = led_texts(bands, root)
    compared = led.select(F.col("node").alias("doc_id")).distinct()
    texts = written_lean(docs.select("doc_id", "text").hint("merge").join(compared, "doc_id", "left_semi"), f"{root}/texts")
    components = linked_components(led, texts, percent, five_words)
    component = (first.join(components, F.col("first_id") == F.col("node"), "left")
                 .select("n_shingles", "set_key", F.coalesce("label", "first_id").alias("component_id")))
    return (sets.join(component, ["n_shingles", "set_key"], "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the component of near duplicates it belongs to."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))

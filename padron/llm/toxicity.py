"""Toxic documents by a classifier over subwords.

Every word is the bag of its character n-grams (three to six characters, with marks for where the
word begins and ends).  The n-grams' vectors are averaged and go through a linear softmax; vectors
and softmax are trained together, in numpy, on a bounded sample of labelled documents.  A misspelt or
inflected word that was never seen shares most n-grams, and so its vectors, with those that were.

One insult makes a document toxic however long it is, so a document is as toxic as its most toxic
word: training compares that word's probability with the document's label.  To score, the product of
vectors and softmax is one number for each n-gram, and whole texts are judged in a few vector
operations per character.

Defined results: NULL and empty texts have no word and get score 0; so does everything when no
labelled document of both kinds exists; labels other than 0 and 1 are ignored.  Only ``doc_id`` and
``text``, and of the labels ``doc_id`` and ``toxic``, are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from padron.llm.words import text_slices

SHORTEST, LONGEST = 3, 6
BUCKET_BITS = 18
THRESHOLD = 0.7


def held_out() -> Column:
    """The third of all documents whose labels are never learnt from."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


@dataclass(frozen=True)
class SubwordModel:
    """``weight``: each n-gram bucket's share in the log odds of a word; ``bias``: what every word has."""
    weight: np.ndarray
    bias: float


def _characters(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points in lower case with 0 for all but letters and digits, and where each text starts."""
    lower = [t.lower() for t in texts]
    starts = np.cumsum([1] + [len(t) + 1 for t in lower])
    code = np.frombuffer(("\n" + "\n".join(lower) + "\n\n").encode("utf-32-le"), np.uint32).copy()
    apart = (code < 48) | ((code > 57) & (code < 97)) | ((code > 122) & (code < 128))
    code[apart] = 0
    return code, starts[:-1]


def _ngrams(code: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(position of a character inside the n-gram's word, bucket) for each length of n-gram."""
    value, inner = code.copy(), np.ones(len(code), dtype=bool)
    for n in range(2, LONGEST + 1):
        value = value[:-1] * np.uint32(0x01000193) + code[n - 1:]
        inner = inner[:-1] if n == 2 else inner[:-1] & (code[n - 2:-1] != 0)
        if n >= SHORTEST:
            at = np.flatnonzero(inner)
            mixed = (value[at] ^ np.uint32(n)) * np.uint32(0x9E3779B1)
            yield at + 1, (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x85EBCA77) >> np.uint32(32 - BUCKET_BITS)


def _word_starts(code: np.ndarray) -> np.ndarray:
    return np.flatnonzero((code[1:] != 0) & (code[:-1] == 0)) + 1


def score_texts(texts: list[str], model: SubwordModel) -> np.ndarray:
    """The probability of the most toxic word of each text, 0 without words."""
    code, text_starts = _characters(texts)
    words = _word_starts(code)
    best = np.zeros(len(texts))
    if not len(words):
        return best
    total, count = np.zeros(len(code), np.float32), np.zeros(len(code), np.float32)
    for at, bucket in _ngrams(code):
        total[at] += model.weight[bucket]
        count[at] += 1
    odds = np.add.reduceat(total, words) / np.add.reduceat(count, words) + model.bias
    first = np.searchsorted(words, text_starts)
    some = np.flatnonzero(np.diff(np.append(first, len(words))))
    best[some] = 1 / (1 + np.exp(-np.maximum.reduceat(odds, first[some]).astype(np.float64)))
    return best


def train(texts: list[str], toxic: np.ndarray, dimensions: int = 8, steps: int = 100, rate: float = 0.05,
          seed: int = 5) -> SubwordModel:
    """Vectors and softmax trained together; each document counts by its most toxic words."""
    if len(set(toxic.tolist())) < 2:
        return SubwordModel(np.zeros(1 << BUCKET_BITS, np.float32), -np.inf)
    vocabulary: dict[str, int] = {}
    bags = []
    for text in texts:
        code, _ = _characters([text])
        spaced = np.where(code == 0, np.uint32(32), code).tobytes().decode("utf-32-le")
        bags.append(np.array([vocabulary.setdefault(w, len(vocabulary)) for w in set(spaced.split(" ")) if w],
                             dtype=np.int64))
    some = [i for i, b in enumerate(bags) if len(b)]
    toxic, word = toxic[some].astype(np.float32), np.concatenate([bags[i] for i in some])
    doc = np.repeat(np.arange(len(some)), [len(bags[i]) for i in some])
    doc_starts = np.searchsorted(doc, np.arange(len(some)))

    code, _ = _characters([" ".join(vocabulary)])
    number = np.cumsum(np.isin(np.arange(len(code), dtype=np.int32), _word_starts(code)), dtype=np.int32) - 1
    parts = [(number[at], bucket.astype(np.int32)) for at, bucket in _ngrams(code)]
    owner, bucket = (np.concatenate([p[i] for p in parts]) for i in (0, 1))
    del parts, code, number
    order = np.argsort(bucket, kind="stable")  # by bucket, to add up gradients
    owner_of, bucket_starts = owner[order], np.flatnonzero(np.diff(bucket[order], prepend=-1))
    used = bucket[order][bucket_starts]
    row = np.empty(1 << BUCKET_BITS, np.int32)
    row[used] = np.arange(len(used))
    del order
    order = np.argsort(owner, kind="stable")  # by word, to average
    bucket_of, word_starts = row[bucket[order]], np.flatnonzero(np.diff(owner[order], prepend=-1))
    grams = np.diff(np.append(word_starts, len(owner))).astype(np.float32)
    del owner, bucket, order

    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.1, (len(used), dimensions)).astype(np.float32)
    softmax = rng.normal(0, 1, (2, dimensions)).astype(np.float32)
    bias = np.float32(-4)
    moments = [np.full_like(vectors, 1e-8), np.full_like(softmax, 1e-8), 1e-8]
    balance = np.where(toxic == 1, 0.5 / toxic.mean(), 0.5 / (1 - toxic.mean())) / len(toxic)
    for step in range(steps):
        axis = softmax[1] - softmax[0]
        odds = np.add.reduceat((vectors @ axis)[bucket_of], word_starts) / grams + bias
        chance = 1 / (1 + np.exp(-odds[word]))
        # Each word's part in the document's "any word is toxic"; the sharper, the closer to the top word.
        none = np.exp(np.add.reduceat(np.log1p(-np.minimum(chance, 1 - 1e-6)), doc_starts))
        some_toxic = np.maximum(1 - none, 1e-6)
        pull = np.where(toxic == 1, none / some_toxic, -1.0) * balance
        word_gradient = np.bincount(word, pull[doc] * chance, len(vocabulary))
        gram_gradient = np.add.reduceat((word_gradient / grams).astype(np.float32)[owner_of], bucket_starts)
        gradients = [gram_gradient[:, None] * axis, np.outer(np.float32([-1, 1]), gram_gradient @ vectors), word_gradient.sum()]
        now = rate * (1 - step / steps)
        for i, g in enumerate(gradients):
            moments[i] = moments[i] * 0.95 + 0.05 * g * g
        vectors += now * gradients[0] / (np.sqrt(moments[0]) + 1e-7)
        softmax += now * gradients[1] / (np.sqrt(moments[1]) + 1e-7)
        bias += now * gradients[2] / (np.sqrt(moments[2]) + 1e-7)
    weight = np.zeros(1 << BUCKET_BITS, np.float32)
    weight[used] = vectors @ (softmax[1] - softmax[0])
    return SubwordModel(weight, float(bias))


def fit_toxicity(docs: DataFrame, labels: DataFrame, toxic_rows: int = 700, clean_rows: int = 1100) -> SubwordModel:
    """Train on at most ``toxic_rows`` and ``clean_rows`` labelled documents, chosen by a hash of doc_id.

    The sample is bounded, so training is one task; only the model comes back.
    """
    chosen = [labels.where(F.col("toxic") == kind).select("doc_id", "toxic").distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows) for kind, rows in ((1, toxic_rows), (0, clean_rows))]
    sample = F.broadcast(chosen[0].unionByName(chosen[1]))  # a few thousand pairs of numbers at most

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted((r["doc_id"], r["toxic"], r["text"] or "") for batch in batches for r in batch.to_pylist())
        model = train([r[2] for r in rows], np.array([r[1] for r in rows]))
        yield pa.RecordBatch.from_arrays([pa.array([model.weight.tobytes()]), pa.array([model.bias])],
                                         ["weight", "bias"])
    found = (docs.select("doc_id", "text").join(sample, "doc_id").repartition(1)
             .mapInArrow(fit, "weight binary, bias double").first())
    return SubwordModel(np.frombuffer(found.weight, np.float32), found.bias) if found else train([], np.array([]))


def score_documents(docs: DataFrame, model: SubwordModel, threshold: float = THRESHOLD) -> DataFrame:
    """doc_id, score and predicted (1 from ``threshold`` on) for every row."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                found = score_texts([t or "" for t in part.column("text").to_pylist()], model)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(found), pa.array((found >= threshold).astype(np.int32))],
                    ["doc_id", "score", "predicted"])
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double, predicted int")


def without_toxic(docs: DataFrame, model: SubwordModel, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs``, whole, that score below ``threshold``."""
    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                found = score_texts([t or "" for t in part.column("text").to_pylist()], model)
                yield part.filter(pa.array(found < threshold))
    return docs.mapInArrow(clean, docs.schema)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity, learnt from two thirds of the labels; the rest is held out for measuring."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    model = fit_toxicity(docs, labels.where(~held_out()))
    return score_documents(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")

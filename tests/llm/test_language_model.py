"""The language model's counts against plain ones, its seatings against one-by-one seating, its gain held out."""

import itertools
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from padron.llm import language_model as lm


def test_scores(spark, monkeypatch):
    # Made-up texts in which some words tend to follow others; a few odd rows.
    monkeypatch.setattr(lm, "SHARD_TOKENS", 20_000)
    rng = random.Random(8)
    follow = {w: rng.choices(range(3000), k=3) for w in range(3000)}
    texts = []
    for _ in range(800):
        text = [rng.randrange(40)]
        for _ in range(rng.randrange(1, 150)):
            text.append(rng.choice(follow[text[-1]]) if rng.random() < 0.5 else int(3000 * rng.random() ** 4))
        texts.append(" ".join(f"Wörd{w}" for w in text))
    texts += [None, "", " \n", "never-seen " * 3, "W" * 100_000]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, score int")
    held = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    got = {r.doc_id: r for r in lm.score_texts(docs, held).collect()}
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    tokens = [re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(lower)) + [None] for t in texts]
    is_held = [zlib.crc32(str(i).encode()) % 10 == 0 for i in range(len(texts))]
    count = Counter(w for t, h in zip(tokens, is_held) if not h for w in t)
    n, v = sum(count.values()), len(count)
    assert len(got) == len(texts)
    for i, t in enumerate(tokens):
        r = got[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (
            is_held[i], len(t), sum(count[w] > 0 for w in t), n)
        assert r.base_score == pytest.approx(sum(math.log10((count[w] + 0.1) / (n + 0.1 * (v + 1))) for w in t))
        assert r.score < 0
    assert sum(r.score for r in got.values() if r.held_out) > sum(r.base_score for r in got.values() if r.held_out)
    assert lm.score_texts(docs.limit(0), held).count() == 0


def test_seating_in_groups_matches_one_by_one():
    rng = np.random.default_rng(3)
    together = lm.seat(np.full(2000, 400), np.full(2000, 5.0), 0.8, rng).mean()
    alone = []
    for _ in range(300):
        tables = 1
        for seated in range(1, 400):
            tables += rng.random() < 5 / (5 + seated - 0.8 * tables)
        alone.append(tables)
    assert together == pytest.approx(np.mean(alone), rel=0.05)


def test_probabilities_add_up_to_one():
    # All words of a vocabulary of four and the unknown word, in two restaurants.
    customers = np.array([[5, 0], [2, 7], [1, 1], [0, 3]])
    word, context = np.nonzero(customers)
    totals = lm.Restaurants(np.array([1], np.uint64), 19, 4, customers.sum(axis=0), np.ones(2), 1.0)
    *_, (tables, parent_tables, _) = lm.sample(word, context, customers[word, context], 4, totals, 1, 1)
    seats = np.zeros((5, 2))
    seats[word, context] = tables
    totals = lm.replace(totals, tables=seats.sum(axis=0), parent_tables=parent_tables.sum())
    parent = totals.parent(seats.sum(axis=1), np.append(parent_tables, 0))
    assert parent.sum() == pytest.approx(1)
    chance = totals.child(np.arange(2)[None, :], np.vstack((customers, [0, 0])), seats, parent[:, None])
    assert chance.sum(axis=0) == pytest.approx([1, 1])


@pytest.mark.parametrize("common", [0, 0.2, 2])
def test_probabilities_of_all_texts_add_up_to_one(spark, monkeypatch, common):
    # Made-up short texts of two words; all texts of up to 7 of these and an unknown word are scored.
    monkeypatch.setattr(lm, "COMMON_SHARE", common)
    monkeypatch.setattr(lm, "SHARD_TOKENS", 300)
    monkeypatch.setattr(lm, "HOME_WORDS", 1)
    train = ["a"] * 300 + ["b"] * 200 + ["a b"] * 60 + ["b b"] * 20
    texts = [" ".join(t) for n in range(8) for t in itertools.product("abx", repeat=n)]
    docs = spark.createDataFrame(list(enumerate(train + texts)), "doc_id long, text string")
    chance = np.zeros(8)
    for r in lm.score_texts(docs, F.col("doc_id") >= len(train)).where("held_out").collect():
        chance[r.n_tokens - 1] += 10 ** r.score
    ratio = chance[-1] / chance[-2]  # by which longer texts go on getting rarer
    assert chance.sum() + chance[-1] * ratio / (1 - ratio) == pytest.approx(1, abs=1e-4)


def test_rare_contexts_have_their_own_restaurant(spark):
    # Made-up pairs of words: each of 2000 words is always followed by the same other word.
    texts = [" ".join(f"k{j} v{j}" for j in range(i % 100, 2000, 100)) for i in range(500)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    row = lm.score_texts(docs, F.col("doc_id") >= 400).where("held_out").agg(F.sum("score"), F.sum("n_tokens")).first()
    assert row[0] / row[1] > -0.4


def test_stored_steps_leave_no_shuffle_files(spark, monkeypatch):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    found, pack = [], lm.pack_tokens

    def packed(*args):
        files = disk.getAllFiles()
        names = {files.apply(i).getName() for i in range(files.size())}
        found.append({n for n in names if n.startswith("shuffle_") and n.endswith(".data")})
        return pack(*args)
    monkeypatch.setattr(lm, "pack_tokens", packed)
    docs = spark.createDataFrame([(i, f"a{i % 7} b c") for i in range(50)], "doc_id long, text string")
    lm.score_texts(docs, F.col("doc_id") >= 40)
    assert len(found) == lm.SCORE_PORTIONS and not found[1] - found[0]

"""Benchmark quotations against a plain search of every window in every document."""

import hashlib
import random
import re

import numpy as np

from padron.llm import decontamination as dc


def word_list(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def brute_force(docs, items, window=13):
    found = {}
    for doc, text in docs:
        have = word_list(text)
        hit, quoted = set(), set()
        for name, item in items:
            want = word_list(item)
            n = min(window, len(want))
            windows = {tuple(want[i:i + n]) for i in range(len(want) - n + 1)} if n else set()
            at = [i for i in range(len(have) - n + 1) if n and tuple(have[i:i + n]) in windows]
            hit.update(j for i in at for j in range(i, i + n))
            if at and name is not None:
                quoted.add(str(name))
        digest = hashlib.sha256(",".join(sorted(quoted)).encode()).hexdigest()
        found[doc] = (len(have), len(hit), len(quoted), digest, len(hit) > 0 and 20 * len(hit) >= len(have))
    return found


def made_up_tables():
    """Made-up items and documents that quote them whole, in part, twice, across a border and not at all."""
    rng = random.Random(11)
    prose = lambda n: rng.choices(["the", "of", "é", "Über", "x1", *(f"w{i}" for i in range(40))], k=n)
    items = [(i, " ".join(prose(rng.choice([5, 12, 13, 14, 30, 60])))) for i in range(40)]
    items += [(100, items[3][1]), (3, items[4][1]), (None, " ".join(prose(20))), (101, None), (102, "..."), (103, "")]
    docs = []
    for i in range(300):
        text = prose(rng.choice([3, 40, 400]))
        for _ in range(rng.randrange(3)):
            quote = (rng.choice(items)[1] or "").split()
            a = rng.randrange(len(quote) + 1)
            text[rng.randrange(len(text) + 1):0] = quote[a // 2:a + 14]
        docs.append((i, rng.choice([" ", ", ", "\n"]).join(text)))
    docs += [(900, None), (901, ""), (902, "!"), (903, docs[5][1]), (904, " ".join(prose(100_000)) + items[9][1])]
    half = items[2][1].split()
    return docs + [(905, " ".join(half[:6])), (906, " ".join(half[6:]))], items


def test_contamination_matches_brute_force(spark):
    docs, items = made_up_tables()
    table = spark.createDataFrame([(*d, "?") for d in docs], "doc_id long, text string, n_words string").coalesce(1)
    benchmark = spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, doc_id int")
    want = brute_force(docs, items)
    assert sum(w[4] for w in want.values()) > 50
    assert {r.doc_id: tuple(r)[1:6] for r in dc.contamination(table, benchmark).collect()} == want
    blocks = dc.quoted_items(table, benchmark, block_bytes=2000).collect()
    assert {r.doc_id: sum(r.spans[1::2]) - sum(r.spans[::2]) for r in blocks} == {d: w[1] for d, w in want.items()}
    assert {r.doc_id: len(set(r["items"])) for r in blocks} == {d: w[2] for d, w in want.items()}
    assert dc.contamination(table.limit(0), benchmark).count() == 0
    assert not dc.contamination(table, benchmark.limit(0)).where("n_hit > 0 or n_items > 0").count()


def test_suffix_array():
    rank = np.array(random.Random(2).choices(range(3), k=400) + [1] * 50)
    got = dc.suffix_array(rank, 500)
    assert got.tolist() == sorted(range(450), key=lambda i: rank[i:].tolist())


def test_longest_match(spark):
    docs = spark.createDataFrame([(1, "x " + " ".join(f"w{i}" for i in range(5, 30)) + " y")], "doc_id long, text string")
    items = spark.createDataFrame([(1, " ".join(f"w{i}" for i in range(50)))], "item_id long, text string")
    assert dc.contamination(docs, items).first().longest_match == 25

"""SimHash components against a comparison of every two fingerprints."""

import random
import re

import numpy as np
import pytest
import xxhash

from padron.llm import fingerprints as fp


def plain_fingerprint(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_force(prints):
    """doc_id -> smallest doc_id that hangs together with it; ``prints`` is a list of (doc_id, fingerprint)."""
    label = dict(sorted((i, i) for i, _ in prints))
    links = [(a, b) for a, x in prints for b, y in prints if a < b and (x ^ y).bit_count() <= 4]
    while True:
        before = dict(label)
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
        if label == before:
            return label


def made_up_texts():
    """Made-up documents: edited copies of some texts, short and odd ones."""
    rng = random.Random(5)
    vocabulary = [f"w{i}é" for i in range(300)]
    texts = [None, "", " \t\n", "one", "One ", "two words", "a b c d", "A B\tC D", "a b c d e", "É é", "x " * 200_000]
    for copies in (150, 20, 2):
        base = rng.choices(vocabulary, k=400)
        for _ in range(copies):
            words = list(base)
            for _ in range(rng.randrange(8)):
                words[rng.randrange(400)] = rng.choice(vocabulary)
            texts.append(" ".join(words))
    return {1000 - i: t for i, t in enumerate(texts)}


def test_codewords_within_four_bits():
    codewords = np.flatnonzero((np.arange(1 << 23) & 0x7FF) == fp._CHECK[np.arange(1 << 23) >> 11])
    assert len(codewords) == 4096 and min(int(c).bit_count() for c in codewords[1:]) == 7
    words = np.random.default_rng(2).integers(0, 1 << 23, 300)
    for word, near in zip(words, fp.nearby_codewords(words)):
        assert set(near) == {int(c) >> 11 for c in codewords if (int(c) ^ int(word)).bit_count() <= 4}


def test_close_fingerprints_share_a_key():
    rng = random.Random(7)
    pairs = []
    for _ in range(20_000):
        x, y = rng.getrandbits(64), 0
        for b in rng.sample(range(64), rng.randrange(5)):
            y |= 1 << b
        pairs += [x, x ^ y]
    row, key = fp.shared_keys(np.array(pairs, np.uint64).view(np.int64))
    keys = [set() for _ in pairs]
    for r, k in zip(row.tolist(), key.tolist()):
        keys[r].add(k)
    assert all(keys[i] & keys[i + 1] for i in range(0, len(pairs), 2))


def test_components_match_brute_force(spark):
    texts = made_up_texts()
    prints = [(i, plain_fingerprint(t)) for i, t in texts.items()]
    docs = spark.createDataFrame([(i, t, "?", True) for i, t in texts.items()],
                                 "doc_id long, text string, fingerprint string, kept boolean")
    got = {r.doc_id: tuple(r)[1:] for r in fp.near_duplicates_by_fingerprint(docs).collect()}
    label = brute_force(prints)
    assert len(set(label.values())) < len({p for _, p in prints})
    assert got == {i: (f"{p:016x}", label[i], label[i] == i) for i, p in prints}


@pytest.mark.parametrize("block", [1 << 15, 50])
def test_dense_and_chained_fingerprints(spark, monkeypatch, block):
    # Made-up fingerprints: a crowd around one value, a chain with steps of four bits, lone ones.
    monkeypatch.setattr(fp, "BLOCK", block)
    rng = random.Random(9)
    values = {0, 1 << 63}
    for _ in range(300):
        values.add(0xABCDEF0123456789 ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(1, 6))))
    values |= {(1 << 4 * i) - 1 << 1 for i in range(1, 15)} | {rng.getrandbits(64) for _ in range(300)}
    signed = {v - (1 << 64) if v >> 63 else v: v for v in values}
    found = {r.fingerprint: r.label for r in
             fp.near_fingerprints(spark.createDataFrame([(s,) for s in signed], "fingerprint long")).collect()}
    want = brute_force([(s, signed[s]) for s in signed])
    assert {s: found.get(s, s) for s in signed} == want


def test_repeated_rows_and_no_documents(spark):
    docs = spark.createDataFrame([(2, "a b c d e")] * 2 + [(1, "a b c d e")], "doc_id long, text string")
    assert sorted((r.doc_id, r.component_id) for r in fp.near_duplicates_by_fingerprint(docs).collect()) == [
        (1, 1), (2, 1), (2, 1)]
    assert fp.near_duplicates_by_fingerprint(docs.limit(0)).count() == 0

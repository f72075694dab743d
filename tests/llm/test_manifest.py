"""The manifest against trees built one level at a time."""

import hashlib

import pytest
from pyspark.sql import functions as F

from padron.llm.manifest import proof_digest, verify_documents

DOCS = "doc_id long, source string, lang string, n_chars int, text string, n_chars_now int, rank string"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(values):
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(leaves):
    """(root, proof of each leaf as a list of siblings with the side they are on)."""
    proofs, nodes, members = [[] for _ in leaves], leaves, [[i] for i in range(len(leaves))]
    while len(nodes) > 1:
        up, held = [], []
        for i in range(0, len(nodes), 2):
            if i + 1 < len(nodes):
                for m in members[i]:
                    proofs[m].append(("", nodes[i + 1]))
                for m in members[i + 1]:
                    proofs[m].append((nodes[i], ""))
            else:
                for m in members[i]:
                    proofs[m].append(("", ""))
            up.append(sha(*nodes[i:i + 2]))
            held.append(sum(members[i:i + 2], []))
        nodes, members = up, held
    return nodes[0], proofs


def brute_force(rows):
    by_lang = {}
    for r in rows:
        by_lang.setdefault(r[2], []).append(r)
    langs = sorted(by_lang, key=lambda g: (g is not None, (g or "").encode()))
    trees = {}
    for g in langs:
        by_lang[g].sort(key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(r[:5])))
        trees[g] = tree([leaf_of(r[:5]) for r in by_lang[g]])
    root, tops = tree([trees[g][0] for g in langs])
    out = []
    for g, above in zip(langs, tops):
        for r, below in zip(by_lang[g], trees[g][1]):
            proof, node = below + above, leaf_of([*r[:3], r[5], r[4]])
            for before, after in proof:
                node = sha(before, node, after)
            out.append((r[0], leaf_of(r[:5]), trees[g][0], root, sha(*[b + a for b, a in proof]), node, node == root))
    return sorted(out, key=repr)


def result(docs):
    return sorted((tuple(r) for r in verify_documents(docs, {"n_chars": "n_chars_now"}).select(
        "doc_id", "leaf", "subroot", "root", proof_digest(F.col("steps")), "folded_root", "verified").collect()),
        key=repr)


def made_up_rows(sizes):
    """Made-up documents: ``sizes`` rows for each language, some changed since, odd values among them."""
    rows, number = [], 0
    for lang, size in sizes.items():
        for _ in range(size):
            text = [None, "", "-", "é" * (number % 50), "3:abc", "long " * 5000][number % 6]
            n = None if number % 11 == 0 else number % 50
            now = n + 1 if n is not None and number % 7 == 0 else n
            rows.append((number * 37 % 5003, None if number % 5 == 0 else "web", lang, n, text, now, "?"))
            number += 1
    return rows


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 2}, {None: 257, "": 1, "zh": 256, "é": 3, "Z": 700}])
def test_every_proof(spark, sizes):
    rows = made_up_rows(sizes)
    assert result(spark.createDataFrame(rows, DOCS).repartition(3)) == brute_force(rows)


def test_repeated_rows_and_three_tiers(spark, monkeypatch):
    # Small records, so that a few hundred rows need several tiers of them.
    monkeypatch.setattr("padron.llm.manifest.SEGMENT_LEVELS", 3)
    monkeypatch.setattr("padron.llm.manifest.SEGMENT", 8)
    rows = made_up_rows({"en": 530, "es": 9, None: 70})
    rows += [(None, None, None, None, None, None, None)] * 3 + rows[:2]
    assert result(spark.createDataFrame(rows, DOCS)) == brute_force(rows)


def test_no_documents(spark):
    assert result(spark.createDataFrame([], DOCS)) == []

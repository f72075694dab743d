"""The filter audit against filters that are really run one after another."""

import re
from collections import defaultdict
from itertools import permutations

import numpy as np

from padron.llm.filter_audit import audit_filters, positional_popcount

DOCS = "doc_id long, text string, lang string, part string, failed int"


def brute_force(rows, labels):
    good = {d for d, q, _ in labels if q == 1}
    toxic = {d for d, _, t in labels if t == 1}
    fails, parts = defaultdict(set), defaultdict(list)
    for n, (doc, text, lang) in enumerate(rows):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        parts[lang or ""].append(n)
        if len(words) < 100:
            fails["A"].add(n)
        if 100 * len(set(words)) < 80 * len(words):
            fails["B"].add(n)
        if 100 * len(re.findall("[A-Z]", text)) > 10 * len(text):
            fails["C"].add(n)
        if re.search(r"[#$%&*|]", text):
            fails["D"].add(n)
        if doc is not None and any(d is not None and d < doc and (t or "") == text for d, t, _ in rows):
            fails["E"].add(n)
    out = {}
    for part, members in parts.items():
        shapley = defaultdict(int)
        for order in permutations("ABCDE"):
            left = set(members)
            for step, f in enumerate(order, 1):
                gone = left & fails[f]
                before, left = left, left - gone
                shapley[f] += len(gone)
                own = fails[f] & set(members)
                others = set().union(*(fails[g] for g in "ABCDE" if g != f))
                out[part, "".join(order), step] = [len(left), len(gone), len(own - before), len(own - others),
                                                   sum(rows[n][0] in good for n in gone),
                                                   sum(rows[n][0] in toxic for n in gone), f]
        for key in [k for k in out if k[0] == part]:
            out[key][-1] = shapley[out[key][-1]]
    return {k: tuple(v) for k, v in out.items()}


def test_positional_popcount():
    rng = np.random.default_rng(1)
    for n in (0, 1, 2, 3, 4, 100, 4099):
        words = rng.integers(0, 1 << 32, n, dtype=np.uint32)
        assert positional_popcount(words).tolist() == [int((words >> np.uint32(b) & np.uint32(1)).sum())
                                                       for b in range(32)]


def test_every_order_and_odd_rows(spark):
    # Made-up documents that fail every mixture of filters, with copies, repeated rows and missing values.
    plain = " ".join(f"w{i}" for i in range(120))
    texts = [plain, plain + " #", plain.upper(), "a b c", "A B C", "x " * 150, "X " * 150 + "&", None, "", "\t \n",
             plain + "\x0b é", "é" * 5000, "ÉÀ $", plain]
    rows = [(i, texts[i * 7 % len(texts)], ["en", "es", None, ""][i % 4]) for i in range(90)]
    rows += [(3, "a b c", "en")] * 2 + [(None, plain, "en"), (None, plain, None), (500, "alone |", "zh")]
    labels = [(i, i % 2, None if i % 5 == 0 else i % 3 % 2) for i in range(0, 80)] + [(3, 1, 1), (9999, 1, 1)]
    got = audit_filters(spark.createDataFrame([(d, t, g, "?", 5) for d, t, g in rows], DOCS),
                        spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    want = brute_force(rows, labels + [(3, 1, 1)])
    assert len(got) == len(want) == 600 * 4
    assert {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in got} == want


def test_no_documents(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_filters(spark.createDataFrame([], DOCS), labels).count() == 0

"""Exact duplicates, source mixing and address rules against brute-force versions on small tables."""

import hashlib
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from padron.llm.exact_duplicates import exact_duplicates
from padron.llm.mixing import draw_blocks, mix_sources, permuted
from padron.llm.url_rules import RULES, judge_urls

DOCS = "doc_id long, text string, source string, kept string, size string"


def test_exact_duplicates(spark):
    texts = [None, "", "a b", "a b ", "a b", "A b", "x" * 200_000, "x" * 200_000, "é", "é"] + ["copy"] * 300
    docs = spark.createDataFrame([(i, t, None, "?", "?") for i, t in enumerate(texts)], DOCS)
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[t or ""].append(i)
    for keep, best in (("largest", max), ("smallest", min)):
        got = {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256)
               for r in exact_duplicates(docs, keep, runs=7, fan_in=2).collect()}
        assert got == {i: (best(g), len(g), i == best(g), hashlib.sha256(t.encode()).hexdigest())
                       for t, g in groups.items() for i in g}
    assert exact_duplicates(docs.limit(0)).count() == 0


def test_permutation(spark):
    for size in (1, 2, 3, 10, 257):
        got = [r[0] for r in spark.range(size).select(permuted(F.col("id"), F.lit(size), F.lit(4), 1)).collect()]
        assert sorted(got) == list(range(size))
        assert size < 10 or got != list(range(size))


def _targets(sizes, weights, share, most):
    """Deal words by weight; what exceeds a source's limit is dealt again among the others."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, free, left = dict.fromkeys(names, 0.0), set(names), share * sum(sizes.values())
    while free and left > 1e-9:
        total, spare = sum(weight[s] for s in free), 0.0
        for s in list(free):
            target[s] += left * weight[s] / total
            if target[s] >= most * sizes[s]:
                spare += target[s] - most * sizes[s]
                target[s] = most * sizes[s]
                free.discard(s)
        left = spare
    return target


def test_mixing(spark):
    # Made-up documents: one source holds most of the words, one has no name, some texts are empty.
    rows = [(i, "w " * (i % 90 * 3), ["big", "big", "big", "b", "Zed", "é", None][i % 7], "?", "?")
            for i in range(3000)] + [(9000, None, "b", "?", "?"), (9001, "", "empty", "?", "?"),
                                     (9002, "long " * 20_000, "long", "?", "?")]
    docs = spark.createDataFrame(rows, DOCS)
    got = {r.doc_id: r for r in mix_sources(docs, block_words=16, shard_blocks=500).collect()}
    sizes, source = Counter(), {}
    for i, text, s, *_ in rows:
        assert got[i].size == len((text or "").split())
        sizes[s] += got[i].size
        source[i] = s
    want, taken = _targets(sizes, (5, 2, 1), 1.5, 2), Counter()
    for i, r in got.items():
        assert r.source_size == sizes[source[i]]
        assert r.target == pytest.approx(want[source[i]])
        assert 0 <= r.taken <= 2 * r.size
        taken[source[i]] += r.taken
    for s, words in want.items():
        assert taken[s] == pytest.approx(words, rel=0.02, abs=32)
    again = {r.doc_id: r.taken for r in mix_sources(docs.repartition(5), block_words=16, shard_blocks=500).collect()}
    assert again == {i: r.taken for i, r in got.items()}
    assert mix_sources(docs.limit(0)).count() == 0
    assert [r.taken for r in mix_sources(docs.where("text is null")).collect()] == [0]


def test_small_sources_get_their_target_over_many_shards(spark):
    # Made-up documents: five sources of 2,560 words beside a large one, dealt over some hundred shards.
    rows = [(i, "w " * 256, f"s{i % 5}", "?", "?") for i in range(50)] + [
        (i, "w " * 2560, "z", "?", "?") for i in range(100, 400)]
    docs = spark.createDataFrame(rows, DOCS)
    mixed = mix_sources(docs, weights=(1, 1.5, 2, 3, 900, 600), block_words=128, shard_blocks=64)
    for r in mixed.groupBy("source_size", "target").agg(F.sum("taken").alias("taken"), F.count("*").alias("n")).collect():
        sources = max(1, r.n // 10) if r.source_size == 2560 else 1
        assert abs(r.taken - sources * r.target) <= 128 * sources
    assert mixed.where("taken > 2 * size").isEmpty()


def test_url_rules(spark):
    urls = [None, "", "no scheme.com/en/", "http://com", "http://com/", "HTTP://WWW.Example.COM/en/x?y#z",
            "https://example.com/en/", "https://m.example.com/en/1", "https://badexample.com/en/1", "https://x.net/es",
            "https://x.net/es/", "ftp://a.b.net/fr/?q=://example.com/en/", "https://x.net/en/", "http://É.com?/en/",
            "a\nb://example.com/en/\n", "http://a.www.example.com/en/é#x", "http://" + "a." * 5000 + "com/" + "x" * 9000]
    rules = [*RULES, ("org", "/p", "block")]
    pages = spark.createDataFrame([(i, u, "?") for i, u in enumerate(urls + ["http://q.org/page"])],
                                  "page_id long, url string, rule string")
    got = {r.page_id: tuple(r)[1:] for r in
           judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()}
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    for i, url in enumerate(urls + ["http://q.org/page"]):
        rest = (url or "").partition("://")[2]
        host = re.split("[/?#]", rest)[0]
        path = re.split("[?#]", rest[len(host):])[0]
        host = host.translate(lower)
        fit = [(len(h), len(p), h + p, v) for h, p, v in rules if ("." + host).endswith("." + h) and path.startswith(p)]
        assert got[i] == (host, path, *(max(fit)[2:] if fit else (None, "allow"))), url
    no_rules = judge_urls(pages, spark.createDataFrame([], "host string, path string, verdict string"))
    assert {r.verdict for r in no_rules.collect()} == {"allow"}
    assert judge_urls(pages.limit(0), spark.createDataFrame(RULES, "host string, path string, verdict string")).count() == 0


def test_shards_draw_their_sources(spark):
    targets = spark.createDataFrame([(n, 128 * 20000, 128 * 20000.0) for n in (0, 1)],
                                    "source_no long, source_size long, target double")
    counts = draw_blocks(targets, 128, 100, 17).where("source_no = 0").groupBy("shard").count()
    spread = counts.agg(F.var_samp("count")).first()[0]
    assert 18 < spread < 33  # 100 draws of one in two vary by 25

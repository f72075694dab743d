"""Token counts, line duplicates, main texts and toxicity on small made-up rows."""

import os
import random
import time

import numpy as np
import pytest
from padron.llm import main_text as mt
from padron.llm import token_counts as tc
from padron.llm import toxicity as tx


@pytest.fixture(scope="module")
def ranks():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return tc.read_ranks(os.path.join(folder, "byte_bpe_multi_50k.tiktoken"))


def test_token_counts_after_edits_equal_a_full_count(ranks):
    rng, count = random.Random(1), tc.token_counter(ranks)
    letters = ["a", "Z", " ", "  ", "\n", " ", "é", "的", "🙂", "1", "'s", "!", "\t ", "the ", " of"]
    for _ in range(300):
        text = "".join(rng.choices(letters, k=rng.choice([0, 3, 700, 6000])))
        tree = tc.CountTree(tc.leaves(text, 50), count)
        assert tree.total == count([text])[0]
        edits, at = [], 0
        while at <= len(text) and len(edits) < 4:
            start, removed = at + rng.randrange(800), rng.choice([0, 1, 5, 900])
            edits.append((start, removed, "".join(rng.choices(letters, k=rng.choice([0, 1, 30, 900])))))
            at = start + removed + 1
        edits = [e for e in edits if e[0] <= len(text)]
        changed = text
        for start, removed, inserted in reversed(edits):
            changed = changed[:start] + inserted + changed[start + removed:]
        tree.edit(edits)
        assert "".join(tree.parts) == changed
        assert tree.total == count([changed])[0]


def test_long_white_space_and_texts_without_spaces(ranks):
    count = tc.token_counter(ranks)
    for tail in ("", "x", "\n"):  # around the length from which white space is counted by itself
        for n in (4095, 4096, 5000):
            text = "a b" + " " * n + tail + " c"
            tokens = sum(len(p) for p in pieces(ranks, text))
            assert count([text])[0] == tokens
    spaces = tc.CountTree(tc.leaves(" " * 2_000_000), count)
    assert spaces.total == 2000 * count([" " * 1000])[0]
    chinese = "今天天气很好，我们去公园。" * 1000
    tree = tc.CountTree(tc.leaves(chinese), count)
    assert tree.total == count([chinese])[0]
    assert tree.edit([(7000, 1, "雨")]) < 2000
    assert tree.total == count([chinese[:7000] + "雨" + chinese[7001:]])[0]


def pieces(ranks, text):
    import tiktoken
    encoding = tiktoken.Encoding("plain", pat_str=tc.PATTERN, mergeable_ranks=ranks, special_tokens={})
    return [encoding.encode_ordinary(text)]


def test_page_of_tags_that_never_end():
    start = time.monotonic()
    assert mt.page_blocks("<i>a</i> b " + "<p " * 100_000)[0].text.startswith("a b <p <p")
    assert [b.text for b in mt.page_blocks("<b>a</b> c <!-- <p " + "<p " * 1000)] == ["a c"]
    assert time.monotonic() - start < 5


def test_edited_rows(spark, ranks):
    docs = spark.createDataFrame([(1, None, None), (2, "", [(0, 0, "a b")]), (3, "w " * 50_000, [(10, 1, "x"), None])],
                                 "doc_id long, text string, edits array<struct<start:int,removed:int,inserted:string>>")
    got = {r.doc_id: r for r in tc.count_edited(docs, ranks).collect()}
    assert (got[1].n_tokens, got[1].n_tokens_edited, got[2].n_tokens, got[2].n_tokens_edited) == (0, 0, 0, 2)
    assert got[3].n_chars_encoded_again < 2000


PAGE = ("<html><head><title>t</title></head><body><nav><a href='/'>Home {0}</a></nav><article><h1>Title {0}</h1>"
        "<p>It was a  long\n day &amp; quiet. The boat moved on {0}.<p>Nobody <b>spoke</b> for hours. We were glad."
        "<div class='comment'>First {0}!</div></article><footer>&copy; {0}</footer></body>")


def test_main_text(spark):
    # Made-up pages of one template; the last rows are odd.
    odd = [(900, None), (901, ""), (902, "<p"), (903, "<div>" * 5000 + "deep"), (904, "<script>var x='<p>'")]
    pages = spark.createDataFrame([(i, f"u{i}", PAGE.format(i), "?") for i in range(60)]
                                  + [(i, None, h, "?") for i, h in odd],
                                  "page_id long, url string, html string, text string")
    got = {r.page_id: r for r in mt.extract_main_text(pages, mt.fit_main_text(pages)).collect()}
    for i in range(60):
        assert got[i].text == (f"Title {i}\nIt was a long day & quiet. The boat moved on {i}.\n"
                               "Nobody spoke for hours. We were glad.")
    assert (got[900].text, got[901].text, got[904].text) == ("", "", "")
    assert all(r.n_chars == len(r.text) for r in got.values()) and len(got) == 65


def test_toxicity_finds_unseen_spellings(spark):
    # Made-up labelled texts: an insult and its variants make a text toxic.
    rng = random.Random(4)
    plain = [f"w{rng.randrange(10**6)}ord" for _ in range(800)]
    texts = [rng.choices(plain, k=rng.randrange(5, 200)) for _ in range(600)]
    for i, words in enumerate(texts):
        if i % 3 == 0:
            words[rng.randrange(len(words))] = "blockhead" + rng.choice(["", "s", "ed", "ish"])
    model = tx.train([" ".join(w) for w in texts], np.array([i % 3 == 0 for i in range(600)]).astype(int))
    docs = spark.createDataFrame([(1, " ".join(plain) + " BLOCKHEADING!", 0), (2, " ".join(plain), 0), (3, None, 0),
                                  (4, "", 0)], "doc_id long, text string, score int")
    assert [r.predicted for r in tx.score_documents(docs, model).orderBy("doc_id").collect()] == [1, 0, 0, 0]
    assert [r.doc_id for r in tx.without_toxic(docs, model).orderBy("doc_id").collect()] == [2, 3, 4]
    nothing = tx.train(["a"], np.array([1]))
    assert {r.score for r in tx.score_documents(docs, nothing).collect()} == {0}


def test_toxicity_without_labels(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None), (2, 7), (5, 1)], "doc_id long, toxic int")
    for rows in (labels, labels.limit(0)):
        assert [r.score for r in tx.score_documents(docs, tx.fit_toxicity(docs, rows)).collect()] == [0, 0]

"""Scoring texts by a hierarchical Pitman-Yor language model.

Every word is a customer in the restaurant of its context, the word before it; every context has a restaurant of its
own.  The restaurants share a parent, in which each of their tables is a customer, and the parent's own base is
uniform over the vocabulary and one unknown word.

How many tables a word has in each restaurant is sampled by Gibbs sweeps: all customers of a word in a restaurant are
seated anew, given everything else.  Sweeps go on until the number of tables settles; predictions are averaged over
the last ones, each with the totals of its own seating, so that the probabilities after a context add up to 1.

Words are dealt over shards with all their contexts.  Words that make up ``COMMON_SHARE`` of all tokens or more are
dealt by their context instead; there are few of them, so what they have in the parent goes to all tasks.  The totals
of restaurants are a table by context, dealt over homes: after each sweep shards send a home their tables, and it
answers with the totals.  A word seen once after a context always has one table there, so it is only counted once.

For scoring, tokens travel to their shard, packed, and only sums by document come back.  Tokens of a common word after
a common word are scored where they are, with one small table of probabilities.

Defined results: a NULL text counts as empty and is scored for its end alone; rows that repeat a doc_id are scored
as one text; an empty table gives an empty result; without training texts every word is unknown.  Only ``doc_id`` and
``text`` are read.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from padron.llm.words import mix, text_slices, words
from padron.session import drop_written, run_folder, written_lean

END = np.uint64(0x5DEECE66D)
COMMON_SHARE = 0.001
SHARD_TOKENS = 1_000_000
HOME_WORDS = 250_000
SETTLED = 0.005
_LOW = 0xFFFFFFFF
_PARTS = "doc_id long, n_tokens long, n_known long, base_score double, score double"
#: Tokens on their way to be scored take twice the room of their texts, so they are sent in this many portions.
SCORE_PORTIONS = 2
#: Packed arrays on their way to a shard, a home or a group of documents.
_MAIL = "place long, kind string, turn long, sender long, data array<binary>"
_MAIL_ARROW = pa.schema([("place", pa.int64()), ("kind", pa.string()), ("turn", pa.int64()), ("sender", pa.int64()),
                         ("data", pa.list_(pa.binary()))])


@dataclass(frozen=True)
class Restaurants:
    """Totals of a seating.  ``frequent``: the common words, in order; ``customers`` and ``tables``: by context, of the
    contexts at hand; ``seated``: tables of all restaurants, if there are others; ``common``: what each common word has
    in the parent, customers less discounts."""
    frequent: np.ndarray
    n_tokens: int
    n_words: int
    customers: np.ndarray
    tables: np.ndarray
    parent_tables: float
    discount: float = 0.8
    strength: float = 1.0
    seated: float | None = None
    common: np.ndarray | None = None

    def base(self, count: np.ndarray) -> np.ndarray:
        """log10 of the smoothed share of words with these counts."""
        return np.log10((count + 0.1) / (self.n_tokens + 0.1 * (self.n_words + 1)))

    def new_parent_table(self) -> float:
        """The weight of opening a table for a given word in the parent restaurant."""
        return (self.strength + self.discount * self.parent_tables) / (self.n_words + 1)

    def parent(self, customers: np.ndarray, tables: np.ndarray) -> np.ndarray:
        """A word's probability in the parent restaurant."""
        seated = self.tables.sum() if self.seated is None else self.seated
        return (customers - self.discount * tables + self.new_parent_table()) / (self.strength + seated)

    def child(self, context: np.ndarray, customers: np.ndarray, tables: np.ndarray, parent: np.ndarray) -> np.ndarray:
        """A word's probability after a context."""
        new = self.strength + self.discount * self.tables[context]
        return (customers - self.discount * tables + new * parent) / (self.strength + self.customers[context])


def seat(customers: np.ndarray, new_table: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Tables after seating ``customers`` one by one; ``new_table`` is the weight of opening another.

    From the 64th customer on, an eighth as many as are seated already sit down together.
    """
    tables = np.minimum(customers, 1).astype(np.float64)
    going, seated = np.flatnonzero(customers > 1), 1
    while len(going):
        group = np.minimum(max(1, seated // 8) if seated >= 64 else 1, customers[going] - seated)
        weight = new_table[going]
        tables[going] += rng.binomial(group, weight / (weight + seated - discount * tables[going]))
        seated += max(1, seated // 8) if seated >= 64 else 1
        going = going[customers[going] > seated]
    return np.minimum(tables, customers)


def sample(word: np.ndarray, context: np.ndarray, customers: np.ndarray, n_words: int, totals: Restaurants,
           samples: int, seed: int, once: np.ndarray | int = 0,
           parent: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(tables by entry, tables in the parent by word, parent probability by word), once for each sample.

    ``once``: tables by word that are not among the entries; ``parent``: the words' probabilities to begin with.
    """
    rng = np.random.default_rng(seed)
    if parent is None:
        at_parent = once + np.bincount(word, customers > 0, n_words).astype(np.int64)
        parent = totals.parent(at_parent, np.minimum(at_parent, 1))
    for _ in range(samples):
        tables = seat(customers, (totals.strength + totals.discount * totals.tables[context]) * parent[word],
                      totals.discount, rng)
        at_parent = once + np.bincount(word, tables, n_words).astype(np.int64)
        parent_tables = seat(at_parent, np.full(n_words, totals.new_parent_table()), totals.discount, rng)
        parent = totals.parent(at_parent, parent_tables)
        yield tables, parent_tables, parent


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(row, word) of every token, ends included; a token's context is the one before it, a text's first the end."""
    row, found = words(texts)
    rows = np.arange(len(texts))
    ends = np.searchsorted(row, rows, "right") + rows
    word = np.full(len(row) + len(texts), END)
    word[np.arange(len(row)) + row] = found
    return np.searchsorted(ends, np.arange(len(word))), word


def _number(word: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Each word's number among the common words, or how many these are."""
    at = np.searchsorted(frequent, word)
    return np.where(np.append(frequent, END)[at] == word, at, len(frequent)) if len(frequent) else at


def _place(key: np.ndarray, places: int) -> np.ndarray:
    """Deals fingerprints over places in their order."""
    return ((key >> np.uint64(32)) * np.uint64(places) >> np.uint64(32)).astype(np.int64)


def _map(docs: DataFrame, schema: str, work) -> DataFrame:
    """``work`` on every slice of (doc_id, text, held_out); it gives record batches."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                yield from work(part)
    return docs.mapInArrow(run, schema)


def _held(part: pa.RecordBatch) -> np.ndarray:
    return part.column("held_out").to_numpy(zero_copy_only=False)


def _mail(rows: list[tuple]) -> pa.Table:
    """Rows of (place, kind, turn, sender, arrays)."""
    return pa.Table.from_pylist([dict(zip(_MAIL_ARROW.names, (int(p), kind, turn, sender, [x.tobytes() for x in data])))
                                 for p, kind, turn, sender, data in rows], _MAIL_ARROW)


def _read(rows: list[dict], kind: str, *types: type, turn: int | None = None) -> list[np.ndarray]:
    """The arrays of all mail of a kind, joined in the order of senders."""
    found = sorted((r for r in rows if r["kind"] == kind and turn in (None, r["turn"])), key=lambda r: r["sender"])
    return [np.concatenate([np.frombuffer(r["data"][i], t) for r in found] or [np.empty(0, t)])
            for i, t in enumerate(types)]


def _by_home(contexts: np.ndarray, homes: int, kind: str, turn: int, sender: int, *data: np.ndarray) -> list[tuple]:
    """Mail to the homes of ``contexts``, which are in order."""
    cuts = np.searchsorted(_place(contexts, homes), np.arange(homes + 1))
    return [(home, kind, turn, sender, [x[a:b] for x in (contexts, *data)])
            for home, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if a < b]


def _group(mail: DataFrame, work, schema: str = _MAIL) -> DataFrame:
    """``work`` on all mail of a place."""
    return mail.groupBy("place").applyInArrow(lambda group: work(group["place"][0].as_py(), group.to_pylist()), schema)


def count_words(docs: DataFrame) -> DataFrame:
    """word (fingerprint) and n, from training texts."""
    def work(part):
        row, word = _tokens(part.column("text"))
        found, n = np.unique(word[~_held(part)[row]], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["word", "n"])
    return _map(docs, "word long, n long", work).groupBy("word").agg(F.sum("n").alias("n"))


def _dealt(kind: str, word: np.ndarray, context: np.ndarray, frequent: np.ndarray, shards: int, more,
           portion: int = 0, portions: int = 1) -> pa.Table:
    """Mail to the shards of (word, context); ``more`` gives further arrays for the entries of a shard.

    With several ``portions``, each takes the shards whose number leaves it as remainder.
    """
    shard = _place(np.where(_number(word, frequent) < len(frequent), context, word), shards)
    order = np.flatnonzero(shard % portions == portion)
    order = order[np.lexsort((word[order], shard[order]))]
    cuts = np.append(np.flatnonzero(np.diff(shard[order], prepend=-1)), len(order))
    rows = []
    for a, b in zip(cuts[:-1], cuts[1:]):
        at = order[a:b]
        found, run = np.unique(word[at], return_counts=True)
        rows.append((shard[at[0]], kind, 0, 0, [found, run.astype(np.int32), context[at], *more(at)]))
    return _mail(rows)


def pack_pairs(docs: DataFrame, frequent: np.ndarray, shards: int) -> DataFrame:
    """Distinct pairs of word and context by shard, with how often training texts have them."""
    def work(part):
        row, word = _tokens(part.column("text"))
        found, at = np.unique(word, return_inverse=True)
        pair, which = np.unique(at << 32 | np.roll(at, 1), return_inverse=True)
        n = np.bincount(which, ~_held(part)[row]).astype(np.int32)
        yield from _dealt("pairs", found[pair >> 32], found[pair & _LOW], frequent, shards,
                          lambda at: [n[at]]).to_batches()
    return _map(docs, _MAIL, work)


def pack_tokens(docs: DataFrame, frequent: np.ndarray, shards: int, portion: int) -> DataFrame:
    """A portion's tokens by shard, with their documents, but for common words after common words."""
    def work(part):
        row, word = _tokens(part.column("text"))
        own, context = _number(word, frequent), np.roll(word, 1)
        sent = (own == len(frequent)) | (np.roll(own, 1) == len(frequent))
        row, doc_id, held = row[sent], part.column("doc_id").to_numpy(), _held(part)

        def more(at):
            here, doc = np.unique(row[at], return_inverse=True)
            return doc_id[here], held[here], doc.astype(np.int32)
        yield from _dealt("tokens", word[sent], context[sent], frequent, shards, more, portion,
                          SCORE_PORTIONS).to_batches()
    return _map(docs, _MAIL, work)


def _entries(rows: list[dict], kind: str, frequent: np.ndarray) -> tuple[np.ndarray, ...]:
    """(words, contexts, word and context of each distinct pair, the pair of every entry).  Common words are always
    among the words and contexts, so a shard numbers these alike whichever entries it has of common pairs."""
    rows = [r["data"] for r in rows if r["kind"] == kind]
    word = np.concatenate([np.repeat(np.frombuffer(d[0], np.uint64), np.frombuffer(d[1], np.int32)) for d in rows])
    context = np.concatenate([np.frombuffer(d[2], np.uint64) for d in rows])
    distinct, contexts = np.union1d(word, frequent), np.union1d(context, frequent)
    pair, at = np.unique(np.searchsorted(distinct, word) << 32 | np.searchsorted(contexts, context), return_inverse=True)
    return distinct, contexts, pair >> 32, pair & _LOW, at


def _sums(tables: float, parent_tables: float, *by_common: np.ndarray) -> tuple:
    """Mail with a shard's part of the totals that all tasks need."""
    return -1, "sums", 0, 0, [np.concatenate(([tables, parent_tables], *by_common)).astype(np.float64)]


def open_restaurants(pairs: DataFrame, frequent: np.ndarray, homes: int) -> DataFrame:
    """Mail to begin with: each shard's pairs that need seating, at one table for now, and all its contexts."""
    size = len(frequent)

    def work(shard: int, rows: list[dict]) -> pa.Table:
        distinct, contexts, word, context, at = _entries(rows, "pairs", frequent)
        n = np.bincount(at, np.concatenate([np.frombuffer(r["data"][3], np.int32) for r in rows])).astype(np.int64)
        own, own_context = _number(distinct, frequent), _number(contexts, frequent)
        common = (own[word] < size) & (own_context[context] < size)
        seated = (n > 1) | common & (n > 0)
        single = (n == 1) & ~seated
        once = np.bincount(word[single], minlength=len(distinct))
        alone = np.bincount(context[single], minlength=len(contexts))
        customers = np.bincount(context, n, len(contexts)).astype(np.int64)
        busy, place = np.unique(context[seated], return_inverse=True)
        at_parent = once + np.bincount(word[seated], minlength=len(distinct))
        small = [x.astype(np.int32) for x in (word[seated], place, n[seated], once, own)]
        return _mail([
            (shard, "seated", 0, 0, [*small, contexts[busy], common[seated]]),
            *_by_home(contexts, homes, "asks", 0, shard, customers, alone),
            *_by_home(contexts[busy], homes, "tables", 0, shard, np.bincount(place, minlength=len(busy))),
            _sums(at_parent.sum(), ((at_parent > 0) & (own == size)).sum(), at_parent[own < size],
                  alone[own_context < size], customers[own_context < size])])
    return _group(pairs, work)


def add_up_contexts(asks: DataFrame) -> DataFrame:
    """The table of restaurants, packed by home: context, customers and tables of words seen once."""
    def work(home: int, rows: list[dict]) -> pa.Table:
        context, customers, alone = _read(rows, "asks", np.uint64, np.int64, np.int64)
        contexts, at = np.unique(context, return_inverse=True)
        return _mail([(home, "home", 0, 0, [contexts, np.bincount(at, customers).astype(np.int64),
                                            np.bincount(at, alone).astype(np.int64)])])
    return _group(asks, work)


def answer(home: DataFrame, tables: DataFrame, asks: DataFrame | None = None, turns: Sequence[int] = ()) -> DataFrame:
    """Each restaurant's tables to the shards that sent some; with ``asks``, its tables in each of ``turns`` and its
    customers to all that have the context."""
    everyone = asks is not None

    def work(home: int, rows: list[dict]) -> pa.Table:
        contexts, customers, alone = _read(rows, "home", np.uint64, np.int64, np.int64)
        sent, found = [r for r in rows if r["kind"] == "tables"], {}
        for r in sent:
            at = np.searchsorted(contexts, np.frombuffer(r["data"][0], np.uint64))
            found.setdefault(r["turn"], alone.copy())[at] += np.frombuffer(r["data"][1], np.int64)
        out = []
        for r in (r for r in rows if r["kind"] == "asks") if everyone else sent:
            at = np.searchsorted(contexts, np.frombuffer(r["data"][0], np.uint64))
            totals = [found.get(t, alone)[at].astype(np.int32) for t in (turns if everyone else [r["turn"]])]
            out.append((r["sender"], "totals", r["turn"], home, [*totals, customers[at]] if everyone else totals))
        return _mail(out)
    mail = home.unionByName(tables)
    return _group(mail.unionByName(asks) if everyone else mail, work)


def sweep(mail: DataFrame, totals: Restaurants, homes: int, turn: int, seed: int) -> DataFrame:
    """Seats all customers anew; mail has each shard's pairs, its words' last state and its contexts' totals."""
    size = len(totals.frequent)

    def work(shard: int, rows: list[dict]) -> pa.Table:
        word, place, n, once, own, busy, both = _read(rows, "seated", *[np.int32] * 5, np.uint64, bool)
        tables, = _read(rows, "totals", np.int32)
        here = replace(totals, tables=tables.astype(np.float64))
        _, mass = _read(rows, "state", np.int32, np.float64)
        if not len(mass):
            at_parent = once + np.bincount(word, minlength=len(once))
            mass = at_parent - totals.discount * np.minimum(at_parent, 1)
        mass[own < size] = totals.common
        *_, (tables, parent_tables, _) = sample(word, place, n, len(once), here, 1, [seed, turn, shard], once,
                                                here.parent(mass, 0))
        at_parent = once + np.bincount(word, tables, len(once))
        sent = np.bincount(place, tables, len(busy)).astype(np.int64)
        own_context = _number(busy, totals.frequent)
        by_common = np.zeros(size)
        by_common[own_context[own_context < size]] = sent[own_context < size]
        return _mail([
            (shard, "state", turn, 0, [tables[~both].astype(np.int32), at_parent - totals.discount * parent_tables]),
            (-2, "cells", turn, 0, [own[word[both]] * size + own_context[place[both]], n[both].astype(np.int64),
                                    tables[both].astype(np.int64)]),
            *_by_home(busy, homes, "tables", turn, shard, sent),
            _sums(at_parent.sum(), parent_tables[own == size].sum(), at_parent[own < size], by_common)])
    return _group(mail, work)


def score_shards(mail: DataFrame, seatings: dict[int, Restaurants], groups: int) -> DataFrame:
    """Sums by document over the tokens of each shard, packed by group of documents."""
    first = next(iter(seatings.values()))
    size = len(first.frequent)

    def work(shard: int, rows: list[dict]) -> pa.Table:
        tokens = [r["data"] for r in rows if r["kind"] == "tokens"]
        if not tokens:
            return _mail([])
        distinct, _, word, context, at = _entries(rows, "tokens", first.frequent)
        doc_id, held = (np.concatenate([np.frombuffer(d[i], t)[np.frombuffer(d[5], np.int32)] for d in tokens])
                        for i, t in ((3, np.int64), (4, bool)))
        n = np.bincount(at, ~held, len(word)).astype(np.int64)
        own = _number(distinct, first.frequent)
        *tables, customers = _read(rows, "totals", *[np.int32] * len(seatings), np.int64)
        chance = np.zeros(len(word))
        for (turn, totals), by_context in zip(sorted(seatings.items()), tables):
            seats, mass = _read(rows, "state", np.int32, np.float64, turn=turn)
            mass[own < size] = totals.common
            at_table = np.minimum(n, 1)
            at_table[n > 1] = seats
            here = replace(totals, customers=customers, tables=by_context)
            chance += here.child(context, n, at_table, here.parent(mass, 0)[word]) / len(seatings)
        rare = (own[word] == size)[at]  # the others are counted where they are
        count = np.bincount(word, n, len(distinct))[word][at]
        ids, doc = np.unique(doc_id, return_inverse=True)
        sums = [np.bincount(doc, rare & (count > 0)).astype(np.int32), np.bincount(doc, first.base(count) * rare),
                np.bincount(doc, np.log10(chance)[at])]
        group = (mix(ids.view(np.uint64)) % np.uint64(groups)).astype(np.int64)
        return _mail([(g, "scores", 0, shard, [x[group == g] for x in (ids, *sums)]) for g in np.unique(group)])

    def add(_: int, rows: list[dict]) -> pa.Table:
        doc_id, known, base, score = _read(rows, "scores", np.int64, np.int32, np.float64, np.float64)
        ids, doc = np.unique(doc_id, return_inverse=True)
        return pa.table({"doc_id": ids, "n_tokens": np.zeros(len(ids), np.int64), "n_known": np.bincount(
            doc, known).astype(np.int64), "base_score": np.bincount(doc, base), "score": np.bincount(doc, score)})
    return _group(_group(mail, work), add, _PARTS)


def score_frequent(docs: DataFrame, totals: Restaurants, count: np.ndarray, chance: np.ndarray) -> DataFrame:
    """By document: its number of tokens, counts of common words, and the score of these after common words;
    ``chance`` has a row for each word and a column for each context."""
    shared = docs.sparkSession.sparkContext.broadcast((totals.frequent, np.append(totals.base(count), 0),
                                                       np.pad(np.log10(chance), (0, 1))))

    def work(part):
        frequent, base, log_chance = shared.value
        row, word = _tokens(part.column("text"))
        own, rows = _number(word, frequent), part.num_rows
        columns = (part.column("doc_id"), np.bincount(row, minlength=rows),
                   np.bincount(row, own < len(frequent), rows).astype(np.int64), np.bincount(row, base[own], rows),
                   np.bincount(row, log_chance[own, np.roll(own, 1)], rows))
        yield pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns],
                                         ["doc_id", "n_tokens", "n_known", "base_score", "score"])
    return _map(docs, _PARTS, work)


def _add_up(mail: DataFrame, rows: int, size: int) -> tuple[float, float, np.ndarray]:
    """(tables, tables in the parent but for common words', ``rows`` of sums by common word) of all shards."""
    found = mail.where("kind = 'sums'").select("data").toLocalIterator()
    found = reduce(np.add, (np.frombuffer(r.data[0]) for r in found))
    return found[0], found[1], found[2:].reshape(rows, size)


@dataclass(frozen=True)
class Model:
    """The last seatings, by turn, with the mail that scoring needs."""
    seatings: dict[int, Restaurants]
    count: np.ndarray
    chance: np.ndarray
    mail: DataFrame
    shards: int


def train(docs: DataFrame, root: str, samples: int, seed: int) -> Model | None:
    """Seats the training texts' words until the number of tables settles; None if there are no texts."""
    counts = written_lean(count_words(docs), f"{root}/words")
    n_tokens, n_words = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    often = counts.where(F.col("n") >= max(1, COMMON_SHARE * n_tokens)).collect()  # at most 1 / COMMON_SHARE rows
    often = sorted((r.word & 0xFFFFFFFFFFFFFFFF, r.n) for r in often)
    frequent, count = np.array([w for w, _ in often], np.uint64), np.array([n for _, n in often], np.int64)
    size, shards, homes = len(frequent), n_tokens // SHARD_TOKENS + 1, n_words // HOME_WORDS + 1

    totals = Restaurants(frequent, n_tokens, n_words, np.empty(0), np.empty(0), 0)
    opened = written_lean(open_restaurants(pack_pairs(docs, frequent, shards), frequent, homes),
                          f"{root}/opened")
    if opened.isEmpty():
        return None
    pairs, asks, mail = (opened.where(F.col("kind") == k) for k in ("seated", "asks", "tables"))
    home = written_lean(add_up_contexts(asks), f"{root}/contexts")
    seated, parent_tables, (at_parent, alone, customers) = _add_up(opened, 3, size)
    totals = replace(totals, seated=seated, customers=customers, parent_tables=parent_tables + size,
                     common=at_parent - totals.discount * np.minimum(at_parent, 1))
    rng, turn, settled, last, state = np.random.default_rng(seed), 0, None, {}, None
    while settled is None or turn < settled + samples - 1:
        turn += 1
        shard_mail = pairs.unionByName(answer(home, mail))
        shard_mail = shard_mail if state is None else shard_mail.unionByName(state)
        found = written_lean(sweep(shard_mail, totals, homes, turn, seed), f"{root}/sweep-{turn}")
        state, mail = (found.where(F.col("kind") == k) for k in ("state", "tables"))
        seated, parent_tables, (at_parent, tables) = _add_up(found, 2, size)
        common = seat(at_parent.astype(np.int64), np.full(size, totals.new_parent_table()), totals.discount, rng)
        before, totals = totals, replace(totals, seated=seated, tables=alone + tables, parent_tables=parent_tables + common.sum(),
                                         common=at_parent - totals.discount * common)
        last[turn] = totals, found
        if turn > samples:
            drop_written(docs.sparkSession, f"{root}/sweep-{turn - samples}")
        if settled is None and all(abs(a - b) <= max(SETTLED * b, 2 * b ** 0.5) for a, b in (
                (totals.seated, before.seated), (totals.parent_tables, before.parent_tables))):
            settled = turn
    last = dict(sorted(last.items())[-samples:])
    chance = np.zeros((size, size))
    for totals, found in last.values():
        cells, tables = np.zeros((2, size * size))
        for r in found.where("kind = 'cells'").select("data").toLocalIterator():  # each cell is in one shard
            cell, n, t = (np.frombuffer(x, np.int64) for x in r.data)
            cells[cell], tables[cell] = n, t
        chance += totals.child(np.arange(size)[None, :], cells.reshape(size, size), tables.reshape(size, size),
                               totals.parent(totals.common, 0)[:, None]) / len(last)
    sweeps = reduce(DataFrame.unionByName, (found for _, found in last.values()))
    mail = sweeps.where("kind = 'state'").unionByName(answer(home, sweeps.where("kind = 'tables'"), asks, list(last)))
    mail = written_lean(mail, f"{root}/mail")
    for name in ("opened", "contexts", *(f"sweep-{t}" for t in last)):
        drop_written(docs.sparkSession, f"{root}/{name}")
    return Model({k: t for k, (t, _) in last.items()}, count, chance, mail, shards)


def score_texts(docs: DataFrame, held_out: Column, samples: int = 3, seed: int = 1) -> DataFrame:
    """One row per document: doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score (log10).

    The model learns from the texts for which ``held_out`` is false and scores all.
    """
    docs = docs.select("doc_id", "text", held_out.alias("held_out"))
    root = run_folder(docs.sparkSession, "language-model")
    model = train(docs, root, samples, seed)
    if model is None:
        parts, n_tokens = docs.sparkSession.createDataFrame([], _PARTS), 0
    else:
        totals = next(iter(model.seatings.values()))
        n_tokens = totals.n_tokens
        parts = score_frequent(docs, totals, model.count, model.chance)
        for portion in range(SCORE_PORTIONS):
            state = model.mail.where(F.col("place") % SCORE_PORTIONS == portion)
            mail = pack_tokens(docs, totals.frequent, model.shards, portion).unionByName(state)
            parts = parts.unionByName(written_lean(score_shards(mail, model.seatings, model.shards // 8 + 1),
                                                   f"{root}/scores-{portion}"))
    return (parts.groupBy("doc_id").agg(*(F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base_score", "score")))
            .select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                    F.lit(n_tokens).cast("long").alias("train_tokens"), "base_score", "score"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's probability; a tenth of them is held out from training."""
    return score_texts(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                       F.crc32(F.col("doc_id").cast("string")) % 10 == 0)

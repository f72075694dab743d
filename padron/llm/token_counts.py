"""Token counts that survive edits without encoding a text anew.

A text is cut into leaves of a few hundred characters.  Cuts lie only where white space follows anything else, or
punctuation a letter or digit: the tokenizer's split pattern always ends a piece there, so the leaves' counts add up
to the count of the whole text.  A tree of sums stands over the leaves.  An edit touches the leaves it lies in
and those that hold the characters beside it; only these are encoded again, and only the sums above them
change.

Defined results: a NULL or empty text has no tokens; a text without such a cut is one leaf; edits count characters
of the text as it was before, must not overlap, and are clipped to the text; NULL edits change nothing; an empty
table gives an empty result.  Only ``doc_id``, ``text`` and ``edits`` are read.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from padron.llm.words import text_slices

#: The split pattern of the byte-level rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_CHARS = 512
_CUT = re.compile(r"(?<=\S)(?=[ \t-\r])|(?<=[^\W_])(?=[!-/:-@\[-^`{-~、。〈-】！-／：-＠])")
#: White space too long for the split pattern, which tries every end of it.  But for its last character, if anything
#: follows, it is one piece.
_LONG_SPACE = re.compile(r"(?<!\s)[ \t-\r]{4096,}(?!\s)")

Counter = Callable[[Sequence[str]], list[int]]


def read_ranks(path: str) -> dict[bytes, int]:
    """A vocabulary file with a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def token_counter(ranks: dict[bytes, int]) -> Counter:
    """Counts the tokens of each of several texts."""
    import tiktoken
    encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

    def count(text: str) -> int:
        total = at = 0
        for space in _LONG_SPACE.finditer(text):
            end = space.end() - (space.end() < len(text))
            total += len(encoding.encode_ordinary(text[at:space.start()]))
            total += len(encoding._encode_single_piece(text[space.start():end]))
            at = end
        return total + len(encoding.encode_ordinary(text[at:]))
    return lambda texts: [count(t) for t in texts]


def leaves(text: str, size: int = LEAF_CHARS) -> list[str]:
    """``text`` in parts of about ``size`` characters, cut where tokens always end."""
    parts, start = [], 0
    while start < len(text):
        cut = _CUT.search(text, start + size)
        end = cut.start() if cut else len(text)
        parts.append(text[start:end])
        start = end
    return parts


class CountTree:
    """Token counts of a text's leaves with the sums over them; ``sums[1]`` is the count of the whole text."""

    def __init__(self, parts: list[str], count: Counter):
        self.parts, self.count = parts or [""], count
        self.width = 1 << (len(self.parts) - 1).bit_length()
        self.sums = [0] * self.width + count(self.parts) + [0] * (self.width - len(self.parts))
        for i in range(self.width - 1, 0, -1):
            self.sums[i] = self.sums[2 * i] + self.sums[2 * i + 1]

    @property
    def total(self) -> int:
        return self.sums[1]

    def edit(self, edits: list[tuple[int, int, str]]) -> int:
        """Apply (start, removed characters, inserted text) edits; returns how many characters were encoded."""
        starts = [0]
        for part in self.parts:
            starts.append(starts[-1] + len(part))
        regions: list[list] = []  # [first leaf, last leaf, edits]
        leaf = 0
        for start, removed, inserted in sorted(edits):
            start = min(max(start, 0), starts[-1])
            end = min(start + max(removed, 0), starts[-1])
            while leaf + 1 < len(self.parts) and starts[leaf + 1] < start:
                leaf += 1
            last = leaf
            while last + 1 < len(self.parts) and starts[last + 1] <= end:
                last += 1
            if regions and leaf <= regions[-1][1]:
                regions[-1][1] = max(regions[-1][1], last)
                regions[-1][2].append((start, end, inserted))
            else:
                regions.append([leaf, last, [(start, end, inserted)]])
        encoded = 0
        for first, last, changes in regions:
            pieces, at = [], starts[first]
            for start, end, inserted in changes:
                pieces += [self.parts_between(starts, first, last, at, start), inserted]
                at = max(at, end)
            text = "".join(pieces) + self.parts_between(starts, first, last, at, starts[last + 1])
            new, room = leaves(text), last - first + 1
            new = new[:room - 1] + ["".join(new[room - 1:])] if len(new) > room else new + [""] * (room - len(new))
            self.parts[first:last + 1] = new
            encoded += len(text)
            for i, tokens in enumerate(self.count(new), self.width + first):
                change = tokens - self.sums[i]
                while i and change:
                    self.sums[i] += change
                    i >>= 1
        return encoded

    def parts_between(self, starts: list[int], first: int, last: int, start: int, end: int) -> str:
        """Characters start .. end of the text as it was, from the leaves first .. last."""
        return "".join(self.parts[i][max(0, start - starts[i]):max(0, end - starts[i])] for i in range(first, last + 1))


def count_edited(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """One row per document: doc_id, n_tokens, n_tokens_edited, n_chars_edited, n_chars_encoded_again.

    ``docs`` has an ``edits`` column, an array of structs of start, removed and inserted.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)  # the tokenizer's vocabulary, a fixed size

    def recount(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = token_counter(shared.value)
        for batch in batches:
            for part in text_slices(batch):
                rows = []
                for text, edits in zip(part.column("text").to_pylist(), part.column("edits").to_pylist()):
                    tree = CountTree(leaves(text or ""), count)
                    before = tree.total
                    again = tree.edit([(e["start"] or 0, e["removed"] or 0, e["inserted"] or "")
                                       for e in edits or () if e])
                    rows.append((before, tree.total, sum(map(len, tree.parts)), again))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *(pa.array(c, pa.int64()) for c in zip(*rows))],
                    ["doc_id", "n_tokens", "n_tokens_edited", "n_chars_edited", "n_chars_encoded_again"])
    return docs.select("doc_id", "text", "edits").mapInArrow(
        recount, "doc_id long, n_tokens long, n_tokens_edited long, n_chars_edited long, n_chars_encoded_again long")

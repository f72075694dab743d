"""The main text of web pages by a linear-chain conditional random field over DOM blocks.

A page is read as a sequence of leaf blocks: runs of text between the beginnings and ends of block elements.
Each block has features of its ancestors' tags, classes and ids and of its text.  The field gives every block a
label, main text or not; neighbouring labels influence each other.  It is trained by maximum likelihood on
labelled pages and decoded by the Viterbi algorithm.

Pages label themselves for training where their authors used elements with a meaning: blocks in ``article`` or
``main`` are text, unless they lie in navigation, forms, adverts, comments and the like.  Training takes a
bounded sample of such pages.  In half of the copies the tell-tale ancestors are left out, so that the text
features also learn to judge pages without such elements.

Character references are decoded, white space inside a block becomes one space, blocks are joined by a line
break in page order.  Scripts, styles and other parts that browsers do not show are never text.

Defined results: a NULL or empty page has an empty text; a page without mark-up is one block; an empty table gives
an empty result.  Only ``page_id``, ``url`` and ``html`` are read.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from padron.llm.words import text_slices

FEATURE_BITS = 14
#: Elements that begin and end a block of text.
BLOCK_TAGS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section
    summary table tbody td tfoot th thead tr ul""".split())
#: Elements whose content is never shown as text.
HIDDEN_TAGS = frozenset("head iframe noscript object script select style svg template textarea title".split())
#: Elements that have no end.
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements, and parts of class names, ids and roles, that hold no main text.
ASIDE_TAGS = frozenset("aside button dialog footer form header menu nav".split())
ASIDE_NAMES = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|consent|disclaimer|"
                         r"footer|header|menu|nav\w*|newsletter|notice|popup|promo\w*|related|replies|share|sharing|"
                         r"sidebar|social|sponsor\w*|subscribe|widget)(?:$|[\s_-])", re.I)

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_SPACE = re.compile(r"\s+")


@dataclass(frozen=True)
class Block:
    """Text, ancestors from the outside in as (tag, names), and how many characters are links."""
    text: str
    path: tuple[tuple[str, str], ...]
    linked: int


def page_blocks(html: str) -> list[Block]:
    """The leaf blocks of a page in order; unclosed and stray tags are tolerated."""
    blocks: list[Block] = []
    stack: list[tuple[str, str]] = []
    parts: list[str] = []
    linked = at = links = 0

    def close() -> None:
        nonlocal linked
        text = _SPACE.sub(" ", unescape("".join(parts))).strip()
        if text:
            blocks.append(Block(text, tuple(t for t in stack if t[0] in BLOCK_TAGS or t[1]), linked))
        parts.clear()
        linked = 0

    last = html.rfind(">")  # after it there are no tags, however many seem to begin
    while at < len(html):
        if at > last:
            comment = html.find("<!--", at)
            html = html if comment < 0 else html[:comment]
        token = _TOKEN.search(html, at) if at <= last else None
        end = token.start() if token else len(html)
        if end > at:
            parts.append(html[at:end])
            linked += (end - at) * (links > 0)
        if not token:
            break
        at = token.end()
        tag = (token[2] or "").lower()
        if not tag:
            continue
        if tag in BLOCK_TAGS:
            close()
        elif tag == "br":
            parts.append(" ")
        if token[1]:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if depth is not None:
                links -= sum(t[0] == "a" for t in stack[depth:])
                del stack[depth:]
        elif tag in HIDDEN_TAGS:
            if tag == "head":  # its end may be left out
                stop = re.compile(r"</head\s*>|(?=<body[\s>])", re.I).search(html, at)
                at = stop.end() if stop else at
            else:
                stop = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(html, at)
                at = stop.end() if stop else len(html)
        elif tag not in VOID_TAGS and not token[3].endswith("/"):
            if tag in ("p", "li", "option", "tr", "td", "th", "dt", "dd") and stack and stack[-1][0] == tag:
                stack.pop()
            elif tag in BLOCK_TAGS:  # a block ends an open paragraph
                depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] in BLOCK_TAGS), None)
                if depth is not None and stack[depth][0] == "p":
                    links -= sum(t[0] == "a" for t in stack[depth:])
                    del stack[depth:]
            stack.append((tag, " ".join("".join(m) for m in _NAMES.findall(token[3])) if token[3] else ""))
            links += tag == "a"
    close()
    return blocks


def _aside(path: tuple[tuple[str, str], ...]) -> bool:
    return any(tag in ASIDE_TAGS or (names and ASIDE_NAMES.search(names)) for tag, names in path)


def own_labels(blocks: list[Block]) -> np.ndarray | None:
    """1 for main text, by elements with a meaning; None where the page has none."""
    inside = [any(tag in ("article", "main") for tag, _ in b.path) for b in blocks]
    if not any(inside):
        return None
    return np.array([i and not _aside(b.path) for i, b in zip(inside, blocks)], dtype=np.int64)


def _features(blocks: list[Block], hide: bool = False) -> list[list[int]]:
    """Numbers of each block's features; ``hide`` leaves out the ancestors that label a page."""
    rows = []
    last = len(blocks) - 1
    for i, b in enumerate(blocks):
        size, link = min(len(b.text).bit_length(), 12), min(4, 4 * b.linked // max(1, len(b.text)))
        names = [f"size {size}", f"link {link}", f"size {size} link {link}", f"stop {b.text[-1] in '.!?…:'}",
                 f"stops {min(3, b.text.count('. '))}", f"place {4 * i // (last + 1)}", f"©{b.text[0] == '©'}", "any"]
        if i in (0, last):
            names.append(f"edge {i == 0}")
        if b.path:
            names.append(f"own {b.path[-1][0]}")
        if not hide:
            names += [f"in {tag}" for tag, _ in b.path]
            names.append(f"aside {_aside(b.path)} in text {any(t in ('article', 'main') for t, _ in b.path)}")
        rows.append([_bucket(n) for n in names])
    return rows


@lru_cache(4096)
def _bucket(name: str) -> int:
    value = 2166136261
    for byte in name.encode():
        value = (value ^ byte) * 16777619 & 0xFFFFFFFF
    return (value ^ value >> 15) & ((1 << FEATURE_BITS) - 1)


@dataclass(frozen=True)
class ChainField:
    """``weight``: each feature's score for each label; ``step``: scores of a label after another."""
    weight: np.ndarray
    step: np.ndarray

    def scores(self, rows: list[list[int]]) -> np.ndarray:
        return np.array([self.weight[r].sum(axis=0) for r in rows])

    def decode(self, rows: list[list[int]]) -> list[int]:
        """The most probable labels, by the Viterbi algorithm."""
        (stay0, to1), (to0, stay1) = self.step.tolist()
        back, a, b = [], 0.0, 0.0
        for i, (zero, one) in enumerate(self.scores(rows).tolist()):
            if i:
                back.append((int(b + to0 > a + stay0), int(b + stay1 > a + to1)))
                a, b = max(a + stay0, b + to0), max(a + to1, b + stay1)
            a, b = a + zero, b + one
        labels = [int(b > a)]
        for choice in reversed(back):
            labels.append(choice[labels[-1]])
        return labels[::-1]


def train(pages: list[tuple[list[list[int]], np.ndarray]], rounds: int = 12, rate: float = 0.3) -> ChainField:
    """Maximum likelihood by stochastic gradients from the forward-backward algorithm."""
    weight, step = np.zeros((1 << FEATURE_BITS, 2)), np.zeros((2, 2))
    for turn in range(rounds):
        for rows, label in pages:
            score = ChainField(weight, step).scores(rows)
            n = len(rows)
            ahead, behind = np.zeros((n, 2)), np.zeros((n, 2))
            ahead[0] = score[0]
            for i in range(1, n):
                ahead[i] = np.logaddexp(ahead[i - 1, 0] + step[0], ahead[i - 1, 1] + step[1]) + score[i]
                j = n - 1 - i
                after = behind[j + 1] + score[j + 1]
                behind[j] = np.logaddexp(step[:, 0] + after[0], step[:, 1] + after[1])
            total = np.logaddexp(*ahead[-1])
            error = np.eye(2)[label] - np.exp(ahead + behind - total)
            now = rate / (1 + turn)
            if n > 1:
                pair = np.exp(ahead[:-1, :, None] + step + (score[1:] + behind[1:])[:, None, :] - total)
                seen = np.zeros((2, 2))
                np.add.at(seen, (label[:-1], label[1:]), 1)
                step = step + now * (seen - pair.sum(axis=0)) / n
            for row, e in zip(rows, error):
                weight[row] += now * e / len(row)
    return ChainField(weight, step)


def fit_main_text(pages: DataFrame, sample_pages: int = 300, sample_chars: int = 50_000) -> ChainField:
    """Train on at most ``sample_pages`` pages of at most ``sample_chars`` characters, chosen by a hash of page_id."""
    chosen = (pages.where(F.length("html") <= sample_chars).where(F.lower("html").rlike("<(article|main)[ >]"))
              .select("page_id").distinct().orderBy(F.xxhash64("page_id"), "page_id").limit(sample_pages))
    rows = pages.join(F.broadcast(chosen), "page_id").select("page_id", "html").orderBy("page_id", "html").collect()
    labelled = []
    for row in rows:
        blocks = page_blocks(row.html)
        label = own_labels(blocks)
        if label is not None:
            labelled += [(_features(blocks), label), (_features(blocks, hide=True), label)]
    return train(labelled)


def main_text(html: str | None, field: ChainField) -> str:
    """The blocks that the field labels as main text, joined by line breaks."""
    blocks = page_blocks(html or "")
    if not blocks:
        return ""
    return "\n".join(b.text for b, keep in zip(blocks, field.decode(_features(blocks))) if keep)


def extract_main_text(pages: DataFrame, field: ChainField) -> DataFrame:
    """page_id, url, text and n_chars for every page."""
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "html"):
                texts = [main_text(h, field) for h in part.column("html").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("page_id"), part.column("url"), pa.array(texts, pa.string()),
                     pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])
    return pages.select("page_id", "url", "html").mapInArrow(
        extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    return extract_main_text(pages, fit_main_text(pages))

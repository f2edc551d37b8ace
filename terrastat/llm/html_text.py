"""Main text of web pages by a linear-chain conditional random field over blocks.

A page becomes the sequence of its leaf blocks: stretches of text between tags
that begin or end a block. Features of a block are its tag, its ancestors' tags,
the words of their ``class``, ``id`` and ``role``, its length, its share of linked
text and its punctuation. The field scores each block's label (main text or not)
and each pair of neighbouring labels; it is fitted on labelled pages by gradient
ascent on the likelihood and decoded by the Viterbi algorithm.

``labelled_layouts`` builds labelled pages from common page layouts, whose blocks
are filled with the words of given texts; any other labelled pages serve as well.

Defined results: a null or empty page has an empty text. Broken markup is read as
browsers do it: unknown closing tags are ignored, open ones end with the page.
Character references are decoded, and white space inside a block is one space.
Columns named like the result are replaced, all others are kept.
"""

from __future__ import annotations

import html
import random
import re
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from ..sources.tables import read_table
from .common import prepare_workers, with_struct

#: Elements whose content is never text.
_RAW = ("script", "style", "noscript", "template", "textarea", "svg", "iframe", "select")
#: Elements that stand inside a line of text.
_INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small "
                    "span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: An opening tag of the key ends open elements of the values.
_ENDS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
         "th": {"td", "th"}, "option": {"option"}}
_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|iframe|select)\b.*?(?:</\1\s*>|\Z)"
                    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)(?:>|\Z)|<[!?][^>]*>", re.S | re.I)
_ATTRIBUTE = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_WORD = re.compile(r"[a-z]+")


@dataclass
class Block:
    """A leaf block with the tags above it, the outermost first, and the names of all and of the nearest named one."""

    tags: tuple[str, ...]
    names: frozenset[str]
    near: frozenset[str]
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""


def page_blocks(page: str) -> list[Block]:
    """The blocks of a page that have text, in page order."""
    stack: list[tuple[str, frozenset[str]]] = []
    blocks, block, links, end = [], None, 0, 0

    def add(raw: str) -> None:
        nonlocal block
        if raw:
            if block is None:
                block = Block(tuple(t for t, _ in stack if t not in _INLINE), frozenset().union(*(n for _, n in stack)),
                              next((n for _, n in reversed(stack) if n), frozenset()))
                blocks.append(block)
            block.parts.append(raw)
            block.linked += len(raw) if links else 0

    for m in _TOKEN.finditer(page):
        add(page[end:m.start()])
        end = m.end()
        if m[3] is None:
            continue
        tag = m[3].lower()
        if tag == "br":
            add(" ")
            continue
        if tag not in _INLINE:
            block = None
        if m[2]:
            at = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if at is not None:
                links -= sum(t == "a" for t, _ in stack[at:])
                del stack[at:]
        elif tag not in _VOID and not m[4].endswith("/"):
            closes = _ENDS.get(tag, {"p"} if tag not in _INLINE else set())
            at = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] not in _INLINE), None)
            if at is not None and stack[at][0] in closes:
                links -= sum(t == "a" for t, _ in stack[at:])
                del stack[at:]
            names = frozenset(w for a in _ATTRIBUTE.findall(m[4]) for w in _WORD.findall("".join(a).lower())[:20])
            stack.append((tag, names))
            links += tag == "a"
    add(page[end:])
    for b in blocks:
        b.text = " ".join(html.unescape("".join(b.parts)).split())
    return [b for b in blocks if b.text and "title" not in b.tags]


def block_features(block: Block) -> list[str]:
    """Names of the features a block has."""
    n = len(block.text)
    linked = round(4 * min(1.0, block.linked / max(1, sum(map(len, block.parts)))))
    return ["any", f"tag {block.tags[-1] if block.tags else ''}", *{f"under {t}" for t in block.tags},
            *(f"name {w}" for w in block.names), *(f"near {w}" for w in block.near), f"length {min(n.bit_length(), 9)}", f"linked {linked}",
            f"stops {min(3, sum(map(block.text.count, '.!?')))}", f"end {block.text[-1] in '.!?:'}",
            f"rights {'©' in block.text}"]


@dataclass
class BlockField:
    """Weights of the field: per feature and label, per pair of labels, and of the first label."""

    features: dict[str, int]
    state: np.ndarray
    pair: np.ndarray

    def scores(self, blocks: list[Block]) -> np.ndarray:
        out = np.zeros((len(blocks), 2))
        for i, b in enumerate(blocks):
            out[i] = self.state[[k for f in block_features(b) if (k := self.features.get(f)) is not None]].sum(0)
        return out

    def decode(self, blocks: list[Block]) -> list[int]:
        """The most probable labels (Viterbi)."""
        scores = self.scores(blocks)
        best, back = scores[0], []
        for own in scores[1:]:
            ways = best[:, None] + self.pair
            back.append(ways.argmax(0))
            best = ways.max(0) + own
        labels = [int(best.argmax())]
        for ways in reversed(back):
            labels.append(int(ways[labels[-1]]))
        return labels[::-1]

    def main_text(self, page: str) -> str:
        blocks = page_blocks(page)
        return "\n".join(b.text for b, label in zip(blocks, self.decode(blocks)) if label) if blocks else ""


def fit_field(pages: list[tuple[str, list[str]]], rounds: int = 150, rate: float = 0.3, decay: float = 1e-3) -> BlockField:
    """Fit the field on (page, texts of its main blocks) by AdaGrad on the penalised likelihood."""
    known: dict[str, int] = {}
    rows, labels = [], []
    for page, main in pages:
        blocks, wanted = page_blocks(page), {" ".join(t.split()) for t in main}
        if blocks:
            rows.append([[known.setdefault(f, len(known)) for f in block_features(b)] for b in blocks])
            labels.append([int(b.text in wanted) for b in blocks])
    longest, width = max(map(len, rows)), max(len(f) for r in rows for f in r)
    index = np.full((len(rows), longest, width), len(known))  # the last weight stays 0
    truth, there = np.zeros((len(rows), longest), int), np.zeros((len(rows), longest), bool)
    for i, (row, own) in enumerate(zip(rows, labels)):
        there[i, :len(row)], truth[i, :len(row)] = True, own
        for j, f in enumerate(row):
            index[i, j, :len(f)] = f
    observed = np.eye(2)[truth] * there[..., None]
    joined = np.einsum("pia,pib->ab", observed[:, :-1], observed[:, 1:])
    state, pair = np.zeros((len(known) + 1, 2)), np.zeros((2, 2))
    steps = [np.full(state.shape, 1e-8), np.full(pair.shape, 1e-8)]
    for _ in range(rounds):
        scores = state[index].sum(2)
        ahead, behind = np.zeros_like(scores), np.zeros_like(scores)
        ahead[:, 0] = scores[:, 0]
        for i in range(1, longest):
            ahead[:, i] = np.logaddexp.reduce(ahead[:, i - 1, :, None] + pair, axis=1) + scores[:, i]
        for i in range(longest - 2, -1, -1):
            step = np.logaddexp.reduce(pair + (scores[:, i + 1] + behind[:, i + 1])[:, None, :], axis=2)
            behind[:, i] = np.where(there[:, i + 1, None], step, 0)
        both = ahead + behind
        total = np.logaddexp.reduce(both, axis=2, keepdims=True)
        expected = np.exp(both - total) * there[..., None]
        pairs = ahead[:, :-1, :, None] + pair + (scores + behind)[:, 1:, None, :] - total[:, 1:, :, None]
        pairs = np.exp(np.where(there[:, 1:, None, None], pairs, -np.inf)).sum((0, 1))
        slope = np.zeros_like(state)
        np.add.at(slope, index, (observed - expected)[:, :, None, :])
        for weights, own, seen in ((state, slope / len(rows) - decay * state, steps[0]),
                                   (pair, (joined - pairs) / len(rows) - decay * pair, steps[1])):
            seen += own ** 2
            weights += rate * own / np.sqrt(seen)
        state[-1] = 0
    return BlockField(known, state, pair)


#: Tag and attribute of the element that holds the main text, in common layouts.
MAIN = ("article", "main", 'div class="content"', 'div id="content"', 'div class="post-content"', 'div class="article-body"',
        'div class="entry"', 'section class="story"', 'div role="main"', "body")
#: Tag and attribute of elements beside the main text.
ASIDE = ("nav", "header", "footer", "aside", "form", 'div class="ad"', 'div class="advert"', 'div class="ads banner"',
         'div class="sidebar"', 'div id="sidebar"', 'div class="cookie notice"', 'div id="cookie-banner"', 'div class="menu"',
         'div id="nav"', 'div class="comments"', 'section id="comments"', 'div class="comment"', 'div class="footer"',
         'div id="header"', 'div class="related"', 'div class="share social"', 'ul class="breadcrumb"', 'div class="promo"',
         'div class="newsletter signup"', 'div class="popup"', 'p class="copyright"', 'div class="notice"', 'div role="navigation"',
         'div class="sponsored"', 'div class="tags"', 'section class="comments"', 'aside class="sidebar"')


def labelled_layouts(texts: list[str], n: int = 500, seed: int = 5) -> list[tuple[str, list[str]]]:
    """``n`` pages in common layouts, filled with words of the texts, with the texts of their main blocks."""
    rng = random.Random(seed)
    words = [w for t in texts for w in t.split()][:200_000] or ["word"]

    def phrase(least: int, most: int, stop: bool) -> str:
        size = rng.randint(least, most)
        at = rng.randrange(max(1, len(words) - size))
        return html.escape(" ".join(words[at:at + size])) + ("." if stop else "")

    def element(opening: str, inner: str) -> str:
        return f"<{opening}>{inner}</{opening.split()[0]}>"

    def beside() -> str:
        opening, kind = rng.choice(ASIDE), rng.random()
        if kind < 0.35:
            links = [element("a href='/x'", phrase(1, 3, False)) for _ in range(rng.randint(2, 8))]
            inner = element("ul", "".join(element("li", x) for x in links)) if rng.random() < 0.7 else " ".join(links)
        elif kind < 0.7:
            inner = phrase(3, 40, rng.random() < 0.7)
        else:
            inner = "".join(element(rng.choice(("p", "p", "div", "h3", "li")), phrase(2, 40, rng.random() < 0.7))
                            for _ in range(rng.randint(1, 5)))
        return element(opening, "&copy; " + inner if "footer" in opening and rng.random() < 0.6 else inner)

    def page() -> tuple[str, list[str]]:
        main, parts = [], []
        for k in range(rng.choice((1, 2, 3, 5, 8, 12))):
            tag = "h1" if not k and rng.random() < 0.8 else rng.choice(("p",) * 12 + ("h2", "h3", "li", "blockquote", "td", "pre"))
            text = phrase(1, 12 if tag[0] == "h" else 90, tag[0] != "h")
            main.append(html.unescape(text))
            parts.append(element(tag, text))
            if rng.random() < 0.06:
                parts.append(beside())
        before, after = ([beside() for _ in range(rng.randint(0, 4))] for _ in range(2))
        holder = rng.choice(MAIN)
        inner = "".join(parts) if holder == "body" else element(holder, "".join(parts))
        if rng.random() < 0.3:
            inner = element(rng.choice(("div class='wrapper'", "div id='page'", "main", "section")), inner)
        return f"<html><head><title>x</title></head><body>{''.join(before)}{inner}{''.join(after)}</body></html>", main

    return [page() for _ in range(n)]


def extract_main_text(pages: DataFrame, model: BlockField, source: str = "html") -> DataFrame:
    """Add ``text`` (blocks of the main text, one a line) and ``n_chars`` to each page."""
    prepare_workers(pages.sparkSession)

    def extract(values: pa.Array) -> pa.Array:
        texts = [model.main_text(v.as_py() or "") for v in values]
        return pa.StructArray.from_arrays([pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                                          ["text", "n_chars"])

    return with_struct(pages, arrow_udf(extract, "text string, n_chars long")(F.col(source)), ["text", "n_chars"])


def page_texts(spark: SparkSession, folder: str, sample: int = 200) -> DataFrame:
    """The main text of every page; the layouts it learns from borrow words from at most ``sample`` pages."""
    pages = read_table(spark, folder, "pages")
    some = pages.where(F.col("html").isNotNull()).select("html", F.xxhash64("html").alias("h")).orderBy("h").limit(sample)
    words = [b.text for r in some.collect() for b in page_blocks(r["html"])]
    found = extract_main_text(pages, fit_field(labelled_layouts(words)))
    return found.select("page_id", "url", "text", "n_chars")

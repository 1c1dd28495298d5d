"""Main-text extraction from web pages.

A page is a sequence of leaf blocks: runs of text that no block element
interrupts. A linear-chain conditional random field labels each block as
article or not, from its ancestor tags and its text, and Viterbi decoding picks
the best labels for the page as a whole.
"""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmur.llm.page_layouts import labelled_pages

FEATURES = 1 << 13
#: Elements within a line of text; every other element ends a block.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup "
                   "time tt u var wbr".split())
#: Elements without content.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not text for readers.
HIDDEN = frozenset("script style template svg noscript".split())
_TAG = re.compile(r"<(/?)([a-z][^\s/>]*)", re.I)
_HIDDEN_TAG = re.compile(rf"<({'|'.join(sorted(HIDDEN))})\b", re.I)
_HIDDEN_END = {tag: re.compile(rf"</{tag}\s*>", re.I) for tag in HIDDEN}
_STOP = re.compile("[>\"']")
_NAME = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)


@dataclass
class Block:
    """Text of a leaf block, the distinct marks of its ancestors, the innermost one's tag, and how many characters are link text."""

    text: str
    path: tuple[str, ...]
    nearest: str
    linked: int


@lru_cache(1 << 14)
def _marks(tag: str, attributes: str) -> tuple[str, ...]:
    """An element's tag and the words of its class, id and role."""
    names = " ".join(m.strip("\"'") for m in _NAME.findall(attributes)).lower()
    return (f"<{tag}", *(f".{w}" for w in re.findall(r"[^\W_]+", names)))


def _markup(page: str) -> Iterator[tuple[int, int, bool, str, str]]:
    """Comments, tags and elements without readable text: start, end, whether a closing tag, tag, attributes.

    The page is read forward once. A tag ends at the first > outside quotes;
    once a quote is left open to the end of the page, quotes no longer count.
    """
    at, last, quotes = 0, page.rfind(">"), True
    while (start := page.find("<", at)) >= 0:
        at = start + 1
        if page.startswith("<!--", start):
            at = (page.find("-->", start + 4) + 3) if page.find("-->", start + 4) >= 0 else len(page)
            yield start, at, False, "", ""
        elif start > last:
            continue  # no tag ends from here on
        elif hidden := _HIDDEN_TAG.match(page, start):
            end = _HIDDEN_END[hidden[1].lower()].search(page, page.find(">", start) + 1)
            at = end.end() if end else len(page)
            yield start, at, False, "", ""
        elif tag := _TAG.match(page, start):
            end = tag.end()
            while quotes and (stop := _STOP.search(page, end)) and stop[0] != ">":
                end = page.find(stop[0], stop.end()) + 1
                quotes = end > 0
            quotes = quotes and stop is not None
            at = stop.end() if quotes else page.find(">", tag.end()) + 1
            yield start, at, bool(tag[1]), tag[2].lower(), page[tag.end():at - 1]
        elif page[start + 1] in "!?/":
            at = page.find(">", start) + 1
            yield start, at, False, "", ""


def leaf_blocks(page: str) -> list[Block]:
    """The blocks of a page in order. Broken markup is read as far as it goes; no text is lost."""
    blocks, pieces, linked, links = [], [], 0, 0
    # For each open element its tag, and the distinct marks down to it: equal nested elements share them.
    stack: list[tuple[str, tuple[str, ...]]] = []

    def close() -> None:
        nonlocal linked
        if pieces:
            text = " ".join(html.unescape("".join(pieces)).split())
            if text:
                tag, path = stack[-1] if stack else ("", ())
                blocks.append(Block(text, path, tag and f"<{tag}", linked))
            pieces.clear()
        linked = 0

    at, open_tags = 0, Counter()
    for start, end, closing, tag, attributes in _markup(page):
        if start > at:
            pieces.append(page[at:start])
            linked += links and start - at
        at = end
        if tag in INLINE:
            links = (not closing) if tag == "a" else links
            if tag == "br":
                pieces.append(" ")
        elif tag:
            close()
            if closing:
                while open_tags[tag]:
                    last = stack.pop()[0]
                    open_tags[last] -= 1
                    if last == tag:
                        break
            elif tag not in EMPTY:
                if stack and stack[-1][0] == tag and tag in ("p", "li", "td", "tr", "dd", "dt", "option"):
                    stack.pop()  # these end where the next one begins
                    open_tags[tag] -= 1
                path = stack[-1][1] if stack else ()
                new = [mark for mark in _marks(tag, attributes) if mark not in path]
                stack.append((tag, (*path, *new) if new else path))
                open_tags[tag] += 1
    pieces.append(page[at:])
    close()
    return blocks


@lru_cache(1 << 16)
def _number(feature: str) -> int:
    return zlib.crc32(feature.encode("utf-8", "replace")) % FEATURES


def features(blocks: Sequence[Block]) -> list[np.ndarray]:
    """Feature numbers of each block: its ancestors' marks, its nearest tag, its length, links, end and place."""
    rows = []
    for k, block in enumerate(blocks):
        text = block.text
        words = text.count(" ") + 1
        shape = (f"length {min(words.bit_length(), 7)}", f"links {min(4 * block.linked // len(text), 4)}",
                 f"ends {text[-1] in '.!?。'}", f"sign {text[0] in '©|'}", f"near {block.nearest}",
                 f"near {block.nearest} {words > 8}", f"place {min(k, 2)}")
        rows.append(np.array(sorted({_number(f) for f in (*block.path, *shape)})))
    return rows


@dataclass
class BlockModel:
    """Weights of a label (0 other, 1 article) for each feature, and of each label after each other."""

    emit: np.ndarray
    follow: np.ndarray

    def scores(self, rows: Sequence[np.ndarray]) -> np.ndarray:
        starts = np.cumsum([0] + [len(r) for r in rows[:-1]])
        return np.add.reduceat(self.emit[np.concatenate(rows)], starts, 0)

    def labels(self, rows: Sequence[np.ndarray]) -> list[int]:
        """The best label sequence, by Viterbi decoding."""
        (stay0, to1), (to0, stay1) = self.follow.tolist()
        best0 = best1 = 0.0
        back = []
        for k, (score0, score1) in enumerate(self.scores(rows).tolist()):
            if k:
                back.append((best1 + to0 > best0 + stay0, best1 + stay1 > best0 + to1))
                best0, best1 = max(best0 + stay0, best1 + to0), max(best0 + to1, best1 + stay1)
            best0, best1 = best0 + score0, best1 + score1
        path = [int(best1 > best0)]
        for step in reversed(back):
            path.append(int(step[path[-1]]))
        return path[::-1]


def train(pages: Sequence[tuple[str, str]], rounds: int = 200, rate: float = 0.2, decay: float = 1e-4) -> BlockModel:
    """Fit the field to pages with known main text, one block a line, by gradient ascent on the likelihood.

    All pages go through the forward and backward recursions side by side,
    filled up to the longest one with blocks that have no say.
    """
    rows, truth = [], []
    for page, text in pages:
        blocks, left = leaf_blocks(page), Counter(" ".join(line.split()) for line in text.split("\n"))
        if blocks:
            rows.append(features(blocks))
            labels = []
            for block in blocks:
                labels.append(int(left[block.text] > 0 and "<title" not in block.path))
                left[block.text] -= labels[-1]
            truth.append(labels)
    model = BlockModel(np.zeros((FEATURES, 2)), np.zeros((2, 2)))
    if not rows:
        return model
    sizes = np.array([len(r) for r in rows])
    flat = [r for page in rows for r in page]
    owner = np.repeat(np.arange(len(flat)), [len(r) for r in flat])
    number = np.concatenate(flat)
    there = np.arange(sizes.max()) < sizes[:, None]
    known = np.zeros((*there.shape, 2))
    known[there] = np.eye(2)[np.concatenate(truth)]
    pairs = np.einsum("pti,ptj->ij", known[:, :-1], known[:, 1:])
    square = [np.full_like(model.emit, 1e-6), np.full_like(model.follow, 1e-6)]
    for _ in range(rounds):
        emit = np.zeros(known.shape)
        emit[there] = model.scores(flat)
        forward, backward = emit.copy(), np.zeros(emit.shape)
        for t in range(1, emit.shape[1]):
            step = np.logaddexp.reduce(forward[:, t - 1, :, None] + model.follow, 1) + emit[:, t]
            forward[:, t] = np.where(there[:, t, None], step, forward[:, t - 1])
        total = np.logaddexp.reduce(forward[:, -1], 1)
        for t in range(emit.shape[1] - 2, -1, -1):
            step = np.logaddexp.reduce(model.follow + (emit[:, t + 1] + backward[:, t + 1])[:, None], 2)
            backward[:, t] = np.where(there[:, t + 1, None], step, 0)
        chance = np.exp(forward + backward - total[:, None, None]) * there[..., None]
        both = forward[:, :-1, :, None] + model.follow + (emit + backward)[:, 1:, None] - total[:, None, None, None]
        expected = (np.exp(both) * there[:, 1:, None, None]).sum((0, 1))
        error = (known - chance)[there]
        gradient = np.stack([np.bincount(number, error[owner, k], FEATURES) for k in (0, 1)], 1)
        for weights, slope, past in zip((model.emit, model.follow), (gradient, pairs - expected), square):
            slope = slope / len(rows) - decay * weights
            past += slope * slope
            weights += rate * slope / np.sqrt(past)
    return model


def main_text(page: str | None, model: BlockModel) -> str:
    """The article's blocks in page order, one a line; empty for a page without any."""
    blocks = leaf_blocks(page or "")
    if not blocks:
        return ""
    return "\n".join(b.text for b, label in zip(blocks, model.labels(features(blocks))) if label)


def extract(pages: DataFrame, model: BlockModel | None = None) -> DataFrame:
    """Add ``text``, the main text of each whole ``html``, and ``n_chars``, its code points.

    The model is trained on the labelled layouts unless given. Character
    references are decoded and white space inside a block becomes one space. A
    null page gives an empty text. Every row stays, repeated rows too; columns
    of the added names are replaced.
    """
    model = model or train(labelled_pages())

    @F.pandas_udf("string")
    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(lambda page: main_text(page, model))

    return pages.withColumn("text", texts("html")).withColumn("n_chars", F.char_length("text").cast("long"))


def pages_text(spark, base: str) -> DataFrame:
    """The main text of every landed page."""
    return extract(spark.read.parquet(f"{base}/pages.parquet")).select("page_id", "url", "text", "n_chars")

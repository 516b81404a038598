"""Main text of web pages: a recurrent network labels every block of a page as article or not.

A bidirectional LSTM reads a page's blocks in order, forwards and backwards, so each block is judged
with the whole page in view. It sees the elements around a block with the words of their class and id,
the block's words as hashed vectors, and a few figures such as the share of linked text and how much of
the page's prose lies in the same part of the page.

No page comes with labels. The network learns from page layouts drawn at random: articles, menus,
headers, footers, sidebars, notices, adverts, forms and reader comments in many kinds of markup, with telling,
unknown or no class names, filled with text of the given pages: up to ``SAMPLE_BLOCKS`` blocks of each
of ``SAMPLE_PAGES`` pages, picked by a hash of their ids.
"""

from __future__ import annotations

import zlib
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from occurlab.llm.common import map_rows, read_table
from occurlab.llm.page_blocks import TEXTUAL, Block, page_blocks

SAMPLE_PAGES = 200
SAMPLE_BLOCKS, SAMPLE_CHARS = 50, 2000
BATCH_STEPS = 100_000  # blocks that the network reads at once, padding included
PATH_WIDTH, WORD_WIDTH, HIDDEN = 32, 8, 24
FIGURES = 8
TABLE_ROWS = 8192
MEMO_WORDS = 500_000
DOUBT = -0.5  # blocks in doubt stay; a gap in an article is worse than a stray line
LAYOUTS = 2000
PASSES = 6

# What page authors call the parts of a page: elements, and words of class and id.
ARTICLE = (("article", "main", "div", "section", "td"),
           ("article", "post", "entry", "content", "story", "body", "text", "main", "news", "blog"))
OTHER = {
    "menu": (("nav", "ul", "div"), ("nav", "menu", "navigation", "navbar", "breadcrumb", "tabs", "links", "toc")),
    "header": (("header", "div"), ("header", "masthead", "top", "logo", "branding", "banner", "site")),
    "footer": (("footer", "div"), ("footer", "bottom", "copyright", "legal", "colophon", "site")),
    "sidebar": (("aside", "div", "section"), ("sidebar", "aside", "widget", "related", "popular", "trending",
                                              "recommended", "complementary", "more")),
    "notice": (("div", "section", "dialog"), ("cookie", "notice", "consent", "gdpr", "alert", "popup", "modal",
                                              "overlay", "paywall", "disclaimer", "banner", "privacy")),
    "advert": (("div", "aside", "section", "ins"), ("ad", "ads", "advert", "advertisement", "sponsored", "promo",
                                                    "promotion", "sponsor", "adsense", "banner")),
    "form": (("form", "div", "fieldset"), ("form", "newsletter", "subscribe", "signup", "login", "search",
                                           "contact", "register")),
    "comments": (("div", "section", "ol", "ul", "article"), ("comments", "comment", "reply", "replies", "respond",
                                                             "discussion", "disqus", "reader", "thread")),
    "share": (("div", "ul"), ("share", "social", "follow", "tags", "pagination", "pager", "meta", "byline")),
}


INNER = ("inner", "wrapper", "box", "item", "list", "block", "container", "left")
AROUND = ("page", "wrapper", "container", "layout")
# Names that the layouts below don't use say nothing about a page's parts.
TELLING = TEXTUAL | {name for kinds in (ARTICLE, *OTHER.values()) for names in kinds for name in names} | {*INNER, *AROUND}


def layout(rng: np.random.Generator, texts: list[str]) -> tuple[list[Block], list[int]]:
    """A random page as blocks with their labels."""
    blocks: list[Block] = []
    labels: list[int] = []
    holders = 2  # 0 is the page itself, 1 holds the article

    def holder() -> int:
        nonlocal holders
        holders += 1
        return holders - 1

    def pick(options: tuple) -> str:
        return options[int(rng.integers(len(options)))]

    def words(low: int, high: int) -> str:
        found = pick(texts).split()
        size = int(np.exp(rng.uniform(np.log(low), np.log(high + 1))))
        start = int(rng.integers(max(1, len(found) - size)))
        return " ".join(found[start:start + size]) or "text"

    # Some pages give their parts no names, or none that tell anything.
    unnamed = rng.random() < 0.3

    def container(kind: tuple, semantic: float) -> tuple[str, ...]:
        tags, names = kind
        if unnamed or rng.random() < 0.1:
            return (pick(tags),)
        if rng.random() < semantic:
            # The element that says it all, or a general one that its class explains.
            return (tags[0],) if rng.random() < 0.5 else (tags[0], pick(names))
        chosen = (pick(tags[1:]), pick(names))
        return chosen + ((pick(INNER),)
                         if rng.random() < 0.4 else ())

    def other(name: str, around: tuple[str, ...], outer: int = 0) -> None:
        own = holder()
        semantic = 0.0 if name in ("notice", "advert", "comments", "share") else 0.6
        path = around + container(OTHER[name], semantic)
        for _ in range(int(rng.integers(1, 9 if name in ("menu", "comments", "sidebar") else 4))):
            text = words(3, 80) if name == "comments" else words(1, 40 if name in (
                "advert", "notice", "footer", "sidebar") else 8)
            inner = {"menu": ("ul", "li"), "form": ("p",), "comments": (pick(("p", "li", "div")),)}.get(
                name, pick(((), ("p",), ("ul", "li"), ("h3",), ("div",))))
            linked = len(text) if name == "menu" or rng.random() < 0.3 and name != "comments" else 0
            blocks.append(Block(path + inner, text, linked, *((holder(), own) if inner == ("div",) else (own, outer))))
            labels.append(0)

    top = ("html", "body") + (("div", pick(AROUND)) if rng.random() < 0.4 else ())
    for name in ("notice", "header", "menu", "advert", "sidebar", "form"):
        if rng.random() < (0.7 if name == "menu" else 0.35):
            other(name, top)
    inside = top + (("main",) if rng.random() < 0.3 else ()) + container(ARTICLE, 0.6)
    bare = rng.random() < 0.08
    if bare:
        inside = top
    main, wrapped = 0 if bare else 1, rng.random() < 0.12
    if rng.random() < 0.97:
        if rng.random() < 0.85:
            apart = rng.random() < 0.25
            blocks.append(Block(inside + (("header", "h1") if apart else ("h1",)), words(2, 14), 0,
                                *((holder(), main) if apart else (main, 0))))
            labels.append(1)
        for _ in range(int(rng.integers(0, 14))):
            inner = pick((("p",),) * 8 + (("h2",), ("h3",), ("ul", "li"), ("ol", "li"), ("blockquote", "p"), ("div",), (),
                                         ("pre",), ("table", "tr", "td"), ("figure", "figcaption")))
            several = int(rng.integers(2, 9)) if inner[-1:] in (("li",), ("td",)) else 1
            for _ in range(several):
                text = words(1, 200 if several == 1 else 30)
                deeper = wrapped or inner[-1:] in (("div",), ("td",))
                blocks.append(Block(inside + (("div",) if wrapped else ()) + inner, text,
                                    len(text) // 3 if rng.random() < 0.1 else 0,
                                    *((holder(), main) if deeper else (main, 0))))
                labels.append(1)
            if rng.random() < 0.12:
                other(pick(("advert", "share", "sidebar", "form", "notice")), inside, main)
    for name in ("share", "comments", "sidebar", "advert", "form", "menu", "footer", "notice"):
        if rng.random() < (0.8 if name == "footer" else 0.3):
            within = rng.random() < 0.15 and name != "footer"
            other(name, inside if within else top, main if within else 0)
    return blocks, labels


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(11)
    return (rng.normal(0, 1, (TABLE_ROWS, PATH_WIDTH)).astype(np.float32),
            rng.normal(0, 1, (TABLE_ROWS, WORD_WIDTH)).astype(np.float32))


class _Rows(dict):
    """Table rows of words, worked out once each while there's room."""

    def __missing__(self, word: str) -> int:
        if len(self) >= MEMO_WORDS:
            self.clear()
        self[word] = row = zlib.crc32(word.encode()) % TABLE_ROWS
        return row


_ROWS = _Rows()


@lru_cache(maxsize=50_000)
def _path_vector(path: tuple[str, ...]) -> np.ndarray:
    names = [name for name in dict.fromkeys(path) if name in TELLING]
    return _tables()[0][[_ROWS[name] for name in names] or [0]].sum(axis=0)


def _shares(pages: list[list[Block]], figures: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For the part of the page around each block, and the part around that: its share of the page's
    prose, and how much of its own text is linked."""
    page = np.repeat(np.arange(len(pages)), [len(p) for p in pages])
    size, linked = figures[:, 0], figures[:, 1]
    prose = np.where((counts >= 8) & (2 * linked < size), size, 0.0)
    whole = np.maximum(np.bincount(page, prose, len(pages)), 1)[page]
    keys = np.array([(b.holder, b.outer) for p in pages for b in p], np.int64) + (page.astype(np.int64) << 32)[:, None]
    parts = np.unique(keys, return_inverse=True)[1].reshape(keys.shape)
    twice = parts[:, 0] != parts[:, 1]

    def inside(values: np.ndarray) -> np.ndarray:
        return np.bincount(parts[:, 0], values, parts.max() + 1) + np.bincount(
            parts[:, 1], values * twice, parts.max() + 1)

    within, links, text = inside(prose), inside(np.minimum(linked, size)), np.maximum(inside(size), 1)
    return np.concatenate([within[parts] / whole[:, None], (links / text)[parts]], axis=1)


def page_inputs(pages: list[list[Block]]) -> list[np.ndarray]:
    """What the network reads of each page: a row per block."""
    blocks = [block for page in pages for block in page]
    if not blocks:
        return [np.zeros((0, PATH_WIDTH + WORD_WIDTH + FIGURES), np.float32)] * len(pages)
    words = [block.text.split() for block in blocks]
    counts = np.array(list(map(len, words)))
    rows = np.array(list(map(_ROWS.__getitem__, chain.from_iterable(words))))
    hashed = np.add.reduceat(_tables()[1][rows], np.cumsum(counts) - counts) / counts[:, None]
    figures = np.array([(len(b.text), b.linked, b.text.count(".") + b.text.count(",")) for b in blocks], float)
    table = np.concatenate([
        np.array([_path_vector(b.path) for b in blocks]), hashed, np.log1p(counts)[:, None] / 3,
        np.minimum(1, figures[:, 1:2] / figures[:, :1]), figures[:, :1] / counts[:, None] / 10,
        np.minimum(1, figures[:, 2:] / counts[:, None]), _shares(pages, figures, counts)], axis=1, dtype=np.float32)
    return np.split(table, np.cumsum([len(page) for page in pages])[:-1])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class BlockLabeller:
    """A bidirectional LSTM with one output per block. Pages are padded to one length; ``mask`` tells
    real blocks, and the backward half reads each page from its own last block."""

    def __init__(self, seed: int = 3):
        rng = np.random.default_rng(seed)
        width = PATH_WIDTH + WORD_WIDTH + FIGURES
        self.weights = []
        for _ in range(2):
            bias = np.zeros(4 * HIDDEN, np.float32)
            bias[HIDDEN:2 * HIDDEN] = 1  # remembers at first
            self.weights += [rng.normal(0, width ** -0.5, (width, 4 * HIDDEN)).astype(np.float32),
                             rng.normal(0, HIDDEN ** -0.5, (HIDDEN, 4 * HIDDEN)).astype(np.float32), bias]
        self.weights += [rng.normal(0, 0.1, 2 * HIDDEN).astype(np.float32), np.zeros(1, np.float32)]

    @staticmethod
    def _pad(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        lengths = np.array([len(p) for p in pages])
        padded = np.zeros((lengths.max(), len(pages), pages[0].shape[1]), np.float32)
        for k, page in enumerate(pages):
            padded[:len(page), k] = page
        steps = np.arange(len(padded))[:, None]
        mask = steps < lengths
        return padded, mask, np.where(mask, lengths - 1 - steps, steps)

    def _read(self, inputs: np.ndarray, side: int) -> tuple:
        """States of one direction, with what its training step needs."""
        kernel, loop, bias = self.weights[3 * side:3 * side + 3]
        projected = inputs @ kernel + bias
        state = memory = np.zeros((inputs.shape[1], HIDDEN), np.float32)
        states, gates, memories = [], [], []
        for step in projected:
            gate = step + state @ loop
            gate[:, :3 * HIDDEN] = _sigmoid(gate[:, :3 * HIDDEN])
            gate[:, 3 * HIDDEN:] = np.tanh(gate[:, 3 * HIDDEN:])
            enter, keep, leave, new = np.split(gate, 4, axis=1)
            memory = keep * memory + enter * new
            state = leave * np.tanh(memory)
            states.append(state)
            gates.append(gate)
            memories.append(memory)
        return np.array(states), gates, memories

    def _learn(self, inputs: np.ndarray, read: tuple, slope: np.ndarray, side: int) -> list[np.ndarray]:
        """Slopes of one direction's weights, given those of its states."""
        loop = self.weights[3 * side + 1]
        states, gates, memories = read
        gate_slopes = np.zeros((*slope.shape[:2], 4 * HIDDEN), np.float32)
        onward = later = np.zeros(slope.shape[1:], np.float32)
        for t in range(len(slope) - 1, -1, -1):
            enter, keep, leave, new = np.split(gates[t], 4, axis=1)
            out, bent = slope[t] + onward, np.tanh(memories[t])
            inner = later + out * leave * (1 - bent ** 2)
            before = memories[t - 1] if t else np.zeros_like(bent)
            gate_slopes[t] = np.concatenate(
                [inner * new * enter * (1 - enter), inner * before * keep * (1 - keep),
                 out * bent * leave * (1 - leave), inner * enter * (1 - new ** 2)], axis=1)
            onward, later = gate_slopes[t] @ loop.T, inner * keep
        previous = np.concatenate([np.zeros_like(states[:1]), states[:-1]])
        flat = gate_slopes.reshape(-1, 4 * HIDDEN)
        return [inputs.reshape(-1, inputs.shape[2]).T @ flat, previous.reshape(-1, HIDDEN).T @ flat, flat.sum(axis=0)]

    def fit(self, pages: list[np.ndarray], labels: list[np.ndarray], passes: int = PASSES) -> BlockLabeller:
        rng = np.random.default_rng(5)
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in self.weights]
        turn, turns = 0, passes * -(-len(pages) // 24)
        for _ in range(passes):
            order = rng.permutation(len(pages))
            for begin in range(0, len(order), 24):
                some = order[begin:begin + 24]
                inputs, mask, back = self._pad([pages[i] for i in some])
                wanted = self._pad([labels[i][:, None] for i in some])[0][:, :, 0]
                column = np.arange(len(some))
                turned = inputs[back, column]
                reads = self._read(inputs, 0), self._read(turned, 1)
                joined = np.concatenate([reads[0][0], reads[1][0][back, column]], axis=2)
                error = (_sigmoid(joined @ self.weights[6] + self.weights[7]) - wanted) * mask / mask.sum()
                spread = error[:, :, None] * self.weights[6]
                slopes = [*self._learn(inputs, reads[0], spread[:, :, :HIDDEN], 0),
                          *self._learn(turned, reads[1], spread[:, :, HIDDEN:][back, column], 1),
                          np.einsum("tb,tbh->h", error, joined), np.array([error.sum()])]
                turn += 1
                rate = 0.012 * (1 - turn / (turns + 1))  # ever smaller steps
                for weight, slope, (mean, square) in zip(self.weights, slopes, moments):
                    mean += 0.1 * (slope - mean)
                    square += 0.01 * (slope ** 2 - square)
                    weight -= rate * (mean / (1 - 0.9 ** turn)) / (np.sqrt(square / (1 - 0.99 ** turn)) + 1e-7)
        return self

    def label(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """For each page, which blocks belong to its article."""
        out: list[np.ndarray] = [np.zeros(0, bool)] * len(pages)
        order = sorted((i for i in range(len(pages)) if len(pages[i])), key=lambda i: len(pages[i]))
        while order:
            # Pages of like length together, and no more than the padding of the longest allows.
            count = 1
            while count < min(256, len(order)) and (count + 1) * len(pages[order[count]]) <= BATCH_STEPS:
                count += 1
            some, order = order[:count], order[count:]
            inputs, _, back = self._pad([pages[i] for i in some])
            column = np.arange(len(some))
            joined = np.concatenate([self._read(inputs, 0)[0],
                                     self._read(inputs[back, column], 1)[0][back, column]], axis=2)
            chosen = joined @ self.weights[6] + self.weights[7] > DOUBT
            for k, i in enumerate(some):
                out[i] = chosen[:len(pages[i]), k]
        return out


def fit_labeller(texts: list[str], layouts: int = LAYOUTS) -> BlockLabeller:
    """A labeller trained on random layouts filled with ``texts``."""
    rng = np.random.default_rng(1)
    drawn = [page for page in (layout(rng, texts or ["text"]) for _ in range(layouts)) if page[0]]
    return BlockLabeller().fit(page_inputs([blocks for blocks, _ in drawn]),
                               [np.array(labels, np.float32) for _, labels in drawn])


def sample_texts(pages: DataFrame, sample_pages: int = SAMPLE_PAGES) -> list[str]:
    """Texts to fill layouts with, a bounded number of bounded length."""
    ids = [row[0] for row in pages.select("page_id").filter("page_id is not null").orderBy(
        F.xxhash64("page_id"), "page_id").limit(sample_pages).collect()]

    def first_blocks(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"text": [block.text[:SAMPLE_CHARS] for html in rows["html"]
                                      for block in page_blocks(html)[:SAMPLE_BLOCKS]]}, dtype=object)

    found = map_rows(pages.filter(F.col("page_id").isin(ids)).select("html"), first_blocks, "text string")
    return sorted(row.text for row in found.limit(sample_pages * SAMPLE_BLOCKS).collect())


def extract_text(pages: DataFrame, sample_pages: int = SAMPLE_PAGES) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every row: the article's blocks in page order,
    joined by spaces. Pages without an article, null or empty ones get an empty text."""
    texts = sample_texts(pages, sample_pages)
    model = pages.sparkSession.sparkContext.broadcast(fit_labeller(texts))

    def extract(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for begin in range(0, len(rows), 1000):
            pages_blocks = [page_blocks(html) for html in rows["html"].iloc[begin:begin + 1000]]
            chosen = model.value.label(page_inputs(pages_blocks))
            found += [" ".join(b.text for b, main in zip(blocks, mask) if main)
                      for blocks, mask in zip(pages_blocks, chosen)]
        return pd.DataFrame({"page_id": rows["page_id"], "url": rows["url"], "text": found,
                             "n_chars": np.array([len(t) for t in found], np.int64)})

    id_type = pages.schema["page_id"].dataType.simpleString()
    return map_rows(pages.select("page_id", "url", "html"), extract,
                    f"page_id {id_type}, url string, text string, n_chars long")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_text(read_table(spark, data_dir, "pages"))

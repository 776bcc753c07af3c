"""Main text of web pages by a recurrent block labeller.

A page becomes a sequence of text blocks. Each is a vector of its tag path, its hashed words
and its shape; a bidirectional LSTM reads the sequence both ways, so every block is judged in
the context of the whole page. The labelled blocks of the main text are then joined.
"""

from __future__ import annotations

import bisect
import functools
import random
import re
import zlib
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.frames import in_small_batches, names_kept, text_or_empty, without
from ledgerlake.llm.training_pages import make_page

# Elements whose text is never shown.
HIDDEN = {"head", "title", "script", "style", "template", "noscript", "iframe", "object", "svg", "textarea", "select"}
HIDDEN_TAG = re.compile(rf"<(/?)({'|'.join(sorted(HIDDEN - {'head', 'script', 'style'}))})(?![\w-])", re.IGNORECASE)
IN_HEAD = {"base", "basefont", "bgsound", "link", "meta", "noframes", "noscript", "script", "style", "template", "title"}
# Elements that end a hidden one whose end tag is missing.
ENDS_HIDDEN = set(
    "address article aside blockquote body center dd details div dl dt fieldset figure footer form h1 h2 h3 h4 h5 h6 "
    "header li main nav ol p pre section table ul".split()
)
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Elements inside a line of text; all others begin a block.
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark output q ruby rt rp s samp "
    "small span strike strong sub sup time tt u var wbr img".split()
)
PATH, WORDS, SHAPE = 192, 64, 5
WIDTH = PATH + WORDS + SHAPE
HIDDEN_UNITS = 20
CELLS_AT_ONCE = 30_000


@functools.lru_cache(maxsize=200_000)
def _bucket(name: str, size: int) -> int:
    return zlib.crc32(name.encode("utf-8", "replace")) % size


def block_vector(path: list[str], text: str, linked: float) -> np.ndarray:
    """Path names and words as hashed counts, then length, links, digits and sentence marks."""
    found = np.zeros(WIDTH, "float32")
    found[[_bucket(name, PATH) for name in path]] = 1
    words = text.split()
    if words:
        at = np.array([_bucket(word.lower(), WORDS) for word in words])
        # Limited, so that a word repeated all through a block doesn't outweigh its path.
        found[PATH : PATH + WORDS] = np.minimum(0.4, np.sqrt(np.bincount(at, minlength=WORDS) / len(words)))
    marks = sum(map(text.count, ".,;!?"))
    found[-SHAPE:] = np.log1p(len(words)) / 3, linked, marks / (len(words) + 1), text[-1:] in ".!?", 1
    return found


def unclosed(html: str) -> set[tuple[int, int]]:
    """Line (from 1) and column of each start tag of a hidden element that has no end tag."""
    starts: dict[str, list[int]] = {}
    for found in HIDDEN_TAG.finditer(html):
        own = starts.setdefault(found[2].lower(), [])
        if not found[1]:
            own.append(found.start())
        elif own:
            own.pop()
    places = [at for own in starts.values() for at in own]
    if not places:
        return set()
    lines = [0, *(found.end() for found in re.finditer("\n", html))]
    return {(line := bisect.bisect(lines, at), at - lines[line - 1]) for at in places}


class BlockParser(HTMLParser):
    """Splits a page into blocks (path names, text, share of linked text).

    End tags may be missing: a head ends with the first thing that can't stand in it, other
    hidden elements without an end tag reach up to the next block.
    """

    def __init__(self, html: str = ""):
        super().__init__(convert_charrefs=True)
        self.unclosed = unclosed(html)
        self.loose: int | None = None  # place in `open` of the first hidden element without an end tag
        self.open: list[tuple[str, list[str]]] = []
        self.hidden = self.links = 0
        self.blocks: list[tuple[list[str], str, float]] = []
        self._start_block()

    def _start_block(self) -> None:
        self.text: list[str] = []
        self.linked, self.path = 0, None

    def _end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.blocks.append((self.path, text, min(1.0, self.linked / len(text))))
        self._start_block()

    def handle_starttag(self, tag, attrs):
        if self.loose is not None and tag in ENDS_HIDDEN:
            self._close_from(self.loose)
        if self.hidden and (tag == "body" or self.open[-1][0] == "head" and tag not in IN_HEAD):
            self._close("head")
        if tag == "br":
            self.text.append(" ")
        elif tag not in INLINE and tag not in HIDDEN:
            self._end_block()
            if any(name == "p" for name, _ in self.open[-3:]):  # a block ends an open paragraph
                self._close("p")
        if tag in VOID:
            return
        given = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role"))
        names = [f".{part}" for part in re.findall(r"[A-Za-z]+", given.lower())]
        self.open.append((tag, [tag, *names]))
        self.hidden += tag in HIDDEN
        if self.loose is None and self.unclosed and self.getpos() in self.unclosed:
            self.loose = len(self.open) - 1
        self.links += tag == "a"

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self._close(tag)

    def handle_endtag(self, tag):
        if tag not in INLINE and tag not in HIDDEN:
            self._end_block()
        self._close(tag)

    def _close(self, tag: str) -> None:
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                self._close_from(at)
                return

    def _close_from(self, at: int) -> None:
        for name, _ in self.open[at:]:
            self.hidden -= name in HIDDEN
            self.links -= name == "a"
        del self.open[at:]
        if self.loose is not None and self.loose >= at:
            self.loose = None

    def handle_data(self, data):
        if self.hidden and self.open[-1][0] == "head" and not data.isspace():
            self._close("head")
        if self.hidden:
            return
        if self.path is None and not data.isspace():
            self.path = [name for _, names in self.open for name in names]
        self.text.append(data)
        if self.links:
            self.linked += len(data)


def split_blocks(html: str) -> list[tuple[list[str], str, float]]:
    parser = BlockParser(html)
    parser.feed(html)
    parser.close()
    parser._end_block()
    return parser.blocks


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class BlockLabeller:
    """A bidirectional LSTM with one output a block, in numpy."""

    def __init__(self, seed: int = 1):
        rng, h = np.random.default_rng(seed), HIDDEN_UNITS
        self.weights: dict[str, np.ndarray] = {"out": rng.normal(0, 0.3, 2 * h), "bias": np.zeros(1)}
        for way in ("on", "back"):
            self.weights[f"{way}.x"] = rng.normal(0, 0.15, (WIDTH, 4 * h))
            self.weights[f"{way}.h"] = rng.normal(0, 0.2, (h, 4 * h))
            self.weights[f"{way}.x"][-1, h : 2 * h] = 1.0  # remember at first
        self.weights = {name: w.astype("float32") for name, w in self.weights.items()}

    def _read(self, way: str, x: np.ndarray) -> tuple[np.ndarray, list]:
        """Hidden states of shape (steps, pages, units), and what training needs."""
        h, wh = HIDDEN_UNITS, self.weights[f"{way}.h"]
        inputs = x @ self.weights[f"{way}.x"]
        state = memory = np.zeros((x.shape[1], h), "float32")
        states, kept = np.empty((*x.shape[:2], h), "float32"), []
        for t in range(len(x)):
            z = inputs[t] + state @ wh
            gates, new = _sigmoid(z[:, : 3 * h]), np.tanh(z[:, 3 * h :])
            before, earlier = memory, state
            memory = gates[:, h : 2 * h] * memory + gates[:, :h] * new
            shown = np.tanh(memory)
            state = states[t] = gates[:, 2 * h :] * shown
            kept.append((gates, new, before, shown, earlier))
        return states, kept

    def _learn(self, way: str, x: np.ndarray, kept: list, slope: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients by going back through time; `slope` is the loss's by hidden state."""
        h, wh = HIDDEN_UNITS, self.weights[f"{way}.h"]
        dz, dwh = np.empty((*x.shape[:2], 4 * h), "float32"), np.zeros_like(wh)
        dstate = dmemory = np.zeros_like(slope[0])
        for t in range(len(x) - 1, -1, -1):
            gates, new, before, shown, earlier = kept[t]
            take, keep, show = gates[:, :h], gates[:, h : 2 * h], gates[:, 2 * h :]
            dstate = dstate + slope[t]
            dmemory = dmemory + dstate * show * (1 - shown**2)
            dgates = np.hstack([dmemory * new, dmemory * before, dstate * shown]) * gates * (1 - gates)
            dz[t] = np.hstack([dgates, dmemory * take * (1 - new**2)])
            dwh += earlier.T @ dz[t]
            dstate, dmemory = dz[t] @ wh.T, dmemory * keep
        return {f"{way}.h": dwh, f"{way}.x": x.reshape(-1, WIDTH).T @ dz.reshape(-1, 4 * h)}

    @staticmethod
    def _batch(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Padded pages, the same pages back to front, and the step each place has there."""
        sizes = np.array([len(page) for page in pages])
        x = np.zeros((sizes.max(), len(pages), WIDTH), "float32")
        back = np.zeros_like(x)
        for i, page in enumerate(pages):
            x[: len(page), i], back[: len(page), i] = page, page[::-1]
        return x, back, np.maximum(0, sizes - 1 - np.arange(sizes.max())[:, None])

    def logits(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """One number a block for each page, positive for the main text."""
        x, back, mirror = self._batch(pages)
        on, behind = self._read("on", x)[0], self._read("back", back)[0]
        behind = np.take_along_axis(behind, mirror[:, :, None], axis=0)
        scores = np.concatenate([on, behind], axis=2) @ self.weights["out"] + self.weights["bias"]
        return [scores[: len(page), i] for i, page in enumerate(pages)]

    def train(self, pages: list[np.ndarray], labels: list[np.ndarray], epochs: int = 10, rate: float = 0.01) -> None:
        """Fit by Adam on batches of pages of similar length."""
        order = sorted(range(len(pages)), key=lambda i: len(pages[i]))
        batches = [order[i : i + 32] for i in range(0, len(order), 32)]
        first = {name: np.zeros_like(w) for name, w in self.weights.items()}
        second, step, rng = {name: np.zeros_like(w) for name, w in self.weights.items()}, 0, random.Random(0)
        for epoch in range(epochs):
            rng.shuffle(batches)
            for rows in batches:
                x, back, mirror = self._batch([pages[i] for i in rows])
                (on, kept_on), (behind, kept_back) = self._read("on", x), self._read("back", back)
                both = np.concatenate([on, np.take_along_axis(behind, mirror[:, :, None], axis=0)], axis=2)
                error = _sigmoid(both @ self.weights["out"] + self.weights["bias"])
                for i, row in enumerate(rows):
                    error[: len(labels[row]), i] -= labels[row]
                    error[len(labels[row]) :, i] = 0
                error /= sum(len(labels[i]) for i in rows)
                slope = error[:, :, None] * self.weights["out"]
                slope_back = np.zeros_like(behind)
                for i, row in enumerate(rows):
                    n = len(labels[row])
                    slope_back[:n, i] = slope[:n, i, HIDDEN_UNITS:][::-1]
                gradients = self._learn("on", x, kept_on, slope[:, :, :HIDDEN_UNITS])
                gradients |= self._learn("back", back, kept_back, slope_back)
                gradients |= {"out": np.einsum("tp,tph->h", error, both), "bias": error.sum(keepdims=True)[0]}
                step += 1
                for name, g in gradients.items():
                    first[name] = 0.9 * first[name] + 0.1 * g
                    second[name] = 0.99 * second[name] + 0.01 * g * g
                    size = rate * 0.8**epoch * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
                    self.weights[name] = self.weights[name] - size * first[name] / (np.sqrt(second[name]) + 1e-8)


@functools.lru_cache(maxsize=1)
def trained_labeller(pages: int = 2_500, epochs: int = 10) -> BlockLabeller:
    """The labeller, fitted on made-up pages; always the same for the same arguments."""
    rng = random.Random(11)
    made = [make_page(rng) for _ in range(pages)]
    vectors = [np.array([block_vector(*block[:3]) for block in page]) for page in made]
    labeller = BlockLabeller()
    labeller.train(vectors, [np.array([block[3] for block in page], "float32") for page in made], epochs)
    return labeller


def main_texts(pages: list[str], labeller: BlockLabeller) -> list[str]:
    """Main text of each page: its blocks in page order, joined by one space."""
    blocks = [split_blocks(html) for html in pages]
    found = [""] * len(pages)
    order = sorted((i for i, own in enumerate(blocks) if own), key=lambda i: len(blocks[i]))
    while order:
        # Pages of similar length together; a very long page goes by itself.
        take = max(1, CELLS_AT_ONCE // len(blocks[order[0]]))
        while take > 1 and take * len(blocks[order[min(take, len(order)) - 1]]) > CELLS_AT_ONCE:
            take //= 2
        now, order = order[:take], order[take:]
        vectors = [np.array([block_vector(*block) for block in blocks[i]]) for i in now]
        for i, scores in zip(now, labeller.logits(vectors)):
            found[i] = " ".join(text for (_, text, _), score in zip(blocks[i], scores) if score > 0)
    return found


@names_kept
def extract_text(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """Add ``text``, the main text of each page, and ``n_chars``, its code points.

    Null and empty pages, and pages without main text, give an empty text. Character
    references are decoded and white space inside a block becomes one space. Earlier columns
    of these names are replaced, all rows stay.
    """
    weights = in_small_batches(pages).sparkSession.sparkContext.broadcast(trained_labeller().weights)

    @F.arrow_udf("string")
    def extract(html: pa.Array) -> pa.Array:
        labeller = BlockLabeller()
        labeller.weights = weights.value
        return pa.array(main_texts(html.to_pylist(), labeller), pa.string())

    html = text_or_empty(html_column)
    kept = without(pages.withColumn("_html", html), "text", "n_chars").withColumn("text", extract("_html")).drop("_html")
    return kept.withColumn("n_chars", F.char_length("text").cast("long"))

"""The main text of web pages, found by a recurrent network that labels every block.

A bidirectional LSTM reads a page's blocks in order, each as hashed words of its tag
path and of its text, and decides for each block whether it belongs to the article.
So a short line counts as text amid paragraphs and as a menu amid links. The network
is small and trained in seconds on sample pages, the same way each time.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable
from functools import lru_cache
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shoptally.llm.batches import small_parts
from shoptally.llm.page_blocks import Block, page_blocks
from shoptally.llm.page_samples import sample_pages

PATH_BINS, WORD_BINS = 256, 256
MEASURES = 8
HIDDEN = 20  # cells in each direction
TRAINING_PAGES, EPOCHS, PAGES_A_STEP, RATE = 1500, 8, 25, 0.01
BLOCKS_AT_ONCE = 20_000
_SIGNS = re.compile("[|©»›·]")


class _Bins(dict):
    """The bin of each word, looked up once; forgotten when there are very many."""

    def __missing__(self, word: str) -> int:
        if len(self) > 500_000:
            self.clear()
        self[word] = found = crc32(word.encode("utf-8", "replace")) % WORD_BINS
        return found


_word_bins = _Bins()


def _path_bin(word: str) -> int:
    return crc32(word.encode("utf-8", "replace")) % PATH_BINS


@lru_cache(maxsize=10_000)
def _path_vector(path: tuple[tuple[str, ...], ...]) -> np.ndarray:
    """Hashed words of the open elements, their beginnings too, so that related names meet."""
    out = np.zeros(PATH_BINS, np.float32)
    for element in path:
        for word in element:
            out[_path_bin(word)] = 1
            if len(word) > 4:
                out[_path_bin(word[:4] + "*")] = 1
    if path:
        out[_path_bin(path[-1][0] + "!")] = 1
    return out


def block_vectors(blocks: list[Block], start: int = 0, total: int | None = None) -> np.ndarray:
    """A row of inputs for each block; ``start`` and ``total`` place them on a longer page."""
    words = [block.text.lower().split(" ") for block in blocks]
    sizes = np.array([len(w) for w in words])
    bins = np.fromiter(map(_word_bins.__getitem__, chain.from_iterable(words)), np.int64, sizes.sum())
    counts = np.bincount(np.repeat(np.arange(len(blocks)) * WORD_BINS, sizes) + bins, minlength=len(blocks) * WORD_BINS)
    counts = counts.reshape(len(blocks), WORD_BINS)
    measures = [(1, math.log1p(n) / 4, b.linked / len(b.text), b.text[-1] in ".!?:\"'»”", b.text.count(".") / n,
                 len(_SIGNS.findall(b.text)) / n, (start + i) / (total or len(blocks)), n == 1)
                for i, (b, n) in enumerate(zip(blocks, sizes.tolist()))]
    return np.hstack([[_path_vector(b.path) for b in blocks], counts / np.sqrt((counts**2).sum(1, keepdims=True)),
                      measures]).astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _lstm(inputs: np.ndarray, recurrent: np.ndarray, keep: list | None = None) -> np.ndarray:
    """Outputs (step, page, cell) of an LSTM over projected inputs (step, page, 4 x cell)."""
    steps, pages, _ = inputs.shape
    cells = recurrent.shape[0]
    h, c = np.zeros((pages, cells), np.float32), np.zeros((pages, cells), np.float32)
    out = np.empty((steps, pages, cells), np.float32)
    for t in range(steps):
        gates = inputs[t] + h @ recurrent
        opened = _sigmoid(gates[:, : 3 * cells])
        new = np.tanh(gates[:, 3 * cells :])
        before = c
        c = opened[:, :cells] * before + opened[:, cells : 2 * cells] * new
        squashed = np.tanh(c)
        if keep is not None:
            keep.append((opened, new, before, squashed, h))
        h = opened[:, 2 * cells :] * squashed
        out[t] = h
    return out


def _lstm_gradient(kept: list, recurrent: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the projected inputs and of the recurrent weights."""
    steps, pages, cells = wanted.shape
    inputs, weights = np.empty((steps, pages, 4 * cells), np.float32), np.zeros_like(recurrent)
    dh, dc = np.zeros((pages, cells), np.float32), np.zeros((pages, cells), np.float32)
    for t in reversed(range(steps)):
        opened, new, before, squashed, h = kept[t]
        forget, enter, leave = opened[:, :cells], opened[:, cells : 2 * cells], opened[:, 2 * cells :]
        dh = dh + wanted[t]
        dc = dc + dh * leave * (1 - squashed**2)
        slopes = opened * (1 - opened)
        gates = np.hstack([dc * before, dc * new, dh * squashed]) * slopes
        gates = np.hstack([gates, dc * enter * (1 - new**2)])
        inputs[t] = gates
        weights += h.T @ gates
        dh, dc = gates @ recurrent.T, dc * forget
    return inputs, weights


def _backwards(lengths: np.ndarray, steps: int) -> np.ndarray:
    """For each step and page, the step that takes its place when the page is read from its end."""
    at = np.arange(steps)[:, None]
    return np.where(at < lengths, lengths - 1 - at, at)


class BlockLabeller:
    """Weights of the network: inputs to both directions, each direction's own, and the output."""

    def __init__(self, seed: int = 1):
        rng = np.random.default_rng(seed)
        width = PATH_BINS + WORD_BINS + MEASURES

        def small(*shape):
            return (rng.standard_normal(shape) * 0.1).astype(np.float32)

        self.weights = {"inputs": small(width, 8 * HIDDEN), "forth": small(HIDDEN, 4 * HIDDEN), "back": small(HIDDEN, 4 * HIDDEN),
                        "output": small(2 * HIDDEN), "offset": np.zeros(1, np.float32)}

    def project(self, vectors: np.ndarray) -> np.ndarray:
        return vectors @ self.weights["inputs"]

    def scores(self, pages: list[np.ndarray], keep: dict | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Scores (step, page), above 0 for blocks of the article, and the pages' lengths."""
        lengths = np.array([len(p) for p in pages])
        inputs = np.zeros((lengths.max(), len(pages), 8 * HIDDEN), np.float32)
        for i, page in enumerate(pages):
            inputs[: len(page), i] = page
        turned = _backwards(lengths, len(inputs))[:, :, None]
        forth, back = ([], []) if keep is not None else (None, None)
        ahead = _lstm(inputs[:, :, : 4 * HIDDEN], self.weights["forth"], forth)
        behind = np.take_along_axis(_lstm(np.take_along_axis(inputs[:, :, 4 * HIDDEN :], turned, 0), self.weights["back"], back), turned, 0)
        states = np.concatenate([ahead, behind], 2)
        if keep is not None:
            keep.update(forth=forth, back=back, states=states, turned=turned)
        return states @ self.weights["output"] + self.weights["offset"], lengths

    def gradients(self, vectors: list[np.ndarray], labels: list[np.ndarray]) -> dict[str, np.ndarray]:
        """Of the cross-entropy, summed over the blocks of the pages and divided by their number."""
        kept: dict = {}
        scores, lengths = self.scores([self.project(v) for v in vectors], kept)
        wrong = np.zeros_like(scores)
        for i, (label, n) in enumerate(zip(labels, lengths)):
            wrong[:n, i] = _sigmoid(scores[:n, i]) - label
        wrong /= lengths.sum()
        states = wrong[:, :, None] * self.weights["output"]
        ahead, forth = _lstm_gradient(kept["forth"], self.weights["forth"], states[:, :, :HIDDEN])
        behind, back = _lstm_gradient(kept["back"], self.weights["back"], np.take_along_axis(states[:, :, HIDDEN:], kept["turned"], 0))
        inputs = np.concatenate([ahead, np.take_along_axis(behind, kept["turned"], 0)], 2)
        return {"inputs": sum(v.T @ inputs[: len(v), i] for i, v in enumerate(vectors)), "forth": forth, "back": back,
                "output": np.einsum("tp,tpc->c", wrong, kept["states"]), "offset": wrong.sum(keepdims=True)[0]}

    def fit(self, pages: list[tuple[np.ndarray, np.ndarray]], epochs: int = EPOCHS, seed: int = 2) -> None:
        """Adam over the pages in random order, with a falling rate."""
        rng = np.random.default_rng(seed)
        means = {k: np.zeros_like(w) for k, w in self.weights.items()}
        squares = {k: np.zeros_like(w) for k, w in self.weights.items()}
        steps, all_steps = 0, epochs * -(-len(pages) // PAGES_A_STEP)
        for _ in range(epochs):
            order = rng.permutation(len(pages))
            for start in range(0, len(pages), PAGES_A_STEP):
                some = [pages[i] for i in order[start : start + PAGES_A_STEP]]
                steps += 1
                for k, g in self.gradients([v for v, _ in some], [y for _, y in some]).items():
                    means[k] += 0.1 * (g - means[k])
                    squares[k] += 0.01 * (g * g - squares[k])
                    move = means[k] / (1 - 0.9**steps) / (np.sqrt(squares[k] / (1 - 0.99**steps)) + 1e-8)
                    self.weights[k] -= RATE * (1 - 0.95 * steps / all_steps) * move

    def label(self, pages: list[list[Block]]) -> list[np.ndarray]:
        """For each page, which of its blocks belong to the article."""
        out: list[np.ndarray] = [np.zeros(0, bool)] * len(pages)
        group: list[int] = []

        def finish():
            scores, lengths = self.scores([inputs[i] for i in group])
            for at, i in enumerate(group):
                out[i] = scores[: lengths[at], at] > 0
                del inputs[i]
            group.clear()

        inputs: dict[int, np.ndarray] = {}
        for i in sorted((i for i, p in enumerate(pages) if p), key=lambda i: len(pages[i])):
            if group and len(pages[i]) * (len(group) + 1) > BLOCKS_AT_ONCE:
                finish()
            page = pages[i]
            inputs[i] = np.concatenate([self.project(block_vectors(page[at : at + BLOCKS_AT_ONCE], at, len(page)))
                                        for at in range(0, len(page), BLOCKS_AT_ONCE)])
            group.append(i)
        if group:
            finish()
        return out


def labelled(pages: Iterable[tuple[str, list[tuple[str, bool]]]]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Inputs and labels of sample pages; a block of several texts is the article's if its first one is."""
    out = []
    for page, texts in pages:
        blocks, left = page_blocks(page), iter(texts)
        labels = []
        for block in blocks:
            text, label = next(left)
            size = len(text)
            while size < len(block.text):
                size += 1 + len(next(left)[0])
            labels.append(label)
        out.append((block_vectors(blocks), np.array(labels, np.float32)))
    return out


@lru_cache(maxsize=1)
def trained_labeller() -> BlockLabeller:
    labeller = BlockLabeller()
    labeller.fit(labelled(sample_pages(TRAINING_PAGES, seed=7)))
    return labeller


def main_texts(pages: DataFrame) -> DataFrame:
    """One row per page: page_id, url, text and n_chars.

    ``text`` holds the article's blocks in page order, a line each, without menus,
    headers, footers, sidebars, notices, adverts, forms and comments. It is empty for
    a null or empty page and for one without an article. Pages are independent, so
    repeated rows and rows without page_id are treated like any other.
    """
    model = pages.sparkSession.sparkContext.broadcast(trained_labeller().weights)

    def run(batches):
        labeller = BlockLabeller()
        labeller.weights = model.value
        for batch in small_parts(batches):
            blocks = [page_blocks(page) for page in batch.column(2).to_pylist()]
            texts = ["\n".join(b.text for b, main in zip(page, labels) if main) for page, labels in zip(blocks, labeller.label(blocks))]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(texts, pa.string()),
                                   pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(run, "page_id long, url string, text string, n_chars long")

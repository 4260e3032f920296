"""Main text of web pages, found by a graphical model on the tree of their elements.

Every block element is part of the main text or not. Its own look speaks for one or the other (its tag, how much text it holds, how
much of that is links), and so does its parent: potentials on each pair of parent and child say how likely
the two belong together. Messages passed up the tree and down again (sum-product) give each element's exact
probability. The potentials are learned by gradient ascent on the likelihood of labelled pages.

Labelled pages are those whose author marked the main text with an ``article`` or ``main`` element. Each is learned three times: as
it is; without any marks, for pages that have none; and with its main text put under an element
that announces something else, as reader comments are, where the same text is not the main text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syncledger.llm.columns import packed, text_or_empty
from syncledger.llm.page_elements import Page
from syncledger.llm.text_arrays import slices

TRAINING_PAGES = 300  # about as many labelled pages are sampled
TRAINING_BYTES = 50_000  # longer pages are not trained on
STEPS, RATE, DECAY = 300, 0.3, 2e-5

PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre figcaption".split())
FEATURES = 13


def _by_depth(depth: np.ndarray) -> list[np.ndarray]:
    return np.split(np.argsort(depth, kind="stable"), np.cumsum(np.bincount(depth))[:-1]) if len(depth) else []


class Forest:
    """The trees of several pages as flat arrays, with elements listed by depth for passing messages."""

    def __init__(self, pages: list[Page]):
        sizes = [len(p.tag) for p in pages]
        first = np.repeat(np.cumsum(sizes) - sizes, sizes).astype(np.int64)
        flat = lambda name: np.array([x for p in pages for x in getattr(p, name)], np.int64)
        parent = flat("parent")
        self.parent = np.where(parent < 0, -1, parent + first)
        self.mark = flat("mark")
        chars, links, sentences = flat("chars"), flat("link_chars"), flat("sentences")
        tags = [t for p in pages for t in p.tag]
        child = self.parent >= 0
        paragraphs = np.bincount(self.parent[child & (sentences > 0)], minlength=len(tags))
        self.look = np.stack([
            np.ones(len(tags)), self.mark == 1, self.mark == 2, [t in PARAGRAPHS for t in tags],
            chars == 0, (chars > 0) & (chars < 30), (chars >= 30) & (chars < 120), chars >= 120, 2 * links > chars,
            sentences == 1, sentences > 1, paragraphs > 0, paragraphs > 1], 1).astype(float)
        depth = np.zeros(len(tags), np.int64)
        for i, p in enumerate(self.parent.tolist()):
            if p >= 0:
                depth[i] = depth[p] + 1
        self.levels = _by_depth(depth)

    def marginals(self, look_weights: np.ndarray, pair: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of both labels for each element, and of all four pairs of labels for it and its parent.

        ``pair[mark, parent's label, label]`` holds the log potentials of parents and children.
        """
        up = np.zeros((len(self.parent), 2))
        up[:, 1] = self.look @ look_weights
        to_parent = np.zeros_like(up)
        for level in reversed(self.levels[1:]):
            to_parent[level] = np.logaddexp.reduce(pair[self.mark[level]] + up[level][:, None, :], axis=2)
            np.add.at(up, self.parent[level], to_parent[level])
        both = up.copy()
        joint = np.zeros((len(up), 2, 2))
        for level in self.levels[1:]:
            rest = both[self.parent[level]] - to_parent[level]
            joint[level] = pair[self.mark[level]] + rest[:, :, None] + up[level][:, None, :]
            both[level] = np.logaddexp.reduce(joint[level], axis=1)
        normal = lambda x, axes: np.exp(x - np.logaddexp.reduce(x, axis=axes, keepdims=True))
        return normal(both, 1), normal(joint.reshape(-1, 4), 1).reshape(-1, 2, 2)


def _main_text_labels(forest: Forest) -> np.ndarray:
    """1 for marked main elements and all below them, except what lies in an element marked as something else."""
    label = np.zeros(len(forest.parent), np.int64)
    for level in forest.levels:
        above = np.where(forest.parent[level] >= 0, label[forest.parent[level]], 0)
        label[level] = np.where(forest.mark[level] == 0, above, forest.mark[level] == 1)
    return label


def _altered(forest: Forest, mark: np.ndarray, parent: np.ndarray | None = None) -> Forest:
    """The same elements with other marks or parents."""
    other = Forest([])
    other.parent, other.levels, other.mark, other.look = forest.parent, forest.levels, mark, forest.look.copy()
    other.look[:, 1], other.look[:, 2] = mark == 1, mark == 2
    if parent is not None:
        depth, above = np.zeros(len(parent), np.int64), parent
        while (above >= 0).any():
            depth += above >= 0
            above = np.where(above >= 0, parent[above], -1)
        other.parent, other.levels = parent, _by_depth(depth)
    return other


def _lessons(forest: Forest) -> list[tuple[Forest, np.ndarray]]:
    label = _main_text_labels(forest)
    page = np.cumsum(forest.parent < 0) - 1
    main = np.flatnonzero((forest.mark == 1) & (label[forest.parent] == 0))
    main_of = np.full(page[-1] + 1, -1)
    main_of[page[main]] = main
    # What lies beside the main text and holds none of it moves into it.
    aside = (forest.mark == 2) & (label[forest.parent] == 0)
    parent = np.where(aside, main_of[page], forest.parent)
    return [(forest, label), (_altered(forest, np.zeros_like(label)), label), (_altered(forest, forest.mark, parent), label),
            (_altered(forest, np.where(forest.mark == 1, 2, forest.mark)), np.zeros_like(label))]


def train(pages: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Weights of an element's look and the pair potentials, learned from pages with a marked main text."""
    forest = Forest([p for p in map(Page, pages) if 1 in p.mark])
    # Without labelled pages the model starts, and stays, with marks that hold for all that is below them.
    weights, pair = np.zeros(FEATURES), np.zeros((3, 2, 2))
    weights[[0, 1, 2, 7]] = -1, 4, -4, 1
    pair[:, 0, 0] = pair[:, 1, 1] = 1.5
    if not len(forest.parent):
        return weights, pair
    lessons = _lessons(forest)
    child = np.flatnonzero(forest.parent >= 0)
    moments = [np.zeros(FEATURES), np.zeros((3, 2, 2))]
    for _ in range(STEPS):
        slopes = [-DECAY * len(child) * weights, -DECAY * len(child) * pair]
        for trees, truth in lessons:
            single, joint = trees.marginals(weights, pair)
            slopes[0] += trees.look.T @ (truth - single[:, 1])
            seen = np.zeros_like(joint)  # the first element of every page has no parent, in every lesson
            seen[child, truth[trees.parent[child]], truth[child]] = 1
            np.add.at(slopes[1], trees.mark[child], seen[child] - joint[child])
        for value, slope, moment in zip((weights, pair), slopes, moments):
            moment += slope**2
            value += RATE * slope / np.sqrt(moment + 1e-9)
    return weights, pair


def training_pages(pages: DataFrame) -> list[str]:
    """About ``TRAINING_PAGES`` whole pages with a marked main text, chosen by a hash of their html."""
    labelled = packed(pages).select(F.col("row.html").alias("html")).filter(
        F.col("html").rlike("(?i)<(article|main)[\\s>]") & (F.octet_length("html") <= TRAINING_BYTES))
    share = TRAINING_PAGES / max(labelled.count(), TRAINING_PAGES)
    chosen = labelled.filter(F.pmod(F.xxhash64("html"), F.lit(1 << 30)) < int(share * (1 << 30))).distinct()
    return sorted(r.html for r in chosen.limit(2 * TRAINING_PAGES).collect())


def extract(pages: DataFrame, model: tuple[np.ndarray, np.ndarray] | None = None) -> DataFrame:
    """page_id, url and text of every page: the blocks of its main text, joined by an empty line.

    Character references are decoded, and white space within a block becomes one blank. A NULL or empty page, and one without main text,
    has an empty text. Rows repeated whole are extracted alike; an empty table gives no rows.
    """
    weights, pair = model or train(training_pages(pages))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "html", 1 << 20):
                read = [Page(html) for html in part.column("html").to_pylist()]
                main = Forest(read).marginals(weights, pair)[0][:, 1] >= 0.5
                texts, start = [], 0
                for page in read:
                    texts.append("\n\n".join(text for node, text in page.blocks if main[start + node]))
                    start += len(page.tag)
                yield part.drop_columns(["html"]).append_column("text", pa.array(texts, pa.string()))

    rows = packed(pages).select("row.page_id", "row.url", text_or_empty("row.html").alias("html"))
    return rows.mapInArrow(run, rows.withColumn("text", F.col("html")).drop("html").schema)

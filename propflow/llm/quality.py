"""Score text quality with a generalised additive model with pairwise interactions.

Every feature has a lookup table over its bins, and so has every chosen pair
of features. Training visits the features in turns and adds a shallow tree,
fitted to what the model still gets wrong, to the table of each. A score is
the sum of one entry from each table, as a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propflow.llm.words import NOT_SPACE, find_words, hash_words, slices, text_buffer

SLICE_BYTES = 2 << 20
BINS, PAIR_BINS, PAIRS = 32, 8, 10
ROUNDS, RATE, LEAF_WEIGHT = 120, 0.2, 5.0

_BYTES = np.arange(256)
_KINDS = {
    "upper": (_BYTES >= 0x41) & (_BYTES <= 0x5A),
    "lower": (_BYTES >= 0x61) & (_BYTES <= 0x7A),
    "digit": (_BYTES >= 0x30) & (_BYTES <= 0x39),
    "stop": np.isin(_BYTES, list(b".,;:?\"'()-")),
    "shout": _BYTES == ord("!"),
    "symbol": np.isin(_BYTES, list(b"#$%&*+/<=>@[\\]^_`{|}~")),
    "newline": _BYTES == 0x0A,
    "wide": _BYTES >= 0x80,
}
FEATURES = ("bytes", *_KINDS, "word_length", "long_word", "distinct_words", "repeated_word", "words_per_line")


def features(column: pa.Array) -> np.ndarray:
    """One row of FEATURES for each text, over the whole text."""
    data, offsets = text_buffer(column)
    size = np.diff(offsets)
    starts, ends, bounds = find_words(data, offsets, NOT_SPACE)
    words = np.diff(bounds)
    per = lambda total, by: total / np.maximum(by, 1)
    sums = lambda values, at: np.diff(np.r_[0, np.cumsum(values)][at])
    out = [np.log1p(size)]
    kinds = {name: sums(table[data], offsets) for name, table in _KINDS.items()}
    out += [per(n, size) for n in kinds.values()]
    h, length, rows = hash_words(data, starts, ends), ends - starts, np.repeat(np.arange(len(size)), words)
    out += [per(sums(length, bounds), words), per(sums(length > 20, bounds), words)]
    order = np.lexsort((h, rows))
    new = np.r_[True, (h[order][1:] != h[order][:-1]) | (rows[order][1:] != rows[order][:-1])][:len(h)]
    out.append(per(np.bincount(rows[order][new], minlength=len(size)), np.sqrt(words * np.maximum(words, 1))))
    again = np.r_[False, (h[1:] == h[:-1]) & (rows[1:] == rows[:-1])][:len(h)]
    out += [per(sums(again, bounds), words), np.log1p(per(words, kinds["newline"] + 1))]
    return np.column_stack(out)


@dataclass
class QualityModel:
    """Bin edges and score tables; ``pairs`` maps two features to a table over their coarse bins."""

    edges: list[np.ndarray] = field(default_factory=list)
    coarse: list[np.ndarray] = field(default_factory=list)
    base: float = 0.0
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def score(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.base)
        for column, edges, table in zip(x.T, self.edges, self.tables):
            total += table[np.searchsorted(edges, column, side="right")]
        for (a, b), table in self.pairs.items():
            total += table[np.searchsorted(self.coarse[a], x[:, a], side="right"), np.searchsorted(self.coarse[b], x[:, b], side="right")]
        return 1 / (1 + np.exp(-total))


def _leaf(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    return g / (h + LEAF_WEIGHT)


def _two_splits(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    """A tree of up to three leaves over a line of bins, as one value for each bin."""
    n, out, cuts = len(g), None, [0, len(g)]
    for _ in range(2):
        best = (1e-9, None)
        for lo, hi in zip(cuts, cuts[1:]):
            if hi - lo > 1:
                left_g, left_h = np.cumsum(g[lo:hi])[:-1], np.cumsum(h[lo:hi])[:-1]
                all_g, all_h = g[lo:hi].sum(), h[lo:hi].sum()
                gain = left_g * _leaf(left_g, left_h) + (all_g - left_g) * _leaf(all_g - left_g, all_h - left_h) - all_g * _leaf(all_g, all_h)
                if gain.max() > best[0]:
                    best = (gain.max(), lo + int(gain.argmax()) + 1)
        if best[1] is None:
            break
        cuts = sorted([*cuts, best[1]])
    out = np.zeros(n)
    for lo, hi in zip(cuts, cuts[1:]):
        out[lo:hi] = _leaf(g[lo:hi].sum(), h[lo:hi].sum())
    return out


def _quadrants(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
    """The best cross of one cut in each direction over a grid of bins: its gain and its values."""
    cg, ch = g.cumsum(0).cumsum(1), h.cumsum(0).cumsum(1)
    gain, parts = 0, []
    for top in (True, False):
        for left in (True, False):
            part = []
            for c in (cg, ch):
                row, col, here = np.broadcast_to(c[:, -1:], c.shape), np.broadcast_to(c[-1:], c.shape), c
                part.append(here if top and left else row - here if top else col - here if left else c[-1, -1] - row - col + here)
            parts.append(_leaf(*part))
            gain = gain + part[0] * parts[-1]
    gain = gain[:-1, :-1]
    if not gain.size:
        return 0.0, np.zeros_like(g)
    i, j = np.unravel_index(gain.argmax(), gain.shape)
    values = np.empty_like(g)
    values[:i + 1, :j + 1], values[:i + 1, j + 1:], values[i + 1:, :j + 1], values[i + 1:, j + 1:] = (p[i, j] for p in parts)
    return float(gain[i, j]), values


def fit(x: np.ndarray, y: np.ndarray) -> QualityModel:
    """Learn from feature rows and labels (0 or 1). With one label only, every score is its share."""
    share = (y.sum() + 1) / (len(y) + 2)
    model = QualityModel(base=float(np.log(share / (1 - share))))
    if not 0 < y.sum() < len(y):
        return model
    cut = lambda column, n: np.unique(np.quantile(column, np.linspace(0, 1, n + 1)[1:-1]))
    model.edges, model.coarse = [cut(c, BINS) for c in x.T], [cut(c, PAIR_BINS) for c in x.T]
    model.tables = [np.zeros(len(e) + 1) for e in model.edges]
    bins = [np.searchsorted(e, c, side="right") for e, c in zip(model.edges, x.T)]
    rough = [np.searchsorted(e, c, side="right") for e, c in zip(model.coarse, x.T)]
    total = np.full(len(y), model.base)

    def slopes(at: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return np.bincount(at, y - p, n), np.bincount(at, p * (1 - p), n)

    for _ in range(ROUNDS):
        for table, at in zip(model.tables, bins):
            step = RATE * _two_splits(*slopes(at, len(table)))
            table += step
            total += step[at]
    grids = {}
    for a, b in combinations(range(x.shape[1]), 2):
        shape = (len(model.coarse[a]) + 1, len(model.coarse[b]) + 1)
        at = rough[a] * shape[1] + rough[b]
        grids[a, b] = (_quadrants(*(s.reshape(shape) for s in slopes(at, shape[0] * shape[1])))[0], at, shape)
    chosen = sorted(grids, key=lambda k: -grids[k][0])[:PAIRS]
    model.pairs = {k: np.zeros(grids[k][2]) for k in chosen}
    for _ in range(ROUNDS // 2):
        for k in chosen:
            _, at, shape = grids[k]
            step = RATE * _quadrants(*(s.reshape(shape) for s in slopes(at, shape[0] * shape[1])))[1]
            model.pairs[k] += step
            total += step.ravel()[at]
    return model


def train(docs: DataFrame, labels: DataFrame, most_rows: int = 40_000) -> QualityModel:
    """Learn ``quality`` of ``labels`` (doc_id, quality) from the texts of ``docs``.

    At most about ``most_rows`` labelled documents are used, picked by a hash of
    their id; the driver sees one row of features for each. Rows with a null id
    or quality are left out.
    """
    labels = labels.select("doc_id", F.col("quality").cast("int").alias("quality")).dropna()
    share = min(1.0, most_rows / max(1, labels.count()))
    picked = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", SLICE_BYTES):
            x = features(part.column("text"))
            yield pa.RecordBatch.from_arrays([pa.array(list(x), pa.list_(pa.float64())), part.column("quality")], names=["x", "quality"])

    got = (docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "quality")
           .mapInArrow(rows, "x array<double>, quality int").toPandas())
    x = np.array(got["x"].tolist()).reshape(-1, len(FEATURES))
    order = np.lexsort(x.T)  # the order in which rows arrive does not matter
    return fit(x[order], got["quality"].to_numpy(float)[order])


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, score): how likely each whole text is of good quality, from 0 to 1.

    A null text counts as empty and gets a score too. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", SLICE_BYTES):
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(shared.value.score(features(part.column("text"))))],
                                             names=["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double")


def keep_good(docs: DataFrame, model: QualityModel, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores at least ``threshold``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", SLICE_BYTES):
            yield part.filter(pa.array(shared.value.score(features(part.column("text"))) >= threshold))

    return docs.mapInArrow(run, docs.schema)

"""Tell the language of a text: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propflow.llm.words import slices, text_buffer

ORDERS = (1, 2, 3)
BUCKET_BITS = 15
BUCKETS = 1 << BUCKET_BITS
SLICE_BYTES = 2 << 20
UNDETERMINED = "und"


@dataclass
class LanguageModel:
    """Log probabilities: one row for each language, one column for each n-gram bucket."""

    languages: list[str]
    prior: np.ndarray
    grams: np.ndarray


@cache
def _letters() -> np.ndarray:
    """For each code point its lower-case letter, or a space for all that are no letters."""
    out = np.full(0x110000, 0x20, np.uint32)
    for code in range(0x110000):
        c = chr(code)
        if c.isalpha():
            low = c.lower()
            out[code] = ord(low) if len(low) == 1 else code
    return out


def _valid_text(docs: DataFrame) -> Column:
    """The texts with malformed UTF-8, which Spark reads from files unchecked, replaced by U+FFFD."""
    return F.make_valid_utf8(docs["text"].cast("string")).alias("text")


def grams_of(column: pa.Array) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Buckets of the n-grams that begin at each character (one array for each order), the texts' bounds, and their letters.

    An n-gram that would run over the end of its text is filled up with blanks.
    """
    data, offsets = text_buffer(column)
    codes = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    begins = np.r_[0, np.cumsum((data & 0xC0) != 0x80)][offsets]
    letters = _letters()[codes]
    out, h = [], np.zeros(len(letters), np.uint64)
    left = np.repeat(begins[1:], np.diff(begins)) - np.arange(len(letters))
    for order in range(1, max(ORDERS) + 1):
        shifted = np.full(len(letters), 0x20, np.uint64)
        shifted[:len(letters) - order + 1] = letters[order - 1:]
        shifted[left < order] = 0x20
        h = (h + shifted + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        if order in ORDERS:
            out.append((h >> np.uint64(64 - BUCKET_BITS)).astype(np.int64))
    return out, begins, np.diff(np.r_[0, np.cumsum(letters != 0x20)][begins])


def train(docs: DataFrame) -> LanguageModel:
    """Learn from every row of (text, lang) whose lang is not null.

    Executors count n-grams for each language; the driver gets at most
    ``BUCKETS`` sums for each language, however large the corpus is.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for part in slices(batches, "text", SLICE_BYTES):
            grams, begins, _ = grams_of(part.column("text"))
            langs = np.array(part.column("lang").to_pylist(), object)
            for lang in set(langs):
                own = np.repeat(langs == lang, np.diff(begins))
                total = sums.setdefault(lang, np.zeros(BUCKETS + 1, np.int64))
                for g in grams:
                    total[:BUCKETS] += np.bincount(g[own], minlength=BUCKETS)
                total[BUCKETS] += (langs == lang).sum()  # the last one counts documents
        for lang, total in sums.items():
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at), pa.string()), pa.array(at.astype(np.int32)), pa.array(total[at])],
                                             names=["lang", "bucket", "n"])

    rows = (docs.where("lang is not null").select(_valid_text(docs), "lang").mapInArrow(count, "lang string, bucket int, n long")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(rows["lang"].unique())
    counts = np.zeros((len(languages), BUCKETS + 1))
    counts[np.searchsorted(languages, rows["lang"]) if len(languages) else [], rows["bucket"]] = rows["n"]
    grams = counts[:, :BUCKETS] + 0.5
    return LanguageModel(languages, np.log(counts[:, BUCKETS] / max(1, counts[:, BUCKETS].sum())),
                         np.log(grams / grams.sum(axis=1, keepdims=True)).astype(np.float32))


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score): the likeliest language of each whole text and its posterior probability.

    A null text, or one without any letter, is ``und`` with score 0, as is
    every text if nothing was learned. Of languages that are equally likely the
    first by name is taken. Repeated rows are judged each for itself. Only
    ``doc_id`` and ``text`` are read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        names = np.array([*m.languages, UNDETERMINED], object)
        for part in slices(batches, "text", SLICE_BYTES):
            grams, begins, letters = grams_of(part.column("text"))
            known = (letters > 0) & bool(m.languages)
            best, sure = np.full(len(letters), len(m.languages)), np.zeros(len(letters))
            if known.any():
                some = begins[:-1][known]  # texts between these are empty or have no letters
                likely = np.empty((len(m.languages), len(some)))
                for i, row in enumerate(m.grams):
                    each = sum(row[g] for g in grams).astype(np.float64)
                    each[np.repeat(~known, np.diff(begins))] = 0
                    likely[i] = m.prior[i] + np.add.reduceat(each, some)
                likely -= likely.max(axis=0)
                best[known] = likely.argmax(axis=0)
                sure[known] = 1 / np.exp(likely).sum(axis=0)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(names[best], pa.string()), pa.array(sure)],
                                             names=["doc_id", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", _valid_text(docs)).mapInArrow(score, f"doc_id {kind}, lang_pred string, score double")

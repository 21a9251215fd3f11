"""Rank all documents for each of many search texts, by their words.

A document is a vector that says how much each search word counts in it, and a
score is an inner product. Exact best documents are found without scoring all:

1. Documents are ordered by the length of their vector and cut into buckets. No
   score exceeds the product of two lengths (Cauchy-Schwarz), so buckets that
   are too short for the best scores found so far are left out.
2. Inside the others, the words that can add most are counted first. A document
   drops out as soon as the most that its remaining words can add is too little.
3. What is left is scored in integers.

Each partition keeps its own best documents and sends only these on.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from propflow.llm.components import stored
from propflow.llm.words import LETTERS, find_words, hash_words, lower_ascii, slices, text_buffer

#: Text of documents whose vectors are searched together.
SEGMENT_BYTES = 16 << 20
#: Text of search items that are looked for in one pass over the documents.
BLOCK_BYTES = 1 << 20
BUCKET = 128
#: Merges of best lists are spread over so many groups for each item first.
FIRST_MERGES = 32
SEGMENTS = "documents long, words long, doc_ids array<long>, sizes array<long>, bounds array<long>, terms array<int>, times array<int>"


class Items(NamedTuple):
    """``terms``: hashes of all words of the items, ascending; ``words`` and ``repeats``: each item's words among them."""
    terms: np.ndarray
    words: list[np.ndarray]
    repeats: list[np.ndarray]


def hashed_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word (digits, ASCII letters in lower case, other characters), and each text's bounds among them."""
    data, offsets = text_buffer(column)
    data = lower_ascii(data)
    starts, ends, bounds = find_words(data, offsets, LETTERS)
    return hash_words(data, starts, ends), bounds


def read_items(texts: pa.Array) -> Items:
    hashes, bounds = hashed_words(texts)
    terms, number = np.unique(hashes, return_inverse=True)
    each = [np.unique(number[a:b], return_counts=True) for a, b in zip(bounds, bounds[1:])]
    return Items(terms, [x[0] for x in each], [x[1] for x in each])


def count_terms(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """SEGMENTS: how often each document with words holds which of ``terms``; ``sizes`` counts all its words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", SEGMENT_BYTES):
            hashes, bounds = hashed_words(part.column("text"))
            sizes = np.diff(bounds)
            some = np.flatnonzero(sizes)
            row = np.repeat(np.arange(len(some)), sizes[some])
            at = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
            known = terms[at] == hashes
            pairs, times = np.unique(row[known] * len(terms) + at[known], return_counts=True)
            row, term = np.divmod(pairs, len(terms))
            lists = [part.column("doc_id").take(pa.array(some)), pa.array(sizes[some]), pa.array(np.searchsorted(row, np.arange(len(some) + 1))),
                     pa.array(term.astype(np.int32)), pa.array(times.astype(np.int32))]
            lists = [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in lists]
            yield pa.RecordBatch.from_arrays([pa.array([len(some)]), pa.array([int(sizes.sum())]), *lists],
                                             names=[x.split()[0] for x in SEGMENTS.split(", ")])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(run, SEGMENTS)


def term_weights(segments: DataFrame, terms: int) -> tuple[np.ndarray, int, int]:
    """The weight of each term, rarer ones higher, and the number of documents and of words in all."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(terms, np.int64)
        for batch in batches:
            held += np.bincount(batch.column("terms").flatten().to_numpy(), minlength=terms)
        some = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(held[some])], names=["term", "held"])

    documents, words = segments.agg(F.sum("documents"), F.sum("words")).first()
    held = np.zeros(terms, np.int64)
    for term, count in segments.select("terms").mapInArrow(run, "term long, held long").groupBy("term").agg(F.sum("held")).collect():
        held[term] = count
    return np.array([math.floor(1000 * math.log((2 * (documents or 0) + 2) / (2 * h + 1))) for h in held.tolist()], np.int64), documents or 0, words or 0


class Segment:
    """The vectors of some documents, longest first, with a list of places for each term."""

    def __init__(self, doc_ids: np.ndarray, sizes: np.ndarray, bounds: np.ndarray, terms: np.ndarray, times: np.ndarray,
                 weights: np.ndarray, documents: int, words: int):
        row = np.repeat(np.arange(len(sizes)), np.diff(bounds))
        spread = 75 + 25 * sizes * documents // words
        impact = 1_000_000_000 * times // (1000 * times + 12 * spread[row])
        length = np.sqrt(np.bincount(row, weights[terms] * impact.astype(np.float64) ** 2, len(sizes)))
        order = np.argsort(-length, kind="stable")
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        by_term = np.lexsort((place[row], terms))
        self.doc_ids, self.weights = doc_ids[order], weights
        self.longest = length[order][::BUCKET]
        self.places, self.impacts = place[row][by_term], impact[by_term]
        self.bounds = np.searchsorted(terms[by_term], np.arange(len(weights) + 1))
        self.most = np.zeros(len(weights), np.int64)
        np.maximum.at(self.most, terms, impact)

    def best(self, words: np.ndarray, repeats: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
        """(places, scores) of the documents that score ``least`` or more for an item."""
        factor = self.weights[words] * repeats
        # Half of a word's weight lies in the document's length, half in the item's. The margin covers rounding.
        reach = math.sqrt((factor * repeats).sum()) * self.longest * (1 + 1e-9)
        wide = min(len(self.doc_ids), BUCKET * int(np.searchsorted(-reach, -least, side="right")))
        adds = factor * self.most[words]
        order = np.argsort(-adds)
        order = order[adds[order] > 0]
        rest = adds[order].sum() - np.cumsum(adds[order])
        if not wide or not len(order) or adds.sum() < least:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        first = int(np.argmax(rest < least)) + 1  # without any of these words, no document scores enough
        scores = np.zeros(wide, np.int64)
        for k in order[:first]:
            a, b = self.bounds[words[k]:words[k] + 2]
            b = a + np.searchsorted(self.places[a:b], wide)
            scores[self.places[a:b]] += factor[k] * self.impacts[a:b]
        left = np.flatnonzero(scores + rest[first - 1] >= least)
        scores = scores[left]
        for k, more in zip(order[first:], rest[first:]):
            a, b = self.bounds[words[k]:words[k] + 2]
            at = a + np.searchsorted(self.places[a:b], left)
            held = np.flatnonzero(self.places[np.minimum(at, b - 1)] == left)
            scores[held] += factor[k] * self.impacts[at[held]]
            keep = scores + more >= least
            left, scores = left[keep], scores[keep]
        return left, scores


def best_in_partition(batches: Iterator[pa.RecordBatch], items: Items, weights: np.ndarray, documents: int, words: int, most: int) -> Iterator[pa.RecordBatch]:
    """(item, doc_id, score): the ``most`` best documents of a partition for each item."""
    none = np.zeros(0, np.int64)
    found = [(none, none)] * len(items.words)  # doc_ids and scores, best first
    last = np.iinfo(np.int64).max  # stands for a null id
    for batch in batches:
        for i in range(batch.num_rows):
            ids = batch.column("doc_ids")[i].values.fill_null(last).to_numpy()
            sizes, bounds, terms, times = (batch.column(c)[i].values.to_numpy().astype(np.int64) for c in ("sizes", "bounds", "terms", "times"))
            if not len(terms):
                continue
            segment = Segment(ids, sizes, bounds, terms, times, weights, documents, words)
            for item, (own, repeats) in enumerate(zip(items.words, items.repeats)):
                known, scored = found[item]
                places, scores = segment.best(own, repeats, int(scored[-1]) if len(scored) == most else 1)
                if len(places):
                    known, scored = np.r_[known, segment.doc_ids[places]], np.r_[scored, scores]
                    order = np.lexsort((known, -scored))[:most]
                    found[item] = known[order], scored[order]
    sizes = [len(x[0]) for x in found]
    ids, scores = (np.concatenate([x[k] for x in found]) if found else none for k in (0, 1))
    yield pa.RecordBatch.from_arrays([pa.array(np.repeat(np.arange(len(sizes)), sizes)), pa.array(ids, mask=ids == last), pa.array(scores)],
                                     names=["item", "doc_id", "score"])


def rank_documents(docs: DataFrame, items: DataFrame, most: int = 20) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``most`` documents that score highest for each row of ``items`` (item_id, text).

    Words are runs of digits, ASCII letters in any case and all non-ASCII
    characters. With N documents that have words, of which h hold a word, its
    weight is floor(1000 ln((2N+2) / (2h+1))). A document in which it occurs t
    times adds weight * (10^9 t div (1000 t + 12 m)), for each time that the item
    has it; m is 75 + 25 times the document's length in words over the mean
    length, rounded down. Only scores above 0 count; of equal ones the smaller
    id comes first, null last.

    Null texts have no words, on either side, and items without words no rows.
    Repeated rows are separate documents and separate items.
    """
    spark = docs.sparkSession
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks, ranked = max(1, math.ceil(size / BLOCK_BYTES)), None
    for b in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == b).select("item_id", "text").toArrow()
        queries = read_items(block["text"])
        names = spark.createDataFrame([(i, x) for i, x in enumerate(block["item_id"].to_pylist())],
                                      f"item long, item_id {items.schema['item_id'].dataType.simpleString()}")
        if len(queries.terms):
            segments = stored(count_terms(docs, queries.terms), "term-vectors")
            context = spark.sparkContext.broadcast((queries, *term_weights(segments, len(queries.terms)), most))
            best = segments.mapInArrow(lambda batches, context=context: best_in_partition(batches, *context.value), "item long, doc_id long, score long")
        else:
            best = spark.createDataFrame([], "item long, doc_id long, score long")
        order = [F.desc("score"), F.asc_nulls_last("doc_id")]
        best = best.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(FIRST_MERGES)))
        for keys in (["item", "part"], ["item"]):
            best = best.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= most)
        part = best.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")  # a block of items is bounded
        ranked = part if ranked is None else ranked.unionByName(part)
    return ranked

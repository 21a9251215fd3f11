"""Find benchmark passages in training documents with a positional inverted index.

The index is a table of segments. A segment holds the postings of some
documents: for every word the places where it stands, counted through the
segment. To find a phrase, the places of its rarest word are shifted to where
the phrase would begin and looked up in the lists of the next rarer words, one
after the other. A phrase with a word that a segment lacks ends there at once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propflow.llm.components import LARGE_ROWS, stored
from propflow.llm.document_keys import document_key
from propflow.llm.words import LETTERS, find_words, hash_words, lower_ascii, slices, spread, text_buffer, windows

SEGMENT_BYTES = 2 << 20
#: Texts to search for are looked up in blocks of at most about this size.
BLOCK_BYTES = 4 << 20
#: No document is dropped for holding an item of fewer words: a word or two say nothing of where they are from.
TELLING_WORDS = 3
MATCH = "segment string, row int, item_id string, start int, end int, exact boolean"


def _words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = text_buffer(column)
    data = lower_ascii(data)
    starts, ends, bounds = find_words(data, offsets, LETTERS)
    return hash_words(data, starts, ends).view(np.int64), bounds


def build_index(docs: DataFrame) -> DataFrame:
    """Write the postings of every word of ``docs`` (doc_id, text) and return them as a table.

    Words are runs of digits, letters (A-Z lower-cased) and non-ASCII
    characters. Columns: segment, doc_ids, bounds (of each document in the
    segment's words), terms (sorted word hashes), term_bounds, and places.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        for i, docs in enumerate(slices(batches, "text", SEGMENT_BYTES)):
            h, bounds = _words(docs.column("text"))
            places = np.argsort(h, kind="stable")
            terms, term_starts = np.unique(h[places], return_index=True)
            columns = [docs.column("doc_id"), *map(pa.array, (bounds.astype(np.int32), terms, np.r_[term_starts, len(h)].astype(np.int32), places.astype(np.int32)))]
            yield pa.RecordBatch.from_arrays([pa.array([f"{part}-{i}"]), *(pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in columns)],
                                             names=["segment", "doc_ids", "bounds", "terms", "term_bounds", "places"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return stored(docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        run, f"segment string, doc_ids array<{kind}>, bounds array<int>, terms array<long>, term_bounds array<int>, places array<int>"), "word-index", **LARGE_ROWS)


@dataclass
class Phrases:
    """Distinct phrases as rows of word numbers (-1 after the end of a short one), and the items each is from."""

    terms: np.ndarray
    words: np.ndarray
    items: list[list[str]]


def phrases_of(ids: list, texts: pa.Array, n: int, least_words: int = 1) -> Phrases:
    """Every run of ``n`` words of each text; a text of fewer words, but ``least_words`` at least, is one phrase."""
    h, bounds = _words(texts)
    length = np.diff(bounds)
    at, counts = windows(bounds, n)
    rows = np.repeat(np.arange(len(length)), counts)
    short = np.flatnonzero((length >= least_words) & (length < n))
    at, rows = np.r_[at, bounds[short]], np.r_[rows, short]
    terms, numbers = np.unique(h, return_inverse=True)
    columns = np.arange(n)
    inside = columns < np.minimum(n, length[rows])[:, None]
    words = np.where(inside, np.r_[numbers, 0][np.minimum(at[:, None] + columns, len(h))], -1)
    words, which = np.unique(words, axis=0, return_inverse=True)
    items: list[list[str]] = [[] for _ in words]
    for phrase, row in set(zip(which.ravel().tolist(), rows.tolist())):
        items[phrase].append(str(ids[row]))
    return Phrases(terms, words, items)


def find_phrases(phrases: Phrases, slop: int, bounds: np.ndarray, terms: np.ndarray, term_bounds: np.ndarray,
                 places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(phrase, place, exact) of every match in one segment.

    In a match each word stands at most ``slop`` words off its place relative
    to the phrase's first word, within one document; in an exact one none is off.
    """
    none = np.zeros(0, np.int64)
    if not len(terms) or not len(phrases.words):
        return none, none, none.astype(bool)
    at = np.minimum(np.searchsorted(terms, phrases.terms), len(terms) - 1)
    number = np.where(terms[at] == phrases.terms, at, -1)
    used = phrases.words >= 0
    words = np.where(used, number[phrases.words], 0)
    alive = np.flatnonzero(~(used & (words < 0)).any(axis=1))
    words, used = words[alive], used[alive]
    often = np.where(used, np.diff(term_bounds)[words], np.iinfo(np.int64).max)
    order = np.argsort(often, axis=1, kind="stable")
    posted = np.repeat(np.arange(len(terms)), np.diff(term_bounds)) << 32 | places  # sorted by word, then place

    rarest = words[np.arange(len(words)), order[:, 0]]
    counts = np.diff(term_bounds)[rarest]
    phrase = np.repeat(np.arange(len(words)), counts)
    begin = places[spread(term_bounds[rarest], counts)] - order[phrase, 0]
    doc = np.searchsorted(bounds, begin + order[phrase, 0], side="right") - 1
    low, high = bounds[doc], bounds[doc + 1]
    if slop:  # the first word may stand up to ``slop`` words off
        begin = (begin[:, None] + np.arange(-slop, slop + 1)).ravel()
        phrase, begin, doc = np.unique(np.stack([np.repeat(phrase, 2 * slop + 1), begin, np.repeat(doc, 2 * slop + 1)]), axis=1)
        inside = (begin >= bounds[doc]) & (begin < bounds[doc + 1])
        phrase, begin, doc = phrase[inside], begin[inside], doc[inside]
        low, high = bounds[doc], bounds[doc + 1]
    exact = np.ones(len(begin), bool)
    for rank in range(words.shape[1]):
        offset = order[phrase, rank]
        needed = used[phrase, offset]
        word, place = words[phrase, offset] << 32, begin + offset
        slack = np.where(offset == 0, 0, slop)
        first = np.searchsorted(posted, word | np.maximum(place - slack, low))
        found = np.r_[posted, -1][first]
        near = found <= (word | np.minimum(place + slack, high - 1))
        near &= found >= 0
        if slop:
            there = np.r_[posted, -1][np.searchsorted(posted, word | np.maximum(place, low))] == (word | np.maximum(place, 0))
            exact &= ~needed | (there & (place >= low))
        keep = near | ~needed
        phrase, begin, low, high, exact = (x[keep] for x in (phrase, begin, low, high, exact))
    return alive[phrase], begin, exact


def search(index: DataFrame, items: DataFrame, n: int = 10, slop: int = 0, least_words: int = 1) -> DataFrame:
    """Where passages of ``items`` (item_id, text) occur: MATCH, one row for each document, item and stretch of words.

    ``row`` is the document's position in its segment; ``start`` and ``end``
    count its words. Items are sent to the index in blocks of bounded size,
    each searched in all segments.
    """
    spark = index.sparkSession
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks, found = max(1, math.ceil(size / BLOCK_BYTES)), None
    for b in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == b).select("item_id", "text").toArrow()
        phrases = spark.sparkContext.broadcast(phrases_of(block["item_id"].to_pylist(), block["text"], n, least_words))

        def run(batches: Iterator[pa.RecordBatch], phrases=phrases) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(batch.num_rows):
                    bounds, terms, term_bounds, places = (batch.column(c)[i].values.to_numpy() for c in ("bounds", "terms", "term_bounds", "places"))
                    bounds, term_bounds, places = (x.astype(np.int64) for x in (bounds, term_bounds, places))
                    which, begin, exact = find_phrases(phrases.value, slop, bounds, terms, term_bounds, places)
                    length = (phrases.value.words >= 0).sum(axis=1)[which]
                    begin, end = np.maximum(begin, 0), begin + length
                    row = np.searchsorted(bounds, end - 1, side="right") - 1
                    begin, end = np.maximum(begin, bounds[row]) - bounds[row], np.minimum(end, bounds[row + 1]) - bounds[row]
                    out = []
                    for match in sorted({(r, item, e, s, t) for r, p, e, s, t in zip(*(x.tolist() for x in (row, which, exact, begin, end)))
                                         for item in phrases.value.items[p]}):
                        if out and out[-1][:3] == match[:3] and match[3] <= out[-1][4]:
                            match = (*match[:3], out[-1][3], max(match[4], out.pop()[4]))
                        out.append(match)
                    columns = [pa.array([x[k] for x in out], kind) for k, kind in ((0, pa.int32()), (1, pa.string()), (3, pa.int32()), (4, pa.int32()), (2, pa.bool_()))]
                    yield pa.RecordBatch.from_arrays([pa.array([batch.column("segment")[i].as_py()] * len(out), pa.string()), *columns],
                                                     names=["segment", "row", "item_id", "start", "end", "exact"])

        part = index.select("segment", "bounds", "terms", "term_bounds", "places").mapInArrow(run, MATCH)
        found = part if found is None else found.unionByName(part)
    return found


def find_contamination(docs: DataFrame, benchmark: DataFrame, n: int = 10, least_words: int = 1) -> DataFrame:
    """(doc_id, n_words, n_hit, items): words of each document inside a passage that a benchmark item has too.

    A passage is ``n`` consecutive words of an item, or all its words if it has
    fewer. Such short items count from ``least_words`` words on. ``items`` lists the ids of the items concerned, as sorted strings.
    Null texts have no words, on either side. Repeated rows and null ids are
    documents like any other; other columns are ignored.
    """
    index = build_index(docs)
    spans = F.array_sort(F.collect_list(F.struct("start", "end")))
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).alias("hit"), F.lit(0).alias("upto")),
        lambda done, s: F.struct((done["hit"] + F.greatest(F.lit(0), s["end"] - F.greatest(s["start"], done["upto"]))).alias("hit"),
                                 F.greatest(s["end"], done["upto"]).alias("upto")), lambda done: done["hit"])
    hits = (search(index, benchmark, n, least_words=least_words).groupBy("segment", "row")
            .agg(spans.alias("spans"), F.array_sort(F.collect_set("item_id")).alias("items"))
            .select("segment", "row", covered.alias("n_hit"), "items"))
    rows = index.select("segment", "bounds", F.posexplode("doc_ids").alias("row", "doc_id")).select(
        "segment", "row", "doc_id", (F.get("bounds", F.col("row") + 1) - F.get("bounds", "row")).cast("long").alias("n_words"))
    return rows.join(hits, ["segment", "row"], "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, n: int = 10) -> DataFrame:
    """The rows of ``docs``, with all their columns, that share no ``n`` consecutive words with any item.

    An item of fewer words is looked for as a whole if it has TELLING_WORDS. Each row is
    judged by its own text, whether its id is null or used by others.
    """
    keyed = docs.select(document_key().alias("doc_id"), "text")
    leaked = find_contamination(keyed, benchmark, n, least_words=TELLING_WORDS).where("n_hit > 0").select(F.col("doc_id").alias("document")).distinct()
    packed = docs.select(F.struct("*").alias("doc"), document_key().alias("document"))
    return packed.join(leaked, "document", "left_anti").select("doc.*")

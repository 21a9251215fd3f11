"""Pack documents into training sequences of bounded length, best fit first.

A sequence never holds two documents of one duplicate cluster, nor more than a
few of one source. Each open sequence carries a bitmap of its clusters and one
of its sources; a document goes to the sequence with the least room left that
can take it, found by going up from the first with room enough until the
bitmaps do not conflict.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propflow.llm.document_keys import document_key
from propflow.llm.words import NOT_SPACE, find_words, slices, text_buffer

SHARD_BYTES = 8 << 20
#: Limits on sources may cost one more sequence in this many.
SEQUENCES_FOR_ONE_MORE = 20
PACKED = "bin_id long, place int, doc_id long, first_word long, n_words int"


def best_fit(lengths: list[int], clusters: list, sources: list, capacity: int, per_source: int | dict) -> list[int]:
    """The bin of each piece, longest first; bins are numbered as they are opened.

    ``per_source`` is the most pieces of one source in a bin, or has it for each source.
    """
    repeated = {c: 1 << i for i, c in enumerate(c for c, n in Counter(clusters).items() if n > 1)}
    lane, width = {}, 0
    for s in dict.fromkeys(sources):
        most = per_source[s] if isinstance(per_source, dict) else per_source
        lane[s] = width, (1 << most) - 1
        width += most
    rooms: list[int] = []  # the distinct amounts of room left, ascending
    bins: dict[int, list[int]] = {}
    cluster_bits: list[int] = []
    source_bits: list[int] = []
    held: Counter = Counter()  # in how many bins each cluster is
    out = [0] * len(lengths)
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        cluster, (at, full) = repeated.get(clusters[i], 0), lane[sources[i]]
        chosen = None
        everywhere = cluster and held[cluster] == len(cluster_bits)
        for k in range(len(rooms) if everywhere else bisect_left(rooms, lengths[i]), len(rooms)):
            room = rooms[k]
            chosen = next((b for b in bins[room] if not cluster_bits[b] & cluster and source_bits[b] >> at & full != full), None)
            if chosen is not None:
                bins[room].remove(chosen)
                if not bins[room]:
                    del bins[room], rooms[k]
                break
        if chosen is None:
            chosen, room = len(cluster_bits), capacity
            cluster_bits.append(0)
            source_bits.append(0)
        used = source_bits[chosen] >> at & full
        source_bits[chosen] |= (used + 1) << at  # a source's bits fill up from the lowest
        cluster_bits[chosen] |= cluster
        held[cluster] += 1
        room -= lengths[i]
        if room not in bins:
            bins[room] = []
            insort(rooms, room)
        bins[room].append(chosen)
        out[i] = chosen
    return out


def fit_mixed(lengths: list[int], clusters: list, sources: list, capacity: int) -> list[int]:
    """``best_fit`` with few pieces of one source in a bin: two, or more where a source has a larger share.

    The limits begin at each source's even share of the bins and are raised
    together until they cost no more than one bin in SEQUENCES_FOR_ONE_MORE.
    """
    count, least = Counter(sources), max(1, math.ceil(sum(lengths) / capacity))
    free = max(best_fit(lengths, clusters, [None] * len(lengths), capacity, len(lengths)), default=0) + 1
    share = 1.0
    while True:
        limits = {s: min(max(2, math.ceil(share * n / least)), max(2, n)) for s, n in count.items()}
        bins = best_fit(lengths, clusters, sources, capacity, limits)
        if max(bins, default=0) + 1 <= free + free // SEQUENCES_FOR_ONE_MORE or all(limits[s] >= n for s, n in count.items()):
            return bins
        share *= 1.5


def pack_documents(docs: DataFrame, capacity: int = 4096, per_source: int | None = None, clusters: DataFrame | None = None,
                   with_text: bool = False) -> DataFrame:
    """PACKED, and ``text`` if asked for: which words of which document stand where in which sequence.

    ``capacity`` counts words between white space. A longer document is cut
    into pieces of ``capacity`` words and a rest; the texts of its pieces, in
    order, make up the whole text. ``clusters`` (document, cluster) names the
    duplicate cluster of documents by their ``document_key``, once for each;
    without an entry, documents with the same text are one cluster.

    ``per_source`` is the most pieces of one source in a sequence; by default
    it follows from the sources' shares, see ``fit_mixed``.

    Each shard of the corpus is packed by itself, documents being dealt over
    shards by hash, so a large source or cluster is spread over all of them.
    A document without words gets one row with a null ``bin_id``. Repeated rows
    are separate documents that never share a sequence; a null source is a
    source of its own.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(1, math.ceil(total / SHARD_BYTES))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                       F.col("source").cast("string").alias("source"),
                       F.xxhash64("text").alias("cluster"), (document_key() if clusters is not None else F.lit(None).cast("binary")).alias("document"))
    keep = ["text"] if with_text else []

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", SHARD_BYTES):
            data, offsets = text_buffer(part.column("text"))
            starts, _, bounds = find_words(data, offsets, NOT_SPACE)
            words = np.diff(bounds)
            pieces = np.maximum(1, -(-words // capacity))
            row = np.repeat(np.arange(len(words)), pieces)
            first = (np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * capacity
            out = [part.column(c).take(pa.array(row)) for c in ("doc_id", "source", "cluster", "document")]
            out += [pa.array(first), pa.array(np.minimum(capacity, words[row] - first).astype(np.int32))]
            if with_text:
                begin = np.where(first > 0, np.r_[starts, 0][np.minimum(bounds[row] + first, len(starts))], offsets[row])
                end = np.where(np.r_[row[1:] == row[:-1], False], np.r_[begin[1:], 0], offsets[row + 1])
                raw = data.tobytes()
                out.append(pa.array([raw[a:b].decode() for a, b in zip(begin, end)], pa.string()))
            yield pa.RecordBatch.from_arrays(out, names=["doc_id", "source", "cluster", "document", "first_word", "n_words", *keep])

    def place(shard: pa.Table) -> pa.Table:
        number = shard["shard"][0].as_py()
        shard = shard.sort_by([(c, "ascending") for c in ("doc_id", "cluster", "first_word")])
        words = shard["n_words"].to_numpy()
        some = np.flatnonzero(words)
        chosen = shard.take(some)
        columns = [chosen[c].to_pylist() for c in ("n_words", "cluster", "source")]
        bins = fit_mixed(*columns, capacity) if per_source is None else best_fit(*columns, capacity, per_source)
        seen: Counter = Counter()
        ids, places = [None] * len(words), [None] * len(words)
        for i, b in zip(some, bins):
            ids[i], places[i] = number << 32 | b, seen[b]
            seen[b] += 1
        columns = {"bin_id": pa.array(ids, pa.int64()), "place": pa.array(places, pa.int32())}
        return pa.table(columns | {c: shard[c] for c in ("doc_id", "first_word", "n_words", *keep)})

    text = ", text string" if with_text else ""
    pieces = rows.mapInArrow(cut, "doc_id long, source string, cluster long, document binary, first_word long, n_words int" + text)
    if clusters is not None:
        known = clusters.select("document", F.col("cluster").alias("known"))
        pieces = pieces.join(known, "document", "left").withColumn("cluster", F.coalesce("known", "cluster")).drop("known")
    pieces = pieces.drop("document")
    dealt = pieces.withColumn("shard", F.pmod(F.xxhash64("doc_id", "cluster", "first_word"), F.lit(shards)))
    return dealt.groupBy("shard").applyInArrow(place, PACKED + text)

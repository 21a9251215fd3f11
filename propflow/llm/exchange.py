"""Ask about 64-bit keys across all documents without a row for each key.

Documents are dealt over groups of some megabytes of text. Each group sends
its distinct keys, packed, to buckets by key; a bucket sees a key from every
group that has it, and sends one byte for each key back. A key that a third of
all documents share costs one entry for each group, not for each document.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propflow.llm.words import slices

GROUP_BYTES = 4 << 20
BUCKET_BYTES = 8 << 20
PACKET_BYTES = 8 << 20
LAST = np.iinfo(np.int64).max

KeysOf = Callable[[pa.Table], tuple]


def deal_documents(docs: DataFrame, key_share: int = 1) -> tuple[DataFrame, int]:
    """Documents (doc_id, text) in groups of about GROUP_BYTES, and the number of buckets for keys.

    ``key_share`` says how many keys there are for each word, roughly; groups
    and buckets are smaller by as much.

    The table has a group's number and, in each row, some of its documents as
    one compressed block, which makes the shuffle of the texts half as large.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    total *= key_share
    groups = max(1, math.ceil(total / GROUP_BYTES))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression="zstd")
        for part in slices(batches, "text", PACKET_BYTES):
            order = np.argsort(part.column("grp").to_numpy(), kind="stable")
            part = pa.Table.from_batches([part]).take(order)
            grp = part["grp"].to_numpy()
            cuts = np.flatnonzero(np.r_[True, grp[1:] != grp[:-1], True])
            blocks = []
            for a, b in zip(cuts, cuts[1:]):
                sink = pa.BufferOutputStream()
                rows = part.slice(a, b - a).select(["doc_id", "text"])
                with pa.ipc.new_stream(sink, rows.schema, options=options) as out:
                    out.write_table(rows)
                blocks.append(sink.getvalue().to_pybytes())
            yield pa.RecordBatch.from_arrays([pa.array(grp[cuts[:-1]]), pa.array(blocks, pa.binary())], names=["grp", "docs"])

    dealt = docs.select(F.pmod(F.xxhash64("doc_id", "text"), F.lit(groups)).alias("grp"),
                        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return dealt.mapInArrow(pack, "grp long, docs binary"), max(1, math.ceil(total / BUCKET_BYTES))


def documents_of(group: pa.Table) -> pa.Table:
    """A group's documents by doc_id (null last) and text, so that a rerun sees the same order."""
    blocks = [pa.ipc.open_stream(x.as_buffer()).read_all() for x in group["docs"]]
    return pa.concat_tables(blocks).sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _by_bucket(keys: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    bucket = ((keys >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
    small = bucket.astype(np.uint16) if buckets <= 1 << 16 else bucket.astype(np.int64)
    order = np.argsort(small, kind="stable")
    return order, np.searchsorted(small[order], np.arange(buckets + 1))


def ask(dealt: DataFrame, buckets: int, keys_of: KeysOf,
        answer: Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], np.ndarray], kind: type = np.uint8,
        key_bytes: int = 8) -> DataFrame:
    """(grp, bucket, reply): one value for each key that a group sent.

    ``keys_of(documents)`` gives distinct keys, the document that each belongs
    to (ascending), a number up to 255 for each, and anything that
    ``with_replies`` should hand on. ``answer(keys, doc_ids, groups, numbers)``
    gives an array with a value of type ``kind`` for each key of a bucket.

    Where two keys may now and then be taken for one, ``key_bytes`` makes the
    shuffle smaller: only so many low bytes are sent, and keys that agree in
    them are told apart by their bucket alone.
    """

    def send(group: pa.Table) -> pa.Table:
        grp, docs = group["grp"][0].as_py(), documents_of(group)
        keys, rows, numbers, _ = keys_of(docs)
        order, bounds = _by_bucket(keys, buckets)
        ids = docs["doc_id"].fill_null(LAST).to_numpy()
        out = []
        for b in np.flatnonzero(np.diff(bounds)):
            at = order[bounds[b]:bounds[b + 1]]
            row = rows[at]
            first = np.flatnonzero(np.r_[True, row[1:] != row[:-1]])
            short = keys[at].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :key_bytes]
            out.append((int(b), grp, short.tobytes(), numbers[at].astype(np.uint8).tobytes(),
                        ids[row[first]].tobytes(), np.diff(np.r_[first, len(at)]).astype(np.int32).tobytes()))
        kinds = (pa.int32(), pa.int64(), *[pa.binary()] * 4)
        return pa.table([pa.array([x[i] for x in out], kind) for i, kind in enumerate(kinds)],
                        names=["bucket", "grp", "keys", "numbers", "ids", "runs"])

    def reply(packets: pa.Table) -> pa.Table:
        packets = packets.combine_chunks()
        read = lambda name, kind: [np.frombuffer(x.as_buffer(), kind) for x in packets[name]]
        short = read("keys", np.uint8)
        sizes = np.array([len(x) // key_bytes for x in short])
        keys = np.zeros((sizes.sum(), 8), np.uint8)
        keys[:, :key_bytes] = np.concatenate(short).reshape(-1, key_bytes)
        ids = np.repeat(np.concatenate(read("ids", np.int64)), np.concatenate(read("runs", np.int32)))
        groups = np.repeat(packets["grp"].to_numpy(), sizes)
        said = answer(keys.view("<u8").ravel(), ids, groups, np.concatenate(read("numbers", np.uint8))).astype(kind)
        ends = np.cumsum(sizes)
        return pa.table({"grp": packets["grp"], "bucket": packets["bucket"],
                         "reply": pa.array([said[e - n:e].tobytes() for e, n in zip(ends, sizes)], pa.binary())})

    packets = dealt.groupBy("grp").applyInArrow(
        send, "bucket int, grp long, keys binary, numbers binary, ids binary, runs binary")
    return packets.groupBy("bucket").applyInArrow(reply, "grp long, bucket int, reply binary")


def with_replies(dealt: DataFrame, replies: DataFrame, buckets: int, keys_of: KeysOf,
                 finish: Callable[[int, pa.Table, tuple, np.ndarray], pa.Table], schema: str, kind: type = np.uint8) -> DataFrame:
    """``finish(grp, documents, found, replies)`` for each group; ``found`` is what ``keys_of`` gives for it."""

    def join(group: pa.Table, packets: pa.Table) -> pa.Table:
        docs = documents_of(group)
        found = keys_of(docs)
        said = np.zeros(len(found[0]), kind)
        order, bounds = _by_bucket(found[0], buckets)
        for b, reply in zip(packets["bucket"].to_pylist(), packets["reply"]):
            said[order[bounds[b]:bounds[b + 1]]] = np.frombuffer(reply.as_buffer(), kind)
        return finish(group["grp"][0].as_py(), docs, found, said)

    return dealt.groupBy("grp").cogroup(replies.groupBy("grp")).applyInArrow(join, schema)


def same_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order that brings equal keys together, where each begins in it, and how often it occurs."""
    order = np.argsort(keys)
    ordered = keys[order]
    begins = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]])
    return order, begins, np.diff(np.r_[begins, len(keys)])


def is_first(keys: np.ndarray, ids: np.ndarray, groups: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """An answer: 1 where no smaller doc_id (then group) holds the same key."""
    order, begins, sizes = same_keys(keys)
    ids, groups = ids[order], groups[order]
    first = ids == np.repeat(np.minimum.reduceat(ids, begins), sizes)
    tied = np.where(first, groups, LAST)
    first &= groups == np.repeat(np.minimum.reduceat(tied, begins), sizes)
    out = np.empty(len(keys), np.uint8)
    out[order] = first
    return out


def totals(keys: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """The sum of ``numbers`` over all groups, for each key."""
    order, begins, sizes = same_keys(keys)
    out = np.empty(len(keys), np.int64)
    out[order] = np.repeat(np.add.reduceat(numbers[order].astype(np.int64), begins), sizes)
    return out


def with_notes(dealt: DataFrame, notes: DataFrame, finish: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """``finish(documents, notes)`` for each group, with the rows of ``notes`` that have its number as ``grp``."""
    return dealt.groupBy("grp").cogroup(notes.groupBy("grp")).applyInArrow(
        lambda group, own: finish(documents_of(group), own), schema)

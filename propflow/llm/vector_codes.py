"""Compress vectors to a few bytes: each part of a vector becomes the number of its nearest codebook entry.

Codebooks are fitted by Lloyd's rounds in integers, so results do not depend on
the order of work. The parts of all vectors are dealt over owners by position,
codebook entry and a salt that splits entries with many members. Members stay
with their owner from round to round: owners sum them where they are, and only
members whose nearest entry changed go through the next shuffle. What the
driver sees is the codebooks, of a size that parameters fix.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propflow.llm.components import stored

#: Members of one codebook entry that share a salt, about.
OWNER_MEMBERS = 1 << 18
#: Vectors whose codes are put together in one group, about.
GROUP_VECTORS = 1 << 17
#: Parts of vectors that are compared with all entries at a time.
COMPARED_AT_ONCE = 1 << 13
#: Larger integers than this count as this, so that sums of squares stay exact.
LARGEST = 1 << 22
#: What tells vectors apart, see ``_vector_key``.
KEY = np.dtype([("id", "<i8"), ("hash", "<i4")])
MEMBERS = "position int, entry int, members long, sums array<long>, moved boolean, keys binary, parts binary"


def usable(vector: Column) -> Column:
    """Whether a vector has components and all of them are finite numbers."""
    return (F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def _vector_key() -> Column:
    """What tells vectors apart: the id, and a hash for rows that share one or have none."""
    return F.struct(F.coalesce(F.col("vec_id").cast("long"), F.xxhash64("vector")).alias("id"), F.hash("vector", F.isnull("vec_id")).alias("hash"))


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lowest number of a nearest entry for each part, and their squared distance."""
    best, far = np.empty(len(parts), np.int64), np.empty(len(parts), np.int64)
    for a in range(0, len(parts), COMPARED_AT_ONCE):
        some = parts[a:a + COMPARED_AT_ONCE]
        total = np.zeros((len(some), len(entries)), np.int64)
        for c in range(parts.shape[1]):
            apart = some[:, c, None] - entries[None, :, c]
            total += apart * apart
        best[a:a + len(some)] = total.argmin(axis=1)
        far[a:a + len(some)] = total.min(axis=1)
    return best, far


def _blocks(position: int, keys: np.ndarray, parts: np.ndarray, entry: np.ndarray, was: np.ndarray | int) -> list[tuple]:
    """MEMBERS rows, one for each entry, those that come from another entry apart."""
    moved = entry != was
    group = entry * 2 + moved
    order = np.argsort(group, kind="stable")
    cuts = np.flatnonzero(np.r_[True, np.diff(group[order]) != 0, True])
    out = []
    for a, b in zip(cuts, cuts[1:]):
        at = order[a:b]
        out.append((position, int(entry[at[0]]), len(at), parts[at].sum(axis=0).tolist(), bool(moved[at[0]]),
                    keys[at].tobytes(), parts[at].astype("<i4").tobytes()))
    return out


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.bool_(), pa.binary(), pa.binary())
    names = [x.split()[0] for x in MEMBERS.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], names=names)


def _cut(vectors: pa.Array, dimensions: int, positions: int, scale: int) -> np.ndarray:
    """The integer parts of each vector: an array (position, vector, component), padded with zeros at the end."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dimensions)
    whole = np.clip(np.floor(flat * scale), -LARGEST, LARGEST).astype(np.int64)
    width = -(-dimensions // positions)
    return np.pad(whole, ((0, 0), (0, positions * width - dimensions))).reshape(len(whole), positions, width).transpose(1, 0, 2)


def _members(column: pa.RecordBatch | pa.Table, width: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """(position, keys, parts, entries) for each position that has members in some MEMBERS rows."""
    position, entry, size = (column[c].to_numpy() for c in ("position", "entry", "members"))
    for p in np.unique(position):
        at = np.flatnonzero(position == p)
        keys, parts = (b"".join(column[c][i].as_py() for i in at.tolist()) for c in ("keys", "parts"))
        yield int(p), np.frombuffer(keys, KEY), np.frombuffer(parts, "<i4").reshape(-1, width).astype(np.int64), np.repeat(entry[at], size[at])


def _deal(leaving: DataFrame, members: DataFrame, owners: int) -> DataFrame:
    """Send rows to their owner: a position, an entry, and a salt if the entry has many of all ``members``."""
    salts = members.groupBy("position", "entry").agg(F.ceil(F.sum("members") / OWNER_MEMBERS).alias("salts"))
    # One small row for each codebook entry.
    salted = leaving.join(F.broadcast(salts), ["position", "entry"]).withColumn("salt", F.pmod(F.xxhash64("keys"), "salts"))
    return salted.repartition(owners, "position", "entry", "salt").select(*leaving.columns)


def compress_vectors(vectors: DataFrame, positions: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256) -> tuple[DataFrame, np.ndarray]:
    """Codes for ``vectors`` (vec_id, vector, and any columns), and the codebooks that they refer to.

    Every component x becomes floor(scale * x). A vector is cut into
    ``positions`` equal parts; those of the ``entries`` smallest ids start each
    position's codebook. A round sends each part to the nearest entry (the
    lowest of several) and moves entries to the floor of their members' mean.

    The table has the columns of ``vectors`` with ``code`` (an entry's number
    for each part, in order) and ``error`` (squared distances, summed); the
    codebooks are an array (position, entry, component). Vectors that are null
    or hold a null or non-finite component have no row, nor have those of
    another length than the vector of the smallest id. Where the length is no
    multiple of ``positions``, zeros are appended. Repeated rows and null ids
    count like others; null ids come last. Components beyond LARGEST count as it.
    """
    kept = vectors.where(usable(F.col("vector")))

    def first_vectors() -> pa.Array:
        return kept.orderBy(F.isnull("vec_id"), "vec_id", "vector").limit(entries).select("vector").toArrow()["vector"].combine_chunks()

    first = first_vectors()
    if not len(first):
        nothing = kept.select("*", F.array().cast("array<int>").alias("code"), F.lit(0).cast("long").alias("error"))
        return nothing, np.zeros((positions, 0, 0), np.int64)
    dimensions = len(first[0])
    kept = kept.where(F.size("vector") == dimensions)
    if any(len(x) != dimensions for x in first):
        first = first_vectors()
    books = _cut(first, dimensions, positions, scale)
    width = books.shape[2]
    rows = kept.count()
    owners = max(vectors.sparkSession.sparkContext.defaultParallelism, math.ceil(rows * positions / OWNER_MEMBERS))

    def begin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key = batch.column("key")
            keys = np.empty(len(key), KEY)
            keys["id"], keys["hash"] = (key.field(c).to_numpy() for c in ("id", "hash"))
            parts = _cut(batch.column("vector"), dimensions, positions, scale)
            yield _batch([b for p in range(positions) for b in _blocks(p, keys, parts[p], nearest(parts[p], books[p])[0], -1)])

    def reassign(books: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield _batch([b for p, keys, parts, was in _members(batch, width) for b in _blocks(p, keys, parts, nearest(parts, books[p])[0], was)])
        return run

    assigned = kept.select(_vector_key().alias("key"), "vector").mapInArrow(begin, MEMBERS).persist()
    members = _deal(assigned, assigned, owners).persist()
    held = [assigned, members]
    for left in reversed(range(rounds)):
        sums = [F.sum(F.col("sums")[c]).alias(f"sum{c}") for c in range(width)]
        moved = books.copy()
        for r in members.groupBy("position", "entry").agg(F.sum("members").alias("total"), *sums).collect():  # a row for each codebook entry
            moved[r.position, r.entry] = [r[f"sum{c}"] // r.total for c in range(width)]
        books = moved
        if left:
            assigned = members.mapInArrow(reassign(books), MEMBERS).persist()
            members = assigned.where("not moved").unionByName(_deal(assigned.where("moved"), assigned, owners)).coalesce(owners).persist()
            held += [assigned, members]

    groups = max(1, math.ceil(rows / GROUP_VECTORS))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for p, keys, parts, _ in _members(batch, width):
                entry, far = nearest(parts, books[p])
                group = keys["id"].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)
                group = (group * np.uint64(groups)) >> np.uint64(32)
                order = np.argsort(group, kind="stable")
                cuts = np.flatnonzero(np.r_[True, np.diff(group[order]) != 0, True])
                out += [(int(group[order[a]]), p, keys[order[a:b]].tobytes(), entry[order[a:b]].astype("<i2").tobytes(), far[order[a:b]].tobytes())
                        for a, b in zip(cuts, cuts[1:])]
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in out], kind) for i, kind in enumerate((pa.int32(), pa.int32(), *[pa.binary()] * 3))],
                                             names=["grp", "position", "keys", "entries", "errors"])

    def join(group: pa.Table) -> pa.Table:
        codes, total, names = None, None, None
        for p in range(positions):
            some = group.filter(pc.equal(group["position"], p))
            keys, entry, far = (np.frombuffer(b"".join(some[c].to_pylist()), kind) for c, kind in (("keys", KEY), ("entries", "<i2"), ("errors", "<i8")))
            order = np.lexsort((keys["hash"], keys["id"]))  # repeated rows have equal codes
            if codes is None:
                names, codes, total = keys[order], np.empty((len(keys), positions), np.int32), np.zeros(len(keys), np.int64)
            codes[:, p] = entry[order]
            total += far[order]
        new = np.r_[True, names[1:] != names[:-1]]
        return pa.table({"id": names["id"][new], "hash": names["hash"][new],
                         "code": pa.FixedSizeListArray.from_arrays(codes[new].ravel(), positions).cast(pa.list_(pa.int32())), "error": total[new]})

    codes = stored(members.mapInArrow(finish, "grp int, position int, keys binary, entries binary, errors binary")
                   .groupBy("grp").applyInArrow(join, "id long, hash int, code array<int>, error long"), "vector-codes")
    for df in held:
        df.unpersist()
    keyed = kept.select(F.struct("*").alias("row"), _vector_key().alias("key")).select("row", "key.id", "key.hash")
    return keyed.join(codes, ["id", "hash"]).select("row.*", "code", "error"), books


def codebook_digest(books: np.ndarray) -> str:
    """SHA-256 of all components by position, entry and place, in decimal, between commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()

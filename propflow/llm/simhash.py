"""Link documents whose SimHash fingerprints differ in few bits.

Every link is found, without comparing all pairs. Two fingerprints that differ
in at most 4 of 64 bits differ in at most 1 bit of some third of them, so there
is one vantage-point tree for each third. A node of a tree parts fingerprints by
their Hamming distance from a vantage point. By the triangle inequality a
neighbour across the border lies within the radius of it, so only fingerprints
near a border are looked up on the other side as well.

The upper levels of a tree are grown on a sample and only deal fingerprints to
shards; each shard grows its own lower levels. Documents with equal fingerprints
are one from the start, so a shard holds no more than the distinct ones.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propflow.llm.components import connected_components, stored
from propflow.llm.words import NOT_SPACE, find_words, lower_ascii, slices, text_buffer

#: Fingerprints that live in one shard, about.
SHARD_PRINTS = 1 << 15
#: Fingerprints sampled for each shard when the upper levels are grown.
SAMPLED_FOR_SHARD = 64
#: Sets of which no more pairs than this can be made are compared directly.
FEW_PAIRS = 1 << 16
SLICE_BYTES = 8 << 20

#: For each byte, its eight bits as eight numbers of one byte, lowest first.
_LANES = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").view("<u8").ravel()


# -- fingerprints --------------------------------------------------------------------

def _majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A value for each run of ``counts`` hashes, with the bits set that over half of them have."""
    out = np.zeros(len(counts), np.uint64)
    some = np.flatnonzero(counts)
    if not len(some):
        return out
    # Lanes of one byte hold sums of up to 255 hashes, so long runs are summed in parts.
    size = counts[some]
    parts = -(-size // 255)
    first_part = np.cumsum(parts) - parts
    begins = np.repeat(np.cumsum(size) - size, parts) + 255 * (np.arange(parts.sum()) - np.repeat(first_part, parts))
    octets = hashes.astype("<u8").view(np.uint8).reshape(-1, 8)
    ones = np.empty((len(some), 64), bool)
    for k in range(8):
        sums = np.add.reduceat(_LANES[octets[:, k]], begins).view(np.uint8).reshape(-1, 8)
        total = np.add.reduceat(sums.astype(np.int64), first_part, axis=0)
        ones[:, 8 * k:8 * k + 8] = 2 * total > size[:, None]
    out[some] = np.packbits(ones, axis=1, bitorder="little").view("<u8").ravel()
    return out


def text_fingerprints(column: pa.Array, n: int) -> np.ndarray:
    """The fingerprint of each text, zero for those without words."""
    data, offsets = text_buffer(column)
    data = lower_ascii(data)
    starts, ends, bounds = find_words(data, offsets, NOT_SPACE)
    # All words, each followed by one space, so that a shingle is a stretch of bytes.
    length = ends - starts
    inside = NOT_SPACE[data]
    joined = np.full(length.sum() + len(length), 0x20, np.uint8)
    begin = np.cumsum(length + 1) - length - 1
    joined[np.arange(length.sum()) + np.repeat(np.arange(len(length)), length)] = data[inside]
    words = np.diff(bounds)
    counts = np.where(words > 0, np.maximum(words - n + 1, 1), 0)
    row = np.repeat(np.arange(len(words)), counts)
    first = bounds[row] + np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    last = np.minimum(first + n, bounds[row + 1]) - 1
    text, digest = joined.tobytes(), xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(text[a:b], 42) for a, b in zip(begin[first].tolist(), (begin[last] + length[last]).tolist())),
                         np.uint64, len(row))
    return _majority_bits(hashes, counts)


def fingerprints(docs: DataFrame, n: int = 4) -> DataFrame:
    """(doc_id, fingerprint): the SimHash of each text over its ``n``-word shingles, as a signed 64-bit number.

    Words are lower-cased (A-Z) and stand between white space; a shingle counts
    as often as it occurs, and a shorter text is one shingle. A bit is set if
    over half of the shingles' XXH64 hashes (seed 42) have it. A null text or
    one without words has fingerprint zero.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", SLICE_BYTES):
            prints = text_fingerprints(part.column("text"), n).view(np.int64)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(prints)], names=["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        run, "doc_id long, fingerprint long")


# -- vantage-point trees --------------------------------------------------------------

class Node(NamedTuple):
    """What lies within ``radius`` of ``point`` is ``inner``; both sides are nodes or numbers of shards."""
    point: int
    radius: int
    inner: Node | int
    outer: Node | int


def _border(values: np.ndarray) -> tuple[np.uint64, int] | None:
    """A vantage point and a radius that part ``values`` about evenly, or None if they are all equal."""
    point = values[len(values) // 2]
    far = np.bitwise_count(values ^ point)
    radius = int(np.median(far))
    if radius == far.max():
        radius -= 1
    return (point, radius) if radius >= 0 else None


def grow(sample: np.ndarray, most: int, shards: list[int]) -> Node | int:
    """A tree whose leaves hold up to ``most`` values of the sample; leaves are numbered in ``shards``."""
    border = _border(sample) if len(sample) > most else None
    if border is None:
        shards.append(len(shards))
        return shards[-1]
    inside = np.bitwise_count(sample ^ border[0]) <= border[1]
    return Node(int(border[0]), border[1], grow(sample[inside], most, shards), grow(sample[~inside], most, shards))


def deal(tree: Node | int, values: np.ndarray, reach: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(shard, those that live there, those that look for neighbours there), as positions in ``values``.

    Of two neighbours that live in different shards, exactly one visits the other's.
    """
    todo = [(tree, np.arange(len(values)), np.arange(0))]
    while todo:
        node, home, visit = todo.pop()
        if not len(home) and not len(visit):
            continue
        if isinstance(node, int):
            yield node, home, visit
            continue
        point = np.uint64(node.point)
        at_home, visiting = (np.bitwise_count(values[x] ^ point).astype(np.int64) for x in (home, visit))
        beyond = home[(at_home > node.radius) & (at_home <= node.radius + reach)]
        todo.append((node.inner, home[at_home <= node.radius], np.r_[beyond, visit[visiting <= node.radius + reach]]))
        todo.append((node.outer, home[at_home > node.radius], visit[visiting > node.radius - reach]))


def _merge(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Give everything that the links (i, j) connect the same, smallest root."""
    while True:
        a, b = root[i], root[j]
        apart = a != b
        if not apart.any():
            return
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root != (up := root[root])).any():
            root[:] = up


def neighbours(prints: np.ndarray, values: np.ndarray, home: int, most_bits: int, reach: int) -> np.ndarray:
    """For each fingerprint the position of one that it is linked to, directly or through others.

    The first ``home`` live here and are compared with each other and with the visitors that follow them.
    """
    root = np.arange(len(prints))

    def compare(left: np.ndarray, right: np.ndarray) -> None:
        rows = max(1, 4 * FEW_PAIRS // max(1, len(right)))
        for start in range(0, len(left), rows):
            some = left[start:start + rows]
            i, j = np.nonzero(np.bitwise_count(prints[some][:, None] ^ prints[right]) <= most_bits)
            if len(i):
                _merge(root, some[i], right[j])

    todo = [(np.arange(home), None), (np.arange(home, len(prints)), np.arange(home))]
    while todo:
        left, right = todo.pop()
        mine = left if right is None else right
        border = _border(values[mine]) if len(left) * len(mine) > FEW_PAIRS else None
        if border is None:
            compare(left, mine)
            continue
        point, radius = border
        far = np.bitwise_count(values[left] ^ point).astype(np.int64)
        if right is None:
            inner, outer = left[far <= radius], left[far > radius]
            todo += [(inner, None), (outer, None), (left[(far > radius) & (far <= radius + reach)], left[(far <= radius) & (far > radius - reach)])]
        else:
            inside = np.bitwise_count(values[right] ^ point) <= radius
            todo += [(left[far <= radius + reach], right[inside]), (left[far > radius - reach], right[~inside])]
    return root


# -- links ------------------------------------------------------------------------------

def _parts(most_bits: int) -> tuple[list[np.uint64], int]:
    """Masks of the parts that fingerprints are cut into, and in how many bits neighbours differ at most in one of them."""
    count = most_bits // 2 + 1
    cuts = [64 * i // count for i in range(count + 1)]
    return [np.uint64((1 << b) - (1 << a)) for a, b in zip(cuts, cuts[1:])], most_bits // count


def linked_fingerprints(distinct: DataFrame, most_bits: int = 4) -> DataFrame:
    """(a, b): links that connect all of ``distinct`` (fingerprint) that differ in up to ``most_bits`` bits, one way or another."""
    masks, reach = _parts(most_bits)
    shards = math.ceil(distinct.count() / SHARD_PRINTS)
    trees, numbers = [], []
    if shards > 1:
        # The sample grows with the number of shards: 64 fingerprints stand for 32768.
        chosen = F.pmod(F.xxhash64("fingerprint"), F.lit(SHARD_PRINTS // SAMPLED_FOR_SHARD)) == 0
        sample = distinct.where(chosen).select("fingerprint").toArrow()["fingerprint"].to_numpy().view(np.uint64)
        sample = np.sort(sample)
    for mask in masks:
        trees.append(grow(np.random.default_rng(0).permutation(sample) & mask, SAMPLED_FOR_SHARD, numbers) if shards > 1
                     else grow(np.zeros(0, np.uint64), 1, numbers))
    trees = distinct.sparkSession.sparkContext.broadcast(trees)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch.column("fingerprint").to_numpy().view(np.uint64)
            out = [(part, shard, prints[home].tobytes(), prints[visit].tobytes())
                   for part, tree in enumerate(trees.value) for shard, home, visit in deal(tree, prints & masks[part], reach)]
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in out], kind) for i, kind in
                                              enumerate((pa.int32(), pa.int32(), pa.binary(), pa.binary()))], names=["part", "shard", "home", "visit"])

    def search(shard: pa.Table) -> pa.Table:
        home, visit = (np.frombuffer(b"".join(shard[c].to_pylist()), np.uint64) for c in ("home", "visit"))
        prints = np.concatenate([np.sort(home), np.sort(visit)])
        root = neighbours(prints, prints & masks[shard["part"][0].as_py()], len(home), most_bits, reach)
        some = np.flatnonzero(root != np.arange(len(root)))
        return pa.table({"a": prints[some].view(np.int64), "b": prints[root[some]].view(np.int64)})

    return distinct.select("fingerprint").mapInArrow(send, "part int, shard int, home binary, visit binary").groupBy(
        "part", "shard").applyInArrow(search, "a long, b long")


def link_similar_fingerprints(docs: DataFrame, n: int = 4, most_bits: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id): one row for each document.

    Documents link when their ``fingerprints`` differ in at most ``most_bits``
    bits. ``component_id`` is the smallest id reachable by links, the
    document's own included. ``fingerprint`` has 16 hexadecimal digits.

    Only ``doc_id`` (an integer) and ``text`` are read. Texts without words have
    fingerprint zero and link like any others. Repeated rows link with each
    other; a null id is null in the result unless a linked document has one.
    """
    prints = stored(fingerprints(docs, n), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id")), "distinct-fingerprints")
    roots = connected_components(linked_fingerprints(distinct, most_bits)).withColumnRenamed("node", "fingerprint")
    groups = distinct.join(roots, "fingerprint")
    least = groups.groupBy("root").agg(F.min("least_id").alias("component_id"))
    linked = groups.join(least, "root").select("fingerprint", "component_id")
    components = distinct.join(linked, "fingerprint", "left").select("fingerprint", F.coalesce("component_id", "least_id").alias("component_id"))
    return prints.join(components, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")

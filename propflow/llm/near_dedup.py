"""Link documents whose sets of word shingles are nearly the same.

Two documents link when the Jaccard similarity of their shingle sets reaches
the threshold. Links are exact: no sampling and no cap on partners.

1. Every shingle learns in how many documents it occurs (``exchange``).
   A shingle that no other document has cannot be shared, so a document of
   which too few shingles are shared has no link and needs no further work.
   Documents with the same set are one from here on.
2. The join is size-aware. A set of few shingles is entered under each pair of
   its rarest shingles, a larger one under each single rare shingle; sets near
   the boundary are entered both ways. Any two sets that link meet under at
   least one key. The boundary is where entering pairs stops being cheaper
   than scanning the lists of single shingles.
3. All sets that meet under a key also meet at the key's smallest set. Sets
   are sent there, once for each such set, and compared by scanning inverted
   lists; a large meeting is cut into blocks that are compared pair by pair.
"""

from __future__ import annotations

import hashlib
import math
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propflow.llm import exchange
from propflow.llm.components import connected_components, stored
from propflow.llm.document_keys import document_key
from propflow.llm.document_keys import keys_of as document_keys
from propflow.llm.words import (NOT_SPACE, find_words, hash_order, hash_runs, hash_words, join_hashes, lower_ascii, spread,
                                text_buffer, windows)

#: A meeting of more shingles than this is compared in blocks of this size.
BLOCK_SHINGLES = 2_000_000
#: So many entries of an inverted list are scanned in the time that one key takes to be shuffled.
SCANS_FOR_ONE_KEY = 1000
SETS = "doc_id long, document binary, n_shingles long, node long, shared binary, counts binary"


def shingle_sets(group: pa.Table, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, tuple]:
    """The distinct shingles of a group by the first document that has them, that document, and in how many they occur.

    Last come the sets: the shingles of each document by hash, the documents'
    bounds among them, and the place of each shingle in the first array.
    """
    data, offsets = text_buffer(group["text"])
    data = lower_ascii(data)
    starts, ends, bounds = find_words(data, offsets, NOT_SPACE)
    words = hash_words(data, starts, ends)
    at, counts = windows(bounds, n)
    runs, rows = hash_runs(words, n)[at], np.repeat(np.arange(len(counts)), counts)
    length = np.diff(bounds)
    for k in range(1, n):  # shorter documents: the whole sequence
        short = np.flatnonzero(length == k)
        if len(short):
            whole = join_hashes(hash_runs(words, k)[bounds[short]], np.full(len(short), k, np.uint64))
            runs, rows = np.concatenate([runs, whole]), np.concatenate([rows, short])
    # Shingles get numbers by hash. Pairs of such small numbers, packed into one value, sort much faster than by two keys.
    order = hash_order(runs)
    runs = runs[order]
    new = np.r_[True, runs[1:] != runs[:-1]][:len(runs)]
    names = runs[new]
    pairs = _pack(np.cumsum(new) - 1, rows[order])
    name, row = _unpack(pairs[np.r_[True, pairs[1:] != pairs[:-1]][:len(pairs)]])
    begins = np.flatnonzero(np.r_[True, name[1:] != name[:-1]][:len(name)])
    times = np.diff(np.r_[begins, len(name)])
    first, by_first = _unpack(_pack(row[begins], np.arange(len(names))))
    place = np.empty(len(names), np.int64)
    place[by_first] = np.arange(len(names))
    row, name = _unpack(_pack(row, name))
    return names[by_first], first, times[by_first], (names[name], np.searchsorted(row, np.arange(len(counts) + 1)), place[name])


def _pack(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Pairs of numbers below 2^31 as one value each, in ascending order."""
    return np.sort(high << 32 | low)


def _unpack(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return pairs >> 32, pairs & 0xFFFFFFFF


def _log_count(keys: np.ndarray, ids: np.ndarray, groups: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """In how many documents each key occurs, as 8 * log2."""
    return np.minimum(255, np.round(8 * np.log2(exchange.totals(keys, numbers))))


def least_shared(n: int | np.ndarray, percent: int) -> int | np.ndarray:
    """The fewest shingles that a set of ``n`` shares with any set it links with."""
    return -(-n * percent // 100)


def _document_sets(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """SETS: shared shingles, rarest first, for documents that may have a link; null for the others."""

    def keys_of(group: pa.Table) -> tuple:
        keys, rows, numbers, sets = shingle_sets(group, n)
        return keys, rows, np.minimum(numbers, 255), sets

    def finish(grp: int, group: pa.Table, found: tuple, said: np.ndarray) -> pa.Table:
        runs, bounds, place = found[3]
        counts, size = said[place], np.diff(bounds)
        shared = np.diff(np.r_[0, np.cumsum(counts > 0)][bounds])
        may = (size > 0) & (shared >= least_shared(size, percent))
        nodes, sets, numbers = [None] * len(size), [None] * len(size), [None] * len(size)
        for i in np.flatnonzero(may):
            keys, c = runs[bounds[i]:bounds[i + 1]], counts[bounds[i]:bounds[i + 1]]
            nodes[i] = int.from_bytes(hashlib.blake2b(keys.tobytes(), digest_size=8).digest(), "little", signed=True)
            order = np.lexsort((keys, c))[size[i] - shared[i]:]
            sets[i], numbers[i] = keys[order].tobytes(), c[order].tobytes()
        return pa.table({"doc_id": group["doc_id"], "document": document_keys(group), "n_shingles": size.astype(np.int64), "node": pa.array(nodes, pa.int64()),
                         "shared": pa.array(sets, pa.binary()), "counts": pa.array(numbers, pa.binary())})

    dealt, buckets = exchange.deal_documents(docs)
    # Counts only sort and rule out: two shingles counted as one cost work, never a link.
    replies = exchange.ask(dealt, buckets, keys_of, _log_count, key_bytes=5)
    return exchange.with_replies(dealt, replies, buckets, keys_of, finish, SETS)


def _prefix(size: int, shared: int, percent: int, least: int) -> int:
    """How many of the rarest shared shingles hold ``least`` shingles common with any linked set."""
    return min(shared, max(0, size - least_shared(size, percent) + least - (size - shared)))


def _costs(batches, percent: int):
    """For each set: the keys to shuffle if entered by pairs, and the keys and scans if by single shingles."""
    for batch in batches:
        out = []
        for size, counts in zip(batch["n_shingles"].to_pylist(), batch["counts"]):
            c = np.frombuffer(counts.as_buffer(), np.uint8)
            two, one = (_prefix(size, len(c), percent, k) for k in (2, 1))
            out.append((size, float(math.comb(two, 2)), one + float(np.exp2(c[:one] / 8.0).sum()) / SCANS_FOR_ONE_KEY))
        yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in out], t) for i, t in enumerate((pa.int64(), pa.float64(), pa.float64()))],
                                         names=["n_shingles", "pairs", "scans"])


def cheapest_boundary(sets: DataFrame, percent: int) -> int:
    """The size up to which entering pairs of shingles costs less than scanning lists.

    Sizes are summed in steps of a quarter of a power of two, so the driver
    sees a few dozen rows for any corpus.
    """
    step = F.floor(4 * F.log2("n_shingles"))
    costs = (sets.mapInArrow(lambda b: _costs(b, percent), "n_shingles long, pairs double, scans double")
             .groupBy(step.alias("step")).agg(F.max("n_shingles").alias("to"), F.sum("pairs").alias("pairs"), F.sum("scans").alias("scans"))
             .orderBy("step").collect())
    best, saved, boundary = 0.0, 0.0, 0
    for row in costs:
        saved += row.scans - row.pairs
        if saved > best:
            best, boundary = saved, row.to
    return boundary


def _entries(batches, percent: int, boundary: int):
    """(key, node, large) for the keys under which each set is entered."""
    for batch in batches:
        keys, nodes, large = [], [], []
        for size, node, shared in zip(batch["n_shingles"].to_pylist(), batch["node"].to_pylist(), batch["shared"]):
            tokens = np.frombuffer(shared.as_buffer(), np.uint64)
            found = []
            if size <= boundary:
                first = tokens[:_prefix(size, len(tokens), percent, 2)]
                pairs = np.array(list(combinations(range(len(first)), 2)), np.int64).reshape(-1, 2)
                found.append((join_hashes(first[pairs[:, 0]], first[pairs[:, 1]]), True))
            if size * 100 > boundary * percent:  # may link with a set above the boundary
                found.append((tokens[:_prefix(size, len(tokens), percent, 1)], size > boundary))
            for part, flag in found:
                keys.append(part.view(np.int64))
                nodes.append(np.full(len(part), node))
                large.append(np.full(len(part), flag))
        if keys:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (keys, nodes, large)], names=["key", "node", "large"])


def _compare(meeting: pa.Table, percent: int) -> pa.Table:
    """Links among the sets of one block pair: each set's root here, and the documents it links with."""
    meeting = meeting.combine_chunks()
    mine, (i, j) = meeting["meet"][0].as_py(), (meeting[c][0].as_py() for c in ("i", "j"))
    size, node, copies, block = (meeting[c].to_numpy() for c in ("n_shingles", "node", "copies", "block"))
    order = np.argsort(node)
    tokens = [np.frombuffer(x.as_buffer(), np.uint64) for x in meeting["shared"]]
    length = np.array([len(x) for x in tokens])
    names, flat = np.unique(np.concatenate(tokens), return_inverse=True)
    lists = np.argsort(flat, kind="stable")
    list_bounds = np.searchsorted(flat[lists], np.arange(len(names) + 1))
    owner = np.repeat(np.arange(len(size)), length)[lists]
    ends = np.cumsum(length)
    places = meeting["meets"].to_pylist()
    alone = np.array([len(p) == 1 for p in places])
    root, linked = np.arange(len(size)), np.zeros(len(size), np.int64)

    def top(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    seen = np.zeros(len(size), bool)
    for x in order:
        mine_tokens = flat[ends[x] - length[x]:ends[x]]
        begin = list_bounds[mine_tokens]
        common = np.bincount(owner[spread(begin, list_bounds[mine_tokens + 1] - begin)], minlength=len(size))
        ok = seen & (100 * common >= percent * (size + size[x] - common)) & (common > 0)
        if i != j:
            ok &= block != block[x]
        seen[x] = True
        for y in np.flatnonzero(ok):
            # Two sets can meet in several places; the smallest of these counts the link.
            if alone[x] or alone[y] or min(set(places[x]) & set(places[y])) == mine:
                linked[x] += copies[y]
                linked[y] += copies[x]
                a, b = top(x), top(y)
                if a != b:
                    root[max(a, b)] = min(a, b)
    some = np.flatnonzero(linked)
    return pa.table({"node": node[some], "root": node[[top(x) for x in some]].astype(np.int64), "links": linked[some]})


def group_near_duplicates(docs: DataFrame, n: int = 5, percent: int = 75) -> DataFrame:
    """``link_near_duplicates`` with each row's ``document_key`` as ``document`` and a number of its group as ``root``.

    Unlike ``component_id``, ``root`` is right for null and repeated ids too. It
    is null for documents without words and for some that have no links.
    """
    sets = stored(_document_sets(docs, n, percent), "shingle-sets")
    classes = stored(sets.where("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("least_id"), F.count("*").alias("copies"), F.first("n_shingles").alias("n_shingles"),
        F.first("shared").alias("shared"), F.first("counts").alias("counts")), "shingle-classes")

    boundary = cheapest_boundary(classes.where("n_shingles > 2"), percent)
    # Sets of one or two shingles link only with equal ones.
    entries = classes.where("n_shingles > 2").select("n_shingles", "node", "shared").mapInArrow(
        lambda b: _entries(b, percent, boundary), "key long, node long, large boolean")
    lists = (entries.groupBy("key").agg(F.min("node").alias("meet"), F.max("node").alias("other"), F.max("large").alias("large"))
             .where("meet <> other and large"))
    places = entries.join(lists.select("key", "meet"), "key").groupBy("node").agg(F.collect_set("meet").alias("meets"))
    members = (places.join(classes.drop("counts"), "node").withColumn("meet", F.explode("meets")))
    members = stored(members, "meetings")
    blocks = members.groupBy("meet").agg(
        F.ceil(F.sum(F.octet_length("shared") / 8) / F.lit(BLOCK_SHINGLES)).cast("int").alias("blocks"))
    dealt = (members.join(blocks, "meet").withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
             .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("i", F.least("block", "with")).withColumn("j", F.greatest("block", "with"))
             .select("meet", "i", "j", "block", "node", "n_shingles", "copies", "shared", "meets")
             .repartition("meet", "i", "j"))  # else all blocks of a large meeting stay in one task
    found = stored(dealt.groupBy("meet", "i", "j").applyInArrow(
        lambda t: _compare(t, percent), "node long, root long, links long"), "near-links")

    roots = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    classes = (classes.select("node", "least_id", "copies").join(roots, "node", "left")
               .join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
               .withColumn("root", F.coalesce("root", "node")))
    least = classes.groupBy("root").agg(F.min("least_id").alias("component_id"))
    groups = classes.join(least, "root").select(
        "node", "root", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return (sets.select("doc_id", "document", "n_shingles", "node").join(groups, "node", "left")
            .select("doc_id", "document", "root", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
                    F.coalesce("n_links", F.lit(0)).alias("n_links")))


def link_near_duplicates(docs: DataFrame, n: int = 5, percent: int = 75) -> DataFrame:
    """(doc_id, n_shingles, component_id, n_links): one row for each document.

    Words are lower-cased (A-Z) and stand between white space; a document's set
    holds its distinct runs of ``n`` words, or the whole sequence if it has
    fewer. ``component_id`` is the smallest id reachable by links, the
    document's own included, and ``n_links`` the number of documents it links
    with directly.

    Only ``doc_id`` (an integer) and ``text`` are read. A null text or one
    without words has an empty set and no links. Repeated rows link with each
    other like any two equal texts; a null id is null in the result unless the
    document links with one that has an id.
    """
    return group_near_duplicates(docs, n, percent).select("doc_id", "n_shingles", "component_id", "n_links")


def drop_near_duplicates(docs: DataFrame, n: int = 5, percent: int = 75) -> DataFrame:
    """The rows of ``docs``, with all their columns, less all but one document of each linked group.

    The smallest id of a group stays; a null id comes last. Rows that agree in
    id and text are one document repeated, and the first of them stands for all.
    """
    best = F.min(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "document")).alias("best")
    alone = F.when(F.isnull("root"), F.col("document")).alias("alone")
    kept = group_near_duplicates(docs, n, percent).groupBy("root", alone).agg(best).select("best.document")
    packed = docs.select(F.struct("*").alias("doc"), document_key().alias("document"))
    return packed.join(kept, "document").groupBy("document").agg(F.first("doc").alias("doc")).select("doc.*")

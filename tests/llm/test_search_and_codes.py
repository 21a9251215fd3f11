"""Fingerprint links, vector codes and ranked search against brute force."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest
import xxhash

from propflow.llm import ranked_search, simhash, vector_codes

lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(lower))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("shard", [1 << 15, 8])
def test_similar_fingerprints(docs, rows, monkeypatch, shard):
    monkeypatch.setattr(simhash, "SHARD_PRINTS", shard)
    monkeypatch.setattr(simhash, "SAMPLED_FOR_SHARD", 4)
    prints = [fingerprint(r[1]) for r in rows]
    last = 1 << 70
    least = [last if r[0] is None else r[0] for r in rows]
    for _ in rows:
        least = [min(c for q, c in zip(prints, least) if (p ^ q).bit_count() <= 4) for p in prints]
    want = Counter((r[0], f"{p:016x}", None if c == last else c) for r, p, c in zip(rows, prints, least))
    got = simhash.link_similar_fingerprints(docs).collect()
    assert Counter(map(tuple, got)) == want
    assert len({c for _, _, c in want}) < len({p for _, p, _ in want})


def test_trees_find_every_neighbour():
    """Whatever a tree looks like, two neighbours meet in exactly one shard."""
    import numpy as np
    rng = np.random.default_rng(1)
    values = np.unique(rng.integers(0, 1 << 21, 3000, dtype=np.uint64))
    shards = []
    tree = simhash.grow(rng.permutation(values), 40, shards)
    met = Counter()
    for _, home, visit in simhash.deal(tree, values, 1):
        near = np.bitwise_count(values[np.r_[home, visit]][:, None] ^ values[home]) == 1
        met.update(tuple(sorted((int(np.r_[home, visit][i]), int(home[j])))) for i, j in zip(*np.nonzero(near)) if i > j)
    want = {(i, int(j)) for i, v in enumerate(values) for j in np.flatnonzero(np.bitwise_count(values ^ v) == 1) if i < j}
    assert len(shards) > 50 and set(met) == want and set(met.values()) == {1}


VECTORS = "vec_id long, vector array<float>, label int, position string, entry int"


def vector_rows():
    rng = random.Random(3)
    centres = [[rng.gauss(0, 1) for _ in range(10)] for _ in range(6)]
    rows = [(i, [c + rng.gauss(0, .2) for c in rng.choice(centres)], rng.choice([1, 2, None]), "p", 4) for i in range(150)]
    odd = [None, [], [1.0] * 9 + [None], [1.0] * 9 + [math.nan], [1.0] * 9 + [math.inf], [1.0] * 8]
    return rows + [(200 + i, v, 1, "p", 4) for i, v in enumerate(odd)] + [rows[3], rows[3], (None, rows[4][1], 2, "p", 4), (5, rows[6][1], 2, "p", 4)]


@pytest.mark.parametrize("rounds", [0, 1, 4])
def test_vector_codes(spark, monkeypatch, rounds):
    monkeypatch.setattr(vector_codes, "OWNER_MEMBERS", 10)
    frame = spark.createDataFrame(vector_rows(), VECTORS)
    kept = spark.createDataFrame([r for r in vector_rows() if r[1] and len(r[1]) == 10 and all(x is not None and math.isfinite(x) for x in r[1])], VECTORS).collect()
    kept.sort(key=lambda r: (r.vec_id is None, r.vec_id or 0, r.vector))
    whole = [[math.floor(256 * x) for x in r.vector] + [0, 0] for r in kept]  # four parts of three
    parts = [[v[3 * p:3 * p + 3] for v in whole] for p in range(4)]
    books = [[list(x) for x in part[:8]] for part in parts]
    nearest = lambda x, book: min((sum((a - b) ** 2 for a, b in zip(x, e)), k) for k, e in enumerate(book))
    for _ in range(rounds):
        for part, book in zip(parts, books):
            members = defaultdict(list)
            for x in part:
                members[nearest(x, book)[1]].append(x)
            for k, xs in members.items():
                book[k] = [sum(c) // len(xs) for c in zip(*xs)]
    want = Counter()
    for i, r in enumerate(kept):
        found = [nearest(part[i], book) for part, book in zip(parts, books)]
        want[r.vec_id, r.label, tuple(k for _, k in found), sum(d for d, _ in found)] += 1
    coded, learned = vector_codes.compress_vectors(frame, positions=4, entries=8, rounds=rounds)
    assert coded.columns == [*frame.columns, "code", "error"]
    assert Counter((r.vec_id, r.label, tuple(r.code), r.error) for r in coded.collect()) == want
    assert learned.tolist() == books


def test_no_vectors(spark):
    coded, books = vector_codes.compress_vectors(spark.createDataFrame([(1, None, 1, "p", 1)], VECTORS))
    assert coded.count() == 0 and not books.size


def test_ranked_documents(spark, docs, rows, monkeypatch):
    monkeypatch.setattr(ranked_search, "SEGMENT_BYTES", 500)
    monkeypatch.setattr(ranked_search, "BLOCK_BYTES", 300)
    monkeypatch.setattr(ranked_search, "BUCKET", 4)
    words_of = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(lower))
    texts = [rows[30][1][:200], "ONE two, one", None, "...", "zzz", rows[40][1], rows[40][1], rows[20][1]]
    items = [(f"i{k // 2}", t) for k, t in enumerate(texts)]
    counted = [(r[0], Counter(words_of(r[1]))) for r in rows if words_of(r[1])]
    total = sum(sum(c.values()) for _, c in counted)
    held = Counter(w for _, c in counted for w in c)
    want = Counter()
    for item, text in items:
        scores = []
        for doc_id, count in counted:
            m = 75 + 25 * sum(count.values()) * len(counted) // total
            score = sum(math.floor(1000 * math.log((2 * len(counted) + 2) / (2 * held[w] + 1))) * (10 ** 9 * count[w] // (1000 * count[w] + 12 * m))
                        for w in words_of(text) if w in count)
            scores += [(-score, doc_id is None, doc_id or 0)] if score else []
        want.update((item, k + 1, None if no_id else doc_id, -s) for k, (s, no_id, doc_id) in enumerate(sorted(scores)[:5]))
    frame = spark.createDataFrame(items, "item_id string, text string")
    assert Counter(map(tuple, ranked_search.rank_documents(docs, frame, most=5).collect())) == want
    assert len(want) > 15


def test_empty_tables(spark, docs, no_docs):
    items = spark.createDataFrame([(1, "one two")], "item_id int, text string")
    assert simhash.link_similar_fingerprints(no_docs).count() == 0
    assert ranked_search.rank_documents(no_docs, items).count() == 0
    assert ranked_search.rank_documents(docs, items.limit(0)).count() == 0

"""Exact, line, passage and near-duplicate operators against brute force."""

import random
import re
from collections import Counter, defaultdict

from propflow.llm import exact_dedup, line_dedup, near_dedup, substring_dedup
from propflow.llm.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LAST = (1 << 63) - 1
lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def unique_ids(rows):
    """One row for each id, as the order of rows that share an id is not defined."""
    return sorted({r[0]: r for r in rows if r[0] is not None}.values())


def test_exact_duplicates(docs, rows):
    groups = defaultdict(list)
    for r in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", r[1] or "")].append((-len(r[1] or ""), LAST if r[0] is None else r[0]))
    want = Counter((i, min(g)[1], len(g)) for g in groups.values() for _, i in g)
    got = exact_dedup.find_exact_duplicates(docs).collect()
    known = lambda i: LAST if i is None else i
    assert Counter((known(r.doc_id), known(r.keep_id), r.group_size) for r in got) == want
    assert sum(r.kept for r in got) == len(groups)
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)


def test_repeated_passages(spark, docs, rows):
    seen, want = set(), {}
    for r in unique_ids(rows):
        words = WORD.findall(r[1] or "")
        keep = [True] * len(words)
        for i in range(len(words) - 19):
            window = tuple(words[i:i + 20])
            if window in seen:
                keep[i:i + 20] = [False] * 20
            seen.add(window)
        want[r[0]] = (len(words), keep.count(False), " ".join(w for w, k in zip(words, keep) if k))
    got = substring_dedup.remove_repeated_passages(spark.createDataFrame(unique_ids(rows), docs.schema)).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == want
    assert any(w[1] for w in want.values())
    assert substring_dedup.remove_repeated_passages(docs).count() == len(rows)


def test_near_duplicates(spark, docs, rows):
    sets = {}
    for r in unique_ids(rows):
        words = WORD.findall((r[1] or "").translate(lower))
        sets[r[0]] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    root, links = {i: i for i in sets}, Counter()
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                links.update((a, b))
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = {i: new if r == old else r for i, r in root.items()}
    got = near_dedup.link_near_duplicates(spark.createDataFrame(unique_ids(rows), docs.schema)).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == {i: (len(sets[i]), root[i], links[i]) for i in sets}
    assert len(links) > 5
    kept = near_dedup.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and 0 < kept.count() < len(rows)


def test_near_copies_with_missing_or_repeated_ids_go(spark):
    text = lambda k, last="": " ".join([f"{k}{i}" for i in range(40)] + [last])
    rows = [(7, text("a")), (7, text("a", "x")), (7, text("b")), (None, text("a", "y")), (None, text("c")), (None, text("c", "x")),
            (3, text("d")), (3, text("d"))]
    kept = near_dedup.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text[0]) for r in kept) == [(0, "c"), (3, "d"), (7, "a"), (7, "b")]


def test_large_meetings_are_compared_in_blocks(spark, docs, rows, monkeypatch):
    frame = spark.createDataFrame(unique_ids(rows), docs.schema)
    whole = sorted(near_dedup.link_near_duplicates(frame).collect())
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 20)
    assert sorted(near_dedup.link_near_duplicates(frame).collect()) == whole


def one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def lines_left(rows):
    """What stays of each document, by comparing every line with every earlier one."""
    earlier, want = [], {}
    for r in rows:
        left, removed = [], 0
        for line in (r[1] or "").split("\n"):
            words = WORD.findall(line)
            units, least = (words, 8) if len(words) >= 8 else (list("".join(words)), 16)
            gone = bool(words) and any(words == e or least == n and min(len(units), len(u)) >= least and one_edit_apart(units, u) for e, u, n in earlier)
            earlier += [(words, units, least)] if words else []
            removed += gone
            left += [] if gone else [line]
        want[r[0]] = (removed, "\n".join(left))
    return want


def test_repeated_lines(spark, docs, rows):
    got = line_dedup.remove_repeated_lines(spark.createDataFrame(unique_ids(rows), docs.schema)).collect()
    assert {r.doc_id: (r.n_removed, r.text) for r in got} == lines_left(unique_ids(rows))
    assert line_dedup.remove_repeated_lines(docs).count() == len(rows)


def test_short_and_unspaced_lines(spark):
    rng = random.Random(4)
    lines = ["これは改行のない文章の一行であり言葉の間に空白がない", "All rights reserved 2026", "Read more", "\u00e9t\u00e9 \u00e0 la plage en famille", "a b c d e f g h"]
    texts = []
    for _ in range(40):
        line = list(rng.choice(lines))
        for _ in range(rng.randrange(3)):
            at = rng.randrange(len(line))
            line[at:at + rng.randrange(2)] = rng.choice(["", "x", "\u8a00", " "])
        texts.append("".join(line))
    rows = [(i, "\n".join(texts[3 * i:3 * i + 3])) for i in range(14)]
    got = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    want = lines_left(rows)
    assert {r.doc_id: (r.n_removed, r.text) for r in got} == want
    assert 10 < sum(n for n, _ in want.values()) < 38


def test_no_documents(no_docs):
    for run in (exact_dedup.find_exact_duplicates, exact_dedup.drop_exact_duplicates, near_dedup.link_near_duplicates,
                near_dedup.drop_near_duplicates, line_dedup.remove_repeated_lines, substring_dedup.remove_repeated_passages):
        assert run(no_docs).count() == 0


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(40)] + [(100, 101)], "a long, b long")
    roots = {r.node: r.root for r in connected_components(links).collect()}
    assert roots == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}

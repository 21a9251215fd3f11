"""Remove lines that stand earlier in the corpus, be it with one word or character changed.

Lines of the same words are found by one key each. For the rest, every line is
entered under a key for each variant of it that lacks one word: two lines that
differ by one word added, removed or replaced meet under such a key. Only
lines that share one half with another line can have such a partner, so the
halves are compared first and variants are made for those lines alone.

A line of few words, as all are in languages without spaces, is taken as the
characters of its words instead. What is said of words here holds for them too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propflow.llm import exchange
from propflow.llm.components import stored
from propflow.llm.words import NOT_SPACE, find_words, hash_words, join_hashes, scramble, spread, text_buffer

#: Lines of so many words may differ in one word, lines of fewer words but so many characters in one character, and others in nothing.
LEAST_WORDS, LEAST_CHARACTERS = 8, 16
LINES = "grp long, row int, line int, doc_id long, text string"
#: Ways in which a line is entered under a key.
VARIANT, WHOLE, PLACE = 1, 2, 3
CLEANED = "doc_id long, n_lines long, n_removed long, text string"

_BLANKS = str.maketrans("\t\n\r\x0b\x0c", " " * 5)
_BASE = 0x9E3779B97F4A7C15
_BACK = pow(_BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.r_[np.uint64(1), np.full(n, base, np.uint64)])


class Lines:
    """Lines as sequences of units, words or characters, with hashes of any stretch of them.

    ``row`` and ``number`` tell the text and the line that each unit stands in.
    """

    def __init__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, row: np.ndarray, number: np.ndarray, kind: int) -> None:
        self.kind = kind
        self.first = np.flatnonzero(np.r_[True, (row[1:] != row[:-1]) | (number[1:] != number[:-1])][:len(row)])
        self.end = np.r_[self.first[1:], len(row)][:len(self.first)]
        self.size, self.row, self.number = self.end - self.first, row[self.first], number[self.first]
        longest = int(self.size.max(initial=0))
        self.forth, self.back = _powers(_BASE, longest), _powers(_BACK, longest)
        place = np.arange(len(row)) - np.repeat(self.first, self.size)
        self.sums = np.r_[np.uint64(0), np.cumsum(hash_words(data, starts, ends) * self.forth[place])]

    def key(self, total: np.ndarray, size: np.ndarray) -> np.ndarray:
        return join_hashes(scramble(total), size.astype(np.uint64) + np.uint64(self.kind << 40))

    def whole(self) -> np.ndarray:
        return self.key(self.sums[self.end] - self.sums[self.first], self.size)

    def halves(self, lines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(line, key) of the first and last words of each line, half of them or half of one less."""
        out = []
        for less in (0, 1):
            some = lines if not less else lines[self.size[lines] % 2 == 0]
            half = (self.size[some] - less) // 2
            first, end = self.first[some], self.end[some]
            head = self.sums[first + half] - self.sums[first]
            tail = (self.sums[end] - self.sums[end - half]) * self.back[self.size[some] - half]
            out += [(some, self.key(head, 2 * half)), (some, self.key(tail, 2 * half + 1))]
        return np.concatenate([a for a, _ in out]), np.concatenate([b for _, b in out])

    def without(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(line, place, key) of every variant of every line that lacks one word."""
        line = np.repeat(np.arange(len(self.size)), self.size)
        word = spread(self.first, self.size)
        before = self.sums[word] - self.sums[self.first[line]]
        after = (self.sums[self.end[line]] - self.sums[word + 1]) * np.uint64(_BACK)
        return line, word - self.first[line], self.key(before + after, self.size[line] - 1)


def read_lines(column: pa.ChunkedArray) -> tuple[Lines, Lines, np.ndarray]:
    """All lines that have words, as words; those of few words as characters; and where the latter stand among the former."""
    data, offsets = text_buffer(column)
    starts, ends, bounds = find_words(data, offsets, NOT_SPACE)
    breaks = np.flatnonzero(data == 0x0A)
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    number = np.searchsorted(breaks, starts) - np.searchsorted(breaks, offsets[:-1])[row]
    words = Lines(data, starts, ends, row, number, 0)
    few = np.flatnonzero(words.size < LEAST_WORDS)
    word = spread(words.first[few], words.size[few])
    at = spread(starts[word], (ends - starts)[word])  # every byte of these words
    begins = (data[at] & 0xC0) != 0x80
    line = np.repeat(np.repeat(few, words.size[few]), (ends - starts)[word])[begins]
    ends = np.r_[np.flatnonzero(begins)[1:], len(at)][:len(line)]
    characters = Lines(data[at], np.flatnonzero(begins), ends, words.row[line], words.number[line], 1)
    return words, characters, few


def units(text: str) -> list[str]:
    """A line's words, or its characters if they are few."""
    words = [w for w in text.translate(_BLANKS).split(" ") if w]
    return words if len(words) >= LEAST_WORDS else list("".join(words))


def within_one_edit(a: list[str], b: list[str]) -> bool:
    """Whether one word added, removed or replaced makes the two lists equal, if anything is needed at all."""
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[i + 1:] == b[i + 1:] or a[i + 1:] == b[i:] or a[i:] == b[i + 1:]


def _keys_of(docs: pa.Table) -> tuple:
    lines, characters, few = read_lines(docs["text"])
    whole, once = np.unique(lines.whole(), return_index=True)
    line, half = lines.halves(once[lines.size[once] >= LEAST_WORDS])
    first = np.zeros(len(lines.size), bool)
    first[once] = True
    short, short_half = characters.halves(np.flatnonzero(first[few] & (characters.size >= LEAST_CHARACTERS)))
    line, half = np.r_[line, few[short]], np.r_[half, short_half]
    halves, at, back, often = np.unique(half, return_index=True, return_inverse=True, return_counts=True)
    keys = np.r_[whole, halves]
    rows, numbers = lines.row[np.r_[once, line[at]].astype(np.int64)], np.r_[np.zeros(len(whole), np.int64), np.minimum(often, 255)]
    order = np.argsort(rows, kind="stable")
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    return keys[order], rows[order], numbers[order], (lines, once, place[:len(whole)], line, place[len(whole):][back])


def _answer(keys: np.ndarray, ids: np.ndarray, groups: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """1 if the key stands here first, plus 2 if several lines have it."""
    return exchange.is_first(keys, ids, groups, numbers) + 2 * (exchange.totals(keys, numbers) > 1)


def _repeats_and_candidates(grp: int, docs: pa.Table, found: tuple, said: np.ndarray) -> pa.Table:
    """LINES: those that repeat an earlier one, and with their ``text`` those to compare by variants."""
    lines, once, whole_at, half_line, half_at = found[3]
    new = np.zeros(len(lines.size), bool)
    new[once] = said[whole_at] & 1 == 1
    near = np.zeros(len(new), bool)
    near[half_line[said[half_at] & 2 > 0]] = True
    near &= new
    some = np.flatnonzero(~new | near)
    parts, of, texts = [], -1, []
    for line in some:
        if near[line] and lines.row[line] != of:
            of = lines.row[line]
            parts = docs["text"][int(of)].as_py().split("\n")
        texts.append(parts[lines.number[line]] if near[line] else None)
    return pa.table({"grp": np.full(len(some), grp), "row": lines.row[some].astype(np.int32), "line": lines.number[some].astype(np.int32),
                     "doc_id": docs["doc_id"].take(pa.array(lines.row[some])), "text": pa.array(texts, pa.string())})


def _variant_keys(lines_in_order: pa.Table) -> tuple:
    """The keys under which each line is entered: itself, its variants, and its variants with the missing word's place."""
    words, characters, _ = read_lines(lines_in_order["text"])
    keys, kinds, owner = [], [], []
    for lines, least in ((words, LEAST_WORDS), (characters, LEAST_CHARACTERS)):
        line, place, without = lines.without()
        some = lines.size[line] >= least
        line, place, without, whole = line[some], place[some], without[some], np.flatnonzero(lines.size >= least)
        keys += [without, lines.whole()[whole], join_hashes(without, place.astype(np.uint64))]
        kinds += [np.full(len(x), kind) for x, kind in zip(keys[-3:], (VARIANT, WHOLE, PLACE))]
        owner += [lines.row[x] for x in (line, whole, line)]
    keys, kinds, owner = (np.concatenate(x) for x in (keys, kinds, owner))
    order = np.lexsort((owner, kinds, keys))
    k, t = keys[order], kinds[order]
    new = np.r_[True, (k[1:] != k[:-1]) | (t[1:] != t[:-1])][:len(k)]
    first, entry = order[new], np.empty(len(order), np.int64)
    entry[order] = np.cumsum(new) - 1
    by_row = np.argsort(owner[first], kind="stable")
    rank = np.empty(len(first), np.int64)
    rank[by_row] = np.arange(len(first))
    first = first[by_row]
    return keys[first], owner[first], kinds[first], (owner, rank[entry])


def _earliest_partner(keys: np.ndarray, ids: np.ndarray, groups: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """The smallest line that meets each entry: whole lines meet variants, variants with a place meet their like."""
    order, begins, sizes = exchange.same_keys(keys)
    ids, kinds = ids[order], kinds[order]
    partner = np.empty(len(keys), np.int64)
    for mine, other in ((VARIANT, WHOLE), (WHOLE, VARIANT), (PLACE, PLACE)):
        least = np.repeat(np.minimum.reduceat(np.where(kinds == other, ids, exchange.LAST), begins), sizes)
        partner[order[kinds == mine]] = least[kinds == mine]
    return partner


def _pairs(grp: int, lines_in_order: pa.Table, found: tuple, said: np.ndarray) -> pa.Table:
    """Each line that has an earlier partner, with the earliest."""
    owner, entry = found[3]
    number = lines_in_order["doc_id"].to_numpy()
    best = np.full(len(number), exchange.LAST)
    np.minimum.at(best, owner, said[entry])
    later = best < number
    return pa.table({"number": number[later], "earlier": best[later]})


def _verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = [within_one_edit(units(a), units(b)) for a, b in zip(batch["text"].to_pylist(), batch["other"].to_pylist())]
        yield batch.select(["grp", "row", "line"]).filter(pa.array(keep, pa.bool_()))


def _near_repeats(lines: DataFrame) -> DataFrame:
    """(grp, row, line) of the lines that have an earlier partner one word or character away."""
    near = stored(lines.where("text is not null").orderBy(F.asc_nulls_last("doc_id"), "grp", "row", "line")
                  .withColumn("number", F.monotonically_increasing_id()), "near-lines")
    dealt, buckets = exchange.deal_documents(near.select(F.col("number").alias("doc_id"), "text"), key_share=6)
    replies = exchange.ask(dealt, buckets, _variant_keys, _earliest_partner, np.int64)
    pairs = exchange.with_replies(dealt, replies, buckets, _variant_keys, _pairs, "number long, earlier long", np.int64)
    others = near.select(F.col("number").alias("earlier"), F.col("text").alias("other"))
    return (pairs.join(near, "number").join(others, "earlier").select("grp", "row", "line", "text", "other")
            .mapInArrow(_verified, "grp long, row int, line int"))


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """CLEANED: every document without the lines that repeat an earlier one.

    A line is removed if an earlier line, in a document with a smaller id or
    further up in the same one, has the same words, or if it can be made from
    one by adding, removing or replacing one word and both have at least
    LEAST_WORDS words. Of lines with fewer words, one character may differ, white
    space aside, if both have LEAST_CHARACTERS. Lines are judged on the input. Lines without words stay.

    Only ``doc_id`` (an integer) and ``text`` are read. A null text is empty
    and has no lines; a null id counts as the last; of repeated rows one keeps its lines.
    """
    dealt, buckets = exchange.deal_documents(docs)
    replies = exchange.ask(dealt, buckets, _keys_of, _answer)
    lines = stored(exchange.with_replies(dealt, replies, buckets, _keys_of, _repeats_and_candidates, LINES), "lines")
    removed = lines.where("text is null").select("grp", "row", "line").union(_near_repeats(lines))

    def finish(docs: pa.Table, removed: pa.Table) -> pa.Table:
        gone: dict[int, set[int]] = {}
        for row, line in zip(removed["row"].to_pylist(), removed["line"].to_pylist()):
            gone.setdefault(row, set()).add(line)
        texts, sizes = [], []
        for row, text in enumerate(docs["text"]):
            parts, out = (text.as_py() or "").split("\n"), gone.get(row, ())
            sizes.append(sum(1 for p in parts if p.strip(" \t\r\x0b\x0c")))
            texts.append("\n".join(p for i, p in enumerate(parts) if i not in out))
        return pa.table({"doc_id": docs["doc_id"], "n_lines": pa.array(sizes, pa.int64()),
                         "n_removed": pa.array([len(gone.get(i, ())) for i in range(len(texts))], pa.int64()), "text": pa.array(texts, pa.string())})

    return exchange.with_notes(dealt, removed, finish, CLEANED)

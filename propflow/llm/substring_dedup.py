"""Remove passages that already stand earlier in the corpus.

A window is ``n`` consecutive words of one document. Each word covered by a
window whose word sequence also starts earlier, in a document with a smaller
id or further up in the same one, is removed; windows are judged on the input,
not on what is left of it.
"""

from __future__ import annotations

import hashlib
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from propflow.llm import exchange
from propflow.llm.words import NOT_SPACE, find_words, hash_runs, hash_words, text_buffer, windows

SCHEMA = "doc_id long, n_words long, n_removed long, text string"


def remove_repeated_passages(docs: DataFrame, n: int = 20, digest: bool = False) -> DataFrame:
    """(doc_id, n_words, n_removed, text): every document without its repeated passages.

    Words are what stands between white space and stay unchanged; the text
    that is left has one space between words. With ``digest`` the column
    ``text`` holds the SHA-256 of that text instead, in lower-case hex.

    Only ``doc_id`` (an integer) and ``text`` are read, other columns are
    ignored. A null text has no words and an empty result; a null id counts as
    the last. Rows that share an id are separate documents in a fixed order:
    of two equal rows one keeps its text.
    """

    def keys_of(group: pa.Table) -> tuple:
        data, offsets = text_buffer(group["text"])
        starts, ends, bounds = find_words(data, offsets, NOT_SPACE)
        at, counts = windows(bounds, n)
        runs = hash_runs(hash_words(data, starts, ends), n)[at]
        first = np.sort(np.unique(runs, return_index=True)[1])
        rows = np.repeat(np.arange(len(counts)), counts)[first]
        return runs[first], rows, np.zeros(len(first), np.uint8), (at, first, bounds)

    def finish(grp: int, group: pa.Table, found: tuple, new: np.ndarray) -> pa.Table:
        at, first, bounds = found[3]
        repeated = np.ones(len(at), bool)
        repeated[first] = new == 0
        steps = np.zeros(bounds[-1] + 1, np.int64)
        np.add.at(steps, at[repeated], 1)
        np.add.at(steps, at[repeated] + n, -1)
        keep = np.cumsum(steps)[:-1] == 0
        kept_before = np.r_[0, np.cumsum(keep)][bounds]
        words, kept = np.diff(bounds), np.diff(kept_before)
        texts = []
        for i, text in enumerate(group["text"]):
            parts = (text.as_py() or "").encode().split()
            if kept[i] < words[i]:
                parts = compress(parts, keep[bounds[i]:bounds[i + 1]].tolist())
            left = b" ".join(parts)
            texts.append(hashlib.sha256(left).hexdigest() if digest else left.decode())
        return pa.table({"doc_id": group["doc_id"], "n_words": words.astype(np.int64),
                         "n_removed": (words - kept).astype(np.int64), "text": pa.array(texts, pa.string())})

    dealt, buckets = exchange.deal_documents(docs)
    replies = exchange.ask(dealt, buckets, keys_of, exchange.is_first)
    return exchange.with_replies(dealt, replies, buckets, keys_of, finish, SCHEMA)

"""Keys that tell documents apart by id and text, so that missing or repeated ids do no harm."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def document_key() -> Column:
    """A 128-bit digest of ``doc_id`` and ``text``; a null text counts as empty, a null id as no other."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("doc_id", "text")]
    return F.unhex(F.md5(F.concat(parts[0], F.lit(":"), parts[1])))


def keys_of(docs: pa.Table) -> pa.Array:
    """``document_key`` of each row."""
    keys = []
    for doc_id, text in zip(docs["doc_id"].to_pylist(), docs["text"]):
        key = hashlib.md5(b":" if doc_id is None else b"%d:" % doc_id)
        if text.is_valid:
            key.update(text.as_buffer())
        keys.append(key.digest())
    return pa.array(keys, pa.binary())

"""Turn conversations into training text with a loss mask, and read them back.

A conversation becomes blocks of neighbouring turns with one role:

    <|im_start|>role<|im_sep|>text<|im_sep|>text<|im_end|>

Control strings of chat templates begin with ``<`` or ``[``. Inside roles and
texts each ``<``, ``[`` and backslash is followed by a backslash, so that no
text can hold a control string, and reading drops that backslash again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([\\<\[])", r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([\\<\[])\\", "$1")


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """(conv_id, formatted, loss_spans): one row for each conversation.

    ``loss_spans`` holds the start and end (code points, end exclusive) of
    every text of ``trained_role`` in ``formatted``. Turns are taken in the
    order of ``turn``; rows with the same turn follow role and text. A null
    role or text is empty, a null turn comes first, rows with a null
    ``conv_id`` are one conversation, and repeated rows are repeated turns.
    Other columns are ignored.
    """
    sorted_turns = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    ).groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))

    # A block begins where the role changes.
    begins = F.filter(F.sequence(F.lit(1), F.size("turns")),
                      lambda i: (i == 1) | (F.element_at("turns", i)["role"] != F.element_at("turns", F.greatest(i - 1, F.lit(1)))["role"]))
    merged = sorted_turns.withColumn("begins", begins).withColumn("blocks", F.transform("begins", lambda i, k: F.struct(
        F.element_at("turns", i)["role"].alias("role"),
        F.transform(F.slice("turns", i, F.coalesce(F.get("begins", k + 1), F.size("turns") + 1) - i),
                    lambda t: escape(t["text"])).alias("texts"))))

    # Each block as pieces of text; those to learn from are marked.
    def pieces(block: Column) -> Column:
        head = F.struct(F.concat(F.lit(START), escape(block["role"])).alias("text"), F.lit(False).alias("learn"))
        body = F.flatten(F.transform(block["texts"], lambda t: F.array(
            F.struct(F.lit(SEPARATOR).alias("text"), F.lit(False).alias("learn")),
            F.struct(t.alias("text"), (block["role"] == trained_role).alias("learn")))))
        tail = F.struct(F.lit(END).alias("text"), F.lit(False).alias("learn"))
        return F.concat(F.array(head), body, F.array(tail))

    cut = merged.select("conv_id", F.flatten(F.transform("blocks", pieces)).alias("pieces"))
    no_spans = F.expr("cast(array() as array<struct<start:int,end:int>>)")
    spans = F.aggregate(
        "pieces", F.struct(F.lit(0).alias("at"), no_spans.alias("spans")),
        lambda done, p: F.struct(
            (done["at"] + F.length(p["text"])).alias("at"),
            F.when(p["learn"], F.array_append(done["spans"], F.struct(
                done["at"].alias("start"), (done["at"] + F.length(p["text"])).alias("end")))).otherwise(done["spans"]).alias("spans")),
        lambda done: done["spans"])
    return cut.select("conv_id", F.array_join(F.transform("pieces", lambda p: p["text"]), "").alias("formatted"),
                      spans.alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) that ``formatted`` was made of, in order."""
    blocks = F.filter(F.split(formatted, r"<\|im_end\|>", -1), lambda b: b != "")
    parts = F.transform(blocks, lambda b: F.split(F.substring(b, len(START) + 1, 2**31 - 1), r"<\|im_sep\|>", -1))
    return F.flatten(F.transform(parts, lambda p: F.transform(
        F.slice(p, 2, F.size(p) - 1), lambda t: F.struct(unescape(p[0]).alias("role"), unescape(t).alias("text")))))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What a reader of the formatted text gets back, in counts and SHA-256 digests."""
    turns = read_turns(F.col("formatted"))
    learned = F.array_join(F.transform("loss_spans", lambda s: unescape(
        F.substring(F.col("formatted"), s["start"] + 1, s["end"] - s["start"]))), "")
    return formatted.select("conv_id", turns.alias("turns"), learned.alias("learned"), F.length("formatted").alias("chars")).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.col("chars").cast("long").alias("formatted_chars"))

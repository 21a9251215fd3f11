"""Exact duplicates: texts that are identical but for white space.

Each partition of the corpus gives a run of digests with the best row of each.
Runs of neighbouring partitions are merged, ``FAN_IN`` at a time, round by
round until one is left for each range of digests. Every merge keeps the best
row that it saw, so a text that a third of all rows repeat reaches the last
round as one entry for each remaining run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propflow.llm.components import stored

FAN_IN_BITS = 5
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(F.regexp_replace(text, WHITE_SPACE, ""), 256))


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256, n_chars): one row for each document.

    Texts are equal when they are the same after all white space (space and
    0x09 to 0x0D) is deleted. The row with the most code points in its original
    text stays, then the one with the smallest id; of fully equal rows one
    stays. A null text counts as empty, a null id comes last.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = stored(docs.select(
        "doc_id", F.length(text).alias("chars"), _digest(text).alias("digest"),
        F.length(F.regexp_replace(text, WHITE_SPACE, "")).alias("bare_chars"),
        F.spark_partition_id().alias("run"), F.monotonically_increasing_id().alias("row")), "text-digests")

    # Smallest first: longest text, then smallest id. Equal digests count as equal texts only if their lengths agree.
    best = F.struct((-F.col("chars")).alias("order"), F.isnull("doc_id").alias("no_id"), "doc_id", "row")
    runs = rows.groupBy("digest", "bare_chars", "run").agg(F.min(best).alias("best"), F.count("*").alias("group_size"))
    left = (rows.agg(F.max("run")).first()[0] or 0) + 1
    while left > 1:
        runs = (runs.withColumn("run", F.shiftright("run", FAN_IN_BITS)).groupBy("digest", "bare_chars", "run")
                .agg(F.min("best").alias("best"), F.sum("group_size").alias("group_size")))
        left = (left + (1 << FAN_IN_BITS) - 1) >> FAN_IN_BITS
    return rows.join(runs.drop("run"), ["digest", "bare_chars"]).select(
        "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("best.row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"), F.col("chars").alias("n_chars"))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, that ``find_exact_duplicates`` keeps."""
    kept = find_exact_duplicates(docs).where("kept").select(
        F.col("doc_id").alias("id"), F.col("n_chars").alias("chars"), F.unhex("text_sha256").alias("digest"))
    text = F.coalesce(F.col("text"), F.lit(""))
    packed = docs.select(F.struct("*").alias("doc"), F.length(text).alias("chars"), _digest(text).alias("digest"))
    # Rows that agree in all three are one document repeated; the first of them stands for all.
    return (packed.join(kept, (packed["digest"] == kept["digest"]) & (packed["chars"] == kept["chars"])
                        & packed["doc.doc_id"].eqNullSafe(kept["id"]))
            .groupBy(packed["digest"], packed["chars"], "id").agg(F.first("doc").alias("doc")).select("doc.*"))

"""Each operator applied to the whole tables of a data folder.

Every job takes the session and a folder that holds ``documents``, ``benchmark``,
``labels``, ``embeddings`` and ``conversations`` as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from propflow.llm import (decontamination, exact_dedup, language_id, line_dedup, near_dedup, packing, personal_data, quality,
                          ranked_search, simhash, substring_dedup, vector_codes)
from propflow.llm.components import stored

#: Documents whose label is good at least this likely are kept.
GOOD_FROM = 0.3


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """Whether a document is kept back from training, to measure accuracy on: one in five, by its id."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document stand in a ten-word passage of a benchmark item, and of which items."""
    found = decontamination.find_contamination(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document when passages of 20 words that stand earlier in the corpus are removed."""
    return substring_dedup.remove_repeated_passages(table(spark, data_dir, "documents"), digest=True).withColumnRenamed("text", "kept_sha256")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, by a model trained on the documents that are not held out."""
    docs = table(spark, data_dir, "documents")
    model = language_id.train(docs.where(~held_out()))
    return language_id.predict(docs, model).select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "lang_pred", "score")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stands for each group of texts that differ in white space only."""
    return exact_dedup.find_exact_duplicates(table(spark, data_dir, "documents"))


def train_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> quality.QualityModel:
    return quality.train(docs, table(spark, data_dir, "labels").where(~held_out()))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of each document, by a model trained on labelled documents that are not held out."""
    docs = table(spark, data_dir, "documents")
    return quality.score(docs, train_quality(spark, docs, data_dir)).select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document stands in training sequences of 4096 words, near duplicates in different ones."""
    docs = table(spark, data_dir, "documents")
    groups = near_dedup.group_near_duplicates(docs).where("n_links > 0")
    return packing.pack_documents(docs, clusters=groups.groupBy("document").agg(F.first("root").alias("cluster")))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least 0.75 over five-word shingles."""
    return near_dedup.link_near_duplicates(table(spark, data_dir, "documents"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document without lines that stand earlier in the corpus, up to one changed word."""
    return line_dedup.remove_repeated_lines(table(spark, data_dir, "documents"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in each document: counts, spans, and a digest of the spans of the base kinds."""
    return personal_data.personal_data_digests(personal_data.find_personal_data(table(spark, data_dir, "documents")))


def similar_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by SimHash fingerprints that differ in at most 4 bits."""
    return simhash.link_similar_fingerprints(table(spark, data_dir, "documents"))


def compressed_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding in 16 bytes, with what the compression costs it and all embeddings of its label."""
    vectors = table(spark, data_dir, "embeddings").withColumnRenamed("embedding", "vector")
    coded, books = vector_codes.compress_vectors(vectors)
    coded = stored(coded.select("vec_id", "label", "code", "error"), "embedding-codes")
    labels = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digits = F.transform("code", lambda entry: F.lower(F.lpad(F.hex(entry), 2, "0")))
    return coded.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.array_join(digits, "").alias("code"), "error", "label_error", F.lit(vector_codes.codebook_digest(books)).alias("codebooks_sha256"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best by its words."""
    return ranked_search.rank_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))

"""Loading the two feeds: positional text fields, typing rules and lineage.

The loaders work on any DataFrame of text fields, so the same rules apply to
rows read from delimited files (``read_delimited``), to a table of already
landed text rows, and to each micro-batch of a file stream.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propflow import schemas as S
from propflow.functions import batch_time_from_name, iso_datetime, ntz, unreadable_time, whole_price

LISTING_FILES = "property_listings_*.csv"
LEAD_FILES = "leads_contacts_*.csv"


def read_delimited(spark: SparkSession, path: str, glob: str, fields, stream: bool = False):
    """Pipe-delimited files whose names match ``glob``, all fields as text.

    One header line is skipped, not matched: fields bind by position. Double
    quotes may wrap a field and a doubled quote escapes one. Both LF and CRLF
    line ends are accepted. An empty field reads as NULL. ``file_name`` is the
    object's name, taken from the file metadata.
    """
    reader = spark.readStream if stream else spark.read
    reader = (
        reader.schema(S.text_schema(fields))
        .option("sep", "|")
        .option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("encoding", "UTF-8")
    )
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    df = reader.csv(path)
    # A CRLF file leaves '\r' on the last field only when lineSep is forced;
    # the default line splitting handles both, but strip a stray one anyway.
    last = fields[-1]
    df = df.withColumn(last, F.regexp_replace(F.col(last), "\r$", ""))
    return df.withColumn("file_name", F.col("_metadata.file_name"))


def with_batch_time(df: DataFrame, name_col: str = "file_name", out: str = "snapshot_ts") -> DataFrame:
    """Add the batch time carried in the file name (NULL if absent or impossible)."""
    return df.withColumn(out, batch_time_from_name(F.col(name_col)))


def type_listings(text_rows: DataFrame, ingested_at=None) -> DataFrame:
    """Type loaded listing rows and drop rows whose times cannot be read.

    ``price`` becomes a whole-unit decimal (NULL for non-numeric text, the row
    stays); ``created_at``/``updated_at`` become zone-free timestamps, and a row
    with unreadable time text is skipped while an empty time stays NULL.
    ``ingested_at`` is the row's own load time, or the load clock if given.
    """
    df = text_rows
    if ingested_at is not None:
        df = df.withColumn("ingested_at", F.coalesce(F.col("ingested_at"), ntz(ingested_at)))
    df = df.where(~(unreadable_time("created_at") | unreadable_time("updated_at")))
    df = with_batch_time(df)
    return df.select(
        *[F.col(c) for c in ["listing_id", "property_type", "city", "region"]],
        whole_price("price").alias("price"),
        iso_datetime("created_at").alias("created_at"),
        iso_datetime("updated_at").alias("updated_at"),
        "agent_id", F.col("ingested_at").cast("timestamp_ntz").alias("ingested_at"),
        "file_name", "snapshot_ts",
    )


def type_leads(text_rows: DataFrame, ingested_at=None) -> DataFrame:
    """Type loaded lead rows; rows with unreadable contact times are skipped."""
    df = text_rows
    if ingested_at is not None:
        df = df.withColumn("ingested_at", F.coalesce(F.col("ingested_at"), ntz(ingested_at)))
    df = df.where(~unreadable_time("contact_timestamp"))
    df = with_batch_time(df)
    return df.select(
        "contact_id", "listing_id", "contact_source",
        iso_datetime("contact_timestamp").alias("contact_timestamp"),
        F.col("ingested_at").cast("timestamp_ntz").alias("ingested_at"),
        "file_name", "snapshot_ts",
    )


def read_feed_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A landed feed or catalog table stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def loaded_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing rows as a load would type them, from the landed text table."""
    return type_listings(read_feed_table(spark, data_dir, "listing_snapshots"))


def loaded_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lead rows as a load would type them, from the landed text table."""
    return type_leads(read_feed_table(spark, data_dir, "lead_contacts"))

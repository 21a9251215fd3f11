"""Column lists and schemas of the feeds and the stored tables."""

from pyspark.sql import types as T

# Fields of a listings export file, in file order (bound by position).
LISTING_FILE_FIELDS = [
    "listing_id", "property_type", "city", "region", "price",
    "created_at", "updated_at", "agent_id",
]
# Fields of a leads file, in file order.
LEAD_FILE_FIELDS = ["contact_id", "listing_id", "contact_source", "contact_timestamp"]

# Columns whose changes open a new listing version.
TRACKED = ["property_type", "city", "region", "price", "agent_id"]
LISTING_KEY = "listing_id"

PRICE_TYPE = T.DecimalType(38, 0)


def text_schema(fields):
    """An all-text schema: every file field is read as a string and typed later."""
    return T.StructType([T.StructField(f, T.StringType(), True) for f in fields])


# Loaded (typed) raw listings, with lineage.
RAW_LISTING_COLUMNS = [
    "listing_id", "property_type", "city", "region", "price", "created_at",
    "updated_at", "agent_id", "ingested_at", "file_name", "snapshot_ts",
]
RAW_LEAD_COLUMNS = [
    "contact_id", "listing_id", "contact_source", "contact_timestamp",
    "ingested_at", "file_name", "snapshot_ts",
]

# Cleaned listings (staging shape).
STAGED_LISTING_COLUMNS = [
    "listing_id", "property_type", "city", "region", "price", "agent_id",
    "source_created_at", "source_updated_at", "snapshot_ts", "ingested_at", "file_name",
]

# Listing history (type-2 dimension).
HISTORY_COLUMNS = [
    "listing_sk", "listing_id", "property_type", "city", "region", "price", "agent_id",
    "source_created_at", "source_updated_at", "effective_from", "effective_to",
    "is_current", "is_active", "batch_ts", "file_name", "ingested_at",
]

# Lead fact.
FACT_COLUMNS = [
    "contact_id", "listing_id", "contact_source", "contact_timestamp",
    "snapshot_ts", "file_name", "ingested_at",
]
FACT_REQUIRED = ["contact_id", "listing_id", "contact_source", "contact_timestamp"]
QUARANTINE_COLUMNS = FACT_COLUMNS + ["quarantine_reason"]
LISTING_NOT_FOUND = "LISTING_NOT_FOUND"

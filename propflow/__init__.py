"""propflow: a Spark-native pipeline for a property-listings marketplace.

It loads daily full exports of listings and incremental files of lead contacts,
keeps listing history as a type-2 slowly changing dimension, upserts leads into a
fact table while quarantining orphans, builds daily marts and reports, answers the
marketplace's business questions and checks the data's integrity and freshness.

Every operator is a plain function from DataFrames to a DataFrame, so the same
code runs in batch jobs (``propflow.plans``) and inside Structured Streaming
micro-batches (``propflow.streaming``).
"""

__version__ = "0.1.0"

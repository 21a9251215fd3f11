"""Connected components of a graph held as a table of links."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propflow.plans.workspace import shared_dir


#: For rows of megabytes: writers and readers hold a row group for each task, and its size is checked at every row, not every hundred.
LARGE_ROWS = {"parquet.block.size": 16 << 20, "parquet.page.size.row.check.min": 1, "parquet.page.size.row.check.max": 1}


def stored(df: DataFrame, name: str, **options) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, so that no later step computes it again."""
    spark = SparkSession.getActiveSession() or df.sparkSession
    path = f"{shared_dir(spark)}/propflow/{name}-{uuid.uuid4().hex}"
    df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node in ``links`` (a, b); the root is the smallest node it reaches.

    Each round a node takes the smallest root among its neighbours, then the
    root of that root, so the rounds grow with the logarithm of the longest
    chain. Every round is a stored table.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct(), "links")
    roots = stored(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("root")), "roots")
    while True:
        near = (both.join(roots.withColumnRenamed("node", "b"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near")))
        best = roots.join(near, "node").select("node", F.least("root", "near").alias("best"), F.col("root").alias("was"))
        top = roots.select(F.col("node").alias("best"), F.col("root").alias("top"))
        step = stored(best.join(top, "best").select("node", F.least("best", "top").alias("root"), "was"), "roots")
        changed = step.where("root <> was").limit(1).count()
        roots = step.drop("was")
        if not changed:
            return roots

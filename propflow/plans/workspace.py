"""Where jobs keep their tables: a folder under the cluster's checkpoint dir."""

import tempfile
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from propflow.sources.tables import TableStore


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (also used by checkpoint()).

    Jobs never fall back to a machine-local folder: on a cluster every
    executor must see what another one wrote.
    """
    d = spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
        if d:
            spark.sparkContext.setCheckpointDir(d)
    if not d:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
        # A single-machine session (tests, local runs) may use a local folder.
        d = tempfile.mkdtemp(prefix="propflow-ckpt-")
        spark.sparkContext.setCheckpointDir(d)
        d = spark.sparkContext.getCheckpointDir()
    return d.rstrip("/")


def run_store(spark: SparkSession, name: str, root: str = None) -> TableStore:
    """A table store for one job run: ``root`` if given, else a fresh folder."""
    if root is None:
        root = f"{shared_dir(spark)}/propflow/{name}-{uuid.uuid4().hex[:12]}"
    else:
        shared_dir(spark)
    return TableStore(spark, root)


def run_together(spark: SparkSession, *steps) -> None:
    """Run steps that do not need each other at the same time, so that one's last tasks leave no core idle.

    All have ended when this returns; the first error is raised then.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        running = [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]
    for step in running:
        step.result()

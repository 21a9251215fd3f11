"""A small versioned table store over plain Parquet directories.

Parquet has no in-place ``UPDATE``/``MERGE`` and Spark refuses to overwrite a
path that the same query reads. So every replace writes a new version
directory ``<root>/<table>/v=<n>`` and readers take the newest version that has
a ``_SUCCESS`` marker; an interrupted write is simply never seen. Append-only
tables (raw feeds, quarantine, load logs) are written as chunks
``<root>/<table>/chunk=<token>`` in overwrite mode, so replaying the same
chunk (a retried micro-batch) rewrites it instead of duplicating it.

Tables and queries over them can be published as views of Spark's catalog. A
published view follows every later version of its tables, for all sessions that
share the catalog; with a lasting metastore, also for later applications.

One writer per table is assumed. Old versions are kept; pruning them is an
operational choice left to the owner of the storage.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid
from string import Formatter

from pyspark.sql import DataFrame, SparkSession

_VERSION = re.compile(r"^v=(\d+)$")


class TableStore:
    """Named tables under one root path (any Hadoop-compatible file system)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = f"tables_{hashlib.sha1(self.root.encode()).hexdigest()[:16]}"
        self._schemas = {}  # of tables written by this object, so that reading them starts no job
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._io = jvm.org.apache.commons.io.IOUtils
        self._fs = self._Path(self.root).getFileSystem(conf)

    # -- paths ---------------------------------------------------------------
    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _exists(self, path: str) -> bool:
        return self._fs.exists(self._Path(path))

    def _children(self, path: str):
        p = self._Path(path)
        if not self._fs.exists(p):
            return []
        return [s.getPath().getName() for s in self._fs.listStatus(p) if s.isDirectory()]

    def folders(self, name: str) -> list[str]:
        """The names of the folders under a table's own."""
        return self._children(self.path(name))

    def _begun(self, name: str) -> list[int]:
        found = [_VERSION.match(child) for child in self._children(self.path(name))]
        return sorted(int(m.group(1)) for m in found if m)

    def _committed(self, name: str, version: int) -> bool:
        return self._exists(f"{self.path(name)}/v={version:06d}/_SUCCESS")

    def versions(self, name: str) -> list[int]:
        """Committed version numbers of a replaced table, oldest first."""
        return [v for v in self._begun(name) if self._committed(name, v)]

    def newest(self, name: str) -> int | None:
        """The number of the newest committed version of a replaced table."""
        return next((v for v in reversed(self._begun(name)) if self._committed(name, v)), None)

    def exists(self, name: str) -> bool:
        return self.newest(name) is not None or bool(self._chunks(name))

    # -- replaced tables -------------------------------------------------------
    def read(self, name: str, schema=None) -> DataFrame | None:
        """The newest committed version of a table, or its appended chunks."""
        version = self.newest(name)
        return self.read_chunks(name, schema=schema) if version is None else self.read_version(name, version, schema)

    def read_version(self, name: str, version: int, schema=None) -> DataFrame:
        """One version of a replaced table, whatever was written since."""
        return self._reader(name, schema).parquet(self._version_path(name, version))

    def _version_path(self, name: str, version: int) -> str:
        return f"{self.path(name)}/v={version:06d}"

    def _reader(self, name: str, schema=None):
        schema = schema or self._schemas.get(name)
        return self.spark.read if schema is None else self.spark.read.schema(schema)

    def replace(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as the next version of ``name`` and return it read back.

        ``df`` may read the current version: the new one goes to a new directory.
        """
        target = self._version_path(name, max(self._begun(name), default=0) + 1)
        df.write.mode("overwrite").parquet(target)
        self._schemas[name] = df.schema
        if self.is_published(name):
            self.point(name, target)
        return self.spark.read.schema(df.schema).parquet(target)

    # -- appended tables -------------------------------------------------------
    def _chunks(self, name: str):
        out = []
        for child in self._children(self.path(name)):
            if child.startswith("chunk=") and self._exists(f"{self.path(name)}/{child}/_SUCCESS"):
                out.append(child)
        return sorted(out)

    def has_chunk(self, name: str, token: str) -> bool:
        return self._exists(f"{self.path(name)}/chunk={token}/_SUCCESS")

    def read_chunks(self, name: str, exclude: str = None, schema=None) -> DataFrame | None:
        """Appended chunks of ``name``, leaving out chunk ``exclude`` (for replays)."""
        chunks = [c for c in self._chunks(name) if c != f"chunk={exclude}"]
        if not chunks:
            return None
        return self._reader(name, schema).parquet(*[f"{self.path(name)}/{c}" for c in chunks])

    def read_chunk(self, name: str, token: str) -> DataFrame:
        """One appended chunk of ``name`` (for example the rows of one micro-batch)."""
        return self._reader(name).parquet(f"{self.path(name)}/chunk={token}")

    def append(self, df: DataFrame, name: str, token: str) -> None:
        """Append ``df`` to ``name`` as chunk ``token``; rewriting a token replaces it.

        Chunks are then read with the columns of this one; those that an older
        chunk lacks are NULL there.
        """
        df.write.mode("overwrite").parquet(f"{self.path(name)}/chunk={token}")
        self._schemas[name] = df.schema

    # -- small state values ------------------------------------------------------
    def put_state(self, name: str, row: dict) -> None:
        """Store one small JSON document of job state (for example the last applied time).

        Each document is a new numbered file, written under a temporary name and
        renamed. Readers take the newest, so a stop at any point leaves the old
        or the new document, never none.
        """
        number = max(self._state_numbers(name), default=0) + 1
        final = self._Path(f"{self.root}/_state/{name}/{number:09d}.json")
        tmp = self._Path(f"{self.root}/_state/{name}/{uuid.uuid4().hex}.tmp")
        out = self._fs.create(tmp, True)
        out.write(bytearray(json.dumps(row, default=str).encode("utf-8")))
        out.close()
        if not self._fs.rename(tmp, final):
            raise OSError(f"could not store the state {name}")

    def _state_numbers(self, name: str) -> list[int]:
        folder = self._Path(f"{self.root}/_state/{name}")
        if not self._fs.exists(folder):
            return []
        names = [s.getPath().getName() for s in self._fs.listStatus(folder)]
        return [int(n[:-5]) for n in names if n.endswith(".json")]

    def get_state(self, name: str) -> dict | None:
        numbers = self._state_numbers(name)
        if not numbers:
            return None
        p = self._Path(f"{self.root}/_state/{name}/{max(numbers):09d}.json")
        stream = self._fs.open(p)
        try:
            data = self._io.toByteArray(stream)
        finally:
            stream.close()
        return json.loads(bytes(data).decode("utf-8"))

    # -- views -----------------------------------------------------------------
    def is_published(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{name}")

    def point(self, name: str, path: str) -> None:
        """Let the catalog view ``name`` read the Parquet files at ``path``, for all readers at once."""
        self._define(name, f"SELECT * FROM parquet.`{path}`")

    def _define(self, name: str, query: str) -> None:
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION '{self.root}/_catalog'")
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.database}.{name} AS {query}")

    def publish_view(self, name: str, query: str) -> DataFrame:
        """Publish ``query``, which names tables of this store in braces, for every session.

        The view is published once: it reads the newest version of its tables whenever it is used.
        """
        tables = {field for _, field, _, _ in Formatter().parse(query) if field}
        for table in tables:
            if not self.is_published(table):
                self.point(table, self._version_path(table, self.newest(table)))
        self._define(name, query.format(**{table: f"{self.database}.{table}" for table in tables}))
        return self.view(name)

    def view(self, name: str) -> DataFrame:
        """What was published as ``name``, as it is now."""
        return self.spark.table(f"{self.database}.{name}")

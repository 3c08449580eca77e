"""A folder of loaded tables with versions and one-level snapshots.

Each table lives under ``<root>/<name>/v<version>`` as Parquet, so a new
version can be written while the previous one is being read. A snapshot is a
full copy under ``<root>/_snapshot_<name>``; a newer one takes its place once
it is complete, so a stop midway leaves the earlier one in use. Restoring
copies it back as a new version with its schema and row ids.
Listing uses the Hadoop file system of the path, so the same code serves
local folders, HDFS and object stores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SNAPSHOT_PREFIX = "_snapshot_"


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- file system ------------------------------------------------------
    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def _children(self, path: str) -> list[str]:
        fs, p = self._fs_path(path)
        if not fs.exists(p):
            return []
        return [s.getPath().getName() for s in fs.listStatus(p)]

    def _exists(self, path: str) -> bool:
        fs, p = self._fs_path(path)
        return bool(fs.exists(p))

    # -- tables -----------------------------------------------------------
    def versions(self, name: str) -> list[int]:
        return sorted(int(c[1:]) for c in self._children(f"{self.root}/{name}") if c.startswith("v") and c[1:].isdigit())

    def tables(self) -> list[str]:
        """Names of stored tables; snapshots are never listed."""
        return sorted(c for c in self._children(self.root) if not c.startswith(SNAPSHOT_PREFIX) and self.versions(c))

    def path(self, name: str) -> str:
        versions = self.versions(name)
        if not versions:
            raise KeyError(f"no table {name}")
        return f"{self.root}/{name}/v{versions[-1]}"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as the next version of ``name`` and return it read back."""
        versions = self.versions(name)
        target = f"{self.root}/{name}/v{(versions[-1] + 1) if versions else 1}"
        df.write.parquet(target)
        return self.spark.read.parquet(target)

    # -- snapshots ----------------------------------------------------------
    def _snapshots(self, name: str) -> list[int]:
        """Numbers of the snapshots of ``name``, unfinished ones included."""
        return sorted(int(c[1:]) for c in self._children(f"{self.root}/{SNAPSHOT_PREFIX}{name}") if c[:1] == "v" and c[1:].isdigit())

    def snapshot_path(self, name: str) -> str | None:
        """The latest complete snapshot, or None."""
        paths = [f"{self.root}/{SNAPSHOT_PREFIX}{name}/v{n}" for n in reversed(self._snapshots(name))]
        return next((p for p in paths if self._exists(f"{p}/_SUCCESS")), None)

    def snapshot(self, name: str) -> DataFrame:
        """Save a full copy of the current table, replacing the previous copy."""
        return self.snapshot_of(name, self.read(name))

    def snapshot_of(self, name: str, df: DataFrame) -> DataFrame:
        """Save ``df`` as the snapshot of ``name`` (a table that lives elsewhere
        until its first edited version is written here)."""
        target = f"{self.root}/{SNAPSHOT_PREFIX}{name}/v{max(self._snapshots(name), default=0) + 1}"
        df.write.parquet(target)
        return self.spark.read.parquet(target)

    def has_snapshot(self, name: str) -> bool:
        return self.snapshot_path(name) is not None

    def restore(self, name: str) -> DataFrame:
        """Make the snapshot the current table again (schema and row ids too)."""
        if not self.has_snapshot(name):
            raise LookupError(f"table {name} has no snapshot to restore")
        return self.write(name, self.spark.read.parquet(self.snapshot_path(name)))

    def write_version(self, name: str, df: DataFrame, version: int) -> DataFrame:
        """Write ``df`` as version ``version`` of ``name``, replacing that version.

        Streaming jobs use their batch id as the version, so a replayed batch
        rewrites its own version.
        """
        target = f"{self.root}/{name}/v{version}"
        df.write.mode("overwrite").parquet(target)
        return self.spark.read.parquet(target)

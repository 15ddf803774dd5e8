"""Shared storage paths and file system helpers.

Paths go through the Hadoop FileSystem API, so any location that Spark can write to is supported.
This module never overwrites files, and deletes only its own temporary directory.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def get_shared_root(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session without that setting falls back to a temporary folder, which goes when the process ends.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    checkpoint_dir = sc.getCheckpointDir()
    if root is None and checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="quire-")
        atexit.register(shutil.rmtree, root, ignore_errors=True)
    # Spark reads this setting only at startup, but it may be set on the session later.
    if root and not (checkpoint_dir or "").startswith(
        Location(spark, root).qualified() + "/"
    ):
        sc.setCheckpointDir(root)
    return (root or checkpoint_dir).rstrip("/")


def unique_name(prefix: str) -> str:
    """Return ``prefix`` with a random suffix, valid as a directory name and as a SQL identifier."""
    return f"{prefix}_{uuid.uuid4().hex[:16]}"


def new_storage_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in shared storage."""
    return f"{get_shared_root(spark)}/{unique_name(prefix)}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage, so it is computed once and survives executor loss."""
    get_shared_root(df.sparkSession)
    return df.checkpoint()


class Location:
    """A file or directory on any Hadoop-compatible file system available to the session."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the unescaped, fully qualified path, including its scheme."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._files.getContentSummary(self._path).getLength()

    def create_folder(self) -> None:
        self._files.mkdirs(self._path)

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create this file atomically, so readers never see a partial write."""
        temp_file = Location(
            self._spark, f"{self._path.toString()}.{unique_name('draft')}"
        )
        stream = self._files.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)

    def move_to(self, target: Location) -> None:
        """Rename this file or directory. Raises ``FileExistsError`` if ``target`` exists or the rename fails."""
        self._files.mkdirs(target._path.getParent())
        if target.exists() or not self._files.rename(self._path, target._path):
            raise FileExistsError(f"cannot create {target.qualified()}")

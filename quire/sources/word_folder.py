"""Read and write directory trees of Word files."""

from __future__ import annotations

import os
import posixpath
import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, length, substring_index, unix_micros, when

from quire.session import create_empty_df, clone_session
from quire.sources.storage import Location

_READ_OPTIONS = {
    "recursiveFileLookup": "true",
    "pathGlobFilter": "*.[dD][oO][cC][xX]",
    # Skip checksum sidecar files on mounted shares: the lookup fails for file names containing a colon.
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def is_word_path(column: str = "path") -> Column:
    """Check whether a relative path is a .docx file that is neither hidden nor a Word lock file."""
    path = col(column)
    return path.rlike(r"(?i)\.docx\z") & ~path.rlike(r"(?:\A|/)(?:[_.]|~\$[^/]*\z)")


def filter_word_files(files_df: DataFrame) -> DataFrame:
    """Filter a ``path, content`` DataFrame using the same rules as :func:`read_word_folder`."""
    return files_df.filter(is_word_path() & (length("content") > 0))


def top_folder(column: str = "path") -> Column:
    """Return the first segment of a relative path, or null for a file in the root directory."""
    return when(col(column).contains("/"), substring_index(column, "/", 1))


def read_word_folder(spark: SparkSession, root: str) -> DataFrame:
    """Read each Word file under ``root`` as a row of ``path, modification_time, length, content``.

    Paths are relative to ``root``. Skips empty files, lock files (``~$...``) and any file or
    directory whose name starts with ``_`` or a dot. File contents are read only if selected.
    Mounted directories require the JVM to use a UTF-8 locale, as it would otherwise silently miss files.
    """
    root = Location(spark, root).qualified().rstrip("/")
    if root.startswith("file:"):
        _require_utf8_file_names(spark)
    escaped_root = re.sub(r"([\\*?\[\]{}])", r"\\\1", root)
    # By default Spark starts one listing task per directory and one read task per 32 files. That
    # scheduling overhead dominates when files are only a few kilobytes each.
    small_file_conf = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            2 * spark.sparkContext.defaultParallelism
        ),
        "spark.sql.files.openCostInBytes": "16k",
    }
    raw_df = (
        clone_session(spark, small_file_conf)
        .read.format("binaryFile")
        .options(**_READ_OPTIONS)
        .load(escaped_root)
    )
    # Rebind to the caller's session: a union uses its left side's session, while the scan keeps its own settings.
    files_df = create_empty_df(spark, raw_df.schema).union(raw_df)
    return files_df.selectExpr(
        f"substring(path, {len(root) + 2}) AS path",
        "modificationTime AS modification_time",
        "length",
        "content",
    ).filter(is_word_path() & (col("length") > 0))


def _require_utf8_file_names(spark: SparkSession) -> None:
    encodings = {spark._jvm.System.getProperty("sun.jnu.encoding")}
    if not spark._jsc.isLocal():
        num_tasks = 4 * spark.sparkContext.defaultParallelism
        encoding_col = expr(
            "reflect('java.lang.System', 'getProperty', 'sun.jnu.encoding')"
        )
        encodings |= {
            row[0]
            for row in spark.range(num_tasks, numPartitions=num_tasks)
            .select(encoding_col)
            .collect()
        }
    if encodings != {"UTF-8"}:
        raise RuntimeError(
            "Java cannot see files with non-ASCII names; set LC_ALL=C.UTF-8 on every machine"
        )


def write_file_tree(files_df: DataFrame, root: str) -> None:
    """Write each ``path, modification_time, content`` row as a file under ``root``, in parallel.

    Task retries are idempotent. Paths with a ``.`` or ``..`` segment are skipped to prevent
    path traversal. Modification times are preserved on local and mounted file systems.
    """
    root_uri = Location(files_df.sparkSession, root).qualified()
    is_local_fs = root_uri.startswith("file:")

    def resolve_filesystem() -> tuple[arrow_fs.FileSystem, str]:
        if is_local_fs:
            return arrow_fs.LocalFileSystem(), root_uri.removeprefix("file:")
        return arrow_fs.FileSystem.from_uri(re.sub(r"^s3a:", "s3:", root_uri))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = resolve_filesystem()
        for batch in batches:
            for path, mtime_micros, content in zip(*batch.columns):
                target_path = f"{base_path}/{path.as_py()}"
                filesystem.create_dir(posixpath.dirname(target_path))
                with filesystem.open_output_stream(
                    target_path, compression=None
                ) as file:
                    file.write(content.as_buffer())
                if is_local_fs:
                    os.utime(target_path, ns=(mtime_micros.as_py() * 1000,) * 2)
            yield batch.select(["path"])

    filesystem, base_path = resolve_filesystem()
    filesystem.create_dir(base_path)
    valid_df = files_df.filter(~col("path").rlike(r"(?:\A|/)\.\.?(?:/|\z)|(?:\A|/)\z"))
    output_df = valid_df.select("path", unix_micros("modification_time"), "content")
    output_df.mapInArrow(write_partition, "path string").write.format("noop").mode(
        "append"
    ).save()

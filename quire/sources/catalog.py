"""Read and write named tables in a catalog schema."""

from __future__ import annotations

import re
import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from quire.sources.buckets import (
    BUCKET_COLUMN,
    get_bucket_count,
    get_bucket_ids,
    with_bucket,
)
from quire.sources.storage import Location, materialize, new_storage_path, unique_name
from quire.sources.versioned import VersionedTable

_BUILT_IN_CATALOG = "spark_catalog"
# Table comment marking Parquet tables written by this module, which can be replaced with SET LOCATION.
_OWNERSHIP_MARKER = "Written by quire"
# The current catalog and schema are session-wide state, so threads must hold this lock to change them.
_DEFAULTS_LOCK = threading.RLock()


def validate_name(name: str, object_type: str) -> str:
    """Return ``name`` if it is safe as an identifier and a directory name in any catalog."""
    if not isinstance(name, str) or not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_]*", name):
        raise ValueError(
            f"invalid {object_type} name {name!r}: use ASCII letters, digits and inner underscores"
        )
    return name


class Namespace:
    """A catalog schema that holds a pipeline's tables, created on first use.

    ``catalog`` defaults to the session's current catalog. Catalogs are configured through
    ``spark.sql.catalog.<name>`` and cannot be created from a job, so an unknown one is an error.
    ``location`` is the storage path for a new schema; if omitted, the catalog's default is used.
    """

    def __init__(
        self,
        spark: SparkSession,
        schema: str,
        catalog: str | None = None,
        location: str | None = None,
    ):
        self.spark = spark
        self.catalog = validate_name(
            spark.catalog.currentCatalog() if catalog is None else catalog, "catalog"
        )
        self.schema = validate_name(schema, "schema")
        self._location = location

    @classmethod
    def fresh(cls, spark: SparkSession) -> Namespace:
        """Return a uniquely named namespace located in shared storage."""
        return cls(
            spark, unique_name("quire"), location=new_storage_path(spark, "schema")
        )

    @contextmanager
    def as_default(self) -> Iterator[None]:
        """Set this as the session's current catalog and schema, restoring the previous ones on exit."""
        catalog_api = self.spark.catalog
        with _DEFAULTS_LOCK:
            previous_catalog = catalog_api.currentCatalog()
            previous_schema = catalog_api.currentDatabase()
            try:
                catalog_api.setCurrentCatalog(self.catalog)
                location_clause = (
                    f" LOCATION {_quote_sql_string(self._location)}"
                    if self._location
                    else ""
                )
                self.spark.sql(
                    f"CREATE SCHEMA IF NOT EXISTS `{self.schema}`{location_clause}"
                )
                catalog_api.setCurrentDatabase(f"`{self.schema}`")
                yield
            finally:
                catalog_api.setCurrentCatalog(previous_catalog)
                if previous_schema:
                    catalog_api.setCurrentDatabase(previous_schema)

    def folder(self, name: str) -> str:
        """Return a path under the schema location for non-table data, such as an index."""
        validate_name(name, "folder")
        with self.as_default():
            location = dict(
                self.spark.sql(f"DESCRIBE SCHEMA `{self.schema}`").collect()
            )["Location"]
        return f"{unquote(location) if self.catalog == _BUILT_IN_CATALOG else location}/{name}"

    def has(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self._qualified(table))

    def table(self, table: str) -> DataFrame:
        return self.spark.table(self._qualified(table)).drop(BUCKET_COLUMN)

    def snapshot(self, table: str) -> DataFrame:
        """Return a snapshot of the table that is unaffected by a later :meth:`save` or :meth:`upsert`."""
        if bucket_paths := self._buckets(table):
            return self._scan(table, bucket_paths)
        df = self.table(table)
        return df if self.catalog == _BUILT_IN_CATALOG else materialize(df)

    def save(
        self,
        df: DataFrame,
        table: str,
        *,
        replace: bool = False,
        bucket_by: str | None = None,
    ) -> DataFrame:
        """Write ``df`` as a table and read it back. Overwriting an existing table requires ``replace``.

        Data files are fully written before the catalog is updated, so an interrupted job leaves
        the old table readable, and ``df`` may be derived from the table it replaces. In the
        built-in catalog, ``bucket_by`` partitions the table by a hash of that column, for :meth:`upsert`.
        """
        qualified_name = self._qualified(table)
        with self.as_default():
            exists = self.has(table)
        if exists and not replace:
            raise ValueError(f"table {qualified_name} already exists")
        if self.catalog == _BUILT_IN_CATALOG:
            self._save_parquet(df, table, exists, bucket_by)
        else:
            df.writeTo(qualified_name).createOrReplace()
        with self.as_default():
            return self.spark.table(f"`{table}`").drop(BUCKET_COLUMN)

    def around(self, table: str, keys_df: DataFrame) -> DataFrame:
        """Return a superset of the rows matching ``keys_df``, pruning buckets if the table is bucketed.

        The first column of ``keys_df`` must be the bucketing column. An unbucketed table is returned in full.
        """
        if not (paths := self._buckets(table)):
            return self.snapshot(table)
        return self._scan(
            table,
            [paths[i] for i in get_bucket_ids(keys_df, keys_df.columns[0], len(paths))],
        )

    def upsert(self, df: DataFrame, table: str, keys_df: DataFrame) -> DataFrame:
        """Replace the existing rows that match ``keys_df`` with ``df``, creating the table if needed.

        For a bucketed table, the first column of ``keys_df`` must be the bucketing column, and only the
        affected buckets are read and rewritten. Each bucket is updated atomically, and retrying an
        interrupted call completes the upsert.
        """
        if not self.has(table):
            return self.save(df, table)
        key_column = keys_df.columns[0]
        bucket_paths = self._buckets(table)
        bucket_ids = (
            get_bucket_ids(keys_df, key_column, len(bucket_paths))
            if bucket_paths
            else []
        )
        existing_df = (
            self._scan(table, [bucket_paths[i] for i in bucket_ids])
            if bucket_paths
            else self.table(table)
        )
        df = (
            existing_df.join(keys_df, keys_df.columns, "left_anti")
            .select(df.columns)
            .union(df)
        )
        if not bucket_paths:
            return self.save(df, table, replace=True)
        output_path = self._write(with_bucket(df, key_column, len(bucket_paths)), table)
        updated_paths = {i: f"{output_path}/{BUCKET_COLUMN}={i}" for i in bucket_ids}
        self._create_folders(updated_paths)
        self._layout(table).note(
            buckets=[updated_paths.get(i, path) for i, path in enumerate(bucket_paths)]
        )
        self._move_buckets(table, updated_paths)
        return self.table(table)

    def attach(self, *tables: str) -> None:
        """Re-register tables saved by an earlier session if they are missing from the catalog.

        Without a metastore, the built-in catalog does not persist across applications.
        """
        for table in tables:
            if (layout := self._layout(table).properties()) and not self.has(table):
                self._create(table, **layout)

    def _save_parquet(
        self, df: DataFrame, table: str, exists: bool, bucket_by: str | None
    ) -> None:
        qualified_name, num_buckets = self._qualified(table), 0
        if bucket_by:
            num_buckets = (exists and len(self._buckets(table))) or get_bucket_count(
                self.spark
            )
            df = with_bucket(df, bucket_by, num_buckets)
        path = self._write(df, table)
        bucket_paths = {i: f"{path}/{BUCKET_COLUMN}={i}" for i in range(num_buckets)}
        self._create_folders(bucket_paths)
        layout = {
            "columns": df.schema.toNullable().toDDL(),
            "path": path,
            "buckets": list(bucket_paths.values()),
        }
        self._layout(table).note(**layout)
        if exists:
            is_quire_table = (
                self.spark.catalog.getTable(qualified_name).description
                == _OWNERSHIP_MARKER
            )
            if is_quire_table and self.spark.table(qualified_name).dtypes == df.dtypes:
                self.spark.sql(
                    f"ALTER TABLE {qualified_name} SET LOCATION {_quote_sql_string(path)}"
                )
                self._move_buckets(table, bucket_paths)
                return
            self.spark.sql(f"DROP TABLE {qualified_name}")
        self._create(table, **layout)

    def _layout(self, table: str) -> VersionedTable:
        """Return the metadata table that persists a table's schema and paths independently of the catalog."""
        return VersionedTable(self.spark, self.folder(f"{table}_layout"))

    def _buckets(self, table: str) -> list[str]:
        """Return the path of each bucket, or an empty list if the table is not bucketed."""
        is_bucketed = BUCKET_COLUMN in self.spark.table(self._qualified(table)).columns
        return (
            self._layout(table).properties().get("buckets", []) if is_bucketed else []
        )

    def _scan(self, table: str, paths: list[str]) -> DataFrame:
        """Read buckets by path, not table name, so later partition location changes do not affect the result."""
        return self.spark.read.schema(self.table(table).schema).parquet(*paths)

    def _write(self, df: DataFrame, table: str) -> str:
        path = self.folder(unique_name(table))
        partition_cols = [BUCKET_COLUMN] if BUCKET_COLUMN in df.columns else []
        (
            df.hint("rebalance", BUCKET_COLUMN) if partition_cols else df
        ).write.partitionBy(partition_cols).parquet(path)
        return path

    def _create_folders(self, buckets: Mapping[int, str]) -> None:
        for bucket_path in buckets.values():
            Location(self.spark, bucket_path).create_folder()

    def _create(self, table: str, columns: str, path: str, buckets: list[str]) -> None:
        qualified_name = self._qualified(table)
        partitioning = f"PARTITIONED BY ({BUCKET_COLUMN})" if buckets else ""
        clauses = f"{partitioning} LOCATION {_quote_sql_string(path)} COMMENT {_quote_sql_string(_OWNERSHIP_MARKER)}"
        self.spark.sql(
            f"CREATE TABLE {qualified_name} ({columns}) USING parquet {clauses}"
        )
        if partitions := [
            f"PARTITION ({BUCKET_COLUMN} = {i}) LOCATION {_quote_sql_string(bucket_path)}"
            for i, bucket_path in enumerate(buckets)
        ]:
            self.spark.sql(f"ALTER TABLE {qualified_name} ADD {' '.join(partitions)}")

    def _move_buckets(self, table: str, buckets: Mapping[int, str]) -> None:
        for bucket_id, bucket_path in buckets.items():
            partition = (
                f"{self._qualified(table)} PARTITION ({BUCKET_COLUMN} = {bucket_id})"
            )
            self.spark.sql(
                f"ALTER TABLE {partition} SET LOCATION {_quote_sql_string(bucket_path)}"
            )

    def _qualified(self, table: str) -> str:
        return f"`{self.catalog}`.`{self.schema}`.`{validate_name(table, 'table')}`"


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"

"""Test helpers for comparing Spark results with expected rows."""

import io
import math
from concurrent.futures import ThreadPoolExecutor
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quire.session import session_settings

FORCE_SPLIT_CONF = {
    "spark.quire.blockRows": "16",
    "spark.quire.hotRows": "3",
    "spark.quire.broadcastRows": "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    "spark.sql.session.timeZone": "Asia/Kathmandu",
}


def check_table_sets(table_sets, check):
    """Run ``check(spark, data_dir)`` on all table sets concurrently, since one small job leaves most cores idle."""
    with ThreadPoolExecutor(len(table_sets)) as pool:
        futures = {name: pool.submit(check, *args) for name, args in table_sets.items()}
    for name, future in futures.items():
        if error := future.exception():
            error.add_note(f"on the {name}")
            raise error


def on_all_tables(check):
    """Wrap ``check(spark, data_dir)`` in a test that runs against every table set."""

    def test(table_sets):
        check_table_sets(table_sets, check)

    return test


def arrow_table(rows, ddl):
    """Build an Arrow table from tuples and a Spark DDL schema. Missing trailing columns are null."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def create_df(spark, rows, ddl):
    return spark.createDataFrame(arrow_table(rows, ddl))


def read_table_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def collect_dicts(df):
    return df.toArrow().to_pylist()


def collect_tuples(df):
    return [tuple(row.values()) for row in collect_dicts(df)]


def get_physical_plan(df):
    """Return the untruncated physical plan as a string."""
    untruncated_conf = {
        "spark.sql.maxMetadataStringLength": "100000",
        "spark.sql.debug.maxToStringFields": "1000",
    }
    with session_settings(df.sparkSession, untruncated_conf), redirect_stdout(
        io.StringIO()
    ) as stdout:
        df.explain()
    return stdout.getvalue()


def run_sql(sql, data_dir):
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return pa.table(connection.sql(sql))


def assert_rows(df, expected):
    """Assert that the DataFrame has exactly the expected rows, in any order, comparing floats to nine decimals."""
    actual = sorted(collect_tuples(df), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got!r:.600} != {wanted!r:.600}"
    assert len(actual) == len(expected)


def assert_matches_sql(df, sql, data_dir):
    expected = run_sql(sql, data_dir)
    assert df.columns == expected.column_names
    assert to_arrow_schema(df.schema).types == expected.schema.types
    assert_rows(df, [row.values() for row in expected.to_pylist()])


def _values_match(got, wanted):
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-12, abs_tol=1e-10)
    return got == wanted


def _sort_key(row):
    return [repr(value) for value in row if not isinstance(value, float)], [
        v for v in row if isinstance(v, float)
    ]

"""Hash bucketing: partition a table by the hash of one column, so key lookups can prune partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

BUCKET_COLUMN = "key_bucket"


def get_bucket_count(spark: SparkSession) -> int:
    """Return the bucket count for a new table: ``spark.quire.buckets``, or the default parallelism.

    Existing tables keep their original bucket count.
    """
    return int(
        spark.conf.get(
            "spark.quire.buckets", str(spark.sparkContext.defaultParallelism)
        )
    )


def with_bucket(df: DataFrame, column: str, num_buckets: int) -> DataFrame:
    return df.withColumn(
        BUCKET_COLUMN,
        expr(f"int(pmod(xxhash64(string(`{column}`)), {int(num_buckets)}))"),
    )


def get_bucket_ids(df: DataFrame, column: str, num_buckets: int) -> list[int]:
    """Return the sorted, distinct bucket IDs that the values in ``column`` hash to."""
    return sorted(
        row[0]
        for row in with_bucket(df, column, num_buckets)
        .select(BUCKET_COLUMN)
        .distinct()
        .collect()
    )

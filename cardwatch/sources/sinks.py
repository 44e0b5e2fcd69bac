"""Table writers: partitioned parquet tables and bucket-wise upserts.

An upsert rewrites only the hash buckets that the incoming rows touch
(dynamic partition overwrite), so merging a small batch into a large table
does not rewrite the table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKET_COL = "_bucket"


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "errorifexists") -> None:
    """Write parquet; a partitioned table is first rebalanced on its partition columns.

    By default an existing table is never replaced: jobs write into a fresh
    folder of their own.

    The rebalance lets adaptive execution give each partition value a few
    files of the advisory size (splitting a large day, merging small ones)
    instead of one small file per task and value.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def append_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    write_table(df, path, partition_by, mode="append")


def with_bucket(df: DataFrame, key: str, buckets: int) -> DataFrame:
    return df.withColumn(BUCKET_COL, F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int"))


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def upsert_buckets(spark: SparkSession, path: str, updates: DataFrame, key: str, buckets: int,
                   combine: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
    """Merge ``updates`` into the bucketed table at ``path``.

    ``combine(current_rows, update_rows)`` returns the new rows of the touched
    buckets (both inputs carry the bucket column). The touched buckets are at
    most ``buckets`` values, so that filter is broadcast; the merged rows are
    checkpointed to the shared checkpoint folder before the partition
    overwrite, so the write never reads the files it replaces.
    """
    upd = with_bucket(updates, key, buckets)
    touched = upd.select(BUCKET_COL).distinct()
    current = spark.read.parquet(path)
    current = current.join(F.broadcast(touched), BUCKET_COL, "left_semi")
    merged = combine(current, upd).checkpoint(eager=True)
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BUCKET_COL).parquet(path))

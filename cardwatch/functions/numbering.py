"""Row numbers over a whole table, without putting it into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.session import checkpoint_root


def with_row_number(df: DataFrame, name: str, *order: str) -> DataFrame:
    """The rows with ``name`` = 1 to n in the order of the ``order`` columns, without gaps.

    The rows are sorted into range partitions and saved. A row's number is its place in its partition plus the rows
    of the partitions before it; only the table of partition sizes is summed in order. The order must be unique for
    numbers that are the same on every run.
    """
    checkpoint_root(df.sparkSession)
    # monotonically_increasing_id has the partition above bit 33 and the place in it below.
    rows = (df.orderBy(*order).withColumn("_partition", F.spark_partition_id())
            .withColumn("_place", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))).checkpoint(eager=True))
    before = Window.orderBy("_partition").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy("_partition").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select("_partition", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before"))
    return (rows.join(offsets, "_partition").withColumn(name, F.col("_before") + F.col("_place") + 1)
            .select(name, *[c for c in df.columns if c != name]))

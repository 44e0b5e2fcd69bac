"""Exact quantiles with linear interpolation, computed from a value histogram.

Values are first counted per distinct value (a pre-aggregated, distributed
``groupBy``). The distinct values are then range-partitioned on
(group, value), so a group with many distinct values spreads over many tasks:
each task keeps a running count of its slice, per-slice totals (one row per
partition and group) are prefix-summed, and the offset of the earlier slices
is joined back. The running counts locate the order statistics at
``q * (n - 1)``. No task holds more than its slice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.session import checkpoint_root


def exact_quantiles(df: DataFrame, group_cols: Sequence[str], value_col: str, qs: Sequence[float]) -> DataFrame:
    """One row per group: ``n`` and ``quantiles`` (array in the order of ``qs``).

    Quantile q is ``v[lo] + (pos - lo) * (v[hi] - v[lo])`` with ``pos = q * (n - 1)``
    over the sorted values (0-based), as numpy's default and Spark's
    ``percentile``. NULL values must be removed by the caller.
    """
    g = list(group_cols)
    checkpoint_root(df.sparkSession)
    counts = df.groupBy(*g, value_col).agg(F.count(F.lit(1)).alias("_c"))
    # Range slices of (group, value), numbered by partition and saved, so the
    # slice numbers stay fixed for the window and the offsets below.
    sliced = (counts.repartitionByRange(*g, value_col).withColumn("_slice", F.spark_partition_id())
              .checkpoint(eager=True))
    w = (Window.partitionBy("_slice", *g).orderBy(value_col)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = sliced.withColumn("_in", F.sum("_c").over(w))
    slice_totals = sliced.groupBy("_slice", *g).agg(F.sum("_c").alias("_st"))
    ws = Window.partitionBy(*g).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slice_totals.select("_slice", *g, F.coalesce(F.sum("_st").over(ws), F.lit(0)).alias("_off"))
    cum = local.join(offsets, ["_slice", *g]).withColumn("_cum", F.col("_in") + F.col("_off")) \
        .withColumn("_prev", F.col("_cum") - F.col("_c"))
    totals = sliced.groupBy(*g).agg(F.sum("_c").alias("n"))
    q_arr = F.array(*[F.lit(float(q)) for q in qs])
    pos = totals.select(*g, "n", F.posexplode(q_arr).alias("_qi", "_q"))
    pos = pos.withColumn("_pos", F.col("_q") * (F.col("n") - F.lit(1)))
    pos = pos.withColumn("_lo", F.floor("_pos")).withColumn("_hi", F.ceil("_pos"))
    ranks = pos.select(*g, "_qi", "_pos", "_lo", F.col("_lo").alias("_r"), F.lit("lo").alias("_side")).unionByName(
        pos.select(*g, "_qi", "_pos", "_lo", F.col("_hi").alias("_r"), F.lit("hi").alias("_side")))
    # One row per group, quantile and side, matched to the histogram row whose
    # running-count interval holds the rank.
    hit = cum.join(ranks, g).filter((F.col("_prev") <= F.col("_r")) & (F.col("_r") < F.col("_cum")))
    vals = hit.groupBy(*g, "_qi", "_pos", "_lo").agg(
        F.max(F.when(F.col("_side") == "lo", F.col(value_col))).alias("_vlo"),
        F.max(F.when(F.col("_side") == "hi", F.col(value_col))).alias("_vhi"))
    vals = vals.withColumn("_v", F.col("_vlo") + (F.col("_pos") - F.col("_lo")) * (F.col("_vhi") - F.col("_vlo")))
    out = vals.groupBy(*g).agg(F.array_sort(F.collect_list(F.struct("_qi", "_v"))).alias("_qs"))
    out = out.select(*g, F.transform("_qs", lambda s: s["_v"]).alias("quantiles"))
    return totals.join(out, g, "left")

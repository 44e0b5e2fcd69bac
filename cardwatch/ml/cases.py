"""Labelled cases for model training: clean model inputs and ordered splits.

The primary model is fitted on the earliest cases by ``case_id`` and the
stacked secondary models on the later ones, so the secondary never learns
from primary scores of rows the primary was fitted on.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.operators.assemble import PRIMARY_FEATURES, model_columns
from cardwatch.session import checkpoint_root

PRIMARY_SHARE = 0.7
N_FOLDS = 3


def model_cases(cases: DataFrame, label_col: str = "is_fraud_ground_truth") -> DataFrame:
    """Cases with the primary features as doubles (NULL as 0.0) and ``label`` as 0.0/1.0."""
    out = model_columns(cases, PRIMARY_FEATURES)
    return out.withColumn("label", F.when(F.col(label_col).cast("int") == F.lit(1), F.lit(1.0)).otherwise(F.lit(0.0)))


def rank_cut(df: DataFrame, key: str, share: float) -> tuple[int, object]:
    """``(k, cut)``: ``k = floor(share * n)`` and the k-th smallest ``key`` (NULL when k is 0).

    Exact and distributed: a range-partitioned sort, per-partition row counts
    (one row per partition, so small), their prefix sums, and the global rank
    of each row as partition offset plus position in its sorted partition.
    ``key`` must be unique and not NULL.
    """
    n = df.count()
    k = int(math.floor(share * n))
    if k == 0:
        return 0, None
    ordered = df.select(key).orderBy(key).select(
        key, F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mid"))
    # monotonically_increasing_id holds the partition index above bit 33 and
    # the row position within the partition below it.
    ordered = ordered.withColumn("_pos", F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33))
    # Saved once, so the counts and the lookup below see the same partitioning.
    checkpoint_root(df.sparkSession)
    ordered = ordered.checkpoint(eager=True)
    counts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n")).collect()
    offsets, running = {}, 0
    for row in sorted(counts, key=lambda r: r["_pid"]):
        offsets[row["_pid"]] = running
        running += row["_n"]
    target_pid = max(p for p, off in offsets.items() if off < k)
    pos = k - 1 - offsets[target_pid]
    hit = ordered.filter((F.col("_pid") == F.lit(target_pid)) & (F.col("_pos") == F.lit(pos))).select(key).collect()
    return k, hit[0][0]


def primary_split(df: DataFrame, key: str = "case_id", share: float = PRIMARY_SHARE) -> Column:
    """True for the first ``share`` of rows by ``key`` (the primary's training rows)."""
    _, cut = rank_cut(df, key, share)
    if cut is None:
        return F.lit(False)
    return F.col(key) <= F.lit(cut)


def fold_of(key: str = "case_id", folds: int = N_FOLDS) -> Column:
    """Cross-validation fold of a case: its id modulo ``folds``."""
    return F.pmod(F.col(key), F.lit(folds)).cast("int")

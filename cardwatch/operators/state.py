"""Per-user feature-store state: snapshot of all history, and folding in a new batch.

The state is a set of mergeable aggregates (count, cent sum, latest row), so
a snapshot of history plus a new batch equals the snapshot of their union and
the fold never rereads history. Every aggregate pre-combines on the map side,
so a hot account costs no more than any other key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.functions.columns import from_cents, to_cents

_LAST = "_last"


def partial_state(txns: DataFrame) -> DataFrame:
    """Mergeable per-user state of a batch of transactions (internal columns kept)."""
    return txns.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.sum(to_cents("amount")).alias("sum_cents"),
        F.max("ts").alias("last_txn_time"),
        F.max(F.struct("ts", "transaction_id", "amount", "device_id")).alias(_LAST))


def fold_states(*states: DataFrame) -> DataFrame:
    """Merge several partial states (for example a stored snapshot and a new batch)."""
    union = states[0]
    for s in states[1:]:
        union = union.unionByName(s)
    return union.groupBy("user_id").agg(
        F.sum("txn_count").alias("txn_count"),
        F.sum("sum_cents").alias("sum_cents"),
        F.max("last_txn_time").alias("last_txn_time"),
        F.max(_LAST).alias(_LAST))


def state_view(state: DataFrame) -> DataFrame:
    return state.select(
        "user_id", F.col("txn_count").cast("long").alias("txn_count"), from_cents("sum_cents").alias("sum_amount"),
        "last_txn_time", F.col(f"{_LAST}.amount").alias("last_amount"),
        F.col(f"{_LAST}.device_id").alias("last_device_id"))


def user_state_snapshot(txns: DataFrame) -> DataFrame:
    return state_view(partial_state(txns))

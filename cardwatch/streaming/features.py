"""Per-user velocity, recency and ratio features over a transaction stream.

Rows are held until event time passes them and then emitted in event-time
order, so every emitted row sees exactly the rows the batch features would
give it. Event time is the greatest ``ts`` seen so far minus ``delay``
(4 days). A row whose ``ts`` is already behind event time on arrival is late:
it is counted, kept in a late table and affects nothing else.

State:

* ``events``: every on-time row, appended once, partitioned by event hour and
  epoch. A batch releases the rows with ``ts`` in [previous event time, event
  time), and reads the 24 h before that as context, both by hour-partition
  pruning: nothing is rewritten, and a replayed epoch rewrites only its own
  partitions;
* ``users`` (versioned per epoch): per user, the cumulative count and amount
  in cents (never expire) and the time of the last released row, for recency
  across gaps longer than a day;
* ``released`` (versioned per epoch): the rows a batch releases, with features;
* ``meta`` (versioned per epoch): greatest ``ts`` seen and the late-row count.

Each batch runs the batch feature operator over the context plus the rows it
releases; all context rows are strictly earlier than every released row, so
the windowed counts, recency and ratio are exact. What a user did before the
context enters as one row of totals, the stored ones less those of the context.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.functions.columns import to_cents
from cardwatch.operators.velocity import with_velocity
from cardwatch.streaming.epochs import EPOCH_COL, EpochStore, path_exists, write_epoch

DELAY = dt.timedelta(days=4)
DAY = dt.timedelta(days=1)

FEATURE_COLUMNS = ["transaction_id", "user_id", "ts", "txn_count_1h", "txn_count_24h", "avg_amount_24h",
                   "txn_count_cum", "time_since_last_txn_sec", "amount_to_avg_ratio"]
HOUR_MICROS = 3_600_000_000


def _hour(ts: F.Column) -> F.Column:
    return F.floor(F.unix_micros(ts) / F.lit(HOUR_MICROS)).cast("long")


def _events_between(spark, path: str, lo: dt.datetime | None, hi: dt.datetime | None, max_epoch: int) -> DataFrame:
    """On-time rows with lo <= ts < hi (open ends when None), written by epochs up to ``max_epoch``."""
    rows = spark.read.parquet(path).filter(F.col(EPOCH_COL) <= F.lit(max_epoch))
    if lo is not None:
        rows = rows.filter((F.col("_hour") >= _hour(F.lit(lo))) & (F.col("ts") >= F.lit(lo)))
    if hi is not None:
        rows = rows.filter((F.col("_hour") <= _hour(F.lit(hi))) & (F.col("ts") < F.lit(hi)))
    return rows.drop("_hour", EPOCH_COL)


def _totals_before(users: DataFrame, context: DataFrame, start: dt.datetime) -> DataFrame:
    """Totals of each user's released rows older than ``start``: the stored ones less those of the context."""
    stored = users.select("user_id", F.col("n_cum").alias("n"), F.col("c_cum").alias("cents"), "last_ts")
    again = context.select("user_id", F.lit(-1).cast("long").alias("n"), (-to_cents("amount")).alias("cents"),
                           F.lit(None).cast("timestamp").alias("last_ts"))
    return stored.unionByName(again).groupBy("user_id").agg(
        F.sum("n").alias("n"), F.sum("cents").alias("cents"), F.max("last_ts").alias("last_ts")).withColumn("until", F.lit(start))


def features_step(store: EpochStore, epoch: int, new_rows: DataFrame | None, finish: bool = False,
                  delay: dt.timedelta = DELAY) -> tuple[DataFrame | None, DataFrame | None]:
    """Fold one micro-batch of accepted rows into the state; return ``(emitted, late)``.

    ``emitted`` holds the accepted columns plus the velocity features of the
    rows released by this batch (all held rows when ``finish``); ``late`` the
    late rows of this batch (or None). State is written for ``epoch``; the
    caller commits the epoch after writing its sinks.
    """
    spark = store.spark
    events_path = os.path.join(store.root, "events")
    prev = store.latest_before(epoch)
    users = store.read("users", prev)
    meta = store.read("meta", prev)
    m = meta.first() if meta is not None else None
    max_prev, late_prev = (m["max_ts"], m["late_rows"]) if m else (None, 0)
    cutoff_prev = max_prev - delay if max_prev is not None else None

    late, n_late, max_ts = None, 0, max_prev
    if new_rows is not None:
        on_time = new_rows
        if cutoff_prev is not None:
            is_late = F.col("ts") < F.lit(cutoff_prev)
            late = new_rows.filter(is_late)
            on_time = new_rows.filter(~is_late)
        stats = new_rows.agg(F.max("ts").alias("mx"),
                             (F.count_if(F.col("ts") < F.lit(cutoff_prev)) if cutoff_prev is not None
                              else F.lit(0)).alias("nl")).first()
        if stats["mx"] is not None:
            max_ts = stats["mx"] if max_ts is None else max(max_ts, stats["mx"])
        n_late = int(stats["nl"] or 0)
        # rebalanced, an hour gets one file or a few rather than one from each task
        hourly = on_time.withColumn("_hour", _hour(F.col("ts"))).hint("rebalance", "_hour")
        write_epoch(hourly, events_path, epoch, ["_hour"])
    if not path_exists(spark, events_path):
        return None, late

    cutoff = None if (finish or max_ts is None) else max_ts - delay
    if cutoff_prev is None:
        rows, released, before = _events_between(spark, events_path, None, cutoff, epoch), F.lit(True), None
    else:
        start, released = cutoff_prev - DAY, F.col("ts") >= F.lit(cutoff_prev)
        rows = _events_between(spark, events_path, start, cutoff, epoch)
        before = _totals_before(users, rows.where(~released), start)
    # written once: the sinks and the totals below each read a few of its columns
    store.write("released", epoch, with_velocity(rows, only=released, earlier=before))
    emitted = store.read("released", epoch)

    # Per-user totals and time of the last released row, version ``epoch``.
    totals = emitted.select("user_id", F.lit(1).cast("long").alias("n_cum"), to_cents("amount").alias("c_cum"),
                            F.col("ts").alias("last_ts"))
    if users is not None:
        totals = users.unionByName(totals)
    new_users = totals.groupBy("user_id").agg(
        F.sum("n_cum").alias("n_cum"), F.sum("c_cum").alias("c_cum"), F.max("last_ts").alias("last_ts"))
    store.write("users", epoch, new_users)
    store.write("meta", epoch, spark.createDataFrame(
        [(max_ts, int(late_prev) + n_late)], "max_ts timestamp, late_rows bigint"))
    return emitted, late

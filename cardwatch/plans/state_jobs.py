"""Feature-store state jobs: per-user snapshot, and folding a new batch into a stored snapshot."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.operators.state import fold_states, partial_state, state_view, user_state_snapshot
from cardwatch.plans.inputs import accepted_transactions, first_deliveries
from cardwatch.session import run_folder
from cardwatch.sources.sinks import write_table

FOLD_CUTOFF = dt.datetime(2026, 3, 16, tzinfo=dt.timezone.utc)


def user_state_snapshot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest per-user count, amount sum, last time, last amount and last device."""
    return user_state_snapshot(first_deliveries(spark, data_dir))


def run_user_state_fold(spark: SparkSession, data_dir: str, out_dir: str,
                        cutoff: dt.datetime = FOLD_CUTOFF) -> str:
    """Store the snapshot of rows ingested before ``cutoff``, then fold the later rows into it.

    The fold reads only the stored snapshot and the new batch, never the
    earlier history.
    """
    accepted = accepted_transactions(spark, data_dir)
    cut = F.lit(cutoff.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp")
    previous_path = os.path.join(out_dir, "snapshot_before")
    write_table(partial_state(accepted.filter(F.col("ingest_ts") < cut)), previous_path)
    previous = spark.read.parquet(previous_path)
    batch = partial_state(accepted.filter(F.col("ingest_ts") >= cut))
    new_path = os.path.join(out_dir, "snapshot_after")
    write_table(fold_states(previous, batch), new_path)
    return new_path


def user_state_fold_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Snapshot after folding the batch ingested from 2026-03-16 into the earlier snapshot."""
    path = run_user_state_fold(spark, data_dir, out_dir or run_folder(spark, "user_state_fold"))
    return state_view(spark.read.parquet(path))

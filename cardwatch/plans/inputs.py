"""Shared inputs of the jobs: accepted transactions and their features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from cardwatch.operators.device import with_device_risk
from cardwatch.operators.velocity import with_velocity
from cardwatch.sources.ingest import ingest_card_txns
from cardwatch.session import remove_at_exit, run_folder
from cardwatch.sources.tables import read_table


def first_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated, defaulted transactions, one row per transaction_id, for jobs that read them once."""
    return ingest_card_txns(read_table(spark, data_dir, "card_txns")).accepted


def accepted_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same transactions, saved as parquet until the application ends.

    Feature plans read the transactions in several branches (events, window
    probes, chunk totals, the join back). With a saved table the raw records
    are scanned and shuffled once, and each branch reads only its columns.
    """
    return saved(first_deliveries(spark, data_dir), "accepted_transactions")


def saved(rows: DataFrame, name: str) -> DataFrame:
    """The rows, written as parquet that is kept until the application ends."""
    spark = rows.sparkSession
    path = run_folder(spark, name)
    rows.write.parquet(path)
    remove_at_exit(spark, path)
    return spark.read.parquet(path)


def featured(txns: DataFrame, device_risk: DataFrame, only: Column | None = None) -> DataFrame:
    """Transactions with velocity, recency, ratio and device-risk features; with ``only``, those that meet it."""
    return with_device_risk(with_velocity(txns, only=only), device_risk)


def featured_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return featured(accepted_transactions(spark, data_dir), read_table(spark, data_dir, "device_risk"))

"""Label jobs: merge late verdicts, refresh device risk, compare decisions with verdicts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.operators import scoring
from cardwatch.operators.device import (DEVICE_TABLE_COLUMNS, combine_device_rows, device_dimension,
                                        label_based_risk)
from cardwatch.operators.labels import create_label_table, effective_labels, label_view, merge_labels
from cardwatch.plans.inputs import accepted_transactions, featured, first_deliveries
from cardwatch.session import run_folder
from cardwatch.sources.sinks import BUCKET_COL, upsert_buckets, with_bucket, write_table
from cardwatch.sources.tables import read_table

DEVICE_BUCKETS = 16


def run_merge_fraud_labels(spark: SparkSession, data_dir: str, out_dir: str, batches: int = 1) -> dict:
    """Create the label table from accepted transactions and merge ``fraud_labels`` into it.

    ``batches`` > 1 merges the labels in that many labeled_at slices, one
    upsert each, which gives the same table as one merge.
    """
    paths = {"labels": os.path.join(out_dir, "labels"), "orphans": os.path.join(out_dir, "orphan_labels")}
    create_label_table(first_deliveries(spark, data_dir), paths["labels"])
    labels = read_table(spark, data_dir, "fraud_labels")
    if batches <= 1:
        merge_labels(spark, paths["labels"], labels, paths["orphans"])
    else:
        # Slices by a hash of the label id: any split merges to the same table.
        sliced = labels.withColumn("_slice", F.pmod(F.xxhash64("label_id"), F.lit(batches)) + 1)
        for i in range(1, batches + 1):
            merge_labels(spark, paths["labels"], sliced.filter(F.col("_slice") == i).drop("_slice"), paths["orphans"])
    return paths


def merge_fraud_labels_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each accepted transaction with its latest confirmed verdict and label count."""
    paths = run_merge_fraud_labels(spark, data_dir, out_dir or run_folder(spark, "merge_fraud_labels"))
    return label_view(spark.read.parquet(paths["labels"]))


def run_refresh_device_risk(spark: SparkSession, data_dir: str, out_dir: str) -> str:
    """Write the device dimension, then upsert label-based scores into it."""
    path = os.path.join(out_dir, "device_dimension")
    dim = device_dimension(read_table(spark, data_dir, "device_risk"))
    write_table(with_bucket(dim, "device_id", DEVICE_BUCKETS), path, [BUCKET_COL])
    accepted = accepted_transactions(spark, data_dir)
    updates = label_based_risk(accepted, effective_labels(accepted, read_table(spark, data_dir, "fraud_labels")))
    upsert_buckets(spark, path, updates, "device_id", DEVICE_BUCKETS, combine_device_rows)
    return path


def refresh_device_risk_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Device dimension refreshed from confirmed labels."""
    path = run_refresh_device_risk(spark, data_dir, out_dir or run_folder(spark, "refresh_device_risk"))
    return spark.read.parquet(path).select(*DEVICE_TABLE_COLUMNS)


DECISIONS = ("APPROVE", "CHALLENGE", "DECLINE")
VERDICTS = ("fraud", "legit", "unlabelled")


def decision_outcomes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and amounts of each decision by confirmed verdict (all 9 cells)."""
    accepted = accepted_transactions(spark, data_dir)
    scored = scoring.scorecard_cascade(featured(accepted, read_table(spark, data_dir, "device_risk")))
    verdicts = effective_labels(accepted, read_table(spark, data_dir, "fraud_labels"))
    j = scored.select("transaction_id", "decision", "amount").join(verdicts, "transaction_id", "left")
    verdict = (F.when(F.col("confirmed_fraud").isNull(), F.lit("unlabelled"))
               .when(F.col("confirmed_fraud"), F.lit("fraud")).otherwise(F.lit("legit")))
    agg = j.groupBy("decision", verdict.alias("verdict")).agg(
        F.count(F.lit(1)).alias("n_txn"), F.sum(F.round(F.col("amount") * 100).cast("long")).alias("_cents"))
    grid = spark.createDataFrame([(d, v) for d in DECISIONS for v in VERDICTS], "decision string, verdict string")
    out = grid.join(agg, ["decision", "verdict"], "left")
    return out.select("decision", "verdict", F.coalesce("n_txn", F.lit(0)).cast("long").alias("n_txn"),
                      (F.coalesce("_cents", F.lit(0)).cast("double") / F.lit(100.0)).alias("sum_amount"))

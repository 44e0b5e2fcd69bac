"""Model-free scorecard jobs: the scorer, its rules and the batch decision job."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch import config
from cardwatch.operators import scoring
from cardwatch.plans.inputs import featured_transactions, first_deliveries
from cardwatch.operators.device import with_device_risk
from cardwatch.session import run_folder
from cardwatch.sources.sinks import write_table
from cardwatch.sources.tables import read_table


def _with_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_device_risk(first_deliveries(spark, data_dir), read_table(spark, data_dir, "device_risk"))


def scorecard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scorecard primary, band score, final score and decision per transaction."""
    return scoring.scorecard_scores(_with_risk(spark, data_dir)).select(
        "transaction_id", "p", "band_score", "final", "decision")


def rule_floor_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scorecard primary before and after the large-and-far floor."""
    df = _with_risk(spark, data_dir).withColumn("p", scoring.scorecard_primary(
        "amount", "distance_from_home_km", "device_risk_score", "is_international"))
    return df.select("transaction_id", "p", scoring.rule_floor("p", "amount", "distance_from_home_km").alias("floored"))


def scorecard_cascade_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.scorecard_cascade(featured_transactions(spark, data_dir))


def frequent_buyer_discount_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Band score of escalated transactions before and after the frequent-buyer discount."""
    df = scorecard_cascade_frame(spark, data_dir).filter(F.col("escalated"))
    return df.select("transaction_id",
                     scoring.scorecard_band("primary_raw", "device_risk_score").alias("secondary"),
                     F.col("secondary_raw").alias("discounted"))


def cascade_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Primary score, escalation flag and final score per transaction."""
    return scorecard_cascade_frame(spark, data_dir).select(
        "transaction_id", F.col("primary_raw").alias("primary_score"), "escalated",
        F.col("final_raw").alias("final_score"))


def decide_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decision per transaction from the unrounded final score."""
    return scorecard_cascade_frame(spark, data_dir).select(
        "transaction_id", F.col("final_raw").alias("final_score"), "decision")


def scorecard_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.scoring_result(scorecard_cascade_frame(spark, data_dir), config.SCORECARD_VERSION)


def run_scorecard_decisions(spark: SparkSession, data_dir: str, out_dir: str,
                            start_date: str | None = None, end_date: str | None = None) -> str:
    """Score all accepted transactions and write the results partitioned by event date.

    Features are computed over the whole history; the optional date range
    (inclusive start, exclusive end) is applied to the results only, so every
    row still sees all of its user's earlier rows.
    """
    results = scorecard_results(spark, data_dir).withColumn("event_date", F.to_date("ts"))
    if start_date:
        results = results.filter(F.col("event_date") >= F.lit(start_date).cast("date"))
    if end_date:
        results = results.filter(F.col("event_date") < F.lit(end_date).cast("date"))
    path = os.path.join(out_dir, "decisions")
    write_table(results, path, ["event_date"])
    return path


def scorecard_decisions_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Scorecard decisions of every accepted transaction, as written by the job."""
    path = run_scorecard_decisions(spark, data_dir, out_dir or run_folder(spark, "scorecard_decisions"))
    return spark.read.parquet(path).drop("event_date")


def scored_output_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Published result shape, written partitioned by event_date."""
    path = os.path.join(out_dir or run_folder(spark, "scored_output"), "scored_output")
    write_table(scoring.scored_output(scorecard_results(spark, data_dir)), path, ["event_date"])
    return spark.read.parquet(path)

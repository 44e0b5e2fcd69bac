"""Jobs over the scoring requests that reached the API: answers, and drift of what was asked."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch import config
from cardwatch.operators import drift, scoring
from cardwatch.operators.canary import assigned_deployment
from cardwatch.operators.point_in_time import point_in_time_features
from cardwatch.plans.drift_jobs import BASELINE_END, BASELINE_START
from cardwatch.plans.inputs import accepted_transactions, featured
from cardwatch.session import checkpoint_root, run_folder
from cardwatch.sources.ingest import parse_payloads
from cardwatch.sources.sinks import write_table
from cardwatch.sources.tables import read_table


def accepted_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed requests, parsed once and saved for the plans that read them in several branches."""
    checkpoint_root(spark)
    return parse_payloads(read_table(spark, data_dir, "txn_payloads")).accepted.checkpoint()


def run_score_requests(spark: SparkSession, data_dir: str, out_dir: str) -> str:
    """Answer every accepted request and write the answers by the UTC date of the request.

    Requests are answered in the order of (ts, request_id). Each one sees its user's stored
    transactions from before its time and the requests answered before it, and then counts as history itself.
    """
    requests = accepted_requests(spark, data_dir)
    features = point_in_time_features(requests, accepted_transactions(spark, data_dir),
                                      read_table(spark, data_dir, "device_risk"), in_turn=True)
    asked = requests.select("request_id", "transaction_id", "ts", "amount", "distance_from_home_km", "is_international")
    answers = scoring.scorecard_cascade(asked.join(features, "request_id")).select(
        "request_id", "transaction_id", "user_id", "amount", "txn_count_1h", "txn_count_24h", *scoring.result_scores(),
        assigned_deployment().alias("model_version"), F.to_date("ts").alias("request_date"))
    path = os.path.join(out_dir, "answers")
    write_table(answers, path, ["request_date"])
    return path


def score_requests_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The decision that every scoring request gets, as written by the job."""
    path = run_score_requests(spark, data_dir, out_dir or run_folder(spark, "score_requests"))
    return spark.read.parquet(path).drop("request_date")


def _within(column: str, start: dt.datetime | dt.date | None, end: dt.datetime | dt.date | None) -> Column:
    """Whether a time is in a half-open UTC period; an end that is None is open."""
    inside = F.lit(True)
    if start is not None:
        inside = inside & (F.col(column) >= F.lit(start.isoformat()).cast("timestamp"))
    if end is not None:
        inside = inside & (F.col(column) < F.lit(end.isoformat()).cast("timestamp"))
    return inside


#: Set before each channel's name, so that no channel is taken for the baseline.
CHANNEL = "channel "


def request_drift_job(spark: SparkSession, data_dir: str, baseline: tuple = (BASELINE_START, BASELINE_END),
                      period: tuple = (None, None)) -> DataFrame:
    """Drift of the requests of a period against the transactions of a baseline period, per channel and feature.

    Both periods are (start, end) in UTC, without their end; None leaves a side open. A request belongs to the
    period by the time it was received. Channels come from the data: one without requests in the period has no row.
    """
    history, device_risk = accepted_transactions(spark, data_dir), read_table(spark, data_dir, "device_risk")
    before = drift.long_values(featured(history, device_risk).where(_within("ts", *baseline))
                               .withColumn("window", F.lit(drift.BASELINE)), "window")
    requests = accepted_requests(spark, data_dir).where(_within("received_at", *period))
    features = point_in_time_features(requests, history, device_risk)
    channels = read_table(spark, data_dir, "txn_payloads").select(
        "request_id", F.concat(F.lit(CHANNEL), "channel").alias("window"))
    asked = (requests.select("request_id", "amount", "distance_from_home_km").join(channels, "request_id")
             .join(features.select("request_id", "device_risk_score", "amount_to_avg_ratio"), "request_id")
             .select("window", *config.DRIFT_FEATURES).checkpoint())
    long = before.unionByName(drift.long_values(asked, "window")).checkpoint()

    profile = drift.baseline_profile(long.where(F.col("window") == drift.BASELINE)).checkpoint()
    windows = asked.select("window").distinct().union(spark.createDataFrame([(drift.BASELINE,)], "window string"))
    grid = (windows.withColumn("feature", F.explode(F.array(*map(F.lit, config.DRIFT_FEATURES))))
            .withColumn("bucket", F.explode(F.sequence(F.lit(0), F.lit(config.PSI_BUCKETS - 1)))))
    histogram = drift.bucket_histogram(long, profile, grid)
    psi = drift.psi(histogram).checkpoint()
    counts = long.groupBy("window", "feature").agg(F.count(F.lit(1)).alias("n_values"))
    return (drift.drift_report(psi, long, profile).join(drift.drift_summary(psi), "window")
            .join(counts, ["window", "feature"], "left")
            .select(F.expr(f"substring(window, {len(CHANNEL) + 1})").alias("channel"), "feature",
                    F.coalesce("n_values", F.lit(0)).cast("long").alias("n_values"), "psi", "status", "baseline_mean",
                    "current_mean", "max_psi", "requires_retraining"))

"""Drift monitoring jobs over the featured transactions.

Baseline: 2026-03-01 to 2026-03-15 (exclusive). Targets: tumbling 7-day
windows from 2026-03-15 (the last one may be short), or sliding 7-day windows
starting on each day from 2026-03-15 to 2026-03-24.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch import config
from cardwatch.operators import drift
from cardwatch.plans.inputs import featured_transactions
from cardwatch.plans.scorecard_jobs import scorecard_results
from cardwatch.session import checkpoint_root, run_folder
from cardwatch.sources.sinks import append_table, write_table

BASELINE_START = dt.date(2026, 3, 1)
BASELINE_END = dt.date(2026, 3, 15)
TARGET_STARTS = (dt.date(2026, 3, 15), dt.date(2026, 3, 22), dt.date(2026, 3, 29))
SLIDING_FIRST = dt.date(2026, 3, 15)
SLIDING_LAST = dt.date(2026, 3, 24)
WINDOW_DAYS = 7


def _ts(d: dt.date) -> Column:
    return F.lit(d.isoformat()).cast("timestamp")


def label_tumbling(ts: Column, starts=TARGET_STARTS, days: int = WINDOW_DAYS) -> Column:
    """'baseline', the start date (yyyy-MM-dd) of the target window holding ``ts``, or NULL."""
    expr = F.when((ts >= _ts(BASELINE_START)) & (ts < _ts(BASELINE_END)), F.lit(drift.BASELINE))
    for s in starts:
        expr = expr.when((ts >= _ts(s)) & (ts < _ts(s + dt.timedelta(days=days))), F.lit(s.isoformat()))
    return expr


def label_weeks(ts: Column, first: dt.date = TARGET_STARTS[0], days: int = WINDOW_DAYS) -> Column:
    """'baseline', or the UTC start date of the window holding ``ts``; windows follow ``first`` without an end."""
    span = days * 86_400
    number = F.floor((F.unix_seconds(ts) - utc_seconds(first)) / span)
    start = F.date_add(F.lit(first), (number * days).cast("int")).cast("string")
    return F.when(number >= 0, start).otherwise(label_tumbling(ts, ()))


def utc_seconds(day: dt.date) -> int:
    """Epoch seconds of a date's midnight in UTC."""
    return int(dt.datetime.combine(day, dt.time(), dt.timezone.utc).timestamp())


def drift_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event time and the monitored features of every accepted transaction, saved once.

    Profiling, histograms, means and the trigger log all read this narrow
    table, so the feature windows behind it are computed a single time.
    """
    checkpoint_root(spark)
    return featured_transactions(spark, data_dir).select("ts", *config.DRIFT_FEATURES).checkpoint(eager=True)


def _profile_and_long(frame: DataFrame, exact: bool = True):
    labelled = frame.withColumn("window", label_tumbling(F.col("ts"))).filter(F.col("window").isNotNull())
    long = drift.long_values(labelled, "window")
    profile = drift.baseline_profile(long.filter(F.col("window") == drift.BASELINE), exact=exact)
    return long, profile


def _windows() -> list[str]:
    return [drift.BASELINE] + [s.isoformat() for s in TARGET_STARTS]


def _features(frame: DataFrame) -> list[str]:
    return [f for f in config.DRIFT_FEATURES if f in frame.columns]


def _start(col: str = "window") -> Column:
    return F.to_timestamp(F.col(col), "yyyy-MM-dd").alias("window_start")


def monitor(spark: SparkSession, frame: DataFrame, exact: bool = True, profile: DataFrame | None = None) -> dict:
    """Histogram, PSI, report, summary and triggers of the tumbling windows."""
    long, fitted = _profile_and_long(frame, exact)
    profile = profile if profile is not None else fitted
    grid = drift.report_grid(spark, _windows(), _features(frame))
    hist = drift.bucket_histogram(long, profile, grid)
    psi = drift.psi(hist)
    report = drift.drift_report(psi, long, profile)
    summary = drift.drift_summary(psi)
    triggers = drift.retrain_triggers(summary)
    return {"long": long, "profile": profile, "histogram": hist, "psi": psi, "report": report,
            "summary": summary, "triggers": triggers}


def baseline_profile_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Decile edges, count and mean of each monitored feature over the baseline, persisted."""
    _, profile = _profile_and_long(drift_frame(spark, data_dir))
    path = os.path.join(out_dir or run_folder(spark, "baseline_profile"), "baseline_profile")
    write_table(profile, path)
    return spark.read.parquet(path)


def bucket_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and shares of the ten baseline buckets for the baseline and each target window."""
    m = monitor(spark, drift_frame(spark, data_dir))
    return m["histogram"].select("window", "feature", "bucket", "count", "share")


def psi_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """PSI per target window and feature (unrounded)."""
    m = monitor(spark, drift_frame(spark, data_dir))
    return m["psi"].select(_start(), "feature", "psi")


def psi_approx_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """PSI and status with approximate baseline edges."""
    m = monitor(spark, drift_frame(spark, data_dir), exact=False)
    return m["psi"].select(_start(), "feature", "psi", drift.drift_status(F.col("psi")).alias("status"))


def drift_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    m = monitor(spark, drift_frame(spark, data_dir))
    return m["report"].select(_start(), "feature", "psi", "status", "baseline_mean", "current_mean")


def drift_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    m = monitor(spark, drift_frame(spark, data_dir))
    return m["summary"].select(_start(), "max_psi", "requires_retraining")


def retrain_triggers_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Action and promoted version per window, appended to a trigger log."""
    m = monitor(spark, drift_frame(spark, data_dir))
    path = os.path.join(out_dir or run_folder(spark, "retrain_triggers"), "trigger_log")
    log = m["triggers"].select(_start(), "triggered", "action", "model_version_promoted")
    append_table(log, path)
    return spark.read.parquet(path)


def run_drift_monitoring(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Persist the baseline profile, report drift per window and append the triggers to a log."""
    frame = drift_frame(spark, data_dir)
    paths = {k: os.path.join(out_dir, k) for k in ("baseline_profile", "report", "trigger_log")}
    _, profile = _profile_and_long(frame)
    write_table(profile, paths["baseline_profile"])
    m = monitor(spark, frame, profile=spark.read.parquet(paths["baseline_profile"]))
    trig = m["triggers"].select("window", "max_psi", "requires_retraining", "action", "model_version_promoted")
    out = m["report"].join(trig, "window").select(
        _start(), "feature", "psi", "status", "baseline_mean", "current_mean", "max_psi", "requires_retraining",
        "action", "model_version_promoted")
    write_table(out, paths["report"])
    append_table(m["triggers"].select(_start(), "triggered", "action", "model_version_promoted"),
                 paths["trigger_log"])
    return paths


def drift_monitoring_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Weekly PSI, status, means, retraining flag and trigger per window and feature."""
    paths = run_drift_monitoring(spark, data_dir, out_dir or run_folder(spark, "drift_monitoring"))
    return spark.read.parquet(paths["report"])


def sliding_starts(first: dt.date = SLIDING_FIRST, last: dt.date = SLIDING_LAST) -> list[dt.date]:
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


def drift_sliding_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """PSI, status, current mean and retraining flag over sliding 7-day windows advancing one day.

    Each row is emitted once per window holding it (up to seven), by
    exploding the window starts from its own date back six days.
    """
    frame = drift_frame(spark, data_dir)
    _, profile = _profile_and_long(frame)
    starts = sliding_starts()
    day = F.to_date("ts")
    candidates = F.sequence(F.date_sub(day, WINDOW_DAYS - 1), day)
    in_range = F.filter(candidates, lambda d: (d >= F.lit(starts[0].isoformat()).cast("date"))
                        & (d <= F.lit(starts[-1].isoformat()).cast("date")))
    targets = frame.withColumn("_d", F.explode(in_range)).withColumn("window", F.date_format("_d", "yyyy-MM-dd"))
    long = drift.long_values(targets, "window")
    base_long = drift.long_values(
        frame.withColumn("window", label_tumbling(F.col("ts"))).filter(F.col("window") == drift.BASELINE), "window")
    all_long = base_long.unionByName(long)
    grid = drift.report_grid(spark, [drift.BASELINE] + [s.isoformat() for s in starts], _features(frame))
    hist = drift.bucket_histogram(all_long, profile, grid)
    psi = drift.psi(hist)
    report = drift.drift_report(psi, all_long, profile)
    summary = drift.drift_summary(psi)
    return report.join(summary, "window").select(_start(), "feature", "psi", "status", "current_mean",
                                                 "requires_retraining")


SCORE_FEATURES = ("fraud_probability", "primary_score")


def score_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly PSI of the cascade's own scores against the baseline weeks.

    Feature drift says the inputs moved; score drift says the decisions moved.
    The scorecard's primary and final scores of every accepted transaction go
    through the same baseline deciles, buckets and PSI thresholds as the
    monitored features.
    """
    checkpoint_root(spark)
    frame = scorecard_results(spark, data_dir).select("ts", *SCORE_FEATURES).checkpoint(eager=True)
    labelled = frame.withColumn("window", label_tumbling(F.col("ts"))).filter(F.col("window").isNotNull())
    long = drift.long_values(labelled, "window", SCORE_FEATURES)
    profile = drift.baseline_profile(long.filter(F.col("window") == drift.BASELINE))
    hist = drift.bucket_histogram(long, profile, drift.report_grid(spark, _windows(), SCORE_FEATURES))
    report = drift.drift_report(drift.psi(hist), long, profile)
    return report.select(_start(), "feature", "psi", "status", "baseline_mean", "current_mean")

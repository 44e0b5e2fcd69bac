"""Continuous transaction pipeline: ingest, features, scoring and drift per micro-batch.

One ``foreachBatch`` handler runs the stages a job asks for, in order, on each
micro-batch of landed transaction files:

1. **ingest**: validate and default the records, keep the earliest delivery
   of each id in the batch, drop ids already accepted within the last 4 days
   (by ``ingest_ts``), append accepted rows and quarantine rejects;
2. **features**: keyed state of :mod:`cardwatch.streaming.features`;
3. **scoring**: the scorecard cascade, or the saved tree cascade models
   (loaded once when the job starts), on the released rows;
4. **drift**: bucket counts per tumbling 7-day window (in UTC, without a last
   one) and feature against a persisted baseline profile; a window is reported
   once event time is more than 4 days past its end, with its PSI, status,
   means and retraining trigger. Weeks without rows are reported too.

Every sink is partitioned by epoch and every state table is versioned by
epoch, so a restart from the checkpoint replays a batch without duplicates.
A bounded replay ends with :meth:`TransactionPipeline.finish`, which releases
the rows still held and closes the open windows.
"""

from __future__ import annotations

import datetime as dt
import math
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch import config
from cardwatch.functions.columns import half_up
from cardwatch.operators import drift, scoring
from cardwatch.operators.device import with_device_risk
from cardwatch.plans.drift_jobs import TARGET_STARTS, WINDOW_DAYS, label_weeks, utc_seconds
from cardwatch.session import checkpoint_root
from cardwatch.sources.ingest import keep_first_delivery, validate_card_txns
from cardwatch.sources.schemas import CARD_TXNS
from cardwatch.streaming.epochs import (EPOCH_COL, FINAL_EPOCH, EpochStore, committed_rows, path_exists,
                                        run_available, write_epoch)
from cardwatch.streaming.features import DELAY, FEATURE_COLUMNS, features_step

STAGES = ("ingest", "features", "scoring", "model_scoring", "drift")
SCORE_COLUMNS = ["transaction_id", "primary_score", "secondary_score", "fraud_probability",
                 "escalated_to_ensemble", "decision"]
DRIFT_COLUMNS = ["window_start", "feature", "psi", "status", "baseline_mean", "current_mean", "action",
                 "model_version_promoted"]


def closed_weeks(cutoff: float | None, seen: set[str]) -> list[str]:
    """Start dates of all weeks that end before ``cutoff`` (epoch seconds); without one, up to the last week seen."""
    first = TARGET_STARTS[0]
    if cutoff is None:
        number = max(((dt.date.fromisoformat(week) - first).days // WINDOW_DAYS + 1 for week in seen), default=0)
    else:
        number = math.ceil((cutoff - utc_seconds(first)) / (WINDOW_DAYS * 86_400)) - 1
    return [(first + dt.timedelta(days=i * WINDOW_DAYS)).isoformat() for i in range(number)]


class TransactionPipeline:
    """The stages of one streaming job and the folders it writes under ``out_dir``."""

    def __init__(self, spark: SparkSession, out_dir: str, stages: tuple[str, ...] = ("ingest",),
                 device_risk: DataFrame | None = None, models=None, profile: DataFrame | None = None,
                 dedupe: dt.timedelta = DELAY):
        unknown = set(stages) - set(STAGES)
        if unknown:
            raise ValueError(f"unknown stages {sorted(unknown)}; choose from {STAGES}")
        checkpoint_root(spark)
        self.spark = spark
        self.stages = set(stages) | {"ingest"}
        if self.stages & {"scoring", "model_scoring", "drift"}:
            self.stages.add("features")
        self.device_risk = device_risk
        self.models = models
        self.profile = profile
        self.dedupe = dedupe
        self.store = EpochStore(spark, os.path.join(out_dir, "state"))
        self.paths = {n: os.path.join(out_dir, n) for n in (
            "accepted", "quarantine", "features", "late", "scores", "drift_report", "trigger_log")}
        self.checkpoint = os.path.join(out_dir, "checkpoint")

    # ------------------------------------------------------------ stages

    def _ingest(self, batch: DataFrame, epoch: int) -> DataFrame:
        validated = validate_card_txns(batch)
        first = keep_first_delivery(validated.accepted)
        if path_exists(self.spark, self.paths["accepted"]):
            lo = batch.agg(F.min("ingest_ts")).first()[0]
            if lo is not None:
                seen = (self.spark.read.parquet(self.paths["accepted"])
                        .filter((F.col(EPOCH_COL) < F.lit(epoch)) & (F.col("ingest_ts") >= F.lit(lo - self.dedupe)))
                        .select(F.col("transaction_id").alias("_sid"), F.col("ingest_ts").alias("_sts")))
                repeat = (F.col("transaction_id") == F.col("_sid")) & (
                    F.col("ingest_ts") <= F.col("_sts") + F.expr(f"INTERVAL {self.dedupe.days} DAYS"))
                first = first.join(seen, repeat, "left_anti")
        write_epoch(first, self.paths["accepted"], epoch)
        write_epoch(validated.rejected, self.paths["quarantine"], epoch)
        return self.spark.read.parquet(self.paths["accepted"]).filter(F.col(EPOCH_COL) == F.lit(epoch)).drop(EPOCH_COL)

    def _score(self, emitted: DataFrame, epoch: int) -> None:
        featured = with_device_risk(emitted, self.device_risk)
        if "model_scoring" in self.stages:
            scored = scoring.scoring_result(self.models.score(featured), config.ENSEMBLE_VERSION)
        else:
            scored = scoring.scoring_result(scoring.scorecard_cascade(featured), config.SCORECARD_VERSION)
        write_epoch(scored.select(*SCORE_COLUMNS), self.paths["scores"], epoch)

    def _drift(self, emitted: DataFrame, epoch: int, cutoff: float | None) -> None:
        """Accumulate bucket counts and sums; report the windows that event time has closed."""
        prev = self.store.latest_before(epoch)
        frame = with_device_risk(emitted, self.device_risk).select("ts", *config.DRIFT_FEATURES)
        labelled = frame.withColumn("window", label_weeks(F.col("ts"))).filter(F.col("window").isNotNull())
        long = drift.long_values(labelled, "window")
        # one pass over the rows: a few buckets for each week and feature are left of them
        cells = drift.bucket_totals(long, self.profile).checkpoint(eager=True)
        counts = cells.where("bucket is not null").select("window", "feature", "bucket", "count")
        sums = cells.groupBy("window", "feature").agg(F.sum("count").alias("n"), F.sum("total").alias("total"))
        old_counts, old_sums = self.store.read("drift_counts", prev), self.store.read("drift_sums", prev)
        if old_counts is not None:
            counts = old_counts.unionByName(counts).groupBy("window", "feature", "bucket").agg(
                F.sum("count").alias("count"))
            sums = old_sums.unionByName(sums).groupBy("window", "feature").agg(
                F.sum("n").alias("n"), F.sum("total").alias("total"))
        reported = self.store.read("drift_summary", prev)
        done = {r["window"] for r in reported.select("window").collect()} if reported is not None else set()
        counts = counts.checkpoint(eager=True)
        sums = sums.checkpoint(eager=True)
        seen = {r["window"] for r in sums.select("window").distinct().collect()}  # one for each week
        closing = [week for week in closed_weeks(cutoff, seen - {drift.BASELINE}) if week not in done]
        summary = reported
        if closing:
            grid = drift.report_grid(self.spark, [drift.BASELINE] + closing, list(config.DRIFT_FEATURES))
            h = grid.join(counts, ["window", "feature", "bucket"], "left").withColumn(
                "count", F.coalesce("count", F.lit(0)).cast("long"))
            totals = h.groupBy("window", "feature").agg(F.sum("count").alias("window_n"))
            h = h.join(totals, ["window", "feature"])
            share = F.greatest(F.try_divide(F.col("count").cast("double"), F.col("window_n").cast("double")),
                               F.lit(config.PSI_MIN_SHARE))
            psi = drift.psi(h.withColumn("share", share))
            means = sums.select("window", "feature", (F.col("total") / F.col("n")).alias("_cur"))
            report = psi.join(means, ["window", "feature"], "left").join(
                F.broadcast(self.profile.select("feature", F.col("mean").alias("_base"))), "feature", "left")
            report = report.select(
                "window", "feature", half_up("psi", 4).alias("psi"), drift.drift_status(F.col("psi")).alias("status"),
                half_up("_base", 2).alias("baseline_mean"),
                F.coalesce(half_up("_cur", 2), F.lit(0.0)).alias("current_mean"))
            new_summary = drift.drift_summary(psi)
            summary = new_summary if reported is None else reported.unionByName(new_summary)
            summary = summary.checkpoint(eager=True)
            triggers = drift.retrain_triggers(summary).filter(F.col("window").isin(closing))
            start = F.to_timestamp(F.col("window"), "yyyy-MM-dd").alias("window_start")
            out = report.join(triggers.select("window", "action", "model_version_promoted"), "window")
            write_epoch(out.select(start, *DRIFT_COLUMNS[1:]), self.paths["drift_report"], epoch)
            write_epoch(triggers.select(start, "max_psi", "triggered", "action", "model_version_promoted"),
                        self.paths["trigger_log"], epoch)
        self.store.write("drift_counts", epoch, counts)
        self.store.write("drift_sums", epoch, sums)
        if summary is not None:
            self.store.write("drift_summary", epoch, summary)

    def _after_features(self, emitted: DataFrame, late: DataFrame | None, epoch: int,
                        cutoff: float | None) -> None:
        write_epoch(emitted.select(*FEATURE_COLUMNS), self.paths["features"], epoch)
        if late is not None:
            write_epoch(late, self.paths["late"], epoch)
        if self.stages & {"scoring", "model_scoring"}:
            self._score(emitted, epoch)
        if "drift" in self.stages:
            self._drift(emitted, epoch, cutoff)

    def handle(self, batch: DataFrame, epoch: int) -> None:
        """``foreachBatch`` handler: all stages for one micro-batch, then the commit marker."""
        accepted = self._ingest(batch, epoch)
        if "features" in self.stages:
            emitted, late = features_step(self.store, epoch, accepted)
            meta = self.store.read("meta", epoch).first()
            # epoch seconds: a collected timestamp is in the driver's own time zone
            cutoff = meta["max_ts"].timestamp() - DELAY.total_seconds() if meta["max_ts"] is not None else 0.0
            self._after_features(emitted, late, epoch, cutoff)
        self.store.commit(epoch)

    # -------------------------------------------------------------- runs

    def run(self, landing_dir: str, max_files_per_trigger: int = 1) -> None:
        """Process every landed file not yet processed (restartable from the checkpoint)."""
        stream = (self.spark.readStream.schema(CARD_TXNS).option("maxFilesPerTrigger", max_files_per_trigger)
                  .parquet(landing_dir))
        run_available(stream, self.handle, self.checkpoint, "transaction_pipeline")

    def finish(self) -> None:
        """End of a bounded replay: release all held rows and close every window."""
        if self.store.is_finished() or "features" not in self.stages:
            return
        emitted, _ = features_step(self.store, FINAL_EPOCH, None, finish=True)
        if emitted is not None:
            self._after_features(emitted, None, FINAL_EPOCH, None)
        self.store.commit(FINAL_EPOCH)

    def table(self, name: str) -> DataFrame:
        """Rows of a sink written by committed micro-batches."""
        return committed_rows(self.spark, self.paths[name], self.store)

    def late_rows(self) -> int:
        meta = self.store.read("meta", self.store.latest_before(FINAL_EPOCH + 1))
        return int(meta.first()["late_rows"]) if meta is not None else 0

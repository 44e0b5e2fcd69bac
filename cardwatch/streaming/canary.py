"""Canary counters and the rollback latch kept across micro-batches of the serving log.

Requests and release events arrive as two streams, unioned. Rows are held
for 10 minutes of event time so that they are applied in (ts, request_id)
order. The request log alone moves event time, as releases are rare: waiting
for the next one would leave a failing candidate in service. A release event
that arrives after its time has passed is applied at once. Keyed state per deployment holds the running request and error
counts; once the candidate breaches its error budget, or a manual rollback
is released, the latch closes: one rollback record is written, the counts
freeze at the latch and later rows no longer change them. The latch is part
of the versioned state, so it never reopens after a restart.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch import config
from cardwatch.functions.columns import pct
from cardwatch.operators import canary
from cardwatch.session import checkpoint_root
from cardwatch.sources.schemas import SCHEMAS
from cardwatch.streaming.epochs import FINAL_EPOCH, EpochStore, committed_rows, run_available, write_epoch

HOLD = dt.timedelta(minutes=10)
_ROW = ["kind", "ts", "request_id", "deployment", "is_error", "action", "reason"]
_META = "max_request_ts timestamp, rollback_ts timestamp, rollback_request_id bigint"


class CanaryStream:
    def __init__(self, spark: SparkSession, out_dir: str, events_landing: str, hold: dt.timedelta = HOLD):
        checkpoint_root(spark)
        self.spark = spark
        self.hold = hold
        self.events_landing = events_landing
        self.store = EpochStore(spark, os.path.join(out_dir, "state"))
        self.paths = {"rollback_log": os.path.join(out_dir, "rollback_log")}
        self.checkpoint = os.path.join(out_dir, "checkpoint")

    def _source(self, requests_landing: str, per_trigger: int) -> DataFrame:
        req = (self.spark.readStream.schema(SCHEMAS["deploy_requests"]).option("maxFilesPerTrigger", per_trigger)
               .parquet(requests_landing).select(
                   F.lit("request").alias("kind"), "ts", "request_id", "deployment", "is_error",
                   F.lit(None).cast("string").alias("action"), F.lit(None).cast("string").alias("reason")))
        ev = (self.spark.readStream.schema(SCHEMAS["deploy_events"]).parquet(self.events_landing).select(
            F.lit("event").alias("kind"), "ts", F.col("event_id").alias("request_id"), "deployment",
            F.lit(None).cast("boolean").alias("is_error"), "action", "reason"))
        return req.unionByName(ev)

    def _step(self, batch: DataFrame | None, epoch: int, finish: bool) -> None:
        prev = self.store.latest_before(epoch)
        pending, counts, meta = (self.store.read(n, prev) for n in ("pending", "counts", "meta"))
        m = meta.first() if meta is not None else None
        newest = m["max_request_ts"] if m else None
        latch = (m["rollback_ts"], m["rollback_request_id"]) if m and m["rollback_ts"] is not None else None
        pool = pending
        if batch is not None:
            b = batch.select(*_ROW)
            pool = b if pool is None else pool.unionByName(b)
            top = b.filter(F.col("kind") == "request").agg(F.max("ts")).first()[0]
            newest = max((t for t in (newest, top) if t is not None), default=None)
        if pool is None:
            return
        # Without any request yet, all rows are held.
        due = F.lit(finish) if finish or newest is None else F.col("ts") < F.lit(newest - self.hold)
        release, hold = pool.filter(due), pool.filter(~due)
        new_counts = counts
        if latch is None:
            reqs = release.filter(F.col("kind") == "request").select("request_id", "deployment", "ts", "is_error")
            events = release.filter(F.col("kind") == "event").select(
                F.col("request_id").alias("event_id"), "ts", "deployment", "action", "reason")
            health = canary.canary_health(reqs, offsets=counts).checkpoint(eager=True)
            rb = canary.canary_rollback(health, events)
            found = rb.collect()
            last = health.groupBy("deployment").agg(F.max(F.struct("ts", "request_id", "requests", "errors")).alias("_l"))
            if found:
                write_epoch(rb, self.paths["rollback_log"], epoch)
                latch = (found[0]["rollback_ts"], found[0]["request_id"])
                frozen = canary.frozen_counts(health, rb, config.CANARY_VERSION)
                last = last.filter(F.col("deployment") != F.lit(config.CANARY_VERSION)).unionByName(frozen)
            latest = last.select("deployment", F.col("_l.requests").alias("requests"), F.col("_l.errors").alias("errors"))
            if counts is not None:
                latest = counts.join(latest, "deployment", "left_anti").unionByName(latest)
            new_counts = latest
        if new_counts is not None:
            self.store.write("counts", epoch, new_counts)
        self.store.write("pending", epoch, hold)
        self.store.write("meta", epoch, self.spark.createDataFrame(
            [(newest, latch[0] if latch else None, latch[1] if latch else None)], _META))

    def handle(self, batch: DataFrame, epoch: int) -> None:
        self._step(batch, epoch, False)
        self.store.commit(epoch)

    def run(self, requests_landing: str, max_files_per_trigger: int = 1) -> None:
        run_available(self._source(requests_landing, max_files_per_trigger), self.handle, self.checkpoint,
                      "canary_stream")

    def finish(self) -> None:
        """End of a bounded replay: apply the rows still held."""
        if not self.store.is_finished():
            self._step(None, FINAL_EPOCH, True)
            self.store.commit(FINAL_EPOCH)

    def rollback_log(self) -> DataFrame:
        return committed_rows(self.spark, self.paths["rollback_log"], self.store)

    def status(self) -> DataFrame:
        """Canary state now: active flag, traffic share, (frozen) counts, error rate, rollback time."""
        last = self.store.latest_before(FINAL_EPOCH + 1)
        meta = self.store.read("meta", last)
        counts = self.store.read("counts", last)
        one = self.spark.createDataFrame([(config.CANARY_VERSION,)], "deployment string")
        if counts is not None:
            one = one.join(counts, "deployment", "left")
        else:
            one = one.select("deployment", F.lit(None).cast("long").alias("requests"),
                             F.lit(None).cast("long").alias("errors"))
        rb = meta.select("rollback_ts").withColumn("deployment", F.lit(config.CANARY_VERSION))
        j = one.join(rb, "deployment", "left")
        requests = F.coalesce(F.col("requests"), F.lit(0)).cast("long")
        errors = F.coalesce(F.col("errors"), F.lit(0)).cast("long")
        active = F.col("rollback_ts").isNull()
        return j.select(
            active.alias("is_canary_active"),
            F.when(active, F.lit(float(config.CANARY_TRAFFIC_PCT))).otherwise(F.lit(0.0)).alias("canary_traffic_pct"),
            requests.alias("requests"), errors.alias("errors"),
            F.coalesce(pct(errors, requests), F.lit(0.0)).alias("canary_error_rate_pct"), "rollback_ts")

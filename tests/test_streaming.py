"""Streaming state on small hand-built micro-batches: event-time release, late rows, replay, latch."""

import datetime as dt
import glob

import pandas as pd
import pytest
from pyspark.sql import functions as F

from cardwatch import config
from cardwatch.operators.velocity import with_velocity
from cardwatch.plans import drift_jobs
from cardwatch.plans.inputs import featured
from cardwatch.sources.ingest import ingest_card_txns
from cardwatch.sources.schemas import CARD_TXNS, SCHEMAS
from cardwatch.streaming.canary import CanaryStream
from cardwatch.streaming.epochs import EpochStore
from cardwatch.streaming.features import features_step
from cardwatch.streaming.pipeline import TransactionPipeline
from tests.frames import assert_same_rows

T0 = dt.datetime(2026, 3, 1)


def _txn(tid, user, minutes, amount, ingest_minutes=None):
    """A made-up transaction record for the test (all required fields present)."""
    ts = T0 + dt.timedelta(minutes=minutes)
    ing = T0 + dt.timedelta(minutes=ingest_minutes if ingest_minutes is not None else minutes)
    return (tid, user, "card_" + user, amount, 5411, "merch_001", ts, "dev_1", "10.0.0.1", 1.0, 2.0, 3.0,
            False, False, ing)


# Two users; same-instant peers, a 1 h edge, rows 5 days apart so state is released between batches,
# an exact re-delivery, and a late row (6 days behind the newest row when it arrives).
BATCHES = [
    [_txn("a1", "u1", 0, 10.0), _txn("a2", "u1", 0, 20.0), _txn("b1", "u2", 30, 5.5), _txn("a3", "u1", 60, 1.25)],
    [_txn("a4", "u1", 60 * 24 * 5, 7.0), _txn("a1", "u1", 0, 10.0, ingest_minutes=10), _txn("b2", "u2", 60 * 24 * 5 + 1, 2.0)],
    [_txn("a5", "u1", 60 * 24 * 11, 3.0), _txn("b3", "u2", 60 * 24 * 11, 4.0)],
    [_txn("late", "u1", 60 * 24 * 4, 99.0, ingest_minutes=60 * 24 * 11 + 5)],
]


@pytest.fixture
def out_dir(tmp_path):
    return str(tmp_path / "job")


def _run(spark, out_dir, batches, start_epoch=0):
    job = TransactionPipeline(spark, out_dir, ("features",))
    for i, rows in enumerate(batches):
        job.handle(spark.createDataFrame(rows, CARD_TXNS), start_epoch + i)
    return job


def test_features_equal_batch_and_late_row_is_dropped(spark, out_dir):
    job = _run(spark, out_dir, BATCHES)
    job.finish()
    got = job.table("features").toPandas()
    on_time = [r for b in BATCHES for r in b if r[0] != "late"]
    expected = with_velocity(ingest_card_txns(spark.createDataFrame(on_time, CARD_TXNS)).accepted).toPandas()
    assert sorted(got["transaction_id"]) == ["a1", "a2", "a3", "a4", "a5", "b1", "b2", "b3"]
    assert_same_rows(got, expected, ["transaction_id"], columns=list(got.columns))
    assert job.late_rows() == 1
    assert job.table("late").select("transaction_id").toPandas()["transaction_id"].tolist() == ["late"]


def test_restart_and_replay_give_the_same_table(spark, out_dir, tmp_path):
    first = _run(spark, out_dir, BATCHES[:2])
    # A replay of epoch 1 (as after a crash before Spark's commit) and a restart with a new job object.
    first.handle(spark.createDataFrame(BATCHES[1], CARD_TXNS), 1)
    again = _run(spark, out_dir, BATCHES[2:], start_epoch=2)
    again.finish()
    again.finish()
    once = _run(spark, str(tmp_path / "once"), BATCHES)
    once.finish()
    a = again.table("features").toPandas()
    b = once.table("features").toPandas()
    assert_same_rows(a, b, ["transaction_id"])
    assert len(again.table("accepted").toPandas()) == 9


def _req(rid, minutes, dep, err):
    """A made-up serving-log row for the test."""
    return (rid, T0 + dt.timedelta(minutes=minutes), dep, "m", "t%d" % rid, 10.0, err, 1)


def test_canary_latch_holds_after_restart(spark, tmp_path):
    events_dir = str(tmp_path / "events")
    spark.createDataFrame([], SCHEMAS["deploy_events"]).write.parquet(events_dir)
    cand = "v2.5.0-candidate"
    # 49 clean requests, then one error at request 50: 1 in 50 meets the 2% budget and latches.
    rows = [_req(i, i, cand, False) for i in range(1, 50)] + [_req(50, 50, cand, True)]
    rows += [_req(1000, 30, "v2.4.1-stable", None)]
    job = CanaryStream(spark, str(tmp_path / "canary"), events_dir, hold=dt.timedelta(0))
    batch = spark.createDataFrame(rows, SCHEMAS["deploy_requests"])
    as_stream_rows = batch.select(F.lit("request").alias("kind"), "ts", "request_id", "deployment", "is_error",
                                  F.lit(None).cast("string").alias("action"), F.lit(None).cast("string").alias("reason"))
    job.handle(as_stream_rows, 0)
    later = spark.createDataFrame([_req(100 + i, 100 + i, cand, False) for i in range(200)], SCHEMAS["deploy_requests"])
    restarted = CanaryStream(spark, str(tmp_path / "canary"), events_dir, hold=dt.timedelta(0))
    restarted.handle(later.select(F.lit("request").alias("kind"), "ts", "request_id", "deployment", "is_error",
                                  F.lit(None).cast("string").alias("action"),
                                  F.lit(None).cast("string").alias("reason")), 1)
    restarted.finish()
    status = restarted.status().toPandas().iloc[0]
    assert not status["is_canary_active"]
    assert status["requests"] == 50 and status["errors"] == 1
    assert status["canary_error_rate_pct"] == 2.0
    assert status["rollback_ts"] == pd.Timestamp(T0 + dt.timedelta(minutes=50))
    assert restarted.rollback_log().count() == 1


def test_failing_candidate_is_rolled_back_while_the_stream_runs(spark, tmp_path):
    """One old release event; then 50 failing requests and 11 minutes of other traffic. All rows are made up."""
    cand, events_dir = "v2.5.0-candidate", str(tmp_path / "events")
    release = (1, T0 - dt.timedelta(days=5), cand, "DEPLOY", "release", "ops")
    spark.createDataFrame([release], SCHEMAS["deploy_events"]).write.parquet(events_dir)
    landing = str(tmp_path / "requests")
    rows = [_req(i, i / 60, cand, True) for i in range(1, 61)] + [_req(1000 + i, i, "v2.4.1-stable", False) for i in range(13)]
    spark.createDataFrame(rows, SCHEMAS["deploy_requests"]).coalesce(1).write.parquet(landing)
    job = CanaryStream(spark, str(tmp_path / "canary"), events_dir)
    job.run(landing)
    assert [r.request_id for r in job.rollback_log().collect()] == [50]
    status = job.status().first()
    assert not status.is_canary_active and (status.requests, status.errors) == (50, 50)


def test_weeks_without_rows_are_reported_while_the_stream_runs(spark, tmp_path):
    """Made-up transactions of the baseline and of the first and third week; the second has none."""
    days = [*range(14), *range(14, 21), *range(28, 36)]
    rows = [_txn(f"t{day}-{i}", f"u{i}", 1440 * day + i, 10.0 + (7 * i + day) % 50) for day in days for i in range(12)]
    rows.append(_txn("last", "u1", 1440 * 40, 10.0))
    txns = spark.createDataFrame(rows, CARD_TXNS)
    risk = spark.createDataFrame([("dev_1", 0.3, T0)], "device_id string, risk_score double, updated_at timestamp")
    batch = drift_jobs.monitor(spark, featured(ingest_card_txns(txns).accepted, risk).select("ts", *config.DRIFT_FEATURES))
    job = TransactionPipeline(spark, str(tmp_path / "drift"), ("drift",), device_risk=risk, profile=batch["profile"])
    job.handle(txns, 0)
    weeks = ["2026-03-15", "2026-03-22", "2026-03-29"]
    found = job.table("drift_report").withColumn("window", F.date_format("window_start", "yyyy-MM-dd")).toPandas()
    assert sorted(set(found["window"])) == weeks
    expected = batch["report"].where(F.col("window").isin(weeks)).toPandas()
    assert (found.loc[found["window"] == weeks[1], "current_mean"] == 0).all()
    assert_same_rows(found, expected, ["window", "feature"],
                     columns=["window", "feature", "psi", "status", "baseline_mean", "current_mean"])


def test_an_hour_of_held_rows_is_one_file_however_many_tasks_write_it(spark, out_dir):
    rows = spark.createDataFrame([_txn(f"t{i}", f"u{i % 7}", i % 120, 1.0 + i) for i in range(400)], CARD_TXNS)
    features_step(EpochStore(spark, out_dir), 0, rows.repartition(8))
    assert len(glob.glob(f"{out_dir}/events/_hour=*")) == 2
    assert len(glob.glob(f"{out_dir}/events/_hour=*/_epoch=0/*.parquet")) == 2


def test_released_rows_are_read_a_few_times_only(spark, out_dir, monkeypatch):
    """The plan of a later batch, which has context and totals of earlier ones, stays small."""
    plans, write = [], EpochStore.write

    def written(store, name, epoch, df):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        write(store, name, epoch, df)

    job = _run(spark, out_dir, BATCHES[:2])
    monkeypatch.setattr(EpochStore, "write", written)
    job.handle(spark.createDataFrame(BATCHES[2], CARD_TXNS), 2)
    assert max(plan.count("Relation [") for plan in plans) <= 12


def test_drift_reads_the_released_rows_once(spark, out_dir):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    features = [name for name in config.DRIFT_FEATURES if name != "device_risk_score"]
    rows = spark.range(20).select(F.lit(T0).alias("ts"), F.lit("dev_1").alias("device_id"),
                                  *[F.col("id").cast("double").alias(name) for name in features])
    risk = spark.createDataFrame([("dev_1", 0.3, T0)], "device_id string, risk_score double, updated_at timestamp")
    edges = [float("-inf"), *map(float, range(2, 20, 2)), float("inf")]
    profile = spark.createDataFrame([(features[0], 20, edges, 9.5)], "feature string, n long, edges array<double>, mean double")
    job = TransactionPipeline(spark, out_dir, ("drift",), device_risk=risk, profile=profile)
    job._drift(rows.mapInArrow(counted, rows.schema), 0, 0.0)
    assert read.value == 20
    assert {(row.bucket, row["count"]) for row in job.store.read("drift_counts", 0).collect()} == {(i, 2) for i in range(10)}
    assert {(row.n, row.total) for row in job.store.read("drift_sums", 0).where(F.col("feature") == features[0]).collect()} == {(20, 190.0)}

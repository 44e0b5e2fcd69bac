"""Answers to scoring requests and their drift, against SQL and worked-out cases."""

import datetime as dt
import json

import pytest

from cardwatch.plans import drift_jobs, request_jobs, reference_sql as R
from tests.frames import assert_same_rows, duck

UTC = dt.timezone.utc
NOON = dt.datetime(2026, 3, 5, 12, tzinfo=UTC)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_answers_match_sql(spark, small_dir, odd_dir, which):
    folder = small_dir if which == "small" else odd_dir
    assert_same_rows(request_jobs.score_requests_job(spark, folder).toPandas(), duck(folder, R.SCORE_REQUESTS_SQL),
                     ["request_id"])


def test_drift_of_a_channel_equals_the_report_for_its_rows(spark, sf_dir, tmp_path):
    period = (dt.datetime(2026, 3, 22), dt.datetime(2026, 3, 29))
    rows = request_jobs.request_drift_job(spark, sf_dir, period=period).toPandas()
    assert_same_rows(rows, duck(sf_dir, R.request_drift_sql(*(f"{t:%Y-%m-%d}" for t in period))), ["channel", "feature"])
    base = drift_jobs.drift_report_job(spark, sf_dir).toPandas().drop_duplicates("feature").set_index("feature")
    assert (rows.set_index("feature").baseline_mean == base.baseline_mean.reindex(rows.feature).to_numpy()).all()


def test_channels_keep_their_names_and_empty_periods_give_no_rows(spark, small_dir, tmp_path):
    body = {"transaction_id": "t", "user_id": "u", "card_id": "c", "amount": 5.0, "merchant_category_code": 1,
            "merchant_id": "m", "device_id": "d", "ip_address": "", "location_lat": 0.0, "location_lon": 0.0,
            "distance_from_home_km": 1.0}
    for name in ("card_txns", "device_risk"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(str(tmp_path / f"{name}.parquet"))
    spark.createDataFrame([(i, NOON, channel, json.dumps(body)) for i, channel in enumerate(["baseline", " pos", "pos"])],
                          "request_id long, received_at timestamp, channel string, body string").write.parquet(
        str(tmp_path / "txn_payloads.parquet"))
    found = request_jobs.request_drift_job(spark, str(tmp_path)).toPandas()
    assert len(found) == 12 and set(found.channel) == {"baseline", " pos", "pos"} and (found.n_values == 1).all()
    late = (dt.datetime(2027, 1, 1), None)
    assert request_jobs.request_drift_job(spark, str(tmp_path), period=late).isEmpty()

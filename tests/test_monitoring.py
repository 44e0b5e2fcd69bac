"""Evaluation, drift, canary and telemetry jobs against DuckDB SQL."""

import numpy as np
import pandas as pd
import pytest

from cardwatch.plans import canary_jobs, drift_jobs, evaluation_jobs, reference_sql as R
from tests.frames import assert_same_rows, duck

CASES = [
    ("confusion_matrix", evaluation_jobs.confusion_matrix_job, R.CONFUSION_MATRIX_SQL, ["tier"]),
    ("classification_rates", evaluation_jobs.classification_rates_job, R.CLASSIFICATION_RATES_SQL, ["tier"]),
    ("tier_lift", evaluation_jobs.tier_lift_job, R.TIER_LIFT_SQL, ["recall_gain_pp"]),
    ("threshold_sweep", evaluation_jobs.threshold_sweep_job, R.THRESHOLD_SWEEP_SQL, ["threshold"]),
    ("threshold_optimize", evaluation_jobs.threshold_optimize_job, R.THRESHOLD_OPTIMIZE_SQL, ["threshold"]),
    ("bucket_histogram", drift_jobs.bucket_histogram_job, R.BUCKET_HISTOGRAM_SQL, ["window", "feature", "bucket"]),
    ("psi", drift_jobs.psi_job, R.PSI_SQL, ["window_start", "feature"]),
    ("drift_report", drift_jobs.drift_report_job, R.DRIFT_REPORT_SQL, ["window_start", "feature"]),
    ("drift_summary", drift_jobs.drift_summary_job, R.DRIFT_SUMMARY_SQL, ["window_start"]),
    ("retrain_triggers", drift_jobs.retrain_triggers_job, R.RETRAIN_TRIGGERS_SQL, ["window_start"]),
    ("drift_monitoring", drift_jobs.drift_monitoring_job, R.DRIFT_MONITORING_SQL, ["window_start", "feature"]),
    ("drift_sliding", drift_jobs.drift_sliding_job, R.DRIFT_SLIDING_SQL, ["window_start", "feature"]),
    ("canary_assign", canary_jobs.canary_assign_job, R.CANARY_ASSIGN_SQL, ["transaction_id"]),
    ("canary_health", canary_jobs.canary_health_job, R.CANARY_HEALTH_SQL, ["request_id"]),
    ("canary_rollback", canary_jobs.canary_rollback_job, R.CANARY_ROLLBACK_SQL, ["previous_canary"]),
    ("canary_status", canary_jobs.canary_status_job, R.CANARY_STATUS_SQL, ["canary_version"]),
    ("canary_rerouted_traffic", canary_jobs.canary_rerouted_traffic_job, R.CANARY_REROUTED_TRAFFIC_SQL,
     ["day", "effective_deployment"]),
    ("canary_analysis", canary_jobs.canary_analysis_job, R.CANARY_ANALYSIS_SQL, ["deployment"]),
    ("latency_sla", canary_jobs.latency_sla_job, R.LATENCY_SLA_SQL, ["hour", "deployment"]),
    ("batch_telemetry", canary_jobs.batch_telemetry_job, R.BATCH_TELEMETRY_SQL, ["day"]),
]


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf_dir, name, job, sql, key):
    actual = job(spark, sf_dir).toPandas()
    expected = duck(sf_dir, sql)
    assert_same_rows(actual, expected, key, atol=1e-9)


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, name, job, sql, key):
    actual = job(spark, odd_dir).toPandas()
    expected = duck(odd_dir, sql)
    assert_same_rows(actual, expected, key, atol=1e-9)


def test_baseline_profile_matches_numpy(spark, sf_dir):
    actual = drift_jobs.baseline_profile_job(spark, sf_dir).toPandas().set_index("feature")
    expected = duck(sf_dir, R.BASELINE_PROFILE_SQL).set_index("feature")
    for feature, row in expected.iterrows():
        got = actual.loc[feature]
        assert got.n == row.n
        assert np.allclose(np.array(got.edges, dtype=float), np.array(row.edges, dtype=float), rtol=1e-12, atol=1e-12)
        assert abs(got["mean"] - row["mean"]) < 1e-9


def _numpy_psi(base: np.ndarray, target: np.ndarray) -> float:
    """PSI by hand: interpolated deciles of the baseline, left-closed bins, shares floored at 1e-4."""
    if len(base) == 0 or len(target) == 0:
        return 0.0
    inner = np.percentile(base, np.arange(10, 100, 10))

    def shares(x):
        b = np.searchsorted(inner, x, side="right")
        return np.maximum(np.bincount(b, minlength=10) / len(x), 1e-4)
    e, a = shares(base), shares(target)
    return float(np.sum((a - e) * np.log(a / e)))


def test_score_drift_matches_numpy(spark, sf_dir):
    from cardwatch.plans import scorecard_jobs
    got = drift_jobs.score_drift_job(spark, sf_dir).toPandas()
    scores = scorecard_jobs.scorecard_results(spark, sf_dir).select("ts", "fraud_probability", "primary_score").toPandas()
    ts = scores["ts"]
    base = scores[(ts >= "2026-03-01") & (ts < "2026-03-15")]
    assert len(got) == 3 * 2
    for _, row in got.iterrows():
        start = row["window_start"]
        tgt = scores[(ts >= start) & (ts < start + pd.Timedelta(days=7))]
        expected = _numpy_psi(base[row["feature"]].to_numpy(), tgt[row["feature"]].to_numpy())
        assert abs(row["psi"] - expected) < 1e-4 + 1e-9, (row["window_start"], row["feature"], row["psi"], expected)

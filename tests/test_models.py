"""Tree cascade models: rule labels, ordered splits, training quality, scoring rules and evaluation."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from cardwatch.ml import cascade as K
from cardwatch.ml.cases import model_cases, rank_cut
from cardwatch.ml.extra_trees import ExtraTreesModel
from cardwatch.plans import model_jobs, reference_sql as R
from cardwatch.sources.tables import read_table
from tests.frames import assert_same_rows, duck


@pytest.fixture(scope="module")
def model_dir(spark, sf_dir, tmp_path_factory):
    return model_jobs.train_cascade_models(spark, sf_dir, str(tmp_path_factory.mktemp("cascade")))


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_weak_labels_match_sql(spark, sf_dir, odd_dir, which):
    d = sf_dir if which == "sf" else odd_dir
    assert_same_rows(model_jobs.weak_labels_job(spark, d).toPandas(), duck(d, R.WEAK_LABELS_SQL), ["case_id"])


@pytest.mark.parametrize("share", [0.0, 0.3, 0.7, 1.0])
def test_rank_cut_is_exact(spark, sf_dir, share):
    cases = read_table(spark, sf_dir, "adjudication_cases")
    k, cut = rank_cut(cases.repartition(5), "case_id", share)
    ids = np.sort(cases.select("case_id").toPandas()["case_id"].to_numpy())
    assert k == math.floor(share * len(ids))
    assert cut == (ids[k - 1] if k else None)


def test_train_cascade_summary(spark, sf_dir, model_dir):
    summary = spark.read.parquet(f"{model_dir}/training_summary").toPandas().set_index("model_name")
    n = read_table(spark, sf_dir, "adjudication_cases").count()
    assert summary.loc["primary", "n_train"] == math.floor(0.7 * n)
    assert summary.loc["random_forest", "n_train"] == n - math.floor(0.7 * n)
    assert summary.loc["extra_trees", "n_train"] == n - math.floor(0.7 * n)
    assert (summary["auc"] >= 0.9).all()


def _walk(model: ExtraTreesModel, x: np.ndarray) -> np.ndarray:
    """Brute-force traversal of every tree, row by row."""
    out = np.zeros(len(x))
    for i, row in enumerate(x):
        total = 0.0
        for t in range(model.n_trees):
            node = 1
            while node in model.splits[t]:
                f, thr = model.splits[t][node]
                node = 2 * node + (0 if row[f] <= thr else 1)
            n, pos = model.leaves[t][node]
            total += pos / n
        out[i] = total / model.n_trees
    return out


def test_extra_trees_match_brute_force(spark, sf_dir, model_dir):
    models = K.CascadeModels.load(spark, model_dir)
    et = models.extra
    assert et.n_trees == 60
    assert all(node.bit_length() - 1 <= 6 for t in range(et.n_trees) for node in et.leaves[t])
    # Trees differ: random thresholds, no two trees alike.
    assert len({tuple(sorted(s.items())) for s in et.splits}) > 1
    m = K.floored_primary(K.primary_probability(models.primary, K.with_model_inputs(
        model_cases(read_table(spark, sf_dir, "adjudication_cases")))))
    pdf = m.select(*K.SECONDARY_INPUTS, et.probability().alias("p_et")).toPandas()
    expected = _walk(et, pdf[K.SECONDARY_INPUTS].to_numpy(dtype=float))
    assert np.allclose(pdf["p_et"].to_numpy(), expected, atol=1e-12)


def test_extra_trees_leaves_hold_training_rows(spark, sf_dir, model_dir):
    """Routing the secondary training rows through the saved trees reproduces every leaf count."""
    models = K.CascadeModels.load(spark, model_dir)
    et = models.extra
    cases = model_cases(read_table(spark, sf_dir, "adjudication_cases"))
    _, cut = rank_cut(cases, "case_id", 0.7)
    m = K.floored_primary(K.primary_probability(models.primary, K.with_model_inputs(cases)))
    later = m.filter(F.col("case_id") > cut).select(*K.SECONDARY_INPUTS, "label").toPandas()
    x, y = later[K.SECONDARY_INPUTS].to_numpy(dtype=float), later["label"].to_numpy()
    for t in range(et.n_trees):
        counts = {}
        for row, label in zip(x, y):
            node = 1
            while node in et.splits[t]:
                f, thr = et.splits[t][node]
                node = 2 * node + (0 if row[f] <= thr else 1)
            n, pos = counts.get(node, (0, 0))
            counts[node] = (n + 1, pos + int(label))
        assert counts == et.leaves[t]


def test_primary_job_saves_the_model_that_scores_the_cases(spark, sf_dir, tmp_path):
    row = model_jobs.train_primary_job(spark, sf_dir, str(tmp_path)).first()
    cases = model_cases(read_table(spark, sf_dir, "adjudication_cases"))
    n = cases.count()
    assert (row.n_train, row.n_trees) == (math.floor(0.7 * n), 50) and row.auc >= 0.9
    saved = K.primary_probability(PipelineModel.load(f"{tmp_path}/primary"), K.with_model_inputs(cases))
    expected = saved.select("case_id", F.col("primary_prob").alias("primary_score")).toPandas()
    assert len(expected) == n
    assert_same_rows(model_jobs.score_primary_job(spark, sf_dir).toPandas(), expected, ["case_id"])


def test_separately_trained_secondary_models(spark, sf_dir, tmp_path):
    """Both see the average amount of the last 24 hours, and not the time since the last transaction."""
    n = read_table(spark, sf_dir, "adjudication_cases").count()
    for job in (model_jobs.train_random_forest_job, model_jobs.train_extra_trees_job):
        row = job(spark, sf_dir, str(tmp_path)).first()
        assert (row.n_train, row.n_trees) == (n - math.floor(0.7 * n), 60) and row.auc >= 0.9
    forest = PipelineModel.load(f"{tmp_path}/random_forest").stages[0].getInputCols()
    assert forest == ExtraTreesModel.load(spark, f"{tmp_path}/extra_trees").features == [
        "m_amount", "m_distance_from_home_km", "m_txn_count_1h", "m_txn_count_24h", "m_avg_amount_24h",
        "m_device_risk_score", "m_amount_to_avg_ratio", "m_primary_score"]


def test_ensemble_blend_rule(spark, sf_dir):
    blend = model_jobs.ensemble_blend_job(spark, sf_dir).toPandas()
    cases = read_table(spark, sf_dir, "adjudication_cases").toPandas()
    j = blend.merge(cases, on="case_id")
    assert len(blend) == len(cases) and blend["case_id"].is_unique
    raw = 0.55 * j["p_rf"] + 0.45 * j["p_et"]
    frequent = (j["txn_count_24h"].fillna(0) > 5) & (j["amount_to_avg_ratio"].fillna(1.0) < 2.5)
    assert np.allclose(j["secondary"], np.where(frequent, raw * 0.6, raw), atol=1e-12)
    assert j["p_rf"].between(0, 1).all() and j["p_et"].between(0, 1).all()


def test_score_transactions_rules_and_quality(spark, sf_dir, model_dir, tmp_path):
    out = model_jobs.score_transactions_job(spark, sf_dir, str(tmp_path), model_dir).toPandas()
    truth = duck(sf_dir, R.INGEST_CARD_TXNS_SQL)[["transaction_id", "is_fraud_ground_truth"]]
    assert out["transaction_id"].is_unique and len(out) == len(truth)
    j = out.merge(truth, on="transaction_id")
    band = j["primary_score"].between(0.45, 0.80)
    assert (j.loc[~j["escalated_to_ensemble"], "secondary_score"] == 0.0).all()
    assert (j["escalated_to_ensemble"] <= band).all()
    final = np.where(j["escalated_to_ensemble"], j["secondary_score"], j["primary_score"])
    assert np.allclose(j["fraud_probability"], final, atol=1e-12)
    expected = np.select([j["fraud_probability"] >= 0.8, j["fraud_probability"] >= 0.45],
                         ["DECLINE", "CHALLENGE"], "APPROVE")
    near_cut = (np.abs(j["fraud_probability"] - 0.8) < 1e-4) | (np.abs(j["fraud_probability"] - 0.45) < 1e-4)
    assert ((j["decision"] == expected) | near_cut).all()
    assert (j["model_version"] == "v2.4.1-ensemble").all()
    fraud = j["is_fraud_ground_truth"]
    assert (j.loc[fraud, "decision"] != "APPROVE").mean() >= 0.8
    assert (j.loc[~fraud, "decision"] == "APPROVE").mean() >= 0.9


def test_evaluate_cascade_counts(spark, sf_dir, model_dir):
    ev = model_jobs.evaluate_cascade_job(spark, sf_dir, model_dir).toPandas().set_index("tier")
    cases = read_table(spark, sf_dir, "adjudication_cases").toPandas()
    n, frauds = len(cases), int(cases["is_fraud_ground_truth"].sum())
    for tier in ("primary", "layered"):
        r = ev.loc[tier]
        assert r.tp + r.fp + r.tn + r.fn == n
        assert r.tp + r.fn == frauds
        assert r.fpr_pct == pytest.approx(round(100 * r.fp / (r.fp + r.tn), 2))
    assert ev.loc["layered", "fpr_pct"] <= ev.loc["primary", "fpr_pct"]


def test_model_roundtrip_gives_same_scores(spark, sf_dir, model_dir, tmp_path):
    models = K.CascadeModels.load(spark, model_dir)
    models.save(spark, str(tmp_path / "copy"))
    again = K.CascadeModels.load(spark, str(tmp_path / "copy"))
    cases = model_cases(read_table(spark, sf_dir, "adjudication_cases"))
    a = models.score(cases).select("case_id", "final_raw").toPandas().sort_values("case_id")
    b = again.score(cases).select("case_id", "final_raw").toPandas().sort_values("case_id")
    assert np.allclose(a["final_raw"].to_numpy(), b["final_raw"].to_numpy())


def test_canary_model_comparison_accounts_for_every_request(spark, sf_dir):
    out = model_jobs.canary_model_comparison_job(spark, sf_dir).toPandas()
    requests = read_table(spark, sf_dir, "deploy_requests").toPandas()
    assert out["n_requests"].sum() == len(requests)
    assert (out["n_scored"] <= out["n_requests"]).all()
    assert (out["n_approve"] + out["n_challenge"] + out["n_decline"] == out["n_scored"]).all()
    scored = out[out["n_scored"] > 0]
    assert np.allclose(scored["approve_pct"] + scored["challenge_pct"] + scored["decline_pct"], 100.0, atol=0.03)
    assert set(out["model_version"]) == set(requests["model_version"])
    stable = out[(out["deployment"] == "v2.4.1-stable") & (out["model_version"] == "v2.4.1-ensemble")]
    assert len(stable) == 1
    assert (stable[["approve_pp_vs_stable", "challenge_pp_vs_stable", "decline_pp_vs_stable"]] == 0).all().all()


def test_retrain_and_validate_reports_both_models_on_the_same_held_out_rows(spark, sf_dir):
    out = model_jobs.retrain_and_validate_job(spark, sf_dir).toPandas().set_index("model")
    assert "incumbent" in out.index
    if "challenger" in out.index:
        ch, inc = out.loc["challenger"], out.loc["incumbent"]
        assert ch["n_held_out"] == inc["n_held_out"] > 0
        assert ch["model_version"].startswith("v2.4.") and ch["model_version"] != "v2.4.1-ensemble"
        assert 0.0 <= ch["auc"] <= 1.0
        assert bool(ch["promoted"]) == bool(ch["auc"] > inc["auc"] and ch["fpr_pct"] <= inc["fpr_pct"])


def test_score_transactions_on_odd_rows_follows_the_rules(spark, odd_dir, tmp_path):
    """NULL ids, repeated deliveries and missing fields: one row per accepted transaction, rules intact."""
    out = model_jobs.score_transactions_job(spark, odd_dir, str(tmp_path)).toPandas()
    accepted = duck(odd_dir, R.INGEST_CARD_TXNS_SQL)
    assert out["transaction_id"].is_unique
    assert set(out["transaction_id"]) == set(accepted["transaction_id"])
    assert (out.loc[~out["escalated_to_ensemble"], "secondary_score"] == 0.0).all()
    assert out["fraud_probability"].between(0.0, 1.0).all()
    assert set(out["decision"]) <= {"APPROVE", "CHALLENGE", "DECLINE"}

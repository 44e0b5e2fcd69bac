"""Labelled cases from transactions and the backtest of retraining on them."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cardwatch.functions.numbering import with_row_number
from cardwatch.plans import case_jobs, model_jobs, reference_sql as R
from cardwatch.sources.tables import read_table
from tests.frames import assert_same_rows, duck


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_cases_match_sql(spark, sf_dir, odd_dir, which):
    folder = sf_dir if which == "sf" else odd_dir
    assert_same_rows(case_jobs.build_labelled_cases_job(spark, folder).toPandas(), duck(folder, R.BUILD_LABELLED_CASES_SQL),
                     ["transaction_id"])


def test_row_numbers_have_no_gaps(spark):
    rows = spark.range(5000).select((F.col("id") * 7919 % 5000).alias("x"), F.lit("a").alias("n")).repartition(11)
    found = with_row_number(rows, "n", "x").collect()
    assert sorted((r.n, r.x) for r in found) == [(i + 1, i) for i in range(5000)]
    assert with_row_number(rows.where("x < 0"), "n", "x").isEmpty()


def test_cases_train_the_cascade(spark, sf_dir, tmp_path):
    folder = case_jobs.run_build_labelled_cases(spark, sf_dir, str(tmp_path))
    n = read_table(spark, folder, "adjudication_cases").count()
    summary = {r.model_name: r for r in model_jobs.train_cascade_job(spark, folder).collect()}
    # a few hundred cases, of which some dozens are fraud
    assert summary["primary"].n_train == n * 7 // 10 and summary["primary"].auc > 0.7


def test_later_rows_never_change_features(spark, sf_dir):
    txns = case_jobs.accepted_transactions(spark, sf_dir)
    labels = read_table(spark, sf_dir, "fraud_labels")
    end = dt.datetime(2026, 3, 12, tzinfo=dt.timezone.utc)
    early = case_jobs.case_features(txns.where(F.col("ts") < end), labels.where(F.col("labeled_at") < end)).toPandas()
    whole = case_jobs.case_features(txns, labels).where(F.col("ts") < end).toPandas()
    assert_same_rows(whole, early, ["transaction_id"])


def test_features_of_labelled_transactions_alone(spark, sf_dir):
    txns, labels = case_jobs.accepted_transactions(spark, sf_dir), read_table(spark, sf_dir, "fraud_labels")
    alone = case_jobs.case_features(txns, labels, only_labelled=True)
    whole = case_jobs.case_features(txns, labels).join(labels, "transaction_id", "left_semi")
    assert alone.count() < txns.count()
    assert_same_rows(alone.toPandas(), whole.toPandas(), ["transaction_id"])


def test_backtest(spark, sf_dir):
    rows = case_jobs.retraining_backtest_job(spark, sf_dir, starts=case_jobs.TARGET_STARTS[:2]).toPandas()
    weekly, static = (rows[rows.policy == p].sort_values("window_start").reset_index(drop=True) for p in ("weekly", "static"))
    same = weekly.drop(columns="policy").iloc[0].equals(static.drop(columns="policy").iloc[0])
    assert len(rows) == 4 and same and weekly.n_train[1] > weekly.n_train[0] == static.n_train[1]
    cases = duck(sf_dir, f"""WITH c AS ({R.BUILD_LABELLED_CASES_SQL}), known AS (
        SELECT transaction_id FROM fraud_labels WHERE labeled_at < TIMESTAMPTZ '2026-03-22 00:00:00+00' GROUP BY 1)
        SELECT count(*) FILTER (WHERE t.ts < TIMESTAMPTZ '2026-03-22 00:00:00+00' AND k.transaction_id IS NOT NULL) AS train,
          count(*) FILTER (WHERE t.ts >= TIMESTAMPTZ '2026-03-22 00:00:00+00' AND t.ts < TIMESTAMPTZ '2026-03-29 00:00:00+00') AS test
        FROM c JOIN ({R.INGEST_CARD_TXNS_SQL}) t USING (transaction_id) LEFT JOIN known k USING (transaction_id)""").iloc[0]
    assert weekly.n_train[1] == cases.train
    judged = rows[rows.window_start.dt.day == 22].dropna()
    assert (judged[["tp", "fp", "tn", "fn"]].sum(axis=1) == cases.test).all()
    large = rows[rows.n_train >= 100]
    assert (large.catch_rate_pct > large.fpr_pct).all()


def test_no_model_without_both_verdicts(spark, small_dir):
    start = dt.date(2026, 3, 2)
    rows = case_jobs.retraining_backtest_job(spark, small_dir, starts=(start,)).toPandas()
    assert len(rows) == 2 and rows[["tp", "fpr_pct", "catch_rate_pct"]].isna().all(axis=None) and (rows.n_train < 5).all()

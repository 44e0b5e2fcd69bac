"""Labelled cases from production transactions, and what retraining on them would have gained.

A case is a transaction with a confirmed verdict and the features it had when it was made. Cases have the form of the
``adjudication_cases`` table, so the models train on either.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.functions.numbering import with_row_number
from cardwatch.ml import cascade as K
from cardwatch.ml.cases import model_cases, primary_split
from cardwatch.operators import evaluation
from cardwatch.operators.device import device_risk_history
from cardwatch.operators.labels import effective_labels
from cardwatch.operators.velocity import with_velocity
from cardwatch.plans.drift_jobs import TARGET_STARTS, WINDOW_DAYS
from cardwatch.plans.inputs import accepted_transactions
from cardwatch.session import checkpoint_root, run_folder
from cardwatch.sources.sinks import write_table
from cardwatch.sources.tables import read_table, table_path

CASE_COLUMNS = ["amount", "merchant_category_code", "distance_from_home_km", "is_international", "txn_count_1h",
                "txn_count_24h", "avg_amount_24h", "time_since_last_txn_sec", "device_risk_score",
                "amount_to_avg_ratio"]


def case_features(txns: DataFrame, labels: DataFrame, only_labelled: bool = False) -> DataFrame:
    """The model inputs of every transaction as known when it was made, with ``transaction_id`` and ``ts``.

    The device risk is the fraud rate of the device by the verdicts of that time, not today's score. With
    ``only_labelled``, transactions without any label count as the user's history but get no row.
    """
    only, wanted = None, txns
    if only_labelled:
        given = labels.select("transaction_id").distinct()
        txns, only = txns.join(given.withColumn("_given", F.lit(True)), "transaction_id", "left"), F.col("_given").isNotNull()
        wanted = wanted.join(given, "transaction_id", "left_semi")
    risk = device_risk_history(wanted, labels).select("transaction_id", F.col("device_fraud_rate").alias("device_risk_score"))
    return (with_velocity(txns, only=only).join(risk, "transaction_id")
            .withColumn("is_international", F.col("is_international").cast("int"))
            .withColumn("txn_count_1h", F.col("txn_count_1h").cast("int"))
            .withColumn("txn_count_24h", F.col("txn_count_24h").cast("int"))
            .select("transaction_id", "ts", *CASE_COLUMNS))


def labelled(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Those transactions that ``labels`` give a verdict, with the latest one as 0 or 1."""
    verdicts = effective_labels(features, labels).where(F.col("confirmed_fraud").isNotNull())
    return features.join(verdicts.select("transaction_id", F.col("confirmed_fraud").cast("int").alias("is_fraud_ground_truth")),
                         "transaction_id")


def run_build_labelled_cases(spark: SparkSession, data_dir: str, out_dir: str) -> str:
    """Write the cases as ``adjudication_cases`` under ``out_dir``, which training jobs then take as a data folder.

    ``case_id`` numbers them from 1 by (ts, transaction_id): the first cases are the earliest.
    """
    labels = read_table(spark, data_dir, "fraud_labels")
    cases = labelled(case_features(accepted_transactions(spark, data_dir), labels, only_labelled=True), labels)
    write_table(with_row_number(cases, "case_id", "ts", "transaction_id").drop("ts"), table_path(out_dir, "adjudication_cases"))
    return out_dir


def build_labelled_cases_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every transaction with a confirmed verdict as a labelled case."""
    folder = run_build_labelled_cases(spark, data_dir, out_dir or run_folder(spark, "build_labelled_cases"))
    return spark.read.parquet(table_path(folder, "adjudication_cases"))


BACKTEST_SCHEMA = ("window_start timestamp, policy string, n_train bigint, tp bigint, fp bigint, tn bigint, fn bigint, "
                   "fpr_pct double, catch_rate_pct double")


def fitted_before(features: DataFrame, labels: DataFrame, start: dt.datetime) -> tuple[int, K.CascadeModels | None]:
    """Number of training cases, and the cascade that could be fitted at ``start``.

    It knows the transactions made and the verdicts given before then. The first 70% of them in time are for the
    primary, the rest for the secondary models; without fraud and legitimate cases in both there is no model.
    """
    known = labelled(features.where(F.col("ts") < F.lit(start)), labels.where(F.col("labeled_at") < F.lit(start)))
    cases = model_cases(with_row_number(known, "case_id", "ts", "transaction_id")).checkpoint()
    first = primary_split(cases)
    parts = cases.groupBy(first.alias("first")).agg(F.count(F.lit(1)).alias("n"), F.countDistinct("label").alias("verdicts"))
    found = parts.collect()
    whole = len(found) == 2 and all(part.verdicts == 2 for part in found)
    return sum(part.n for part in found), K.train_cascade(cases, first)[0] if whole else None


def layered_result(models: K.CascadeModels | None, cases: DataFrame) -> tuple:
    """Counts and rates of the layered tier on labelled cases; all None without a model."""
    if models is None:
        return (None,) * 6
    scored = models.score(model_cases(cases)).select(
        (F.col("label") == F.lit(1.0)).alias("actual"), F.col("primary_raw").alias("primary_score"),
        F.col("final_raw").alias("layered_score"))
    counts = evaluation.confusion_matrix(scored).where(F.col("tier") == "layered").checkpoint()
    row = counts.join(evaluation.classification_rates(counts), "tier").first()
    return (row.tp, row.fp, row.tn, row.fn, row.fpr_pct, row.catch_rate_pct) if row else (0, 0, 0, 0, None, None)


def retraining_backtest_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            starts: tuple[dt.date, ...] = TARGET_STARTS, days: int = WINDOW_DAYS) -> DataFrame:
    """Would refitting every week have caught more fraud than never refitting?

    For each test window, ``weekly`` uses a cascade fitted at its start and ``static`` the one fitted at the start of
    the first. Both are judged by the final verdicts on the window's transactions. ``n_train`` belongs to the model used.
    """
    checkpoint_root(spark)
    labels = read_table(spark, data_dir, "fraud_labels")
    features = case_features(accepted_transactions(spark, data_dir), labels, only_labelled=True).checkpoint()
    final = labelled(features, labels).checkpoint()
    rows, static = [], None
    for day in starts:
        start = dt.datetime.combine(day, dt.time(), dt.timezone.utc)
        window = final.where((F.col("ts") >= F.lit(start)) & (F.col("ts") < F.lit(start + dt.timedelta(days=days))))
        n_train, models = fitted_before(features, labels, start)
        weekly = (n_train, *layered_result(models, window))
        if static is None:
            static, unchanged = (n_train, models), weekly
        else:
            unchanged = (static[0], *layered_result(static[1], window))
        rows += [(start, "weekly", *weekly), (start, "static", *unchanged)]
    path = os.path.join(out_dir or run_folder(spark, "retraining_backtest"), "backtest")
    write_table(spark.createDataFrame(rows, BACKTEST_SCHEMA).coalesce(1), path)
    return spark.read.parquet(path)

"""Model jobs: weak labels, training, scoring and evaluation of the tree cascade.

Training reads the labelled cases; the earliest 70% by ``case_id`` fit the
primary and the later cases fit the stacked secondary models. Fitted models
are saved under the job's run folder and loaded back for scoring.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch import config
from cardwatch.functions.columns import half_up, pct
from cardwatch.ml import cascade as K
from cardwatch.ml.cases import fold_of, model_cases, primary_split, N_FOLDS
from cardwatch.ml.weak_labels import weak_labels
from cardwatch.operators import evaluation, scoring
from cardwatch.operators.labels import effective_labels
from cardwatch.plans.drift_jobs import monitor
from cardwatch.plans.inputs import accepted_transactions, featured, featured_transactions, first_deliveries, saved
from cardwatch.session import run_folder
from cardwatch.sources.sinks import write_table
from cardwatch.sources.tables import read_table


def labelled_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_cases(read_table(spark, data_dir, "adjudication_cases"))


def weak_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Primary and secondary rule labels of every labelled case."""
    return weak_labels(read_table(spark, data_dir, "adjudication_cases"))


# ------------------------------------------------------------------ primary

def _fit_primary_on_first(spark: SparkSession, data_dir: str):
    cases = K.with_model_inputs(labelled_cases(spark, data_dir))
    first = primary_split(cases)
    cases = cases.withColumn("_first", first)
    model = K.fit_primary(cases.filter(F.col("_first")))
    return cases, model


def train_primary_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit the primary on the first 70% of cases, save it, report AUC on the rest."""
    out_dir = out_dir or run_folder(spark, "train_primary")
    cases, model = _fit_primary_on_first(spark, data_dir)
    model.write().save(os.path.join(out_dir, "primary"))
    held_out = K.primary_probability(model, cases.filter(~F.col("_first")))
    row = (cases.filter(F.col("_first")).count(), K.GBT_PARAMS["maxIter"], K.auc(held_out, "primary_prob"))
    return spark.createDataFrame([row], "n_train bigint, n_trees int, auc double")


def score_primary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Primary model probability of fraud for every labelled case."""
    cases, model = _fit_primary_on_first(spark, data_dir)
    return K.primary_probability(model, cases).select("case_id", F.col("primary_prob").alias("primary_score"))


# --------------------------------------------------------------- secondary

def _stacked_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """All cases with the primary probability stacked as ``m_primary_score``."""
    cases, model = _fit_primary_on_first(spark, data_dir)
    return K.primary_probability(model, cases).withColumn("m_primary_score", F.col("primary_prob"))


def _secondary_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The later cases, which the primary was not fitted on, with their fold."""
    return _stacked_cases(spark, data_dir).filter(~F.col("_first")).withColumn("_fold", fold_of())


def train_random_forest_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Random forest on the later cases: 3-fold AUC by case_id modulo 3, then a final fit, saved."""
    out_dir = out_dir or run_folder(spark, "train_random_forest")
    rows = _secondary_rows(spark, data_dir)
    out_of_fold = None
    for f in range(N_FOLDS):
        model = K.fit_forest(rows.filter(F.col("_fold") != f), inputs=K.STACKED_INPUTS)
        scored = K.forest_probability(model, rows.filter(F.col("_fold") == f)).select("label", "p_rf")
        out_of_fold = scored if out_of_fold is None else out_of_fold.unionByName(scored)
    final = K.fit_forest(rows, inputs=K.STACKED_INPUTS)
    final.write().save(os.path.join(out_dir, "random_forest"))
    row = (rows.count(), K.FOREST_PARAMS["numTrees"], K.auc(out_of_fold, "p_rf"))
    return spark.createDataFrame([row], "n_train bigint, n_trees int, auc double")


def train_extra_trees_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Extra trees on the later cases: the three fold models and the final model grow in the same passes."""
    out_dir = out_dir or run_folder(spark, "train_extra_trees")
    rows = _secondary_rows(spark, data_dir)
    groups = [F.col("_fold") != f for f in range(N_FOLDS)] + [F.lit(True)]
    models = K.fit_extra(rows, groups=groups, inputs=K.STACKED_INPUTS)
    models[-1].save(spark, os.path.join(out_dir, "extra_trees"))
    out_of_fold = None
    for f in range(N_FOLDS):
        scored = rows.filter(F.col("_fold") == f).select("label", models[f].probability().alias("p_et"))
        out_of_fold = scored if out_of_fold is None else out_of_fold.unionByName(scored)
    row = (rows.count(), K.EXTRA_TREES_PARAMS["n_trees"], K.auc(out_of_fold, "p_et"))
    return spark.createDataFrame([row], "n_train bigint, n_trees int, auc double")


# ----------------------------------------------------------------- cascade

def train_cascade_models(spark: SparkSession, data_dir: str, out_dir: str) -> str:
    """Fit and save the three models and their training summary; returns the model folder."""
    cases = labelled_cases(spark, data_dir)
    models, summary = K.train_cascade(cases, primary_split(cases))
    path = os.path.join(out_dir, "models")
    models.save(spark, path)
    rows = [(s.model_name, s.n_train, s.auc) for s in summary]
    write_table(spark.createDataFrame(rows, "model_name string, n_train bigint, auc double").coalesce(1),
                os.path.join(path, "training_summary"))
    return path


def train_cascade_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Training rows and held-out AUC of the primary, random forest and extra-trees models."""
    path = train_cascade_models(spark, data_dir, out_dir or run_folder(spark, "train_cascade"))
    return spark.read.parquet(os.path.join(path, "training_summary"))


def ensemble_blend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probabilities of the separately trained forest and extra trees for every case, and their discounted blend."""
    cases = _stacked_cases(spark, data_dir)
    later = cases.filter(~F.col("_first"))
    forest = K.fit_forest(later, inputs=K.STACKED_INPUTS)
    extra = K.fit_extra(later, inputs=K.STACKED_INPUTS)[0]
    m = K.forest_probability(forest, cases).withColumn("p_et", extra.probability())
    return m.select("case_id", "p_rf", "p_et", scoring.frequent_buyer_discount(
        K.blend(F.col("p_rf"), F.col("p_et")), "txn_count_24h", "amount_to_avg_ratio").alias("secondary"))


def score_transactions_frame(spark: SparkSession, data_dir: str, model_dir: str) -> DataFrame:
    """Result rows of the tree cascade for every accepted transaction."""
    models = K.CascadeModels.load(spark, model_dir)
    return scoring.scoring_result(models.score(featured_transactions(spark, data_dir)), config.ENSEMBLE_VERSION)


def run_score_transactions(spark: SparkSession, data_dir: str, out_dir: str, model_dir: str | None = None) -> str:
    """Score all accepted transactions with saved models; write results partitioned by event date."""
    model_dir = model_dir or train_cascade_models(spark, data_dir, out_dir)
    path = os.path.join(out_dir, "decisions")
    results = score_transactions_frame(spark, data_dir, model_dir).withColumn("event_date", F.to_date("ts"))
    write_table(results, path, ["event_date"])
    return path


def score_transactions_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           model_dir: str | None = None) -> DataFrame:
    """Tree-cascade decisions of every accepted transaction, as written by the job."""
    path = run_score_transactions(spark, data_dir, out_dir or run_folder(spark, "score_transactions"), model_dir)
    return spark.read.parquet(path).drop("event_date")


def cascade_tiers(spark: SparkSession, data_dir: str, model_dir: str) -> DataFrame:
    """Primary (after the floor) and layered (cascade final) scores of every case."""
    models = K.CascadeModels.load(spark, model_dir)
    scored = models.score(labelled_cases(spark, data_dir))
    return scored.select("case_id", (F.col("label") == F.lit(1.0)).alias("actual"),
                         F.col("primary_raw").alias("primary_score"), F.col("final_raw").alias("layered_score"))


def evaluate_cascade_job(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Confusion counts, false-positive rate and catch rate of both tiers of the tree cascade."""
    model_dir = model_dir or train_cascade_models(spark, data_dir, run_folder(spark, "evaluate_cascade"))
    confusion = evaluation.confusion_matrix(cascade_tiers(spark, data_dir, model_dir))
    rates = evaluation.classification_rates(confusion).select("tier", "fpr_pct", "catch_rate_pct")
    return confusion.join(rates, "tier").select("tier", "tp", "fp", "tn", "fn", "fpr_pct", "catch_rate_pct")


# ------------------------------------------------------ retraining and canary

HISTORY_DAYS = 14


def _ordered_key(ts: str = "ts", tid: str = "transaction_id"):
    """A unique text key sorting like (ts, transaction_id)."""
    return F.concat(F.lpad(F.unix_micros(F.col(ts)).cast("string"), 20, "0"), F.lit("|"), F.col(tid))


def labelled_transactions(spark: SparkSession, data_dir: str, accepted: DataFrame | None = None,
                          feats: DataFrame | None = None) -> DataFrame:
    """Accepted transactions with their features and a confirmed verdict as 0/1 ``label``.

    ``accepted`` and ``feats`` (accepted transactions with features) can be
    passed in when the caller has them already.
    """
    accepted = accepted if accepted is not None else accepted_transactions(spark, data_dir)
    feats = feats if feats is not None else featured(accepted, read_table(spark, data_dir, "device_risk"))
    confirmed = effective_labels(accepted, read_table(spark, data_dir, "fraud_labels")).filter(
        F.col("confirmed_fraud").isNotNull()).select(
        "transaction_id", F.when(F.col("confirmed_fraud"), F.lit(1.0)).otherwise(F.lit(0.0)).alias("label"))
    return feats.join(confirmed, "transaction_id").withColumn("_key", _ordered_key())


def _both_classes(df: DataFrame) -> bool:
    c = df.agg(F.count_if(F.col("label") == 1.0).alias("p"), F.count_if(F.col("label") == 0.0).alias("n")).first()
    return bool(c["p"]) and bool(c["n"])


def _layered_quality(models: K.CascadeModels, held_out: DataFrame) -> dict:
    scored = models.score(held_out).select(
        (F.col("label") == F.lit(1.0)).alias("actual"), F.col("primary_raw").alias("primary_score"),
        F.col("final_raw").alias("layered_score"), "final_raw")
    rates = evaluation.classification_rates(evaluation.confusion_matrix(scored)).filter(F.col("tier") == "layered")
    r = rates.first()
    return {"auc": K.auc(scored.withColumn("label", F.col("actual").cast("double")), "final_raw"),
            "fpr_pct": r["fpr_pct"], "catch_rate_pct": r["catch_rate_pct"]}


RETRAIN_SCHEMA = ("model string, model_version string, trigger_window_start timestamp, n_train bigint, "
                  "n_held_out bigint, auc double, fpr_pct double, catch_rate_pct double, promoted boolean")


def retrain_and_validate_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Refit the cascade on recent confirmed transactions when drift calls for it; compare with the incumbent.

    The first drift window that requires retraining sets the recent period:
    from ``HISTORY_DAYS`` before its start to the end of the data. Its
    labelled transactions are ordered by (ts, transaction_id): the latest 30%
    are held out, and the challenger fits its primary and secondary on the
    earlier 70% the same way the incumbent fits on cases. Both cascades score
    the held-out transactions; the challenger is promoted when its layered
    AUC is higher and its false-positive rate no worse. Without a drift
    trigger, only the incumbent is reported.
    """
    out_dir = out_dir or run_folder(spark, "retrain_and_validate")
    incumbent_dir = train_cascade_models(spark, data_dir, os.path.join(out_dir, "incumbent"))
    incumbent = K.CascadeModels.load(spark, incumbent_dir)
    # One feature pass serves both the drift check and the labelled transactions.
    accepted = accepted_transactions(spark, data_dir)
    feats = featured(accepted, read_table(spark, data_dir, "device_risk")).checkpoint(eager=True)
    frame = feats.select("ts", *config.DRIFT_FEATURES)
    triggers = monitor(spark, frame)["triggers"].filter(F.col("triggered"))
    first = triggers.orderBy("window").select(
        F.to_timestamp("window", "yyyy-MM-dd").alias("start"), "model_version_promoted").limit(1).collect()
    labelled = labelled_transactions(spark, data_dir, accepted, feats)
    rows = []
    if first:
        start, version = first[0]["start"], first[0]["model_version_promoted"]
        recent = labelled.filter(F.col("ts") >= F.lit(start) - F.expr(f"INTERVAL {HISTORY_DAYS} DAYS"))
        recent = recent.withColumn("_train", primary_split(recent, "_key")).checkpoint(eager=True)
        train, held_out = recent.filter(F.col("_train")), recent.filter(~F.col("_train"))
        n_train, n_held = train.count(), held_out.count()
        inc = _layered_quality(incumbent, held_out)
        rows.append(("incumbent", config.ENSEMBLE_VERSION, start, None, n_held, inc["auc"], inc["fpr_pct"],
                     inc["catch_rate_pct"], False))
        if _both_classes(train):
            challenger, _ = K.train_cascade(train, primary_split(train, "_key"))
            challenger.save(spark, os.path.join(out_dir, "challenger", "models"))
            ch = _layered_quality(challenger, held_out)
            better = (ch["auc"] is not None and (inc["auc"] is None or ch["auc"] > inc["auc"])
                      and (inc["fpr_pct"] is None or (ch["fpr_pct"] is not None and ch["fpr_pct"] <= inc["fpr_pct"])))
            rows.append(("challenger", version, start, n_train, n_held, ch["auc"], ch["fpr_pct"],
                         ch["catch_rate_pct"], bool(better)))
    else:
        rows.append(("incumbent", config.ENSEMBLE_VERSION, None, None, None, None, None, None, False))
    result = spark.createDataFrame(rows, RETRAIN_SCHEMA)
    path = os.path.join(out_dir, "validation")
    write_table(result.coalesce(1), path)
    return spark.read.parquet(path)


CANDIDATE_MODEL_VERSION = "v2.5.0-ensemble"


def train_candidate_models(spark: SparkSession, data_dir: str, out_dir: str, accepted: DataFrame | None = None,
                           feats: DataFrame | None = None) -> str:
    """Candidate cascade: fitted on all confirmed transactions (earliest 70% by time for the primary)."""
    labelled = labelled_transactions(spark, data_dir, accepted, feats).checkpoint(eager=True)
    models, _ = K.train_cascade(labelled, primary_split(labelled, "_key"))
    path = os.path.join(out_dir, "models")
    models.save(spark, path)
    return path


def canary_model_comparison_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Decision mix of each canary arm, each request scored by its own arm's model version.

    Stable requests (``v2.4.1-ensemble``) use the cascade fitted on the
    labelled cases; candidate requests (``v2.5.0-ensemble``) use the cascade
    fitted on confirmed transactions. Requests whose transaction has no
    accepted record count in ``n_requests`` but not in ``n_scored``.
    """
    out_dir = out_dir or run_folder(spark, "canary_model_comparison")
    stable = K.CascadeModels.load(spark, train_cascade_models(spark, data_dir, os.path.join(out_dir, "stable")))
    requests = read_table(spark, data_dir, "deploy_requests").select(
        "request_id", F.coalesce("deployment", F.lit("unknown")).alias("deployment"), "model_version",
        "transaction_id")
    # Transactions without a request or label count as their user's history but need no features of their own.
    used = requests.select("transaction_id").union(read_table(spark, data_dir, "fraud_labels").select("transaction_id"))
    accepted = saved(first_deliveries(spark, data_dir).join(
        used.distinct().withColumn("used", F.lit(True)), "transaction_id", "left"), "accepted_transactions")
    feats = featured(accepted, read_table(spark, data_dir, "device_risk"), F.col("used")).checkpoint(eager=True)
    candidate = K.CascadeModels.load(spark, train_candidate_models(
        spark, data_dir, os.path.join(out_dir, "candidate"), accepted, feats))
    served = requests.join(feats, "transaction_id").checkpoint(eager=True)
    cols = ["request_id", "deployment", "model_version", "escalated", "final_raw", "decision"]
    scored = stable.score(served.filter(F.col("model_version") != F.lit(CANDIDATE_MODEL_VERSION))).select(*cols) \
        .unionByName(candidate.score(served.filter(F.col("model_version") == F.lit(CANDIDATE_MODEL_VERSION)))
                     .select(*cols))
    mix = scored.groupBy("deployment", "model_version").agg(
        F.count(F.lit(1)).alias("n_scored"),
        F.count_if(F.col("decision") == "APPROVE").alias("n_approve"),
        F.count_if(F.col("decision") == "CHALLENGE").alias("n_challenge"),
        F.count_if(F.col("decision") == "DECLINE").alias("n_decline"),
        F.count_if(F.col("escalated")).alias("n_escalated"),
        F.avg("final_raw").alias("_avg"))
    total = requests.groupBy("deployment", "model_version").agg(F.count(F.lit(1)).alias("n_requests"))
    out = total.join(mix, ["deployment", "model_version"], "left").fillna(
        0, ["n_scored", "n_approve", "n_challenge", "n_decline", "n_escalated"])
    mix = out.select(
        "deployment", "model_version", "n_requests", "n_scored", "n_approve", "n_challenge", "n_decline",
        pct(F.col("n_approve"), F.col("n_scored")).alias("approve_pct"),
        pct(F.col("n_challenge"), F.col("n_scored")).alias("challenge_pct"),
        pct(F.col("n_decline"), F.col("n_scored")).alias("decline_pct"),
        pct(F.col("n_escalated"), F.col("n_scored")).alias("escalated_pct"),
        half_up("_avg", 4).alias("avg_fraud_probability"))
    # Differences from the stable arm, in percentage points (its row is one row, joined on a constant key).
    stable = mix.filter((F.col("deployment") == F.lit(config.STABLE_VERSION))
                        & (F.col("model_version") == F.lit(config.ENSEMBLE_VERSION))).select(
        F.lit(1).alias("_one"), *[F.col(f"{d}_pct").alias(f"_s_{d}") for d in ("approve", "challenge", "decline")])
    j = mix.withColumn("_one", F.lit(1)).join(F.broadcast(stable), "_one", "left")
    return j.select(*mix.columns, *[half_up(F.col(f"{d}_pct") - F.col(f"_s_{d}"), 2).alias(f"{d}_pp_vs_stable")
                                    for d in ("approve", "challenge", "decline")])

"""Device risk: lookup in the device dimension and label-based device fraud rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch import config
from cardwatch.functions.columns import half_up
from cardwatch.operators.running import USER_CHUNK_MICROS, chunked_running
from cardwatch.sources.sinks import BUCKET_COL


def latest_device_risk(device_risk: DataFrame) -> DataFrame:
    """One row per device_id: the most recently updated risk score."""
    best = device_risk.groupBy("device_id").agg(F.max(F.struct("updated_at", "risk_score")).alias("_b"))
    return best.select("device_id", F.col("_b.risk_score").alias("risk_score"), F.col("_b.updated_at").alias("updated_at"))


def with_device_risk(txns: DataFrame, device_risk: DataFrame, fallback: float = config.DEVICE_RISK_FALLBACK) -> DataFrame:
    """Attach ``device_risk_score`` by exact device_id; ``fallback`` when unknown or NULL.

    A plain left equi-join: the planner broadcasts the dimension only when its
    measured size is under the broadcast threshold, and adaptive execution
    splits the partition of a hot device.
    """
    dim = latest_device_risk(device_risk).select("device_id", F.col("risk_score").alias("_risk"))
    out = txns.join(dim, "device_id", "left")
    return out.withColumn("device_risk_score", F.coalesce(F.col("_risk"), F.lit(fallback))).drop("_risk")


def device_risk_lookup(txns: DataFrame, device_risk: DataFrame) -> DataFrame:
    return with_device_risk(txns, device_risk).select("transaction_id", "device_id", "device_risk_score")


def smoothed_rate(n_fraud, n_total, prior: float = config.DEVICE_RISK_FALLBACK,
                  weight: int = config.DEVICE_PRIOR_WEIGHT):
    return half_up((n_fraud + F.lit(prior * weight)) / (n_total + F.lit(float(weight))), 4)


def device_risk_history(txns: DataFrame, labels: DataFrame,
                        chunk_micros: int = USER_CHUNK_MICROS) -> DataFrame:
    """Fraud rate of each transaction's device from verdicts known strictly before it.

    Each label row is an event on the device of its transaction at
    ``labeled_at``: the first label of a transaction adds one labelled
    transaction, and every label moves the fraud count by the change of that
    transaction's verdict (labels of one transaction ordered by labeled_at, then
    label_id). The running totals of these events just before ``ts`` are the
    verdicts known then, revisions included. The transaction's own labels known
    before its ``ts`` are taken out again, so only other transactions count.
    """
    dev = txns.select("transaction_id", "device_id", "ts")
    lab = labels.join(dev.select("transaction_id", "device_id").filter(F.col("device_id").isNotNull()),
                      "transaction_id")
    lab = lab.withColumn("_prev", F.lag("is_fraud").over(
        Window.partitionBy("transaction_id").orderBy("labeled_at", "label_id")))
    f = F.col("is_fraud").cast("long")
    events = lab.select(
        "device_id", F.unix_micros("labeled_at").alias("_t"), F.lit(1).alias("_g"),
        F.col("label_id").alias("_ord"), F.lit(None).cast("string").alias("_src"),
        F.when(F.col("_prev").isNull(), F.lit(1)).otherwise(F.lit(0)).cast("long").alias("_n"),
        (f - F.coalesce(F.col("_prev").cast("long"), F.lit(0))).alias("_f"))
    # Probes sort before the label events of their own instant: strictly earlier labels only.
    probes = dev.filter(F.col("device_id").isNotNull()).select(
        "device_id", F.unix_micros("ts").alias("_t"), F.lit(0).alias("_g"), F.lit(None).cast("long").alias("_ord"),
        F.col("transaction_id").alias("_src"), F.lit(0).cast("long").alias("_n"), F.lit(0).cast("long").alias("_f"))
    run = chunked_running(events.unionByName(probes), "device_id", "_t", ["_g", "_ord"], sum_cols=["_n", "_f"],
                          chunk_micros=chunk_micros)
    at_probe = run.filter(F.col("_src").isNotNull()).select(
        F.col("_src").alias("transaction_id"), F.col("run__n").alias("_n_all"), F.col("run__f").alias("_f_all"))

    # The transaction's own verdict as known at its ts (normally none: labels come later).
    own = (labels.join(dev, "transaction_id").filter(F.col("labeled_at") < F.col("ts"))
           .groupBy("transaction_id").agg(F.max(F.struct("labeled_at", "label_id", "is_fraud")).alias("_o"))
           .select("transaction_id", F.lit(1).cast("long").alias("_n_own"),
                   F.col("_o.is_fraud").cast("long").alias("_f_own")))
    out = (dev.join(at_probe, "transaction_id", "left").join(own, "transaction_id", "left")
           .select("transaction_id", "device_id",
                   (F.coalesce("_n_all", F.lit(0)) - F.coalesce("_n_own", F.lit(0))).alias("n_prior"),
                   (F.coalesce("_f_all", F.lit(0)) - F.coalesce("_f_own", F.lit(0))).alias("n_fraud")))
    return out.withColumn("device_fraud_rate", smoothed_rate(F.col("n_fraud"), F.col("n_prior")))


DEVICE_TABLE_COLUMNS = ["device_id", "n_labelled", "n_fraud", "risk_score", "source", "updated_at"]


def device_dimension(device_risk: DataFrame) -> DataFrame:
    """The device dimension in refreshable form: existing scores, no label counts."""
    return latest_device_risk(device_risk).select(
        "device_id", F.lit(0).cast("long").alias("n_labelled"), F.lit(0).cast("long").alias("n_fraud"),
        "risk_score", F.lit("existing").alias("source"), "updated_at")


def label_based_risk(accepted: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Per device with at least one labelled transaction: counts and the smoothed fraud rate."""
    lab = (accepted.select("transaction_id", "device_id").filter(F.col("device_id").isNotNull())
           .join(verdicts.filter(F.col("confirmed_fraud").isNotNull()), "transaction_id"))
    agg = lab.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("n_labelled"),
        F.sum(F.col("confirmed_fraud").cast("long")).alias("n_fraud"),
        F.max("labeled_at").alias("updated_at"))
    return agg.select("device_id", "n_labelled", "n_fraud",
                      smoothed_rate(F.col("n_fraud"), F.col("n_labelled")).alias("risk_score"),
                      F.lit("labels").alias("source"), "updated_at")


def combine_device_rows(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Label-based rows replace existing ones; devices without labels keep their row."""
    u = updates.select(*[F.col(c).alias(f"_u_{c}") if c != "device_id" else F.col(c) for c in DEVICE_TABLE_COLUMNS],
                       BUCKET_COL)
    j = current.join(u, ["device_id", BUCKET_COL], "full_outer")
    has_update = F.col("_u_source").isNotNull()
    return j.select("device_id", *[F.when(has_update, F.col(f"_u_{c}")).otherwise(F.col(c)).alias(c)
                                   for c in DEVICE_TABLE_COLUMNS if c != "device_id"], BUCKET_COL)

"""Feature catalog resolution and materialization of online and offline feature tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CATALOG_COLUMNS = ["name", "data_type", "entity", "description", "online_enabled", "offline_enabled", "owner",
                   "registered_at"]

# Features the store computes from transactions.
COMPUTABLE_FEATURES = ("txn_count_1h", "txn_count_24h", "avg_amount_24h", "sum_amount_24h",
                       "time_since_last_txn_sec", "device_risk_score", "amount_to_avg_ratio")

# Catalog entity -> transaction column holding its key.
ENTITY_KEYS = {"user": "user_id", "device": "device_id", "card": "card_id"}


def resolve_catalog(defs: DataFrame) -> DataFrame:
    """Latest registration of each exact name; equal times keep the row listed last."""
    listed = defs.withColumn("_pos", F.monotonically_increasing_id())
    others = [c for c in CATALOG_COLUMNS if c not in ("name", "registered_at")]
    best = listed.groupBy("name").agg(F.max(F.struct("registered_at", "_pos", *others)).alias("_b"))
    return best.select("name", *[F.col(f"_b.{c}").alias(c) for c in CATALOG_COLUMNS if c != "name"]) \
        .select(*CATALOG_COLUMNS)


def offline_features(featured: DataFrame, catalog: DataFrame) -> DataFrame:
    """Long-form offline rows: one per transaction and offline-enabled computable feature.

    The catalog is one row per feature definition, so it is broadcast to the
    per-transaction rows.
    """
    cat = catalog.filter(F.col("offline_enabled") & F.col("name").isin(*COMPUTABLE_FEATURES)) \
        .select(F.col("name").alias("feature"), "entity")
    long = _long_form(featured)
    j = long.join(F.broadcast(cat), "feature")
    key = _entity_key()
    return j.select(F.lit("offline").alias("store"), "feature", key.alias("entity_key"), "transaction_id",
                    F.col("ts").alias("as_of"), "value").filter(F.col("entity_key").isNotNull())


def online_features(featured: DataFrame, catalog: DataFrame) -> DataFrame:
    """Long-form online rows: per entity key and online-enabled feature, the latest transaction's value."""
    cat = catalog.filter(F.col("online_enabled") & F.col("name").isin(*COMPUTABLE_FEATURES)) \
        .select(F.col("name").alias("feature"), "entity")
    long = _long_form(featured)
    j = long.join(F.broadcast(cat), "feature").withColumn("entity_key", _entity_key()) \
        .filter(F.col("entity_key").isNotNull())
    latest = j.groupBy("feature", "entity_key").agg(F.max(F.struct("ts", "transaction_id", "value")).alias("_l"))
    return latest.select(F.lit("online").alias("store"), "feature", "entity_key",
                         F.col("_l.transaction_id").alias("transaction_id"), F.col("_l.ts").alias("as_of"),
                         F.col("_l.value").alias("value"))


def _long_form(featured: DataFrame) -> DataFrame:
    keys = ["transaction_id", "ts"] + sorted(set(ENTITY_KEYS.values()))
    wide = featured.select(*keys, *[F.col(f).cast("double").alias(f) for f in COMPUTABLE_FEATURES])
    return wide.unpivot(keys, list(COMPUTABLE_FEATURES), "feature", "value")


def _entity_key():
    expr = F.lit(None).cast("string")
    for entity, col in ENTITY_KEYS.items():
        expr = F.when(F.col("entity") == entity, F.col(col)).otherwise(expr)
    return expr

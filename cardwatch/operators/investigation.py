"""Where card data was stolen, and which defrauded accounts belong together.

Both take transactions with ``confirmed_fraud``, the latest verdict; all that is not confirmed fraud is a purchase.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.functions.columns import from_cents, pct, to_cents
from cardwatch.functions.components import connected_components
from cardwatch.session import checkpoint_root


def compromised_merchants(txns: DataFrame) -> DataFrame:
    """For each merchant, the cards used there and those of them that were later defrauded at another merchant.

    ``lift`` compares the merchant's share of such cards with the share over all merchants; it is NULL if no merchant
    has any. Of a card's frauds only the latest one and the latest one elsewhere matter: one of the two is the latest
    that is not at a given merchant, so purchases and frauds are never paired.
    """
    checkpoint_root(txns.sparkSession)
    fraud = F.coalesce("confirmed_fraud", F.lit(False))
    visits = txns.groupBy("card_id", "merchant_id").agg(
        F.min(F.when(~fraud, F.col("ts"))).alias("first_purchase"),
        F.max(F.when(fraud, F.col("ts"))).alias("last_fraud")).checkpoint()
    frauds = visits.where("last_fraud is not null").select("card_id", "merchant_id", "last_fraud")
    latest = frauds.groupBy("card_id").agg(F.max(F.struct("last_fraud", "merchant_id")).alias("latest"))
    elsewhere = (frauds.join(latest, "card_id").where(F.col("merchant_id") != F.col("latest.merchant_id"))
                 .groupBy("card_id").agg(F.max("last_fraud").alias("elsewhere")))
    defrauded = latest.join(elsewhere, "card_id", "left")

    last = F.when(F.col("latest.merchant_id") != F.col("merchant_id"), F.col("latest.last_fraud")).otherwise(F.col("elsewhere"))
    counts = (visits.where("first_purchase is not null").join(defrauded, "card_id", "left")
              .groupBy("merchant_id").agg(F.count("*").alias("n_cards"), F.count_if(last > F.col("first_purchase")).alias("n_hit"))
              .checkpoint())
    total = counts.agg(F.sum("n_cards").alias("cards"), F.sum("n_hit").alias("hits")).first()

    def product(column: str, value: int | None):
        return F.col(column).cast("decimal(18,0)") * F.lit(value or None).cast("decimal(18,0)")

    lift = F.round(product("n_hit", total.cards) / product("n_cards", total.hits), 2).cast("double")
    return counts.select("merchant_id", "n_cards", "n_hit", pct(F.col("n_hit"), F.col("n_cards")).alias("hit_pct"),
                         lift.alias("lift"))


def fraud_rings(txns: DataFrame) -> DataFrame:
    """Each defrauded user with the ring of users linked, directly or through others, by devices of confirmed fraud.

    A ring is named by its smallest user_id and carries totals over the confirmed fraud of all its users. An empty
    device_id links nobody. Each user of a device is linked to the first one only, so a device that many share has as
    many links as users.
    """
    checkpoint_root(txns.sparkSession)
    members = (txns.where("confirmed_fraud").groupBy("user_id", "device_id")
               .agg(F.count("*").alias("n"), F.sum(to_cents("amount")).alias("cents")).checkpoint())
    shared = members.where("device_id != ''").select("user_id", "device_id")
    first = shared.groupBy("device_id").agg(F.min("user_id").alias("first"))
    links = shared.join(first, "device_id").where("user_id != first").select(F.col("user_id").alias("a"), F.col("first").alias("b"))
    placed = (members.join(connected_components(links).toDF("user_id", "component"), "user_id", "left")
              .withColumn("ring_id", F.coalesce("component", "user_id")))
    rings = placed.groupBy("ring_id").agg(
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct(F.when(F.col("device_id") != "", F.col("device_id"))).alias("n_devices"),
        F.sum("n").alias("n_txns"), from_cents(F.sum("cents")).alias("sum_amount"))
    return (placed.select("user_id", "ring_id").distinct().join(rings, "ring_id")
            .select("user_id", "ring_id", "n_users", "n_devices", "n_txns", "sum_amount"))

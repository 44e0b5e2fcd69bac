"""Scoring rules of the two-tier cascade and the model-free scorecard.

The cascade: a primary score (scorecard or trained model) after the hard rule
floor; scores in the uncertain band go to a secondary tier whose (discounted)
score replaces the primary; the final score maps to APPROVE / CHALLENGE /
DECLINE. All rules are column expressions, so they run inside whole-stage
code generation and short-circuit outside the band.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch import config
from cardwatch.functions.columns import half_up


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def scorecard_primary(amount, distance, risk, international) -> Column:
    """Weighted primary score, clamped to [0.01, 0.99].

    0.4 * amount / 300 + 0.3 * distance / 500 + 0.3 * risk, plus 0.25 when international.
    """
    raw = (F.lit(0.4) * _c(amount) / F.lit(300.0) + F.lit(0.3) * _c(distance) / F.lit(500.0)
           + F.lit(0.3) * _c(risk) + F.when(_c(international), F.lit(0.25)).otherwise(F.lit(0.0)))
    return F.least(F.greatest(raw, F.lit(0.01)), F.lit(0.99))


def scorecard_band(p, risk) -> Column:
    """Band score of the scorecard: 0.65 * p + 0.35 * risk, half up to 4 decimals."""
    return half_up(F.lit(0.65) * _c(p) + F.lit(0.35) * _c(risk), 4)


def in_band(p, low: float = config.SECONDARY_TRIGGER, high: float = config.FRAUD_CONFIRM) -> Column:
    """Escalation test, both ends inclusive; NULL scores are not escalated."""
    return F.coalesce(_c(p).between(F.lit(low), F.lit(high)), F.lit(False))


def rule_floor(p, amount, distance) -> Column:
    """At least 0.75 when amount > 1000 and distance > 500 km (both strict); NULLs: no floor."""
    hit = (_c(amount) > F.lit(config.FLOOR_AMOUNT)) & (_c(distance) > F.lit(config.FLOOR_DISTANCE_KM))
    return F.when(F.coalesce(hit, F.lit(False)), F.greatest(_c(p), F.lit(config.FLOOR_SCORE))).otherwise(_c(p))


def frequent_buyer_discount(s, count_24h, ratio) -> Column:
    """Secondary score times 0.6 for more than 5 rows in 24 h and a ratio under 2.5.

    A missing count counts as 0 and a missing ratio as 1.0.
    """
    frequent = (F.coalesce(_c(count_24h), F.lit(0)) > F.lit(config.DISCOUNT_MIN_COUNT_24H)) & (
        F.coalesce(_c(ratio), F.lit(1.0)) < F.lit(config.DISCOUNT_MAX_RATIO))
    return F.when(frequent, _c(s) * F.lit(config.DISCOUNT_FACTOR)).otherwise(_c(s))


def cascade_final(primary, escalated, secondary) -> Column:
    """The secondary score replaces the primary inside the band; it is never used outside."""
    return F.when(_c(escalated), _c(secondary)).otherwise(_c(primary))


def decide(final) -> Column:
    """DECLINE at >= 0.80, CHALLENGE at >= 0.45, else APPROVE, on the unrounded score."""
    return (F.when(_c(final) >= F.lit(config.DECLINE_AT), F.lit("DECLINE"))
            .when(_c(final) >= F.lit(config.CHALLENGE_AT), F.lit("CHALLENGE"))
            .otherwise(F.lit("APPROVE")))


def scorecard_scores(df: DataFrame) -> DataFrame:
    """Scorecard alone (no floor): ``p``, ``band_score``, ``final``, ``decision``.

    Needs amount, distance_from_home_km, device_risk_score, is_international.
    """
    p = scorecard_primary("amount", "distance_from_home_km", "device_risk_score", "is_international")
    out = df.withColumn("p", p)
    band = in_band("p")
    out = out.withColumn("band_score", F.when(band, scorecard_band("p", "device_risk_score")))
    out = out.withColumn("final", F.when(band, F.col("band_score")).otherwise(F.col("p")))
    return out.withColumn("decision", decide("final"))


def scorecard_cascade(df: DataFrame) -> DataFrame:
    """Full model-free cascade on featured transactions.

    Adds the unrounded ``primary_raw`` (scorecard after the floor),
    ``escalated``, ``secondary_raw`` (band score after the discount, NULL
    outside the band), ``final_raw`` and ``decision``.
    """
    p = rule_floor(scorecard_primary("amount", "distance_from_home_km", "device_risk_score", "is_international"),
                   "amount", "distance_from_home_km")
    out = df.withColumn("primary_raw", p).withColumn("escalated", in_band("primary_raw"))
    secondary = frequent_buyer_discount(scorecard_band("primary_raw", "device_risk_score"),
                                        "txn_count_24h", "amount_to_avg_ratio")
    out = out.withColumn("secondary_raw", F.when(F.col("escalated"), secondary))
    out = out.withColumn("final_raw", cascade_final("primary_raw", "escalated", "secondary_raw"))
    return out.withColumn("decision", decide("final_raw"))


def result_scores() -> list[Column]:
    """Published scores half up to 4 decimals (secondary 0.0 outside the band), escalation flag and decision."""
    return [half_up("primary_raw", 4).alias("primary_score"),
            F.when(F.col("escalated"), half_up("secondary_raw", 4)).otherwise(F.lit(0.0)).alias("secondary_score"),
            half_up("final_raw", 4).alias("fraud_probability"),
            F.col("escalated").alias("escalated_to_ensemble"), F.col("decision")]


def scoring_result(df: DataFrame, model_version: str) -> DataFrame:
    """Result columns of a scored batch."""
    return df.select("transaction_id", "user_id", "ts", "amount", *result_scores(),
                     F.lit(model_version).alias("model_version"))


def scored_output(results: DataFrame) -> DataFrame:
    """Published result shape with the UTC event date for partitioning."""
    return results.select(
        "transaction_id", "user_id", "amount", "fraud_probability", "decision", "model_version",
        "primary_score", "secondary_score", "escalated_to_ensemble", F.to_date("ts").alias("event_date"))

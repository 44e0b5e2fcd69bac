"""Rule labels for bootstrapping models before confirmed labels exist.

Features are min-max scaled over the whole table (one global aggregate,
attached to every row by a one-row broadcast join).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Primary rule: weighted scaled amount, distance and amount ratio above 0.55.
PRIMARY_RULE_WEIGHTS = {"amount": 0.4, "distance_from_home_km": 0.3, "amount_to_avg_ratio": 0.3}
PRIMARY_RULE_CUT = 0.55
# Secondary rule: scaled ratio, scaled device risk and the primary rule score above 0.58.
SECONDARY_RULE_WEIGHTS = {"amount_to_avg_ratio": 0.35, "device_risk_score": 0.35, "primary_rule_score": 0.30}
SECONDARY_RULE_CUT = 0.58

_SCALED = ("amount", "distance_from_home_km", "amount_to_avg_ratio", "device_risk_score")


def weak_labels(cases: DataFrame, key: str = "case_id") -> DataFrame:
    """``key``, ``primary_label`` and ``secondary_label`` (0/1) per row; NULL features count as 0.0."""
    filled = cases.select(key, *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in _SCALED],
                          F.lit(1).alias("_one"))
    bounds = filled.groupBy("_one").agg(*[F.min(c).alias(f"_lo_{c}") for c in _SCALED],
                                        *[F.max(c).alias(f"_hi_{c}") for c in _SCALED])
    joined = filled.join(F.broadcast(bounds), "_one")

    def scaled(c: str):
        lo, hi = F.col(f"_lo_{c}"), F.col(f"_hi_{c}")
        return F.when(hi > lo, (F.col(c) - lo) / (hi - lo)).otherwise(F.lit(0.0))

    primary = sum((F.lit(w) * scaled(c) for c, w in PRIMARY_RULE_WEIGHTS.items()), F.lit(0.0))
    with_primary = joined.withColumn("primary_rule_score", primary)
    secondary = (F.lit(SECONDARY_RULE_WEIGHTS["amount_to_avg_ratio"]) * scaled("amount_to_avg_ratio")
                 + F.lit(SECONDARY_RULE_WEIGHTS["device_risk_score"]) * scaled("device_risk_score")
                 + F.lit(SECONDARY_RULE_WEIGHTS["primary_rule_score"]) * F.col("primary_rule_score"))
    return with_primary.select(
        key,
        F.when(F.col("primary_rule_score") > F.lit(PRIMARY_RULE_CUT), 1).otherwise(0).alias("primary_label"),
        F.when(secondary > F.lit(SECONDARY_RULE_CUT), 1).otherwise(0).alias("secondary_label"))

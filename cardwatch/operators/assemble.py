"""Model input vectors: event fields and derived features in a fixed order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.functions.columns import half_up

# Primary model input, in order.
PRIMARY_FEATURES = (
    "amount", "merchant_category_code", "distance_from_home_km", "is_international", "txn_count_1h",
    "txn_count_24h", "avg_amount_24h", "time_since_last_txn_sec", "device_risk_score", "amount_to_avg_ratio",
)

# Secondary ensemble input, in order (the primary score is stacked last).
SECONDARY_FEATURES = (
    "amount", "distance_from_home_km", "txn_count_1h", "txn_count_24h", "time_since_last_txn_sec",
    "device_risk_score", "amount_to_avg_ratio", "primary_score",
)

# Input of the forest and the extra trees that are trained on their own, in order.
STACKED_FEATURES = (
    "amount", "distance_from_home_km", "txn_count_1h", "txn_count_24h", "avg_amount_24h",
    "device_risk_score", "amount_to_avg_ratio", "primary_score",
)


def as_model_value(name: str, col: Column | None = None) -> Column:
    """A feature as a double: booleans 1.0/0.0, distance half up to 2 decimals, NULL as 0.0."""
    c = F.col(name) if col is None else col
    if name == "is_international":
        c = F.when(c.cast("boolean"), F.lit(1.0)).otherwise(F.lit(0.0))
    elif name == "distance_from_home_km":
        c = half_up(c.cast("double"), 2)
    return F.coalesce(c.cast("double"), F.lit(0.0))


def model_columns(df: DataFrame, names=PRIMARY_FEATURES) -> DataFrame:
    """Replace each named column by its model value (double, no NULLs)."""
    return df.select(*[as_model_value(c).alias(c) if c in names else F.col(c) for c in df.columns])


def assemble_features(df: DataFrame, names=PRIMARY_FEATURES) -> DataFrame:
    """``transaction_id`` and ``features``: array of doubles in the order of ``names``."""
    return df.select("transaction_id", F.array(*[as_model_value(n) for n in names]).alias("features"))

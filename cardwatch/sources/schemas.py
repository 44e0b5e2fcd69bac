"""Declared schemas of the source tables (read without inference)."""

from pyspark.sql import types as T

S, D, I, L, B, TS = T.StringType(), T.DoubleType(), T.IntegerType(), T.LongType(), T.BooleanType(), T.TimestampType()


def _struct(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# The 14 transaction fields of a scoring request, as they reach the ingest.
TRANSACTION_FIELDS = (
    ("transaction_id", S), ("user_id", S), ("card_id", S), ("amount", D),
    ("merchant_category_code", I), ("merchant_id", S), ("ts", TS), ("device_id", S),
    ("ip_address", S), ("location_lat", D), ("location_lon", D),
    ("distance_from_home_km", D), ("is_international", B), ("is_fraud_ground_truth", B),
)

# Fields a transaction must carry; a record missing one is rejected.
REQUIRED_FIELDS = (
    "user_id", "card_id", "amount", "merchant_category_code", "merchant_id", "device_id",
    "ip_address", "location_lat", "location_lon", "distance_from_home_km",
)

CARD_TXNS = _struct(*TRANSACTION_FIELDS, ("ingest_ts", TS))

TXN_PAYLOADS = _struct(("request_id", L), ("received_at", TS), ("channel", S), ("body", S))

DEVICE_RISK = _struct(("device_id", S), ("risk_score", D), ("updated_at", TS))

FRAUD_LABELS = _struct(("label_id", L), ("transaction_id", S), ("is_fraud", B), ("source", S), ("labeled_at", TS))

FEATURE_DEFS = _struct(
    ("name", S), ("data_type", S), ("entity", S), ("description", S), ("online_enabled", B),
    ("offline_enabled", B), ("owner", S), ("registered_at", TS),
)

ADJUDICATION_CASES = _struct(
    ("case_id", L), ("amount", D), ("merchant_category_code", I), ("distance_from_home_km", D),
    ("is_international", I), ("txn_count_1h", I), ("txn_count_24h", I), ("avg_amount_24h", D),
    ("time_since_last_txn_sec", D), ("device_risk_score", D), ("amount_to_avg_ratio", D),
    ("is_fraud_ground_truth", I),
)

DEPLOY_REQUESTS = _struct(
    ("request_id", L), ("ts", TS), ("deployment", S), ("model_version", S), ("transaction_id", S),
    ("latency_ms", D), ("is_error", B), ("batch_id", L),
)

DEPLOY_EVENTS = _struct(("event_id", L), ("ts", TS), ("deployment", S), ("action", S), ("reason", S), ("actor", S))

SCHEMAS = {
    "card_txns": CARD_TXNS,
    "txn_payloads": TXN_PAYLOADS,
    "device_risk": DEVICE_RISK,
    "fraud_labels": FRAUD_LABELS,
    "feature_defs": FEATURE_DEFS,
    "adjudication_cases": ADJUDICATION_CASES,
    "deploy_requests": DEPLOY_REQUESTS,
    "deploy_events": DEPLOY_EVENTS,
}

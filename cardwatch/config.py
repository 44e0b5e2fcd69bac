"""Constants of the scoring, monitoring and canary rules.

Every job takes these as defaults and accepts overrides as arguments.
"""

# Cascade band: a primary score in [SECONDARY_TRIGGER, FRAUD_CONFIRM] (both
# inclusive) is escalated to the secondary tier.
SECONDARY_TRIGGER = 0.45
FRAUD_CONFIRM = 0.80

# Serving decisions on the final score.
DECLINE_AT = 0.80
CHALLENGE_AT = 0.45

# Offline evaluation cut-offs for the primary and layered tiers.
EVAL_PRIMARY_CUT = 0.50
EVAL_LAYERED_CUT = 0.62
TARGET_FPR = 0.035

# Hard rule floor: amount > 1000 and distance > 500 km floors the primary at 0.75.
FLOOR_AMOUNT = 1000.0
FLOOR_DISTANCE_KM = 500.0
FLOOR_SCORE = 0.75

# Frequent-buyer discount of the secondary score.
DISCOUNT_MIN_COUNT_24H = 5
DISCOUNT_MAX_RATIO = 2.5
DISCOUNT_FACTOR = 0.6

# Secondary ensemble blend weights (random forest, extra trees).
BLEND_RF = 0.55
BLEND_ET = 0.45

# Device risk fallback for unknown devices (mean of U(0.01, 0.20)) and the
# pseudo-count that smooths label-based device fraud rates toward it.
DEVICE_RISK_FALLBACK = 0.105
DEVICE_PRIOR_WEIGHT = 5

# Cold-start recency and the recency floor, in seconds.
COLD_START_RECENCY_SEC = 3600.0
MIN_RECENCY_SEC = 1.0

# Drift: PSI status thresholds and bucket count.
PSI_MODERATE = 0.15
PSI_CRITICAL = 0.25
PSI_BUCKETS = 10
PSI_MIN_SHARE = 1e-4
DRIFT_FEATURES = ("amount", "distance_from_home_km", "device_risk_score", "amount_to_avg_ratio")

# Model version stamps.
SCORECARD_VERSION = "scorecard-v1"
ENSEMBLE_VERSION = "v2.4.1-ensemble"
RETRAIN_VERSION_FORMAT = "v2.4.%d-ensemble"

# Canary release.
CANARY_VERSION = "v2.5.0-candidate"
STABLE_VERSION = "v2.4.1-stable"
CANARY_TRAFFIC_PCT = 10
CANARY_ERROR_RATE_PCT = 2
CANARY_MIN_REQUESTS = 50

# Serving latency target (p95, milliseconds).
SLA_P95_MS = 180.0

# Retraining actions.
ACTION_RETRAIN = "AUTOMATED_RETRAINING_PIPELINE_INITIATED"
ACTION_MONITOR = "MONITORING_ACTIVE"

"""DuckDB SQL that states what the deterministic jobs return.

The tests run these statements over the same parquet tables (registered as
views under their table names) and compare the results with the Spark jobs.
Each constant is named for the result it computes. Double literals are
written with an exponent (``0.4e0``) because ``0.4`` is a decimal in DuckDB.
"""


def _half_up_div(num: str, den: str, digits: int) -> str:
    """Exact half-up (away from zero) of the integer ratio num / den."""
    p = 10 ** digits
    return (f"(sign({num}) * ((2 * abs({num}) * {p} + ({den})) // (2 * ({den}))) / {float(p)!r})")


def _r(expr: str, digits: int) -> str:
    """Half up on the shortest decimal text of a double, as Spark's ``round`` does."""
    return f"CAST(round(CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38,18)), {digits}) AS DOUBLE)"


_ACCEPTED = """
valid AS (
  SELECT * FROM card_txns
  WHERE user_id IS NOT NULL AND card_id IS NOT NULL AND amount IS NOT NULL
    AND merchant_category_code IS NOT NULL AND merchant_id IS NOT NULL AND device_id IS NOT NULL
    AND ip_address IS NOT NULL AND location_lat IS NOT NULL AND location_lon IS NOT NULL
    AND distance_from_home_km IS NOT NULL
),
defaulted AS (
  SELECT
    coalesce(transaction_id, md5(concat_ws('|', user_id, card_id, merchant_id, printf('%.2f', amount),
             CAST(epoch_us(coalesce(ts, ingest_ts)) AS VARCHAR)))) AS transaction_id,
    user_id, card_id, amount, merchant_category_code, merchant_id, coalesce(ts, ingest_ts) AS ts,
    device_id, ip_address, location_lat, location_lon, distance_from_home_km,
    coalesce(is_international, false) AS is_international,
    coalesce(is_fraud_ground_truth, false) AS is_fraud_ground_truth,
    ingest_ts, transaction_id IS NULL AS id_generated
  FROM valid
),
accepted AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingest_ts, user_id, card_id, amount,
      merchant_category_code, merchant_id, ts, device_id, ip_address, location_lat, location_lon,
      distance_from_home_km, is_international, is_fraud_ground_truth, id_generated) AS rn FROM defaulted)
  WHERE rn = 1
)"""

_FEATURES = _ACCEPTED + f""",
ordered AS (
  SELECT a.*, CAST(round(amount * 100) AS BIGINT) AS cents,
    count(*) OVER w AS txn_count_cum,
    sum(CAST(round(amount * 100) AS BIGINT)) OVER w AS c_cum,
    lag(ts) OVER (PARTITION BY user_id ORDER BY ts, transaction_id) AS prev_ts
  FROM accepted a
  WINDOW w AS (PARTITION BY user_id ORDER BY ts, transaction_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
trail AS (
  SELECT a.transaction_id,
    count(*) FILTER (WHERE b.ts > a.ts - INTERVAL 1 HOUR) AS txn_count_1h,
    count(*) AS txn_count_24h,
    sum(b.cents) AS c24
  FROM ordered a JOIN ordered b
    ON a.user_id = b.user_id AND b.ts > a.ts - INTERVAL 24 HOUR
   AND (b.ts < a.ts OR (b.ts = a.ts AND b.transaction_id <= a.transaction_id))
  GROUP BY a.transaction_id
),
features AS (
  SELECT o.*, t.txn_count_1h, t.txn_count_24h,
    t.c24 / 100.0e0 AS sum_amount_24h,
    (t.c24 / 100.0e0) / t.txn_count_24h AS avg_raw,
    {_half_up_div('t.c24', 't.txn_count_24h * 100', 2)} AS avg_amount_24h,
    o.c_cum / 100.0e0 AS sum_amount_cum,
    {_half_up_div('o.c_cum', 'o.txn_count_cum * 100', 2)} AS avg_amount_cum,
    CASE WHEN o.prev_ts IS NULL THEN 3600.0e0 ELSE
      {_half_up_div('greatest(epoch_us(o.ts) - epoch_us(o.prev_ts), 1000000)', '1000000', 1)} END
      AS time_since_last_txn_sec,
    {_r('o.amount / ((t.c24 / 100.0e0) / t.txn_count_24h + 1.0e0)', 2)} AS amount_to_avg_ratio,
    coalesce(d.risk_score, 0.105e0) AS device_risk_score
  FROM ordered o JOIN trail t USING (transaction_id)
  LEFT JOIN device_risk d ON d.device_id = o.device_id
)"""

_SCORING = f""",
scored AS (
  SELECT *, CASE WHEN amount > 1000.0e0 AND distance_from_home_km > 500.0e0 THEN greatest(p0, 0.75e0) ELSE p0 END AS p
  FROM (SELECT *, least(greatest(0.4e0 * amount / 300.0e0 + 0.3e0 * distance_from_home_km / 500.0e0
                 + 0.3e0 * device_risk_score + CASE WHEN is_international THEN 0.25e0 ELSE 0.0e0 END,
                 0.01e0), 0.99e0) AS p0 FROM features)
),
cascaded AS (
  SELECT *, CASE WHEN escalated THEN sec ELSE p END AS final
  FROM (SELECT *, p >= 0.45e0 AND p <= 0.80e0 AS escalated,
          CASE WHEN p >= 0.45e0 AND p <= 0.80e0 THEN
            {_r('0.65e0 * p + 0.35e0 * device_risk_score', 4)}
            * CASE WHEN txn_count_24h > 5 AND coalesce(amount_to_avg_ratio, 1.0e0) < 2.5e0 THEN 0.6e0 ELSE 1.0e0 END
          END AS sec
        FROM scored)
),
decided AS (
  SELECT *, CASE WHEN final >= 0.80e0 THEN 'DECLINE' WHEN final >= 0.45e0 THEN 'CHALLENGE' ELSE 'APPROVE' END
    AS decision FROM cascaded
)"""

_SCORED = _FEATURES + _SCORING

INGEST_CARD_TXNS_SQL = f"""WITH {_ACCEPTED}
SELECT transaction_id, user_id, card_id, amount, merchant_category_code, merchant_id, ts, device_id, ip_address,
  location_lat, location_lon, distance_from_home_km, is_international, is_fraud_ground_truth, ingest_ts, id_generated
FROM accepted"""

VELOCITY_CUMULATIVE_SQL = f"""WITH {_FEATURES}
SELECT transaction_id, user_id, ts, txn_count_cum, sum_amount_cum, avg_amount_cum FROM features"""

VELOCITY_WINDOWED_SQL = f"""WITH {_FEATURES}
SELECT transaction_id, user_id, ts, txn_count_1h, txn_count_24h, sum_amount_24h, avg_amount_24h FROM features"""

TIME_SINCE_LAST_SQL = f"""WITH {_FEATURES}
SELECT transaction_id, user_id, ts, time_since_last_txn_sec FROM features"""

AMOUNT_RATIO_SQL = f"""WITH {_FEATURES}
SELECT transaction_id, amount_to_avg_ratio FROM features"""

DEVICE_RISK_LOOKUP_SQL = f"""WITH {_ACCEPTED}
SELECT a.transaction_id, a.device_id, coalesce(d.risk_score, 0.105e0) AS device_risk_score
FROM accepted a LEFT JOIN device_risk d ON d.device_id = a.device_id"""

SCORECARD_SQL = f"""WITH {_ACCEPTED},
r AS (SELECT a.*, coalesce(d.risk_score, 0.105e0) AS risk FROM accepted a LEFT JOIN device_risk d USING (device_id)),
s AS (SELECT transaction_id, risk, least(greatest(0.4e0 * amount / 300.0e0 + 0.3e0 * distance_from_home_km / 500.0e0
        + 0.3e0 * risk + CASE WHEN is_international THEN 0.25e0 ELSE 0.0e0 END, 0.01e0), 0.99e0) AS p FROM r)
SELECT transaction_id, p,
  CASE WHEN p >= 0.45e0 AND p <= 0.80e0 THEN {_r('0.65e0 * p + 0.35e0 * risk', 4)} END AS band_score,
  CASE WHEN p >= 0.45e0 AND p <= 0.80e0 THEN {_r('0.65e0 * p + 0.35e0 * risk', 4)} ELSE p END AS final,
  CASE WHEN (CASE WHEN p >= 0.45e0 AND p <= 0.80e0 THEN {_r('0.65e0 * p + 0.35e0 * risk', 4)} ELSE p END) >= 0.80e0
       THEN 'DECLINE'
       WHEN (CASE WHEN p >= 0.45e0 AND p <= 0.80e0 THEN {_r('0.65e0 * p + 0.35e0 * risk', 4)} ELSE p END) >= 0.45e0
       THEN 'CHALLENGE' ELSE 'APPROVE' END AS decision
FROM s"""

RULE_FLOOR_SQL = f"""WITH {_SCORED}
SELECT transaction_id, p0 AS p, p AS floored FROM scored"""

FREQUENT_BUYER_DISCOUNT_SQL = f"""WITH {_SCORED}
SELECT transaction_id, {_r('0.65e0 * p + 0.35e0 * device_risk_score', 4)} AS secondary, sec AS discounted
FROM cascaded WHERE escalated"""

CASCADE_SQL = f"""WITH {_SCORED}
SELECT transaction_id, p AS primary_score, escalated, final AS final_score FROM cascaded"""

DECIDE_SQL = f"""WITH {_SCORED}
SELECT transaction_id, final AS final_score, decision FROM decided"""

SCORECARD_DECISIONS_SQL = f"""WITH {_SCORED}
SELECT transaction_id, user_id, ts, amount, {_r('p', 4)} AS primary_score,
  CASE WHEN escalated THEN {_r('sec', 4)} ELSE 0.0e0 END AS secondary_score,
  {_r('final', 4)} AS fraud_probability, escalated AS escalated_to_ensemble, decision,
  'scorecard-v1' AS model_version
FROM decided"""

SCORED_OUTPUT_SQL = f"""WITH {_SCORED}
SELECT transaction_id, user_id, amount, {_r('final', 4)} AS fraud_probability, decision,
  'scorecard-v1' AS model_version, {_r('p', 4)} AS primary_score,
  CASE WHEN escalated THEN {_r('sec', 4)} ELSE 0.0e0 END AS secondary_score,
  escalated AS escalated_to_ensemble, CAST(timezone('UTC', ts) AS DATE) AS event_date
FROM decided"""

_PAYLOADS = """
p AS (SELECT request_id, received_at, regexp_replace(body, '^\\s+|\\s+$', '', 'g') AS b FROM txn_payloads),
j AS (
  SELECT request_id, received_at, b,
    json_valid(b) AND json_type(b) = 'OBJECT' AS is_obj
  FROM p
),
f AS (
  SELECT request_id, received_at, is_obj,
    json_extract_string(b, '$.transaction_id') AS transaction_id,
    json_extract_string(b, '$.user_id') AS user_id,
    json_extract_string(b, '$.card_id') AS card_id,
    TRY_CAST(json_extract_string(b, '$.amount') AS DOUBLE) AS amount,
    json_extract_string(b, '$.amount') AS amount_raw,
    json_extract_string(b, '$.merchant_category_code') AS mcc_raw,
    json_extract_string(b, '$.merchant_id') AS merchant_id,
    json_extract_string(b, '$.timestamp') AS ts_raw,
    json_extract_string(b, '$.device_id') AS device_id,
    json_extract_string(b, '$.ip_address') AS ip_address,
    TRY_CAST(json_extract_string(b, '$.location_lat') AS DOUBLE) AS location_lat,
    TRY_CAST(json_extract_string(b, '$.location_lon') AS DOUBLE) AS location_lon,
    TRY_CAST(json_extract_string(b, '$.distance_from_home_km') AS DOUBLE) AS distance_from_home_km,
    lower(json_extract_string(b, '$.is_international')) AS intl_raw,
    lower(json_extract_string(b, '$.is_fraud_ground_truth')) AS fraud_raw,
    json_exists(b, '$.timestamp') AS has_ts,
    json_exists(b, '$.is_international') AS has_intl,
    json_exists(b, '$.is_fraud_ground_truth') AS has_fraud,
    json_exists(b, '$.transaction_id') AS has_id
  FROM j WHERE is_obj
),
typed AS (
  SELECT *,
    CASE WHEN TRY_CAST(mcc_raw AS DOUBLE) = floor(TRY_CAST(mcc_raw AS DOUBLE))
         THEN CAST(TRY_CAST(mcc_raw AS DOUBLE) AS INTEGER) END AS merchant_category_code,
    CASE WHEN intl_raw IN ('true', '1') THEN true WHEN intl_raw IN ('false', '0') THEN false END AS intl,
    CASE WHEN fraud_raw IN ('true', '1') THEN true WHEN fraud_raw IN ('false', '0') THEN false END AS fraud,
    make_timestamp(CAST(round(TRY_CAST(ts_raw AS DOUBLE) * 1000000.0e0) AS BIGINT)) AS ts_parsed
  FROM f
),
ok AS (
  SELECT * FROM typed
  WHERE user_id IS NOT NULL AND card_id IS NOT NULL AND amount IS NOT NULL AND merchant_category_code IS NOT NULL
    AND merchant_id IS NOT NULL AND device_id IS NOT NULL AND ip_address IS NOT NULL
    AND location_lat IS NOT NULL AND location_lon IS NOT NULL AND distance_from_home_km IS NOT NULL
    AND (NOT has_ts OR ts_parsed IS NOT NULL) AND (NOT has_intl OR intl IS NOT NULL)
    AND (NOT has_fraud OR fraud IS NOT NULL) AND (NOT has_id OR transaction_id IS NOT NULL)
),
probes AS (
  SELECT request_id, received_at,
    coalesce(transaction_id, md5(concat_ws('|', user_id, card_id, merchant_id, printf('%.2f', amount),
      CAST(epoch_us(coalesce(ts_parsed::TIMESTAMPTZ, received_at)) AS VARCHAR)))) AS transaction_id,
    user_id, card_id, amount, merchant_category_code, merchant_id,
    coalesce(ts_parsed::TIMESTAMPTZ, received_at) AS ts, device_id, ip_address, location_lat, location_lon,
    distance_from_home_km, coalesce(intl, false) AS is_international, coalesce(fraud, false) AS is_fraud_ground_truth
  FROM ok
)"""

INGEST_PAYLOADS_SQL = f"""WITH {_PAYLOADS}
SELECT * FROM probes"""

POINT_IN_TIME_FEATURES_SQL = f"""WITH {_ACCEPTED}, {_PAYLOADS},
hist AS (
  SELECT q.request_id,
    count(h.ts) FILTER (WHERE h.ts > q.ts - INTERVAL 1 HOUR) AS h1,
    count(h.ts) FILTER (WHERE h.ts > q.ts - INTERVAL 24 HOUR) AS h24,
    coalesce(sum(CAST(round(h.amount * 100) AS BIGINT)) FILTER (WHERE h.ts > q.ts - INTERVAL 24 HOUR), 0) AS c24,
    max(h.ts) AS last_ts
  FROM probes q LEFT JOIN accepted h ON h.user_id = q.user_id AND h.ts < q.ts
  GROUP BY q.request_id
)
SELECT q.request_id, q.user_id, h.h1 + 1 AS txn_count_1h, h.h24 + 1 AS txn_count_24h,
  {_half_up_div('(h.c24 + CAST(round(q.amount * 100) AS BIGINT))', '(h.h24 + 1) * 100', 2)} AS avg_amount_24h,
  CASE WHEN h.last_ts IS NULL THEN 3600.0e0 ELSE
    {_half_up_div('greatest(epoch_us(q.ts) - epoch_us(h.last_ts), 1000000)', '1000000', 1)} END
    AS time_since_last_txn_sec,
  {_r('q.amount / (((h.c24 + CAST(round(q.amount * 100) AS BIGINT)) / 100.0e0) / (h.h24 + 1) + 1.0e0)', 2)}
    AS amount_to_avg_ratio,
  coalesce(d.risk_score, 0.105e0) AS device_risk_score
FROM probes q JOIN hist h USING (request_id) LEFT JOIN device_risk d ON d.device_id = q.device_id"""

MERGE_FRAUD_LABELS_SQL = f"""WITH {_ACCEPTED},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY labeled_at DESC, label_id DESC) AS rn,
    count(DISTINCT label_id) OVER (PARTITION BY transaction_id) AS n
  FROM fraud_labels
)
SELECT a.transaction_id, r.is_fraud AS confirmed_fraud, r.source AS label_source, r.labeled_at,
  coalesce(r.n, 0) AS n_labels
FROM accepted a LEFT JOIN ranked r ON r.transaction_id = a.transaction_id AND r.rn = 1"""

USER_STATE_SNAPSHOT_SQL = f"""WITH {_ACCEPTED},
last_row AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, transaction_id DESC) AS rn FROM accepted
)
SELECT user_id, count(*) AS txn_count, sum(CAST(round(amount * 100) AS BIGINT)) / 100.0e0 AS sum_amount,
  max(ts) AS last_txn_time, max(CASE WHEN rn = 1 THEN amount END) AS last_amount,
  max(CASE WHEN rn = 1 THEN device_id END) AS last_device_id
FROM last_row GROUP BY user_id"""

USER_STATE_FOLD_SQL = USER_STATE_SNAPSHOT_SQL

DEVICE_RISK_HISTORY_SQL = f"""WITH {_ACCEPTED},
lab AS (SELECT l.*, a.device_id FROM fraud_labels l JOIN accepted a USING (transaction_id)),
known AS (
  SELECT x.transaction_id AS xid, l.transaction_id AS yid, l.is_fraud,
    row_number() OVER (PARTITION BY x.transaction_id, l.transaction_id
                       ORDER BY l.labeled_at DESC, l.label_id DESC) AS rn
  FROM accepted x JOIN lab l
    ON l.device_id = x.device_id AND l.labeled_at < x.ts AND l.transaction_id <> x.transaction_id
),
counted AS (
  SELECT a.transaction_id, a.device_id, count(k.yid) AS n_prior,
    coalesce(sum(CASE WHEN k.is_fraud THEN 1 ELSE 0 END), 0) AS n_fraud
  FROM accepted a LEFT JOIN known k ON k.xid = a.transaction_id AND k.rn = 1
  GROUP BY a.transaction_id, a.device_id
)
SELECT transaction_id, device_id, n_prior, n_fraud,
  {_r('(n_fraud + 0.525e0) / (n_prior + 5.0e0)', 4)} AS device_fraud_rate
FROM counted"""

ASSEMBLE_FEATURES_SQL = f"""WITH {_FEATURES}
SELECT transaction_id, [coalesce(CAST(amount AS DOUBLE), 0.0e0),
  coalesce(CAST(merchant_category_code AS DOUBLE), 0.0e0),
  coalesce({_r('distance_from_home_km', 2)}, 0.0e0),
  CASE WHEN is_international THEN 1.0e0 ELSE 0.0e0 END,
  coalesce(CAST(txn_count_1h AS DOUBLE), 0.0e0), coalesce(CAST(txn_count_24h AS DOUBLE), 0.0e0),
  coalesce(avg_amount_24h, 0.0e0), coalesce(time_since_last_txn_sec, 0.0e0),
  coalesce(device_risk_score, 0.0e0), coalesce(amount_to_avg_ratio, 0.0e0)] AS features
FROM features"""

_LABELLED = """
eff AS (
  SELECT transaction_id, is_fraud AS confirmed_fraud, labeled_at FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY labeled_at DESC, label_id DESC) AS rn
    FROM fraud_labels) WHERE rn = 1
)"""

REFRESH_DEVICE_RISK_SQL = f"""WITH {_ACCEPTED}, {_LABELLED},
by_device AS (
  SELECT a.device_id, count(*) AS n_labelled, sum(CASE WHEN e.confirmed_fraud THEN 1 ELSE 0 END) AS n_fraud,
    max(e.labeled_at) AS updated_at
  FROM accepted a JOIN eff e USING (transaction_id) WHERE a.device_id IS NOT NULL GROUP BY a.device_id
)
SELECT device_id, n_labelled, n_fraud, {_r('(n_fraud + 0.525e0) / (n_labelled + 5.0e0)', 4)} AS risk_score,
  'labels' AS source, updated_at FROM by_device
UNION ALL
SELECT d.device_id, 0 AS n_labelled, 0 AS n_fraud, d.risk_score, 'existing' AS source, d.updated_at
FROM device_risk d WHERE d.device_id NOT IN (SELECT device_id FROM by_device)"""

DECISION_OUTCOMES_SQL = f"""WITH {_SCORED}, {_LABELLED},
grid AS (
  SELECT * FROM (VALUES ('APPROVE'), ('CHALLENGE'), ('DECLINE')) d(decision),
    (VALUES ('fraud'), ('legit'), ('unlabelled')) v(verdict)
),
j AS (
  SELECT d.decision, CASE WHEN e.confirmed_fraud IS NULL THEN 'unlabelled' WHEN e.confirmed_fraud THEN 'fraud'
    ELSE 'legit' END AS verdict, d.amount
  FROM decided d LEFT JOIN eff e USING (transaction_id)
)
SELECT g.decision, g.verdict, count(j.amount) AS n_txn,
  coalesce(sum(CAST(round(j.amount * 100) AS BIGINT)), 0) / 100.0e0 AS sum_amount
FROM grid g LEFT JOIN j ON j.decision = g.decision AND j.verdict = g.verdict
GROUP BY g.decision, g.verdict"""

_CASE_TIERS = f"""
c AS (
  SELECT case_id, is_fraud_ground_truth = 1 AS actual, coalesce(amount, 0.0e0) AS amount,
    coalesce({_r('distance_from_home_km', 2)}, 0.0e0) AS dist,
    coalesce(CAST(is_international AS DOUBLE), 0.0e0) = 1.0e0 AS intl,
    coalesce(CAST(txn_count_24h AS DOUBLE), 0.0e0) AS cnt24, coalesce(device_risk_score, 0.0e0) AS risk,
    coalesce(amount_to_avg_ratio, 0.0e0) AS ratio
  FROM adjudication_cases
),
cs AS (
  SELECT *, CASE WHEN amount > 1000.0e0 AND dist > 500.0e0 THEN greatest(p0, 0.75e0) ELSE p0 END AS p
  FROM (SELECT *, least(greatest(0.4e0 * amount / 300.0e0 + 0.3e0 * dist / 500.0e0 + 0.3e0 * risk
          + CASE WHEN intl THEN 0.25e0 ELSE 0.0e0 END, 0.01e0), 0.99e0) AS p0 FROM c)
),
tiers AS (
  SELECT case_id, actual, p AS primary_score,
    CASE WHEN p >= 0.45e0 AND p <= 0.80e0 THEN {_r('0.65e0 * p + 0.35e0 * risk', 4)}
      * CASE WHEN cnt24 > 5 AND ratio < 2.5e0 THEN 0.6e0 ELSE 1.0e0 END ELSE p END AS layered_score
  FROM cs
),
conf AS (
  SELECT 'primary' AS tier,
    count(*) FILTER (WHERE actual AND primary_score >= 0.5e0) AS tp,
    count(*) FILTER (WHERE NOT actual AND primary_score >= 0.5e0) AS fp,
    count(*) FILTER (WHERE NOT actual AND NOT primary_score >= 0.5e0) AS tn,
    count(*) FILTER (WHERE actual AND NOT primary_score >= 0.5e0) AS fn
  FROM tiers
  UNION ALL
  SELECT 'layered',
    count(*) FILTER (WHERE actual AND layered_score >= 0.62e0),
    count(*) FILTER (WHERE NOT actual AND layered_score >= 0.62e0),
    count(*) FILTER (WHERE NOT actual AND NOT layered_score >= 0.62e0),
    count(*) FILTER (WHERE actual AND NOT layered_score >= 0.62e0)
  FROM tiers
)"""


def _pct(num: str, den: str) -> str:
    return f"CASE WHEN ({den}) = 0 THEN NULL ELSE {_half_up_div(f'100 * ({num})', den, 2)} END"


CONFUSION_MATRIX_SQL = f"""WITH {_CASE_TIERS}
SELECT tier, tp, fp, tn, fn FROM conf"""

CLASSIFICATION_RATES_SQL = f"""WITH {_CASE_TIERS}
SELECT tier, {_pct('fp', 'fp + tn')} AS fpr_pct, {_pct('tp', 'tp + fn')} AS catch_rate_pct,
  fp AS false_declines, {_pct('fp', 'fp + tn')} AS false_decline_rate_pct
FROM conf"""

TIER_LIFT_SQL = f"""WITH {_CASE_TIERS},
r AS (
  SELECT tier, CASE WHEN tp + fn > 0 THEN (tp * 100.0e0) / (tp + fn) END AS catch,
    CASE WHEN fp + tn > 0 THEN (fp * 100.0e0) / (fp + tn) END AS fpr FROM conf
)
SELECT {_r("(SELECT catch FROM r WHERE tier = 'layered') - (SELECT catch FROM r WHERE tier = 'primary')", 1)}
    AS recall_gain_pp,
  {_r("(SELECT fpr FROM r WHERE tier = 'primary') - (SELECT fpr FROM r WHERE tier = 'layered')", 1)}
    AS fpr_drop_pp"""

_SWEEP = _CASE_TIERS + """,
sweep AS (
  SELECT k / 100.0e0 AS threshold,
    count(*) FILTER (WHERE actual AND layered_score >= k / 100.0e0) AS tp,
    count(*) FILTER (WHERE NOT actual AND layered_score >= k / 100.0e0) AS fp,
    count(*) FILTER (WHERE NOT actual AND NOT coalesce(layered_score >= k / 100.0e0, false)) AS tn,
    count(*) FILTER (WHERE actual AND NOT coalesce(layered_score >= k / 100.0e0, false)) AS fn
  FROM range(0, 101) g(k), tiers
  GROUP BY k
)"""

THRESHOLD_SWEEP_SQL = f"""WITH {_SWEEP}
SELECT threshold, tp, fp, tn, fn, {_pct('fp', 'fp + tn')} AS fpr_pct, {_pct('tp', 'tp + fn')} AS catch_rate_pct
FROM sweep"""

THRESHOLD_OPTIMIZE_SQL = f"""WITH {_SWEEP},
best AS (SELECT min(threshold) AS threshold FROM sweep WHERE fp + tn > 0 AND fp / (fp + tn) <= 0.035e0)
SELECT b.threshold, {_pct('s.fp', 's.fp + s.tn')} AS fpr_pct, {_pct('s.tp', 's.tp + s.fn')} AS catch_rate_pct
FROM best b LEFT JOIN sweep s ON s.threshold = b.threshold"""


DRIFT_FEATURES = ("amount", "distance_from_home_km", "device_risk_score", "amount_to_avg_ratio")


def _long(rows: str) -> str:
    """Rows (win, feature, value) of the monitored features that have a value."""
    parts = "\n  UNION ALL ".join(f"SELECT win, '{f}' AS feature, CAST({f} AS DOUBLE) AS value FROM {rows}"
                                  for f in DRIFT_FEATURES)
    return f"""long_raw AS ({parts}),
longc AS (SELECT * FROM long_raw WHERE value IS NOT NULL AND NOT isnan(value))"""


def _drift_cte(window_expr: str, windows: list[str]) -> str:
    values = ", ".join(f"('{w}')" for w in windows)
    return _FEATURES + f""",
lv AS (SELECT w.win, f.* FROM features f, LATERAL ({window_expr}) w(win) WHERE w.win IS NOT NULL),
{_long("lv")},
windows AS (SELECT * FROM (VALUES {values}) w(win)),
{_DRIFT}"""


_DRIFT = f"""profile AS (
  SELECT feature, count(*) AS n, quantile_cont(value, [0.1e0, 0.2e0, 0.3e0, 0.4e0, 0.5e0, 0.6e0, 0.7e0, 0.8e0, 0.9e0])
    AS q, avg(value) AS mean
  FROM longc WHERE win = 'baseline' GROUP BY feature
),
grid AS (SELECT w.win, p.feature, b.bucket FROM windows w, profile p, range(0, 10) b(bucket)),
bucketed AS (
  SELECT l.win, l.feature, CAST(len(list_filter(p.q, lambda e: e <= l.value)) AS INTEGER) AS bucket
  FROM longc l JOIN profile p USING (feature)
),
counts AS (SELECT win, feature, bucket, count(*) AS cnt FROM bucketed GROUP BY win, feature, bucket),
hist AS (
  SELECT g.win, g.feature, CAST(g.bucket AS INTEGER) AS bucket, coalesce(c.cnt, 0) AS count,
    sum(coalesce(c.cnt, 0)) OVER (PARTITION BY g.win, g.feature) AS n
  FROM grid g LEFT JOIN counts c ON c.win = g.win AND c.feature = g.feature AND c.bucket = g.bucket
),
shares AS (SELECT *, CASE WHEN n > 0 AND count / n > 0.0001e0 THEN count / n ELSE 0.0001e0 END AS share FROM hist),
psi AS (
  SELECT t.win, t.feature,
    CASE WHEN max(t.n) > 0 AND max(b.n) > 0 THEN sum((t.share - b.share) * ln(t.share / b.share)) ELSE 0.0e0 END
      AS psi
  FROM shares t JOIN shares b ON b.win = 'baseline' AND b.feature = t.feature AND b.bucket = t.bucket
  WHERE t.win <> 'baseline' GROUP BY t.win, t.feature
),
cur AS (SELECT win, feature, avg(value) AS cur FROM longc WHERE win <> 'baseline' GROUP BY win, feature),
report AS (
  SELECT s.win, s.feature, s.psi AS psi_raw, {_r('s.psi', 4)} AS psi,
    CASE WHEN s.psi >= 0.25e0 THEN 'CRITICAL_DRIFT' WHEN s.psi >= 0.15e0 THEN 'MODERATE_DRIFT' ELSE 'NO_DRIFT' END
      AS status,
    {_r('p.mean', 2)} AS baseline_mean, coalesce({_r('c.cur', 2)}, 0.0e0) AS current_mean
  FROM psi s JOIN profile p USING (feature) LEFT JOIN cur c ON c.win = s.win AND c.feature = s.feature
),
summary AS (
  SELECT win, {_r('max(psi)', 4)} AS max_psi, max(psi) >= 0.25e0 AS requires_retraining FROM psi GROUP BY win
),
triggers AS (
  SELECT *, requires_retraining AS triggered,
    CASE WHEN requires_retraining THEN 'AUTOMATED_RETRAINING_PIPELINE_INITIATED' ELSE 'MONITORING_ACTIVE' END AS action,
    CASE WHEN requires_retraining THEN 'v2.4.' || CAST(1 + sum(CAST(requires_retraining AS INTEGER))
      OVER (ORDER BY win ROWS UNBOUNDED PRECEDING) AS VARCHAR) || '-ensemble' ELSE 'v2.4.1-ensemble' END
      AS model_version_promoted
  FROM summary
)"""


def _utc(day: str) -> str:
    return f"TIMESTAMPTZ '{day} 00:00:00+00'"


_TUMBLING_EXPR = (f"SELECT CASE WHEN f.ts >= {_utc('2026-03-01')} AND f.ts < {_utc('2026-03-15')} THEN 'baseline' "
                  f"WHEN f.ts >= {_utc('2026-03-15')} AND f.ts < {_utc('2026-03-22')} THEN '2026-03-15' "
                  f"WHEN f.ts >= {_utc('2026-03-22')} AND f.ts < {_utc('2026-03-29')} THEN '2026-03-22' "
                  f"WHEN f.ts >= {_utc('2026-03-29')} AND f.ts < {_utc('2026-04-05')} THEN '2026-03-29' END")
_TUMBLING = _drift_cte(_TUMBLING_EXPR, ["baseline", "2026-03-15", "2026-03-22", "2026-03-29"])
_SLIDING_DAYS = [f"2026-03-{d:02d}" for d in range(15, 25)]
_SLIDING_EXPR = (f"SELECT 'baseline' WHERE f.ts >= {_utc('2026-03-01')} AND f.ts < {_utc('2026-03-15')} "
                 "UNION ALL SELECT strftime(d, '%Y-%m-%d') FROM range(DATE '2026-03-15', DATE '2026-03-25', "
                 "INTERVAL 1 DAY) r(d) WHERE f.ts >= d::TIMESTAMPTZ AND f.ts < (d + INTERVAL 7 DAY)::TIMESTAMPTZ")
_SLIDING = _drift_cte(_SLIDING_EXPR, ["baseline"] + _SLIDING_DAYS)

BASELINE_PROFILE_SQL = f"""WITH {_TUMBLING}
SELECT feature, n, list_concat([-'infinity'::DOUBLE], q, ['infinity'::DOUBLE]) AS edges, mean FROM profile"""

BUCKET_HISTOGRAM_SQL = f"""WITH {_TUMBLING}
SELECT win AS "window", feature, bucket, count, share FROM shares"""

PSI_SQL = f"""WITH {_TUMBLING}
SELECT CAST(win AS TIMESTAMP) AS window_start, feature, psi FROM psi"""

DRIFT_REPORT_SQL = f"""WITH {_TUMBLING}
SELECT CAST(win AS TIMESTAMP) AS window_start, feature, psi, status, baseline_mean, current_mean FROM report"""

DRIFT_SUMMARY_SQL = f"""WITH {_TUMBLING}
SELECT CAST(win AS TIMESTAMP) AS window_start, max_psi, requires_retraining FROM summary"""

RETRAIN_TRIGGERS_SQL = f"""WITH {_TUMBLING}
SELECT CAST(win AS TIMESTAMP) AS window_start, triggered, action, model_version_promoted FROM triggers"""

DRIFT_MONITORING_SQL = f"""WITH {_TUMBLING}
SELECT CAST(r.win AS TIMESTAMP) AS window_start, r.feature, r.psi, r.status, r.baseline_mean, r.current_mean,
  t.max_psi, t.requires_retraining, t.action, t.model_version_promoted
FROM report r JOIN triggers t USING (win)"""

DRIFT_SLIDING_SQL = f"""WITH {_SLIDING}
SELECT CAST(r.win AS TIMESTAMP) AS window_start, r.feature, r.psi, r.status, r.current_mean, s.requires_retraining
FROM report r JOIN summary s USING (win)"""

_HEALTH = """
h AS (
  SELECT request_id, deployment, ts, count(*) OVER w AS requests,
    sum(CASE WHEN is_error THEN 1 ELSE 0 END) OVER w AS errors
  FROM deploy_requests WHERE deployment IS NOT NULL
  WINDOW w AS (PARTITION BY deployment ORDER BY ts, request_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
hb AS (SELECT *, requests >= 50 AND 100 * errors >= 2 * requests AS breach FROM h),
fb AS (SELECT * FROM hb WHERE deployment = 'v2.5.0-candidate' AND breach ORDER BY ts, request_id LIMIT 1),
mr AS (SELECT * FROM deploy_events WHERE deployment = 'v2.5.0-candidate' AND action = 'MANUAL_ROLLBACK'
       ORDER BY ts, event_id LIMIT 1),
rb AS (
  SELECT CASE WHEN fb.ts IS NOT NULL AND (mr.ts IS NULL OR fb.ts <= mr.ts) THEN fb.ts ELSE mr.ts END AS rollback_ts,
    CASE WHEN fb.ts IS NOT NULL AND (mr.ts IS NULL OR fb.ts <= mr.ts)
      THEN 'Canary error rate (' || CAST(""" + _half_up_div("100 * fb.errors", "fb.requests", 2) + """ AS VARCHAR)
        || '%) exceeded threshold (2.0%)'
      ELSE mr.reason END AS reason,
    'v2.5.0-candidate' AS previous_canary, 'v2.4.1-stable' AS active_version,
    CASE WHEN fb.ts IS NOT NULL AND (mr.ts IS NULL OR fb.ts <= mr.ts) THEN fb.request_id END AS request_id,
    'ROLLBACK_SUCCESSFUL' AS status
  FROM (SELECT 1 AS one) o LEFT JOIN fb ON true LEFT JOIN mr ON true
  WHERE fb.ts IS NOT NULL OR mr.ts IS NOT NULL
),
frozen AS (
  SELECT hb.deployment, arg_max(hb.requests, (hb.ts, hb.request_id)) AS requests,
    arg_max(hb.errors, (hb.ts, hb.request_id)) AS errors
  FROM hb LEFT JOIN rb ON rb.previous_canary = hb.deployment
  WHERE rb.rollback_ts IS NULL OR hb.ts < rb.rollback_ts
     OR (hb.ts = rb.rollback_ts AND (rb.request_id IS NULL OR hb.request_id <= rb.request_id))
  GROUP BY hb.deployment
)"""

CANARY_HEALTH_SQL = f"""WITH {_HEALTH}
SELECT request_id, deployment, requests, errors, breach FROM hb"""

CANARY_ROLLBACK_SQL = f"""WITH {_HEALTH}
SELECT * FROM rb"""

CANARY_STATUS_SQL = f"""WITH {_HEALTH}
SELECT 'v2.5.0-candidate' AS canary_version, 'v2.4.1-stable' AS primary_version,
  (SELECT count(*) FROM rb) = 0 AS is_canary_active,
  CASE WHEN (SELECT count(*) FROM rb) = 0 THEN 10.0e0 ELSE 0.0e0 END AS canary_traffic_pct,
  coalesce(f.requests, 0) AS requests, coalesce(f.errors, 0) AS errors,
  coalesce({_pct('f.errors', 'f.requests')}, 0.0e0) AS canary_error_rate_pct
FROM (SELECT 1 AS one) o LEFT JOIN frozen f ON f.deployment = 'v2.5.0-candidate'"""

CANARY_REROUTED_TRAFFIC_SQL = f"""WITH {_HEALTH},
e AS (
  SELECT CAST(timezone('UTC', d.ts) AS DATE) AS day,
    CASE WHEN rb.rollback_ts IS NOT NULL AND d.ts > rb.rollback_ts THEN 'v2.4.1-stable' ELSE d.deployment END
      AS effective_deployment, d.is_error
  FROM deploy_requests d LEFT JOIN rb ON rb.previous_canary = d.deployment WHERE d.deployment IS NOT NULL
)
SELECT day, effective_deployment, count(*) AS requests, count(*) FILTER (WHERE is_error) AS errors,
  {_pct('count(*) FILTER (WHERE is_error)', 'count(*)')} AS error_rate_pct
FROM e GROUP BY day, effective_deployment"""

CANARY_ANALYSIS_SQL = f"""WITH {_HEALTH},
deps AS (SELECT DISTINCT deployment FROM hb)
SELECT d.deployment, d.deployment = 'v2.5.0-candidate' AS is_canary,
  CASE WHEN d.deployment = 'v2.5.0-candidate' THEN rb.rollback_ts IS NULL ELSE true END AS active,
  CASE WHEN d.deployment = 'v2.5.0-candidate' THEN (CASE WHEN rb.rollback_ts IS NULL THEN 10.0e0 ELSE 0.0e0 END)
       WHEN (SELECT count(*) FROM rb) = 0 THEN 90.0e0 ELSE 100.0e0 END AS traffic_pct,
  coalesce(f.requests, 0) AS requests, coalesce(f.errors, 0) AS errors,
  coalesce({_pct('f.errors', 'f.requests')}, 0.0e0) AS error_rate_pct,
  rb.rollback_ts, rb.reason AS rollback_reason
FROM deps d LEFT JOIN frozen f USING (deployment) LEFT JOIN rb ON rb.previous_canary = d.deployment"""

CANARY_ASSIGN_SQL = f"""WITH {_ACCEPTED}
SELECT transaction_id,
  CASE WHEN CAST(('0x' || substr(md5('canary:' || transaction_id), 1, 8)) AS BIGINT) % 100 < 10
       THEN 'v2.5.0-candidate' ELSE 'v2.4.1-stable' END AS deployment
FROM accepted"""

LATENCY_SLA_SQL = """
SELECT date_trunc('hour', timezone('UTC', ts)) AS hour, deployment, count(*) AS requests,
  quantile_cont(latency_ms, 0.5e0) AS p50, quantile_cont(latency_ms, 0.9e0) AS p90,
  quantile_cont(latency_ms, 0.95e0) AS p95, quantile_cont(latency_ms, 0.99e0) AS p99,
  count(*) / 3600.0e0 AS throughput_per_s, quantile_cont(latency_ms, 0.95e0) < 180.0e0 AS sla_met
FROM deploy_requests GROUP BY 1, 2"""

BATCH_TELEMETRY_SQL = f"""
WITH b AS (
  SELECT CAST(timezone('UTC', ts) AS DATE) AS day, batch_id, count(*) AS n FROM deploy_requests GROUP BY 1, 2
)
SELECT day, sum(n) AS rows, count(*) AS batches,
  CASE WHEN count(*) = 0 THEN 1.0e0 ELSE {_half_up_div('sum(n)', 'count(*)', 2)} END AS mean_batch_size,
  max(n) AS max_batch_size
FROM b GROUP BY day"""


WEAK_LABELS_SQL = """
WITH f AS (
  SELECT case_id,
         coalesce(amount, 0e0) AS a, coalesce(distance_from_home_km, 0e0) AS d,
         coalesce(amount_to_avg_ratio, 0e0) AS r, coalesce(device_risk_score, 0e0) AS k
  FROM adjudication_cases
),
b AS (SELECT min(a) AS la, max(a) AS ha, min(d) AS ld, max(d) AS hd, min(r) AS lr, max(r) AS hr,
             min(k) AS lk, max(k) AS hk FROM f),
s AS (
  SELECT case_id,
         CASE WHEN ha > la THEN (a - la) / (ha - la) ELSE 0e0 END AS sa,
         CASE WHEN hd > ld THEN (d - ld) / (hd - ld) ELSE 0e0 END AS sd,
         CASE WHEN hr > lr THEN (r - lr) / (hr - lr) ELSE 0e0 END AS sr,
         CASE WHEN hk > lk THEN (k - lk) / (hk - lk) ELSE 0e0 END AS sk
  FROM f, b
),
p AS (SELECT case_id, 0e0 + 0.4e0 * sa + 0.3e0 * sd + 0.3e0 * sr AS ps, sr, sk FROM s)
SELECT case_id,
       CASE WHEN ps > 0.55e0 THEN 1 ELSE 0 END AS primary_label,
       CASE WHEN 0.35e0 * sr + 0.35e0 * sk + 0.30e0 * ps > 0.58e0 THEN 1 ELSE 0 END AS secondary_label
FROM p
"""

SCORE_REQUESTS_SQL = f"""WITH {_ACCEPTED}, {_PAYLOADS},
joint AS (
  SELECT user_id, ts, amount, NULL AS request_id FROM accepted
  UNION ALL SELECT user_id, ts, amount, request_id FROM probes
),
seen AS (
  SELECT q.request_id,
    count(h.ts) FILTER (WHERE h.ts > q.ts - INTERVAL 1 HOUR) + 1 AS txn_count_1h,
    count(h.ts) FILTER (WHERE h.ts > q.ts - INTERVAL 24 HOUR) + 1 AS txn_count_24h,
    coalesce(sum(CAST(round(h.amount * 100) AS BIGINT)) FILTER (WHERE h.ts > q.ts - INTERVAL 24 HOUR), 0) AS c24
  FROM probes q LEFT JOIN joint h
    ON h.user_id = q.user_id AND (h.ts < q.ts OR (h.ts = q.ts AND h.request_id < q.request_id))
  GROUP BY q.request_id
),
features AS (
  SELECT q.*, s.txn_count_1h, s.txn_count_24h, coalesce(d.risk_score, 0.105e0) AS device_risk_score,
    {_r('q.amount / (((s.c24 + CAST(round(q.amount * 100) AS BIGINT)) / 100.0e0) / s.txn_count_24h + 1.0e0)', 2)}
      AS amount_to_avg_ratio
  FROM probes q JOIN seen s USING (request_id) LEFT JOIN device_risk d ON d.device_id = q.device_id
){_SCORING}
SELECT request_id, transaction_id, user_id, amount, txn_count_1h, txn_count_24h, {_r('p', 4)} AS primary_score,
  CASE WHEN escalated THEN {_r('sec', 4)} ELSE 0.0e0 END AS secondary_score, {_r('final', 4)} AS fraud_probability,
  escalated AS escalated_to_ensemble, decision,
  CASE WHEN CAST('0x' || substr(md5('canary:' || transaction_id), 1, 8) AS BIGINT) % 100 < 10
       THEN 'v2.5.0-candidate' ELSE 'v2.4.1-stable' END AS model_version
FROM decided"""


def request_drift_sql(start: str = "0001-01-01", end: str = "9999-01-01") -> str:
    """Drift per channel of the requests received from ``start`` to before ``end`` (UTC dates)."""
    return f"""WITH {_FEATURES}, {_PAYLOADS},
asked AS (
  SELECT q.*, p.channel AS win FROM probes q JOIN txn_payloads p USING (request_id)
  WHERE q.received_at >= {_utc(start)} AND q.received_at < {_utc(end)}
),
stored AS (
  SELECT q.request_id, count(h.ts) AS h24, coalesce(sum(CAST(round(h.amount * 100) AS BIGINT)), 0) AS c24
  FROM asked q LEFT JOIN accepted h ON h.user_id = q.user_id AND h.ts < q.ts AND h.ts > q.ts - INTERVAL 24 HOUR
  GROUP BY q.request_id
),
both_sides AS (
  SELECT 'baseline' AS win, amount, distance_from_home_km, device_risk_score, amount_to_avg_ratio FROM features
  WHERE ts >= {_utc('2026-03-01')} AND ts < {_utc('2026-03-15')}
  UNION ALL
  SELECT win, amount, distance_from_home_km, coalesce(d.risk_score, 0.105e0),
    {_r('amount / (((c24 + CAST(round(amount * 100) AS BIGINT)) / 100.0e0) / (h24 + 1) + 1.0e0)', 2)}
  FROM asked q JOIN stored USING (request_id) LEFT JOIN device_risk d ON d.device_id = q.device_id
),
{_long("both_sides")},
windows AS (SELECT DISTINCT win FROM both_sides),
{_DRIFT}
SELECT r.win AS channel, r.feature, (SELECT count(*) FROM longc l WHERE l.win = r.win AND l.feature = r.feature)
  AS n_values, r.psi, r.status, r.baseline_mean, r.current_mean, s.max_psi, s.requires_retraining
FROM report r JOIN summary s USING (win)"""


REQUEST_DRIFT_SQL = request_drift_sql()

BUILD_LABELLED_CASES_SQL = f"""WITH {_FEATURES},
risk AS ({DEVICE_RISK_HISTORY_SQL[DEVICE_RISK_HISTORY_SQL.index("lab AS"):].replace("lab AS", "WITH lab AS", 1)}),
verdicts AS ({MERGE_FRAUD_LABELS_SQL[MERGE_FRAUD_LABELS_SQL.index("ranked AS"):].replace("ranked AS", "WITH ranked AS", 1)})
SELECT row_number() OVER (ORDER BY f.ts, f.transaction_id) AS case_id, f.transaction_id, f.amount,
  f.merchant_category_code, f.distance_from_home_km, CAST(f.is_international AS INTEGER) AS is_international,
  f.txn_count_1h, f.txn_count_24h, f.avg_amount_24h, f.time_since_last_txn_sec,
  r.device_fraud_rate AS device_risk_score, f.amount_to_avg_ratio,
  CAST(v.confirmed_fraud AS INTEGER) AS is_fraud_ground_truth
FROM features f JOIN risk r USING (transaction_id) JOIN verdicts v USING (transaction_id)
WHERE v.confirmed_fraud IS NOT NULL"""

FEATURE_SKEW_SQL = f"""WITH {_FEATURES},
seen AS (
  SELECT a.transaction_id,
    count(*) FILTER (WHERE b.ts > a.ts - INTERVAL 1 HOUR) AS txn_count_1h,
    count(*) FILTER (WHERE b.ts > a.ts - INTERVAL 24 HOUR) AS txn_count_24h,
    sum(b.cents) FILTER (WHERE b.ts > a.ts - INTERVAL 24 HOUR) / 100.0e0 AS sum_amount_24h,
    max(b.ts) FILTER (WHERE b.transaction_id <> a.transaction_id) AS prev_ts
  FROM ordered a JOIN ordered b
    ON a.user_id = b.user_id
   AND (b.ts < a.ts OR (b.ts = a.ts AND b.transaction_id <= a.transaction_id))
   AND (b.ingest_ts < a.ingest_ts OR (b.ingest_ts = a.ingest_ts AND b.transaction_id <= a.transaction_id))
  GROUP BY a.transaction_id
),
online AS (
  SELECT f.transaction_id, s.txn_count_1h, s.txn_count_24h, s.sum_amount_24h,
    CASE WHEN s.prev_ts IS NULL THEN 3600.0e0 ELSE
      {_half_up_div('greatest(epoch_us(f.ts) - epoch_us(s.prev_ts), 1000000)', '1000000', 1)} END AS time_since_last_txn_sec
  FROM features f JOIN seen s USING (transaction_id)
)
SELECT o.*, o.txn_count_1h <> f.txn_count_1h OR o.txn_count_24h <> f.txn_count_24h
  OR o.sum_amount_24h <> f.sum_amount_24h OR o.time_since_last_txn_sec <> f.time_since_last_txn_sec AS skewed
FROM online o JOIN features f USING (transaction_id)"""

_JUDGED = f"""{_ACCEPTED}, {_LABELLED},
judged AS (
  SELECT a.*, coalesce(e.confirmed_fraud, false) AS fraud FROM accepted a LEFT JOIN eff e USING (transaction_id)
)"""

COMPROMISED_MERCHANTS_SQL = f"""WITH {_JUDGED},
used AS (SELECT card_id, merchant_id, min(ts) AS first_ts FROM judged WHERE NOT fraud GROUP BY ALL),
counts AS (
  SELECT merchant_id, count(*) AS n_cards, count(*) FILTER (WHERE EXISTS (
    SELECT 1 FROM judged f WHERE f.fraud AND f.card_id = u.card_id AND f.merchant_id <> u.merchant_id
      AND f.ts > u.first_ts)) AS n_hit
  FROM used u GROUP BY merchant_id
),
total AS (SELECT sum(n_cards) AS cards, nullif(sum(n_hit), 0) AS hits FROM counts)
SELECT merchant_id, n_cards, n_hit, {_r("100.0 * n_hit / n_cards", 2)} AS hit_pct,
  {_r("CAST(n_hit * cards AS DOUBLE) / (n_cards * hits)", 2)} AS lift
FROM counts, total"""

FRAUD_RINGS_SQL = f"""WITH RECURSIVE {_JUDGED},
cases AS (SELECT * FROM judged WHERE fraud),
links AS (SELECT DISTINCT a.user_id AS a, b.user_id AS b FROM cases a JOIN cases b USING (device_id) WHERE device_id <> ''),
reached AS (
  SELECT DISTINCT user_id, user_id AS other FROM cases
  UNION
  SELECT r.user_id, l.b FROM reached r JOIN links l ON l.a = r.other
),
rings AS (SELECT user_id, min(other) AS ring_id FROM reached GROUP BY user_id),
totals AS (
  SELECT ring_id, count(DISTINCT user_id) AS n_users, count(DISTINCT nullif(device_id, '')) AS n_devices,
    count(*) AS n_txns, CAST(sum(CAST(amount AS DECIMAL(18,2))) AS DOUBLE) AS sum_amount
  FROM cases JOIN rings USING (user_id) GROUP BY ring_id
)
SELECT user_id, ring_id, n_users, n_devices, n_txns, sum_amount FROM rings JOIN totals USING (ring_id)"""

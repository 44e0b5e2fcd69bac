"""Canary release analysis over the serving log.

Health is a running request and error count per deployment in (ts,
request_id) order. The stable deployment carries most of the traffic, so the
running counts use time chunks and chunk offsets rather than one window
partition per deployment. The first breach of the error budget, or an
earlier manual rollback, latches the candidate's rollback.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch import config
from cardwatch.functions.columns import exact_ratio, hash_bucket, pct
from cardwatch.operators.running import DEFAULT_CHUNK_MICROS, chunked_running


def assigned_deployment(transaction_id: str = "transaction_id", traffic_pct: int = config.CANARY_TRAFFIC_PCT) -> Column:
    """Candidate for ``h % 100 < traffic_pct`` where h is the MD5 prefix of 'canary:' || id."""
    h = hash_bucket(F.concat(F.lit("canary:"), F.col(transaction_id)), 100)
    return F.when(h < F.lit(traffic_pct), F.lit(config.CANARY_VERSION)).otherwise(F.lit(config.STABLE_VERSION))


def canary_assign(txns: DataFrame, traffic_pct: int = config.CANARY_TRAFFIC_PCT) -> DataFrame:
    """The deployment that serves each transaction."""
    return txns.select("transaction_id", assigned_deployment(traffic_pct=traffic_pct).alias("deployment"))


def canary_health(requests: DataFrame, min_requests: int = config.CANARY_MIN_REQUESTS,
                  error_rate_pct: int = config.CANARY_ERROR_RATE_PCT,
                  chunk_micros: int = DEFAULT_CHUNK_MICROS, offsets: DataFrame | None = None) -> DataFrame:
    """Per request: running ``requests``, ``errors`` of its deployment and the ``breach`` flag.

    An unknown outcome (NULL ``is_error``) counts as a request without error.
    The budget is compared in integers: 100 * errors >= pct * requests.
    ``offsets`` (deployment, requests, errors), one row per deployment, holds
    counts carried over from earlier requests (a stream's state).
    """
    rows = requests.filter(F.col("deployment").isNotNull()).select(
        "request_id", "deployment", "ts", F.unix_micros("ts").alias("_t"), F.lit(1).cast("long").alias("_n"),
        F.when(F.col("is_error"), F.lit(1)).otherwise(F.lit(0)).cast("long").alias("_e"))
    run = chunked_running(rows, "deployment", "_t", ["request_id"], sum_cols=["_n", "_e"], chunk_micros=chunk_micros)
    breach = (F.col("requests") >= F.lit(min_requests)) & (
        F.lit(100) * F.col("errors") >= F.lit(error_rate_pct) * F.col("requests"))
    out = run.select("request_id", "deployment", "ts", F.col("run__n").alias("requests"),
                     F.col("run__e").alias("errors"))
    if offsets is not None:
        off = offsets.select("deployment", F.col("requests").alias("_r0"), F.col("errors").alias("_e0"))
        out = out.join(off, "deployment", "left").select(
            "request_id", "deployment", "ts", (F.col("requests") + F.coalesce("_r0", F.lit(0))).alias("requests"),
            (F.col("errors") + F.coalesce("_e0", F.lit(0))).alias("errors"))
    return out.withColumn("breach", breach)


def breach_reason(errors, requests) -> F.Column:
    """'Canary error rate (R%) exceeded threshold (2.0%)', R half up to 2 decimals, shortest form."""
    rate = exact_ratio(errors, requests, 2, scale=100).cast("string")
    threshold = str(float(config.CANARY_ERROR_RATE_PCT))
    return F.format_string(f"Canary error rate (%s%%) exceeded threshold ({threshold}%%)", rate)


def canary_rollback(health: DataFrame, events: DataFrame, canary: str = config.CANARY_VERSION) -> DataFrame:
    """At most one row: the first breach or manual rollback of the candidate, whichever is earlier."""
    first_breach = (health.filter((F.col("deployment") == canary) & F.col("breach"))
                    .groupBy("deployment").agg(F.min(F.struct("ts", "request_id", "requests", "errors")).alias("_b")))
    manual = (events.filter((F.col("deployment") == canary) & (F.col("action") == "MANUAL_ROLLBACK"))
              .groupBy("deployment").agg(F.min(F.struct("ts", "event_id", "reason")).alias("_m")))
    j = first_breach.join(manual, "deployment", "full_outer")
    use_breach = F.col("_b").isNotNull() & (F.col("_m").isNull() | (F.col("_b.ts") <= F.col("_m.ts")))
    return j.select(
        F.when(use_breach, F.col("_b.ts")).otherwise(F.col("_m.ts")).alias("rollback_ts"),
        F.when(use_breach, breach_reason(F.col("_b.errors"), F.col("_b.requests")))
        .otherwise(F.col("_m.reason")).alias("reason"),
        F.col("deployment").alias("previous_canary"),
        F.lit(config.STABLE_VERSION).alias("active_version"),
        F.when(use_breach, F.col("_b.request_id")).alias("request_id"),
        F.lit("ROLLBACK_SUCCESSFUL").alias("status"))


def frozen_counts(health: DataFrame, rollback: DataFrame, deployment: str) -> DataFrame:
    """Requests and errors of the deployment's last row at or before its rollback (or its last row)."""
    h = health.filter(F.col("deployment") == deployment)
    rb = rollback.select(F.col("previous_canary").alias("deployment"), "rollback_ts",
                         F.col("request_id").alias("_rb_req"))
    # At most one rollback row per deployment: a bounded broadcast.
    j = h.join(F.broadcast(rb), "deployment", "left")
    at_or_before = (F.col("rollback_ts").isNull() | (F.col("ts") < F.col("rollback_ts")) | (
        (F.col("ts") == F.col("rollback_ts")) & (F.col("_rb_req").isNull() | (F.col("request_id") <= F.col("_rb_req")))))
    return j.filter(at_or_before).groupBy("deployment").agg(
        F.max(F.struct("ts", "request_id", "requests", "errors")).alias("_l"))


def canary_status(health: DataFrame, rollback: DataFrame, spark, canary: str = config.CANARY_VERSION) -> DataFrame:
    """One row: active flag, traffic share, frozen requests and errors, error rate."""
    frozen = frozen_counts(health, rollback, canary)
    one = spark.createDataFrame([(canary,)], "deployment string")
    rb = rollback.select(F.col("previous_canary").alias("deployment"), "rollback_ts")
    j = one.join(frozen, "deployment", "left").join(rb, "deployment", "left")
    requests = F.coalesce(F.col("_l.requests"), F.lit(0)).cast("long")
    errors = F.coalesce(F.col("_l.errors"), F.lit(0)).cast("long")
    active = F.col("rollback_ts").isNull()
    return j.select(
        F.col("deployment").alias("canary_version"), F.lit(config.STABLE_VERSION).alias("primary_version"),
        active.alias("is_canary_active"),
        F.when(active, F.lit(float(config.CANARY_TRAFFIC_PCT))).otherwise(F.lit(0.0)).alias("canary_traffic_pct"),
        requests.alias("requests"), errors.alias("errors"),
        F.coalesce(pct(errors, requests), F.lit(0.0)).alias("canary_error_rate_pct"), "rollback_ts")


def rerouted_traffic(requests: DataFrame, rollback: DataFrame) -> DataFrame:
    """Per UTC day and effective deployment: requests after the rollback count as stable."""
    rb = rollback.select(F.col("previous_canary").alias("deployment"), "rollback_ts")
    j = requests.filter(F.col("deployment").isNotNull()).join(F.broadcast(rb), "deployment", "left")
    eff = F.when(F.col("rollback_ts").isNotNull() & (F.col("ts") > F.col("rollback_ts")),
                 F.lit(config.STABLE_VERSION)).otherwise(F.col("deployment"))
    agg = j.groupBy(F.to_date("ts").alias("day"), eff.alias("effective_deployment")).agg(
        F.count(F.lit(1)).alias("requests"), F.sum(F.when(F.col("is_error"), 1).otherwise(0)).cast("long").alias("errors"))
    return agg.withColumn("error_rate_pct", pct(F.col("errors"), F.col("requests")))


def canary_analysis(health: DataFrame, rollback: DataFrame, canary: str = config.CANARY_VERSION) -> DataFrame:
    """One row per deployment: role, activity, traffic share, (frozen) counts, rate and rollback."""
    rb = rollback.select(F.col("previous_canary").alias("deployment"), "rollback_ts", F.col("reason").alias("rollback_reason"),
                         F.col("request_id").alias("_rb_req"))
    j = health.join(F.broadcast(rb), "deployment", "left")
    keep = (F.col("rollback_ts").isNull() | (F.col("ts") < F.col("rollback_ts")) | (
        (F.col("ts") == F.col("rollback_ts")) & (F.col("_rb_req").isNull() | (F.col("request_id") <= F.col("_rb_req")))))
    last = j.filter(keep).groupBy("deployment").agg(F.max(F.struct("ts", "request_id", "requests", "errors")).alias("_l"))
    deployments = health.select("deployment").distinct()
    out = deployments.join(last, "deployment", "left").join(F.broadcast(rb.drop("_rb_req")), "deployment", "left")
    # Every row learns whether the candidate was rolled back (a join to at most one row).
    latch = rollback.filter(F.col("previous_canary") == F.lit(canary)).select(
        F.col("previous_canary").alias("_canary"), F.col("rollback_ts").alias("_canary_rb"))
    out = out.withColumn("_canary", F.lit(canary)).join(F.broadcast(latch), "_canary", "left")
    is_canary = F.col("deployment") == F.lit(canary)
    requests = F.coalesce(F.col("_l.requests"), F.lit(0)).cast("long")
    errors = F.coalesce(F.col("_l.errors"), F.lit(0)).cast("long")
    stable_share = F.when(F.col("_canary_rb").isNull(), F.lit(100.0 - config.CANARY_TRAFFIC_PCT)).otherwise(
        F.lit(100.0))
    return out.select(
        "deployment", is_canary.alias("is_canary"),
        F.when(is_canary, F.col("rollback_ts").isNull()).otherwise(F.lit(True)).alias("active"),
        F.when(is_canary, F.when(F.col("rollback_ts").isNull(), F.lit(float(config.CANARY_TRAFFIC_PCT)))
               .otherwise(F.lit(0.0))).otherwise(stable_share).alias("traffic_pct"),
        requests.alias("requests"), errors.alias("errors"),
        F.coalesce(pct(errors, requests), F.lit(0.0)).alias("error_rate_pct"),
        F.when(is_canary, F.col("rollback_ts")).alias("rollback_ts"),
        F.when(is_canary, F.col("rollback_reason")).alias("rollback_reason"))

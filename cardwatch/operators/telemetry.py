"""Serving telemetry: latency percentiles and SLA verdicts, batch sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch import config
from cardwatch.functions.columns import exact_ratio
from cardwatch.functions.quantiles import exact_quantiles

SLA_QUANTILES = (0.5, 0.9, 0.95, 0.99)
APPROX_QUANTILES = (0.5, 0.95, 0.99)
_NULL_GROUP = "\u0000null"


def latency_sla(requests: DataFrame, sla_ms: float = config.SLA_P95_MS) -> DataFrame:
    """Exact p50/p90/p95/p99 per UTC hour and deployment (NULL deployment is its own group)."""
    # The quantile join matches groups by equality, so a NULL deployment gets a stand-in key.
    g = requests.select(F.date_trunc("hour", "ts").alias("hour"),
                        F.coalesce("deployment", F.lit(_NULL_GROUP)).alias("_dep"), "latency_ms")
    q = exact_quantiles(g.filter(F.col("latency_ms").isNotNull()), ["hour", "_dep"], "latency_ms", SLA_QUANTILES)
    n = g.groupBy("hour", "_dep").agg(F.count(F.lit(1)).alias("requests"))
    j = n.join(q.drop("n"), ["hour", "_dep"], "left")
    return j.select(
        "hour", F.when(F.col("_dep") != _NULL_GROUP, F.col("_dep")).alias("deployment"), "requests",
        *[F.col("quantiles")[i].alias(f"p{int(round(qv * 100))}") for i, qv in enumerate(SLA_QUANTILES)],
        (F.col("requests") / F.lit(3600.0)).alias("throughput_per_s"),
        (F.col("quantiles")[2] < F.lit(sla_ms)).alias("sla_met"))


def latency_sla_approx(requests: DataFrame, sla_ms: float = config.SLA_P95_MS, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p95/p99 per UTC day and deployment; ``percentile_approx`` keeps a bounded sketch."""
    agg = requests.groupBy(F.to_date("ts").alias("day"), "deployment").agg(
        F.count(F.lit(1)).alias("requests"),
        F.percentile_approx("latency_ms", list(APPROX_QUANTILES), accuracy).alias("_q"))
    return agg.select("day", "deployment", "requests", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"),
                      F.col("_q")[2].alias("p99"), (F.col("_q")[1] < F.lit(sla_ms)).alias("sla_met"))


def batch_telemetry(requests: DataFrame) -> DataFrame:
    """Per UTC day: rows, distinct batches, mean and largest batch size."""
    per_batch = requests.groupBy(F.to_date("ts").alias("day"), "batch_id").agg(F.count(F.lit(1)).alias("_rows"))
    agg = per_batch.groupBy("day").agg(
        F.sum("_rows").cast("long").alias("rows"), F.count("batch_id").alias("batches"),
        F.max("_rows").cast("long").alias("max_batch_size"))
    mean = F.when(F.col("batches") == 0, F.lit(1.0)).otherwise(exact_ratio(F.col("rows"), F.col("batches"), 2))
    return agg.select("day", "rows", "batches", mean.alias("mean_batch_size"), "max_batch_size")

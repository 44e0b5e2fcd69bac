"""Canary release and serving telemetry jobs over the serving log and release events."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cardwatch.operators import canary, telemetry
from cardwatch.plans.inputs import first_deliveries
from cardwatch.session import run_folder
from cardwatch.sources.sinks import append_table, write_table
from cardwatch.sources.tables import read_table


def _health(spark: SparkSession, data_dir: str) -> DataFrame:
    return canary.canary_health(read_table(spark, data_dir, "deploy_requests"))


def _rollback(spark: SparkSession, data_dir: str, health: DataFrame) -> DataFrame:
    return canary.canary_rollback(health, read_table(spark, data_dir, "deploy_events"))


def canary_assign_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministic 10% candidate / 90% stable arm per accepted transaction."""
    return canary.canary_assign(first_deliveries(spark, data_dir))


def canary_health_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running requests and errors per deployment with the breach flag."""
    return _health(spark, data_dir).select("request_id", "deployment", "requests", "errors", "breach")


def canary_rollback_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The candidate's rollback record (none if it never breached or was rolled back), logged once."""
    health = _health(spark, data_dir)
    path = os.path.join(out_dir or run_folder(spark, "canary_rollback"), "rollback_log")
    append_table(_rollback(spark, data_dir, health), path)
    return spark.read.parquet(path)


def canary_status_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final canary state with counts frozen at the rollback."""
    health = _health(spark, data_dir)
    return canary.canary_status(health, _rollback(spark, data_dir, health), spark).drop("rollback_ts")


def canary_rerouted_traffic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily traffic per effective deployment once the rollback latch reroutes the candidate."""
    health = _health(spark, data_dir)
    return canary.rerouted_traffic(read_table(spark, data_dir, "deploy_requests"),
                                   _rollback(spark, data_dir, health))


def run_canary_analysis(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Replay the log, write the rollback log and the per-deployment status table."""
    health = _health(spark, data_dir)
    rollback = _rollback(spark, data_dir, health)
    paths = {"rollback_log": os.path.join(out_dir, "rollback_log"), "status": os.path.join(out_dir, "status")}
    append_table(rollback, paths["rollback_log"])
    rb = spark.read.parquet(paths["rollback_log"])
    write_table(canary.canary_analysis(health, rb), paths["status"])
    return paths


def canary_analysis_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per deployment: canary role, activity, traffic share, counts, error rate and rollback."""
    paths = run_canary_analysis(spark, data_dir, out_dir or run_folder(spark, "canary_analysis"))
    return spark.read.parquet(paths["status"])


def latency_sla_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact hourly latency percentiles, throughput and SLA verdict per deployment."""
    return telemetry.latency_sla(read_table(spark, data_dir, "deploy_requests"))


def latency_sla_approx_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate daily latency percentiles per deployment."""
    return telemetry.latency_sla_approx(read_table(spark, data_dir, "deploy_requests"))


def batch_telemetry_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rows, batches, mean and largest batch size of the serving log."""
    return telemetry.batch_telemetry(read_table(spark, data_dir, "deploy_requests"))

"""Evaluation jobs of the model-free scorecard cascade on the labelled cases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardwatch.operators import evaluation
from cardwatch.sources.tables import read_table


def scorecard_tiered(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.scorecard_tiers(read_table(spark, data_dir, "adjudication_cases"))


def confusion_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """tp, fp, tn, fn of the primary (>= 0.50) and layered (>= 0.62) tiers."""
    return evaluation.confusion_matrix(scorecard_tiered(spark, data_dir))


def classification_rates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """FPR, catch rate and false declines per tier."""
    return evaluation.classification_rates(confusion_matrix_job(spark, data_dir))


def tier_lift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recall gain and FPR drop of the layered tier over the primary."""
    return evaluation.tier_lift(confusion_matrix_job(spark, data_dir))


def threshold_sweep_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and rates of the layered score at cut-offs 0.00, 0.01, ..., 1.00."""
    return evaluation.threshold_sweep(spark, scorecard_tiered(spark, data_dir))


def threshold_optimize_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest layered cut-off whose false-positive rate meets the 3.5% target."""
    return evaluation.threshold_optimize(spark, threshold_sweep_job(spark, data_dir))

"""Jobs for investigators: merchants where card data was stolen, and rings of defrauded accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardwatch.operators import investigation
from cardwatch.operators.labels import effective_labels
from cardwatch.plans.inputs import accepted_transactions
from cardwatch.sources.tables import read_table


def transactions_with_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted transactions with ``confirmed_fraud``, their latest verdict if there is one."""
    txns = accepted_transactions(spark, data_dir)
    verdicts = effective_labels(txns, read_table(spark, data_dir, "fraud_labels"))
    return txns.join(verdicts.select("transaction_id", "confirmed_fraud"), "transaction_id")


def compromised_merchants_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many cards used at each merchant were later defrauded elsewhere."""
    return investigation.compromised_merchants(transactions_with_verdicts(spark, data_dir))


def fraud_rings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Defrauded users, grouped by the devices they share."""
    return investigation.fraud_rings(transactions_with_verdicts(spark, data_dir))

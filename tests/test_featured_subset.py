"""Features of some transactions, with all others as history, equal those computed for every transaction."""

from pyspark.sql import functions as F

from cardwatch.plans.inputs import featured, first_deliveries
from cardwatch.sources.tables import read_table


def test_features_of_a_subset_equal_those_of_all(spark, small_dir):
    txns, risk = first_deliveries(spark, small_dir), read_table(spark, small_dir, "device_risk")
    used = F.when(F.crc32("transaction_id") % 3 == 0, F.lit(True))
    some = featured(txns.withColumn("used", used), risk, F.col("used")).drop("used")
    every = featured(txns, risk).where(used)
    assert some.count() == every.count() > 0
    assert some.select(every.columns).exceptAll(every).isEmpty()

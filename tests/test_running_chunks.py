"""Running totals of users whose rows are far apart."""

from pyspark.sql import functions as F

from cardwatch.operators.running import HOUR_MICROS, USER_CHUNK_MICROS
from cardwatch.operators.velocity import velocity_features


def test_user_totals_are_few_and_features_equal_those_of_short_chunks(spark):
    # made-up transactions: 5 users, one every 7 hours
    txns = spark.range(300).select(F.concat(F.lit("t"), "id").alias("transaction_id"), F.concat(F.lit("u"), F.col("id") % 5).alias("user_id"),
                                   F.timestamp_micros(F.col("id") * 7 * HOUR_MICROS).alias("ts"), (F.col("id") * 1.25).alias("amount"))
    chunks = txns.select("user_id", F.floor(F.unix_micros("ts") / USER_CHUNK_MICROS)).distinct().count()
    assert chunks < txns.count() / 4
    short, long = velocity_features(txns, HOUR_MICROS), velocity_features(txns)
    assert short.count() == long.count() == 300 and short.exceptAll(long).isEmpty()

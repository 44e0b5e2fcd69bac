"""Weekly drift windows have no last one and do not depend on the session's time zone."""

import datetime as dt

from pyspark.sql import functions as F

from cardwatch.plans.drift_jobs import label_weeks, utc_seconds


def test_windows_continue_in_utc(spark):
    seconds = [utc_seconds(dt.date(2026, 3, 10)), utc_seconds(dt.date(2026, 3, 15)), utc_seconds(dt.date(2026, 3, 22)) - 1,
               utc_seconds(dt.date(2026, 4, 5)), utc_seconds(dt.date(2027, 1, 3)) + 5]
    frame = spark.createDataFrame([(s,) for s in seconds], "s long").withColumn("ts", F.timestamp_seconds("s"))
    before = spark.conf.get("spark.sql.session.timeZone")
    want = ["baseline", "2026-03-15", "2026-03-15", "2026-04-05", "2027-01-03"]
    try:
        for zone in ("UTC", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            rows = frame.select("s", label_weeks(F.col("ts")).alias("w")).orderBy("s").collect()
            assert [r.w for r in rows] == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)

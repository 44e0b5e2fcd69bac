"""Compromised merchants and fraud rings, against SQL and on small made-up histories."""

import pytest

from cardwatch.operators import investigation
from cardwatch.plans import investigation_jobs, reference_sql as R
from tests.frames import assert_same_rows, duck


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_jobs_match_sql(spark, sf_dir, odd_dir, which):
    folder = sf_dir if which == "sf" else odd_dir
    for job, sql, key in ((investigation_jobs.compromised_merchants_job, R.COMPROMISED_MERCHANTS_SQL, "merchant_id"),
                          (investigation_jobs.fraud_rings_job, R.FRAUD_RINGS_SQL, "user_id")):
        assert_same_rows(job(spark, folder).toPandas(), duck(folder, sql), [key])


def test_only_later_fraud_elsewhere_counts(spark):
    rows = [("c", "M", 1, None), ("c", "N", 2, True), ("c", "N", 3, False), ("d", "M", 5, None), ("d", "M", 6, True),
            ("e", "N", 4, None), ("e", "M", 4, True)]
    txns = spark.createDataFrame(rows, "card_id string, merchant_id string, ts int, confirmed_fraud boolean")
    found = investigation.compromised_merchants(txns).orderBy("merchant_id").collect()
    assert [tuple(row) for row in found] == [("M", 2, 1, 50.0, 2.0), ("N", 2, 0, 0.0, 0.0)]
    honest = investigation.compromised_merchants(txns.where("ts = 1")).collect()
    assert [tuple(row) for row in honest] == [("M", 1, 0, 0.0, None)]
    assert investigation.compromised_merchants(txns.limit(0)).isEmpty()


def test_rings_chain_over_devices(spark):
    chain = [(f"u{i:02}", f"d{j}", 0.1, True) for i in range(30) for j in (i, i + 1)]
    rows = chain + [("x", "", 1.0, True), ("y", "", 2.0, True), ("z", "d1", 9.0, False), ("w", "D1", 9.0, None)]
    txns = spark.createDataFrame(rows, "user_id string, device_id string, amount double, confirmed_fraud boolean")
    found = {row.user_id: tuple(row)[1:] for row in investigation.fraud_rings(txns).collect()}
    assert found == {**{f"u{i:02}": ("u00", 30, 31, 60, 6.0) for i in range(30)}, "x": ("x", 1, 0, 1, 1.0), "y": ("y", 1, 0, 1, 2.0)}
    assert investigation.fraud_rings(txns.limit(0)).isEmpty()

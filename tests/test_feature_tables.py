"""Feature definitions and the offline and online feature tables."""

from cardwatch.plans import canary_jobs


def test_assigned_arms_cover_each_transaction_once(spark, sf_dir):
    arms = canary_jobs.canary_assign_job(spark, sf_dir)
    assert arms.count() == arms.select("transaction_id").distinct().count() > 0

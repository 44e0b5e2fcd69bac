"""Payload ingest, labels, device refresh, user state, probes and assembly against DuckDB SQL."""

import pytest

from cardwatch.plans import  label_jobs
from tests.frames import assert_same_rows


def test_labels_merged_in_batches_equal_one_merge(spark, sf_dir, tmp_path):
    from cardwatch.operators.labels import label_view
    one = label_jobs.run_merge_fraud_labels(spark, sf_dir, str(tmp_path / "one"))
    many = label_jobs.run_merge_fraud_labels(spark, sf_dir, str(tmp_path / "many"), batches=4)
    a = label_view(spark.read.parquet(one["labels"])).toPandas()
    b = label_view(spark.read.parquet(many["labels"])).toPandas()
    assert_same_rows(b, a, ["transaction_id"])
    orphans_one = spark.read.parquet(one["orphans"]).count()
    orphans_many = spark.read.parquet(many["orphans"]).count()
    assert orphans_one == orphans_many > 0


def test_replaying_a_label_batch_changes_nothing(spark, sf_dir, tmp_path):
    from cardwatch.operators.labels import label_view, merge_labels
    from cardwatch.sources.tables import read_table
    paths = label_jobs.run_merge_fraud_labels(spark, sf_dir, str(tmp_path / "t"))
    before = label_view(spark.read.parquet(paths["labels"])).toPandas()
    merge_labels(spark, paths["labels"], read_table(spark, sf_dir, "fraud_labels"))
    after = label_view(spark.read.parquet(paths["labels"])).toPandas()
    assert_same_rows(after, before, ["transaction_id"])

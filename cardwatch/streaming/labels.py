"""Arriving fraud verdicts upserted into the transaction label table, one upsert per micro-batch.

The merge keeps, per transaction, the verdict with the greatest
``labeled_at`` (then ``label_id``) and the set of label ids seen. It is
associative, commutative and idempotent, so labels arriving out of order, in
any split, or replayed after a restart give the table of a single batch merge:
an earlier-dated label arriving later never overrides a later-dated one.
Labels naming unknown transactions go to an orphan table, per epoch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cardwatch.operators.labels import create_label_table, label_view, merge_labels
from cardwatch.sources.schemas import FRAUD_LABELS
from cardwatch.streaming.epochs import EpochStore, committed_rows, path_exists, run_available, write_epoch


class LabelStream:
    def __init__(self, spark: SparkSession, out_dir: str, accepted: DataFrame):
        self.spark = spark
        self.store = EpochStore(spark, os.path.join(out_dir, "state"))
        self.paths = {"labels": os.path.join(out_dir, "labels"), "orphans": os.path.join(out_dir, "orphan_labels")}
        self.checkpoint = os.path.join(out_dir, "checkpoint")
        if not path_exists(spark, self.paths["labels"]):
            create_label_table(accepted, self.paths["labels"])

    def handle(self, batch: DataFrame, epoch: int) -> None:
        known = self.spark.read.parquet(self.paths["labels"]).select("transaction_id")
        write_epoch(batch.join(known, "transaction_id", "left_anti"), self.paths["orphans"], epoch)
        merge_labels(self.spark, self.paths["labels"], batch)
        self.store.commit(epoch)

    def run(self, landing_dir: str, max_files_per_trigger: int = 1) -> None:
        stream = (self.spark.readStream.schema(FRAUD_LABELS).option("maxFilesPerTrigger", max_files_per_trigger)
                  .parquet(landing_dir))
        run_available(stream, self.handle, self.checkpoint, "label_merge")

    def labels(self) -> DataFrame:
        return label_view(self.spark.read.parquet(self.paths["labels"]))

    def orphans(self) -> DataFrame:
        return committed_rows(self.spark, self.paths["orphans"], self.store)

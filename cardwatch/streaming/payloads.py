"""Continuous parsing of scoring-request bodies, with a quarantine of bad bodies.

Parsing is row-local, so each micro-batch is parsed on its own and written to
its epoch partitions of the accepted and quarantine tables; a replay after a
restart rewrites the same partitions, so every request is written once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cardwatch.sources.ingest import split_payloads, typed_payloads
from cardwatch.sources.schemas import TXN_PAYLOADS
from cardwatch.streaming.epochs import EpochStore, committed_rows, run_available, write_epoch


class PayloadStream:
    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark = spark
        self.store = EpochStore(spark, os.path.join(out_dir, "state"))
        self.paths = {n: os.path.join(out_dir, n) for n in ("accepted", "quarantine")}
        self.checkpoint = os.path.join(out_dir, "checkpoint")

    def handle(self, batch: DataFrame, epoch: int) -> None:
        typed = typed_payloads(batch).persist()  # both tables take their rows from one parse
        result = split_payloads(typed)
        write_epoch(result.accepted, self.paths["accepted"], epoch)
        write_epoch(result.rejected, self.paths["quarantine"], epoch)
        typed.unpersist()
        self.store.commit(epoch)

    def run(self, landing_dir: str, max_files_per_trigger: int = 1) -> None:
        stream = (self.spark.readStream.schema(TXN_PAYLOADS).option("maxFilesPerTrigger", max_files_per_trigger)
                  .parquet(landing_dir))
        run_available(stream, self.handle, self.checkpoint, "payload_ingest")

    def table(self, name: str) -> DataFrame:
        return committed_rows(self.spark, self.paths[name], self.store)

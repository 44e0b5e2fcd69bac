"""Micro-batch bookkeeping for ``foreachBatch`` streaming jobs.

Structured Streaming replays a micro-batch after a failure with the same
epoch id, so every write of a batch is keyed by that id:

* sink tables are partitioned by ``_epoch`` and each batch overwrites only its
  own partition (dynamic partition overwrite), so a replay replaces, never
  duplicates;
* keyed state lives in tables versioned per epoch; batch ``e`` reads the latest
  committed version before ``e`` and writes version ``e``, so a replay starts
  from the same state;
* a commit marker per epoch is written last.

All folders sit under a job folder on the shared file system, next to the
stream's checkpoint. File-system calls use Hadoop's ``FileSystem`` so they
work on any cluster store.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EPOCH_COL = "_epoch"
FINAL_EPOCH = 1 << 40


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return fs.exists(jpath)


def _touch(spark: SparkSession, path: str) -> None:
    fs, jpath = _fs(spark, path)
    fs.create(jpath, True).close()


def _children(spark: SparkSession, path: str) -> list[str]:
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(jpath)]


def write_epoch(df: DataFrame, path: str, epoch: int, partition_by: list[str] | None = None) -> None:
    """Replace the ``_epoch = epoch`` partitions of the sink table at ``path``.

    ``partition_by`` adds leading partition columns (for example an event
    hour), so readers can prune by them; a replay still replaces only the
    partitions of its own epoch.
    """
    (df.withColumn(EPOCH_COL, F.lit(epoch).cast("long")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*(partition_by or []), EPOCH_COL).parquet(path))


class EpochStore:
    """Versioned state tables and commit markers of one streaming job."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _commit_dir(self) -> str:
        return os.path.join(self.root, "_commits")

    def committed(self) -> list[int]:
        return sorted(int(n) for n in _children(self.spark, self._commit_dir()) if n.isdigit())

    def latest_before(self, epoch: int) -> int | None:
        done = [e for e in self.committed() if e < epoch]
        return done[-1] if done else None

    def state_path(self, name: str, epoch: int) -> str:
        return os.path.join(self.root, "state", name, f"epoch={epoch}")

    def read(self, name: str, epoch: int | None) -> DataFrame | None:
        """State table ``name`` as of ``epoch`` (None when there is none)."""
        if epoch is None:
            return None
        path = self.state_path(name, epoch)
        return self.spark.read.parquet(path) if path_exists(self.spark, path) else None

    def write(self, name: str, epoch: int, df: DataFrame) -> None:
        """Write version ``epoch``; only a retry of the same micro-batch replaces it."""
        df.write.mode("overwrite").parquet(self.state_path(name, epoch))

    def commit(self, epoch: int) -> None:
        _touch(self.spark, os.path.join(self._commit_dir(), str(epoch)))

    def is_finished(self) -> bool:
        return FINAL_EPOCH in self.committed()


def committed_rows(spark: SparkSession, path: str, store: EpochStore) -> DataFrame:
    """Rows of a sink table written by committed epochs only."""
    done = store.committed()
    return spark.read.parquet(path).filter(F.col(EPOCH_COL).isin(done)).drop(EPOCH_COL)


def run_available(stream: DataFrame, handler, checkpoint: str, name: str) -> None:
    """Process everything available now in micro-batches, then stop (restartable from ``checkpoint``)."""
    # A unique name, so jobs of the same kind can run side by side in one session.
    query = (stream.writeStream.queryName(f"{name}_{uuid.uuid4().hex[:8]}").foreachBatch(handler)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()

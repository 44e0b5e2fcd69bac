"""Late fraud verdicts merged into a per-transaction label table.

The table holds, per accepted transaction, the effective verdict (greatest
``labeled_at``, ties by greatest ``label_id``) and the set of label ids seen.
Merging is a union of id sets and a ``greatest`` of verdict structs, so it is
associative, commutative and idempotent: batches in any order, split in any
way or replayed after a restart give the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.sources.sinks import BUCKET_COL, upsert_buckets, with_bucket, write_table

LABEL_BUCKETS = 16
_VERDICT = "_verdict"


def label_updates(labels: DataFrame) -> DataFrame:
    """Per transaction: best verdict struct and the label ids of a batch."""
    return labels.groupBy("transaction_id").agg(
        F.max(F.struct("labeled_at", "label_id", "is_fraud", "source")).alias(_VERDICT),
        F.array_sort(F.collect_set("label_id")).alias("label_ids"))


def empty_label_state(accepted: DataFrame) -> DataFrame:
    verdict_type = "struct<labeled_at:timestamp,label_id:bigint,is_fraud:boolean,source:string>"
    return accepted.select("transaction_id", F.lit(None).cast(verdict_type).alias(_VERDICT),
                           F.array().cast("array<bigint>").alias("label_ids"))


def create_label_table(accepted: DataFrame, path: str, buckets: int = LABEL_BUCKETS) -> None:
    """One unlabelled row per accepted transaction, bucketed by transaction_id."""
    write_table(with_bucket(empty_label_state(accepted), "transaction_id", buckets), path, [BUCKET_COL])


def combine_label_states(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Fold verdict updates into current rows; transactions absent from ``current`` are not added."""
    u = updates.select("transaction_id", BUCKET_COL, F.col(_VERDICT).alias("_u_v"), F.col("label_ids").alias("_u_ids"))
    j = current.join(u, ["transaction_id", BUCKET_COL], "left")
    return j.select(
        "transaction_id",
        F.greatest(F.col(_VERDICT), F.col("_u_v")).alias(_VERDICT),
        F.array_sort(F.array_union(F.col("label_ids"), F.coalesce(F.col("_u_ids"), F.array().cast("array<bigint>"))))
        .alias("label_ids"),
        BUCKET_COL)


def merge_labels(spark: SparkSession, path: str, labels: DataFrame, orphan_path: str | None = None,
                 buckets: int = LABEL_BUCKETS) -> None:
    """Upsert a batch of labels into the label table at ``path``.

    Labels naming transactions that are not in the table are appended to
    ``orphan_path`` (when given) and never become rows.
    """
    if orphan_path:
        known = spark.read.parquet(path).select("transaction_id")
        orphans = labels.join(known, "transaction_id", "left_anti")
        write_table(orphans, orphan_path, mode="append")
    upsert_buckets(spark, path, label_updates(labels), "transaction_id", buckets, combine_label_states)


def label_view(table: DataFrame) -> DataFrame:
    """Public columns of the label table."""
    return table.select(
        "transaction_id",
        F.col(f"{_VERDICT}.is_fraud").alias("confirmed_fraud"),
        F.col(f"{_VERDICT}.source").alias("label_source"),
        F.col(f"{_VERDICT}.labeled_at").alias("labeled_at"),
        F.size("label_ids").cast("long").alias("n_labels"))


def effective_labels(accepted: DataFrame, labels: DataFrame) -> DataFrame:
    """The merged label view computed in one pass (no table), for downstream joins."""
    state = combine_label_states(with_bucket(empty_label_state(accepted), "transaction_id", 1),
                                 with_bucket(label_updates(labels), "transaction_id", 1))
    return label_view(state)

"""Labelled rows for training the text classifiers: bounded samples, and the fold that is kept out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether the CRC-32 of a doc_id, written as text, leaves `fold` when divided by `folds`; null is not."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def bounded_sample(rows: DataFrame, most: int, *columns: str) -> DataFrame:
    """At most `most` distinct rows of the given columns, chosen by the hash of doc_id: the same at every run."""
    return (rows.where("doc_id is not null").select("doc_id", *columns).distinct()
            .orderBy(F.xxhash64("doc_id"), "doc_id", *columns).limit(most))


def sampled_texts(docs: DataFrame, sample: DataFrame) -> DataFrame:
    """Texts of the sampled documents with the columns of the sample, which is small enough to broadcast."""
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(sample), "doc_id")

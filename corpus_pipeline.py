"""From raw documents to packed training sequences: filter, remove duplicates and benchmark passages, pack.

Each stage takes the session, the documents its predecessor kept and the data folder, and returns a DataFrame that is
written before the next stage reads it. All but the last return the columns of the documents they were given.
"""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.decontamination import contamination
from cardwatch.llm.near_duplicates import near_duplicates
from cardwatch.llm.packing import Packing, pack_documents
from cardwatch.llm.passages import remove_repeated_passages
from cardwatch.llm.quality import train_quality, with_quality
from cardwatch.llm.tokens import tokenizer_path
from cardwatch.session import run_folder
from cardwatch.sources.tables import read_table

#: Documents that are less likely than this to be good are dropped.
LEAST_QUALITY = 0.3
#: Documents that Spark hands to Python at once. Long texts in larger batches take much of an executor's memory.
BATCH_DOCUMENTS, BATCH_SETTING = 1_000, "spark.sql.execution.arrow.maxRecordsPerBatch"
#: Parts of texts whose tokens each task keeps while it packs.
KEPT_PARTS = 100_000


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def with_any_columns(stage: Stage) -> Stage:
    """A stage that returns the documents' columns, whatever their names: it only sees doc_id and text by name."""
    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        names = [name if name in ("doc_id", "text") else f"column_{i}" for i, name in enumerate(docs.columns)]
        return stage(spark, docs.toDF(*names), data_dir).toDF(*docs.columns)

    return run


@with_any_columns
def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    model = train_quality(docs, read_table(spark, data_dir, "labels"))
    return with_quality(docs, model).where(F.col("score") >= LEAST_QUALITY).select(docs.columns)


@with_any_columns
def keep_one_of_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document of the smallest doc_id of each group of near duplicates; those without a doc_id come last.

    Texts of the same doc_id, or of none, are documents of their own. Of rows that repeat both, the
    one whose other columns come first in order is kept.
    """
    row_key = F.xxhash64(docs["doc_id"], docs["text"])
    groups = near_duplicates(docs.select(row_key.alias("doc_id"), "text")).withColumnRenamed("doc_id", "row_key")
    rows = (groups.groupBy("row_key").agg(F.min("component_id").alias("component"), F.count("*").alias("copies"))
            .join(docs.select(row_key.alias("row_key"), "doc_id").distinct(), "row_key").checkpoint())
    first = (rows.groupBy("component").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).alias("first"),
                                           F.count("*").alias("members"))
             .where("members > 1").select("component", F.col("first.row_key").alias("kept")))
    dropped = rows.join(first, "component").where("row_key != kept").select("row_key")
    repeated = rows.where("copies > 1").select("row_key")
    if repeated.isEmpty():
        return docs.join(dropped, row_key == dropped["row_key"], "left_anti")
    once = docs.join(repeated.join(dropped, "row_key", "left_anti").toDF("again"), row_key == F.col("again"), "left_semi")
    others = dropped.union(repeated).distinct().toDF("other")
    return docs.join(others, row_key == F.col("other"), "left_anti").union(
        once.groupBy("doc_id", "text").agg(F.min(F.struct(*docs.columns)).alias("row")).select("row.*"))


@with_any_columns
def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that earlier ones have; those of which nothing is left are dropped."""
    return remove_repeated_passages(docs).where("n_removed = 0 or trim(text) != ''").select(docs.columns)


@with_any_columns
def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that share no window of ten words with a benchmark item."""
    leaked = (contamination(docs, read_table(spark, data_dir, "benchmark")).where("contaminated")
              .select(F.col("doc_id").alias("leaked_id"), F.col("version").alias("leaked_version")).distinct())
    same = docs["doc_id"].eqNullSafe(leaked["leaked_id"]) & (F.xxhash64(docs["text"]) == leaked["leaked_version"])
    return docs.join(leaked, same, "left_anti")


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Training sequences of 2,048 tokens, one row for each piece of a document."""
    return pack_documents(docs, tokenizer_path("word_bpe_49k.json"), 1, Packing(kept_parts=KEPT_PARTS, keep_encoder=False))


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_group),
    ("repeated passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; their results go to a new folder of this run."""
    docs, folder = read_table(spark, data_dir, "documents"), run_folder(spark, "corpus")
    before = spark.conf.get(BATCH_SETTING)
    spark.conf.set(BATCH_SETTING, BATCH_DOCUMENTS)
    try:
        for number, (name, stage) in enumerate(STAGES):
            path = f"{folder}/{number}-{name.replace(' ', '-')}"
            stage(spark, docs, data_dir).write.parquet(path)
            docs = spark.read.parquet(path)
    finally:
        spark.conf.set(BATCH_SETTING, before)
    return docs

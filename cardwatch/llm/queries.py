"""The corpus operators applied to the tables of a data folder, with the parameters used in production.

Each function takes the session and a folder that holds `documents.parquet` and, where named, `benchmark.parquet`
or `labels.parquet`, and returns one row for each document or piece of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.decontamination import contamination
from cardwatch.llm.fingerprints import fingerprints_with_edits
from cardwatch.llm.labelled import held_out
from cardwatch.llm.licenses import scan_licenses
from cardwatch.llm.near_duplicates import Likeness, near_duplicates
from cardwatch.llm.packing import pack_documents
from cardwatch.llm.passages import remove_repeated_passages
from cardwatch.llm.quality import train_quality, with_quality
from cardwatch.llm.spelling import spelling_groups, word_counts
from cardwatch.llm.substrings import remove_repeated_strings
from cardwatch.llm.token_counts import count_tokens
from cardwatch.llm.token_files import read_token_files, write_token_files
from cardwatch.llm.tokens import tokenizer_path
from cardwatch.llm.toxicity import train_toxicity, with_toxicity
from cardwatch.llm.whitening import fit_whitening, identity_error, whiten
from cardwatch.session import checkpoint_root, run_folder
from cardwatch.sources.tables import read_table

#: Tokens of a context window.
TOKEN_LIMIT = 4096
#: Scores from here on are predicted as 1.
THRESHOLD = 0.3


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """SpotSigs fingerprints, with their likeness to an edited copy and to the next document."""
    return fingerprints_with_edits(read_table(spark, data_dir, "documents"))


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ids of all documents to token files and list what these hold: places, sizes and checksums."""
    folder = run_folder(spark, "token-files")
    write_token_files(read_table(spark, data_dir, "documents"), folder, tokenizer_path("byte_bpe_50k.json"), end_id=2)
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens, with a checksum of the ids of each piece."""
    pieces = pack_documents(read_table(spark, data_dir, "documents"), tokenizer_path("word_bpe_49k.json"), end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each document, and whether they exceed a context window."""
    counts = count_tokens(read_table(spark, data_dir, "documents"), tokenizer_path("piece_bpe_32k.model"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, their texts without the passages that earlier documents have."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document occurs in benchmark items, in windows of 10 words, exactly or nearly."""
    found = contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), slack=2)
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"), "contaminated",
                        "n_near")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document by a model learned from three quarters of the labels."""
    checkpoint_root(spark)
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    return _scores(with_toxicity(docs, train_toxicity(docs, labels.where(~held_out(F.col("doc_id"), 4, 2)))), 4, 2)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices of each document."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of each document by a model learned from four fifths of the labels."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    return _scores(with_quality(docs, train_quality(docs, labels.where(~held_out(F.col("doc_id"), 5, 0)))), 5, 0)


def _scores(scored: DataFrame, folds: int, fold: int) -> DataFrame:
    return scored.select("doc_id", held_out(F.col("doc_id"), folds, fold).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles, directly or through others."""
    return near_duplicates(read_table(spark, data_dir, "documents"), Likeness(words=3, percent=90))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 32 whitened components of each embedding, with what the components explain and how exact they are."""
    vectors = read_table(spark, data_dir, "embeddings")
    whitening = fit_whitening(vectors, components=32)
    if whitening is None or not len(whitening.variances):
        return vectors.where("false").selectExpr(
            "vec_id", "1 as component", "0L as n", "0L as deviation", "0D as whitened", "0D as explained", "0D as identity_error")
    explained = F.array(*[F.lit(share) for share in whitening.explained])
    return (whiten(vectors, whitening).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(whitening.n).cast("long").alias("n"),
                    "deviation", "whitened", explained[F.col("place")].alias("explained"),
                    F.lit(identity_error(vectors, whitening)).alias("identity_error")))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of at least 5 letters that occur 3 times or more, grouped by spelling, with planted misspellings."""
    counts = word_counts(read_table(spark, data_dir, "documents"), typo_one_in=97)
    return spelling_groups(counts.where((F.length("word") >= 5) & (F.col("n") >= 3)))


def documents_without_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the strings of 50 bytes that earlier documents have."""
    kept = remove_repeated_strings(read_table(spark, data_dir, "documents"), length=50)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

"""Token files: the ids of a corpus, compressed document by document with one shared dictionary.

Short documents compress badly alone and can't be read alone when compressed together. Here each document is a
zstandard frame of its own, but all frames share a dictionary trained on id arrays of the corpus, so that both
hold: good ratios and access to any single document. A folder of token files has three Parquet tables:

* `dictionary`: one row with the dictionary, its SHA-256 and the bytes of an id;
* `blocks`: frames of consecutive documents joined to about a megabyte, with the index of each document (its id,
  place and size in the block, and number of tokens) and the hash of the dictionary that reads them;
* `parts`: for each written part, the number of ids in the parts before it.

Parts, blocks and frames follow ascending doc_id; null ids come first, and rows that repeat an id stand side by
side. The dictionary only affects the size of the files, and is trained on a bounded sample.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwatch.llm.tokens import word_encoder

#: Documents whose ids train the dictionary, the longest of them, and the size of the dictionary.
SAMPLE_DOCUMENTS, SAMPLE_CHARS, DICTIONARY_BYTES = 600, 20_000, 64_000
BLOCK_BYTES = 1_000_000
#: Bytes of ids that one batch of read documents holds, about.
BATCH_BYTES = 8_000_000

ENTRY = pa.struct([("doc_id", pa.int64()), ("position", pa.int64()), ("size", pa.int64()), ("n_tokens", pa.int64())])
BLOCK_ARROW = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("first_doc", pa.int64()),
                         ("last_doc", pa.int64()), ("start_in_part", pa.int64()), ("n_tokens", pa.int64()),
                         ("dictionary_sha256", pa.string()), ("frames", pa.binary()), ("documents", pa.list_(ENTRY))])
BLOCK_SCHEMA = ("part int, block int, first_doc long, last_doc long, start_in_part long, n_tokens long, "
                "dictionary_sha256 string, frames binary, "
                "documents array<struct<doc_id: long, position: long, size: long, n_tokens: long>>")
DOCUMENT_ARROW = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()),
                            ("ids", pa.binary())])


def train_dictionary(docs: DataFrame, vocabulary: str, end_id: int, id_type: str) -> bytes:
    """A zstandard dictionary from the id arrays of a bounded sample of documents.

    Too few documents for training give the ids themselves as dictionary, none at all a blank one.
    """
    sample = (docs.where(F.length("text").between(1, SAMPLE_CHARS)).select("text")
              .orderBy(F.xxhash64("text"), "text").limit(SAMPLE_DOCUMENTS))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [stored(word_encoder(vocabulary).encode(text), end_id, id_type) for text in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.binary())], ["ids"])

    samples = [bytes(row.ids) for row in sample.mapInArrow(encoded, "ids binary").collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:DICTIONARY_BYTES].ljust(8, b"\0")


def stored(ids: bytes, end_id: int, id_type: str) -> bytes:
    """Ids with the end id in the type that the files hold."""
    return np.append(np.frombuffer(ids, "<u4"), np.uint32(end_id)).astype(id_type).tobytes()


def write_token_files(docs: DataFrame, folder: str, vocabulary: str, end_id: int) -> None:
    """Write the ids of every text of `docs` (doc_id, text), each followed by `end_id`, to a new folder.

    A null text is empty, so its document has the end id alone. Other columns are ignored.
    """
    spark, docs = docs.sparkSession, docs.select("doc_id", "text")
    size = word_encoder(vocabulary).vocabulary_size()
    id_type = "<u2" if max(size - 1, end_id) < 1 << 16 else "<u4"
    dictionary = train_dictionary(docs, vocabulary, end_id, id_type)
    digest = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(digest, id_type, bytearray(dictionary))],
                          "sha256 string, id_type string, dictionary binary").write.parquet(f"{folder}/dictionary")
    shared = spark.sparkContext.broadcast(dictionary)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(vocabulary)
        compressor = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(shared.value))
        part, block, before, frames, entries, position = TaskContext.get().partitionId(), 0, 0, [], [], 0

        def closed() -> pa.RecordBatch:
            row = [part, block, entries[0]["doc_id"], entries[-1]["doc_id"], before,
                   sum(e["n_tokens"] for e in entries), digest, b"".join(frames), entries]
            return pa.RecordBatch.from_arrays([pa.array([x], f.type) for x, f in zip(row, BLOCK_ARROW, strict=True)],
                                              schema=BLOCK_ARROW)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = stored(encoder.encode(text.as_py()), end_id, id_type)
                frame = compressor.compress(ids)
                frames.append(frame)
                entries.append({"doc_id": doc_id, "position": position, "size": len(frame),
                                "n_tokens": len(ids) // np.dtype(id_type).itemsize})
                position += len(frame)
                if position >= BLOCK_BYTES:
                    yield closed()
                    before += sum(e["n_tokens"] for e in entries)
                    block, frames, entries, position = block + 1, [], [], 0
        if entries:
            yield closed()

    (docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(blocks, BLOCK_SCHEMA)
     .write.option("compression", "none").parquet(f"{folder}/blocks"))
    parts = spark.read.parquet(f"{folder}/blocks").groupBy("part").agg(F.sum("n_tokens").alias("n_tokens"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    (parts.select("part", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)).alias("part_start"))
     .write.parquet(f"{folder}/parts"))


@cache
def _decompressor(digest: str, dictionary: bytes) -> zstandard.ZstdDecompressor:
    return zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))


def read_token_files(spark: SparkSession, folder: str, doc_ids: list[int] | None = None) -> DataFrame:
    """Documents of a folder of token files: doc_id, start (ids of all documents before it), n_tokens and ids
    (little-endian unsigned 32-bit).

    With `doc_ids`, only blocks that can hold these documents are read, and only their frames decompressed.
    Blocks that another dictionary compressed are refused.
    """
    saved = spark.read.parquet(f"{folder}/dictionary").first()
    digest, id_type, dictionary = saved.sha256, saved.id_type, spark.sparkContext.broadcast(bytes(saved.dictionary))
    blocks = spark.read.parquet(f"{folder}/blocks")
    wanted = None if doc_ids is None else frozenset(doc_ids)
    if wanted is not None:
        overlap = F.lit(False)
        for doc_id in wanted:
            overlap |= (F.coalesce("first_doc", F.lit(doc_id)) <= doc_id) & (F.col("last_doc") >= doc_id)
        blocks = blocks.where(overlap)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in range(batch.num_rows):
                start, used, frames, entries = (batch.column(i)[block].as_py() for i in range(4))
                if used != digest:
                    raise ValueError(f"a block needs dictionary {used}, the folder has {digest}")
                rows, held = [], 0
                for entry in entries:
                    if wanted is None or entry["doc_id"] in wanted:
                        frame = frames[entry["position"]:entry["position"] + entry["size"]]
                        ids = np.frombuffer(_decompressor(digest, dictionary.value).decompress(frame), id_type)
                        rows.append((entry["doc_id"], start, entry["n_tokens"], ids.astype("<u4").tobytes()))
                        held += 4 * len(ids)
                    start += entry["n_tokens"]
                    if held >= BATCH_BYTES:
                        yield _rows(rows)
                        rows, held = [], 0
                yield _rows(rows)

    # one row for each written part: as small as the list of files
    located = blocks.join(F.broadcast(spark.read.parquet(f"{folder}/parts")), "part")
    return (located.select((F.col("part_start") + F.col("start_in_part")).alias("start"), "dictionary_sha256", "frames",
                           "documents")
            .mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary"))


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [()] * len(DOCUMENT_ARROW)
    return pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(columns, DOCUMENT_ARROW, strict=True)],
                                      schema=DOCUMENT_ARROW)

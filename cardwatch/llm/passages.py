"""Passages that repeat across documents, found by content-defined chunks and removed after their first document.

A text is cut where its own words say so: at word starts whose gear rolling hash, taken over the 16 bytes before
them, is the smallest among the neighbouring word starts. Text inserted or lost elsewhere moves no cut, so equal
passages have equal chunks except at their two ends. Chunks are compared by 64-bit digests. A document loses the
chunks that an earlier document, or its own earlier text, also has, where enough of them stand in a row
to make a passage; single common phrases and lines stay.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.hashing import BYTE_VALUES, SPACED, span_hashes, spans
from cardwatch.llm.sorted_groups import pair_batch, shared_keys
from cardwatch.session import checkpoint_root

CLEAN_SCHEMA = "text string, n_words long, n_removed long, removed array<struct<start: long, length: long>>"
SPAN = pa.struct([("start", pa.int64()), ("length", pa.int64())])


@dataclass(frozen=True)
class Chunking:
    """A cut is the smallest hash of `reach` words on either side; chunks have at most `longest` words.

    A passage is a row of repeated chunks of at least `passage` words. As the chunks at its ends also hold other
    text, that finds all repeats of about twice as many words.
    """

    reach: int = 3
    longest: int = 64
    passage: int = 20


def rolling_hashes(data: np.ndarray) -> np.ndarray:
    """Gear hash of the 16 bytes up to each byte: older bytes have been shifted out."""
    value = BYTE_VALUES.astype(np.uint16)[data]
    for step in (1, 2, 4, 8):
        value[step:] += value[:-step] << np.uint16(step)
    return value


def chunk_starts(data: np.ndarray, starts: np.ndarray, chunking: Chunking) -> np.ndarray:
    """Numbers of the words that begin a chunk, for words that start at the given bytes."""
    words, reach = len(starts), chunking.reach
    hashes = np.full(words + 2 * reach, 1 << 16, np.int64)
    hashes[reach + 1:reach + words] = rolling_hashes(data)[starts[1:] - 1]
    own = hashes[reach:reach + words]
    cut = np.ones(words, bool)
    for away in range(1, reach + 1):
        cut &= own < hashes[reach - away:reach - away + words]
        cut &= own <= hashes[reach + away:reach + away + words]
    cut[:1] = True
    first = np.flatnonzero(cut)
    lengths = np.diff(np.r_[first, words])
    if lengths.size and lengths.max() > chunking.longest:
        first = np.concatenate([np.arange(a, a + n, chunking.longest) for a, n in zip(first, lengths, strict=True)])
    return first


def chunks(text: str | None, chunking: Chunking) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Digest, first byte, byte after the last word, and number of words of each chunk."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    starts, ends = spans(data, SPACED)
    first = chunk_starts(data, starts, chunking)
    last = np.r_[first[1:], len(starts)][:len(first)]
    return span_hashes(data, starts[first], ends[last - 1]), starts[first], ends[last - 1], last - first


def chunk_digests(docs: DataFrame, chunking: Chunking) -> DataFrame:
    """Rows (key, member, version): the digests of the distinct chunks of each document with its place."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, members, versions, held = [], [], [], 0
            for doc_id, version, text in zip(*(batch.column(i).to_pylist() for i in (0, 1)), batch.column(2), strict=True):
                keys.append(np.unique(chunks(text.as_py(), chunking)[0]))
                members.append(np.full(len(keys[-1]), doc_id, np.int64))
                versions.append(np.full(len(keys[-1]), version, np.int64))
                held += len(keys[-1])
                if held >= 200_000:
                    yield pair_batch(keys, members, version=versions)
                    keys, members, versions, held = [], [], [], 0
            if keys:
                yield pair_batch(keys, members, version=versions)

    return docs.select(*_place(), "text").mapInArrow(run, "key long, member long, version long")


def _place() -> list[Column]:
    """What says which document comes first: the doc_id, null last, and then a hash of the text."""
    return [F.coalesce("doc_id", F.lit((1 << 63) - 1)), F.xxhash64("text")]


def without_repeats(text: str | None, known: np.ndarray, chunking: Chunking) -> tuple:
    """The text without its repeated passages, its words, the words removed, and the places removed from it.

    `known` has the digests of chunks that earlier documents have. Places count characters of the given text.
    """
    digests, begin, end, words = chunks(text, chunking)
    repeated = np.ones(len(digests), bool)
    repeated[np.unique(digests, return_index=True)[1]] = False
    repeated |= np.isin(digests, known)
    turns = np.flatnonzero(np.diff(np.r_[False, repeated, False]))
    rows = [(a, b) for a, b in zip(turns[::2], turns[1::2], strict=True) if words[a:b].sum() >= chunking.passage]
    if not rows:
        return text, int(words.sum()), 0, []
    raw, kept, at, places, chars = text.encode(), [], 0, [], 0
    for a, b in rows:
        stop = int(begin[b]) if b < len(begin) else len(raw)
        before, gone = raw[at:begin[a]].decode(), raw[begin[a]:stop].decode()
        kept.append(before)
        places.append({"start": chars + len(before), "length": len(gone)})
        chars, at = chars + len(before) + len(gone), stop
    kept.append(raw[at:].decode())
    return "".join(kept), int(words.sum()), int(sum(words[a:b].sum() for a, b in rows)), places


def remove_repeated_passages(docs: DataFrame, chunking: Chunking = Chunking()) -> DataFrame:
    """The rows of `docs` (doc_id, text and any others) with repeated passages cut out of `text`.

    Adds n_words (of the whole text), n_removed (words) and removed (places of the passages in the whole text);
    columns of these names are replaced. The document of the smallest doc_id keeps a passage; null comes last.
    Texts of the same doc_id, or of none, are documents of their own, in the order of a hash. Rows that repeat both
    count as one document. Null texts stay null.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.drop("n_words", "n_removed", "removed")
    later = (shared_keys(chunk_digests(docs, chunking)).where("not leads")
             .groupBy("member", "version").agg(F.collect_list("key").alias("known")))
    others = [name for name in docs.columns if name != "text"]
    doc_id, version = _place()
    joined = docs.join(later, (doc_id == later["member"]) & (version == later["version"]), "left").select(
        F.struct(*[docs[name] for name in others]).alias("others"), "text", "known")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, known in zip(batch.column(1), batch.column(2), strict=True):
                known = known.values.to_numpy().view(np.uint64) if known.is_valid else np.empty(0, np.uint64)
                rows.append(without_repeats(text.as_py(), known, chunking))
            texts, words, gone, places = zip(*rows, strict=True) if rows else ((),) * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(texts, pa.string()), pa.array(words, pa.int64()), pa.array(gone, pa.int64()),
                 pa.array(places, pa.list_(SPAN))], ["others", "text", "n_words", "n_removed", "removed"])

    schema = joined.select("others").schema
    for field in spark_fields(CLEAN_SCHEMA):
        schema = schema.add(field)
    cleaned = joined.mapInArrow(run, schema)
    return cleaned.select(*[F.col("text") if name == "text" else F.col("others")[name].alias(name)
                            for name in docs.columns], "n_words", "n_removed", "removed")


def spark_fields(ddl: str) -> list:
    from pyspark.sql.types import StructType

    return StructType.fromDDL(ddl).fields

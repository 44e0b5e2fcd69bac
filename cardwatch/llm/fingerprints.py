"""SpotSigs fingerprints: which content words follow the common words of a text.

Common words ("the", "of") stand between content words in prose everywhere, so each is an anchor, and its signature
is the anchor with the chain of the next content words. Menus, numbers and markup around an article carry few
anchors and hardly change the set. Stretches without any common word (tables, names, other languages) get anchors
by their words' hashes instead. About two dozen single words are signatures too, chosen by their hashes from the whole
text, so that a text with few anchors or none has a fingerprint as well.

A signature that repeats counts as often as it occurs, so repetitive texts keep their weight. A fingerprint is the
sorted set of 32-bit signatures, written as text after the number of its length partition.
Sets whose sizes differ so much that they can't be alike are told apart by size, without comparing signatures.
"""

from __future__ import annotations

import base64
import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import QuantileDiscretizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.llm.hashing import LETTERS, mix, word_hashes

#: The most common words of English, German, French and Spanish.
COMMON_WORDS = """
a an and are as at be by for from had has have he in is it not of on or that the this to was were which with
als auf aus das dem den der des die ein eine er es für im ist mit nicht sich sie und von war zu
au aux avec ce dans du elle en est et il la le les ne pas plus pour que qui se sur un une
con de del el las lo los no o para por su una y
"""
COMMON = np.unique(word_hashes(COMMON_WORDS, LETTERS))


@dataclass(frozen=True)
class Spots:
    """`chain` content words follow an anchor. After `gap` words without a common one, one word in `one_in` is an
    anchor by its hash. About `single` words of a text, or all if it has no more, are signatures on their own. Two sets count as wholly
    different when their likeness is below `least`."""

    chain: int = 2
    gap: int = 8
    one_in: int = 3
    single: int = 24
    least: float = 0.05


def numbered(values: np.ndarray) -> np.ndarray:
    """Hashes of values, each mixed with how often the same value came before."""
    values = np.sort(values)
    place = np.arange(len(values))
    again = place - np.maximum.accumulate(np.where(np.r_[True, values[1:] != values[:-1]], place, 0))
    return mix(values + again.astype(np.uint64))


def signatures(text: str | None, spots: Spots = Spots()) -> np.ndarray:
    """Sorted 32-bit signatures of a text. Only an empty or null text has none."""
    words = word_hashes(text, LETTERS)
    if not len(words):  # no letters or digits: the text itself is its one signature
        return np.frombuffer(hashlib.sha256(text.encode()).digest()[:4] if text else b"", "<u4")
    common = COMMON[np.minimum(np.searchsorted(COMMON, words), len(COMMON) - 1)] == words
    place = np.arange(len(words))
    since = place - np.maximum.accumulate(np.where(common, place, -spots.gap))
    anchors = np.flatnonzero(common | ((since >= spots.gap) & (words % np.uint64(spots.one_in) == 0)))
    content = np.flatnonzero(~common)
    first = np.searchsorted(content, anchors, "right")
    whole = first + spots.chain <= len(content)
    value = words[anchors[whole]]
    for i in range(spots.chain):
        value = mix(value * np.uint64(31) + words[content[first[whole] + i]])
    single = numbered(words)
    single = single[(single >> np.uint64(40)) * np.uint64(len(words)) <= np.uint64(spots.single << 24)]
    found = np.concatenate([numbered(value), mix(single)]) if len(value) else mix(single)
    return np.unique((found >> np.uint64(32)).astype("<u4"))


def partition(size: int, spots: Spots = Spots()) -> int:
    """Length partition of a set: sets two partitions apart differ in size by more than `least` allows."""
    return math.floor(math.log(size, 1 / spots.least)) + 1 if size else 0


def written(found: np.ndarray, spots: Spots = Spots()) -> str:
    """A set of signatures as text."""
    return f"{partition(len(found), spots)}:{base64.b64encode(found.tobytes()).decode()}"


def likeness(one: np.ndarray, other: np.ndarray, spots: Spots = Spots()) -> float:
    """Jaccard similarity of two sorted sets; 0 without a comparison if their sizes rule out `least`.

    Two empty sets are alike.
    """
    small, large = sorted((len(one), len(other)))
    if not large:
        return 1.0
    if abs(partition(small, spots) - partition(large, spots)) > 1 or small < spots.least * large:
        return 0.0
    both = len(np.intersect1d(one, other, assume_unique=True))
    return both / (small + large - both)


def in_order_with_next(docs: DataFrame, slices: int) -> DataFrame:
    """Documents dealt out in slices of ascending doc_id; each slice also has the first document of the next one.

    Returns (slice, last, doc_id, extra, text) sorted within partitions: `extra` marks a document that only follows
    here, and `last` puts the first of all documents after the end. Null ids come last.
    """
    placed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.col("doc_id").cast("double").alias("place"))
    ids = placed.select("place").where("place is not null")
    if ids.isEmpty():
        sliced = placed.withColumn("slice", F.lit(0.0))
    else:
        bounds = QuantileDiscretizer(numBuckets=max(2, slices), inputCol="place", outputCol="slice",
                                     handleInvalid="keep", relativeError=min(0.1, 0.25 / max(2, slices))).fit(ids)
        sliced = bounds.transform(placed).withColumn("slice", F.coalesce("slice", F.lit(math.inf)))
    # one row for each slice
    order = Window.orderBy("slice")
    first = sliced.groupBy("slice").agg(F.min("doc_id").alias("first_id"))
    follows = first.select(F.col("first_id"), F.lag("slice").over(order).alias("before"),
                           F.max("slice").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
                           .alias("end"))
    copies = (sliced.join(F.broadcast(follows), F.col("doc_id").eqNullSafe(F.col("first_id")))
              .select(F.coalesce("before", "end").alias("slice"), F.col("before").isNull().alias("last"), "doc_id",
                      F.lit(True).alias("extra"), "text"))
    own = sliced.select("slice", F.lit(False).alias("last"), "doc_id", F.lit(False).alias("extra"), "text")
    return own.union(copies).repartition("slice").sortWithinPartitions(
        "slice", "last", F.asc_nulls_last("doc_id"), "extra", "text")


FINGERPRINT_FIELDS = [("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()),
                      ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()),
                      ("near_next", pa.float64())]


def fingerprints_with_edits(docs: DataFrame, slices: int | None = None, spots: Spots = Spots()) -> DataFrame:
    """Fingerprint each document (doc_id, text), an edited version of it, and how alike they and its successor are.

    The edited version has its last quarter replaced by the beginning of the document with the next doc_id; the
    last document is followed by the first. This measures on any corpus how well fingerprints keep edited copies
    together and other texts apart. Null texts are empty. Rows that repeat a doc_id follow each other by text.
    """
    slices = slices or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, rows = None, []
        for batch in batches:
            columns = [batch.column(i).to_pylist() for i in (0, 2, 3)]
            for place, doc_id, extra, text in zip(*columns, batch.column(4), strict=True):
                text = text.as_py()
                found = signatures(text, spots)
                if before and before[0] == place:
                    _, old_id, old_text, old_found = before
                    cut = len(old_text) // 4
                    edited = old_text[:len(old_text) - cut] + text[:cut]
                    edited_found = signatures(edited, spots)
                    rows.append((old_id, len(old_text), hashlib.sha256(edited.encode()).hexdigest(),
                                 written(old_found, spots), written(edited_found, spots),
                                 likeness(old_found, edited_found, spots), likeness(old_found, found, spots)))
                before = None if extra else (place, doc_id, text, found)
                if len(rows) >= 1000:
                    yield fingerprint_batch(rows)
                    rows = []
        yield fingerprint_batch(rows)

    def fingerprint_batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows, strict=True)) or [()] * len(FINGERPRINT_FIELDS)
        return pa.RecordBatch.from_arrays([pa.array(x, t) for x, (_, t) in zip(columns, FINGERPRINT_FIELDS, strict=True)],
                                          [name for name, _ in FINGERPRINT_FIELDS])

    return in_order_with_next(docs.select("doc_id", "text"), slices).mapInArrow(
        run, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
             "near_edited double, near_next double")

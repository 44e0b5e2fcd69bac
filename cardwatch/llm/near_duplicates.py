"""Near-duplicate documents: an exact Jaccard join on word shingles through parity sketches.

Two sets that are alike enough differ in few elements: for sizes a and b, |A - B| + |B - A| is at most
a (100 - p) / p when p is the least percentage of common elements. A parity sketch has several times as many blocks;
each element XORs its hash into the block that the hash names. An element that only one set has changes one block, so
the number of blocks in which two sketches differ never exceeds the symmetric difference, and all other blocks of two
linked sets are equal. Sets are joined on single equal blocks, within levels of size that fix the number of blocks, and
the pairs that meet are verified on their full sets. No link is lost:

* in any order of blocks that is the same for all sets, one of the first blocks is equal, when a set gives one more of
  them than there can be differences. Sets give their rarest blocks, so that a passage which many documents share does
  not bring all of these together;
* sets that share a block are first compared with one of them only, the one that shares most blocks with others,
  which connects large groups of near copies without all their pairs;
* sets of one block that are still in different components after that meet pair by pair.

Before any two sets are compared in full, parity bits of theirs are, first 256 and then some for each element: each
element that only one set has changes one bit, so pairs that differ in more bits than linked sets can have different
elements are dropped.

Equal sets are one class from the start and appear once. Classes are named by 64-bit digests.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.functions.components import connected_components
from cardwatch.llm.hashing import mix, shingles
from cardwatch.llm.shuffle_files import free_shuffles
from cardwatch.llm.sorted_groups import pair_batch, shared_keys
from cardwatch.session import checkpoint_root

#: Classes whose sets are looked up by a broadcast of eight bytes for each; for more, all texts are shuffled.
BROADCAST_CLASSES = 5_000_000
#: Parity bits of a set, in 64-bit columns.
BIT_COLUMNS = [f"bits_{i}" for i in range(4)]
#: Blocks of a sketch for each one in which linked sets can differ.
ROOM = 4
#: Cells of the table that counts how common blocks are; different blocks can share one.
CELLS = 1 << 17
#: Classes that a task remembers to have sketched already, so that copies aren't shuffled.
REMEMBERED = 1_000_000


@dataclass(frozen=True)
class Level:
    """Sizes up to `most` share a number of blocks; `least` is the smallest size that can link to one of them."""

    number: int
    least: int
    most: int
    blocks: int


@dataclass(frozen=True)
class Likeness:
    """Documents link when `percent` of the shingles of `words` words that either has are common to both."""

    words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.words < 1 or not 50 <= self.percent <= 100:
            raise ValueError("words must be at least 1, and percent from 50 to 100")

    def differing(self, size: int) -> int:
        """How many elements a set of this size and one linked to it have that are not common to both, at most."""
        return size * (100 - self.percent) // self.percent

    @cached_property
    def levels(self) -> list[Level]:
        levels, low, growth = [], 1, max(2, 100 / self.percent + 0.01)
        while low < 1 << 40:
            high = max(low + 1, math.ceil(low * growth))
            least, most = -(-low * self.percent // 100), high - 1
            levels.append(Level(len(levels), least, most, ROOM * (self.differing(most) + 1)))
            low = high
        return levels

    def levels_of(self, size: int) -> list[Level]:
        """The level of a size, and the next one if a larger set there can still link to it."""
        own = next(i for i, level in enumerate(self.levels) if size <= level.most)
        return [level for level in self.levels[own:own + 2] if size >= level.least]


def set_digest(elements: np.ndarray) -> int | None:
    """Name of a set of hashes; None for the empty set, which links with nothing."""
    if not len(elements):
        return None
    return int(mix(np.array([np.bitwise_xor.reduce(mix(elements)) + np.uint64(len(elements))])).view(np.int64)[0])


def parity_bits(elements: np.ndarray) -> np.ndarray:
    """A bit for each of 256 hash values: whether an odd number of elements has it, packed into 64-bit integers.

    Each element that only one of two sets has changes one bit, so the bits differ in at most as many places.
    """
    counts = np.bincount((elements >> np.uint64(56)).astype(np.int64), minlength=64 * len(BIT_COLUMNS))
    return np.packbits((counts & 1).astype(bool)).view(np.int64)


def long_sketch(elements: np.ndarray) -> bytes:
    """Parity bits in proportion to the size of a set, one or two for each element, so that they never fill up."""
    bits = max(64, 1 << (len(elements) - 1).bit_length()) if len(elements) else 64
    counts = np.bincount((elements & np.uint64(bits - 1)).astype(np.int64), minlength=bits)
    return np.packbits((counts & 1).astype(bool), bitorder="little").tobytes()


def differing_bits(one: bytes, other: bytes) -> int:
    """In how many places two long sketches differ, the longer one folded to the length of the shorter."""
    short, long = sorted((np.frombuffer(one, np.uint64), np.frombuffer(other, np.uint64)), key=len)
    return int(np.bitwise_count(np.bitwise_xor.reduce(long.reshape(-1, len(short))) ^ short).sum())


def level_keys(elements: np.ndarray, level: Level) -> tuple[np.ndarray, np.ndarray]:
    """One key for each block of a set's parity sketch, and whether the block has elements; equal blocks have equal keys."""
    blocks = (elements % np.uint64(level.blocks)).astype(np.int64)
    parity, filled = np.zeros(level.blocks, np.uint64), np.zeros(level.blocks, bool)
    np.bitwise_xor.at(parity, blocks, elements)
    filled[blocks] = True
    return mix(parity + mix(np.arange(level.blocks, dtype=np.uint64) + np.uint64(level.number << 40))), filled


def sketch_keys(elements: np.ndarray, likeness: Likeness, common: np.ndarray | None = None) -> np.ndarray:
    """Keys of a set's rarest blocks, of which any set linked to it has one as well.

    `common` says how often the keys of each cell occur. It decides how many sets meet, not which links are found.
    """
    keys, first = [], likeness.differing(len(elements)) + 1
    for level in likeness.levels_of(len(elements)):
        key, filled = level_keys(elements, level)
        rank = key >> np.uint64(32)
        if common is not None:
            rank |= common[(key & np.uint64(CELLS - 1)).astype(np.int64)] << np.uint64(32)
        rank |= (~filled).astype(np.uint64) << np.uint64(63)
        keys.append(key[np.argsort(rank, kind="stable")[:first]])
    return np.concatenate(keys)


def common_keys(docs: DataFrame, likeness: Likeness) -> np.ndarray:
    """How often the sketch blocks of the texts occur, added up in a table of fixed size."""
    def rows(texts: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(CELLS, np.int64)
        for elements in new_sets(texts, likeness.words):
            for level in likeness.levels_of(len(elements)):
                key, filled = level_keys(elements, level)
                np.add.at(counts, (key[filled] & np.uint64(CELLS - 1)).astype(np.int64), 1)
        cells = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(counts[cells])], ["cell", "n"])

    common = np.zeros(CELLS, np.uint64)
    for cell, n in _over_texts(docs, "cell long, n long", rows).groupBy("cell").agg(F.sum("n")).collect():
        common[cell] = min(n, (1 << 31) - 1)
    return common


def new_sets(texts: Iterator[tuple], words: int) -> Iterator[np.ndarray]:
    """The shingles of each text that has words and isn't remembered to have come before."""
    seen: set[int] = set()
    for _, text in texts:
        elements = shingles(text, words)
        digest = set_digest(elements)
        if digest is None or digest in seen:
            continue
        if len(seen) >= REMEMBERED:
            seen.clear()
        seen.add(digest)
        yield elements


def _over_texts(docs: DataFrame, schema: str, rows: Callable[[Iterator[tuple]], Iterator[pa.RecordBatch]],
                among: Callable[[pd.Series], pd.Series] | None = None) -> DataFrame:
    """Rows made from the documents; with `among`, from those whose doc_id it finds."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if among is not None:
            batches = (batch.filter(pa.array(among(batch.column(0).to_pandas()), pa.bool_())) for batch in batches)
        return rows((doc_id, text.as_py()) for batch in batches
                    for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True))

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def shingle_sets(docs: DataFrame, words: int) -> DataFrame:
    """Class (null without words), number of distinct shingles, parity bits and long sketch of each document."""
    names = ["doc_id", "class_id", "n_shingles", *BIT_COLUMNS]

    def rows(texts: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
        found = []
        for doc_id, text in texts:
            elements = shingles(text, words)
            found.append((doc_id, set_digest(elements), len(elements), *parity_bits(elements).tolist(), long_sketch(elements)))
            if len(found) >= 2_000:
                yield set_rows(found)
                found = []
        yield set_rows(found)

    def set_rows(found: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*found, strict=True)) or [()] * (len(names) + 1)
        return pa.RecordBatch.from_arrays([*(pa.array(x, pa.int64()) for x in columns[:-1]), pa.array(columns[-1], pa.binary())],
                                          [*names, "sketch"])

    return _over_texts(docs, ", ".join(f"{name} long" for name in names) + ", sketch binary", rows)


def sketch_blocks(docs: DataFrame, likeness: Likeness) -> DataFrame:
    """Rows (key, member) for the rarest sketch blocks of each class; a task gives the rows of a class once."""
    common = docs.sparkSession.sparkContext.broadcast(common_keys(docs, likeness))

    def rows(texts: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
        keys, classes, held = [], [], 0
        for elements in new_sets(texts, likeness.words):
            keys.append(sketch_keys(elements, likeness, common.value))
            classes.append(np.full(len(keys[-1]), set_digest(elements), np.int64))
            held += len(keys[-1])
            if held >= 200_000:
                yield pair_batch(keys, classes)
                keys, classes, held = [], [], 0
        if keys:
            yield pair_batch(keys, classes)

    return _over_texts(docs, "key long, member long", rows)


def with_leaders(shared: DataFrame) -> DataFrame:
    """Rows (key, leader, class_id): each class of a block (key, class_id) but the leading one, which shares most
    blocks with others."""
    ties = shared.groupBy("class_id").agg(F.count("*").alias("ties"))
    leaders = shared.join(ties, "class_id").groupBy("key").agg(F.max(F.struct("ties", "class_id")).alias("leader"))
    return (shared.join(leaders.select("key", F.col("leader.class_id").alias("leader")), "key")
            .where("leader != class_id").select("key", "leader", "class_id"))


def may_link(one: str, other: str, percent: int) -> Column:
    """Whether the parity bits of two classes differ in no more places than linked sets have different elements."""
    differing = sum((F.bit_count(F.col(f"{one}.{name}").bitwiseXOR(F.col(f"{other}.{name}"))) for name in BIT_COLUMNS),
                    F.lit(0))
    sizes = F.col(f"{one}.n_shingles") + F.col(f"{other}.n_shingles")
    return differing * (100 + percent) <= sizes * (100 - percent)


def likely(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Those pairs of classes (a, b) that may link by their parity bits, first the short, then the long ones."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [differing_bits(one.as_buffer(), other.as_buffer()) * (100 + percent) <= sizes * (100 - percent)
                    for sizes, one, other in zip(batch.column(2).to_pylist(), batch.column(3), batch.column(4), strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return (pairs.join(classes.alias("one"), F.col("a") == F.col("one.class_id"))
            .join(classes.alias("other"), F.col("b") == F.col("other.class_id"))
            .where(may_link("one", "other", percent))
            .select("a", "b", (F.col("one.n_shingles") + F.col("other.n_shingles")).alias("sizes"),
                    F.col("one.sketch").alias("sketch_a"), F.col("other.sketch").alias("sketch_b"))
            .mapInArrow(run, "a long, b long"))


def open_pairs(led: DataFrame, groups: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Pairs of led classes (key, class_id) that share a block, are in different components, and may link by their
    parity bits."""
    placed = (led.join(groups.withColumnRenamed("node", "class_id"), "class_id", "left")
              .select("key", "class_id", F.coalesce("component", "class_id").alias("component")))
    unsettled = (placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
                 .where("low != high").select("key"))
    left = placed.join(unsettled, "key").join(classes, "class_id")
    one, other = left.alias("one"), left.alias("other")
    return (one.join(other, (F.col("one.key") == F.col("other.key")) & (F.col("one.class_id") < F.col("other.class_id"))
                     & (F.col("one.component") != F.col("other.component")) & may_link("one", "other", percent))
            .select(F.col("one.class_id").alias("a"), F.col("other.class_id").alias("b")).distinct())


def is_among(ids: DataFrame) -> Callable[[Column], Column]:
    """Whether a hash is that of one of the ids, looked up in a sorted array that each executor has."""
    hashes = ids.select(F.xxhash64(*ids.columns).alias("hash")).toArrow()["hash"].to_numpy()
    shared = ids.sparkSession.sparkContext.broadcast(np.sort(hashes))

    @F.pandas_udf("boolean")
    def found(values: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(shared.value, values, "right") > np.searchsorted(shared.value, values))

    return found


def class_sets(docs: DataFrame, sets: DataFrame, classes: DataFrame, words: int) -> DataFrame:
    """The sorted shingle hashes (class_id, elements) of the given classes, each from one of its documents."""
    wanted = (sets.join(classes, "class_id").groupBy("class_id").agg(F.min("doc_id").alias("of_doc"))
              .select("of_doc").distinct())
    texts, among = docs.select("doc_id", "text"), None
    if wanted.count() <= BROADCAST_CLASSES:
        # found in the step that makes the sets: as a step before it, it would take a second Python worker for each task
        texts, among = docs.select(F.xxhash64("doc_id").alias("doc_id"), "text"), is_among(wanted).func
    else:
        texts = texts.join(wanted, F.col("doc_id").eqNullSafe(F.col("of_doc")), "left_semi")

    def rows(texts: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
        found, held = {}, 0
        for _, text in texts:
            elements = shingles(text, words)
            if len(elements):
                found[set_digest(elements)] = elements.tobytes()
                held += elements.nbytes
            if held >= 4_000_000:
                yield set_batch(found)
                found, held = {}, 0
        yield set_batch(found)

    def set_batch(found: dict[int, bytes]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([*found], pa.int64()), pa.array([*found.values()], pa.binary())],
                                          ["class_id", "elements"])

    return _over_texts(texts, "class_id long, elements binary", rows, among).dropDuplicates(["class_id"])


def verified(pairs: DataFrame, docs: DataFrame, sets: DataFrame, likeness: Likeness) -> DataFrame:
    """Those pairs of classes (a, b) that link by their full sets."""
    percent = likeness.percent
    involved = pairs.select("a").union(pairs.select("b")).distinct().toDF("class_id")
    elements = class_sets(docs, sets, involved, likeness.words).checkpoint()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for one, other in zip(batch.column(2), batch.column(3), strict=True):
                one, other = (np.frombuffer(x.as_buffer(), np.uint64) for x in (one, other))
                both = len(np.intersect1d(one, other, assume_unique=True))
                keep.append(100 * both >= percent * (len(one) + len(other) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return (pairs.join(elements.toDF("b", "set_b"), "b").join(elements.toDF("a", "set_a"), "a")
            .select("a", "b", "set_a", "set_b").mapInArrow(run, "a long, b long"))


def near_duplicates(docs: DataFrame, likeness: Likeness = Likeness()) -> DataFrame:
    """Group the documents (doc_id, text) that are linked directly or through others.

    Returns for each row its doc_id, n_shingles (size of its set) and component_id, the smallest doc_id that links
    reach from it, itself included. Words are separated by white space and ASCII capitals count as small letters.
    A text of fewer words than a shingle has its whole sequence as its one shingle. Texts that are null or have no
    words link with nothing. Repeated rows each get a row; a null doc_id takes part, but is never the smallest.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    sets = shingle_sets(docs, likeness.words).checkpoint()
    shared = (shared_keys(sketch_blocks(docs, likeness)).select("key", F.col("member").alias("class_id"))
              .checkpoint())
    free_shuffles(spark)
    classes = (sets.where("class_id is not null").groupBy("class_id")
               .agg(*[F.first(name).alias(name) for name in ("n_shingles", *BIT_COLUMNS, "sketch")]).checkpoint())
    led = with_leaders(shared).checkpoint()
    pairs = led.select(F.least("leader", "class_id").alias("a"), F.greatest("leader", "class_id").alias("b")).distinct()
    near = likely(pairs, classes, likeness.percent).checkpoint()
    free_shuffles(spark)
    links = verified(near, docs, sets, likeness).checkpoint()
    free_shuffles(spark)
    groups = connected_components(links)
    rest = likely(open_pairs(led, groups, classes.drop("sketch"), likeness.percent), classes, likeness.percent).checkpoint()
    free_shuffles(spark)
    if not rest.isEmpty():
        groups = connected_components(links.union(verified(rest, docs, sets, likeness)))

    lowest = (sets.where("class_id is not null").groupBy("class_id").agg(F.min("doc_id").alias("lowest"))
              .join(groups.withColumnRenamed("node", "class_id"), "class_id", "left")
              .withColumn("component", F.coalesce("component", "class_id")))
    reached = lowest.groupBy("component").agg(F.min("lowest").alias("component_id"))
    return (sets.join(lowest.join(reached, "component").select("class_id", "component_id"), "class_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))

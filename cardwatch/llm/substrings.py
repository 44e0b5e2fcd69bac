"""Repeated strings of any content, removed byte by byte from all but the first document that has them.

Texts are cut into stretches whose place depends on their content alone. Among the grams of a window, the one with the
smallest hash is its anchor, and neighbouring windows of one anchor form a stretch. Equal windows have equal anchors,
so all copies of a window meet where the stretches of its anchor are gathered. Only anchors that several different
texts have are followed up.

The gathered stretches are put in suffix order and turned into their Burrows-Wheeler transform. Rows of the transform
that start with different letters are the first borders. Extending the suffixes of both sides of a border backwards by
a letter gives borders of common prefixes one longer, so borders are found breadth first, by increasing length. The
search stops at the least length of a repeat: suffixes that no border separates by then have that many bytes in common.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from cardwatch.llm.hashing import BYTE_VALUES, ODD, mix
from cardwatch.llm.shuffle_files import free_shuffles
from cardwatch.llm.sorted_groups import pair_batch
from cardwatch.session import remove_at_exit, remove_now, run_folder

#: Bytes of a gram, a power of two.
GRAM = 16
#: Bytes of text or stretches that are worked on at once.
PIECE = 1 << 20
#: Stretches of an anchor that more texts have are gathered window by window, so that they spread over many tasks.
CROWDED = 10_000
#: Texts that a task remembers to have seen, so that copies aren't listed again.
REMEMBERED = 1_000_000
#: Turns in which the gathered stretches are compared, so that only a share of them is shuffled at a time.
TURNS = 2
LOW = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class Stretches:
    """Windows `first` to `last` (their first bytes in `data`) have the anchor `key`; `part` is the text part."""

    data: np.ndarray
    part: np.ndarray
    first: np.ndarray
    last: np.ndarray
    key: np.ndarray


def parts_of(texts: Iterable[tuple[int, bytes]], length: int) -> Iterator[list[tuple[int, int, bytes]]]:
    """Lists of (number, offset, bytes) of about a piece each; every window lies in exactly one part."""
    group, held = [], 0
    for number, text in texts:
        for at in range(0, len(text) - length + 1, PIECE):
            group.append((number, at, text[at:at + PIECE + length - 1]))
            held += len(group[-1][2])
            if held >= PIECE:
                yield group
                group, held = [], 0
    if group:
        yield group


def stretches(parts: list[bytes], length: int) -> Stretches:
    """The stretches of some text parts, each of `length` bytes or more."""
    data = np.frombuffer(b"".join(parts), np.uint8)
    sizes = np.array([len(part) for part in parts])
    grams, step = BYTE_VALUES[data], 1
    while step < GRAM:
        grams = grams[:-step] * np.uint64(pow(ODD, step, 1 << 64)) + grams[step:]
        step *= 2
    smallest, span = (grams & ~LOW) | np.arange(len(grams), dtype=np.uint64), 1
    while span < length - GRAM + 1:
        more = min(span, length - GRAM + 1 - span)
        smallest = np.minimum(smallest[:-more], smallest[more:])
        span += more
    ends = np.cumsum(sizes)
    windows = np.flatnonzero(np.arange(length, len(data) + 1) <= np.repeat(ends, sizes)[:len(smallest)])
    anchors = (smallest[windows] & LOW).astype(np.int64)
    opens = np.flatnonzero(np.r_[True, (anchors[1:] != anchors[:-1]) | (np.diff(windows) != 1)])
    first = windows[opens]
    return Stretches(data, np.searchsorted(ends, first, "right"), first, windows[np.r_[opens[1:], len(windows)] - 1],
                     mix(grams[anchors[opens]]))


def anchor_keys(texts: DataFrame, length: int) -> DataFrame:
    """Rows (key, member): the anchors of each text (version, text); a task lists equal texts once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()

        def new_texts(batch: pa.RecordBatch) -> Iterator[tuple[int, bytes]]:
            for version, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                if version not in seen:
                    if len(seen) >= REMEMBERED:
                        seen.clear()
                    seen.add(version)
                    yield version, text.as_py().encode()

        for batch in batches:
            for group in parts_of(new_texts(batch), length):
                found = stretches([part for _, _, part in group], length)
                versions = np.array([version for version, _, _ in group], np.int64)[found.part]
                yield pair_batch([found.key], [versions])

    return texts.select("version", "text").mapInArrow(run, "key long, member long")


def shared_anchors(rows: DataFrame) -> DataFrame:
    """Of rows (key, member), those whose key has several members, once each, and whether it is crowded.

    Rows are dealt out by key and sorted. A task holds the members of one key until it is known to be crowded.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = member = np.empty(0, np.int64)
        crowded: list[int] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            key, member = np.r_[key, batch.column(0).to_numpy()], np.r_[member, batch.column(1).to_numpy()]
            new = np.r_[True, (key[1:] != key[:-1]) | (member[1:] != member[:-1])]
            key, member = key[new], member[new]
            done = int(np.searchsorted(key, key[-1]))
            if len(key) - done > CROWDED or key[-1] in crowded:
                crowded, done = [*crowded[-1:], key[-1]], len(key) - 1
            yield shared(key[:done], member[:done], crowded)
            key, member = key[done:], member[done:]
        yield shared(key, member, crowded)

    def shared(key: np.ndarray, member: np.ndarray, crowded: list[int]) -> pa.RecordBatch:
        opens = np.flatnonzero(np.r_[True, key[1:] != key[:-1]][:len(key)])
        sizes = np.diff(np.r_[opens, len(key)])
        size = np.repeat(sizes, sizes)
        full = (size > CROWDED) | np.isin(key, crowded)
        kept = (size > 1) | full
        return pa.RecordBatch.from_arrays([pa.array(x[kept]) for x in (key, member, full)], ["key", "member", "crowded"])

    return (rows.repartition("key").sortWithinPartitions("key", "member")
            .mapInArrow(run, "key long, member long, crowded boolean"))


def gathered(texts: DataFrame, length: int) -> DataFrame:
    """Stretches of the texts (place, version, text, keys, crowded) whose anchors are among `keys`.

    Rows (bucket, stretch, place, version, start, crowded); `start` is the stretch's first byte in the text.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, crowded = ([x.values.to_numpy().view(np.uint64) for x in batch.column(i)] for i in (3, 4))
            texts = ((i, text.as_py().encode()) for i, text in enumerate(batch.column(2)))
            for group in parts_of(texts, length):
                yield listed(batch, group, keys, crowded)

    def listed(batch, group, keys, crowded) -> pa.RecordBatch:
        found = stretches([part for _, _, part in group], length)
        begins = np.r_[0, np.cumsum([len(part) for _, _, part in group])]
        edges, rows = np.searchsorted(found.part, np.arange(len(group) + 1)), []
        for part, (number, offset, _) in enumerate(group):
            mine = slice(edges[part], edges[part + 1])
            first, last, key = found.first[mine], found.last[mine], found.key[mine]
            single = np.isin(key, crowded[number])
            kept = np.isin(key, keys[number]) & ~single
            windows = np.concatenate([np.empty(0, int), *map(np.arange, first[single], last[single] + 1)])
            shift = offset - begins[part]
            rows.append((np.r_[first[kept], windows], np.r_[last[kept], windows] + length,
                         np.r_[key[kept], np.zeros(len(windows), np.uint64)], np.full(kept.sum() + len(windows), number),
                         np.full(kept.sum() + len(windows), shift), np.r_[np.zeros(kept.sum(), bool), np.ones(len(windows), bool)]))
        first, end, key, number, shift, single = (np.concatenate(x) for x in zip(*rows, strict=True))
        whole = found.data.tobytes()
        return pa.RecordBatch.from_arrays(
            [pa.array(key.view(np.int64)), pa.array([whole[a:b] for a, b in zip(first.tolist(), end.tolist())], pa.binary()),
             batch.column(0).take(pa.array(number)), batch.column(1).take(pa.array(number)), pa.array(first + shift),
             pa.array(single)], ["bucket", "stretch", "place", "version", "start", "crowded"])

    rows = texts.select("place", "version", "text", "keys", "crowded").mapInArrow(
        run, "bucket long, stretch binary, place long, version long, start long, crowded boolean")
    return rows.select(F.when(F.col("crowded"), F.xxhash64("stretch")).otherwise(F.col("bucket")).alias("bucket"),
                       "stretch", "place", "version", "start", "crowded")


def suffix_order(data: np.ndarray, left: np.ndarray) -> np.ndarray:
    """First bytes of all suffixes in order. A suffix ends at the next 0, `left` bytes on; equal ones keep their order."""
    key, step = np.r_[data, np.zeros(7, np.uint8)].astype(np.uint64), 1
    while step < 8:
        key = (key[:-step] << np.uint64(8 * step)) | key[step:]
        step *= 2
    beyond = (8 * (8 - np.minimum(left, 8))).astype(np.uint64)
    key = np.where(left > 0, (key >> np.minimum(beyond, np.uint64(63))) << np.minimum(beyond, np.uint64(63)), np.uint64(0))
    order = np.argsort(key)
    rank, slots, longest = np.empty(len(data), np.int64), np.arange(len(data)), int(left.max(initial=0))
    while True:
        # slots: rows of the order whose suffixes are not told apart yet; a rank is the first row of equal ones
        ordered = key[order] if len(slots) == len(data) else key
        opens = np.r_[True, ordered[1:] != ordered[:-1]][:len(slots)]
        rank[order[slots]] = np.maximum.accumulate(np.where(opens, slots, 0))
        slots = slots[~opens | ~np.r_[opens[1:], True][:len(slots)]]
        if not len(slots):
            return order
        tied = order[slots]
        if step < longest:
            after = np.where(left[tied] > step, rank[np.minimum(tied + step, len(data) - 1)] + 1, 0)
        else:
            after = tied
        key = rank[tied] * (len(data) + 1) + after
        turn = np.argsort(key)
        order[slots], key, step = tied[turn], key[turn], step * 2


def borders(data: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """For each suffix in order, whether fewer than `length` bytes are common to it and the one before."""
    transform = data[order - 1]
    # the row that each row becomes without its first letter; the transform's equal letters keep their order
    shorter = np.argsort(transform, kind="stable").astype(np.int32)
    letters = transform[shorter]
    border = np.r_[True, (letters[1:] != letters[:-1]) | (letters[1:] == 0)]
    within = np.flatnonzero(~border)
    above, below = shorter[within - 1], shorter[within]
    for _ in range(length - 1):
        passed = np.cumsum(border, dtype=np.int32)
        parted = passed[below] != passed[above]
        if not parted.any():
            break
        border[within[parted]] = True
        within, above, below = within[~parted], above[~parted], below[~parted]
    return border


def first_places(found: list[bytes], lowest: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Rows (stretch number, offset, windows, place): the smallest place that has each window of the stretches."""
    sizes = np.array([len(x) + 1 for x in found])
    ends = np.cumsum(sizes)
    data = np.frombuffer(b"\xff".join(found) + b"\xff", np.uint8) + np.uint8(1)  # UTF-8 has no byte 255
    number = np.repeat(np.arange(len(found)), sizes)
    left = ends[number] - 1 - np.arange(len(data))
    order = suffix_order(data, left)
    opens = np.flatnonzero(borders(data, order, length))
    smallest = np.minimum.reduceat(lowest[number[order]], opens)
    place = np.empty(len(data), np.int64)
    place[order] = np.repeat(smallest, np.diff(np.r_[opens, len(data)]))
    windows = np.flatnonzero(left >= length)
    number, place = number[windows], place[windows]
    turns = np.flatnonzero(np.r_[True, (number[1:] != number[:-1]) | (place[1:] != place[:-1])])
    begins = (ends - sizes)[number[turns]]
    return number[turns], windows[turns] - begins, np.diff(np.r_[turns, len(windows)]), place[turns]


def repeated_windows(rows: DataFrame, length: int) -> DataFrame:
    """Rows (bucket, digest, offset, windows, first): where stretches have windows that a smaller place also has.

    `rows` are gathered stretches. Equal ones are merged before they are compared, and a bucket that has a single one
    left needs no comparison. Whole buckets are taken together, about a piece at a time.
    """
    alone = rows.where("not crowded").select("bucket", "stretch", F.col("place").alias("low"), F.col("place").alias("high"))
    crowded = (rows.where("crowded").groupBy("bucket", "stretch")
               .agg(F.min("place").alias("low"), F.max("place").alias("high")))
    distinct = (alone.union(crowded).repartition("bucket").groupBy("bucket", "stretch")
                .agg(F.min("low").alias("low"), F.max("high").alias("high")).sortWithinPartitions("bucket")
                .withColumn("digest", F.xxhash64("stretch")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(x.column(2).nbytes for x in held) < PIECE:
                continue
            table = pa.Table.from_batches(held).combine_chunks()
            buckets = table["bucket"].to_numpy()
            whole = int(np.searchsorted(buckets, buckets[-1]))
            held = table.slice(whole).to_batches()
            if whole:
                yield places_of(table.slice(0, whole))
        if held:
            yield places_of(pa.Table.from_batches(held))

    def places_of(table: pa.Table) -> pa.RecordBatch:
        found = table["stretch"].to_pylist()
        names = ["bucket", "digest", "offset", "windows", "first"]
        if not found:
            return pa.RecordBatch.from_arrays([pa.array([], pa.int64())] * 5, names)
        low, bucket = table["low"].to_numpy(), table["bucket"].to_numpy()
        turns = np.r_[True, bucket[1:] != bucket[:-1], True]
        alone = turns[:-1] & turns[1:]
        single, several = np.flatnonzero(alone), np.flatnonzero(~alone)
        size = np.array([len(found[i]) for i in single], int)
        rows = [(single, np.zeros_like(single), size - length + 1, low[single])]
        if len(several):
            number, *others = first_places([found[i] for i in several], low[several], length)
            rows.append((several[number], *others))
        number, offset, windows, first = (np.concatenate(x) for x in zip(*rows, strict=True))
        used = first < table["high"].to_numpy()[number]
        columns = [table["bucket"].to_numpy()[number], table["digest"].to_numpy()[number], offset, windows, first]
        return pa.RecordBatch.from_arrays([pa.array(column[used]) for column in columns], names)

    return distinct.select("bucket", "digest", "stretch", "low", "high").mapInArrow(
        run, "bucket long, digest long, offset long, windows long, first long")


def without_spans(text: bytes, spans: np.ndarray) -> tuple[bytes, int, int]:
    """The bytes outside the spans (start, length), how many are gone, and in how many runs."""
    spans = spans[np.argsort(spans[:, 0])]
    reach = np.maximum.accumulate(spans.sum(axis=1))
    opens = np.flatnonzero(np.r_[True, spans[1:, 0] > reach[:-1]])
    begins, ends = spans[opens, 0].tolist(), reach[np.r_[opens[1:], len(spans)] - 1].tolist()
    kept = b"".join(text[a:b] for a, b in zip([0, *ends], [*begins, len(text)], strict=True))
    return kept, len(text) - len(kept), len(begins)


def remove_repeated_strings(docs: DataFrame, length: int = 50) -> DataFrame:
    """Rows (doc_id, n_bytes, kept, n_removed, n_spans): the UTF-8 bytes of each text without the repeated ones.

    A byte goes if it lies in a string of `length` bytes that a document of a smaller doc_id also has. Strings are
    judged on the given texts, and may start or end within a character, so `kept` is binary. A null doc_id comes after
    all others. Rows of one doc_id, or of none, take nothing from each other, and each gets a row. Null texts count as
    empty; other columns are left out.
    """
    if length < 2 * GRAM:
        raise ValueError(f"length must be at least {2 * GRAM}")
    spark = docs.sparkSession
    folder = run_folder(spark, "repeated-strings")

    def written(rows: DataFrame, name: str) -> DataFrame:
        rows.write.option("compression", "zstd").parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    docs = docs.select("doc_id", F.coalesce("doc_id", F.lit((1 << 63) - 1)).cast("long").alias("place"),
                       F.coalesce("text", F.lit("")).alias("text")).withColumn("version", F.xxhash64("text"))
    texts = docs.where(F.octet_length("text") >= length)
    firsts = written(texts.groupBy("version").agg(F.min("place").alias("place"), F.max("place").alias("last")), "firsts")
    remove_at_exit(spark, folder)
    keys = written(shared_anchors(anchor_keys(texts, length)).groupBy(F.col("member").alias("version")).agg(
        F.collect_list("key").alias("keys"), F.collect_list(F.when(F.col("crowded"), F.col("key"))).alias("crowded")), "keys")
    free_shuffles(spark)
    leading = texts.join(firsts.join(keys, "version").drop("last"), ["place", "version"])
    rows = written(gathered(leading, length), "stretches")
    del leading
    free_shuffles(spark)
    for turn in range(TURNS):
        written(repeated_windows(rows.where(F.pmod("bucket", F.lit(TURNS)) == turn), length), f"windows-{turn}")
        free_shuffles(spark)
    windows = spark.read.parquet(*[f"{folder}/windows-{turn}" for turn in range(TURNS)])

    span = F.struct((F.col("start") + F.col("offset")).alias("start"), (F.col("windows") + (length - 1)).alias("length"))
    parts = (rows.select("bucket", F.xxhash64("stretch").alias("digest"), "place", "version", "start")
             .join(windows, ["bucket", "digest"])
             .where("first < place").groupBy("place", "version").agg(F.collect_set(span).alias("spans")))
    # a text that an earlier document has as a whole needs no search
    copies = (texts.select("place", "version", F.octet_length("text").cast("long").alias("size"))
              .join(firsts.where("last > place").select("version", F.col("place").alias("first")), "version")
              .where("place > first").distinct()
              .select("place", "version", F.array(F.struct(F.lit(0).cast("long").alias("start"), F.col("size").alias("length"))).alias("spans")))
    spans = written(parts.union(copies), "spans")
    del parts, copies
    free_shuffles(spark)
    for name in ("firsts", "keys", "stretches", *[f"windows-{turn}" for turn in range(TURNS)]):
        remove_now(spark, f"{folder}/{name}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, spans in zip(batch.column(1), batch.column(2), strict=True):
                text = text.as_py().encode()
                gone = spans.values.flatten() if spans.is_valid else []
                out.append((len(text), *(without_spans(text, np.column_stack([x.to_numpy() for x in gone])) if gone else (text, 0, 0))))
            columns = zip(*out, strict=True) if out else [()] * 4
            kinds = [pa.int64(), pa.binary(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns, kinds)],
                                             ["doc_id", "n_bytes", "kept", "n_removed", "n_spans"])

    schema = StructType([docs.schema["doc_id"], StructField("n_bytes", LongType()), StructField("kept", BinaryType()),
                         StructField("n_removed", LongType()), StructField("n_spans", LongType())])
    return (docs.join(spans, ["place", "version"], "left").select("doc_id", "text", "spans")
            .mapInArrow(run, schema))

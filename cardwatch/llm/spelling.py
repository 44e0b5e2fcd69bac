"""Groups of words that are spelled alike, found through an index of grams of variable length.

A word, with a mark at either end, has one gram for each of its places: the shortest one from there that is not
frequent, up to a greatest length. The frequent grams are the dictionary; a gram must make up a fixed share of all
grams to be in it, so its size is bounded whatever the vocabulary. An edit touches only the grams that span its place,
and two words that differ by it have all their other grams in common, in the same order on either side. Each word is
therefore listed once for every place that an edit can have, under all the grams that such an edit leaves whole. That
merges the lists of these grams ahead: lists of single grams hold all words of a common ending, these hold little more
than the words to be found. Words of one list are compared around the place of the edit, which gives every pair once.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.session import checkpoint_root

#: Words in UTF-8 once ASCII letters are small: runs of a-z and U+00C0 to U+00FF.
WORDS = re.compile(rb"(?:[a-z]|\xc3[\x80-\xbf])+")
#: Marks of the two ends of a word.
START, END = "^", "$"
#: Distinct words that a task adds up before it passes them on.
HELD = 500_000


@dataclass(frozen=True)
class GramIndex:
    """A gram is frequent when it makes up more than one in `share` of all; grams have 2 to `longest` letters."""

    share: int = 2_000
    longest: int = 3


def misspelled(word: bytes, seed: int, one_in: int) -> bytes:
    """The word without one of its letters, for one in so many pairs of seed and word."""
    chance = zlib.crc32(word, seed)
    if chance % one_in:
        return word
    letters = word.decode()
    place = chance % len(letters)
    return (letters[:place] + letters[place + 1:]).encode()


def word_counts(docs: DataFrame, typo_one_in: int | None = None) -> DataFrame:
    """Rows (word, n): how often each word occurs in the texts of `docs` (doc_id, text).

    With `typo_one_in`, one in so many words of a document loses a letter wherever it stands there, which gives known
    misspellings to measure with. Only A-Z are turned into small letters. Null texts have no words.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[bytes, int] = {}
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                found: dict[bytes, int] = {}
                for word in WORDS.findall((text.as_py() or "").encode().lower()):
                    found[word] = found.get(word, 0) + 1
                if typo_one_in:
                    seed = zlib.crc32(f"{'' if doc_id is None else doc_id}:".encode())
                for word, n in found.items():
                    if typo_one_in:
                        word = misspelled(word, seed, typo_one_in)
                    counts[word] = counts.get(word, 0) + n
                if len(counts) >= HELD:
                    yield counted(counts)
                    counts = {}
        yield counted(counts)

    def counted(counts: dict[bytes, int]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([*counts], pa.binary()).cast(pa.string()),
                                           pa.array([*counts.values()], pa.int64())], ["word", "n"])

    return docs.select("doc_id", "text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def frequent_grams(words: DataFrame, index: GramIndex) -> set[str]:
    """Grams that are frequent and may be lengthened, found length by length."""
    marked = words.select(F.concat(F.lit(START), "word", F.lit(END)).alias("word"))
    total = marked.agg(F.sum(F.length("word") - 1)).first()[0] or 0
    found: set[str] = set()
    for length in range(2, index.longest):
        places = F.sequence(F.lit(1), F.length("word") - length + 1)
        grams = (marked.where(F.length("word") >= length)
                 .select(F.explode(F.transform(places, lambda at: F.substring("word", at, length))).alias("gram")))
        counts = grams.where(~F.col("gram").endswith(END)).groupBy("gram").count()
        found |= {row.gram for row in counts.where(F.col("count") * index.share > total).collect()
                  if length == 2 or row.gram[:-1] in found}
    return found


def whole_until(word: str, frequent: set[str], longest: int) -> list[int]:
    """For each place of a marked word, how far the grams reach that end before it."""
    reach = [0] * (len(word) + 1)
    for start in range(len(word) - 1):
        end = start + 2
        while end - start < longest and end < len(word) and word[start:end] in frequent:
            end += 1
        reach[end] = end
    for place in range(1, len(reach)):
        reach[place] = max(reach[place], reach[place - 1])
    return reach


def edit_lists(word: str, frequent: set[str], longest: int) -> Iterator[tuple[str, int, bool]]:
    """Rows (key, place, gap) of a word: what an edit at each place leaves whole.

    The letter at the place is replaced or lost, or, for a gap, a letter is put in before it. Grams on the right start
    after the edit, so they hold all that follows it.
    """
    marked = START + word + END
    reach = whole_until(marked, frequent, longest)
    for place in range(1, len(marked)):
        left = f"{place} {marked[:reach[place]]} "
        yield left + marked[place:], place, True
        if place < len(marked) - 1:
            yield left + marked[place + 1:], place, False


def near_words(words: DataFrame, index: GramIndex = GramIndex()) -> DataFrame:
    """Pairs (a, b, n_a, n_b) of the words (word, n) that differ by one inserted, lost or replaced letter, once each."""
    frequent = frequent_grams(words, index)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 2_000):
                part = batch.slice(start, 2_000)
                rows = [(key, word, n, place, gap) for word, n in zip(*(part.column(i).to_pylist() for i in (0, 1)), strict=True)
                        for key, place, gap in edit_lists(word, frequent, index.longest)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), (
                        pa.string(), pa.string(), pa.int64(), pa.int32(), pa.bool_()), strict=True)],
                    ["key", "word", "n", "place", "gap"])

    lists = (words.select("word", "n").mapInArrow(run, "key string, word string, n long, place int, gap boolean")
             .select(F.xxhash64("key").alias("key"), "word", "n", "place", "gap").repartition("key"))
    one, other = lists.where("not gap").alias("one"), lists.alias("other")
    pairs = one.join(other, "key").where("one.place = other.place and (other.gap or one.word < other.word)")
    before = F.expr("left(one.word, one.place - 1) = left(other.word, one.place - 1)")
    after = F.expr("substring(one.word, one.place + 1) = substring(other.word, one.place + if(other.gap, 0, 1))")
    # of equal letters in a row, only the last one counts as lost
    once = F.expr("not other.gap or substring(one.word, one.place, 1) != substring(one.word, one.place + 1, 1)")
    return pairs.where(before & after & once).selectExpr("one.word as a", "other.word as b", "one.n as n_a", "other.n as n_b")


def followed(steps: DataFrame) -> DataFrame:
    """Where steps (word, form) end: rows (word, root). Each round doubles how far a word has gone."""
    found = steps.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = found.toDF("root", "next")
        step = (found.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                           F.col("next").isNotNull().alias("moved")).checkpoint())
        found = step.select("word", "root")
        if step.where("moved").isEmpty():
            return found


def spelling_groups(words: DataFrame, index: GramIndex = GramIndex(), times: int = 2) -> DataFrame:
    """The words (word, n) with the form each is likely a variant of, and the root of its group.

    The form of a word is the most frequent word one edit away (of equal ones the first in code-point order), if that
    is at least `times` as frequent; else null. The root is where the forms lead from a word, itself without any.
    Adds n_near, the number of words one edit away, and form_n, the form's frequency. Words must be distinct and not
    null; `times` must be above 1, so that forms never lead back.
    """
    if times <= 1:
        raise ValueError("times must be above 1")
    checkpoint_root(words.sparkSession)
    words = words.select("word", "n").checkpoint()
    both = F.explode(F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("n_b").alias("n")),
                             F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("n_a").alias("n"))))
    best = (near_words(words, index).select(both.alias("pair")).select("pair.*").groupBy("word")
            .agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("n"), "near")).alias("best")))
    large = F.col("best.col1") * -1 >= F.col("n") * times
    grouped = (words.join(best, "word", "left")
               .select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                       F.when(large, F.col("best.near")).alias("form"),
                       F.when(large, -F.col("best.col1")).alias("form_n")).checkpoint())
    roots = followed(grouped.where("form is not null").select("word", "form"))
    return (grouped.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))

"""Which documents contain passages of benchmark items: phrase and proximity search on a positional index.

The corpus is indexed once. `write_index` saves a posting for each word of each document: the word's term, the
document and the position. Each task sorts the postings of its own documents by term, as a segment of the index, so
common terms gather nowhere and nothing is shuffled. Any number of benchmarks can then be looked up without the texts.

Each item gives windows of consecutive words. The postings of a window's rarest term say where it may stand; the list
of its second rarest term, moved by the offset between the two, leaves few of these places; the lists of all its terms
decide. For proximity, a term may stand anywhere within reach of the rarest one rather than at its own offset.

Everything is DataFrame operations. Windows are looked up by broadcasts that are held below a fixed number of rows;
more windows take further scans of the index.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.session import checkpoint_root, remove_at_exit, run_folder

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: What separates words: all ASCII characters but letters and digits.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Rows of a broadcast: windows of one scan, terms or documents.
BROADCAST_ROWS = 100_000
#: Lists are intersected by blocks of 2^5 positions.
BLOCK_BITS = 5

DOCUMENT = ["document", "version"]
PLACE = [*DOCUMENT, "window_id", "anchor"]


def words_of(text: Column) -> Column:
    """Words of a text, ASCII capitals lowered; none for null."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), CAPITALS, SMALL), SEPARATORS), "")


def write_index(docs: DataFrame, path: str) -> None:
    """Save the positional index of `docs` (doc_id, text) as parquet: term, doc_id, version, position.

    Terms are 64-bit hashes of words and `version` is one of the text, which tells apart documents that repeat a doc_id
    or have none. The end of each document has a posting without a term, so its position is the number of words.
    """
    words = F.concat(words_of(F.col("text")), F.array(F.lit(None).cast("string")))
    (docs.select("doc_id", F.xxhash64("text").alias("version"), words.alias("words"))
     .select("doc_id", "version", F.posexplode("words").alias("position", "word"))
     .select(F.when(F.col("word").isNotNull(), F.xxhash64("word")).alias("term"), "doc_id", "version", "position")
     .sortWithinPartitions("term").write.parquet(path))


def document_key() -> Column:
    """The doc_id as a join key, also where it is null."""
    return F.coalesce("doc_id", F.lit(-(1 << 63))).alias("document")


def item_windows(items: DataFrame, length: int) -> DataFrame:
    """Rows (item_id, window_id, terms): each run of `length` words of an item, or all words of a shorter one."""
    words = items.select("item_id", words_of(F.col("text")).alias("words")).where(F.size("words") > 0)
    last = F.greatest(F.size("words") - length, F.lit(0))
    terms = F.transform(F.slice("words", F.col("at") + 1, F.lit(length)), lambda word: F.xxhash64(word))
    return (words.select("item_id", "words", F.explode(F.sequence(F.lit(0), last)).alias("at"))
            .select("item_id", terms.alias("terms"))
            .select("item_id", F.xxhash64("terms").alias("window_id"), "terms").distinct())


def among(postings: DataFrame, keys: DataFrame) -> DataFrame:
    """The postings whose values are in `keys`; too many keys for a broadcast leave the choice to the later join."""
    keys = keys.distinct().checkpoint()
    return postings.join(F.broadcast(keys), keys.columns, "left_semi") if keys.count() <= BROADCAST_ROWS else postings


def by_rarity(postings: DataFrame, windows: DataFrame) -> DataFrame:
    """Rows (window_id, terms): the terms of each distinct window as (n, place, term), the rarest of the index first."""
    places = windows.select("window_id", "terms").distinct().select("window_id", F.posexplode("terms").alias("place", "term"))
    counts = among(postings, places.select("term")).groupBy("term").agg(F.count("*").alias("n"))
    term = F.struct(F.coalesce("n", F.lit(0)).alias("n"), "place", "term")
    return places.join(counts, "term", "left").groupBy("window_id").agg(F.array_sort(F.collect_list(term)).alias("terms"))


def intersect(wanted: DataFrame, postings: DataFrame, how: str) -> DataFrame:
    """Join rows that want a `term` of a document between positions `low` and `high` with its postings there."""
    blocks = F.sequence(F.shiftright("low", BLOCK_BITS), F.shiftright("high", BLOCK_BITS))
    wanted = wanted.withColumn("block", F.explode(blocks)).alias("wanted")
    postings = postings.withColumn("block", F.shiftright("position", BLOCK_BITS)).alias("postings")
    same = [F.col(f"wanted.{name}") == F.col(f"postings.{name}") for name in ("term", *DOCUMENT, "block")]
    joined = wanted.join(postings, [*same, F.col("position").between(F.col("low"), F.col("high"))], how)
    return joined.select("wanted.*", *(["position"] if how == "inner" else []))


def window_places(postings: DataFrame, windows: DataFrame, slack: int) -> DataFrame:
    """Matches of windows (window_id, terms by rarity) that are few enough for a broadcast."""
    size = F.size("terms")
    windows = windows.withColumn("first", F.col("terms")[0]["place"])

    def wanted(places: DataFrame, of: Column) -> DataFrame:
        """Where the term `of` must be: at its offset from the rarest one or, with slack, within reach of that."""
        at, reach = F.col("anchor") - F.col("first") + of["place"], size - 1 + slack
        low, high = (F.col("anchor") - reach, F.col("anchor") + reach) if slack else (at, at)
        return places.select(*PLACE, "first", size.alias("size"), of["term"].alias("term"), at.alias("at"),
                             low.alias("low"), high.alias("high"))

    second = F.element_at("terms", F.least(F.lit(2), size))
    seeds = (postings.withColumnRenamed("position", "anchor")
             .join(F.broadcast(windows.withColumn("term", F.col("terms")[0]["term"])), "term"))
    likely = (intersect(wanted(seeds, second), among(postings, windows.select(second["term"].alias("term"))), "left_semi")
              .select(PLACE).distinct().checkpoint())
    terms = likely.join(F.broadcast(windows), "window_id").withColumn("of", F.explode("terms"))
    found = intersect(wanted(terms, F.col("of")), among(postings, likely.select(DOCUMENT)), "inner")
    return (found.groupBy(*PLACE, "first", "size", "at").agg(F.max(F.col("position") == F.col("at")).alias("exact"))
            .groupBy(*PLACE, "first", "size").agg(F.count("*").alias("n"), F.min("exact").alias("exact")).where("n = size")
            .select(*DOCUMENT, "window_id", (F.col("anchor") - F.col("first")).alias("start"), "size", "exact"))


def phrase_matches(index: DataFrame, windows: DataFrame, slack: int = 0) -> DataFrame:
    """Where windows occur in an index: document, version (its key), window_id, start (word), size and exact.

    With `slack` above 0, places where all words of a window stand around its rarest one, at most so many words
    further away than the window is long, are matches too; these are not exact.
    """
    checkpoint_root(index.sparkSession)
    postings = index.where("term is not null").select("term", document_key(), "version", "position")
    ranked = by_rarity(postings, windows).checkpoint()
    scans = max(1, -(-ranked.count() // BROADCAST_ROWS))
    matches = [window_places(postings, ranked.where(F.pmod("window_id", F.lit(scans)) == scan), slack) for scan in range(scans)]
    return reduce(DataFrame.union, matches)


def search_items(index: DataFrame, items: DataFrame, length: int = 10, slack: int = 0) -> DataFrame:
    """What each document of an index shares with the items (item_id, text), in windows of `length` words.

    Returns for each indexed row doc_id, version (hash of the text), n_words, n_hit (words inside any occurrence of a
    window), item_ids (items with an occurring window, sorted as strings), n_near (further items that have all words of
    a window close together, if `slack` is above 0) and contaminated (n_hit > 0). Null texts have no words and are
    clean, and items without words match nothing. Repeated rows each get the same result.
    """
    checkpoint_root(index.sparkSession)
    windows = item_windows(items, length).checkpoint()
    matches = phrase_matches(index, windows, slack).checkpoint()

    end = F.col("start") + F.col("size")
    earlier = (Window.partitionBy(DOCUMENT).orderBy("start", end.desc())
               .rowsBetween(Window.unboundedPreceding, -1))
    covered = F.greatest(F.col("start"), F.coalesce(F.max(end).over(earlier), F.lit(0)))
    hits = (matches.where("exact").select(*DOCUMENT, F.greatest(end - covered, F.lit(0)).alias("fresh"))
            .groupBy(DOCUMENT).agg(F.sum("fresh").alias("n_hit")))
    found = (matches.groupBy(*DOCUMENT, "window_id").agg(F.max("exact").alias("exact"))
             .join(windows.select("window_id", F.col("item_id").cast("string").alias("item_id")), "window_id")
             .groupBy(*DOCUMENT, "item_id").agg(F.max("exact").alias("exact"))
             .groupBy(DOCUMENT).agg(F.array_sort(F.collect_list(F.when(F.col("exact"), F.col("item_id")))).alias("item_ids"),
                                    F.count_if(~F.col("exact")).alias("n_near")))
    texts = index.where("term is null").select("doc_id", document_key(), "version", F.col("position").cast("long").alias("n_words"))
    return (texts.join(found.join(hits, DOCUMENT, "left"), DOCUMENT, "left")
            .select("doc_id", "version", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
                    F.coalesce("n_near", F.lit(0)).alias("n_near"), F.col("n_hit").isNotNull().alias("contaminated")))


def contamination(docs: DataFrame, items: DataFrame, length: int = 10, slack: int = 0) -> DataFrame:
    """Index `docs` (doc_id, text) for this run and search it for the items; see `search_items`."""
    path = run_folder(docs.sparkSession, "positional-index")
    write_index(docs, path)
    remove_at_exit(docs.sparkSession, path)
    return search_items(docs.sparkSession.read.parquet(path), items, length, slack)

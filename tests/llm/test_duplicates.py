"""Near duplicates, repeated passages, benchmark passages and fingerprints against brute force on small tables."""

import hashlib
import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardwatch.functions.components import connected_components
from cardwatch.llm import decontamination, near_duplicates as near
from cardwatch.llm.decontamination import contamination, item_windows, phrase_matches, search_items, write_index
from cardwatch.llm.fingerprints import fingerprints_with_edits, likeness, signatures
from cardwatch.llm.hashing import shingles
from cardwatch.llm.near_duplicates import Likeness, near_duplicates
from cardwatch.llm.passages import Chunking, remove_repeated_passages
from tests.llm.rows import documents, invented, odd_documents


def edited(text, edits, seed):
    words, rng = text.split(" "), random.Random(seed)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10 ** 6)}"
    return " ".join(words)


def sets_of(rows, words):
    out = []
    for text in rows:
        found = (text or "").encode().lower().split()
        runs = {tuple(found[i:i + words]) for i in range(len(found) - words + 1)}
        out.append(runs if len(found) >= words else {tuple(found)} - {()})
    return out


def brute_force(ids, texts, likeness):
    sets = sets_of(texts, likeness.words)
    root = list(range(len(ids)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, j in itertools.combinations(range(len(ids)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= likeness.percent * len(sets[i] | sets[j]):
            root[top(i)] = top(j)
    lowest = {}
    for i, doc_id in enumerate(ids):
        if doc_id is not None:
            lowest[top(i)] = min(lowest.get(top(i), doc_id), doc_id)
    return sorted(str((doc_id, len(sets[i]), lowest.get(top(i)))) for i, doc_id in enumerate(ids))


@pytest.mark.parametrize("how", [Likeness(), Likeness(3, 90), Likeness(2, 60), Likeness(1, 100)])
def test_groups_equal_brute_force(spark, how):
    texts = []
    for seed, size in enumerate([4, 12, 25, 60, 150, 400]):
        base = invented(size, seed)
        texts += [base, base.upper(), base] + [edited(base, 1 + size * k // 100, k) for k in range(10)]
    ids = random.Random(2).sample(range(1000), len(texts))
    rows = near_duplicates(documents(spark, texts, ids), how).collect()
    assert sorted(str((r.doc_id, r.n_shingles, r.component_id)) for r in rows) == brute_force(ids, texts, how)


def test_groups_of_odd_rows(spark):
    docs = odd_documents(spark)
    rows = near_duplicates(docs).collect()
    given = docs.collect()
    want = brute_force([r.doc_id for r in given], [r.text for r in given], Likeness())
    assert sorted(str((r.doc_id, r.n_shingles, r.component_id)) for r in rows) == want
    assert near_duplicates(documents(spark, [])).isEmpty()


def test_linked_sets_share_a_sketch_block():
    rng = np.random.default_rng(3)
    for how in (Likeness(percent=80), Likeness(percent=90)):
        for size in (1, 5, 9, 10, 37, 200, 1500):
            one = np.unique(rng.integers(0, 2 ** 63, size, dtype=np.uint64))
            changed = size * (100 - how.percent) // (100 + how.percent)
            other = np.r_[one[changed:], rng.integers(0, 2 ** 63, changed, dtype=np.uint64)]
            assert np.intersect1d(near.sketch_keys(one, how), near.sketch_keys(np.unique(other), how)).size


def test_pairs_do_not_grow_with_the_square_of_a_shared_passage(spark):
    """Different documents that share a passage of 120 words, next to near copies of one another."""
    def pairs(count):
        passage = invented(120, 0)
        texts = [f"{invented(130, 1000 + i)} {passage} {invented(130, 5000 + i)}" for i in range(count)]
        docs = documents(spark, texts + [text + " end" for text in texts[:20]])
        keys = near.sketch_blocks(docs, Likeness()).groupBy("key").count().where("count > 1")
        links = near_duplicates(docs).where("component_id != doc_id").count()
        assert links == 20
        return keys.selectExpr("sum(count * (count - 1) / 2)").first()[0]

    assert pairs(400) < 3 * pairs(200)


def test_long_sketches_take_a_few_bytes_for_each_shingle():
    elements = near.shingles(" ".join(map(str, range(3_000))), 5)
    assert len(near.long_sketch(elements)) <= len(elements) / 4


def test_texts_to_compare_are_looked_up_without_a_shuffle_of_all_texts(spark):
    docs = documents(spark, ["a b c d e f", None, "g h i j k l", "a b c d e f"])
    wanted = docs.where("doc_id is not null").limit(2).select("doc_id")
    kept = docs.where(near.is_among(wanted)(F.xxhash64("doc_id")))
    assert "Exchange" not in kept._jdf.queryExecution().executedPlan().toString()
    assert {row.doc_id for row in kept.collect()} == {row.doc_id for row in wanted.collect()}
    assert docs.where(near.is_among(wanted.limit(0))(F.xxhash64("doc_id"))).isEmpty()


def test_sets_to_compare_take_one_python_step(spark):
    docs = documents(spark, [invented(20, 1), invented(20, 2), invented(20, 1)])
    sets = near.shingle_sets(docs, 5)
    second = sets.where("doc_id = 1").select("class_id")
    found = near.class_sets(docs, sets, second, 5)
    assert [row.class_id for row in found.collect()] == [row.class_id for row in second.collect()]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "MapInArrow" in plan and "ArrowEvalPython" not in plan


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(101, 100), (100, 102)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100, 102: 100}


def test_shingles_ignore_case_and_spacing():
    assert np.array_equal(shingles("A b\n c  D", 3), shingles("a B c d", 3))
    assert len(shingles("a b", 3)) == 1 and not len(shingles(" \n", 3)) and not len(shingles(None, 3))


def test_repeated_passages_stay_in_the_first_document(spark):
    passage = invented(60, 99)
    texts = [invented(120, i) + (" " + passage + " " if i % 2 else " ") + invented(90, 100 + i) for i in range(8)]
    rows = {r.doc_id: r for r in remove_repeated_passages(documents(spark, texts)).collect()}
    assert all(rows[i].text == texts[i] and rows[i].n_removed == 0 for i in (0, 1, 2, 4, 6))
    for i in (3, 5, 7):
        assert 30 <= rows[i].n_removed <= 60 and passage not in rows[i].text
        kept, at = "", 0
        for start, length in rows[i].removed:
            kept, at = kept + texts[i][at:start], start + length
            assert texts[i][start:start + length].strip() in passage
        assert rows[i].text == kept + texts[i][at:]
        assert rows[i].n_words == len(texts[i].split())


def test_repeated_passages_of_odd_rows(spark):
    docs = odd_documents(spark)
    cleaned = remove_repeated_passages(docs)
    assert cleaned.columns == [*docs.columns, "n_words", "n_removed", "removed"]
    assert cleaned.where("n_removed > 0").isEmpty()  # ids repeat, but no passage is in two documents
    assert cleaned.count() == docs.count()
    assert cleaned.where("text is null").count() == 2
    copies = remove_repeated_passages(documents(spark, [invented(80, 1)] * 3, [4, 2, 9]), Chunking())
    assert {r.doc_id: r.text == "" for r in copies.collect()} == {2: False, 4: True, 9: True}
    assert remove_repeated_passages(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("doc_id", [None, 4])
def test_repeated_passages_of_documents_with_one_id(spark, doc_id):
    passage = invented(60, 99)
    texts = [f"{invented(80, i)} {passage} {invented(80, 50 + i)}" for i in range(5)]
    rows = remove_repeated_passages(documents(spark, texts, [doc_id] * 5)).collect()
    assert sorted(r.n_removed >= 30 for r in rows) == [False] + [True] * 4
    assert sum(passage in r.text for r in rows) == 1


WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def test_contamination_equals_brute_force(spark):
    items = [(1, invented(30, 1)), (20, invented(14, 2)), (3, "Kalo vor"), (4, None), (5, "..."), (6, invented(30, 1)), (7, "Ñu É")]
    texts = [invented(50, 5) + " " + items[0][1] + " ka", items[1][1].replace(" ", " - ").upper(), "kalo VOR; kalo vor vor",
             items[0][1][20:110], invented(80, 6), None, "", "ñu é Ñu É"]
    docs, given = documents(spark, texts), spark.createDataFrame(items, "item_id long, text string")
    windows = {}
    for item_id, text in items:
        words = words_of(text)
        for i in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[i:i + 10]), set()).add(str(item_id))
    for row in contamination(docs, given).collect():
        words, hit, found = words_of(texts[row.doc_id]), set(), set()
        for window, ids in windows.items():
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i:i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    found |= ids
        assert (row.n_words, row.n_hit, row.item_ids, row.contaminated) == (len(words), len(hit), sorted(found), bool(hit))


def test_contamination_of_odd_rows(spark):
    docs, items = odd_documents(spark), spark.createDataFrame([("a", "same id another text under the")], "item_id string, text string")
    assert contamination(docs, items).count() == docs.count()
    none = contamination(docs, items.limit(0))
    assert none.count() == docs.count() and none.where("contaminated").isEmpty()
    assert contamination(documents(spark, []), items).isEmpty()


def test_proximity_matches(spark, tmp_path):
    docs = documents(spark, ["red green blue", "blue x green red", "blue x x x x green x x x x red"])
    items = spark.createDataFrame([(1, "red green blue")], "item_id long, text string")
    write_index(docs, str(tmp_path / "index"))
    index, windows = spark.read.parquet(str(tmp_path / "index")), item_windows(items, 10)
    assert phrase_matches(index, windows).count() == 1
    found = phrase_matches(index, windows, slack=2).select("document", "exact").distinct().collect()
    assert sorted(map(tuple, found)) == [(0, True), (1, False)]
    rows = search_items(index, items, slack=2).orderBy("doc_id").select("n_hit", "item_ids", "n_near", "contaminated").collect()
    assert [tuple(row) for row in rows] == [(3, ["1"], 0, True), (0, [], 1, False), (0, [], 0, False)]


def test_proximity_equals_brute_force(spark):
    words = [random.Random(seed).choices("abcdefgh", k=60) for seed in range(40)]
    items = [(i, " ".join(random.Random(-i).sample("abcdefgh", 4))) for i in range(1, 30)]
    docs, slack = documents(spark, [" ".join(text) for text in words]), 1
    rows = contamination(docs, spark.createDataFrame(items, "item_id long, text string"), slack=slack).collect()
    for row in rows:
        text = words[row.doc_id]
        exact = {str(i) for i, item in items if item in " ".join(text)}
        counts = Counter(itertools.chain(*words))
        near = set()
        for i, item in items:
            terms = item.split()
            rarest, reach = min(terms, key=lambda term: (counts[term], terms.index(term))), len(terms) - 1 + slack
            if any(word == rarest and {*terms} <= {*text[max(0, at - reach):at + reach + 1]} for at, word in enumerate(text)):
                near.add(str(i))
        assert exact <= near and (row.item_ids, row.n_near) == (sorted(exact), len(near - exact))
    assert any(row.n_near for row in rows) and any(row.item_ids for row in rows)


def test_one_index_answers_many_benchmarks(spark, tmp_path, monkeypatch):
    texts = [invented(60, seed) for seed in range(20)]
    write_index(documents(spark, texts), str(tmp_path / "index"))
    index = spark.read.parquet(str(tmp_path / "index"))
    monkeypatch.setattr(decontamination, "BROADCAST_ROWS", 7)
    for first in (0, 10):
        items = [(i, " ".join(texts[i].split()[20:35])) for i in range(first, first + 4)]
        rows = search_items(index, spark.createDataFrame(items, "item_id long, text string")).where("contaminated").collect()
        assert {(row.doc_id, *row.item_ids) for row in rows} == {(i, str(i)) for i, _ in items}
        assert all(row.n_hit == 15 for row in rows)


def test_fingerprints_of_edited_texts(spark):
    texts = [invented(200, i) for i in range(30)] + [None, "", "one", "..."]
    ids = random.Random(4).sample(range(500), len(texts))
    rows = {r.doc_id: r for r in fingerprints_with_edits(documents(spark, texts, ids), slices=5).collect()}
    order = sorted(range(len(ids)), key=ids.__getitem__)
    for i, j in zip(order, order[1:] + order[:1]):
        one, other, row = texts[i] or "", texts[j] or "", rows[ids[i]]
        text = one[:len(one) - len(one) // 4] + other[:len(one) // 4]
        assert (row.n_chars, row.edited_sha256) == (len(one), hashlib.sha256(text.encode()).hexdigest())
        if len(one) > 100:
            assert row.near_edited > 0.4 and row.near_next < 0.2
    assert len(rows) == len(texts)


def test_one_more_word_changes_fingerprints_little():
    for seed in range(20):
        words = invented(200, seed).split(" ")
        for n in range(8, 200):
            assert likeness(signatures(" ".join(words[:n])), signatures(" ".join(words[:n + 1]))) > 0.6


def test_likeness_is_that_of_the_sets():
    texts = [invented(n, seed) for n in (1, 5, 40, 300) for seed in range(3)]
    texts += [edited(text, 4, 1) for text in texts[6:]]
    for one, other in itertools.product(map(signatures, texts), repeat=2):
        exact = len({*one} & {*other}) / len({*one} | {*other})
        assert likeness(one, other) == (exact if exact >= 0.05 else pytest.approx(exact, abs=0.05))


def test_fingerprints_of_odd_rows(spark):
    docs = odd_documents(spark)
    assert fingerprints_with_edits(docs, slices=3).count() == docs.count()
    assert fingerprints_with_edits(documents(spark, [])).isEmpty()
    assert fingerprints_with_edits(documents(spark, ["only one"])).count() == 1
    assert likeness(signatures("a b c"), signatures("a b c")) == 1 == likeness(signatures(""), signatures(None))
    assert likeness(signatures("some words"), signatures("")) == 0

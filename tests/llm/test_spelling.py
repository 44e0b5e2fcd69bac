"""Spelling variants against a comparison of all pairs of words."""

import itertools
import random
import re
import zlib
from collections import Counter

import pytest

from cardwatch.llm.queries import spelling_variants
from cardwatch.llm.spelling import GramIndex, near_words, spelling_groups, word_counts
from tests.llm.rows import documents, odd_documents


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute_force(counts):
    near = {word: [] for word in counts}
    for a, b in itertools.combinations(counts, 2):
        if one_edit(a, b):
            near[a].append(b)
            near[b].append(a)
    form = {}
    for word, found in near.items():
        best = min(found, key=lambda w: (-counts[w], w), default=None)
        form[word] = best if best and counts[best] >= 2 * counts[word] else None

    def root(word):
        return root(form[word]) if form[word] else word

    return {(w, form[w], root(w), counts[w], len(near[w]), counts[form[w]] if form[w] else None) for w in counts}


def invented_words(count, seed):
    """Made-up words, many of them one or two letters apart."""
    rng, words = random.Random(seed), set()
    while len(words) < count:
        word = "".join(rng.choices(["aa", "an", "ne", "ß", "é", "t", "tt", "o"], k=rng.randint(3, 5)))
        words |= {word, word[1:], word[:2] + word[3:], word + "s", word[:-1] + rng.choice("xÿaé")}
    return {word: rng.choice([3, 3, 4, 6, 7, 12, 25, 60]) for word in sorted(words) if len(word) > 1}


@pytest.mark.parametrize("index", [GramIndex(), GramIndex(50, 3), GramIndex(30, 5), GramIndex(1, 2)])
def test_groups_equal_brute_force(spark, index):
    counts = invented_words(400, 4)
    words = spark.createDataFrame([*counts.items()], "word string, n long")
    rows = [tuple(row) for row in spelling_groups(words, index).collect()]
    assert len(rows) == len(counts) and set(rows) == brute_force(counts)
    pairs = [tuple(sorted((r.a, r.b))) for r in near_words(words, index).collect()]
    assert len(pairs) == len(set(pairs)) > 300


def test_words_of_odd_documents(spark, tmp_path):
    base = "thousand Thousand THOUSAND naïve Élan straße weather wether weather x" + " committee" * 3
    given = [(i, base) for i in range(300)] + [(r.doc_id, r.text) for r in odd_documents(spark).collect()]
    docs = documents(spark, [text for _, text in given], [i for i, _ in given])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    counts = Counter()
    for doc_id, text in given:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            counts[run if h % 97 else run[:h % len(run)] + run[h % len(run) + 1:]] += 1
    found = {r.word: r.n for r in word_counts(docs, typo_one_in=97).collect()}
    assert found == counts
    counts = {word: n for word, n in counts.items() if len(word) >= 5 and n >= 3}
    assert {tuple(row) for row in spelling_variants(spark, str(tmp_path)).collect()} == brute_force(counts)


def test_no_words(spark):
    assert spelling_groups(word_counts(documents(spark, [None, "", "123"]))).isEmpty()
    assert spelling_groups(word_counts(documents(spark, []))).isEmpty()

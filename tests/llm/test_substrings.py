"""Removal of repeated strings against a search of all windows of all texts."""

import glob
import os
import random

import numpy as np
import pytest

from cardwatch.llm import substrings
from cardwatch.llm.substrings import borders, remove_repeated_strings, suffix_order
from cardwatch.session import run_folder
from tests.llm.rows import documents, invented, odd_documents


def brute_force(rows, length=50):
    first = {}
    for doc_id, text in rows:
        raw, place = (text or "").encode(), float("inf") if doc_id is None else doc_id
        for i in range(len(raw) - length + 1):
            first[raw[i:i + length]] = min(place, first.get(raw[i:i + length], place))
    out = []
    for doc_id, text in rows:
        raw, place = (text or "").encode(), float("inf") if doc_id is None else doc_id
        gone = np.zeros(len(raw) + 2, np.int8)
        for i in range(len(raw) - length + 1):
            if first[raw[i:i + length]] < place:
                gone[i + 1:i + length + 1] = 1
        kept = bytes(b for b, g in zip(raw, gone[1:-1]) if not g)
        out.append((doc_id, len(raw), kept, int(gone.sum()), int((np.diff(gone) == 1).sum())))
    return sorted(out, key=str)


def removed(docs, length=50):
    return sorted(((r.doc_id, r.n_bytes, bytes(r.kept), r.n_removed, r.n_spans)
                   for r in remove_repeated_strings(docs, length).collect()), key=str)


def texts_with_passages():
    rng, texts = random.Random(8), []
    passages = [invented(n, n) for n in (6, 8, 9, 10, 12, 30, 80)] + ["ab" * 60, "x" * 140, "é" * 70]
    for seed in range(60):
        text = invented(rng.randint(0, 60), 100 + seed)
        for _ in range(rng.randint(0, 3)):
            at = rng.randint(0, len(text))
            text = text[:at] + rng.choice(passages)[rng.randint(0, 9):] + text[at:]
        texts.append(text)
    return texts + texts[:5] + [texts[7][:80], texts[8][:49], texts[9][20:] + "end"]


@pytest.mark.parametrize("piece,crowded", [(1 << 20, 10_000), (300, 3)])
def test_equals_a_search_of_all_windows(spark, monkeypatch, piece, crowded):
    monkeypatch.setattr(substrings, "PIECE", piece)
    monkeypatch.setattr(substrings, "CROWDED", crowded)
    texts = texts_with_passages()
    ids = random.Random(1).sample(range(500), len(texts))
    want = brute_force([*zip(ids, texts)])
    assert removed(documents(spark, texts, ids).repartition(5)) == want and sum(row[3] > 0 for row in want) > 25


def test_odd_rows(spark):
    docs = odd_documents(spark)
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    more = rows + [(3, "early " + rows[0][1][100:900]), (None, rows[0][1][:300]), (20, "x" * 60)]
    assert removed(documents(spark, [text for _, text in more], [i for i, _ in more])) == brute_force(more)
    assert removed(docs) == brute_force(rows)
    assert remove_repeated_strings(documents(spark, [])).isEmpty()


def test_borders_part_suffixes_by_common_bytes():
    rng = random.Random(3)
    for _ in range(30):
        strings = [bytes(rng.choices([1, 2, 3], k=rng.randint(1, 40))) for _ in range(rng.randint(1, 12))]
        data = np.frombuffer(b"\0".join(strings) + b"\0", np.uint8)
        ends = np.flatnonzero(data == 0)
        left = ends[np.searchsorted(ends, np.arange(len(data)))] - np.arange(len(data))
        suffixes = [data[i:i + n].tobytes() for i, n in enumerate(left)]
        order = suffix_order(data, left)
        assert order.tolist() == sorted(range(len(data)), key=lambda i: (suffixes[i], i))
        for length in (1, 2, 5, 9):
            border = borders(data, order, length)
            for row in range(1, len(data)):
                one, other = suffixes[order[row - 1]], suffixes[order[row]]
                assert border[row] == (one[:length] != other[:length] or min(len(one), len(other)) < length)


def test_stretches_are_gone_once_repeats_are_known(spark):
    texts = [invented(200, seed) for seed in (1, 2, 1)]
    before = set(glob.glob(f"{folder_of(spark)}/*/*"))
    kept = remove_repeated_strings(documents(spark, texts))
    left = {os.path.basename(path) for path in set(glob.glob(f"{folder_of(spark)}/*/*")) - before}
    assert left == {"spans"}
    assert [row.n_removed for row in kept.orderBy("doc_id").collect()] == [0, 0, len(texts[2].encode())]


def folder_of(spark):
    return os.path.dirname(run_folder(spark, "repeated-strings")).removeprefix("file:")

"""Token ids and counts against the tokenizer libraries, and exact round trips through packing and token files."""

import random

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cardwatch.llm.packing import Packing, pack_documents
from cardwatch.llm.token_counts import SplicedCounter, count_tokens
from cardwatch.llm.token_files import read_token_files, write_token_files
from cardwatch.llm.tokens import WordEncoder, tokenizer_path, word_encoder
from cardwatch.session import run_folder
from tests.llm.rows import documents, invented, odd_documents

VOCABULARIES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
TEXTS = st.text(st.sampled_from(" \n\t\x1c　aAbß'sdé́Σ1,.<|漢𠀀"), max_size=60)


@pytest.fixture(scope="module", params=VOCABULARIES)
def both(request):
    path = tokenizer_path(request.param)
    return WordEncoder(path, kept_words=50), Tokenizer.from_file(path)


@settings(max_examples=400, deadline=None)
@given(text=TEXTS)
def test_words_encoded_apart_equal_the_whole_text(both, text):
    encoder, library = both
    assert np.frombuffer(encoder.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", VOCABULARIES)
def test_marks_behind_words_need_no_new_encoding(name):
    encoder, library = WordEncoder(tokenizer_path(name)), Tokenizer.from_file(tokenizer_path(name))
    words = ["a", *(f"wörd{chr(97 + i)}" for i in range(20))]
    encoder.encode(" ".join([*words, "., ? ! &&& a. a, a? a! a&&&"]))
    calls, encode = [], encoder._ids
    encoder._ids = lambda text: calls.append(text) or encode(text)
    text = " ".join(word + mark for mark in [".", ",", "?", "!", "&&&"] for word in words).replace("wörda.", "a.", 1)
    assert np.frombuffer(encoder.encode("a" + text[1:]), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
    assert not calls


@pytest.mark.parametrize("text", [
    "don't 'stop' it's-'s x'S", "a\n\n\nb\n\tc  d \n e\t", "x<|endoftext|>y <|startoftext|> z", "=\u0338 e\u0301a o\u0308. a\u00a0 b",
    "3.5, x2 2x ²a Ⅷb -3 (a) \"b\"", "İstanbul Ωmega.a ªb µ ×a÷", "漢字。a漢.b", " lead", "trail ", "\n", "a\r\nb\x1c c\x85d"])
def test_parts_are_only_cut_where_tokens_end(both, text):
    encoder, library = both
    for whole in (text, text.replace(" ", "\n"), f"{text}{text}"):
        assert np.frombuffer(encoder.encode(whole), "<u4").tolist() == library.encode(whole, add_special_tokens=False).ids


def expected(docs, name, end_id):
    library = Tokenizer.from_file(tokenizer_path(name))
    return sorted((-1 if r.doc_id is None else r.doc_id, library.encode(r.text or "", add_special_tokens=False).ids + [end_id])
                  for r in docs.collect())


def test_packing_holds_each_token_once(spark):
    docs, packing = odd_documents(spark), Packing(sequence_tokens=64, group_tokens=5000)
    pieces = pack_documents(docs.coalesce(1), tokenizer_path(VOCABULARIES[1]), 1, packing).toPandas()
    sequences = pieces.groupby("sequence_id")
    assert sequences.length.sum().max() <= 64
    for _, sequence in sequences:
        ordered = sequence.sort_values("offset")
        assert ordered.offset.tolist() == [0, *ordered.length.cumsum()[:-1]]
    assert 64 * len(sequences) - pieces.length.sum() < 64 * 12  # less than one sequence for each group
    total = sum(len(ids) for _, ids in expected(docs, VOCABULARIES[1], 1))
    assert pieces.length.sum() == total
    long = pieces[(pieces.doc_id == 11)].sort_values("start")
    ids = np.concatenate([np.frombuffer(x, "<u4") for x in long.ids]).tolist()
    assert (11, ids) in expected(docs, VOCABULARIES[1], 1)


def test_packing_balances_cost():
    from cardwatch.llm.packing import assign

    rng, packing = random.Random(1), Packing()
    lengths = [rng.choice([30, 200, 900, 2047]) for _ in range(2000)]
    costs: dict[int, float] = {}
    for _, _, length, sequence, _ in assign(lengths, packing):
        costs[sequence] = costs.get(sequence, 0) + length + packing.quadratic * length ** 2
    in_order, filled = [0.0], 0
    for length in lengths:  # filling one sequence after the other instead
        if filled + length > 2048:
            in_order.append(0.0)
            filled = 0
        filled += length
        in_order[-1] += length + packing.quadratic * length ** 2
    assert np.std([*costs.values()]) < np.std(in_order)


@pytest.mark.parametrize("name", VOCABULARIES)
def test_token_files_round_trip(spark, name):
    docs, folder = odd_documents(spark), run_folder(spark, "test-token-files")
    write_token_files(docs, folder, tokenizer_path(name), 2)
    read = read_token_files(spark, folder).toPandas().sort_values("start")
    rows = [(-1 if np.isnan(i) else int(i), np.frombuffer(ids, "<u4").tolist()) for i, ids in zip(read.doc_id, read.ids)]
    assert sorted(rows) == expected(docs, name, 2)
    assert [i for i, _ in rows] == sorted(i for i, _ in rows)
    assert read.start.tolist() == [0, *read.n_tokens.cumsum()[:-1]]
    some = read_token_files(spark, folder, [8, 13]).toPandas()
    assert sorted(some.doc_id) == [8, 13]
    assert set(some.start) <= set(read.start)


def test_token_files_of_an_empty_table(spark):
    folder = run_folder(spark, "test-token-files")
    write_token_files(documents(spark, []), folder, tokenizer_path(VOCABULARIES[0]), 2)
    assert read_token_files(spark, folder).isEmpty()


def test_spliced_counts_equal_the_library(spark):
    path = tokenizer_path("piece_bpe_32k.model")
    library, counter = sentencepiece.SentencePieceProcessor(model_file=path), SplicedCounter(path, chunk=50, overlap=8)
    texts = [invented(n, n) for n in (1, 30, 700)] + ["x" * 900, " " * 400, "漢字" * 300, "a  b" * 200, "<s>é ▁x\n" * 80, ""]
    assert [counter.count(text) for text in texts] == [len(library.encode(text)) for text in texts]
    rows = count_tokens(odd_documents(spark), path).collect()
    want = [(r.doc_id, len((r.text or "").encode()), len(library.encode(r.text or ""))) for r in odd_documents(spark).collect()]
    assert sorted(map(str, map(tuple, rows))) == sorted(map(str, want))


def test_workers_keep_as_many_parts_as_asked():
    path = tokenizer_path(VOCABULARIES[1])
    encoder, library = word_encoder(path, 100), Tokenizer.from_file(path)
    for text in [invented(30, seed) for seed in range(60)]:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
        assert len(encoder._parts) + len(encoder._older) <= 100 + 2 * 30 * 2

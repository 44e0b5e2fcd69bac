"""Cost-balanced packing of tokenized documents into training sequences.

A training step waits for its slowest sequence, so sequences should cost alike and not only be equally full.
The cost of a piece of n tokens is taken as linear * n + quadratic * n^2, the second part being attention within
the piece. Each task packs its documents in groups of a few million tokens:

* a document longer than a sequence first fills whole sequences, and its rest is packed with the others;
* the rests go in descending order to the sequence of the lowest cost that still has room;
* a rest that fits nowhere whole is cut, and its parts go by the same rule.

A group has as few sequences as hold its tokens, so its padding is less than one sequence. Groups never leave
their task: packing needs no shuffle, and a retried task packs the same documents in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from cardwatch.llm.tokens import KEPT_PARTS, WordEncoder, word_encoder

PIECE_SCHEMA = ("doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
ARROW_SCHEMA = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                          ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])


@dataclass(frozen=True)
class Packing:
    """Parameters: tokens of a sequence, cost of a piece, and the size of the groups packed together.

    Each Python worker keeps the ids of `kept_parts` parts of texts. Fewer take less memory and more time. Without
    `keep_encoder`, each task loads the vocabulary anew and frees its memory for what runs after it.
    """

    sequence_tokens: int = 2048
    linear: float = 1.0
    quadratic: float = 1 / 4096
    group_tokens: int = 2_000_000
    group_documents: int = 20_000
    kept_parts: int = KEPT_PARTS
    keep_encoder: bool = True


def assign(lengths: list[int], packing: Packing) -> list[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) that hold each token of the group once."""
    full = packing.sequence_tokens
    pieces, rests, used = [], [], 0
    for doc, length in enumerate(lengths):
        for start in range(0, length - full + 1, full):
            pieces.append((doc, start, full, used, 0))
            used += 1
        if length % full:
            rests.append((length % full, doc))
    rests.sort(key=lambda rest: (-rest[0], rest[1]))
    room = np.full(-(-sum(length for length, _ in rests) // full), full)
    cost = np.zeros(len(room))
    for length, doc in rests:
        start = lengths[doc] - length
        while length:
            fits = room >= length
            if not fits.any():
                fits = room > 0
            at = int(np.argmin(np.where(fits, cost, np.inf)))
            part = min(length, int(room[at]))
            pieces.append((doc, start, part, used + at, full - int(room[at])))
            cost[at] += packing.linear * part + packing.quadratic * part * part
            room[at] -= part
            start, length = start + part, length - part
    return pieces


def _packed(doc_ids: list[int | None], ids: list[bytes], first_sequence: int, packing: Packing) -> pa.RecordBatch:
    lengths = [len(x) // 4 for x in ids]
    rows = sorted(assign(lengths, packing), key=lambda piece: (piece[3], piece[4]))
    return pa.RecordBatch.from_arrays([
        pa.array([doc_ids[doc] for doc, *_ in rows], pa.int64()),
        pa.array([start for _, start, *_ in rows], pa.int64()),
        pa.array([length for _, _, length, *_ in rows], pa.int64()),
        pa.array([ids[doc][4 * start:4 * (start + length)] for doc, start, length, *_ in rows], pa.binary()),
        pa.array([lengths[doc] for doc, *_ in rows], pa.int64()),
        pa.array([first_sequence + sequence for *_, sequence, _ in rows], pa.int64()),
        pa.array([offset for *_, offset in rows], pa.int64()),
    ], schema=ARROW_SCHEMA)


def pack_documents(docs: DataFrame, vocabulary: str, end_id: int, packing: Packing = Packing()) -> DataFrame:
    """Pack the texts of `docs` (doc_id, text; other columns are ignored).

    Returns one row per piece: its document and place there, its ids (little-endian unsigned 32-bit), the
    document's number of tokens with `end_id`, the sequence and the place in it. A null or empty text is one
    `end_id`; repeated rows and null doc_ids are packed as documents of their own; an empty table gives no rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        load = word_encoder if packing.keep_encoder else WordEncoder
        encoder, end = load(vocabulary, packing.kept_parts), int(end_id).to_bytes(4, "little")
        sequence = TaskContext.get().partitionId() << 32
        doc_ids, ids, tokens = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                doc_ids.append(doc_id)
                ids.append(encoder.encode(text.as_py()) + end)
                tokens += len(ids[-1]) // 4
                if tokens >= packing.group_tokens or len(ids) >= packing.group_documents:
                    packed = _packed(doc_ids, ids, sequence, packing)
                    yield packed
                    sequence = packed.column("sequence_id")[-1].as_py() + 1
                    doc_ids, ids, tokens = [], [], 0
        if ids:
            yield _packed(doc_ids, ids, sequence, packing)
        if not packing.keep_encoder:
            pa.default_memory_pool().release_unused()

    return docs.select("doc_id", "text").mapInArrow(run, PIECE_SCHEMA)

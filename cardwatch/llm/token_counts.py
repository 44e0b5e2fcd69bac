"""Token counts of whole texts with a sentencepiece model, also of texts too long to encode at once.

A long text is encoded in overlapping chunks whose tokens carry their places. Where two neighbouring chunks both
start a token at the same place within their overlap, and the model has no piece that could join the characters
on both sides of it, the whole text starts a token there too: no merge can ever cross that place, so each side is
encoded as if the other were absent. The counts are spliced there. If an overlap has no such place, the next
chunk starts further back, in the worst case where the one before it began, as one longer chunk.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

SPACE = "▁"
COUNT_SCHEMA = "doc_id long, n_bytes long, n_tokens long"


class SplicedCounter:
    """Counts tokens as the sentencepiece library does, `chunk` characters at a time."""

    def __init__(self, model: str, chunk: int = 20_000, overlap: int = 200):
        import sentencepiece

        self._model = sentencepiece.SentencePieceProcessor(model_file=model)
        self._chunk, self._overlap = chunk, overlap
        pieces = (self._model.id_to_piece(i) for i in range(self._model.get_piece_size()))
        self._joined = {pair for piece in pieces for pair in zip(piece, piece[1:], strict=False)}

    def count(self, text: str | None) -> int:
        """Number of tokens of a text; a null text has none."""
        if not text:
            return 0
        if len(text) <= self._chunk + self._overlap:
            return len(self._model.encode(text, num_threads=1))
        total, begin, end, back = 0, 0, self._chunk, self._overlap
        tokens = self._starts(text, begin, end)
        while end < len(text):
            if end - back <= begin:  # the overlap is as wide as the chunk: go on with one longer chunk
                end, back = min(len(text), end + self._chunk), self._overlap
                tokens = self._starts(text, begin, end)
                continue
            following = self._starts(text, end - back, min(len(text), end + self._chunk))
            at = self._common(text, tokens, following)
            if at is None:
                back *= 4
                continue
            total += bisect_left(tokens, at)
            tokens = following[bisect_left(following, at):]
            begin, end, back = at, min(len(text), end + self._chunk), self._overlap
        return total + len(tokens)

    def _starts(self, text: str, begin: int, end: int) -> list[int]:
        """Where the tokens of text[begin:end] start in the whole text."""
        return [begin + start for start, _ in self._model.encode_as_offset_mapping(text[begin:end])["offsets"]]

    def _common(self, text: str, before: list[int], after: list[int]) -> int | None:
        """The middle one of the places where both chunks start a token that no piece can join to the last."""
        places = sorted({*before[bisect_left(before, after[0] + 1):]}.intersection(after))
        stable = [at for at in places if self._apart(text[at - 1], text[at])]
        return stable[len(stable) // 2] if stable else None

    def _apart(self, left: str, right: str) -> bool:
        return (left.replace(" ", SPACE), right.replace(" ", SPACE)) not in self._joined


@cache
def spliced_counter(model: str) -> SplicedCounter:
    """The counter of a model file, shared by the tasks of a Python worker."""
    return SplicedCounter(model)


def count_tokens(docs: DataFrame, model: str) -> DataFrame:
    """Bytes and tokens of each text of `docs` (doc_id, text), without begin and end tokens.

    Returns doc_id, n_bytes (UTF-8) and n_tokens for each row. Null and empty texts have none.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = spliced_counter(model)
        for batch in batches:
            texts = batch.column(1)
            sizes = pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64())
            tokens = pa.array([counter.count(text.as_py()) for text in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), sizes, tokens], ["doc_id", "n_bytes", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(run, COUNT_SCHEMA)

"""Token ids of whole texts from byte-pair vocabularies of the `tokenizers` library.

No token of these vocabularies spans the start or end of a run of letters, other than a space before it. A text can
therefore be cut there, each distinct part encoded once by the library, and the ids joined again. The result equals
encoding the whole text in one call, and memory does not grow with the text.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import cache
from operator import itemgetter

import numpy as np

SPACES = r"\t\n\r "
#: Letters that neither compose with their neighbours nor change in number when written small.
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
#: Marks that tokens keep apart from letters. An apostrophe is none of them: it can belong to the letters after it.
MARKS = r"!-&(-/:-@\[-`{-~"
ALONE = rf"(?![^{SPACES}{LETTERS}{MARKS}])"
#: Parts of a text: letters, marks or, where other characters touch them, all up to the next space; each with one
#: space before it. Further spaces are parts of their own.
PART = re.compile(rf"[{SPACES}]?(?:[{LETTERS}]++{ALONE}|[{MARKS}]++{ALONE}|[^{SPACES}]++)|[{SPACES}]+(?![^{SPACES}])")
SPACED_LETTERS = re.compile(rf"[{SPACES}][{LETTERS}]+")
#: A single space between visible characters: the only place where texts with rare kinds of spaces are cut.
WORD_BREAK = re.compile(r"(?<=\S) (?=\S)")
#: Distinct parts kept per Python worker, at most; those not met for the longest time go first.
KEPT_PARTS = 500_000


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in `folder`, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordEncoder:
    """Encodes whole texts, without added special tokens, truncation or padding."""

    def __init__(self, path: str, kept_words: int = KEPT_PARTS):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added = self._tokenizer.get_added_tokens_decoder()
        self._added = [token.content for token in added.values()]
        # a special token ends what stands before it, so parts can be encoded in one call with it between them
        self._mark_id, self._mark = next((i, token.content) for i, token in added.items()
                                         if token.special and not token.lstrip and not token.rstrip)
        tokens = [token for token, _ in sorted(self._tokenizer.get_vocab().items(), key=itemgetter(1))]
        # letters after a space start at a token that holds the space, or after one that ends a word
        self._opens = np.array([token[0] in "ĉĊčĠ" for token in tokens])
        self._closes = np.array([token.endswith("</w>") for token in tokens])
        self._kept_words = kept_words
        self._parts: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}

    def vocabulary_size(self) -> int:
        return self._tokenizer.get_vocab_size()

    def _ids(self, text: str) -> bytes:
        return array("I", self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids).tobytes()

    def _learn(self, parts: set[str]) -> bool:
        """Encode parts of a text; false if one can't be cut off from its neighbours."""
        known = [part for part in parts if part in self._older]
        self._parts.update(zip(known, map(self._older.__getitem__, known), strict=True))
        parts = parts.difference(known)
        letters = [*filter(SPACED_LETTERS.fullmatch, parts)]
        others = [*parts.difference(letters)]
        if any(part.strip("\t\n\r ") != part.strip() for part in others):
            return False
        if letters:
            raw = self._ids("".join(letters))
            ids = np.frombuffer(raw, "<u4")
            starts = np.flatnonzero(self._opens[ids] | np.concatenate([[True], self._closes[ids[:-1]]]))
            self._keep(letters, raw, starts.tolist(), [*starts[1:].tolist(), len(ids)])
        if others:
            raw = self._ids(self._mark.join(others))
            ends = np.flatnonzero(np.frombuffer(raw, "<u4") == self._mark_id)
            self._keep(others, raw, [0, *(ends + 1).tolist()], [*ends.tolist(), len(raw) // 4])
        return True

    def _keep(self, parts: list[str], raw: bytes, starts: list[int], ends: list[int]) -> None:
        for part, start, end in zip(parts, starts, ends, strict=True):
            self._parts[part] = raw[4 * start:4 * end]

    def encode(self, text: str | None) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit bytes; a null text has none."""
        if not text:
            return b""
        if len(self._parts) > self._kept_words // 2:
            self._parts, self._older = {}, self._parts
        if any(token in text for token in self._added):
            return self._encode_carefully(text)
        parts = PART.findall(text)
        new = set(parts).difference(self._parts)
        if new and not self._learn(new):
            return self._encode_carefully(text)
        return b"".join(map(self._parts.__getitem__, parts))

    def _encode_carefully(self, text: str) -> bytes:
        """Encode a text that has special tokens, or rare kinds of spaces beside others."""
        first, *rest = WORD_BREAK.split(text)
        return self._ids(first) + b"".join([self._parts.get(" " + word) or self._ids(" " + word) for word in rest])


@cache
def word_encoder(path: str, kept_parts: int = KEPT_PARTS) -> WordEncoder:
    """The encoder of a vocabulary file, shared by the tasks of a Python worker and kept as long as the worker."""
    return WordEncoder(path, kept_parts)

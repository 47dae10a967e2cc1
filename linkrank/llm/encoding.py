"""Text to token ids, running the tokenizer once for each distinct word.

A byte-level BPE vocabulary whose words may start with one space never joins
characters across a space that stands before a word. A text can therefore be
cut at such spaces, and every piece encoded on its own. Most words of a corpus
repeat, so a worker keeps the ids of the words it has seen.
"""

from __future__ import annotations

import functools
import os
import re

import numpy as np
from tokenizers import Tokenizer

MAX_WORDS = 700_000  # distinct words a worker remembers, about 150 MB
_LONG_WORD = 64  # longer pieces are encoded each time
_PER_STRING = 20  # new words that the tokenizer gets as one string; longer strings take more time a word
_PER_ROUND = 1 << 20  # characters split into words at a time
_SPACE_RUN = re.compile(r"\s \s|  ")  # here a cut at a space could change the ids


def default_tokenizer_file() -> str:
    """The byte-level BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class TextEncoder:
    """Encodes batches of texts exactly as ``Tokenizer.encode`` does, without special tokens added."""

    def __init__(self, tokenizer_file: str, max_words: int = MAX_WORDS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task owns one core
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, i in vocabulary.items():  # byte-level tokens hold one character for each byte
            self._token_bytes[i] = len(token)
        self._max_words = max_words
        self._codes: dict[str, int] = {}
        self._ids = np.zeros(1 << 16, np.uint32)
        self._ends = np.zeros((1 << 16) + 1, np.int64)  # word c has ids[ends[c]:ends[c + 1]]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """One array of unsigned 32-bit ids for each text."""
        out, start, size = [], 0, 0
        for end, text in enumerate(texts, 1):
            size += len(text)
            if size >= _PER_ROUND or end == len(texts):
                out += self._encode(texts[start:end])
                start, size = end, 0
        return out

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        pieces = [self._pieces(t) for t in texts]
        codes = self._codes
        new = [p for p in set().union(*(one for one in pieces if one)) if p not in codes]
        long = [p for p in new if len(p) > _LONG_WORD]
        self._learn([p for p in new if len(p) <= _LONG_WORD])
        forget = long if len(codes) <= self._max_words else new
        self._learn(long)
        out = [
            self._plain(text)
            if one is None
            else self._gather(np.fromiter(map(codes.__getitem__, one), np.int64, len(one)))
            for one, text in zip(pieces, texts)
        ]
        for p in forget:  # always the last ones learnt
            del codes[p]
        return out

    @staticmethod
    def _pieces(text: str) -> list[str] | None:
        """Words without the space before them; the first word, which has none, is marked by one."""
        if _SPACE_RUN.search(text):
            return None
        words = text.split(" ")
        words[0] = " " + words[0]
        return words

    def _plain(self, text: str) -> np.ndarray:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)

    def _learn(self, new: list[str]) -> None:
        """Append the ids of ``new`` pieces, in their order."""
        joined, alone = [], []
        for p in new:
            plain_word = p and p[0] != " " and not p[0].isspace() and not p[-1].isspace()
            (joined if plain_word else alone).append(p)
        if joined:
            words = [" " + p for p in joined]
            strings = ["".join(words[i : i + _PER_STRING]) for i in range(0, len(words), _PER_STRING)]
            found = self._tokenizer.encode_batch_fast(strings, add_special_tokens=False)
            ids = np.concatenate([np.array(e.ids, np.uint32) for e in found])
            word_ends = np.cumsum([len(w.encode()) for w in words])
            self._append(ids, np.searchsorted(np.cumsum(self._token_bytes[ids]), word_ends, "right"))
            for p in joined:
                self._codes[p] = len(self._codes)
        for p in alone:
            ids = self._plain(p[1:] if p[:1] == " " else " " + p)
            self._append(ids, np.array([len(ids)]))
            self._codes[p] = len(self._codes)

    def _append(self, ids: np.ndarray, ends: np.ndarray) -> None:
        n = len(self._codes)
        used = self._ends[n]
        while used + len(ids) > len(self._ids):
            self._ids = np.concatenate([self._ids, np.zeros_like(self._ids)])
        while n + len(ends) >= len(self._ends):
            self._ends = np.concatenate([self._ends, np.zeros_like(self._ends)])
        self._ids[used : used + len(ids)] = ids
        self._ends[n + 1 : n + 1 + len(ends)] = used + ends

    def _gather(self, codes: np.ndarray) -> np.ndarray:
        starts = self._ends[codes]
        lengths = self._ends[codes + 1] - starts
        before = np.cumsum(lengths) - lengths
        return self._ids[np.arange(lengths.sum()) + np.repeat(starts - before, lengths)]


@functools.lru_cache(maxsize=1)
def encoder_for(tokenizer_file: str) -> TextEncoder:
    """The process's encoder; a Python worker keeps its words from one task to the next."""
    return TextEncoder(tokenizer_file)

"""Token ids of whole documents, for tokenizers that never join characters across white space.

Most of a corpus is a few hundred thousand words over and over.  Words are therefore
found and hashed for half a megabyte of text at once, the tokenizer sees each new
word once, and the ids of all others are looked up.  It expects a tokenizer that
ignores case and splits letters, single digits and punctuation from each other.
"""

from __future__ import annotations

import os
import unicodedata
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from onramp.llm.text_arrays import IS_SPACE, LOWER, TextSlice, range_hash, running_hash, word_spans

KNOWN_WORDS = 1_000_000
_LETTER, _DIGIT, _MARK, _OTHER = 1, 2, 3, 4  # apostrophes, control and non-ASCII characters are "other"
_KIND = np.full(256, _OTHER, np.uint8)
_KIND[33:127] = _MARK
_KIND[48:58] = _DIGIT
_KIND[65:91] = _KIND[97:123] = _LETTER
_KIND[39] = _OTHER
_KIND[IS_SPACE] = 0


class WordTokens:
    """The tokenizer with the ids of all words seen so far."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task per core already
        self.tokenizer = Tokenizer.from_file(path)
        self.letters = Tokenizer.from_file(path)  # for words of letters only, already in normal form
        self.letters.normalizer = normalizers.Sequence([])
        self.letters.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.special = [t.content.lower().encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self._forget()

    def _forget(self) -> None:
        self.number: dict[int, int] = {}
        self.ids = np.zeros(1 << 16, np.uint32)
        self.first = np.zeros(1 << 16, np.int64)
        self.used = 0

    def _word_ids(self, word: str) -> list[int]:
        if word.isascii() and "'" not in word and word.isprintable():
            return [token.id for token in self.tokenizer.model.tokenize(word)]
        lower = word.lower()
        if lower.isalpha() and "Σ" not in word and unicodedata.is_normalized("NFC", word):
            return self.letters.encode(lower, add_special_tokens=False).ids
        return self.tokenizer.encode(word, add_special_tokens=False).ids

    def _learn(self, key: int, word: str) -> int:
        ids, number = self._word_ids(word), len(self.number)
        if self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate((self.ids, np.zeros(max(len(self.ids), len(ids)), np.uint32)))
        if number + 2 > len(self.first):
            self.first = np.concatenate((self.first, np.zeros_like(self.first)))
        self.ids[self.used:self.used + len(ids)] = ids
        self.used += len(ids)
        self.first[number + 1] = self.used
        self.number[key] = number
        return number

    def encode(self, part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all documents of a slice end to end, and each document's bounds among them."""
        lower = LOWER[part.data]
        if any(token in lower.tobytes() for token in self.special):
            texts = [part.data[a:b].tobytes().decode() for a, b in zip(part.bounds, part.bounds[1:])]
            ids = [np.array(self.tokenizer.encode(t, add_special_tokens=False).ids, np.uint32) for t in texts]
            return np.concatenate(ids), np.concatenate(([0], np.cumsum([len(i) for i in ids])))
        if len(self.number) > KNOWN_WORDS:
            self._forget()
        kind = _KIND[part.data]
        starts, ends, firsts = word_spans(part)
        others = np.concatenate(([0], np.cumsum(kind == _OTHER)))
        plain = np.repeat(others[ends] == others[starts], ends - starts)  # for each byte of a word
        at = np.flatnonzero(kind)
        data = part.data.copy()
        data[at[plain]] = lower[at[plain]]
        raw = data.tobytes()
        begins = np.zeros(len(data) + 1, bool)
        begins[at] = plain & ((kind[at] == _DIGIT) | (kind[at] != kind[at - 1]))
        begins[starts] = True
        begins = np.flatnonzero(begins)
        word = np.searchsorted(starts, begins, "right") - 1
        stops = np.minimum(np.append(begins[1:], len(data)), ends[word])
        keys, where, which = np.unique(range_hash(running_hash(data), begins, stops), return_index=True,
                                       return_inverse=True)
        numbers = np.fromiter(
            (number if (number := self.number.get(key)) is not None else self._learn(key, raw[begins[i]:stops[i]].decode())
             for key, i in zip(keys.tolist(), where.tolist(), strict=True)), np.int64, len(keys))[which]
        sizes = self.first[numbers + 1] - self.first[numbers]
        total = np.concatenate(([0], np.cumsum(sizes)))
        ids = self.ids[np.repeat(self.first[numbers] - total[:-1], sizes) + np.arange(total[-1])]
        return ids, total[np.searchsorted(begins, part.bounds)]


@lru_cache(maxsize=1)
def word_tokens(path: str) -> WordTokens:
    """The tokenizer of this file, kept with its known words for all tasks of a worker."""
    return WordTokens(path)

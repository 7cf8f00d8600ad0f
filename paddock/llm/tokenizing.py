"""Encode whole texts word by word with a tokenizers-library vocabulary.

A byte-pair vocabulary merges only inside pre-tokens (about one per word), so a
text's ids are the joined ids of its pre-tokens. Each worker keeps a bounded
memo of those it has met; only new ones go through the library's merges. On
long corpora this costs a fraction of encoding every text in full.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, filterfalse

import numpy as np
import regex
from tokenizers import Tokenizer

#: Pre-tokens remembered per worker; the memo starts afresh when it is full.
MEMO_WORDS = 400_000

#: Characters of text handled together, which bounds what a task holds at once.
BLOCK_CHARS = 1_000_000

#: How byte-level vocabularies split text when their file names no pattern.
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Character classes of the patterns, and their ranges in plain ASCII texts, which
#: are split faster by these.
_ASCII = {r"\s\p{L}\p{N}": r"\sA-Za-z0-9", r"[\p{L}]": "[A-Za-z]", r"[\p{N}]": "[0-9]",
          r"\p{L}": "[A-Za-z]", r"\p{N}": "[0-9]"}


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """The JSON of one tokenizer file, read once on the driver (1 to 2 MB).

    ``folder`` defaults to the one the environment variable TOKENIZER_DIR names.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def blocks(texts: Iterable[str | None]) -> Iterator[list[str]]:
    """Consecutive texts (NULL as empty) in lists of about BLOCK_CHARS characters."""
    held, chars = [], 0
    for text in texts:
        held.append(text or "")
        chars += len(held[-1])
        if chars >= BLOCK_CHARS:
            yield held
            held, chars = [], 0
    if held:
        yield held


def _byte_letters() -> dict[int, str]:
    """Byte-level vocabularies spell each byte as one printable character:
    printable Latin-1 bytes stand for themselves, the others follow from 256."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in own]
    return {b: chr(b) for b in own} | {b: chr(256 + k) for k, b in enumerate(rest)}


class Vocabulary:
    """One tokenizer file: the full library tokenizer, and its merges alone."""

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        spec = json.loads(tokenizer_json)
        self.full = Tokenizer.from_str(tokenizer_json)
        self.special = [t["content"] for t in spec["added_tokens"]]
        self._lowers = "Lowercase" in json.dumps(spec["normalizer"])
        pre = spec["pre_tokenizer"]
        pattern = (BYTE_LEVEL_PATTERN if pre["type"] == "ByteLevel"
                   else pre["pretokenizers"][0]["pattern"]["Regex"])
        self._split = regex.compile(pattern).findall
        for classes, ranges in _ASCII.items():
            pattern = pattern.replace(classes, ranges)
        self._split_ascii = re.compile(pattern, re.ASCII).findall
        self._letters = _byte_letters()
        self._merges = Tokenizer.from_str(json.dumps(
            spec | {"normalizer": None, "pre_tokenizer": None, "added_tokens": []}))
        vocabulary = self._merges.get_vocab()
        suffix = self.full.model.end_of_word_suffix or ""
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)
        for token, k in vocabulary.items():
            self._token_bytes[k] = len(token.removesuffix(suffix))

    def pre_tokens(self, text: str) -> list[str] | None:
        """The pieces inside which merges happen; None if the library must encode
        the text whole, because it spells a special token."""
        for name in self.special:
            if name in text:
                return None
        if text.isascii():
            return self._split_ascii(text.lower() if self._lowers else text)
        if self._lowers:
            # Python lowers a final capital sigma in its own way.
            plain = "\u03a3" not in text and unicodedata.is_normalized("NFC", text)
            text = text.lower() if plain else self.full.normalizer.normalize_str(text)
        return self._split(text)

    def ids(self, text: str) -> list[int]:
        return self.full.encode(text, add_special_tokens=False).ids

    def merge(self, pre_tokens: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The joined ids of some pre-tokens, by the library's merges, and how many each has."""
        # Byte 255, which UTF-8 never uses, holds the pre-tokens apart while all are spelt at once.
        spelt = b"\xff".join(map(str.encode, pre_tokens)).decode("latin-1").translate(self._letters).split("\xff")
        found = self._merges.encode_batch_fast([spelt], is_pretokenized=True, add_special_tokens=False)[0]
        ids = np.array(found.ids, dtype="<u4")
        # The library is faster when it need not say whose the ids are; the bytes they spell do.
        spelt_by, ends = np.cumsum(self._token_bytes[ids]), np.cumsum(np.fromiter(map(len, spelt), np.int64, len(spelt)))
        if self.full.model.unk_token is None and spelt_by[-1:].tolist() == ends[-1:].tolist():
            return ids, np.diff(np.searchsorted(spelt_by, ends, side="right"), prepend=0)
        found = self._merges.encode(spelt, is_pretokenized=True, add_special_tokens=False)
        owners = np.array(found.word_ids, dtype=np.int64)
        return np.array(found.ids, dtype="<u4"), np.bincount(owners, minlength=len(pre_tokens))

    def whole_tokens(self) -> frozenset[str]:
        """Words proven to encode, alone, as one token of the vocabulary."""
        suffix = self.full.model.end_of_word_suffix or ""
        bytes_of = {ord(c): b for b, c in self._letters.items()}
        words = []
        for token in self.full.get_vocab(with_added_tokens=False):
            if token.endswith(suffix) and len(token) > len(suffix):
                spelt = token[: len(token) - len(suffix)]
                words.append(bytes(bytes_of[ord(c)] for c in spelt).decode("utf-8", "ignore"))
        words = sorted({w for w in words if w and self.pre_tokens(w) == [w]})
        return frozenset(w for w, n in zip(words, self.merge(words)[1]) if n == 1)


class WordEncoder:
    """Token ids of whole texts, as little-endian unsigned 32-bit integers."""

    def __init__(self, tokenizer_json: str):
        self._vocab = Vocabulary(tokenizer_json)
        self.vocabulary_size = self._vocab.full.get_vocab_size()
        self._memo: dict[str, bytes] = {}

    def _learn(self, pieces: list[str]) -> None:
        ids, sizes = self._vocab.merge(pieces)
        data, ends = ids.tobytes(), (4 * np.cumsum(sizes)).tolist()
        self._memo.update(zip(pieces, map(data.__getitem__, map(slice, [0, *ends], ends))))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text of one block."""
        split = [self._vocab.pre_tokens(t) for t in texts]
        new = set(filterfalse(self._memo.__contains__, chain.from_iterable(filter(None, split))))
        if len(self._memo) + len(new) > MEMO_WORDS:
            self._memo, new = {}, set().union(*filter(None, split))
        if new:
            self._learn(list(new))
        ids = self._memo.__getitem__
        return [np.array(self._vocab.ids(t), "<u4").tobytes() if p is None else b"".join(map(ids, p))
                for t, p in zip(texts, split)]


class TokenCounter:
    """Token counts of whole texts by the whole-token shortcut.

    Pre-tokens in ``whole_tokens`` (see :meth:`Vocabulary.whole_tokens`) count
    as one token without any merging; only the rest go through the merges.
    """

    def __init__(self, tokenizer_json: str, whole_tokens: frozenset[str]):
        self._vocab = Vocabulary(tokenizer_json)
        self._whole = dict.fromkeys(whole_tokens, 1)
        self._memo = dict(self._whole)

    def count(self, texts: list[str]) -> list[int]:
        """The token count of each text of one block."""
        split = [self._vocab.pre_tokens(t) for t in texts]
        met = set().union(*filter(None, split))
        rest = met - self._memo.keys()
        if len(self._memo) + len(rest) > MEMO_WORDS:
            self._memo = dict(self._whole)
            rest = met - self._memo.keys()
        if rest:
            rest = list(rest)
            self._memo.update(zip(rest, self._vocab.merge(rest)[1].tolist()))
        size = self._memo.__getitem__
        return [len(self._vocab.ids(t)) if p is None else sum(map(size, p))
                for t, p in zip(texts, split)]


@lru_cache(maxsize=2)
def word_encoder(tokenizer_json: str) -> WordEncoder:
    """One encoder per worker process and vocabulary, shared by its tasks."""
    return WordEncoder(tokenizer_json)


@lru_cache(maxsize=2)
def token_counter(tokenizer_json: str, whole_tokens: frozenset[str]) -> TokenCounter:
    """One counter per worker process and vocabulary, shared by its tasks."""
    return TokenCounter(tokenizer_json, whole_tokens)

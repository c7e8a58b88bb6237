"""Byte-level BPE encoding and decoding with a segment tree over adjacent pairs.

A text is cut into pieces (words with their leading blank, numbers, runs of
signs, white space) and every piece is merged on its own. The leaves of a
segment tree hold, for each position, the rank of the pair that starts there;
inner nodes hold the smaller of their children, ties going left, so the root
is always the leftmost pair of lowest rank. A merge changes three leaves, and
each change climbs to the root in logarithmic time, so a single word of a
million letters costs n log n steps.

Short pieces that a task hasn't met before are merged together, one tree per
row of a matrix; long ones one at a time. Each Python worker remembers a
bounded number of merged pieces. Nothing is shuffled.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters with the Unicode property White_Space.
SPACES = r"\t-\r\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
CONTRACTIONS = "'(?:s|t|re|ve|m|ll|d)"


def _pieces_pattern(letters: str, numbers: str) -> str:
    return (
        rf" ?[{letters}]+|{CONTRACTIONS}| ?[{numbers}]+| ?[^{SPACES}{letters}{numbers}]+"
        rf"|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+"
    )


PIECES = regex.compile(_pieces_pattern(r"\p{L}", r"\p{N}"))
#: The same rule spelled out for texts within Latin-1, which the standard library matches faster.
LATIN_PIECES = re.compile(_pieces_pattern("A-Za-zªµºÀ-ÖØ-öø-ÿ", "0-9²³¹¼-¾"))

#: Pieces up to this many bytes are merged together in a matrix.
SHORT_BYTES = 32
#: Merged pieces that a Python worker remembers; beyond this it starts afresh.
REMEMBERED_PIECES = 500_000

NO_PAIR = np.iinfo(np.int64).max


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary's JSON file.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the code points from 256 on, in order.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


class BytePairEncoder:
    """Encodes and decodes with a vocabulary in the JSON format of the tokenizers library."""

    def __init__(self, spec: dict):
        to_byte = byte_alphabet()
        vocab: dict[str, int] = spec["model"]["vocab"]
        added = {t["content"]: t["id"] for t in spec.get("added_tokens") or []}
        self.token_bytes = [b""] * (max([*vocab.values(), *added.values()]) + 1)
        for text, token in vocab.items():
            self.token_bytes[token] = bytes(to_byte[c] for c in text)
        for text, token in added.items():
            self.token_bytes[token] = text.encode()
        self.added = {text: np.array([token], "<u4").tobytes() for text, token in added.items()}
        longest_first = sorted(added, key=len, reverse=True)
        self.added_pattern = re.compile("(" + "|".join(map(re.escape, longest_first)) + ")") if added else None
        self.byte_tokens = np.zeros(256, np.int64)
        for character, byte in to_byte.items():
            self.byte_tokens[byte] = vocab[character]

        pairs = [p if isinstance(p, list) else p.split(" ") for p in spec["model"]["merges"]]
        self.width = len(self.token_bytes)
        self.merges = {
            vocab[a] * self.width + vocab[b]: (rank, vocab[a + b]) for rank, (a, b) in enumerate(pairs)
        }
        self.pair_keys = np.array(sorted(self.merges), np.int64)
        self.pair_ranks, self.pair_tokens = np.array([self.merges[k] for k in self.pair_keys.tolist()], np.int64).T
        self.remembered: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers."""
        if len(self.remembered) > REMEMBERED_PIECES:
            self.remembered.clear()
        cut = [self._cut(text) for text in texts]  # remembers the added tokens it meets
        known = self.remembered
        new = {piece for pieces in cut for piece in pieces if piece not in known}
        short: dict[int, list[tuple[str, bytes]]] = {}
        for piece in new:
            raw = piece.encode()
            if len(raw) <= SHORT_BYTES:
                short.setdefault(max(2, 1 << (len(raw) - 1).bit_length()), []).append((piece, raw))
            else:
                known[piece] = self._merge_long(raw)
        for size, members in short.items():
            for start in range(0, len(members), 50_000):
                part = members[start : start + 50_000]
                known.update(zip((piece for piece, _ in part), self._merge_short([raw for _, raw in part], size)))
        return [b"".join(map(known.__getitem__, pieces)) for pieces in cut]

    def decode(self, ids: bytes) -> str:
        """The text of token ids; bytes that form no character become U+FFFD."""
        return b"".join(map(self.token_bytes.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode(errors="replace")

    def _cut(self, text: str) -> list[str]:
        """Pieces of a text; strings of added tokens (such as an end-of-text mark) stay whole."""
        if self.added_pattern and self.added_pattern.search(text):
            pieces = []
            for part in self.added_pattern.split(text):
                if part in self.added:
                    self.remembered[part] = self.added[part]
                    pieces.append(part)
                elif part:
                    pieces += self._cut(part)
            return pieces
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            return PIECES.findall(text)
        return LATIN_PIECES.findall(text)

    def _keys(self, left: np.ndarray, right: np.ndarray, position: np.ndarray, size: int) -> np.ndarray:
        """Leaf values: rank * size + position, so that the least is the leftmost of the lowest rank."""
        pair = left * self.width + right
        at = np.minimum(np.searchsorted(self.pair_keys, pair), len(self.pair_keys) - 1)
        found = (self.pair_keys[at] == pair) & (left >= 0) & (right >= 0)
        return np.where(found, self.pair_ranks[at] * size + position, NO_PAIR)

    def _merge_short(self, words: list[bytes], size: int) -> list[bytes]:
        """Merges pieces of up to ``size`` bytes (a power of two), one tree per row."""
        n = len(words)
        lengths = np.fromiter(map(len, words), np.int64, n)
        raw = np.frombuffer(b"".join(w.ljust(size, b"\0") for w in words), np.uint8).reshape(n, size)
        token = np.full((n, size + 2), -1, np.int64)  # one guard column at either end
        token[:, 1:-1] = np.where(np.arange(size) < lengths[:, None], self.byte_tokens[raw], -1)
        after = np.tile(np.arange(1, size + 3), (n, 1))
        before = np.tile(np.arange(-1, size + 1), (n, 1))
        tree = np.full((n, 2 * size), NO_PAIR)
        tree[:, size:] = self._keys(token[:, 1:-1], token[:, 2:], np.arange(size), size)
        for node in range(size - 1, 0, -1):
            tree[:, node] = np.minimum(tree[:, 2 * node], tree[:, 2 * node + 1])
        while len(row := np.flatnonzero(tree[:, 1] != NO_PAIR)):
            i = tree[row, 1] % size + 1
            j = after[row, i]
            pair = token[row, i] * self.width + token[row, j]
            token[row, i] = self.pair_tokens[np.searchsorted(self.pair_keys, pair)]
            token[row, j] = -1
            k, h = after[row, j], np.maximum(before[row, i], 0)
            after[row, i] = k
            before[row, k] = i
            tree[row, size + j - 1] = NO_PAIR
            tree[row, size + i - 1] = self._keys(token[row, i], token[row, k], i - 1, size)
            left = h > 0
            tree[row[left], size + h[left] - 1] = self._keys(token[row, h], token[row, i], h - 1, size)[left]
            for at in (size + j - 1, size + i - 1, np.where(left, size + h - 1, size + i - 1)):
                while at[0] > 1:  # all leaves are equally deep
                    at = at >> 1
                    tree[row, at] = np.minimum(tree[row, 2 * at], tree[row, 2 * at + 1])
        kept = token >= 0
        ids, ends = token[kept].astype("<u4").tobytes(), (4 * np.cumsum(kept.sum(1))).tolist()
        return [ids[a:b] for a, b in zip([0, *ends], ends)]

    def _merge_long(self, word: bytes) -> bytes:
        """The same merges for one piece of any length."""
        n = len(word)
        size = 1 << (n - 1).bit_length()
        token = [*self.byte_tokens[np.frombuffer(word, np.uint8)].tolist()]
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        tree = [NO_PAIR] * (2 * size)
        get, width = self.merges.get, self.width

        def key(i: int) -> int:
            j = after[i]
            found = get(token[i] * width + token[j]) if j < n else None
            return found[0] * size + i if found else NO_PAIR

        tree[size : size + n] = map(key, range(n))
        for node in range(size - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        while tree[1] != NO_PAIR:
            i = tree[1] % size
            j = after[i]
            token[i] = get(token[i] * width + token[j])[1]
            token[j] = -1
            after[i] = after[j]
            if after[i] < n:
                before[after[i]] = i
            for leaf in (j, i, before[i]):
                if leaf < 0:
                    continue
                node = size + leaf
                tree[node] = NO_PAIR if leaf == j else key(leaf)
                while node > 1:
                    node >>= 1
                    tree[node] = min(tree[2 * node], tree[2 * node + 1])
        return np.array([t for t in token if t >= 0], "<u4").tobytes()


@lru_cache(maxsize=2)
def _encoder(spec: str) -> BytePairEncoder:
    return BytePairEncoder(json.loads(spec))


def encoded(df: DataFrame, text: str | Column, tokenizer_path: str) -> Column:
    """A struct column of ``token_ids`` (binary: little-endian unsigned 32-bit) and ``decoded`` text.

    ``tokenizer_path`` names a byte-level BPE file of the tokenizers library;
    the driver reads it and sends the vocabulary, whose size doesn't depend on
    the data, to the executors. A null text counts as empty: no ids, empty
    decoded text. Strings of added tokens inside a text get the added id.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        spec = df.sparkSession.sparkContext.broadcast(file.read())

    @F.pandas_udf("token_ids binary, decoded string")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(spec.value)
        for batch in batches:
            texts = batch.fillna("").tolist()
            for start in range(0, len(texts), 500):
                ids = encoder.encode(texts[start : start + 500])
                yield pd.DataFrame({"token_ids": ids, "decoded": [encoder.decode(x) for x in ids]})

    return encode(text)

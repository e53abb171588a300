"""Byte-level BPE encoding and decoding with a given vocabulary of ranked tokens.

A pre-token that is a token itself is found by a minimal perfect hash: one slot per token, and
one comparison to confirm it. Any other pre-token starts as a linked list of its bytes; a heap
yields the neighbours whose union has the lowest rank, the leftmost first, until none is a token.
"""

from __future__ import annotations

import base64
import functools
import heapq
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: How the vocabulary's texts are split before merging; no merge crosses a match.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes that a task spends on remembering pre-tokens and their ids before it starts anew.
REMEMBERED = 64_000_000
#: What Python adds to each remembered pair, roughly.
_OVERHEAD = 200
#: Longest pre-token, in characters, that is remembered; longer ones seldom come again.
REMEMBERED_LENGTH = 64
_64_BITS = (1 << 64) - 1


def read_vocabulary(path: str) -> list[bytes]:
    """Tokens in the order of their ranks, from a file with a base64 token and its rank a line."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    return [ranks[k] for k in range(len(ranks))]


class PerfectHash:
    """Maps each of n different keys to its own number below n, by hash and displace.

    Keys fall into n buckets. A bucket of several keys stores a multiplier that sends them all to
    free slots; a bucket of one key stores the slot itself, as a negative number.
    """

    def __init__(self, keys: list[bytes]):
        self.size = len(keys)
        self.displaced = [0] * self.size
        self.slots: list[int] = [-1] * self.size
        self.keys = keys
        hashes = [xxhash.xxh3_64_intdigest(key) for key in keys]
        buckets: dict[int, list[int]] = {}
        for number, h in enumerate(hashes):
            buckets.setdefault(h % self.size, []).append(number)
        free = None
        for bucket, numbers in sorted(buckets.items(), key=lambda x: -len(x[1])):
            if len(numbers) == 1:
                free = free or iter([k for k, number in enumerate(self.slots) if number < 0])
                slot = next(free)
                self.displaced[bucket], self.slots[slot] = -slot - 1, numbers[0]
                continue
            turn = 0
            while True:
                turn += 1
                places = [self._place(hashes[number], turn) for number in numbers]
                if len(set(places)) == len(places) and all(self.slots[p] < 0 for p in places):
                    break
            self.displaced[bucket] = turn
            for place, number in zip(places, numbers):
                self.slots[place] = number

    def _place(self, h: int, turn: int) -> int:
        return ((h * (2 * turn + 1) & _64_BITS) >> 24) % self.size

    def find(self, key: bytes) -> int | None:
        """The number of ``key``, or None if it is not one of the keys."""
        h = xxhash.xxh3_64_intdigest(key)
        turn = self.displaced[h % self.size]
        number = self.slots[-turn - 1 if turn < 0 else self._place(h, turn)]
        return number if self.keys[number] == key else None


def merged(piece: bytes, find: Callable[[bytes], int | None]) -> list[int]:
    """Token ids of a pre-token, by merging neighbours in the order of their ranks.

    ``find`` returns the rank of a token, or None.
    """
    n = len(piece)
    end, before = list(range(1, n + 1)), list(range(-1, n))
    waiting = [(rank, k, k + 2) for k in range(n - 1) if (rank := find(piece[k:k + 2])) is not None]
    heapq.heapify(waiting)
    while waiting:
        _, left, stop = heapq.heappop(waiting)
        right = end[left]
        if not left < right < n or end[right] != stop:
            continue  # one of the two has been merged meanwhile
        end[left], end[right] = stop, -1
        if stop < n:
            before[stop] = left
            if (rank := find(piece[left:end[stop]])) is not None:
                heapq.heappush(waiting, (rank, left, end[stop]))
        if (first := before[left]) >= 0 and (rank := find(piece[first:stop])) is not None:
            heapq.heappush(waiting, (rank, first, stop))
    ids, k = [], 0
    while k < n:
        ids.append(find(piece[k:end[k]]))
        k = end[k]
    return ids


class _Ids(dict):
    """Packed ids by pre-token; works out and remembers those it hasn't met."""

    def __init__(self, ranks: PerfectHash):
        super().__init__()
        self.find, self.room = ranks.find, REMEMBERED
        # Unions of few bytes are looked up again and again.
        self.find_part = functools.lru_cache(1 << 16)(ranks.find)

    def __missing__(self, word: str) -> bytes:
        piece = word.encode()
        whole = self.find(piece)
        ids = np.array([whole] if whole is not None else merged(piece, self.find_part), "<u4").tobytes()
        if len(word) <= REMEMBERED_LENGTH:
            self.room -= len(piece) + len(ids) + _OVERHEAD
            if self.room < 0:
                self.clear()
                self.room = REMEMBERED
            self[word] = ids
        return ids


def _encoder(ranks: PerfectHash) -> Callable[[str | None], bytes]:
    ids, pieces = _Ids(ranks), regex.compile(SPLIT).findall
    return lambda text: b"".join(map(ids.__getitem__, pieces(text or "")))


def _decoder(ranks: PerfectHash) -> Callable[[bytes | None], bytes]:
    token = ranks.keys.__getitem__
    return lambda ids: b"".join(map(token, np.frombuffer(ids or b"", "<u4").tolist()))


def _converted(values: pa.Array, convert: Callable[[str | bytes | None], bytes]) -> pa.Array:
    """The values converted one by one: beside both arrays, only one of them takes memory at a time."""
    return pa.array((convert(x.as_py()) for x in values), pa.binary(), size=len(values))


class ByteBpe:
    """Columns with token ids and decoded bytes, for one vocabulary file.

    The driver reads the file and sends the tokens to the executors; their size is the file's.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
        self._ranks = spark.sparkContext.broadcast(PerfectHash(read_vocabulary(path)))

    def encode(self, text: Column) -> Column:
        """The ids as packed little-endian unsigned 32-bit integers; none for null or empty text.
        Names of special tokens are ordinary text."""
        ranks = self._ranks

        @F.arrow_udf("binary")
        def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encode = _encoder(ranks.value)
            for texts in batches:
                yield _converted(texts, encode)

        return encoded(text)

    def encode_and_check(self, text: Column) -> Column:
        """A struct of ``ids``, as ``encode`` gives them, and ``exact``: whether they decode to the text.

        One Python worker does both, where two columns would take one each.
        """
        ranks = self._ranks

        @F.arrow_udf("struct<ids binary, exact boolean>")
        def checked(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encode, decode = _encoder(ranks.value), _decoder(ranks.value)
            for texts in batches:
                exact = []

                def encoded(x: str | None) -> bytes:
                    ids = encode(x)
                    exact.append(decode(ids) == (x or "").encode())
                    return ids

                ids = _converted(texts, encoded)
                yield pa.StructArray.from_arrays([ids, pa.array(exact, pa.bool_())], ["ids", "exact"])

        return checked(text)

    def decode(self, ids: Column) -> Column:
        """The bytes that packed ids stand for."""
        ranks = self._ranks

        @F.arrow_udf("binary")
        def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            decode = _decoder(ranks.value)
            for packed in batches:
                yield _converted(packed, decode)

        return decoded(ids)

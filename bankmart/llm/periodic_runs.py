"""Stretches of a text in which the same words come around again and again.

Words are appended to a text and never looked at as a whole. Every completed block of 8, 16, 32 ...
words that starts at a multiple of its length has a catcher. It waits for its words to come again
within twice its length: each appended word compares the suffixes that end with it with the one
catcher of each length that is due. A match means that the text may repeat at that distance. It is
followed back to where the repetition began and forward for as long as appended words keep it up.
What repeats in full is a square, and squares at one distance that overlap are one run.
"""

from __future__ import annotations

import itertools
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from bankmart.llm.words import mixed

#: Runs shorter than this, in words, or with fewer repeats are of no interest.
MIN_WORDS, MIN_REPEATS = 24, 3
#: Words of the smallest blocks. With the limits above, a run at any distance of up to twice as much
#: holds one of them and its repetition.
_SMALLEST = 8
#: Words that are appended together; a step's arrays stay small whatever the length of a text.
_STEP = 1 << 15
_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _smallest(found: np.ndarray) -> np.ndarray:
    """Of squares with the same start and end, the one with the smallest distance: a run also repeats
    at multiples of its period."""
    found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
    first = np.ones(len(found), bool)
    first[1:] = (found[1:, :2] != found[:-1, :2]).any(axis=1)
    return found[first]


class SquareCatcher:
    """Finds the runs of a growing sequence of whole numbers, equal ones standing for equal words."""

    def __init__(self):
        self.length = 0
        # prints[k][i] stands for the 2**k numbers from i on; equal ones have equal prints.
        self.prints = [np.empty(0, np.uint64)]
        self.known, self.compared = [0], [0]
        # Start, end and distance: from start to end, each number equals the one a distance before it.
        self.found = np.empty((0, 3), np.int64)

    def append(self, numbers: np.ndarray) -> None:
        """Appends numbers and reports to ``found`` what they repeat."""
        before, self.length = self.length, self.length + len(numbers)
        self._keep(0, mixed(numbers.astype(np.uint64) + np.uint64(1)))
        level = 1
        # A block is of use if a run at a distance above its length can have come about.
        while 1 << level <= max(_SMALLEST, self.length // MIN_REPEATS) and 1 << level <= self.length:
            self._complete(level)
            level += 1
        self._follow(before)
        new = []
        for level in range(_SMALLEST.bit_length() - 1, len(self.prints)):
            new += self._caught(level)
        if new:
            at, distance = (np.concatenate(x) for x in zip(*new))
            start = at - self._equal_before(at, at + distance)
            end = at + distance + self._equal_after(at, at + distance)
            squares = np.flatnonzero(end - start >= 2 * distance)
            self.found = _smallest(np.concatenate([self.found, np.stack([start, end, distance], axis=1)[squares]]))

    def runs(self, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> np.ndarray:
        """Start, length and period of each run that is long enough, by start, then period."""
        start, end, period = self.found.T
        runs = self.found[end - start >= np.maximum(min_words, min_repeats * period)]
        runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
        return np.stack([runs[:, 0], runs[:, 1] - runs[:, 0], runs[:, 2]], axis=1)

    def _keep(self, level: int, prints: np.ndarray) -> None:
        """Adds prints to a level; its room doubles when it is used up."""
        known, room = self.known[level], self.prints[level]
        if known + len(prints) > len(room):
            self.prints[level] = np.empty(max(2 * len(room), known + len(prints)), np.uint64)
            self.prints[level][:known] = room[:known]
        self.prints[level][known:known + len(prints)] = prints
        self.known[level] = known + len(prints)

    def _complete(self, level: int) -> None:
        """Prints of the stretches of 2**level numbers that have become complete."""
        if level == len(self.prints):
            self.prints.append(np.empty(0, np.uint64))
            self.known.append(0)
            self.compared.append(0)
        half, first, last = 1 << (level - 1), self.known[level], self.length - (1 << level) + 1
        below = self.prints[level - 1]
        self._keep(level, mixed(below[first:last] * np.uint64(0x9E3779B97F4A7C15) + below[first + half:last + half]))

    def _caught(self, level: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Blocks of 2**level numbers, by start, that came again since the last call, and how far on."""
        size, first, last = 1 << level, self.compared[level], self.known[level]
        self.compared[level], prints = last, self.prints[level]
        # The block that starts more than one and at most two lengths before each stretch; the
        # smallest blocks also wait for nearer ones.
        for back in (2, 1) if size == _SMALLEST else (2,):
            again = np.arange(max(first, (back - 1) * size + 1), last)
            block = (-(-again // size) - back) * size
            again, block = again[block >= 0], block[block >= 0]
            match = prints[again] == prints[block]
            if match.any():
                block, distance = block[match], (again - block)[match]
                # Neighbouring blocks that come again equally far on belong to one repetition.
                order = np.lexsort((block, distance))
                block, distance = block[order], distance[order]
                leads = np.ones(len(block), bool)
                leads[1:] = (distance[1:] != distance[:-1]) | (block[1:] != block[:-1] + size)
                yield block[leads], distance[leads]

    def _follow(self, end: int) -> None:
        """Repetitions that reached the old end of the sequence go on while the new numbers fit."""
        at_end = np.flatnonzero(self.found[:, 1] == end)
        if len(at_end):
            self.found[at_end, 1] += self._equal_after(end - self.found[at_end, 2], np.full(len(at_end), end))

    def _equal_after(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many numbers from ``a`` on equal those from ``b`` on; ``a < b``."""
        return self._equal(a, b, 1)

    def _equal_before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many numbers just before ``a`` equal those just before ``b``; ``a < b``."""
        return self._equal(a, b, -1)

    def _equal(self, a: np.ndarray, b: np.ndarray, way: int) -> np.ndarray:
        total, top = np.zeros(len(a), np.int64), len(self.prints) - 1
        for level in range(top, -1, -1):
            size, prints = 1 << level, self.prints[level]
            going = np.arange(len(a))
            while len(going):
                # Where the next stretches begin; ahead they end within the sequence, back they start in it.
                x, y = (at[going] + way * total[going] - (size if way < 0 else 0) for at in (a, b))
                inside = (x >= 0) & (y + size <= self.length)
                going, x, y = going[inside], x[inside], y[inside]
                going = going[prints[x] == prints[y]]
                total[going] += size
                if level < top:  # below the top, a second stretch would have been one of the level above
                    break
        return total


def text_runs(text: str | None) -> tuple[np.ndarray, str]:
    """The runs of a text's words, and its words, joined by spaces, without the repeats: of each run,
    the first period stays."""
    words = _WORD.findall(text or "")
    catcher = SquareCatcher()
    if len(words) >= MIN_WORDS:
        number = defaultdict(itertools.count().__next__)
        ids = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
        for k in range(0, len(ids), _STEP):
            catcher.append(ids[k:k + _STEP])
    runs = catcher.runs()
    if len(runs):
        kept = np.ones(len(words), bool)
        for start, length, period in runs.tolist():
            kept[start + period:start + length] = False
        words = [words[k] for k in np.flatnonzero(kept).tolist()]
    return runs, " ".join(words)


def periodic_runs(text: Column) -> Column:
    """The periodic runs of each text, and the text without the repeats.

    A run is a stretch of words, numbered from 0, in which words that are one period apart are
    identical, and which neither neighbouring word goes on with. It counts from ``MIN_WORDS`` words
    and ``MIN_REPEATS`` periods on; its period is the smallest. Words are parted by spaces and the
    characters U+0009 to U+000D, and differ if any character does.

    A struct of ``runs`` (``start``, ``length``, ``period``, in that order) and ``text``: the words
    that remain, joined by spaces. A text that is null or without words has no runs, and its
    remaining text is empty.
    """
    @F.pandas_udf("struct<runs array<struct<start long, length long, period long>>, text string>")
    def found(texts: pd.Series) -> pd.DataFrame:
        out = [text_runs(x) for x in texts]
        return pd.DataFrame({"runs": [[dict(zip(("start", "length", "period"), x)) for x in runs.tolist()] for runs, _ in out],
                             "text": [rest for _, rest in out]})

    return found(text)


def strongest(runs: Column) -> Column:
    """Of the runs of a text, the one with the most repeats, a started one counting in part; among
    equals, the first. Null without runs."""
    none = F.lit(None).cast("struct<start:bigint,length:bigint,period:bigint>")
    return F.aggregate(runs, none, lambda best, run: F.when(
        best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best))

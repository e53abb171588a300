"""Licence notices and texts inside documents, by the Dice coefficient over word bigrams.

Texts are normalised to lower-case letters and digits. An index from bigrams to templates names
the templates of which a document holds enough. Between the places that such a template shares with
the document, the passages are chosen that share the most with it and hold the least else.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankmart.llm.licence_templates import templates as known_templates
from bankmart.llm.words import located_words, mixed

_SEPARATOR = np.array([k < 128 and not chr(k).isalnum() for k in range(256)])
#: Leading bits of a bigram's hash that a table of fixed size tells apart.
_BITS = np.uint64(20)


def _bigrams(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    words, starts, ends = located_words(text, _SEPARATOR)
    return mixed(words[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[1:]), starts, ends


class _Template:
    def __init__(self, name: str, text: str):
        grams = _bigrams(text)[0]
        self.name, self.length = name, len(grams)
        self.own, self.first = np.unique(grams, return_index=True)
        self.last = len(grams) - 1 - np.unique(grams[::-1], return_index=True)[1]
        self.telling = np.unique(np.concatenate([grams[:0], *(_bigrams(x)[0] for x in re.findall(r"\{(.*?)\}", text, re.S))]))

    def passages(self, grams: np.ndarray, places: np.ndarray, threshold: float) -> Iterator[tuple[int, int, int, float]]:
        """First and last bigram of each passage, how much it explains, and its coefficient.

        A shared bigram adds ``2 - threshold`` to a passage's worth, once, and any other takes
        ``threshold`` from it. The coefficient reaches the threshold where the worth reaches
        ``threshold`` times the template's size.
        """
        size = len(self.own)
        kind = np.minimum(np.searchsorted(self.own, grams[places]), size - 1)
        shared = self.own[kind] == grams[places]
        places, kind = places[shared], kind[shared]
        others = places - np.arange(len(places))
        order = np.argsort(kind, kind="stable")
        same = np.flatnonzero(kind[order][1:] == kind[order][:-1])
        before, after = np.full(len(places), -1), np.full(len(places), len(places))
        before[order[same + 1]], after[order[same]] = order[same], order[same + 1]
        least, at = threshold / (2 - threshold) * size, 0
        while at < len(places):
            stop = int(np.searchsorted(places, places[at] + 3 * self.length, "right"))
            if stop - at >= least:
                worth = (2 - threshold) * np.cumsum(before[at:stop] < at) - threshold * (others[at:stop] - others[at] + size)
                end = at + int(np.argmax(worth))
                short = -worth[end - at]
            else:
                end, short = at, threshold * size
            if short > 1e-9:
                # A later start can only gain the other bigrams that it leaves out.
                further = int(np.searchsorted(others, others[at] + short / threshold - 1e-6)) if stop - at >= least else at + 1
                at = max(at + 1, min(further, int(np.searchsorted(places, places[at] + self.length))))
                continue
            worth = (2 - threshold) * np.cumsum((after[at:end + 1] > end)[::-1]) - threshold * (others[end] - others[at:end + 1][::-1])
            start, at = end - int(np.argmax(worth)), end + 1
            found = np.unique(grams[places[start]:places[end] + 1])
            if len(np.setdiff1d(self.telling, found, assume_unique=True)):
                continue
            # Words that differ at either end count as well.
            missing = size - len(np.intersect1d(found, self.own, assume_unique=True))
            low = max(0, places[start] - min(missing, self.first[kind[start]]))
            high = places[end] + min(missing, self.length - 1 - self.last[kind[end]])
            passage = np.unique(grams[low:high + 1])
            both = len(np.intersect1d(passage, self.own, assume_unique=True))
            dice = 2 * both / (len(passage) + size)
            if dice >= threshold:
                yield int(places[start]), int(places[end]), 3 * both - len(passage) - size, dice


class _Templates:
    def __init__(self, templates: Mapping[str, list[str]], threshold: float):
        self.threshold = threshold
        self.all = [_Template(name, text) for name, texts in sorted(templates.items()) for text in texts]
        self.least = np.array([threshold / (2 - threshold) * len(x.own) - 1e-9 for x in self.all])
        grams = np.concatenate([x.own for x in self.all])
        order = np.argsort(grams, kind="stable")
        self.owners = np.repeat(np.arange(len(self.all)), [len(x.own) for x in self.all])[order]
        self.grams, self.first, self.n = np.unique(grams[order], return_index=True, return_counts=True)
        self.known = np.zeros(1 << int(_BITS), bool)
        self.known[self.grams >> (np.uint64(64) - _BITS)] = True

    def _shared(self, grams: np.ndarray) -> np.ndarray:
        """How many different bigrams each template shares with these."""
        at = np.minimum(np.searchsorted(self.grams, grams), len(self.grams) - 1)
        at = np.unique(at[self.grams[at] == grams])
        n = self.n[at]
        return np.bincount(self.owners[np.repeat(self.first[at] - np.cumsum(n) + n, n) + np.arange(n.sum())], minlength=len(self.all))

    def find(self, text: str | None) -> list[tuple[str, int, int, float]]:
        """The best passages that don't overlap, by place: licence, start, end and coefficient."""
        grams, starts, ends = _bigrams(text)
        places = np.flatnonzero(self.known[grams >> (np.uint64(64) - _BITS)])
        if len(places) < self.least.min():
            return []
        found = []
        for k in np.flatnonzero(self._shared(grams[places]) >= self.least):
            for first, last, worth, dice in self.all[k].passages(grams, places, self.threshold):
                found.append((-worth, int(starts[first]), -int(ends[last + 1]), self.all[k].name, dice))
        kept: list[tuple[str, int, int, float]] = []
        for _, start, end, name, dice in sorted(found):
            if all(-end <= x[1] or x[2] <= start for x in kept):
                kept.append((name, start, -end, dice))
        return sorted(kept, key=lambda x: x[1:3])


def find_licences(docs: DataFrame, templates: Mapping[str, list[str]] | None = None, threshold: float = 0.8) -> DataFrame:
    """Passages of ``docs`` ``(doc_id, text)`` that match a licence template.

    Returns one row per document with ``doc_id`` and ``licences``, an array of ``licence``,
    ``start``, ``end`` (characters, end exclusive) and ``dice``, by place. It is empty where
    nothing matches, and for null and empty texts. A passage runs from the first to the last bigram
    that it shares with the template; differing words where the template goes on count towards
    ``dice``. What a template has in braces, such as a version, must be in the passage as it is. Of
    matches that overlap, the one that shares the most and differs the least stays. Templates go to
    every task, so they should be some megabytes at most.
    """
    known = docs.sparkSession.sparkContext.broadcast(_Templates(templates or known_templates(), threshold))

    @F.pandas_udf("array<struct<licence string, start int, end int, dice double>>")
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        names = ("licence", "start", "end", "dice")
        for texts in batches:
            yield pd.Series([[dict(zip(names, x)) for x in known.value.find(text)] for text in texts], dtype=object)

    return docs.select("doc_id", found("text").alias("licences"))

"""Periodic runs against a search at every distance, on made-up words."""

import random
import re

import numpy as np

from bankmart.llm.periodic_runs import SquareCatcher, periodic_runs, strongest, text_runs


def plain_runs(words):
    found = {}
    for q in range(1, len(words) // 3 + 1):
        same = "".join(" x"[a == b] for a, b in zip(words, words[q:]))
        for x in re.finditer("x+", same):
            if len(x[0]) + q >= max(24, 3 * q):
                found.setdefault((x.start(), len(x[0]) + q), q)
    return sorted((start, length, q) for (start, length), q in found.items())


def test_runs_equal_brute_force_however_words_arrive():
    numbers, total = random.Random(1), 0
    for _ in range(400):
        n, letters = numbers.choice([0, 23, 24, 60, 200, 400]), numbers.choice([1, 2, 3, 50])
        words = [numbers.randrange(letters) for _ in range(n)]
        for _ in range(numbers.randrange(4) if n else 0):
            start, period = numbers.randrange(n), 1 + numbers.randrange(n // 3)
            for k in range(start + period, min(n, int(start + period * numbers.uniform(1, 5)))):
                words[k] = words[k - period]
        expected = plain_runs(words)
        for step in (1000, numbers.choice([1, 7, 30, 64])):
            catcher = SquareCatcher()
            for k in range(0, n, step):
                catcher.append(np.array(words[k:k + step], np.int64))
            assert list(map(tuple, catcher.runs().tolist())) == expected
        total += len(expected)
    assert total > 50


def test_texts_of_every_kind(spark):
    chorus = "la " * 9 + "Li "
    texts = [None, "", " \n\t", "one", "x " * 200_000, chorus * 3, f"start {chorus * 2} la la end", "a b c\n" * 12, "a b A b " * 10]
    frame = spark.createDataFrame(list(enumerate(texts)) * 2, "k int, text string")
    frame = frame.select("k", periodic_runs(frame.text).alias("x")).select("k", "x.*")
    rows = frame.select("*", strongest(frame.runs).alias("best")).collect()
    assert len(rows) == 2 * len(texts)
    found = {r.k: ([tuple(x) for x in r.runs], r.text, r.best and tuple(r.best)) for r in rows}
    assert found == {
        0: ([], "", None), 1: ([], "", None), 2: ([], "", None), 3: ([], "one", None), 4: ([(0, 200_000, 1)], "x", (0, 200_000, 1)),
        5: ([(0, 30, 10)], chorus.strip(), (0, 30, 10)), 6: ([], " ".join(texts[6].split()), None),
        7: ([(0, 24, 2)], "a b c", (0, 24, 2)), 8: ([(0, 40, 4)], "a b A b", (0, 40, 4))}
    assert text_runs("a b " * 12)[1] == "a b"

"""Document operators against plain Python on small, odd tables. All texts are made up."""

import math
import random
import re
from collections import Counter

import pytest

from bankmart.llm.licence_templates import TEXTS
from bankmart.llm.licences import find_licences
from bankmart.llm.near_duplicates import near_duplicates
from bankmart.llm.personal_data import entities, find_personal_data, sanitised
from bankmart.llm.repeated_lines import drop_repeated_lines
from bankmart.llm.source_mix import mix_sources
from bankmart.llm.toxicity import ToxicityModel

DOCS = "doc_id long, text string, source string, kept string, removed int"


def table(spark, texts, sources=None):
    """Documents with two columns whose names the operators use themselves."""
    rows = [(k, text, (sources or {}).get(k, "s"), "x", 1) for k, text in texts]
    return spark.createDataFrame(rows, DOCS)


def prose(seed, n):
    words = random.Random(seed)
    return [f"w{words.randrange(3000)}" for _ in range(n)]


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda x: x[0].lower(), text or ""))
    return {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_equal_brute_force(spark, size):
    texts, numbers = [(100, None), (101, ""), (102, " \n\t"), (103, "one"), (104, "ONE"), (105, "one")], random.Random(5)
    for group in range(12):
        base = prose(group, 20 + 30 * group)
        for copy in range(7):
            words = list(base)
            for _ in range(copy * len(base) // 90):
                words[numbers.randrange(len(words))] = f"n{numbers.random()}"
            texts.append((group * 7 + copy, "\u00a0 ".join(words) if copy == 6 else " ".join(words)))
    texts += [texts[-1], (None, texts[10][1]), (106, "x" * 300_000)]
    sets = [shingles(text, size) for _, text in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                group = [group[b] if x == group[a] else x for x in group]
    smallest = {g: min((k for (k, _), h in zip(texts, group) if g == h and k is not None), default=None) for g in group}
    expected = Counter((k, len(s), smallest[g], k == smallest[g]) for (k, _), s, g in zip(texts, sets, group))
    found = near_duplicates(table(spark, texts), size).select("doc_id", "n_shingles", "component_id", "kept")
    assert Counter(map(tuple, found.collect())) == expected
    assert len(set(smallest.values())) < len(texts) - 20


def test_repeated_runs_keep_their_first_copy(spark):
    passage = [" ".join(prose(k, 20)) for k in range(4)]
    short = " ".join(prose(9, 30))
    texts = [(3, "\n".join(["later start", *passage, "later end"])), (1, "\n".join(["first", *passage])),
             (2, "\n".join([passage[1], "", *passage[2:], "other"])), (4, short), (5, short), (6, None), (7, ""),
             (8, "\n".join([" ".join(prose(20, 60))] * 3)), (None, "\n".join(passage))]
    rows = drop_repeated_lines(table(spark, texts)).select("doc.doc_id", "text", "removed", "doc.kept").collect()
    assert {r.doc_id: (r.text, r.removed) for r in rows} == {
        1: (texts[1][1], []), 2: ("other", [0, 1, 2, 3]), 3: ("later start\nlater end", [1, 2, 3, 4]), 4: (short, []),
        5: (short, []), 6: (None, []), 7: ("", []), 8: (" ".join(prose(20, 60)), [1, 2]), None: ("", [0, 1, 2, 3])}


def test_repeated_rows_are_one_document(spark):
    passage = "\n".join(" ".join(prose(k, 10)) for k in range(10))
    rows = drop_repeated_lines(table(spark, [(1, passage), (1, passage), (2, f"{passage}\nother"), (3, "x"), (4, passage), (4, passage)])).collect()
    assert sorted((r.doc.doc_id, r.text) for r in rows) == [(1, passage), (1, passage), (2, "other"), (3, "x"), (4, ""), (4, "")]


def test_mix_comes_near_its_targets(spark):
    numbers = random.Random(1)
    rows = [(k, None if k % 4 == 3 else f"s{k % 4}", int(numbers.expovariate(0.01))) for k in range(4000)]
    rows += [(5000, "silent", 0), (5001, "silent", 0)]
    frame = spark.createDataFrame(rows, "doc long, source string, size long")
    found = mix_sources(frame).collect()
    assert sorted(found) == sorted(mix_sources(frame.repartition(7)).collect())
    sizes = {s: sum(x[2] for x in rows if x[1] == s) for s in ("s0", "s1", "s2", "silent", None)}
    weights, targets, left = dict(zip(sizes, (5, 2, 1, 5, 2))), {}, 1.5 * sum(sizes.values())
    while over := [s for s in weights if left * weights[s] / sum(weights.values()) > 2 * sizes[s]]:
        for s in over:
            targets[s] = 2.0 * sizes[s]
        left -= sum(targets[s] for s in over)
        weights = {s: w for s, w in weights.items() if s not in over}
    targets |= {s: left * w / sum(weights.values()) for s, w in weights.items()}
    assert len(found) == len(rows) and max(x.copies for x in found) <= 2
    for source, target in targets.items():
        own = [x for x in found if x.source == source]
        assert all(math.isclose(x.target, target, rel_tol=1e-9) and x.source_size == sizes[source] for x in own)
        assert abs(sum(x.copies * x["size"] for x in own) - target) <= max(x["size"] for x in own)


def test_toxicity_separates_held_out_texts(spark):
    """Mild insults, made up for the test, stand among random words."""
    def text(k):
        words = prose(k, 60)
        if k % 4 == 0:
            words[7] = ["blockhead", "nitwit", "blockheads"][k % 3]
        return " ".join(words)

    docs = table(spark, [(k, text(k)) for k in range(400)] + [(900, None), (901, ""), (902, "blockhead " * 50_000)])
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(200)], "doc_id long, toxic int")
    model = ToxicityModel(docs, labels)
    score = {r.doc_id: r.s for r in docs.select("doc_id", model.score(docs.text).alias("s")).collect()}
    assert all(0 <= s <= 1 for s in score.values())
    right = sum((score[k] >= 0.5) == (k % 4 == 0) for k in range(200, 400))
    assert right >= 190 and score[900] == score[901] < 0.5 < score[902]
    untaught = ToxicityModel(docs, labels.where("toxic = 5"))
    assert docs.select(untaught.score(docs.text).alias("s")).where("s > 0.5").count() == 0


def test_licences_by_place(spark):
    notice = "Licensed under the  APACHE license, version 2.0"
    texts = [(1, f"é Words before. {notice}! And after."), (2, "Released under the MIT License.\nLicensed under CC BY-NC 4.0."),
             (3, "the license of the version under the software"), (4, None), (5, ""), (6, "word " * 200_000)]
    found = {r.doc_id: [(x.licence, x.start, x.end) for x in r.licences] for r in find_licences(table(spark, texts)).collect()}
    assert found == {1: [("Apache-2.0", 16, 16 + len(notice))], 2: [("MIT", 0, 30), ("CC-BY-NC-4.0", 32, 59)],
                     3: [], 4: [], 5: [], 6: []}


def test_licence_passages_with_words_put_in(spark):
    text = ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted by "
            "the author, provided that the above copyright notice and this permission notice appear in all copies")
    twice = "Released under the MIT License. " * 2
    found = {r.doc_id: [(x.licence, x.start, x.end) for x in r.licences] for r in find_licences(table(spark, [(1, text), (2, twice)])).collect()}
    assert found == {1: [("ISC", 0, len(text))], 2: [("MIT", 0, 30), ("MIT", 32, 62)]}


def test_sibling_licences_are_told_apart(spark):
    notices = {
        "GPL-2.0-only": "This work is licensed under the GNU General Public License, version 2.",
        "Apache-1.1": "Licensed under the Apache License, Version 1.1.",
        "CC-BY-NC-4.0": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "": "Licensed under the Apache License, Version 7.0."}
    found = find_licences(table(spark, list(enumerate(notices.values())))).collect()
    assert {r.doc_id: [x.licence for x in r.licences] for r in found} == {k: [x] if x else [] for k, x in enumerate(notices)}


def test_whole_licence_texts_and_headers(spark):
    texts = {path.stem: path.read_text() for path in TEXTS.glob("*.txt")}
    header = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as "
              "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.")
    cases = [*texts.items(), ("GPL-3.0-or-later", header), ("MIT", "# SPDX-License-Identifier: MIT")]
    found = find_licences(table(spark, [(k, f"Some words. {text} More words.") for k, (_, text) in enumerate(cases)])).collect()
    assert {r.doc_id: [x.licence for x in r.licences] for r in found} == {k: [name] for k, (name, _) in enumerate(cases)}
    assert {"GPL-2.0-only", "LGPL-2.1-only", "MPL-2.0", "CC0-1.0", "BSD-3-Clause"} <= set(texts)


def test_entities_equal_plain_patterns():
    """Random strings of the letters that matter; addresses and numbers are made up."""
    patterns = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]

    def valid(kind, match):
        digits = [int(x) for x in re.sub("[^0-9]", "", match)]
        luhn = sum(x if k % 2 == 0 else 2 * x - 9 * (x > 4) for k, x in enumerate(reversed(digits)))
        return (True, kind == 1 and all(int(x) < 256 for x in match.split(".")),
                12 <= len(digits) <= 19 and luhn % 10 == 0, 9 <= len(digits) <= 15)[kind]

    numbers = random.Random(3)
    for _ in range(5000):
        text = "".join(numbers.choice("a@.@1.2 +-(5)5._9 25é") for _ in range(numbers.randrange(60)))
        assert entities(text) == sorted((m.start(), kind, m.end()) for kind, p in enumerate(patterns)
                                        for m in re.finditer(p, text) if valid(kind, m[0])), text


def test_terms_that_give_an_entity_away(spark):
    """A made-up name that only ever stands beside one made-up number is as telling as the number."""
    texts = [(k, f"{' '.join(prose(k, 8))} Zyx +1 555 010 9999 {' '.join(prose(k + 50, 300))}") for k in range(5)]
    texts += [(k, " ".join(prose(k, 300))) for k in range(5, 30)] + [(90, None), (91, ""), (92, "ask Zyx"), (0, texts[0][1])]
    docs = table(spark, texts)
    found = find_personal_data(docs).select("doc_id", "spans").collect()
    assert len(found) == len(texts)
    spans = {r.doc_id: [(x.start, x.kind, x.end) for x in r.spans] for r in found}
    assert spans[92] == [(4, "term", 7)] and spans[90] == spans[91] == spans[20] == []
    assert [x[1] for x in spans[1]] == ["term", "phone"]
    clean = {r.doc_id: r.text for r in sanitised(docs).select("doc.doc_id", "text").collect()}
    assert clean[92] == "ask [TERM]" and "[TERM] [PHONE] " in clean[1] and clean[90] is None


def test_terms_in_a_fixed_contact_block(spark):
    """Different documents carry one made-up block; copies of a single document don't count."""
    block = "please write to our office Zyx +1 555 010 9999 on any working day of"
    texts = [(k, f"{' '.join(prose(k, 100))} {block} {' '.join(prose(k + 50, 100))}") for k in range(4)]
    copied = f"{' '.join(prose(200, 100))} Qyx +1 555 010 8888 {' '.join(prose(201, 100))}"
    texts += [(k, f"{copied} end{k}") for k in range(10, 15)] + [(k, copied) for k in range(15, 18)]
    texts += [(k, " ".join(prose(k, 300))) for k in range(20, 40)] + [(90, "ask Zyx"), (91, "ask Qyx")]
    spans = {r.doc_id: [(x.start, x.kind, x.end) for x in r.spans] for r in find_personal_data(table(spark, texts)).collect()}
    assert spans[90] == [(4, "term", 7)] and spans[91] == []


def test_terms_beside_rare_entities_equal_brute_force(spark):
    """Made-up numbers, seen once to four times, beside made-up names that also stand elsewhere."""
    texts = []
    for k in range(40):
        number, name = f"+1 555 010 {1000 + k // 4 if k % 3 else 5000 + k}", f"Name{k // 4 if k % 3 else 100 + k}"
        texts.append((k, " ".join([*prose(k, 60), name, number, *prose(k + 50, 60)])))
    texts += [(100 + k, " ".join([*prose(100 + k, 80), f"Name{k}", *prose(200 + k, 80)])) for k in range(8)]
    words, near, seen_in, often = Counter(), Counter(), {}, Counter()
    for k, text in texts:
        number = re.search(r"\+1 555 010 [0-9]+", text)
        before, after = text[:number.start()].lower().split() if number else text.lower().split(), []
        if number:
            after = text[number.end():].lower().split()
            often[number[0]] += 1
            for term in {*before[-5:], *after[:5]}:
                near[term, number[0]] += 1
                seen_in.setdefault((term, number[0]), set()).add(k)
        words.update(before + after + (number[0].split() if number else []))
    total, terms = sum(words.values()), set()
    for (term, number), both in near.items():
        documents = len(seen_in[term, number])
        share = documents / (documents * words[term] / both + 0.5)
        if math.log2(total * share / often[number]) >= 0.95 * math.log2(total / often[number]):
            terms.add(term)
    once = {term for (term, number), both in near.items() if often[number] == 1}
    assert {"name0", "name100"} & terms == {"name100"} and terms & once and once - terms
    for row in find_personal_data(table(spark, texts)).select("doc_id", "spans").collect():
        text = dict(texts)[row.doc_id]
        got = [(x.start, x.end) for x in row.spans if x.kind == "term"]
        assert got == [x.span() for x in re.finditer(r"\S+", text) if x[0].lower() in terms]


def test_empty_tables(spark):
    docs = table(spark, [])
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    sized = spark.createDataFrame([], "doc long, source string, size long")
    for result in (near_duplicates(docs), drop_repeated_lines(docs), mix_sources(sized), find_licences(docs),
                   find_personal_data(docs), docs.select(ToxicityModel(docs, labels).score(docs.text))):
        assert result.count() == 0

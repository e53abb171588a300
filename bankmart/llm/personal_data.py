"""Personal data in texts, and the terms that give it away.

Emails, IP addresses, card and phone numbers are found by their form. Such an entity can also be
revealed by what stands beside it, such as a name that only ever occurs next to one number. How
much a term tells about an entity is their pointwise mutual information over the whole corpus, as
a share of the entity's own information content. Terms above the threshold count as personal data
wherever they occur.

An entity may be seen only once, and so may the words beside it. Their mutual information is then
estimated with care instead of being left out: each different document is one observation, copies
of a document, exact or near, are no further ones, and every term counts as seen half a time more
elsewhere.
"""

from __future__ import annotations

import hashlib
import re
import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankmart.llm.documents import DOC, document_key
from bankmart.llm.near_duplicates import near_duplicates
from bankmart.llm.staging import staged
from bankmart.llm.words import located_words

KINDS = ("email", "ip", "card", "phone", "term")
#: Words on either side of an entity that count as beside it.
WINDOW = 5
#: Share of an entity's information that a term may give away.
DISCLOSURE = 0.95
#: How often a term counts as seen elsewhere besides the times it was. The fewer documents speak
#: for a pair of term and entity, the more this lowers what the term is taken to tell.
DOUBT = 0.5
#: Words that a task counts together.
LOT = 1 << 21

_LOCAL = frozenset(string.ascii_letters + string.digits + "._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Reads from each @ outwards, so that long runs of letters cost no more than others."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def _addresses(text: str) -> Iterator[tuple[int, int]]:
    for run in _DOTTED.finditer(text):
        if run[0].count(".") >= 3:
            parts, start = run[0].split("."), run.start()
            for k in range(0, len(parts) - 3, 4):
                end = start + len(".".join(parts[k:k + 4]))
                if all(len(x.lstrip("0")) <= 3 and int(x[-3:]) <= 255 for x in parts[k:k + 4]):
                    yield start, end
                start = end + 1


def _luhn(digits: str) -> bool:
    doubled = (int(x) * 2 for x in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(x - 9 * (x > 9) for x in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def entities(text: str) -> list[tuple[int, int, int]]:
    """Start, kind (by its number) and end of every entity in a text, in that order.

    The matches of a kind don't overlap, and those that fail its test are passed over.
    """
    found = [(start, 0, end) for start, end in _emails(text)] + [(start, 1, end) for start, end in _addresses(text)]
    found += [(x.start(), 2, x.end()) for x in _CARD.finditer(text)
              if x.end() - x.start() >= 12 and 12 <= len(d := _digits(x[0])) <= 19 and _luhn(d)]
    found += [(x.start(), 3, x.end()) for x in _PHONE.finditer(text) if 9 <= len(_digits(x[0])) <= 15]
    return sorted(found)


def _words_at(starts: np.ndarray, ends: np.ndarray, span: tuple[int, int]) -> tuple[int, int]:
    """The first word that a span touches and the one after the last."""
    return int(np.searchsorted(ends, span[0], "right")), int(np.searchsorted(starts, span[1], "left"))


def _observed(text: str) -> dict:
    """The entities of a text and the words beside them."""
    found, words, starts, ends = entities(text), *located_words(text)
    free, places, beside = np.ones(len(words), bool), [_words_at(starts, ends, (x[0], x[2])) for x in found], []
    for first, last in places:
        free[first:last] = False
    names = [hashlib.blake2b(f"{kind}:{text[start:end].lower()}".encode(), digest_size=8).digest() for start, kind, end in found]
    names = [int.from_bytes(x, "big", signed=True) for x in names]
    for name, (first, last) in zip(names, places):
        near = np.r_[max(0, first - WINDOW):first, last:min(len(words), last + WINDOW)]
        beside += [{"entity": name, "term": x} for x in np.unique(words[near[free[near]]]).view(np.int64).tolist()]
    return {"n_words": len(words), "beside": beside,
            "spans": [{"start": x[0], "kind": x[1], "end": x[2], "entity": name} for x, name in zip(found, names)]}


_OBSERVED = ("struct<n_words long, beside array<struct<entity long, term long>>, "
             "spans array<struct<start int, kind int, end int, entity long>>>")


def _marked(terms: DataFrame) -> np.ndarray:
    """A table of fixed size that is true wherever a term's hash may fall. It only narrows the
    search: whatever passes is joined with the terms themselves."""
    marks = np.zeros(1 << 20, bool)
    marks[terms.select(F.pmod("term", F.lit(len(marks))).alias("k")).distinct().toPandas().k] = True
    return marks


def _word_counts(docs: DataFrame) -> DataFrame:
    """How often each word occurs: ``term`` (its hash) and ``n_term``. A task adds up the words of
    ``LOT`` or more before it hands them on, so it holds no more than that and one text."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lot, size = [], 0

        def summed() -> pa.RecordBatch:
            found, n = np.unique(np.concatenate([np.empty(0, np.uint64), *lot]), return_counts=True)
            lot.clear()
            return pa.RecordBatch.from_pydict({"term": found.view(np.int64), "n": n})

        for batch in batches:
            for text in batch.column(0):
                lot.append(located_words(text.as_py())[0])
                size += len(lot[-1])
                if size >= LOT:
                    yield summed()
                    size = 0
        yield summed()

    return docs.select("text").mapInArrow(counted, "term long, n long").groupBy("term").agg(F.sum("n").alias("n_term"))


def _term_places(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Where each word that may be one of ``terms`` stands outside entities."""
    marks = docs.sparkSession.sparkContext.broadcast(_marked(terms))

    @F.pandas_udf("array<struct<term long, start int, end int>>")
    def places(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            words, starts, ends = located_words(text)
            at = np.flatnonzero(marks.value[words & np.uint64(len(marks.value) - 1)])
            if len(at):
                free = np.ones(len(words), bool)
                for start, _, end in entities(text):
                    free[slice(*_words_at(starts, ends, (start, end)))] = False
                at = at[free[at]]
            out.append([{"term": t, "start": a, "end": b} for t, a, b in
                        zip(words[at].view(np.int64).tolist(), starts[at].tolist(), ends[at].tolist())])
        return pd.Series(out, dtype=object)

    return docs.select(*document_key(), F.explode(places("text")).alias("x")).select(*DOC, "x.*")


def _originals(docs: DataFrame, observed: DataFrame) -> DataFrame:
    """The texts that share an entity with another text: ``text_key`` and ``original``, which is
    the same for all near copies of a text."""
    holders = staged(observed.select(*DOC, F.explode("x.spans.entity").alias("entity"))
                     .groupBy("entity", "text_key").agg(F.min("doc").alias("doc")), "holders")
    shared = holders.groupBy("entity").count().where("count > 1")
    wanted = staged(holders.join(shared, "entity", "left_semi").groupBy("text_key").agg(F.min("doc").alias("doc")), "shared")
    if wanted.isEmpty():
        return wanted.select("text_key", F.col("text_key").alias("original"))
    texts = staged(docs.select(*document_key(), "text").join(wanted, DOC, "left_semi")
                   .select(F.col("text_key").alias("doc_id"), "text"), "texts")
    return near_duplicates(texts).select(F.col("doc_id").alias("text_key"), F.col("component_id").alias("original")).distinct()


def disclosing_terms(docs: DataFrame, observed: DataFrame) -> DataFrame:
    """Terms that give an entity away: ``term`` (a word's hash).

    Of the times a term is seen, the share beside the entity is ``both / n_term``. Seen in
    ``documents`` different documents, it is taken as that many of ``documents * n_term / both +
    DOUBT`` observations.
    """
    seen = observed.select("x.*")
    together = (observed.select("text_key", F.inline("x.beside")).groupBy("entity", "term", "text_key").count()
                .join(_originals(docs, observed), "text_key", "left")
                .groupBy("entity", "term", F.coalesce("original", "text_key").alias("original")).agg(F.sum("count").alias("count"))
                .groupBy("entity", "term").agg(F.sum("count").alias("both"), F.count("*").alias("documents")))
    often = seen.select(F.inline("spans")).groupBy("entity").agg(F.count("*").alias("n_entity"))
    pairs = staged(together.join(often, "entity"), "pairs")
    if pairs.isEmpty():
        return pairs.select("term")
    counts = _word_counts(docs)
    words = F.lit(float(seen.agg(F.sum("n_words")).first()[0]))
    information = F.log2(words / F.col("n_entity"))
    share = F.col("documents") / (F.col("documents") * F.col("n_term") / F.col("both") + DOUBT)
    mutual = F.log2(words * share / F.col("n_entity"))
    return staged(pairs.join(counts, "term").where(mutual >= DISCLOSURE * information).select("term").distinct(), "terms")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data in ``docs`` ``(doc_id, text)``.

    Returns one row per document: ``doc_id``, the ``DOC`` key and ``spans``, an array of
    ``start``, ``kind`` (one of ``KINDS``) and ``end``, in characters, end exclusive, ordered by
    start and kind. Null and empty texts have none. Entities of different kinds may overlap; terms
    never overlap an entity.
    """
    observe = F.pandas_udf(lambda texts: pd.DataFrame([_observed(x or "") for x in texts],
                                                      columns=["n_words", "beside", "spans"]), _OBSERVED)
    observed = staged(docs.select("doc_id", *document_key(), observe("text").alias("x")), "entities")
    spans = F.transform("x.spans", lambda x: F.struct(x["start"], x["kind"], x["end"]))
    terms = disclosing_terms(docs, observed)
    if not terms.isEmpty():
        more = (_term_places(docs, terms).join(terms, "term").distinct()
                .groupBy(*DOC).agg(F.collect_list(F.struct("start", F.lit(len(KINDS) - 1).alias("kind"), "end")).alias("terms")))
        observed = observed.join(more, DOC, "left")
        spans = F.array_sort(F.concat(spans, F.coalesce("terms", F.array().cast("array<struct<start int, kind int, end int>>"))))
    kinds = F.array(*map(F.lit, KINDS))
    return observed.select("doc_id", *DOC, F.transform(
        spans, lambda x: F.struct(x["start"].alias("start"), kinds[x["kind"]].alias("kind"), x["end"].alias("end"))).alias("spans"))


def sanitised(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` as ``doc``, a struct of its columns, with ``text``, in which the kind
    of each span, in brackets, stands in for it. Overlapping spans are replaced as one."""
    @F.pandas_udf("string")
    def replaced(texts: pd.Series, spans: pd.Series) -> pd.Series:
        out = []
        for text, found in zip(texts, spans):
            parts, done = [], 0
            for x in found if text else ():
                if x["start"] >= done:
                    parts += [text[done:x["start"]], f"[{x['kind'].upper()}]"]
                done = max(done, x["end"])
            out.append(text and "".join(parts) + text[done:])
        return pd.Series(out, dtype=object)

    found = find_personal_data(docs).select(*DOC, "spans").dropDuplicates(DOC)
    return (docs.select(F.struct("*").alias("row"), *document_key()).join(found, DOC)
            .select(F.col("row").alias("doc"), replaced("row.text", "spans").alias("text")))

"""Embedding and URL operators against plain Python on small, odd tables."""

import re
from collections import Counter

import numpy as np

from bankmart.llm.embedding_duplicates import _Join, near_vectors
from bankmart.llm.top_k_search import top_products
from bankmart.llm.url_filter import filter_urls

VECTORS = "vec_id long, embedding array<float>, kept int, score int"


def vectors(spark):
    numbers = np.random.default_rng(2)
    x = numbers.normal(size=(400, 12))
    x[100:200] = x[:100] + numbers.normal(size=(100, 12)) * 0.25
    x[200:260] = x[7]
    x[260:300] = x[7] + numbers.normal(size=(40, 12)) * 0.4
    rows = [(int(k), [float(np.float32(v)) for v in row]) for k, row in enumerate(x)]
    odd = [(500, None), (600, []), (700, [0.0] * 12), (800, [float("nan")] * 12), (801, [None] * 12), (900, [1.0]), (1000, [2.0])]
    return rows + odd, spark.createDataFrame([(*r, 1, 1) for r in rows + odd], VECTORS)


def usable(rows):
    fit = [(k, np.pad(v, (0, 12 - len(v)))) for k, v in rows if v and all(a is not None and np.isfinite(a) for a in v)]
    return np.array([k for k, _ in fit]), np.array([v for _, v in fit], float)


def test_near_vectors_equal_brute_force(spark):
    rows, frame = vectors(spark)
    ids, x = usable(rows)
    ids, x = ids[x.any(1)], x[x.any(1)]
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    near = unit @ unit.T >= 0.9
    reach = near.copy()
    while (further := reach @ reach).sum() > reach.sum():
        reach = further
    expected = {k: (0, k) for k, _ in rows} | {int(k): (int(n) - 1, int(ids[r].min())) for k, n, r in zip(ids, near.sum(1), reach)}
    found = near_vectors(frame).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == expected and len(found) == len(rows)
    assert all(r.kept == (r.vec_id == r.component_id) for r in found)
    assert near_vectors(frame.limit(0)).count() == 0


def test_halved_blocks_find_every_link():
    numbers = np.random.default_rng(4)
    x = numbers.normal(size=(5000, 3))
    x = (x / np.linalg.norm(x, axis=1)[:, None])[np.argsort(x[:, 0])]
    join = _Join(x, np.ones(len(x), int), 0.9995, np.sqrt(0.001))
    join.join(slice(0, 2300), slice(0, 2300))
    join.join(slice(0, 2300), slice(2300, 5000))
    join.join(slice(2300, 5000), slice(2300, 5000))
    assert (join.links == (x @ x.T >= 0.9995).sum(1) - 1).all()


def test_top_products_equal_brute_force(spark):
    rows, frame = vectors(spark)
    ids, x = usable(rows)
    x = np.floor(x * 1024).astype(int)
    expected = set()
    for query in np.flatnonzero(ids % 100 == 0):
        score = x @ x[query]
        best = [k for k in np.lexsort((ids, -score)) if k != query][:10]
        expected |= {(int(ids[query]), rank, int(ids[k]), int(score[k])) for rank, k in enumerate(best, 1)}
    assert set(map(tuple, top_products(frame).collect())) == expected
    assert top_products(frame.where("vec_id in (100, 3)")).count() == 1
    assert top_products(frame.limit(0)).count() == 0


def test_queries_that_share_an_id_are_ranked_apart(spark):
    rows, frame = vectors(spark)
    twice = frame.where("vec_id = 100").unionByName(frame.where("vec_id < 100 and vec_id > 0"))
    once = Counter(map(tuple, top_products(twice).collect()))
    found = Counter(map(tuple, top_products(twice.unionByName(frame.where("vec_id = 100"))).collect()))
    assert len(once) == 10 and found == once + once


def test_longest_fitting_rule_wins(spark):
    rules = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("b.example.org", "", "allow"),
             ("example.org", "/es/", "allow")]
    urls = ["http://example.org/es/x", "https://A.EXAMPLE.org/en/12?q=/es/", "http://badexample.org/es/", "http://example.org", None, "",
            "no scheme/es/", "x://b.example.org#/es/", "http://example.org/ES/", "http://org/é", "a://b://example.org/es/", "http://a..org/",
            "http://" + "a." * 3000 + "example.org/es/" + "x" * 9000, "http://example.org/es/x", "x\ny://example.org/es/\nz"]

    def judged(url):
        host, path = re.match(r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
        host = re.sub("[A-Z]", lambda x: x[0].lower(), host)
        fits = [(len(h + p), v, h + p) for h, p, v in rules if host and f".{host}".endswith(f".{h}") and path.startswith(p)]
        _, verdict, rule = max(fits, default=(0, "allow", None))
        return host, path, rule, verdict

    pages = spark.createDataFrame([(k % 9, url, "x") for k, url in enumerate(urls)], "page_id long, url string, host string")
    table = spark.createDataFrame(rules, "host string, path string, verdict string")
    expected = Counter((k % 9, *judged(url)) for k, url in enumerate(urls))
    assert Counter(map(tuple, filter_urls(pages, table).collect())) == expected
    assert filter_urls(pages, table.limit(0)).where("verdict = 'allow' and rule is null").count() == len(urls)
    assert filter_urls(pages.limit(0), table).count() == 0

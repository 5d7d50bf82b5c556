import math

import numpy as np
import pytest

from pricetide.llm import jobs, neighbours, url_rules


def exact_nearest(rows, queries, k):
    rows = {i: np.array(v, float) for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v) and any(v)}
    out = set()
    for q in queries:
        if q in rows:
            scores = sorted((-float((rows[q] * v).sum()), i) for i, v in rows.items() if i != q and len(v) == len(rows[q]))
            out |= {(q, n + 1, i) for n, (_, i) in enumerate(scores[:k])}
    return out


def test_recall_against_brute_force(spark, tables):
    rows = [tuple(r) for r in spark.read.parquet(f"{tables}/embeddings.parquet").select("vec_id", "embedding").collect()]
    found = {(r.query_id, r.rank, r.vec_id) for r in jobs.similar_vectors(spark, tables).collect()}
    want = exact_nearest(rows, [i for i, _ in rows if i % 20 == 0], 20)
    assert len(found) == len(want) and len(found & want) / len(want) > 0.99


def test_odd_vectors_ties_and_other_lengths(spark):
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, None), (4, [0.0, 0.0]), (5, [float("nan"), 1.0]), (6, [None, 1.0]), (7, [float("inf"), 1.0]), (8, []), (9, [2.0, 1.0, 3.0]), (10, [-1.0, 0.5])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = {(r.query_id, r.rank, r.vec_id) for r in neighbours.nearest(vectors, vectors, k=2).collect()}
    assert found == exact_nearest(rows, range(11), 2)
    assert neighbours.nearest(vectors.where("false"), vectors).count() == 0


def test_repeated_rows_take_no_places(spark):
    rows = [(i, [float(i + 1), 1.0]) for i in range(30)]
    vectors = spark.createDataFrame(rows * 2, "vec_id long, embedding array<float>")
    found = {(r.query_id, r.rank, r.vec_id) for r in neighbours.nearest(vectors, vectors, k=20).collect()}
    assert found == exact_nearest(rows, range(30), 20)


def test_estimates_lie_within_their_bounds():
    draw = np.random.default_rng(1)
    vectors, query = draw.standard_normal((4000, 48)) * 3, draw.standard_normal(48)
    middle, bound = neighbours.estimate(query, *neighbours.encode_vectors(vectors))
    assert np.mean(np.abs(middle - vectors @ query) <= bound) > 0.99
    assert abs(np.mean(middle - vectors @ query)) < 0.5


RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"), ("net", "/fr/", "block")]


def judged(url, rules, default="allow"):
    """The same verdict by trying every rule."""
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        end = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
        host, path = "".join(c.lower() if c.isascii() else c for c in rest[:end]), rest[end:].split("?")[0].split("#")[0]
    fits = [(len(h + p), len(h), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[2:] if fits else (None, default)))


@pytest.mark.parametrize("rules", [RULES, [*RULES, ("com", "/en/", "block"), ("com", "/en/1", "allow"), ("a.example.com", "", "block"), ("b", "/x", "allow")]])
def test_rules_against_trying_all(spark, tables, rules):
    urls = [r.url for r in spark.read.parquet(f"{tables}/pages.parquet").select("url").collect()]
    urls += [None, "", "no scheme", "http://", "http://COM/", "http://com", "HTTP://WWW.Example.com/en/a?b#c", "x://example.com#/en/", "http://notexample.com/en/", "http://a..com/", "http://com-x/", "http://.com/en/1", "x://a://b/x", "http://ÀB.net/es/\n1", "http://a.example.com?x/"]
    pages = spark.createDataFrame([*enumerate(urls), (0, urls[0])], "page_id long, url string")
    found = url_rules.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert sorted(map(tuple, found), key=str) == sorted(((i, *judged(u, rules)) for i, u in [*enumerate(urls), (0, urls[0])]), key=str)


def test_no_rules_or_pages(spark):
    none = spark.createDataFrame([], "host string, path string, verdict string")
    page = spark.createDataFrame([(1, "http://a/b")], "page_id long, url string")
    assert [tuple(r) for r in url_rules.judge_urls(page, none, "block").collect()] == [(1, "a", "/b", None, "block")]
    assert url_rules.judge_urls(page.where("false"), none).count() == 0

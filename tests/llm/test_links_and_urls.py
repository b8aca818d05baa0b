"""Vector links, connected components and address rules against brute force."""

import random

import numpy as np
import pyarrow as pa
import pytest

from turnstile.llm import embeddings
from turnstile.llm.components import connected_components
from turnstile.llm.embeddings import link_vectors
from turnstile.llm.urls import Rule, judge_urls


def groups(nodes, links):
    own = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            own[a] = own[b] = min(own[a], own[b])
    return own


@pytest.mark.parametrize("links", [[], [(1, 1)], [(i, i + 1) for i in range(40)], [(0, i) for i in range(1, 50)], [(2, 3), (3, 2), (9, 3), (7, 8)]])
def test_components(spark, links):
    found = {row.node: row.component for row in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    nodes = {n for link in links for n in link}
    assert {n: found.get(n, n) for n in nodes} == groups(nodes, links)


def test_vector_links_against_brute_force(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(150, 16))
    near = base[rng.integers(0, 20, 150)] + rng.normal(size=(150, 16)) * 0.25
    x = np.vstack([base, near, base[:5]])
    odd = [None, [], [0.0] * 16, [1.0] * 15 + [None], [float("nan")] * 16, [float("inf")] * 16, [1.0, 2.0]]
    rows = [(i, v, 1) for i, v in enumerate([*x.tolist(), *odd])]
    out = {row.vec_id: row for row in link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, row int")).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    close = (unit @ unit.T >= 0.9) & ~np.eye(len(x), dtype=bool)
    found = np.array([out[i].n_links for i in range(len(x))])
    assert found.tolist() == close.sum(1).tolist() and close.sum() > 500
    want = groups(range(len(x)), list(zip(*map(np.ndarray.tolist, np.nonzero(close)))))
    assert {i: out[i].component_id for i in range(len(x))} == want
    assert all((out[i].n_links, out[i].component_id, out[i].kept) == (0, i, True) for i in range(len(x), len(rows)))


def test_links_of_a_large_group_of_near_copies(spark):
    # Made up: a third of the vectors are near, not equal, copies of one.
    rng = np.random.default_rng(4)
    x = rng.normal(size=(12_000, 64))
    x[::3] = x[0] + rng.normal(size=(4000, 64)) * 0.27 * np.linalg.norm(x[0]) / 8
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    want = np.array([(part @ unit.T >= 0.9).sum(1) - 1 for part in np.split(unit, 12)]).ravel()
    vectors = spark.createDataFrame(pa.table({"vec_id": range(len(x)), "embedding": x.tolist()}))
    out = link_vectors(vectors).toPandas().sort_values("vec_id")
    assert want.sum() > 10_000_000 and out.n_links.tolist() == want.tolist()
    assert out.component_id.tolist() == [0 if i % 3 == 0 else i for i in range(len(x))]


def test_links_across_many_lists(spark, monkeypatch):
    # Made up: vectors without clusters, each fourth with a partner that is barely near enough.
    monkeypatch.setattr(embeddings, "BLOCK", 128)
    rng = np.random.default_rng(5)
    x = rng.normal(size=(12_000, 32))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    x[1::4] = x[::4] + rng.normal(size=(3000, 32)) * 0.46 / np.sqrt(32)
    x[2] = x[3]
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    want = np.array([(part @ unit.T >= 0.9).sum(1) - 1 for part in np.split(unit, 12)]).ravel()
    vectors = spark.createDataFrame(pa.table({"vec_id": range(len(x)), "embedding": x.tolist()}))
    links = link_vectors(vectors).toPandas().sort_values("vec_id").n_links.to_numpy()
    assert (links <= want).all() and links[2] == links[3] == 1
    assert want.sum() > 2000 and links.sum() >= 0.97 * want.sum()


@pytest.mark.parametrize("lists", [50, 200])
def test_vectors_without_clusters_look_into_few_lists(lists):
    x = np.random.default_rng(6).normal(size=(10_000, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    quantiser = embeddings.Quantiser.fit(x[:8000], lists, 0.9, 0.99)
    own = quantiser.encode(x[8000:])[0]
    assert quantiser.visited(x[8000:], own, np.repeat([1.0, -np.inf], lists)).sum(1).mean() < 12


def test_vector_links_of_empty_and_null_rows(spark):
    schema = "vec_id long, embedding array<float>"
    assert link_vectors(spark.createDataFrame([], schema)).collect() == []
    rows = link_vectors(spark.createDataFrame([(3, [1.0, 0.0]), (3, [2.0, 0.0]), (None, [0.0, 1.0]), (5, None)], schema)).collect()
    assert sorted((r.vec_id or 0, r.n_links) for r in rows) == [(0, 0), (3, 1), (3, 1), (5, 0)]


def test_vectors_of_each_length_are_linked_among_themselves(spark):
    vectors = [[1.0, 0.0], [1.0, 0.0, 0.0], [3.0, 0.1, 0.0], [2.0, 0.0], [0.0, 1.0, 0.0], [5.0], None]
    rows = link_vectors(spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in rows) == [(0, 1, 0), (1, 1, 1), (2, 1, 1), (3, 1, 0), (4, 0, 4), (5, 0, 5), (6, 0, 6)]


RULES = [Rule("block", "net"), Rule("allow", "example.net", "/en/"), Rule("block", "example.com", "/de/"), Rule("allow", "org", "/fr"), Rule("block", "org", "/fr/old/")]


def test_address_rules_against_brute_force(spark):
    chance = random.Random(2)
    hosts = ["net", "a.net", "example.net", "WWW.Example.net", "myexample.net", "example.com", "x.example.com", "org", "a.org", "net.org", "", ".net", "a.net:80"]
    paths = ["", "/", "/en", "/en/", "/en/x", "/de/", "/De/", "/fr", "/fr/1", "/french", "/fr/old/1", "//en/", "/x/en/"]
    urls = [f"http://{chance.choice(hosts)}{chance.choice(paths)}{chance.choice(['', '?a=/en/', '#/de/', '?x://y.net/'])}" for _ in range(400)] + [None, "", "example.net/en/", "a://b://c.net/"]
    out = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").selectExpr("*", "1 host", "2 rule"), RULES)
    for row in out.collect():
        host = path = ""
        if "://" in (urls[row.page_id] or ""):
            rest = urls[row.page_id].split("://", 1)[1].split("?")[0].split("#")[0]
            host, path = rest.split("/")[0].lower(), rest[len(rest.split("/")[0]):]
        fits = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
        best = max(fits, key=lambda r: (r.host.count("."), len(r.path)), default=None)
        assert (row.host, row.path, row.rule, row.verdict) == (host, path, best and best.host + best.path, best.verdict if best else "allow")

import datetime as dt

import numpy as np

from termtrends.operators import graph

SCHEMA = ("comment_id long, body string, created_utc string, ups long, forum string, author string, "
          "parent_id long, ingested_at timestamp")
T = dt.datetime(2012, 1, 1)

# Invented threads: a chain 1<-2<-3<-4, a parent missing from the input (5),
# a two-comment cycle (6, 7), a comment leading into it (8) and a self-reply (9).
PARENTS = {1: None, 2: 1, 3: 2, 4: 3, 5: 100, 6: 7, 7: 6, 8: 6, 9: 9, 10: 1, 11: 10}
AUTHORS = {1: "ann", 2: "bob", 3: "ann", 4: "cid", 5: "dan", 6: "eve", 7: "fay", 8: "[deleted]", 9: "gus",
           10: "[deleted]", 11: "hal"}


def _comments(spark):
    rows = [(c, "x", "1", 1, "f", AUTHORS[c], p, T) for c, p in PARENTS.items()]
    return spark.createDataFrame(rows, SCHEMA)


def _brute_depth(c):
    seen, depth, node = set(), 0, c
    while PARENTS.get(node) is not None and PARENTS[node] in PARENTS:
        if node in seen:
            return None, None
        seen.add(node)
        node, depth = PARENTS[node], depth + 1
        if node in seen:
            return None, None
    return node, depth


def test_thread_depth_matches_walk(spark):
    got = {r["comment_id"]: (r["root_id"], r["depth"]) for r in graph.thread_depth(_comments(spark)).collect()}
    assert got == {c: _brute_depth(c) for c in PARENTS}


def test_thread_sizes(spark):
    comments = _comments(spark)
    sizes = {r["root_id"]: r for r in graph.thread_sizes(comments, graph.thread_depth(comments)).collect()}
    assert (sizes[1]["comments"], sizes[1]["max_depth"], sizes[1]["authors"]) == (6, 3, 4)
    assert sizes[5]["comments"] == 1


def test_components_match_union_find(spark):
    got = {r["author"]: (r["component"], r["size"]) for r in graph.reply_components(_comments(spark)).collect()}
    parent = {}

    def find(a):
        parent.setdefault(a, a)
        while parent[a] != a:
            a = parent[a]
        return a
    for c, p in PARENTS.items():
        a = AUTHORS[c]
        if a != "[deleted]":
            find(a)
        if p in PARENTS and a != "[deleted]" and AUTHORS[p] != "[deleted]" and a != AUTHORS[p]:
            ra, rb = find(a), find(AUTHORS[p])
            parent[max(ra, rb)] = min(ra, rb)
    want = {}
    for a in parent:
        root = find(a)
        members = [b for b in parent if find(b) == root]
        want[a] = (min(members), len(members))
    assert got == want


def test_pagerank_matches_power_iteration(spark):
    got = {r["author"]: r["score"] for r in graph.reply_pagerank(_comments(spark)).collect()}
    authors = sorted({a for a in AUTHORS.values() if a != "[deleted]"})
    idx = {a: i for i, a in enumerate(authors)}
    n = len(authors)
    w = np.zeros((n, n))
    for c, p in PARENTS.items():
        if p in PARENTS:
            a, b = AUTHORS[c], AUTHORS[p]
            if a != "[deleted]" and b != "[deleted]" and a != b:
                w[idx[a], idx[b]] += 1
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        out = w.sum(axis=1)
        nxt = np.full(n, 0.15 / n) + 0.85 * r[out == 0].sum() / n
        for i in range(n):
            if out[i] > 0:
                nxt += 0.85 * r[i] * w[i] / out[i]
        r = nxt
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for a in authors:
        assert abs(got[a] - r[idx[a]]) < 1e-9


def test_reply_reciprocity_matches_brute_force(spark):
    got = {r["author"]: (r["partners"], r["mutual"], r["share"])
           for r in graph.reply_reciprocity(_comments(spark)).collect()}
    edges = set()
    for c, p in PARENTS.items():
        if p in PARENTS:
            a, b = AUTHORS[c], AUTHORS[p]
            if a != "[deleted]" and b != "[deleted]" and a != b:
                edges.add((a, b))
    want = {}
    for a in {s for s, _ in edges}:
        partners = {d for s, d in edges if s == a}
        mutual = {d for d in partners if (d, a) in edges}
        want[a] = (len(partners), len(mutual), len(mutual) / len(partners))
    assert got == want
    assert any(m > 0 for _, m, _ in want.values())

import bisect
import random
from collections import Counter

import numpy as np
from termtrends.operators import forums

TIMED_SCHEMA = "platform string, post_id long, text string, event_time timestamp"


def _brute_expansion(docs, seed, rounds):
    chosen, members = [], {seed}
    for rnd in range(1, rounds + 1):
        counts = Counter()
        for terms in docs:
            if members & set(terms):
                counts.update(t for t in terms if t not in members)
        if not counts:
            break
        term, n = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[0]
        chosen.append((rnd, term, n))
        members.add(term)
    return chosen


def test_keyword_expansion_matches_brute_force(spark):
    rng = random.Random(5)
    words = ["alpha", "beta", "gamma", "delta", "omega", "sigma", "kappa"]
    # Invented posts: random bags of words, some repeated within a post.
    docs = [[rng.choice(words) for _ in range(rng.randint(1, 6))] for _ in range(60)]
    rows = [("Reddit", i, " ".join(d), None) for i, d in enumerate(docs)]
    timed = spark.createDataFrame(rows, TIMED_SCHEMA)
    got = [tuple(r) for r in forums.keyword_expansion(timed, None, "alpha", rounds=4).collect()]
    assert got == _brute_expansion(docs, "alpha", 4)


def test_keyword_expansion_keeps_one_row_per_post_and_no_stop_terms(spark, monkeypatch):
    kept = []
    written = forums.written
    monkeypatch.setattr(forums, "written", lambda df, name: kept.append(written(df, name)) or kept[-1])
    texts = ["alpha the the the beta", "beta gamma the gamma gamma", "the delta", ""]
    timed = spark.createDataFrame([("Reddit", i, text, None) for i, text in enumerate(texts)], TIMED_SCHEMA)
    stop = spark.createDataFrame([("the",), (None,)], "term string")
    assert [tuple(r) for r in forums.keyword_expansion(timed, stop, "alpha").collect()] == [(1, "beta", 1), (2, "gamma", 3)]
    assert [df.count() for df in kept] == [3]
    assert forums.keyword_expansion(timed, stop, "the").isEmpty()


def _cosine(a, b):
    return float(np.dot(a, b) / (np.linalg.norm(a) * np.linalg.norm(b) or 1))



def _auc(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = sorted(s for s, y in pairs if y == 0)
    wins = sum(bisect.bisect_left(neg, s) + 0.5 * (bisect.bisect_right(neg, s) - bisect.bisect_left(neg, s))
               for s in pos)
    return wins / (len(pos) * len(neg))

import math
import random
from collections import Counter
from itertools import permutations

from termtrends.operators.overlap import forum_overlap
from termtrends.operators.phrases import phrase_scores


def test_overlap_equals_brute_force_with_an_author_in_every_forum(spark):
    rng = random.Random(2)
    rows = [(f"f{i}", "everywhere") for i in range(40)] + [(f"f{rng.randrange(40)}", f"a{rng.randrange(60)}") for _ in range(400)]
    rows += [("f1", "[deleted]"), ("lonely", "[deleted]"), ("lonely", "x"), ("f1", None), (None, "a1")] + rows[:50]
    members = {}
    for forum, author in rows:
        if forum and author and author != "[deleted]":
            members.setdefault(forum, set()).add(author)
    expected = set()
    for forum, authors in members.items():
        scores = [(-len(authors & members[o]) / len(authors | members[o]), o, len(authors & members[o])) for o in members if o != forum]
        best = sorted(score for score in scores if score[2])[:5]
        expected |= {(forum, rank, other, shared, -minus) for rank, (minus, other, shared) in enumerate(best, 1)}
    comments = spark.createDataFrame(rows, "forum string, author string")
    for parts in (1000, 7):
        assert {tuple(row) for row in forum_overlap(comments, k=5, forums_per_part=parts).collect()} == expected


def test_doubled_spaces_and_dropped_tokens_break_pairs(spark, stop):
    texts = ["red fox den", "red  fox", "red the fox", "red x fox", "Red, fox.", "go go go", "", "red\nfox"]
    posts = spark.createDataFrame([("Twitter", text) for text in texts] + [("Reddit", "red fox"), ("Reddit", None)], "platform string, text string")
    found = {tuple(row)[:4]: row.score for row in phrase_scores(posts, stop, m=1).collect()}
    assert set(found) == {("Twitter", "red", "fox", 2), ("Twitter", "fox", "den", 1), ("Twitter", "go", "go", 2), ("Reddit", "red", "fox", 1)}
    assert math.isclose(found["Twitter", "red", "fox", 2], math.log(2 * 5 / (2 * 2)))


def test_scores_count_rare_pairs_too(spark):
    rng = random.Random(5)
    texts = [" ".join(rng.choice(["aa", "bb", "cc", "dd", "ee"]) for _ in range(6)) for _ in range(30)]
    pairs = Counter(pair for text in texts for pair in zip(text.split(" "), text.split(" ")[1:]))
    total = sum(pairs.values())
    expected = {(a, b): math.log(n * total / (sum(pairs[a, x] for x in "aa bb cc dd ee".split()) * sum(pairs[x, b] for x in "aa bb cc dd ee".split())))
                for (a, b), n in pairs.items() if n >= 7}
    found = phrase_scores(spark.createDataFrame([("Reddit", text) for text in texts], "platform string, text string"), None, m=7).collect()
    assert {(row.first_term, row.second_term) for row in found} == set(expected) and 0 < len(expected) < len(pairs)
    assert all(math.isclose(row.score, expected[row.first_term, row.second_term]) for row in found)

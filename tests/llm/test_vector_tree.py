import numpy as np

from termtrends.llm.vector_tree import search, usable_vectors

SCHEMA = "vec_id long, embedding array<float>"


def exact(ids, vectors, query, k):
    scores = vectors @ vectors[query]
    order = [i for i in np.lexsort((ids, -scores)) if i != query][:k]
    return ids[order]


def test_recall_against_brute_force(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(30, 16))
    vectors = (centres[rng.integers(0, 30, 4000)] + 0.3 * rng.normal(size=(4000, 16))).astype(np.float32)
    vectors[100:400] = vectors[100]
    ids = np.arange(4000)
    usable = usable_vectors(spark.createDataFrame([(int(i), v.tolist()) for i, v in zip(ids, vectors)], SCHEMA))
    found = search(usable, usable.where("vec_id % 40 = 0")).toPandas()
    assert (found.groupby("query_id").size() == 20).all() and found.query_id.nunique() == 100
    vectors = vectors.astype(float)
    hits = [len(set(rows.vec_id) & set(exact(ids, vectors, query, 20))) for query, rows in found.groupby("query_id")]
    assert np.mean(hits) >= 0.9 * 20
    assert np.allclose(found.score, (vectors[found.query_id] * vectors[found.vec_id]).sum(axis=1), rtol=1e-12)


def test_odd_vectors_take_no_part(spark):
    rows = [(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [0.5, 0.5]), (3, None), (4, [0.0, 0.0]), (5, [float("nan"), 1.0]),
            (6, [float("inf"), 1.0]), (7, [None, 1.0]), (8, []), (None, [1.0, 1.0]), (9, [1.0])]
    usable = usable_vectors(spark.createDataFrame(rows, SCHEMA))
    found = search(usable, usable.where("vec_id = 0")).collect()
    assert [tuple(row) for row in found] == [(0, 1, 9, 1.0), (0, 2, 1, 0.5), (0, 3, 2, 0.5)]


def test_no_vectors(spark):
    none = usable_vectors(spark.createDataFrame([], SCHEMA))
    assert search(none, none).collect() == []

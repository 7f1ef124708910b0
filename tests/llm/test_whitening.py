import math

import numpy as np

from termtrends.llm.whitening import fit, whiten, whole_vectors

SCHEMA = "vec_id long, embedding array<float>, x int, component string"


def _table(spark, rows):
    return spark.createDataFrame([(i, row, 1, "c") for i, row in enumerate(rows)], SCHEMA)


def _whitened(spark, rows):
    vectors = whole_vectors(_table(spark, rows))
    return whiten(vectors, fit(vectors)).collect()


def test_components_equal_an_eigendecomposition(spark):
    rng = np.random.default_rng(2)
    rows = (rng.normal(size=(400, 6)) @ rng.normal(size=(6, 6)) + 3).astype(np.float32)
    # The last dimension repeats the first: a direction without spread.  Rows repeat too.
    rows = np.c_[rows, rows[:, 0]][rng.integers(0, 400, 700)]
    x = np.floor(256 * rows.astype(float)).astype(int)
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    values, directions = np.linalg.eigh((distinct - sums / n).T @ (distinct - sums / n) / n)
    found = _whitened(spark, rows.tolist())
    assert len(found) == 4 * len(rows)
    for component in range(1, 5):
        mine = sorted((r for r in found if r.component == component), key=lambda r: r.vec_id)
        expected = (x - sums / n) @ directions[:, -component] / math.sqrt(values[-component])
        got = np.array([r.whitened for r in mine])
        assert np.allclose(got * np.sign(got[0] * expected[0]), expected, atol=1e-9)
        assert [int(r.deviation) for r in mine] == ((n * x - sums) ** 2).sum(axis=1).tolist()
        assert abs(mine[0].explained - values[-component] / values.sum()) < 1e-9
        assert mine[0].n == n and mine[0].identity_error < 1e-9


def test_rows_without_usable_entries_are_left_out(spark):
    rows = [[1.0, 2.0], None, [1.0, None], [float("nan"), 1.0], [float("inf"), 1.0], [3.0, 1.0], [0.5]]
    assert {r.vec_id for r in _whitened(spark, rows)} == {0, 5, 6}


def test_vectors_that_do_not_differ_have_no_component(spark):
    for rows in ([], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 5, [[]], [[], []]):
        assert _whitened(spark, rows) == []


def test_large_entries_stay_exact(spark):
    rows = [[1e12, 0.0], [-1e12, 1.0], [5.0, 2.0]]
    found = {r.vec_id: int(r.deviation) for r in _whitened(spark, rows)}
    x = [[int(256 * float(np.float32(c))) for c in row] for row in rows]
    sums = [sum(column) for column in zip(*x)]
    assert found == {i: sum((3 * c - s) ** 2 for c, s in zip(row, sums)) for i, row in enumerate(x)}

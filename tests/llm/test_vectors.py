"""Hard negatives and whitening against plain versions, on vectors made up here."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from quayside.llm.hard_negatives import SortedLists, hard_negatives
from quayside.llm.whitening import eigenvalues_above, fit_whitening, identity_error, leading_components, whiten

SCHEMA = "vec_id long, embedding array<float>, label int, id string, vector string, rank string"
NAN, INF = float("nan"), float("inf")


def made_vectors():
    """Three clusters, many copies of one vector, ties, and rows that take no part."""
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((3, 6))
    rows = [(i, (centres[i % 3] + rng.standard_normal(6) / 4).astype(np.float32).tolist(), int(rng.integers(3))) for i in range(240)]
    rows += [(i, rows[1][1], i % 3) for i in range(240, 330)]
    rows += [(330, [0.0] * 6, 1), (340, [1.0, 2.0], 1), (350, [], 2), (360, [-1.0] * 6, 0)]
    rows += [(370, None, 1), (380, [1.0, None, 0.0, 0.0, 0.0, 0.0], 1), (390, [NAN] * 6, 1), (400, [INF] * 6, 1), (410, [1.0] * 6, None), (None, [1.0] * 6, 1)]
    return rows


@pytest.fixture(scope="module")
def vectors(spark):
    return spark.createDataFrame([(*r, "i", "v", "r") for r in made_vectors()], SCHEMA).repartition(3).cache()


def taking_part(with_label):
    rows = [r for r in made_vectors() if r[1] is not None and all(x is not None and np.isfinite(x) for x in r[1])]
    rows = [r for r in rows if not with_label or None not in (r[0], r[2])]
    return rows, np.array([r[1] + [0.0] * (6 - len(r[1])) for r in rows])


def test_hard_negatives_match_a_search_of_all_pairs(vectors):
    rows, entries = taking_part(with_label=True)
    x, ids, labels = np.floor(256 * entries).astype(int), np.array([r[0] for r in rows]), np.array([r[2] for r in rows])
    want = []
    for a in np.flatnonzero(ids % 10 == 0):
        scores = x @ x[a]
        order = np.lexsort((ids, -scores))
        for p in [i for i in order if labels[i] == labels[a] and i != a][:4]:
            near = [i for i in order if labels[i] != labels[a] and 80 * scores[p] <= 100 * scores[i] <= 100 * scores[p]][:3]
            want += [(ids[a], ids[p], k, ids[i], scores[p], scores[i]) for k, i in enumerate(near, 1)]
    found = hard_negatives(vectors, F.col("vec_id") % 10 == 0, positives=4, negatives=3)
    assert sorted(map(tuple, found.collect())) == sorted(want) and len(want) > 100


def test_hard_negatives_of_few_or_no_rows(spark, vectors):
    assert hard_negatives(vectors.limit(0), F.lit(True)).collect() == []
    assert hard_negatives(vectors, F.lit(False)).collect() == []
    twice = spark.createDataFrame([(1, [1.0], 0), (1, [1.0], 0), (2, [1.0], 0), (3, [1.0], 1), (3, [1.0], 1)], "vec_id long, embedding array<double>, label int")
    assert sorted(map(tuple, hard_negatives(twice, F.col("vec_id") == 1).collect())) == [(1, 2, 1, 3, 256**2, 256**2)]


def test_reading_sorted_lists_stops_before_their_end():
    rng = np.random.default_rng(2)
    rows = rng.integers(-50, 50, (5000, 3))
    rows[:3] = 200
    met = []

    class Counted(np.ndarray):
        def __getitem__(self, places):
            met.append(np.size(places))
            return super().__getitem__(places)

    lists = SortedLists(rows)
    lists.vectors = rows.view(Counted)
    places, scores = lists.first(np.array([1, 1, 1]), np.ones(5000, dtype=bool), [(0, 10**6)], 3)[0]
    assert places.tolist() == [0, 1, 2] and scores.tolist() == [600] * 3 and sum(met) < 200


@pytest.mark.parametrize("kind", ["any", "equal values", "rank two", "falling", "none"])
def test_components_match_a_full_decomposition(kind):
    m = np.random.default_rng(3).standard_normal((12, 12))
    turn = np.linalg.qr(m)[0]
    values = {"any": None, "equal values": [4.0] * 3 + [1.0] * 9, "rank two": [3.0, 2.0] + [0.0] * 10, "falling": 0.1 ** np.arange(12), "none": [0.0] * 12}[kind]
    a = m @ m.T if values is None else turn @ np.diag(values) @ turn.T
    a = (a + a.T) / 2
    want = np.linalg.eigvalsh(a)[::-1]
    assert [eigenvalues_above(a, s) for s in (-1.0, 0.5, 2.5)] == [int((want > s).sum()) for s in (-1.0, 0.5, 2.5)]
    found, vectors = leading_components(a, 8)
    assert len(found) == {"rank two": 2, "none": 0}.get(kind, 8)
    assert np.allclose(found, want[: len(found)], atol=1e-12) and np.allclose(vectors @ vectors.T, np.eye(len(found)), atol=1e-12)
    assert np.allclose(vectors @ a, found[:, None] * vectors, atol=1e-12)


def test_whitening_matches_numpy(vectors):
    rows, entries = taking_part(with_label=False)
    x = np.floor(1024 * entries).astype(int) + 100_000
    centred = x - x.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(x))
    model = fit_whitening(vectors, count=4)
    assert np.allclose(model.explained, values[::-1][:4] / values.sum(), rtol=1e-9)
    whitened = whiten(vectors, model)
    assert identity_error(whitened, 4) < 1e-9
    want = centred @ directions[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    squares = ((len(x) * x - x.sum(axis=0)) ** 2).sum(axis=1)
    expected = {r[0]: (np.abs(w), s) for r, w, s in zip(rows, want, squares)}
    found = whitened.collect()
    assert len(found) == len(rows)
    assert all(np.allclose(np.abs(r["whitened"]), expected[r["vec_id"]][0], atol=1e-6) and r["deviation"] == expected[r["vec_id"]][1] for r in found)


def test_whitening_of_rows_that_do_not_vary(spark, vectors):
    same = spark.createDataFrame([(i, [0.5, 2.0]) for i in range(3)], "vec_id long, embedding array<double>")
    for rows, n in ((same, 3), (vectors.limit(0), 0), (vectors.where("vec_id = 370"), 0)):
        model = fit_whitening(rows)
        assert len(model.eigenvalues) == 0 and model.n == n
        assert [r["whitened"] for r in whiten(rows, model).collect()] == [[]] * n
    assert identity_error(whiten(same, fit_whitening(same)), 0) is None


def test_large_entries_stay_exact(spark):
    rows = spark.createDataFrame([(1, [1e9, 0.0]), (2, [-1e9, 0.0]), (3, [1e9, 1.0])], "vec_id long, embedding array<double>")
    found = whiten(rows, fit_whitening(rows)).collect()
    assert [r["deviation"] for r in found] == [None] * 3 and all(np.isfinite(r["whitened"]).all() for r in found)

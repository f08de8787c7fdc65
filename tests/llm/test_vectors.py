"""Near-duplicate vectors against comparing all pairs. All vectors are made up for the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest

from callwise.llm import vectors

ROWS = "vec_id long, embedding array<float>, label int, component_id string, cell int"


def plain(rows: list[tuple], least: float = 0.98) -> dict[int, tuple]:
    def direction(v):
        return v is not None and all(x is not None and math.isfinite(x) for x in v) and any(v)

    x = [np.array(v, np.float32).astype(float) if direction(v) else None for _, v, *_ in rows]

    def near(i: int, j: int) -> bool:
        a, b = x[i], x[j]
        return i != j and a is not None and b is not None and len(a) == len(b) and rows[i][2] is not None and rows[i][2] == rows[j][2] and a @ b >= least * math.sqrt(a @ a) * math.sqrt(b @ b)

    links = [[j for j in range(len(rows)) if near(i, j)] for i in range(len(rows))]
    low = [r[0] for r in rows]
    while True:
        new = [min([low[i], *(low[j] for j in links[i])]) for i in range(len(rows))]
        if new == low:
            return {r[0]: (len(links[i]), low[i], low[i] == r[0]) for i, r in enumerate(rows)}
        low = new


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    draw = np.random.default_rng(6)
    base = draw.normal(size=(60, 12))
    near = [base[k % 9] * draw.uniform(0.1, 9) + draw.normal(size=12) * 0.11 * np.linalg.norm(base[k % 9]) / 3.5 for k in range(240)]
    some = [v.tolist() for v in [*base, *near]] + [near[0].tolist()] * 30
    odd = [None, [], [0.0] * 12, [float("nan"), *[1.0] * 11], [float("inf"), *[1.0] * 11], [None, *[1.0] * 11], some[0][:5], [1e-30] * 12, [1e30] * 12]
    out = [(1000 - k, v, int(k % 3 == 0), "x", 1) for k, v in enumerate(some)]
    return out + [(2000 + k, v, 1, None, None) for k, v in enumerate(odd)] + [(3000 + k, some[0], None, "", 7) for k in range(3)]


@pytest.mark.parametrize("index", [{}, {"cell_rows": 20}, {"cell_rows": 3, "sample_rows": 40}])
def test_links_are_those_of_all_pairs(spark, rows, index):
    got = {r["vec_id"]: tuple(r)[1:] for r in vectors.near_duplicates(spark.createDataFrame(rows, ROWS), **index).collect()}
    want = plain(rows)
    assert got == want and sum(n for n, _, _ in want.values()) > 2000


def test_far_cells_are_left_out():
    draw = np.random.default_rng(1)
    centres = draw.normal(size=(40, 16))
    x = [centres[k % 40] + draw.normal(size=16) * 0.1 for k in range(2000)]
    model = vectors.fit(x, 40)
    own, probes = model.probes(model.unit(x), 0.2)
    assert all(o in p for o, p in zip(own, probes)) and sum(map(len, probes)) < 0.2 * 40 * 2000


def test_tables_without_usable_vectors(spark):
    assert vectors.near_duplicates(spark.createDataFrame([], ROWS)).count() == 0
    only = spark.createDataFrame([(None, None, 1, "", 1), (4, [0.0], None, "", 1), (4, [0.0], None, "", 1)], ROWS)
    assert sorted(map(tuple, vectors.near_duplicates(only).collect()), key=str) == [(4, 0, 4, True), (4, 0, 4, True), (None, 0, None, True)]

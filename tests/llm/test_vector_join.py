"""The vector join against the cosines of all pairs."""

import math

import numpy as np
import pytest

from shingleworks.llm.vector_join import near_vectors


def by_brute_force(rows, cosine):
    def unit(v):
        if not v or any(x is None or not math.isfinite(x) for x in v) or len(v) != 8 or not any(v):
            return None
        return np.array(v, float) / np.linalg.norm(np.array(v, float))

    units = {i: unit(v) for i, v in rows}
    links = {i: [j for j, y in units.items() if j != i and x is not None and y is not None and x @ y >= cosine] for i, x in units.items()}
    out = set()
    for i in units:
        seen, todo = {i}, [i]
        while todo:
            new = set(links[todo.pop()]) - seen
            seen |= new
            todo += new
        out.add((i, len(links[i]), min(seen), min(seen) == i))
    return out


@pytest.mark.parametrize("interval", [50, 4096])
def test_equals_brute_force(spark, interval):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 8))
    rows = [(i, (centres[i % 12] * rng.uniform(0.5, 2) + rng.normal(scale=0.25, size=8)).tolist()) for i in range(500)]
    rows += [(600 + i, rows[3][1]) for i in range(40)] + [(650, [2 * v for v in rows[3][1]])]
    rows += [(700, None), (701, []), (702, [0.0] * 8), (703, [math.nan] + [1.0] * 7), (704, [None] + [1.0] * 7), (705, [math.inf] * 8), (706, [1.0] * 3)]
    table = spark.createDataFrame([(i, v, 0) for i, v in rows], "vec_id long, embedding array<float>, first int")
    exact = [(r.vec_id, r.embedding) for r in table.collect()]  # as single precision holds them
    got = near_vectors(table.unionAll(table.limit(1)), interval=interval).collect()
    assert {tuple(r) for r in got} == by_brute_force(exact, 0.95) and len(got) == len(rows)


def test_empty_table(spark):
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_each_length_is_compared(spark):
    rows = [(i, [1.0, float(i % 3), 0.0, 2.0]) for i in range(9)] + [(20 + i, [1.0, 5.0 * (i % 2)]) for i in range(4)] + [(30, [1.0, 0.0, 0.0])]
    rows += [(22, [1.0, 0.0, 0.0, 2.0])]  # one id with vectors of two lengths
    got = {r.vec_id: r for r in near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), cosine=0.99).collect()}
    assert {i: r.n_links for i, r in got.items()} == {i: 3 if i % 3 == 0 else 2 for i in range(9)} | {20: 1, 21: 1, 22: 4, 23: 1, 30: 0}
    assert [got[i].component_id for i in (*range(9), 21, 23, 30)] == [*[0, 1, 2] * 3, 21, 21, 30]


def test_interval_pairs_stay_off_the_driver(spark, monkeypatch):
    def refuse(*_, **__):
        raise AssertionError("a table was built from rows on the driver")

    table = spark.range(300).selectExpr("id as vec_id", "array(cos(id), sin(id), 0.1D) as embedding").localCheckpoint()
    monkeypatch.setattr(type(spark), "createDataFrame", refuse)
    assert near_vectors(table, cosine=0.999, interval=20).where("n_links > 0").count() == 300

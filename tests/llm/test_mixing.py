"""Source mixing: budgets against a plain loop, takes against the budgets."""

import random

import pytest
from pyspark.sql import functions as F

from shingleworks.llm.mixing import mix_sources, repeat_rows


def plain_targets(sizes, weights, share, most):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, budget, free = {}, share * sum(sizes.values()), set(names)
    while free:
        total = sum(weight[s] for s in free)
        over = {s for s in free if budget * weight[s] / total > most * sizes[s]}
        if not over:
            return target | {s: budget * weight[s] / total for s in free}
        target |= {s: most * sizes[s] for s in over}
        budget -= sum(most * sizes[s] for s in over)
        free -= over
    return target


@pytest.mark.parametrize(("weights", "share", "most"), [((5, 2, 1), 1.5, 2.0), ((1,), 0.4, 1.0), ((1, 9), 3.0, 2.0)])
def test_takes_come_near_the_targets(spark, weights, share, most):
    rng = random.Random(2)
    names = ["b", "a", "Z", "é", None, "hot", "hot", "hot", "empty"]
    rows = [(i, "word " * (0 if (s := rng.choice(names)) == "empty" else rng.randint(0, 40)), s, "x") for i in range(900)]
    rows += [(900, None, "a", "x"), (901, " \n", "b", "x"), (902, "x " * 3000, "Z", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size string")
    got = mix_sources(docs, weights=weights, share=share, most=most).collect()
    assert len(got) == len(rows)
    sizes, taken = {}, {}
    for r in got:
        assert r["size"] == len((r.row.text or "").split()) and 0 <= r.copies <= most
        sizes[r.row.source] = sizes.get(r.row.source, 0) + r["size"]
        taken[r.row.source] = taken.get(r.row.source, 0) + r["size"] * r.copies
    want = plain_targets(sizes, weights, share, most)
    for r in got:
        assert r.source_size == sizes[r.row.source] and r.target == pytest.approx(want[r.row.source])
    for s, n in taken.items():
        assert abs(n - want[s]) <= (1500 if s == "Z" else 20)


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b", "s"), (1, "a b", "s"), (None, "c", None)], "doc_id long, text string, source string")
    mixed = mix_sources(docs, share=2.0)
    assert mixed.agg(F.sum("copies")).first()[0] == 6
    assert repeat_rows(mixed).count() == 6 and repeat_rows(mixed).columns == docs.columns
    assert mix_sources(docs.limit(0)).count() == 0

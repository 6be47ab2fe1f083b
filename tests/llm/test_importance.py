import math
import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shingleworks.llm.importance import HELD_OUT, _slots, resample


def test_keeps_good_documents_it_has_not_seen(spark):
    # made-up texts: sentences from a small vocabulary, and junk that shouts or repeats itself
    rng = random.Random(8)
    words = ["".join(rng.choices("aeioubdlmnrst", k=rng.randint(2, 7))) for _ in range(300)]
    rows = []
    for i in range(1200):
        text = rng.choices(words, k=rng.randint(30, 120))
        bad = i % 4 == 0
        if bad:
            text = [w.upper() + "!!" for w in text] if i % 8 else [text[0]] * len(text)
        rows.append((i, " ".join(text), bad, "weight"))
    odd = [(2000, None, False, ""), (2001, " ", False, ""), (None, "a b", False, ""), (1, rows[1][1], False, "")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, bad boolean, weight string")
    examples = docs.where("doc_id % 2 = 0 and doc_id < 1200").selectExpr("doc_id", "not bad as good").unionByName(
        docs.where("doc_id % 5 = 1").selectExpr("doc_id", "not bad as good"))
    drawn = [r.doc_id for r in resample(docs, examples).collect()]
    assert len(drawn) == len(set(drawn)) and None not in drawn
    unseen = [r for r in rows if r[0] % 2 and r[0] % 5 != 1]
    assert sum(r[0] in drawn for r in unseen) > 0.98 * len(unseen)
    held_out_bad = [r for r in rows if r[2]]
    assert sum(r[0] in drawn for r in held_out_bad) < 0.05 * len(held_out_bad)
    assert resample(docs, examples, k=100).count() == 100
    assert resample(docs.limit(0), examples).count() == 0


def test_rejects_long_texts_with_a_few_insults(spark):
    # made-up texts; "dolt" and "oaf" stand for insults
    rng = random.Random(9)
    words = ["".join(rng.choices("aeioubdlmnrst", k=rng.randint(2, 7))) for _ in range(300)]
    rows = []
    for i in range(1500):
        text = rng.choices(words, k=rng.randint(100, 400))
        if i % 7 == 0:
            text[5], text[50] = "dolt", "oaf"
        rows.append((i, " ".join(text), i % 7 != 0))
    docs = spark.createDataFrame(rows, "doc_id long, text string, good boolean")
    drawn = {r.doc_id for r in resample(docs, docs.where("doc_id % 2 = 0").select("doc_id", "good")).collect()}
    unseen = [r for r in rows if r[0] % 2]
    assert sum(r[0] in drawn for r in unseen if r[2]) > 0.98 * sum(r[2] for r in unseen)
    assert sum(r[0] in drawn for r in unseen if not r[2]) < 0.05 * len(unseen) / 7


def test_weights_and_draw_equal_plain_counts(spark):
    rng = random.Random(7)  # made-up texts; good ones prefer the first words
    words = ["".join(rng.choices("aeioubdlmnrst", k=rng.randint(2, 7))) for _ in range(60)]
    rows = [(i, " ".join(rng.choices(words[:40] if i % 2 else words[20:], k=rng.randint(5, 60)))) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    examples = docs.where("doc_id < 200").selectExpr("doc_id", "doc_id % 2 = 1 as good")
    held = {r.doc_id for r in docs.where(F.pmod(F.xxhash64("doc_id", F.lit("held out")), F.lit(HELD_OUT)) == 0).collect()}

    grams = {i: [g for slots, _, _ in _slots(pa.array([t])) for g in slots.tolist()] for i, t in rows}
    raw = Counter(g for found in grams.values() for g in found)
    target = Counter(g for i, found in grams.items() if i < 200 and i % 2 and i not in held for g in found)
    share = sum(target.values()) / sum(raw.values())
    ratio = {g: math.log((target[g] + 20) / (raw[g] * share + 20)) for g in raw}
    want = {i: 100 * sum(ratio[g] for g in found) / len(found) for i, found in grams.items()}

    every = {r.doc_id: (r.weight, r.draw) for r in resample(docs, examples, k=300, loss=10**6).collect()}
    base = next(iter(every))
    for i, (weight, _) in every.items():
        assert weight - every[base][0] == pytest.approx(want[i] - want[base], abs=1e-3)
    few = {r.doc_id for r in resample(docs, examples, k=50, loss=10**6).collect()}
    assert few == set(sorted(every, key=lambda i: -every[i][1])[:50])
    noise = [draw - weight for weight, draw in every.values()]  # Gumbel noise has this mean and variance
    assert abs(sum(noise) / len(noise) - 0.577) < 0.3 and 1 < sum((n - 0.577) ** 2 for n in noise) / len(noise) < 2.6

import random

import pytest

from plain_python import corpus_df
from golden import golden_rows
from plain_python import exact_pairs, near_duplicates
from shingleworks.functions.sketch import check_banding
from shingleworks.operators.evaluation import run_counters, score_band_counts
from shingleworks.operators.pairing import self_pairs
from shingleworks.operators.similarity import CorpusSketch, all_pairs_similarity, score_pairs
from shingleworks.plans import catalog


def test_golden_run_counters_and_scores(spark):
    sk = CorpusSketch(corpus_df(spark, golden_rows()))
    assert run_counters(sk) == {"documents": 104, "buckets": 208, "candidates": 695, "matches": 594}
    pairs = sk.near_duplicate_pairs()
    got = {(r.doc1, r.doc2): r.similarity for r in pairs.collect()}
    assert len(got) == 594
    assert sum(v == 1.0 for v in got.values()) == 254
    assert sum(v == 0.5 for v in got.values()) == 42
    assert got[("doc_000031.txt", "doc_000084.txt")] == pytest.approx(0.5555555555555556)
    assert sk.candidate_pairs().count() == 695
    exact = {(r.doc1, r.doc2) for r in sk.exact_similarity_join().collect()}
    assert set(got) <= exact


def test_golden_matches_plain_python(spark):
    rows = golden_rows()
    buckets, cands, matches = near_duplicates(rows)
    sk = CorpusSketch(corpus_df(spark, rows))
    assert {(r.doc1, r.doc2) for r in sk.candidate_pairs().collect()} == cands
    assert {(r.doc1, r.doc2): r.similarity for r in sk.near_duplicate_pairs().collect()} == matches
    assert {(r.doc1, r.doc2): r.similarity for r in sk.exact_similarity_join().collect()} == exact_pairs(rows)


def test_three_short_texts(spark):
    rows = [
        ("a.txt", "Grey herons wade along muddy canals, hunting frogs."),
        ("b.txt", "Grey herons wade along muddy canals, patiently hunting frogs."),
        ("c.txt", "Bakers knead rye dough before sunrise."),
    ]
    df = corpus_df(spark, rows)
    found = {(r.doc1, r.doc2): r.similarity for r in CorpusSketch(df).near_duplicate_pairs().collect()}
    assert found == near_duplicates(rows)[2]
    allp = {(r.doc1, r.doc2): r.similarity for r in all_pairs_similarity(df).collect()}
    assert len(allp) == 3 and allp[("a.txt", "b.txt")] == pytest.approx(6 / 9)


def test_thresholds(spark, data_dir):
    df = corpus_df(spark, golden_rows() + [("e1", ""), ("e2", "!")])
    sketch = CorpusSketch(df)
    scored = {(r.doc1, r.doc2): r.similarity for r in sketch.scored_candidates().collect()}
    for t in (0, 0.8, 1):
        assert {(r.doc1, r.doc2): r.similarity for r in sketch.near_duplicate_pairs(threshold=t).collect()} == {k: s for k, s in scored.items() if s >= t}
    kept = {(r.doc1, r.doc2) for r in CorpusSketch(df, drop_empty=True).near_duplicate_pairs(threshold=0).collect()}
    assert set(scored) - kept == {("e1", "e2")}
    with pytest.raises(ValueError):
        sketch.near_duplicate_pairs(threshold=1.1)


def test_jaccard_rules(spark):
    rows = [("e1", ""), ("e2", "!!!"), ("x", "alpha beta gamma"), ("y", "alpha beta gamma"), ("z", "alpha beta delta")]
    df = corpus_df(spark, rows)
    pairs = spark.createDataFrame([("e1", "e2"), ("e1", "x"), ("x", "y"), ("x", "z")], "doc1 string, doc2 string")
    got = {(r.doc1, r.doc2): r.similarity for r in score_pairs(df, pairs).collect()}
    assert got == {("e1", "e2"): 1.0, ("e1", "x"): 0.0, ("x", "y"): 1.0, ("x", "z"): pytest.approx(1 / 3)}
    nd = {(r.doc1, r.doc2) for r in CorpusSketch(df).near_duplicate_pairs().collect()}
    assert ("e1", "e2") in nd and ("x", "y") in nd


def test_band_settings_are_checked():
    with pytest.raises(ValueError):
        check_banding(2, 3, 5)
    with pytest.raises(ValueError):
        check_banding(0, 5, 50)
    with pytest.raises(ValueError):
        check_banding(5, 0, 50)


def test_self_pairs_split_hot_groups_exactly(spark):
    rng = random.Random(7)
    rows = [(f"g{rng.randint(0, 3) if i % 3 else 0}", f"item{i:03d}") for i in range(300)]
    rows += rows[:5]  # repeated rows are de-duplicated by callers
    df = spark.createDataFrame(rows, "g string, item string").distinct()
    expected = set()
    groups = {}
    for g, it in set(rows):
        groups.setdefault(g, []).append(it)
    for g, items in groups.items():
        items.sort()
        expected |= {(g, a, b) for i, a in enumerate(items) for b in items[i + 1:]}
    for block in (1000, 16, 3):
        got = [(r.g, r.item1, r.item2) for r in self_pairs(df, ["g"], "item", block_size=block).collect()]
        assert len(got) == len(set(got)) and set(got) == expected


def test_partitioning_does_not_change_results(spark):
    df = corpus_df(spark, golden_rows())
    a = {tuple(r) for r in CorpusSketch(df.repartition(1)).near_duplicate_pairs().collect()}
    b = {tuple(r) for r in CorpusSketch(df.repartition(13, "text")).near_duplicate_pairs().collect()}
    assert a == b


def test_sf001_matches_plain_python(spark, data_dir):
    docs = catalog.corpus(spark, f"{data_dir}/sf0.01")
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    _, cands, matches = near_duplicates(rows)
    got = {(r.doc1, r.doc2): r.similarity for r in catalog.near_duplicate_pairs(spark, f"{data_dir}/sf0.01").collect()}
    assert got == matches
    exact = {(r.doc1, r.doc2): r.similarity for r in catalog.exact_similarity_join(spark, f"{data_dir}/sf0.01").collect()}
    assert exact == exact_pairs(rows)
    assert {tuple(r) for r in catalog.candidate_pairs(spark, f"{data_dir}/sf0.01").collect()} == cands


def test_pairs_out_of_reach_are_dropped_and_no_others(spark):
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(60)]
    texts = [rng.sample(words, 30) for _ in range(12)]
    texts += [[*t[: rng.randrange(5, 30)], *rng.sample(words, 8)] for t in texts]
    sk = CorpusSketch(corpus_df(spark, [(f"{i}.txt", " ".join(t)) for i, t in enumerate(texts)]))
    keys = sk.sets.select("set_key")
    pairs = keys.toDF("sk1").crossJoin(keys.toDF("sk2")).where("sk1 < sk2")
    similar = {(r.sk1, r.sk2) for r in sk.score_set_pairs(pairs).where("similarity >= 0.5").collect()}
    kept = {(r.sk1, r.sk2) for r in sk.pairs_within_reach(pairs, 0.5).collect()}
    assert similar
    assert similar <= kept
    assert len(kept) < len(similar) + 10


def test_score_bands_count_copies_without_pairing_them(spark):
    texts = ["red fox runs home"] * 3 + ["red fox runs home fast"] * 2 + ["blue sea"]
    sketch = CorpusSketch(corpus_df(spark, [(f"{i}.txt", text) for i, text in enumerate(texts)]))
    bands = {r.band_lo: r.n for r in score_band_counts(sketch, sketch.exact_set_pairs(0.5)).collect()}
    assert bands == {0.7: 3 * 2, 1.0: 3 + 1}

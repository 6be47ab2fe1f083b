import hashlib

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from plain_python import corpus_df, signature
from shingleworks.functions import digests
from shingleworks.functions.sketch import band_keys, minhash_signature
from shingleworks.functions.text import STOP_WORDS, shingles
from shingleworks.operators.similarity import content_tokens, shingle_sets, tokenize


def test_stop_words_are_the_projects_102():
    assert len(STOP_WORDS) == 102 and len(set(STOP_WORDS)) == 102


def test_tokens_drop_stop_words_and_symbols(spark):
    df = corpus_df(spark, [
        ("a", "Grey herons, with very long legs, wade off-shore & hunt 12 frogs!"),
        ("b", "!!! 123 ###"),
        ("c", "Caf\u00e9 don\u2019t"),
        ("d", None),
    ])
    got = {r.doc_id: r.tokens for r in content_tokens(df).collect()}
    assert got["a"] == ["grey", "herons", "long", "legs", "wade", "shore", "hunt", "frogs"]
    assert got["b"] == []
    assert got["c"] == ["caf", "don", "t"]
    assert got["d"] == []
    raw = {r.doc_id: r.tokens for r in tokenize(df).collect()}
    assert raw["a"][:3] == ["grey", "herons", "with"]


def test_non_string_text_is_rejected(spark):
    df = spark.createDataFrame([("a", 1)], "doc_id string, text int")
    with pytest.raises(TypeError):
        tokenize(df)


def test_shingles_full_short_and_empty(spark):
    df = spark.createDataFrame(
        [("a", ["document", "similarity", "minhash", "lsh"]), ("b", ["minhash"]), ("c", [])],
        "doc_id string, tokens array<string>",
    )
    got = {r.doc_id: r.s for r in df.select("doc_id", shingles(F.col("tokens"), 2).alias("s")).collect()}
    assert got["a"] == ["document similarity", "minhash lsh", "similarity minhash"]
    assert got["b"] == ["minhash"]
    assert got["c"] == []
    k3 = df.select(shingles(F.col("tokens"), 3).alias("s")).where("size(s) = 2").count()
    assert k3 == 1
    with pytest.raises(ValueError):
        shingles(F.col("tokens"), 0)


def test_shingles_span_removed_stop_words(spark):
    df = corpus_df(spark, [("a", "cats and dogs")])
    assert shingle_sets(df).first().shingles == ["cats dogs"]


def _sig(spark, sets, n):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(sets)], "i int, s array<string>")
    return [r.g for r in df.orderBy("i").select(minhash_signature(F.col("s"), n).alias("g")).collect()]


def test_signature_pinned_values_repeatability_and_empty(spark):
    a = ["document similarity", "similarity minhash", "minhash lsh"]
    s1, s2 = _sig(spark, [a, a], 20)
    assert s1 == s2 and len(s1) == 20
    assert s1[:2] == ["63bab1bf161ee650ecc06d8ca88a5606", "18206c299a214ad0411b24308c7123cc"]
    assert _sig(spark, [[]], 10)[0] == ["0" * 32] * 10
    with pytest.raises(ValueError):
        minhash_signature(F.col("s"), 0)


def test_similar_sets_agree_in_more_positions(spark):
    sets = [["grey heron", "heron wades", "wades slowly"], ["grey heron", "heron wades", "wades away"], ["rye dough", "warm oven"]]
    near, far = ([x == y for x, y in zip(*_sig(spark, [sets[0], other], 40))] for other in sets[1:])
    assert near == [x == y for x, y in zip(signature(sets[0], 40), signature(sets[1], 40))]
    assert sum(near) > 10 and not any(far)


def test_band_keys_group_equal_signatures(spark):
    rows = [(0, ["5", "a0", "7", "c"]), (1, ["5", "a0", "7", "c"]), (2, ["5", "b", "7", "c"])]
    df = spark.createDataFrame(rows, "i int, g array<string>")
    keys = {r.i: r.k for r in df.select("i", band_keys(F.col("g"), 2, 2).alias("k")).collect()}
    assert keys[0] == keys[1] == ["5a0", "7c"]
    assert keys[2] == ["5b", "7c"]


def test_smallest_digests_match_hashlib_across_blocks(monkeypatch):
    monkeypatch.setattr(digests, "BLOCK_STRINGS", 4)
    prefixes = [b"seed_1|", b"seed_12|"]
    sets = [["a b", "é", "x" * 47, "y" * 48, "z" * 200], [], ["a b"], None, ["", "é", "a b"], ["y" * 48]]
    want = [[min(hashlib.md5(p + s.encode()).hexdigest() for s in x) for p in prefixes] if x else None for x in sets]
    assert digests.smallest_digests(pa.array(sets), prefixes).to_pylist() == want

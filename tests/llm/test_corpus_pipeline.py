"""All pipeline stages on small tables with odd rows."""

import random

import pytest

import corpus_pipeline
from shingleworks.session import table_path

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def run(spark, tmp_path):
    def write_and_run(rows, labels):
        folder = str(tmp_path)
        spark.createDataFrame([(i, t, "en", s, len(t or "")) for i, t, s in rows], DOCUMENTS).write.parquet(table_path(folder, "documents"))
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(table_path(folder, "labels"))
        docs, kept = spark.read.parquet(table_path(folder, "documents")), {}
        for i, (name, stage) in enumerate(corpus_pipeline.STAGES):
            out = stage(spark, docs, folder)
            if i < len(corpus_pipeline.STAGES) - 1:
                assert out.columns == docs.columns
            out.write.parquet(f"{folder}/stage{i}")
            docs = spark.read.schema(out.schema).parquet(f"{folder}/stage{i}")
            kept[name] = docs.collect()
        return kept

    return write_and_run


def test_odd_rows(run):
    rng = random.Random(4)  # invented prose of a small vocabulary, and junk
    words = ["".join(rng.choices("abcdefghilmnorstu", k=rng.randint(2, 9))) for _ in range(400)]
    good = [" ".join(rng.choices(words, k=rng.randint(80, 200))) for _ in range(60)]
    rows = [(i, t, "ab"[i % 2]) for i, t in enumerate(good)] + [(100 + i, "zq #$ " * 40 + str(i), None) for i in range(20)]
    rows += [(200, good[0], "a"), (201, good[0] + " end", "b"), (202, None, "a"), (203, "", None), (204, "x", "b"), (205, " \n", "c"), (5, good[5], "b")]
    kept = run(rows, [(i, 1, 0) for i in range(40)] + [(100 + i, 0, 0) for i in range(12)] + [(None, None, None)])
    chosen = {r.doc_id for r in kept["quality classifier"]}
    assert len(chosen & set(range(60))) >= 55 and not chosen & set(range(100, 112))
    single = {r.doc_id for r in kept["near duplicates"]}
    assert {0, 200, 201} & chosen and len({0, 200, 201} & single) == 1 and single <= chosen
    assert {r.doc_id for r in kept["packing"]} == {r.doc_id for r in kept["source mix"]}
    ends = {}
    for r in kept["packing"]:
        ends.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert all(sum(n for _, n in parts) <= 4096 for parts in ends.values())


def test_empty_tables(run):
    assert all(not rows for rows in run([], []).values())

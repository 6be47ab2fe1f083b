"""Containment, revisions and the pair audit against plain Python."""

import datetime as dt

import pytest
from plain_python import corpus_df, jaccard, shingles, tokens
from shingleworks.operators.revisions import audit_pairs, document_revisions
from shingleworks.plans import catalog

WORDS = "amber basil cedar dune ember fjord grove heath islet jetty knoll lagoon marsh oasis plaza quarry ridge shoal tarn vale".split()


def plain_containment(docs, t):
    sets = {d: shingles(tokens(text)) for d, text in docs}
    return {(p, w): len(sets[p] & sets[w]) / len(sets[p]) for p in sets for w in sets
            if p != w and sets[p] and len(sets[p] & sets[w]) / len(sets[p]) >= t and jaccard(sets[p], sets[w]) < 0.5}


def test_containment_on_the_tables(spark, data_dir):
    docs = [(r.doc_id, r.text) for r in catalog.corpus(spark, f"{data_dir}/sf0.01").collect()]
    got = {(r.part, r.whole): r.containment for r in catalog.contained_documents(spark, f"{data_dir}/sf0.01", 0.3).collect()}
    assert got == pytest.approx(plain_containment(docs, 0.3))


def test_revisions(spark, data_dir):
    rows = catalog.clean_messages(spark, f"{data_dir}/odd").collect()
    want, last = {}, {}
    for r in sorted(rows, key=lambda r: (r.timestamp, r.partition, r.offset)):
        version, text = last.get(r.doc_id, (0, None))
        same = None if text is None else text == r.text
        want.setdefault((r.partition, r.offset), []).append(
            (r.doc_id, version + 1, same, None if text is None else jaccard(shingles(tokens(text)), shingles(tokens(r.text)))))
        last[r.doc_id] = version + 1, r.text
    got = {}
    for r in catalog.document_revisions(spark, f"{data_dir}/odd").collect():
        got.setdefault((r.partition, r.offset), []).append((r.doc_id, r.version, r.same_text, r.similarity))
    assert {k: sorted(v, key=repr) for k, v in got.items()} == {k: sorted(v, key=repr) for k, v in want.items()}


def test_revisions_of_nothing(spark):
    assert document_revisions(spark.createDataFrame([], "doc_id string, text string, timestamp timestamp, partition int, offset bigint")).count() == 0
    one = spark.createDataFrame([("a", "b c", dt.datetime(2026, 3, 1), 0, 0)], "doc_id string, text string, timestamp timestamp, partition int, offset bigint")
    assert [tuple(r) for r in document_revisions(one).collect()] == [("a", 1, 0, 0, None, None)]


def test_pair_audit(spark):
    docs = [("a", "amber basil cedar"), ("b", "amber basil cedar"), ("c", "amber basil dune"), ("d", "ember fjord"), ("e", ""), ("f", "1")]
    pairs = [("a", "b", 1.0), ("a", "c", 0.3333), ("b", "c", 0.9), ("a", "d", 0.0), ("a", "gone", 0.7), ("e", "f", 1.0), ("a", "A", 1.0)]
    got = audit_pairs(spark.createDataFrame(pairs, "doc1 string, doc2 string, similarity double"), corpus_df(spark, docs), threshold=0.3)
    assert {(r.doc1, r.doc2): (r.stored, r.current and round(r.current, 4), r.status) for r in got.collect()} == {
        ("a", "b"): (1.0, 1.0, "valid"), ("a", "c"): (0.3333, 0.3333, "valid"), ("b", "c"): (0.9, 0.3333, "changed"), ("a", "d"): (0.0, 0.0, "below"),
        ("a", "gone"): (0.7, None, "missing"), ("e", "f"): (1.0, 1.0, "valid"), ("a", "A"): (1.0, None, "missing")}


def test_pair_audit_scores_pairs_once(spark, capsys):
    pairs = spark.createDataFrame([("a", "b", 1.0), ("a", "gone", 0.7)], "doc1 string, doc2 string, similarity double")
    audit_pairs(pairs, corpus_df(spark, [("a", "amber basil cedar"), ("b", "amber basil dune")])).explain()
    # a second look at the shingles, to count groups or to find missing pairs, would raise this count
    assert capsys.readouterr().out.count("Generate explode") <= 3

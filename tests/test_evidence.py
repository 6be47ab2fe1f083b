"""Lineage and common passages against plain Python over the near-duplicate pairs."""

import random

import numpy as np
from plain_python import corpus_df

from shingleworks.operators.evidence import longest_common_run, matching_passages
from shingleworks.plans import catalog
from shingleworks.sources.corpus import corpus_with_times


def plain_run(a, b):
    best = (0, 0)
    for i in range(len(a)):
        for j in range(len(b)):
            n = 0
            while i + n < len(a) and j + n < len(b) and a[i + n] == b[j + n]:
                n += 1
            if n > best[1]:
                best = (i, n)
    return best


def test_longest_common_run():
    rng = random.Random(1)
    for _ in range(300):
        a, b = ([rng.randint(0, rng.choice([1, 3, 9])) for _ in range(rng.randint(0, 25))] for _ in range(2))
        assert longest_common_run(np.array(a, int), np.array(b, int)) == plain_run(a, b), (a, b)


def test_passages(spark, data_dir):
    corpus = {r.doc_id: r.text for r in catalog.corpus(spark, f"{data_dir}/sf0.001").collect()}
    from shingleworks.operators.similarity import near_duplicate_pairs
    from shingleworks.operators.similarity import tokenize

    # made-up near copies beside the table's documents, one of them without any word
    text = "grey herons wade along the muddy canals of the old town and hunt frogs at dawn " * 3
    rows = [*corpus.items(), ("x1", text), ("x2", text.replace("frogs", "newts", 1)), ("x3", text.upper()), ("y1", ""), ("y2", "12")]
    df = corpus_df(spark, rows)
    words = {r.doc_id: r.tokens for r in tokenize(df).collect()}
    got = {(r.doc1, r.doc2): (r.words, r.passage) for r in matching_passages(df).collect()}
    pairs = {(r.doc1, r.doc2) for r in near_duplicate_pairs(df).collect()}
    assert set(got) == pairs and {("x1", "x2"), ("x1", "x3"), ("y1", "y2")} <= pairs
    for a, b in pairs:
        begin, n = plain_run(words[a], words[b]) if words[a] != words[b] else (0, len(words[a]))
        assert got[a, b] == (n, " ".join(words[a][begin : begin + n]))


def test_lineage(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    files = corpus_with_times(catalog.table(spark, folder, "raw_files"), catalog.CORPUS_FOLDER)
    when = {r.doc_id: (r.modified_at, r.doc_id) for r in files.collect()}
    near = {}
    for r in catalog.near_duplicate_pairs(spark, folder).collect():
        near.setdefault(r.doc1, []).append((r.doc2, r.similarity))
        near.setdefault(r.doc2, []).append((r.doc1, r.similarity))
    parents = {}
    for doc, others in near.items():
        earlier = [(-s, when[o], o) for o, s in others if when[o] < when[doc]]
        parents[doc] = (min(earlier)[2], -min(earlier)[0]) if earlier else (None, None)

    def trace(doc):
        steps = 0
        while parents[doc][0]:
            doc, steps = parents[doc][0], steps + 1
        return doc, steps

    got = {r.doc_id: (r.parent, r.similarity, r.origin, r.generation) for r in catalog.copy_lineage(spark, folder).collect()}
    assert got == {doc: (*parents[doc], *trace(doc)) for doc in near} and max(g for *_, g in got.values()) > 1

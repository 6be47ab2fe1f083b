"""Related documents, admission and lost uploads against plain Python."""

import datetime as dt

import pytest
from plain_python import jaccard, near_duplicates, shingles, tokens
from shingleworks.plans import catalog

WORDS = "amber basil cedar dune ember fjord grove heath islet jetty knoll lagoon marsh oasis plaza quarry ridge shoal tarn vale".split()
UPLOADS = "request_id bigint, item_no int, file string, text string, received_at timestamp"


def plain_related(docs, k):
    sets = {d: shingles(tokens(text)) for d, text in docs}
    out = {}
    for d in sets:
        scores = sorted((-jaccard(sets[d], sets[o]), o) for o in sets if o != d and sets[d] & sets[o])
        out |= {(d, i + 1): (o, -s) for i, (s, o) in enumerate(scores[:k])}
    return out


def related(df):
    return {(r.doc_id, r.rank): (r.related, r.similarity) for r in df.collect()}


def test_related_documents_on_the_tables(spark, data_dir):
    docs = [(r.doc_id, r.text) for r in catalog.corpus(spark, f"{data_dir}/sf0.01").collect()]
    assert related(catalog.related_documents(spark, f"{data_dir}/sf0.01")) == plain_related(docs, 5)


def plain_admission(uploads, corpus):
    """Upload key to reason, one upload after another; ``uploads`` are (received_at, request_id, item_no, text)."""
    uploads = sorted(uploads)
    near = set(near_duplicates([(("doc", d), t) for d, t in corpus] + [(("up", i), u[3]) for i, u in enumerate(uploads)])[2])
    admitted, reasons = [], {}
    for i, u in enumerate(uploads):
        stored = any((("doc", d), ("up", i)) in near for d, _ in corpus)
        earlier = any((min(("up", i), ("up", a)), max(("up", i), ("up", a))) in near for a in admitted)
        reasons[u[1:3]] = "stored" if stored else "upload" if earlier else None
        if reasons[u[1:3]] is None:
            admitted.append(i)
    return reasons


def plain_lost(uploads, store):
    kept = {text for _, text in store}
    sets = [shingles(tokens(text)) for _, text in store]
    lost = set()
    for key, text in uploads:
        own = shingles(tokens(text))
        if text not in kept and not (own and any(jaccard(own, s) >= 0.5 for s in sets)):
            lost.add(key)
    return lost

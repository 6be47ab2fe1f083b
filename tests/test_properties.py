from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from plain_python import corpus_df
from plain_python import exact_pairs, near_duplicates
from shingleworks.operators.similarity import CorpusSketch

WORDS = ["alpha", "beta", "gamma", "delta", "the", "and", "x9", "Beta"]

texts = st.lists(st.sampled_from(WORDS), min_size=0, max_size=6).map(" ".join)
corpora = st.lists(texts, min_size=2, max_size=40)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(corpora)
def test_banded_and_exact_joins_equal_brute_force_with_tiny_blocks(spark, docs):
    rows = [(f"d{i:03d}", t) for i, t in enumerate(docs)]
    sk = CorpusSketch(corpus_df(spark, rows), block_size=2)
    _, cands, matches = near_duplicates(rows)
    assert {(r.doc1, r.doc2) for r in sk.candidate_pairs().collect()} == cands
    assert {(r.doc1, r.doc2): r.similarity for r in sk.near_duplicate_pairs().collect()} == matches
    assert {(r.doc1, r.doc2): r.similarity for r in sk.exact_similarity_join().collect()} == exact_pairs(rows)
    sk.release()

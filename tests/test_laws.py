import datetime as dt

from pyspark.sql import functions as F

from shingleworks.operators.clusters import dedup_corpus, duplicate_clusters
from shingleworks.operators.similarity import CorpusSketch, near_duplicate_pairs
from shingleworks.plans import catalog


def test_cluster_laws(spark, data_dir):
    corpus = catalog.corpus(spark, f"{data_dir}/sf0.01")
    sk = CorpusSketch(corpus)
    clusters = {r.doc_id: (r.cluster_id, r.cluster_size) for r in duplicate_clusters(corpus, sk).collect()}
    for r in sk.near_duplicate_pairs().collect():
        assert clusters[r.doc1][0] == clusters[r.doc2][0]
    for doc, (cid, size) in clusters.items():
        assert cid <= doc and sum(1 for c, _ in clusters.values() if c == cid) == size
    kept = dedup_corpus(corpus).collect()
    assert sum(r.cluster_size for r in kept) == corpus.count()

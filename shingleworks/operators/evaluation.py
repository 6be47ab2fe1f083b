"""Evaluation queries: run counters, histograms, recall and banding sweeps.

Counts over document pairs are computed from set-level tables: a class of m
documents with one shingle set contributes m(m-1)/2 pairs, and a pair of sets
with m1 and m2 members contributes m1*m2, so no quadratic row set is
materialized just to be counted.
"""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shingleworks.functions.binning import equal_width_histogram, rank_small
from shingleworks.functions.sketch import check_banding
from shingleworks.operators.similarity import (
    CorpusSketch,
    all_pairs_similarity,
    content_tokens,
    set_fingerprint,
    shingle_sets,
)
from shingleworks.sources.corpus import first_documents


def _scalar(df: DataFrame) -> int:
    row = df.first()
    return int(row[0]) if row is not None and row[0] is not None else 0


def equal_pair_count(sketch: CorpusSketch) -> DataFrame:
    """One row: pairs of documents with equal sets."""
    m = F.col("members").cast("bigint")
    return sketch.classes.agg(F.coalesce(F.sum(m * (m - 1) / 2), F.lit(0)).cast("bigint").alias("n"))


def set_pair_doc_count(sketch: CorpusSketch, set_pairs: DataFrame) -> DataFrame:
    """One row: document pairs represented by ``sk1, sk2`` rows."""
    c1 = sketch.classes.select(F.col("set_key").alias("sk1"), F.col("members").alias("m1"))
    c2 = sketch.classes.select(F.col("set_key").alias("sk2"), F.col("members").alias("m2"))
    joined = set_pairs.join(c1, "sk1").join(c2, "sk2")
    return joined.agg(F.coalesce(F.sum(F.col("m1") * F.col("m2")), F.lit(0)).cast("bigint").alias("n"))


def run_counters(sketch: CorpusSketch, bands: int = 10, rows: int = 5, threshold: float = 0.5) -> dict[str, int]:
    """documents, buckets, candidates and matches of one banded run."""
    documents = sketch.docs.count()
    if documents == 0:
        return {"documents": 0, "buckets": 0, "candidates": 0, "matches": 0}
    buckets = sketch.set_bands(bands, rows).select("band", "band_key").distinct().count()
    equal = _scalar(equal_pair_count(sketch))
    cand = sketch.candidate_set_pairs(bands, rows).persist()
    candidates = equal + _scalar(set_pair_doc_count(sketch, cand))
    matched = sketch.score_set_pairs(cand).where(F.col("similarity") >= F.lit(threshold))
    matches = equal + _scalar(set_pair_doc_count(sketch, matched))
    cand.unpersist()
    return {"documents": documents, "buckets": buckets, "candidates": candidates, "matches": matches}


def run_metrics(corpus: DataFrame, bands: int = 10, rows: int = 5, threshold: float = 0.5) -> DataFrame:
    """One row ``documents, buckets, candidates, matches``."""
    counters = run_counters(CorpusSketch(corpus), bands, rows, threshold)
    return corpus.sparkSession.createDataFrame(
        [tuple(counters.values())], "documents bigint, buckets bigint, candidates bigint, matches bigint"
    )


def token_count_histogram(corpus: DataFrame, bins: int = 15) -> DataFrame:
    """Tokens per document after stop-word removal, zeros included."""
    return equal_width_histogram(content_tokens(corpus), "n_tokens", bins)


def bucket_sizes(sketch: CorpusSketch, bands: int = 10, rows: int = 5) -> DataFrame:
    """``band, band_key, documents`` for every bucket, singletons included."""
    return (
        sketch.set_bands(bands, rows)
        .join(sketch.classes, "set_key")
        .groupBy("band", "band_key")
        .agg(F.sum("members").cast("bigint").alias("documents"))
    )


def bucket_size_histogram(corpus: DataFrame, bins: int = 15) -> DataFrame:
    """Documents per LSH bucket in equal-width bins."""
    return equal_width_histogram(bucket_sizes(CorpusSketch(corpus)), "documents", bins)


def all_pairs_histogram(corpus: DataFrame, n: int = 20, bins: int = 15) -> DataFrame:
    """Exact all-pairs scores among the first ``n`` documents, zeros included."""
    return equal_width_histogram(all_pairs_similarity(corpus, n), "similarity", bins)


def evaluation_summary(corpus: DataFrame, n: int = 20) -> DataFrame:
    """Brute force against LSH on the first ``n`` documents: sizes and elapsed seconds.

    Each method's plan runs into Spark's ``noop`` sink under a wall clock.
    """
    spark = corpus.sparkSession
    docs = first_documents(corpus, n).cache()
    count = docs.count()
    start = time.perf_counter()
    all_pairs_similarity(docs, n).write.format("noop").mode("overwrite").save()
    brute_seconds = time.perf_counter() - start
    start = time.perf_counter()
    candidates = CorpusSketch(docs).candidate_pairs().count() if count >= 2 else 0
    lsh_seconds = time.perf_counter() - start
    docs.unpersist()
    return spark.createDataFrame(
        [(count, count * (count - 1) // 2, candidates, float(brute_seconds), float(lsh_seconds))],
        "n_documents bigint, brute_force_pairs bigint, lsh_candidates bigint, brute_force_seconds double, lsh_seconds double",
    )


SCORE_BANDS = (0.5, 0.6, 0.7, 0.8, 0.9, 1.0)


def _score_band(sim):
    return (
        F.when(sim == 1.0, F.lit(1.0))
        .when(sim >= 0.9, F.lit(0.9))
        .when(sim >= 0.8, F.lit(0.8))
        .when(sim >= 0.7, F.lit(0.7))
        .when(sim >= 0.6, F.lit(0.6))
        .when(sim >= 0.5, F.lit(0.5))
    )


def score_band_counts(sketch: CorpusSketch, set_pairs: DataFrame) -> DataFrame:
    """``band_lo, n``: document pairs that scored set pairs and equal sets stand for, by score band."""
    m = F.col("members")
    c1 = sketch.classes.select(F.col("set_key").alias("sk1"), m.alias("m1"))
    c2 = sketch.classes.select(F.col("set_key").alias("sk2"), m.alias("m2"))
    unequal = set_pairs.join(c1, "sk1").join(c2, "sk2").select(_score_band(F.col("similarity")).alias("band_lo"), (F.col("m1") * F.col("m2")).alias("n"))
    equal = sketch.classes.where(m > 1).select(F.lit(1.0).alias("band_lo"), F.expr("members * (members - 1) div 2").alias("n"))
    return unequal.unionByName(equal).groupBy("band_lo").agg(F.sum("n").alias("n"))


def lsh_recall(corpus: DataFrame) -> DataFrame:
    """Found and exact pairs per score band, and their ratio."""
    spark = corpus.sparkSession
    sketch = CorpusSketch(corpus)
    counted = [
        score_band_counts(sketch, pairs).select("band_lo", *[(F.col("n") if name == own else F.lit(0)).alias(name) for name in ("exact_pairs", "found_pairs")])
        for own, pairs in (("exact_pairs", sketch.exact_set_pairs(0.5)), ("found_pairs", sketch.matched_set_pairs()))
    ]
    counts = counted[0].unionByName(counted[1]).groupBy("band_lo").agg(*[F.sum(c).cast("bigint").alias(c) for c in ("exact_pairs", "found_pairs")])
    bands = spark.createDataFrame([(b,) for b in SCORE_BANDS], "band_lo double")
    out = bands.join(F.broadcast(counts), "band_lo", "left").fillna(0, subset=["exact_pairs", "found_pairs"])
    return out.select(
        "band_lo",
        "exact_pairs",
        "found_pairs",
        F.when(F.col("exact_pairs") == 0, F.lit(1.0))
        .otherwise(F.col("found_pairs") / F.col("exact_pairs"))
        .alias("recall"),
    )


def band_setting_sweep(
    corpus: DataFrame, settings: Sequence[tuple[int, int]] = ((5, 10), (10, 5), (25, 2)), threshold: float = 0.5
) -> DataFrame:
    """Candidates, matches and recall for several banding splits of one signature set."""
    sketch = CorpusSketch(corpus, num_hash=50)
    for bands, rows in settings:
        check_banding(bands, rows, 50)
    equal = _scalar(equal_pair_count(sketch))
    exact = equal + _scalar(set_pair_doc_count(sketch, sketch.exact_set_pairs(threshold)))
    out = []
    for bands, rows in settings:
        cand = sketch.candidate_set_pairs(bands, rows).persist()
        candidates = equal + _scalar(set_pair_doc_count(sketch, cand))
        matched = sketch.score_set_pairs(sketch.pairs_within_reach(cand, threshold)).where(F.col("similarity") >= F.lit(threshold))
        matches = equal + _scalar(set_pair_doc_count(sketch, matched))
        cand.unpersist()
        out.append((bands, rows, candidates, matches, 1.0 if exact == 0 else matches / exact))
    return corpus.sparkSession.createDataFrame(
        out, "bands int, rows int, candidates bigint, matches bigint, recall double"
    )


def signature_agreement(corpus: DataFrame, bands: int = 10, rows: int = 5) -> DataFrame:
    """For each candidate pair: share of equal signature entries, exact Jaccard, and their gap."""
    sketch = CorpusSketch(corpus)
    num_hash = sketch.num_hash
    cand = sketch.candidate_set_pairs(bands, rows)
    g1 = sketch.signatures.select(F.col("set_key").alias("sk1"), F.col("signature").alias("g1"))
    g2 = sketch.signatures.select(F.col("set_key").alias("sk2"), F.col("signature").alias("g2"))
    agree = F.size(F.filter(F.zip_with("g1", "g2", lambda a, b: a == b), lambda x: x)) / F.lit(float(num_hash))
    scored = sketch.score_set_pairs(cand).join(g1, "sk1").join(g2, "sk2").select(
        "sk1", "sk2", agree.alias("agreement"), F.col("similarity").alias("jaccard")
    )
    cross = sketch.expand(scored, "agreement", "jaccard")
    equal = sketch.equal_set_pairs().select("doc1", "doc2", F.lit(1.0).alias("agreement"), F.lit(1.0).alias("jaccard"))
    both = cross.unionByName(equal)
    return both.select("doc1", "doc2", "agreement", "jaccard", (F.col("agreement") - F.col("jaccard")).alias("error"))


def common_shingles(corpus: DataFrame, k: int = 100, shingle_size: int = 2) -> DataFrame:
    """The ``k`` shingles held by the most documents, with rank from 1."""
    per_doc = shingle_sets(corpus, shingle_size).select(F.explode("shingles").alias("shingle"))
    counts = per_doc.groupBy("shingle").agg(F.count(F.lit(1)).alias("documents"))
    order = [F.col("documents").desc(), F.col("shingle").asc()]
    top = counts.orderBy(*order).limit(k)
    return rank_small(top, order).select("rank", "shingle", "documents")


def approx_distinct_shingles(corpus: DataFrame, k: int = 2, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimates of distinct shingles and distinct shingle sets, one pass."""
    sets = shingle_sets(corpus, k).select("shingles", set_fingerprint(F.col("shingles")).alias("set_key"))
    flat = sets.select("set_key", F.explode_outer("shingles").alias("shingle"))
    return flat.agg(
        F.approx_count_distinct("shingle", rsd).cast("double").alias("distinct_shingles"),
        F.approx_count_distinct("set_key", rsd).cast("double").alias("distinct_sets"),
    )


def match_degree_ranking(corpus: DataFrame, k: int = 20) -> DataFrame:
    """Documents with the most near duplicates, ranked from 1."""
    pairs = CorpusSketch(corpus).near_duplicate_pairs()
    counts = (
        pairs.select(F.explode(F.array("doc1", "doc2")).alias("doc_id"))
        .groupBy("doc_id")
        .agg(F.count(F.lit(1)).alias("matches"))
    )
    order = [F.col("matches").desc(), F.col("doc_id").asc()]
    return rank_small(counts.orderBy(*order).limit(k), order).select("rank", "doc_id", "matches")

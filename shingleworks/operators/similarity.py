"""Shingle-lane similarity: tokens, shingle sets, MinHash, LSH bands and joins.

Plan shape (for any corpus size):

1. Per document, without a shuffle: tokens, stop words, shingle set, a SHA-256
   fingerprint of the set (``set_key``).
2. One shuffle by ``set_key`` keeps one row per distinct shingle set.  MinHash
   signatures and bands are computed once per distinct set, spread over all
   partitions by the hash of the fingerprint.
3. Candidates are pairs of distinct sets that share a (band, band_key); hot
   buckets are split into blocks (:mod:`shingleworks.operators.pairing`).
4. Candidate set pairs are scored with exact Jaccard on the shingle arrays,
   joined from the set table that is already partitioned by ``set_key``.
5. Set pairs expand to document pairs at the end, and documents with equal sets
   pair with each other at 1.0, again without gathering a class in one task.
"""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shingleworks.functions.sketch import (
    band_keys,
    check_banding,
    check_num_hash,
    jaccard,
    minhash_signature,
    most_shared,
    set_fingerprint,
    short_hashes,
)
from shingleworks.functions.text import STOP_WORDS, TOKEN_PATTERN, remove_stop_words, require_string, shingles, tokens
from shingleworks.operators.pairing import DEFAULT_BLOCK_SIZE, cross_pairs, self_pairs
from shingleworks.session import spread

EPS = 1e-9


def tokenize(corpus: DataFrame, pattern: str = TOKEN_PATTERN) -> DataFrame:
    """``doc_id, tokens``: lower-cased runs of ``a-z`` in text order, repeats kept."""
    require_string(corpus, "text")
    return corpus.select("doc_id", tokens(F.col("text"), pattern).alias("tokens"))


def content_tokens(corpus: DataFrame, stop_words: tuple[str, ...] = STOP_WORDS) -> DataFrame:
    """``doc_id, tokens, n_tokens`` after stop-word removal."""
    t = tokenize(corpus)
    kept = t.select("doc_id", remove_stop_words(F.col("tokens"), stop_words).alias("tokens"))
    return kept.select("doc_id", "tokens", F.size("tokens").cast("int").alias("n_tokens"))


def shingle_sets(corpus: DataFrame, k: int = 2) -> DataFrame:
    """``doc_id, shingles, n_shingles``: the sorted distinct word k-grams."""
    sets = content_tokens(corpus).select("doc_id", shingles(F.col("tokens"), k).alias("shingles"))
    return sets.select("doc_id", "shingles", F.size("shingles").cast("int").alias("n_shingles"))


class CorpusSketch:
    """Shingle sets, signatures and bands of one corpus, computed once and reused.

    ``docs`` (one row per document) is persisted because every query reads it
    more than once; ``signatures`` (one row per distinct set) too, because band
    settings can be varied over the same signatures.
    """

    def __init__(
        self,
        corpus: DataFrame,
        k: int = 2,
        num_hash: int = 50,
        block_size: int = DEFAULT_BLOCK_SIZE,
        persist: bool = True,
        from_scan: bool = True,
        drop_empty: bool = False,
    ) -> None:
        require_string(corpus, "text")
        check_num_hash(num_hash)
        if k <= 0:
            raise ValueError("shingle size k must be positive")
        self.k = k
        self.num_hash = num_hash
        self.block_size = block_size
        self._persist = persist
        self._kept: list[DataFrame] = []
        # A corpus read straight from storage may sit in a few large splits;
        # one built by joins or aggregations is already spread by its shuffle.
        source = spread(corpus, "doc_id") if from_scan else corpus
        docs = shingle_sets(source, k).withColumn("set_key", set_fingerprint(F.col("shingles")))
        # Documents without shingles count as equal to each other unless they are dropped.
        self.docs = self._keep(docs.where("n_shingles > 0") if drop_empty else docs)

    def _keep(self, df: DataFrame) -> DataFrame:
        if self._persist:
            self._kept.append(df.persist(StorageLevel.MEMORY_AND_DISK))
        return df

    @cached_property
    def members(self) -> DataFrame:
        """``doc_id, set_key``."""
        return self.docs.select("doc_id", "set_key")

    @cached_property
    def sets(self) -> DataFrame:
        """One row per distinct shingle set: ``set_key, n_shingles, shingles``.

        Persisted: every scoring join reads the set arrays again.
        """
        return self._keep(self.docs.select("set_key", "n_shingles", "shingles").dropDuplicates(["set_key"]))

    @cached_property
    def classes(self) -> DataFrame:
        """``set_key, members, first_doc``: how many documents hold each set."""
        return self.members.groupBy("set_key").agg(
            F.count(F.lit(1)).alias("members"), F.min("doc_id").alias("first_doc")
        )

    @cached_property
    def signatures(self) -> DataFrame:
        """``set_key, n_shingles, signature`` per distinct set (persisted; the costliest step)."""
        sig = self.sets.select(
            "set_key", "n_shingles", minhash_signature(F.col("shingles"), self.num_hash).alias("signature")
        )
        return self._keep(sig)

    def set_bands(self, bands: int = 10, rows: int = 5) -> DataFrame:
        """``set_key, band, band_key`` per distinct set and band."""
        check_banding(bands, rows, self.num_hash)
        return self.signatures.select(
            "set_key", F.posexplode(band_keys(F.col("signature"), bands, rows)).alias("band", "band_key")
        ).withColumn("band", F.col("band").cast("int"))

    def doc_bands(self, bands: int = 10, rows: int = 5) -> DataFrame:
        """``doc_id, band, band_key``: one bucket key per document and band."""
        return self.members.join(self.set_bands(bands, rows), "set_key").select("doc_id", "band", "band_key")

    def doc_signatures(self) -> DataFrame:
        """``doc_id, signature``."""
        return self.members.join(self.signatures, "set_key").select("doc_id", "signature")

    def candidate_set_pairs(self, bands: int = 10, rows: int = 5) -> DataFrame:
        """Distinct ``sk1 < sk2`` of sets sharing at least one bucket."""
        pairs = self_pairs(self.set_bands(bands, rows), ["band", "band_key"], "set_key", block_size=self.block_size)
        return pairs.select(F.col("set_key1").alias("sk1"), F.col("set_key2").alias("sk2")).distinct()

    def score_set_pairs(self, set_pairs: DataFrame) -> DataFrame:
        """Add the exact Jaccard ``similarity`` of the two sets of each ``sk1, sk2`` row."""
        s1 = self.sets.select(F.col("set_key").alias("sk1"), F.col("n_shingles").alias("n1"), F.col("shingles").alias("s1"))
        s2 = self.sets.select(F.col("set_key").alias("sk2"), F.col("n_shingles").alias("n2"), F.col("shingles").alias("s2"))
        joined = set_pairs.join(s1, "sk1").join(s2, "sk2")
        return joined.select(
            *set_pairs.columns, jaccard(F.col("n1"), F.col("n2"), F.col("s1"), F.col("s2")).alias("similarity")
        )

    def expand(self, set_pairs: DataFrame, *value_cols: str) -> DataFrame:
        """Turn ``sk1, sk2`` rows into ``doc1 < doc2`` rows for all their members."""
        m1 = self.members.select(F.col("set_key").alias("sk1"), F.col("doc_id").alias("d1"))
        m2 = self.members.select(F.col("set_key").alias("sk2"), F.col("doc_id").alias("d2"))
        joined = set_pairs.join(m1, "sk1").join(m2, "sk2")
        return joined.select(
            F.least("d1", "d2").alias("doc1"), F.greatest("d1", "d2").alias("doc2"), *value_cols
        )

    def equal_set_pairs(self) -> DataFrame:
        """``doc1 < doc2`` of documents whose shingle sets are equal (Jaccard 1.0)."""
        pairs = self_pairs(self.members, ["set_key"], "doc_id", block_size=self.block_size)
        return pairs.select(F.col("doc_id1").alias("doc1"), F.col("doc_id2").alias("doc2"))

    # ------------------------------------------------------------------ joins

    def candidate_pairs(self, bands: int = 10, rows: int = 5) -> DataFrame:
        """``doc1, doc2`` sharing at least one bucket."""
        return self.expand(self.candidate_set_pairs(bands, rows)).unionByName(self.equal_set_pairs())

    def scored_candidates(self, bands: int = 10, rows: int = 5) -> DataFrame:
        """Candidate ``doc1, doc2, similarity`` before any threshold."""
        scored = self.score_set_pairs(self.candidate_set_pairs(bands, rows))
        equal = self.equal_set_pairs().withColumn("similarity", F.lit(1.0))
        return self.expand(scored, "similarity").unionByName(equal)

    def matched_set_pairs(self, bands: int = 10, rows: int = 5, threshold: float = 0.5) -> DataFrame:
        """Scored candidate set pairs at or above ``threshold``."""
        scored = self.score_set_pairs(self.candidate_set_pairs(bands, rows))
        return scored.where(F.col("similarity") >= F.lit(threshold))

    def near_duplicate_pairs(self, bands: int = 10, rows: int = 5, threshold: float = 0.5) -> DataFrame:
        """Banded candidates confirmed by exact Jaccard ``>= threshold``; 0 keeps every candidate."""
        check_threshold(threshold, least=0)
        matched = self.expand(self.matched_set_pairs(bands, rows, threshold), "similarity")
        return matched.unionByName(self.equal_set_pairs().withColumn("similarity", F.lit(1.0)))

    def exact_set_pairs(self, threshold: float = 0.5) -> DataFrame:
        """Distinct set pairs with exact Jaccard ``>= threshold``, found by prefix filtering.

        Any global token order works; rarest first (by how many sets hold a
        shingle) keeps common shingles out of prefixes.  Two sets with Jaccard
        at least t share a token among the first ``n - ceil(t*n) + 1`` of each,
        and their sizes differ by at most the factor t (Bayardo, Ma and
        Srikant, WWW 2007).  Candidates are verified exactly.
        """
        check_threshold(threshold)
        t = float(threshold)
        flat = self.sets.where(F.col("n_shingles") > 0).select(
            "set_key", "n_shingles", F.explode(F.transform("shingles", lambda s: F.xxhash64(s))).alias("shingle")
        )
        freq = flat.groupBy("shingle").agg(F.count(F.lit(1)).alias("freq"))
        ranked = flat.join(freq, "shingle").withColumn(
            "pos",
            F.row_number().over(
                Window.partitionBy("set_key").orderBy("freq", "shingle")
            ),
        )
        prefix_len = F.col("n_shingles") - F.ceil(F.col("n_shingles") * F.lit(t) - F.lit(EPS)) + 1
        # Persisted: pairing reads it three times, and each shingle would be shuffled as often.
        prefix = self._keep(ranked.where(F.col("pos") <= prefix_len).select("shingle", "set_key", "n_shingles"))
        pairs = self_pairs(prefix, ["shingle"], "set_key", carry=["n_shingles"], block_size=self.block_size)
        small, large = F.least("n_shingles1", "n_shingles2"), F.greatest("n_shingles1", "n_shingles2")
        cand = (
            pairs.where(small >= large * F.lit(t) - F.lit(EPS))
            .select(F.col("set_key1").alias("sk1"), F.col("set_key2").alias("sk2"))
            .distinct()
        )
        return self.score_set_pairs(self.pairs_within_reach(cand, t)).where(F.col("similarity") >= F.lit(t))

    def pairs_within_reach(self, set_pairs: DataFrame, threshold: float) -> DataFrame:
        """The ``sk1, sk2`` rows that may reach ``threshold``, judged by short hashes of the shingles.

        No pair that reaches it is dropped.  Most others are, and the sets'
        shingles needn't be shuffled for them.
        """
        short = self.sets.select("set_key", "n_shingles", short_hashes(F.col("shingles")))
        joined = set_pairs.join(short.toDF("sk1", "n1", "h1"), "sk1").join(short.toDF("sk2", "n2", "h2"), "sk2")
        most = most_shared(F.col("n1"), F.col("n2"), F.col("h1"), F.col("h2"))
        return joined.where(most * F.lit(1 + threshold) >= (F.col("n1") + F.col("n2")) * F.lit(threshold) - F.lit(EPS)).select("sk1", "sk2")

    def exact_similarity_join(self, threshold: float = 0.5) -> DataFrame:
        """All ``doc1 < doc2`` with exact Jaccard ``>= threshold``, no banding misses."""
        exact = self.expand(self.exact_set_pairs(threshold), "similarity")
        return exact.unionByName(self.equal_set_pairs().withColumn("similarity", F.lit(1.0)))

    def release(self) -> None:
        """Drop the persisted tables."""
        for kept in self._kept:
            kept.unpersist()


def check_threshold(threshold: float, least: float = EPS) -> None:
    if not least <= threshold <= 1:
        raise ValueError(f"threshold must lie between {least} and 1")


def near_duplicate_pairs(
    corpus: DataFrame, k: int = 2, num_hash: int = 50, bands: int = 10, rows: int = 5, threshold: float = 0.5, drop_empty: bool = False
) -> DataFrame:
    """The flagship join: MinHash-banded candidates confirmed by exact Jaccard."""
    check_banding(bands, rows, num_hash)
    return CorpusSketch(corpus, k, num_hash, drop_empty=drop_empty).near_duplicate_pairs(bands, rows, threshold)


def score_pairs(corpus: DataFrame, pairs: DataFrame, k: int = 2) -> DataFrame:
    """Exact shingle Jaccard for given ``doc1, doc2`` rows of one corpus."""
    sets = shingle_sets(corpus, k)
    a = sets.select(F.col("doc_id").alias("doc1"), F.col("n_shingles").alias("n1"), F.col("shingles").alias("s1"))
    b = sets.select(F.col("doc_id").alias("doc2"), F.col("n_shingles").alias("n2"), F.col("shingles").alias("s2"))
    joined = pairs.join(a, "doc1").join(b, "doc2")
    return joined.select("doc1", "doc2", jaccard(F.col("n1"), F.col("n2"), F.col("s1"), F.col("s2")).alias("similarity"))


def all_pairs_similarity(corpus: DataFrame, n: int = 20, k: int = 2) -> DataFrame:
    """Exact Jaccard for every pair among the first ``n`` documents by id, zeros included.

    The pairs are generated by position arithmetic and an equi-join on the
    partner position, so the work is exactly the n(n-1)/2 output rows.
    """
    from shingleworks.sources.corpus import first_documents

    first = shingle_sets(first_documents(corpus, n), k)
    w = Window.orderBy("doc_id")
    placed = first.withColumn("pos", F.row_number().over(w)).withColumn(
        "total", F.count(F.lit(1)).over(Window.partitionBy())
    )
    left = placed.where(F.col("pos") < F.col("total")).select(
        F.col("doc_id").alias("doc1"),
        F.col("n_shingles").alias("n1"),
        F.col("shingles").alias("s1"),
        F.explode(F.sequence(F.col("pos") + 1, F.col("total"))).alias("pos2"),
    )
    right = placed.select(
        F.col("pos").alias("pos2"), F.col("doc_id").alias("doc2"), F.col("n_shingles").alias("n2"), F.col("shingles").alias("s2")
    )
    joined = left.join(right, "pos2")
    return joined.select("doc1", "doc2", jaccard(F.col("n1"), F.col("n2"), F.col("s1"), F.col("s2")).alias("similarity"))


def cross_set_matches(
    left: CorpusSketch, right: CorpusSketch, bands: int = 10, rows: int = 5, threshold: float = 0.5
) -> DataFrame:
    """``lk, rk, similarity``: banded matches between the distinct sets of two corpora, equal ones included."""
    check_threshold(threshold)
    lb = left.set_bands(bands, rows).select(F.col("set_key").alias("lk"), "band", "band_key")
    rb = right.set_bands(bands, rows).select(F.col("set_key").alias("rk"), "band", "band_key")
    cand = cross_pairs(lb, rb, ["band", "band_key"]).select("lk", "rk").distinct()
    ls = left.sets.select(F.col("set_key").alias("lk"), F.col("n_shingles").alias("n1"), F.col("shingles").alias("s1"))
    rs = right.sets.select(F.col("set_key").alias("rk"), F.col("n_shingles").alias("n2"), F.col("shingles").alias("s2"))
    return cand.join(ls, "lk").join(rs, "rk").select(
        "lk", "rk", jaccard(F.col("n1"), F.col("n2"), F.col("s1"), F.col("s2")).alias("similarity")
    ).where(F.col("similarity") >= F.lit(threshold))


def cross_matches(
    left: CorpusSketch, right: CorpusSketch, bands: int = 10, rows: int = 5, threshold: float = 0.5
) -> DataFrame:
    """``left_id, right_id, similarity``: banded matches between two corpora, never within one."""
    scored = cross_set_matches(left, right, bands, rows, threshold)
    lm = left.members.select(F.col("set_key").alias("lk"), F.col("doc_id").alias("left_id"))
    rm = right.members.select(F.col("set_key").alias("rk"), F.col("doc_id").alias("right_id"))
    return scored.join(lm, "lk").join(rm, "rk").select("left_id", "right_id", "similarity")


QUERY_DOC_ID = "query"


def query_text_matches(corpus: DataFrame, q: str, threshold: float = 0.5) -> DataFrame:
    """``doc_id, similarity``: corpus documents that nearly duplicate the text ``q``."""
    spark = corpus.sparkSession
    probe = spark.createDataFrame([(QUERY_DOC_ID, q)], "doc_id string, text string")
    matches = cross_matches(CorpusSketch(probe, persist=False), CorpusSketch(corpus), threshold=threshold)
    return matches.select(F.col("right_id").alias("doc_id"), "similarity")

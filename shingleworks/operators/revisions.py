"""How versions of documents differ from the ones before, and whether stored scores still hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shingleworks.functions.binning import global_rank
from shingleworks.functions.sketch import jaccard
from shingleworks.functions.text import remove_stop_words, shingles, tokens
from shingleworks.operators.pairing import DEFAULT_BLOCK_SIZE, cross_pairs
from shingleworks.operators.similarity import CorpusSketch
from shingleworks.session import checkpoint_root


def document_revisions(messages: DataFrame, k: int = 2) -> DataFrame:
    """``doc_id, version, partition, offset, same_text, similarity`` of each message against the one before it.

    ``messages`` has ``doc_id, text, timestamp, partition, offset``; versions follow
    in that order of time and position.  The first version has nulls.  Rows are
    numbered over the whole table and joined with the next number, so a document
    with very many versions is spread over all tasks.
    """
    order = [F.col(c) for c in ("doc_id", "timestamp", "partition", "offset")]
    # numbering sorts narrow rows; texts are cut into shingles where they are read
    words = messages.select("doc_id", "timestamp", "partition", "offset", F.sha2("text", 256).alias("digest"), remove_stop_words(tokens(F.col("text"))).alias("words"))
    sketched = words.select("doc_id", "timestamp", "partition", "offset", "digest", shingles(F.col("words"), k).alias("shingles"))
    ranked = global_rank(sketched, order)
    first = ranked.groupBy("doc_id").agg(F.min("rank").alias("first"))
    before = ranked.select((F.col("rank") + 1).alias("rank"), F.col("doc_id").alias("doc_before"), F.col("digest").alias("digest_before"), F.col("shingles").alias("shingles_before"))
    row = ranked.join(before, "rank", "left")
    same_document = F.col("doc_id") == F.col("doc_before")
    similarity = jaccard(F.size("shingles"), F.size("shingles_before"), F.col("shingles"), F.col("shingles_before"))
    compared = row.select(
        "doc_id", "rank", "partition", "offset", F.when(same_document, F.col("digest") == F.col("digest_before")).alias("same_text"), F.when(same_document, similarity).alias("similarity"))
    return compared.join(first, "doc_id").select("doc_id", (F.col("rank") - F.col("first") + 1).alias("version"), "partition", "offset", "same_text", "similarity")


def audit_pairs(pairs: DataFrame, corpus: DataFrame, threshold: float = 0.5, tolerance: float = 0.0001) -> DataFrame:
    """``doc1, doc2, stored, current, status``: whether the stored ``similarity`` of each pair still holds.

    ``current`` is the exact Jaccard similarity of the two documents' shingle sets
    today, null when one is gone.  ``status`` is ``missing``, ``below`` the
    threshold, ``changed`` by more than ``tolerance``, or ``valid``.
    """
    sketch = CorpusSketch(corpus)
    stored = pairs.select("doc1", "doc2", F.col("similarity").alias("stored"))

    def known(rows: DataFrame, side: str) -> DataFrame:
        """The rows whose document exists, with the key of its shingle set."""
        return rows.join(sketch.members.select(F.col("doc_id").alias(f"doc{side}"), F.col("set_key").alias(f"key{side}")), f"doc{side}")

    def sets(side: str) -> DataFrame:
        return sketch.sets.select(F.col("set_key").alias(f"key{side}"), F.col("n_shingles").alias(f"n{side}"), F.col("shingles").alias(f"shingles{side}"))

    checkpoint_root(pairs.sparkSession)
    keyed = known(known(stored, "1"), "2").checkpoint()
    # Pairs that share a document are dealt over many tasks, each of which gets its shingles once. The
    # second document's parts are numbered first, so that the first one's shingles are shuffled only once.
    compared = keyed.select("key1", "key2").distinct()
    parts = compared.groupBy("key2").agg(F.ceil(F.count(F.lit(1)) / F.lit(DEFAULT_BLOCK_SIZE)).cast("int").alias("parts"))
    numbered = compared.join(parts, "key2").withColumn("part", F.pmod(F.xxhash64("key1"), F.col("parts")).cast("int")).drop("parts")
    second = sets("2").join(parts, "key2").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")
    scored = cross_pairs(numbered, sets("1"), ["key1"]).join(second, ["key2", "part"]).select(
        "key1", "key2", jaccard(F.col("n1"), F.col("n2"), F.col("shingles1"), F.col("shingles2")).alias("current"))
    current = keyed.join(scored, ["key1", "key2"]).select("doc1", "doc2", "stored", "current")
    missing = stored.join(keyed.select("doc1", "doc2"), ["doc1", "doc2"], "left_anti").withColumn("current", F.lit(None).cast("double"))
    status = (
        F.when(F.col("current").isNull(), "missing").when(F.col("current") < F.lit(threshold), "below")
        .when(F.abs(F.col("current") - F.col("stored")) > F.lit(tolerance), "changed").otherwise("valid")
    )
    return current.unionByName(missing).select("doc1", "doc2", "stored", "current", status.alias("status"))

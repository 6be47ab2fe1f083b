"""Where near duplicates come from, and what they have in common word for word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shingleworks.functions.text import tokens
from shingleworks.operators.similarity import CorpusSketch
from shingleworks.session import checkpoint_root


def copy_lineage(corpus: DataFrame) -> DataFrame:
    """``doc_id, parent, similarity, origin, generation`` of every document with a near duplicate.

    ``corpus`` has ``doc_id, text, modified_at``; the smaller ``(modified_at, doc_id)``
    is earlier.  ``parent`` is the most similar earlier near duplicate, the
    earliest of equals; ``origin`` is where the chain of parents ends, after
    ``generation`` steps.

    Documents with equal shingle sets descend from the first of them, and only
    that one can descend from another set, so chains link distinct sets.  Each
    round doubles the steps that a link spans.
    """
    checkpoint_root(corpus.sparkSession)
    sketch = CorpusSketch(corpus)
    placed = sketch.members.join(corpus.select("doc_id", "modified_at"), "doc_id").select("set_key", F.struct("modified_at", "doc_id").alias("at"))
    sets = placed.groupBy("set_key").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("members")).checkpoint()
    matched = sketch.matched_set_pairs().checkpoint()
    links = matched.select(F.col("sk1").alias("set_key"), F.col("sk2").alias("other"), "similarity").unionAll(matched.select("sk2", "sk1", "similarity"))

    firsts = sets.select("set_key", "first")
    earlier = links.join(firsts, "set_key").join(firsts.select(F.col("set_key").alias("other"), F.col("first").alias("before")), "other").where("before < first")
    best = earlier.groupBy("set_key").agg(F.min(F.struct((-F.col("similarity")).alias("unlike"), "before", "other")).alias("up"))
    related = sets.join(links.select("set_key").distinct(), "set_key", "left_semi").unionAll(sets.where("members > 1")).distinct()
    tree = related.join(best, "set_key", "left").checkpoint()

    reach = tree.select("set_key", F.coalesce("up.other", "set_key").alias("top"), F.col("up").isNotNull().cast("long").alias("steps")).checkpoint()
    while True:
        further = reach.select(F.col("set_key").alias("top"), F.col("top").alias("next"), F.col("steps").alias("more"))
        longer = reach.join(further, "top").select("set_key", F.col("next").alias("top"), (F.col("steps") + F.col("more")).alias("steps"), "more").checkpoint()
        reach = longer.drop("more")
        if longer.where("more > 0").isEmpty():
            break

    origins = firsts.select(F.col("set_key").alias("top"), F.col("first.doc_id").alias("origin"))
    traced = placed.join(tree.join(reach, "set_key").join(origins, "top"), "set_key")
    is_first = F.col("at") == F.col("first")
    return traced.select(
        "at.doc_id",
        F.when(is_first, F.col("up.before.doc_id")).otherwise(F.col("first.doc_id")).alias("parent"),
        F.when(is_first, -F.col("up.unlike")).otherwise(F.lit(1.0)).alias("similarity"),
        "origin",
        (F.col("steps") + F.when(is_first, 0).otherwise(1)).alias("generation"),
    )


def longest_common_run(a: np.ndarray, b: np.ndarray) -> tuple[int, int]:
    """``(begin in a, length)`` of the longest run of numbers that both have; the first such in ``a``.

    Runs of 1, 2, 4 ... numbers get exact ranks, and two ranks name a run of any
    length, so the longest one is found by halving.
    """
    both = np.unique(np.concatenate([a, b]), return_inverse=True)[1].astype(np.int64)
    ranks, width = [both], 1
    while 2 * width <= min(len(a), len(b)):
        pair = ranks[-1][:-width] * (len(both) + 1) + ranks[-1][width:]
        ranks.append(np.unique(pair, return_inverse=True)[1].astype(np.int64))
        width *= 2

    def begin(length: int) -> int:
        """Where ``a`` first has a run of this length that ``b`` has too, or -1."""
        level = length.bit_length() - 1
        rank, rest = ranks[level], length - (1 << level)
        names = rank[: len(both) - length + 1] * (len(both) + 1) + rank[rest : rest + len(both) - length + 1]
        found = np.flatnonzero(np.isin(names[: len(a) - length + 1], names[len(a) :]))
        return int(found[0]) if len(found) else -1

    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if begin(middle) >= 0 else (low, middle - 1)
    return (begin(low), low) if low else (0, 0)


def matching_passages(corpus: DataFrame) -> DataFrame:
    """``doc1, doc2, words, passage``: the longest run of words that each near-duplicate pair shares.

    Words are all runs of ``a-z`` of the lower-cased text.  Of equally long
    passages the first in ``doc1`` counts.  Each pair of different texts is
    compared once, however many copies of them there are.
    """
    checkpoint_root(corpus.sparkSession)
    pairs = CorpusSketch(corpus).near_duplicate_pairs().select("doc1", "doc2")
    words = corpus.select("doc_id", F.array_join(tokens(F.col("text")), " ").alias("words")).withColumn("name", F.unhex(F.sha2("words", 256)))
    named = words.select("doc_id", "name")
    keyed = pairs.join(named.toDF("doc1", "name1"), "doc1").join(named.toDF("doc2", "name2"), "doc2").checkpoint()
    texts = words.groupBy("name").agg(F.first("words").alias("words"))
    both = keyed.select("name1", "name2").distinct().join(texts.toDF("name1", "words1"), "name1").join(texts.toDF("name2", "words2"), "name2")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passages = []
            for one, two in zip(batch["words1"].to_pylist(), batch["words2"].to_pylist(), strict=True):
                first, second = one.split(), two.split()
                numbers = pa.array(first + second, pa.string()).dictionary_encode().indices.to_numpy()
                begin, length = longest_common_run(numbers[: len(first)], numbers[len(first) :])
                passages.append((length, " ".join(first[begin : begin + length])))
            yield pa.RecordBatch.from_arrays(
                [batch["name1"], batch["name2"], pa.array([n for n, _ in passages], pa.int64()), pa.array([p for _, p in passages], pa.string())],
                ["name1", "name2", "words", "passage"])

    found = both.mapInArrow(compare, "name1 binary, name2 binary, words long, passage string")
    return keyed.join(found, ["name1", "name2"]).select("doc1", "doc2", "words", "passage")

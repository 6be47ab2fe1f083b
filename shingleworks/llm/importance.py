"""Keep the documents that look like a target collection, by importance resampling.

Two generative models give each hashed word and word pair its probability: one
from good example documents, one from all text.  A document's weight is the
ratio of its probabilities under both.  Adding Gumbel noise to the logarithms
of the weights and taking the k highest draws k documents without replacement,
with chances in proportion to their weights.

A mean over a whole text hardly shows a few insults.  So a filter before the draw
judges each text by its worst word or word pair: the one that bad examples have
far more often than good ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shingleworks.functions.binning import global_rank
from shingleworks.llm.hashed_counts import hashed_counts
from shingleworks.llm.tables import written
from shingleworks.llm.text_hashing import byte_blocks, shingles, word_hashes

SLOT_BITS = 21
PRIOR = 20.0
EXAMPLES_PRIOR = 10.0
TEXT_GRAMS = 100
HELD_OUT = 3  # one in so many examples sets the cuts and isn't in the models


def _slots(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Slots of the words and word pairs of a block, the text of each, and the number of texts."""
    for _, borders, data in byte_blocks(texts):
        words, starts = word_hashes(borders, data)
        pairs, pair_starts = shingles(words, starts, 2)
        n = len(borders) - 1
        owner = np.concatenate([np.repeat(np.arange(n), np.diff(s)) for s in (starts, pair_starts)])
        yield (np.concatenate([words, pairs]) >> np.uint64(64 - SLOT_BITS)).astype(np.int64), owner, n


def slot_ratios(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Two logarithms for each slot, from ``_text`` and boolean ``_label`` (null: no example).

    The first is its probability in good examples over that in all text.  The
    second compares how many good and how many bad examples have it, as if
    there were as many of both.  ``PRIOR`` and ``EXAMPLES_PRIOR`` pseudo-counts
    draw slots with little evidence towards 0.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros((4, 1 << SLOT_BITS), np.uint32)
        for batch in batches:
            label, row = batch["_label"].cast(pa.int8()).fill_null(-1).to_numpy(), 0
            for slots, owner, n in _slots(batch["_text"]):
                np.add.at(counts[0], slots, 1)
                np.add.at(counts[1], slots[label[row : row + n][owner] == 1], 1)
                for kind in (1, 0):
                    of = label[row : row + n][owner] == kind
                    once = np.unique(owner[of] << SLOT_BITS | slots[of])
                    np.add.at(counts[3 - kind], once & (1 << SLOT_BITS) - 1, 1)
                row += n
        return counts.reshape(-1)

    raw, target, good, bad = hashed_counts(texts.select("_text", "_label"), count, lambda n: n.astype(np.float32)).reshape(4, -1)
    examples = {r["_label"]: r["count"] for r in texts.where("_label is not null").groupBy("_label").count().collect()}
    expected = raw * (target.sum(dtype=float) / max(1.0, raw.sum(dtype=float)))
    alike = good * (examples.get(False, 0) / max(1, examples.get(True, 0)))
    return (np.log((target + PRIOR) / (expected + PRIOR)).astype(np.float32),
            np.log((alike + EXAMPLES_PRIOR) / (bad + EXAMPLES_PRIOR)).astype(np.float32))


def _quality_cut(scored: DataFrame, score: str, loss: int) -> float:
    """The score that parts good from bad examples best, a lost good one counting as ``loss`` kept bad ones."""
    level = F.greatest(F.lit(-1000), F.least(F.lit(1000), F.floor(score))).cast("int")
    bins = sorted(scored.where("_held is not null").groupBy(level.alias("level")).agg(
        F.sum(F.col("_held").cast("int")).alias("good"), F.sum((~F.col("_held")).cast("int")).alias("bad")).collect())
    best, cut, lost, kept, below = None, -1001.0, 0, sum(b.bad for b in bins), -1001
    for b in bins:
        if best is None or loss * lost + kept < best:
            best, cut = loss * lost + kept, -1001.0 if below == -1001 else (below + b.level) / 2
        lost, kept, below = lost + b.good, kept - b.bad, b.level
    return cut


def without_bad_words(scores: DataFrame, loss: int) -> DataFrame:
    """The texts whose worst word or word pair is no worse than those of good examples."""
    return scores.where(F.col("worst") >= _quality_cut(scores, "worst", loss))


def resample(docs: DataFrame, examples: DataFrame, doc: str = "doc_id", text: str = "text", k: int | None = None, max_examples: int = 200_000, loss: int = 20) -> DataFrame:
    """``doc, weight, draw``: the documents drawn, one row for each id.

    ``examples`` has document ids and boolean ``good``; at most
    ``max_examples`` of them are used, chosen by a hash of the id.  ``weight`` is
    the mean logarithm of the ratio, times ``TEXT_GRAMS`` so that long and short
    texts compare, less the value that parts good from bad examples best.  That
    value, like the one of :func:`without_bad_words`, is set on a third of the
    examples that the models leave out; a good example lost then counts as
    ``loss`` bad ones kept.  Texts without words have a ratio of 1.

    ``k`` documents are drawn from those that pass the filter, by default as
    many as weigh 0 or more.  Rows without an id are never drawn.  Reruns draw
    the same documents.
    """
    some = examples.where(F.col(doc).isNotNull() & F.col("good").isNotNull()).groupBy(F.col(doc).alias("_id")).agg(F.min("good").alias("_label"))
    known = F.broadcast(some.orderBy(F.xxhash64("_id"), "_id").limit(max_examples))
    held = F.pmod(F.xxhash64("_id", F.lit("held out")), F.lit(HELD_OUT)) == 0
    texts = docs.select(F.col(doc).alias("_doc"), F.col(text).alias("_text")).where("_doc is not null").join(known, F.col("_doc") == F.col("_id"), "left").select(
        "_doc", "_text", F.when(~held, F.col("_label")).alias("_label"), F.when(held, F.col("_label")).alias("_held"))
    ratios = docs.sparkSession.sparkContext.broadcast(slot_ratios(texts))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ratio, contrast = ratios.value
        for batch in batches:
            means, worst = [np.zeros(0)], [np.zeros(0)]
            for slots, owner, n in _slots(batch["_text"]):
                means.append(TEXT_GRAMS * np.bincount(owner, ratio[slots], n) / np.maximum(1, np.bincount(owner, minlength=n)))
                worst.append(np.zeros(n))
                np.minimum.at(worst[-1], owner, TEXT_GRAMS * contrast[slots].astype(float))
            yield pa.RecordBatch.from_arrays([batch["_doc"], batch["_held"], pa.array(np.concatenate(means)), pa.array(np.concatenate(worst))], ["_doc", "_held", "mean", "worst"])

    id_type = texts.schema["_doc"].dataType.simpleString()
    rows = texts.mapInArrow(weigh, f"_doc {id_type}, _held boolean, mean double, worst double")
    scores = written(rows.groupBy("_doc").agg(F.first("_held").alias("_held"), F.min("mean").alias("mean"), F.min("worst").alias("worst")), "document-scores")
    scored = without_bad_words(scores, loss).select("_doc", (F.col("mean") - _quality_cut(scores, "mean", loss)).alias("weight"))
    if k is None:
        k = scored.where("weight >= 0").count()
    chance = (F.shiftrightunsigned(F.xxhash64("_doc", F.lit("draw")), 12) + 0.5) / float(1 << 52)
    drawn = scored.select("_doc", "weight", (F.col("weight") - F.log(-F.log(chance))).alias("draw"))
    return global_rank(drawn, [F.col("draw").desc(), F.col("_doc")], "_rank").where(F.col("_rank") <= k).select(F.col("_doc").alias(doc), "weight", "draw")

"""Exact Jaccard join of word n-gram sets, as classes of linked documents.

1. Count in how many documents each n-gram occurs, in a table of fixed size
   indexed by hash.  The counts only order the n-grams, rare ones first.
2. Two sets that are similar enough share some of the first n-grams of either,
   the more the larger they are, and their sizes are close.  Sets that share
   enough of them, directly or through others, form a group.  Few documents are
   in any, as long texts seldom share more than one rare n-gram by chance.
3. In each group an index lists the sets of every n-gram by size.  Sizes that
   can't reach the similarity are skipped in each list.  A set's overlaps are
   derived from those of the set before it: only the n-grams in which the two
   differ are looked up.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shingleworks.llm.hashed_counts import hashed_counts
from shingleworks.llm.tables import whole_groups, written
from shingleworks.llm.text_hashing import byte_blocks, shingles, word_hashes
from shingleworks.operators.clusters import connected_components

COUNTER_BITS = 24
MOST_PAIRED = 100


def ngram_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted hashes of each text's distinct ``size``-word n-grams, A-Z in lower case."""
    for _, borders, data in byte_blocks(texts):
        grams, starts = shingles(*word_hashes(borders, data, lower=True), size)
        for begin, end in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True):
            yield np.unique(grams[begin:end])


def _slot(grams: np.ndarray) -> np.ndarray:
    return (grams >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def document_frequencies(texts: DataFrame, size: int) -> np.ndarray:
    """Documents by n-gram slot, on a logarithmic scale: ``2 ** COUNTER_BITS`` bytes, whatever the input."""

    def count(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(1 << COUNTER_BITS, np.uint32)
        for batch in batches:
            for grams in ngram_sets(batch["_text"], size):
                np.add.at(counts, _slot(grams), 1)
        return counts

    return hashed_counts(texts.select("_text"), count, lambda n: np.round(8 * np.log2(1 + n.astype(float))).clip(0, 255).astype(np.uint8))


def _likely_among(texts: DataFrame, chosen: DataFrame) -> DataFrame:
    """The rows of ``texts`` whose ``_doc`` is in ``chosen``, and a few others whose hash is.

    Most texts then needn't be shuffled to be joined with ``chosen``.
    """
    slot = F.shiftrightunsigned(F.xxhash64("_doc"), 64 - COUNTER_BITS).alias("_slot")

    def mark(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        marks = np.zeros(1 << COUNTER_BITS, np.uint32)
        for batch in batches:
            marks[batch["_slot"].to_numpy()] = 1
        return marks

    marked = texts.sparkSession.sparkContext.broadcast(np.packbits(hashed_counts(chosen.select(slot), mark, lambda n: n > 0)))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch["_slot"].to_numpy()
            yield batch.filter(pa.array((marked.value[at >> 3] >> (7 - (at & 7)) & 1).astype(bool))).select(["_doc", "_text"])

    return texts.select("_doc", "_text", slot).mapInArrow(keep, texts.schema)


def _least_shared(n: int | Column, percent: int) -> int | Column:
    """Leading n-grams that a set of size ``n`` shares with each similar set of its size or more."""
    return 1 + (percent * n - percent * n % 5000) / 5000


def _size_class(percent: int) -> Column:
    """Sizes that may link are of the same class or of neighbouring ones; range r has the classes r - 1 and r."""
    return F.floor(F.log("n") / math.log(100 / percent) + 1e-9).cast("int") if percent < 100 else F.col("n").cast("int")


def candidate_edges(leads: DataFrame, percent: int) -> DataFrame:
    """``u, v``: edges that connect all sets whose Jaccard similarity may reach ``percent``.

    ``leads`` has the leading n-grams of each set as ``gram, name, n``, where
    ``n`` is the set's size; rows may repeat.  A node is the hash of a set's
    name and a range of sizes.  Sets are paired, and the n-grams that a pair
    shares are counted.  An n-gram of more than ``MOST_PAIRED`` sets connects
    all of them within a range, so that the rows grow with the input only.
    """
    holders = Window.partitionBy("gram")
    by_size = holders.orderBy("class")
    # All windows group by n-gram, so one shuffle serves them.
    shared = leads.repartition("gram").withColumns({"least": F.min("name").over(holders), "most": F.max("name").over(holders)}).where("least != most")
    met = shared.select("gram", "name", F.col("n").cast("long")).distinct().withColumn("class", _size_class(percent)).withColumns({
        "holders": F.count(F.lit(1)).over(holders),
        "next": F.collect_list(F.struct("name", "n", "class", F.lit(1).cast("long").alias("weight"))).over(by_size.rowsBetween(1, MOST_PAIRED - 1)),
        "first": F.min("name").over(by_size.rangeBetween(-1, 0)),
        "later_first": F.min("name").over(by_size.rangeBetween(0, 1)),
    })
    crowd = F.array(*[F.struct(F.col(name).alias("name"), "n", (F.col("class") + step).alias("class"), F.col("n").alias("weight"))
                      for step, name in enumerate(["first", "later_first"])])
    pairs = met.select("name", "n", "class", F.explode(F.when(F.col("holders") > MOST_PAIRED, crowd).otherwise(F.col("next"))).alias("other"))
    counted = pairs.where((F.col("name") != F.col("other.name")) & (100 * F.least("n", "other.n") >= percent * F.greatest("n", "other.n"))).groupBy(
        F.least("name", "other.name").alias("a"), F.greatest("name", "other.name").alias("b"), F.greatest("class", "other.class").alias("range"),
    ).agg(F.sum("other.weight").alias("shared"), F.min(F.least("n", "other.n")).alias("n"))
    return counted.where(F.col("shared") >= _least_shared(F.col("n"), percent)).select(F.xxhash64("a", "range").alias("u"), F.xxhash64("b", "range").alias("v"))


def _entries(tokens: np.ndarray, low: int, keys: np.ndarray, ends: np.ndarray, sets: np.ndarray, n: int) -> np.ndarray:
    """How often each set stands in the lists of ``tokens``, skipping the sets before ``low``."""
    begin = np.searchsorted(keys, tokens * n + low)
    sizes = ends[tokens] - begin
    at = np.arange(sizes.sum()) + np.repeat(begin - np.cumsum(sizes) + sizes, sizes)
    return np.bincount(sets[at], minlength=n)


def link_sets(found: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect the same sets as all pairs with Jaccard similarity of ``percent`` or more.

    Sets are sorted arrays without repeats.  A pair whose sets are connected
    already isn't returned again.
    """
    n = len(found)
    order = sorted(range(n), key=lambda i: len(found[i]))
    sizes = np.array([len(found[i]) for i in order])
    _, tokens, counts = np.unique(np.concatenate([found[i] for i in order]), return_inverse=True, return_counts=True)
    common = counts[tokens] > 1  # the others are in no overlap
    owner = np.repeat(np.arange(n), sizes)[common]
    tokens = tokens[common]
    keys = np.sort(tokens * n + owner)
    sets = keys % n
    ends = np.searchsorted(keys, (np.arange(tokens.max(initial=0) + 1) + 1) * n)
    own = np.split(tokens, np.searchsorted(owner, np.arange(1, n)))
    lows = np.searchsorted(sizes, -(-percent * sizes // 100))
    label, links = np.arange(n), []
    overlap = last = np.zeros(0, np.int64)
    for k in range(n):
        new = np.setdiff1d(own[k], last, assume_unique=True)
        gone = np.setdiff1d(last, own[k], assume_unique=True)
        if len(new) + len(gone) < len(own[k]):
            overlap = overlap + _entries(new, lows[k], keys, ends, sets, n) - _entries(gone, lows[k], keys, ends, sets, n)
        else:
            overlap = _entries(own[k], lows[k], keys, ends, sets, n)
        last = own[k]
        near = np.arange(lows[k], k)
        shared = overlap[near]
        near = near[100 * shared >= percent * (sizes[k] + sizes[near] - shared)]
        for other in np.unique(label[near]):
            links.append((order[near[label[near] == other][0]], order[k]))
            label[label == other] = k
    return links


def similar_documents(docs: DataFrame, doc: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80, max_ngrams: int = 1_000_000) -> DataFrame:
    """``doc, n_shingles, component_id``: one row for each document id, with its class of linked documents.

    A document's set holds its distinct ``size``-word n-grams; one with fewer
    words has its whole word sequence as the only one.  Two documents link
    when their sets' Jaccard similarity is ``percent`` or more.  The class id
    is the smallest document id that links reach.  Texts that are null, empty
    or blank have an empty set and link with nothing.  Rows that share an id
    count as one document that has all their links.  Rows without an id link
    with nothing.  Groups with more than ``max_ngrams`` n-grams are compared in
    pairs of parts of about that size, which bounds a task's memory and leaves
    the result as it is.
    """
    texts = docs.select(F.col(doc).alias("_doc"), F.col(text).alias("_text"))
    id_type = texts.schema["_doc"].dataType.simpleString()

    def summary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(len(s), hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None) for s in ngram_sets(batch["_text"], size)]
            yield pa.RecordBatch.from_arrays(
                [batch["_doc"], pa.array([n for n, _ in found], pa.int64()), pa.array([h for _, h in found], pa.binary())], ["_doc", "n_shingles", "set"])

    documents = written(texts.mapInArrow(summary, f"_doc {id_type}, n_shingles long, set binary"), "ngram-sets")
    frequencies = texts.sparkSession.sparkContext.broadcast(document_frequencies(texts, size))

    def leading(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The n-grams of which similar sets share some, with the first half of the set's digest; copies in a task count once."""
        rank, seen = frequencies.value, set()
        for batch in batches:
            first, owner, sizes = [], [], []
            for s in ngram_sets(batch["_text"], size):
                name = int.from_bytes(hashlib.blake2b(s.tobytes(), digest_size=16).digest()[:8], "big", signed=True)
                if len(s) and name not in seen:
                    seen.add(name)
                    take = len(s) + (-percent * len(s) // 100) + int(_least_shared(len(s), percent))
                    first.append(s[np.lexsort((s, rank[_slot(s)]))[:take]])
                    owner.append(np.full(len(first[-1]), name))
                    sizes.append(np.full(len(first[-1]), len(s), np.int32))
            if first:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(first).view(np.int64)), pa.array(np.concatenate(owner)), pa.array(np.concatenate(sizes))], ["gram", "name", "n"])

    groups = connected_components(candidate_edges(texts.mapInArrow(leading, "gram long, name long, n int"), percent))

    sets = documents.where("set is not null").groupBy("set").agg(F.min("_doc").alias("_doc"), F.max("n_shingles").alias("n"))
    name = F.conv(F.substring(F.hex("set"), 1, 16), 16, -10).cast("long")
    ranges = F.explode(F.array(_size_class(percent), _size_class(percent) + 1)).alias("range")
    nodes = sets.select("_doc", "n", name.alias("name"), ranges).withColumn("node", F.xxhash64("name", "range"))
    grouped = written(nodes.join(groups, "node").select("_doc", "component", "n"), "set-groups")
    parts = grouped.groupBy("component").agg(F.ceil(F.sum("n") / max_ngrams).cast("int").alias("parts"))
    mine = F.expr("pmod(hash(_doc), parts)")
    dealt = grouped.join(parts, "component").select(
        F.col("_doc").alias("_id"), "component",
        F.explode(F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda p: F.struct(F.least(p, mine).alias("a"), F.greatest(p, mine).alias("b")))).alias("pair"))
    held = _likely_among(texts, grouped).join(dealt, F.col("_doc") == F.col("_id")).select("component", "pair.a", "pair.b", "_doc", "_text")
    keys = ["component", "a", "b"]

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, keys, 1):
            of = np.stack([table[c].to_numpy() for c in keys])
            borders = [0, *(np.flatnonzero((of[:, 1:] != of[:, :-1]).any(axis=0)) + 1).tolist(), table.num_rows]
            links = [(b + i, b + j) for b, e in zip(borders[:-1], borders[1:], strict=True)
                     for i, j in link_sets(list(ngram_sets(table["_text"].slice(b, e - b), size)), percent)]
            ids = table["_doc"].combine_chunks()
            yield pa.RecordBatch.from_arrays([ids.take(pa.array([x[i] for x in links], pa.int64())) for i in (0, 1)], ["u", "v"])

    links = held.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(link, f"u {id_type}, v {id_type}")
    classes = connected_components(links)
    member = documents.where("set is not null").join(sets.withColumnRenamed("_doc", "first"), "set").join(
        classes, F.col("first") == F.col("node"), "left").select("_doc", F.coalesce("component", "first").alias("component_id"))
    linked = member.where("component_id != _doc").groupBy("_doc").agg(F.min("component_id").alias("component_id"))
    counted = documents.groupBy("_doc").agg(F.max("n_shingles").alias("n_shingles"))
    return counted.join(linked, "_doc", "left").select(
        F.col("_doc").alias(doc), "n_shingles", F.coalesce("component_id", "_doc").alias("component_id"))

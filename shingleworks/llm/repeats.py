"""Find and remove long byte strings that occur more than once in a collection.

The unit is the window: ``length`` bytes that start at some position.  A
window is a repeat when the same bytes start at another position too.

1. Each window is filed under its anchor, the half-length string inside it
   with the smallest hash.  Equal windows have equal anchors.  Neighbouring
   windows with the same anchor form one region, so a text of n bytes gives
   about ``4 * n / length`` regions, not n windows.
2. Only anchors found at two positions or more matter.  Regions that are equal
   as a whole repeat as a whole; one row stands for all of them.
3. Where regions with the same anchor differ, their suffixes are sorted.  In
   suffix order the previous smaller position of a suffix is its nearest
   earlier match; when they share ``length`` bytes, the suffix is a later copy.
4. An anchor with very many different regions is dealt out over several suffix
   arrays.  The first window of each kind in each array is then compared by its
   hash with those of the other arrays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shingleworks.llm.tables import whole_groups, written
from shingleworks.llm.text_hashing import ByteHasher, byte_blocks

SUFFIX_BLOCK_BYTES = 1 << 20


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` neighbouring values."""
    out, done = values, 1
    while done < width:
        step = min(done, width - done)
        out, done = np.minimum(out[:-step], out[step:]), done + step
    return out


def find_regions(borders: np.ndarray, data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """``anchor, content hash, text number, start, windows`` of the regions of a block of texts."""
    half = length // 2
    if len(data) < length:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.int32, np.int32))
    hasher = ByteHasher(data)
    grams = hasher.windows(half)
    lowest = sliding_minimum(grams, length - half + 1)
    ends = np.repeat(borders[1:], np.diff(borders))
    at = np.flatnonzero(np.arange(length, len(data) + 1) <= ends[: len(lowest)])
    anchor = lowest[at]
    new = np.ones(len(at), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (at[1:] != at[:-1] + 1) | (grams[at[:-1]] == anchor[:-1])
    first = np.flatnonzero(new)
    windows = np.diff(np.append(first, len(at)))
    start = at[first]
    content = hasher.ranges(start, start + windows + length - 1)
    text = np.searchsorted(borders, start, "right") - 1
    return (anchor[first].view(np.int64), content.view(np.int64), text,
            (start - borders[text]).astype(np.int32), windows.astype(np.int32))


def later_copies(text: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Whether the ``length`` bytes at each start also begin at an earlier and at a later start.

    Ranks of 8-byte strings are doubled up to ``length``.  Sorting the starts
    by rank, then by position, gives their suffix order up to that length.
    """
    padded = np.concatenate([text, np.zeros(length + 8, np.uint8)]).astype(np.uint64)
    width = min(8, length)
    rank = np.zeros(len(text) + length, np.uint64)
    for i in range(width):
        rank = rank * np.uint64(256) + padded[i : i + len(rank)]
    rank = np.unique(rank, return_inverse=True)[1].astype(np.uint64)
    while width < length:
        step = min(width, length - width)
        pair = rank[:-step] * np.uint64(len(rank)) + rank[step:]
        rank, width = np.unique(pair, return_inverse=True)[1].astype(np.uint64), width + step
    order = np.lexsort((starts, rank[starts]))
    ranks = rank[starts][order]
    shared = ranks[1:] == ranks[:-1]
    earlier, later = np.zeros(len(starts), bool), np.zeros(len(starts), bool)
    earlier[order[1:]] = shared
    later[order[:-1]] = shared
    return earlier, later


def _runs(flags: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of each run of set flags with one owner."""
    at = np.flatnonzero(flags)
    cut = np.ones(len(at) + 1, bool)
    cut[1:-1] = (at[1:] != at[:-1] + 1) | (owner[at[1:]] != owner[at[:-1]])
    return at[cut[:-1]], at[cut[1:]]


def repeated_spans(docs: DataFrame, doc: Column, text: Column, length: int, keep_first: bool, max_regions: int) -> DataFrame:
    """``_doc, _twin, spans``: byte ranges of each text that ``remove_repeats`` takes out."""
    texts = docs.select(doc.alias("_doc"), F.hash(text).alias("_twin"), text.alias("_text")).where(F.octet_length("_text") >= length)
    id_type = texts.schema["_doc"].dataType.simpleString()

    def regions_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, borders, data in byte_blocks(batch["_text"]):
                anchor, content, nth, start, windows = find_regions(borders, data, length)
                if len(anchor):
                    rows = pa.array(nth + row)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(anchor), pa.array(content), batch["_doc"].take(rows), batch["_twin"].take(rows), pa.array(start), pa.array(windows)],
                        ["anchor", "content", "_doc", "_twin", "start", "windows"])

    regions = texts.mapInArrow(regions_of, f"anchor long, content long, _doc {id_type}, _twin int, start int, windows int")
    place = F.xxhash64("_doc", "_twin", "start")
    anchors = written(
        regions.groupBy("anchor")
        .agg(F.min(place).alias("a"), F.max(place).alias("b"), (F.min("content") != F.max("content")).alias("mixed"))
        .where("a != b").select("anchor", "mixed"),
        "shared-anchors")
    shared = written(regions.join(anchors, "anchor"), "shared-regions")

    position = F.struct("_doc", "_twin", "start")
    kinds = written(
        shared.groupBy("anchor", "content", "mixed", "windows").agg(F.min(position).alias("first"), F.max(position).alias("last"), F.count(F.lit(1)).alias("rows")),
        "region-kinds")
    copied = kinds.where("first != last").select("anchor", "content", "first", "rows")
    # At most 1000 kinds can each have more than a thousandth of all regions. They are looked up where
    # their regions lie; only the others are dealt out by kind.
    many = F.col("rows") > shared.count() // 1000
    frequent = F.broadcast(copied.where(many))
    kind = ["anchor", "content"]
    copies = shared.join(frequent, kind).unionByName(shared.join(frequent.select(kind), kind, "left_anti").join(copied.where(~many), kind))
    if keep_first:
        copies = copies.where(position != F.col("first"))
    end = F.col("start") + F.col("windows") + F.lit(length - 1)
    spans = copies.select("_doc", "_twin", F.col("start").alias("begin"), end.alias("end"))

    mixed = kinds.where("mixed")
    dealt = mixed.groupBy("anchor").agg(F.ceil(F.count(F.lit(1)) / max_regions).cast("int").alias("arrays"))
    asked = mixed.join(dealt, "anchor").select("first.*", "anchor", "content", "windows", "arrays", F.expr("pmod(hash(content), arrays)").alias("part"))
    cut = asked.join(texts, (asked["_doc"].eqNullSafe(texts["_doc"])) & (asked["_twin"] == texts["_twin"])).select(
        asked["_doc"], asked["_twin"], "start", "anchor", "content", "windows", "arrays", "part",
        F.expr(f"substring(cast(_text as binary), start + 1, windows + {length - 1})").alias("bytes"))

    def matches_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["anchor", "part"], SUFFIX_BLOCK_BYTES // length):
            content = table["content"].to_numpy()
            table = table.filter(pa.array(np.append(True, content[1:] != content[:-1])))  # a document stored twice
            in_text_order = [(c, "ascending") for c in ("anchor", "_doc", "_twin", "start")]
            table = table.take(pc.sort_indices(table, in_text_order, null_placement="at_start"))
            windows = table["windows"].to_numpy()
            sizes = windows + length - 1
            data = np.frombuffer(b"".join(table["bytes"].to_pylist()), np.uint8)
            owner = np.repeat(np.arange(len(windows)), windows)
            within = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
            starts = np.repeat(np.cumsum(sizes) - sizes, windows) + within
            earlier, later = later_copies(data, starts, length)
            begin, last = _runs(earlier if keep_first else earlier | later, owner)
            # of anchors with several arrays: the first window of each kind, to be compared with the other arrays'
            alone = np.flatnonzero(~earlier & (table["arrays"].to_numpy()[owner] > 1))
            names = ByteHasher(data).ranges(starts[alone], starts[alone] + length).view(np.int64) if len(alone) else np.zeros(0, np.int64)
            who = pa.array(np.concatenate([owner[begin], owner[alone]]))
            shift = table["start"].to_numpy()[who.to_numpy()]
            from_, to = np.concatenate([within[begin], within[alone]]), np.concatenate([within[last], within[alone]])
            if len(who):
                yield pa.RecordBatch.from_arrays(
                    [table["_doc"].combine_chunks().take(who), table["_twin"].combine_chunks().take(who),
                     pa.array((shift + from_).astype(np.int32)), pa.array((shift + to + length).astype(np.int32)),
                     pa.array(np.concatenate([np.zeros(len(begin), np.int64), names]), mask=np.arange(len(who)) < len(begin))],
                    ["_doc", "_twin", "begin", "end", "name"])

    order = ["anchor", "part", "_doc", "_twin", "start", "content"]
    found = written(
        cut.repartition("anchor", "part").sortWithinPartitions(*order)
        .mapInArrow(matches_of, f"_doc {id_type}, _twin int, begin int, end int, name long"),
        "suffix-matches")
    open_windows = found.where("name is not null")
    at = F.struct("_doc", "_twin", "begin")
    names = open_windows.groupBy("name").agg(F.min(at).alias("first"), F.max(at).alias("last")).where("first != last")
    across = open_windows.join(names, "name")
    if keep_first:
        across = across.where(at != F.col("first"))
    columns = ["_doc", "_twin", "begin", "end"]
    spans = spans.unionByName(found.where("name is null").select(columns)).unionByName(across.select(columns))
    return spans.groupBy("_doc", "_twin").agg(F.collect_list(F.struct("begin", "end")).alias("spans"))


def _cut_out(texts: pa.Array, spans: pa.Array, characters: bool) -> pa.Array:
    kept, removed, counts = [], [], []
    for text, ranges in zip(texts, spans, strict=True):
        data, rest, at, n = memoryview(text.as_buffer()) if text.is_valid else b"", [], 0, 0
        if ranges.is_valid:
            begin, end = (ranges.values.field(i).to_numpy() for i in (0, 1))
            order = np.argsort(begin, kind="stable")
            begin, reach = begin[order], np.maximum.accumulate(end[order])
            new = np.flatnonzero(np.append(True, begin[1:] > reach[:-1]))
            for b, e in zip(begin[new].tolist(), reach[np.append(new[1:], len(begin)) - 1].tolist(), strict=True):
                if characters:
                    while data[b] & 0xC0 == 0x80:
                        b += 1
                    while e < len(data) and data[e] & 0xC0 == 0x80:
                        e -= 1
                rest.append(data[at:b])
                at, n = e, n + 1
        rest.append(data[at:])
        kept.append(b"".join(rest))
        removed.append(len(data) - len(kept[-1]))
        counts.append(n)
    return pa.StructArray.from_arrays(
        [pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(counts, pa.int64())], ["kept", "n_removed", "n_spans"])


def remove_repeats(docs: DataFrame, doc: str = "doc_id", text: str = "text", length: int = 200, keep_first: bool = True, characters: bool = False, max_regions: int = 1024) -> DataFrame:
    """Take every ``length``-byte string that occurs more than once out of the texts.

    With ``keep_first`` the copy with the smallest document id and position
    stays; else all copies go.  Strings are judged on the input, may overlap
    and may repeat inside one text; none crosses a text's border.  With
    ``characters``, a UTF-8 character that is cut by a span's end stays whole.

    Returns ``row`` (the input row, whatever its columns are called) and
    ``cut``: the bytes ``kept``, ``n_removed`` bytes and ``n_spans`` places.  A
    null text counts as empty.  Texts shorter than ``length`` stay as they are.
    Rows with the same id and text are one document: they get the same result
    and are not copies of each other.  ``max_regions`` bounds the rows that one
    suffix array takes of an anchor; it doesn't change the result.
    """
    spans = repeated_spans(docs, F.col(doc), F.col(text), length, keep_first, max_regions)
    rows = docs.select(F.struct("*").alias("row"))
    same = rows["row"][doc].eqNullSafe(spans["_doc"]) & (F.hash(rows["row"][text]) == spans["_twin"])

    def cut(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        return _cut_out(texts, ranges, characters)

    cut_out = F.arrow_udf(cut, "struct<kept: binary, n_removed: bigint, n_spans: bigint>")
    return rows.join(spans, same, "left").select("row", cut_out(rows["row"][text].cast("binary"), "spans").alias("cut"))

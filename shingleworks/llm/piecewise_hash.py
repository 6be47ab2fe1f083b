"""Context-triggered piecewise hashes: fingerprints that stay alike when texts are alike.

A text is cut wherever the hash of the last seven bytes hits a fixed value, so
an edit moves only the cuts next to it.  Each chunk becomes one character.
The chance of a cut, one in ``block`` bytes, follows the text's length; a
second signature with twice the block makes texts of up to twice the length
comparable.  Texts that would still have too many chunks get larger blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shingleworks.llm.tables import written
from shingleworks.llm.text_hashing import ByteHasher, byte_blocks

CONTEXT = 7
SMALLEST_BLOCK = 3
CHUNKS = 64
MOST_CUTS = 4 * CHUNKS
LETTERS = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)


def fingerprints(texts: pa.Array) -> list[str]:
    """``block:signature:signature with twice the block`` of each whole text."""
    out = []
    for _, borders, data in byte_blocks(texts):
        sizes = np.diff(borders)
        doubled = np.ceil(np.log2(np.maximum(1, sizes / (CHUNKS * SMALLEST_BLOCK)))).astype(np.uint64)
        blocks = np.uint64(SMALLEST_BLOCK) << doubled
        hasher = ByteHasher(data)
        context = hasher.windows(CONTEXT) if len(data) >= CONTEXT else np.zeros(0, np.uint64)
        text = np.repeat(np.arange(len(sizes)), sizes)
        within = text[: len(context)] == text[CONTEXT - 1 :]
        while True:
            block = blocks[text[: len(context)]]
            last = np.flatnonzero((context % block == block - np.uint64(1)) & within)
            # a text that repeats a few words may be cut at each of them
            many = (np.bincount(text[last], minlength=len(sizes)) > MOST_CUTS) & (blocks < sizes)
            if not many.any():
                break
            blocks[many] *= np.uint64(2)
        coarse = last[context[last] % (2 * block[last]) == 2 * block[last] - np.uint64(1)]
        signatures = []
        for cuts in (last, coarse):
            # chunks end behind each context and at each text's end
            ends = np.unique(np.concatenate([cuts + CONTEXT, borders[1:][sizes > 0]]))
            begins = np.concatenate([[0], ends[:-1]]).astype(np.int64)[: len(ends)]
            letters = LETTERS[hasher.ranges(begins, ends) & np.uint64(63)].tobytes().decode()
            at = np.searchsorted(ends, borders, "right").tolist()
            signatures.append([letters[a:b] for a, b in zip(at[:-1], at[1:], strict=True)])
        out += [f"{b}:{s}:{t}" for b, s, t in zip(blocks.tolist(), *signatures, strict=True)]
    return out


def common_letters(a: str, b: str) -> int:
    """Length of the longest common subsequence, one machine word operation for many cells."""
    places: dict[str, int] = {}
    for i, letter in enumerate(a):
        places[letter] = places.get(letter, 0) | 1 << i
    rest = everything = (1 << len(a)) - 1
    for letter in b:
        hit = rest & places.get(letter, 0)
        rest = (rest + hit | rest - hit) & everything
    return len(a) - rest.bit_count()


def signature_likeness(a: str, b: str) -> float:
    """1 less the share of letters to insert or delete; 0 without a common run of letters.

    The run, of up to seven letters, keeps unrelated texts from being alike by chance.
    """
    if a == b:
        return 1.0
    run = min(7, max(1, min(len(a), len(b)) // 3))
    if not {a[i : i + run] for i in range(len(a) - run + 1)} & {b[i : i + run] for i in range(len(b) - run + 1)}:
        return 0.0
    return 2 * common_letters(a, b) / (len(a) + len(b))


def likeness(a: str, b: str) -> float:
    """How alike two texts are by their fingerprints, from 0 to 1; 0 when their blocks are too different."""
    if a == b:
        return 1.0
    (m, fine_a, coarse_a), (n, fine_b, coarse_b) = a.split(":"), b.split(":")
    if m == n:
        return max(signature_likeness(fine_a, fine_b), signature_likeness(coarse_a, coarse_b))
    if int(m) == 2 * int(n):
        return signature_likeness(fine_a, coarse_b)
    return signature_likeness(coarse_a, fine_b) if 2 * int(m) == int(n) else 0.0


def half_replaced(text: str, other: str) -> str:
    """``text`` with its last half replaced by as many of the first characters of ``other``."""
    half = len(text) // 2
    return text[: len(text) - half] + other[:half]


def fingerprint_edits(docs: DataFrame, doc: str = "doc_id", text: str = "text", partitions: int | None = None) -> DataFrame:
    """Fingerprint each text, and show how the fingerprint follows a large edit.

    The edited text has its last half replaced from the next document by id;
    the last document's next is the first.  Returns ``doc, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next``:
    the last two are the likeness to the edited text and to the next one.
    Null texts are empty and null ids come first.  Rows with equal ids follow
    each other by a hash of their text.  Texts are moved once, sorted by id;
    only the first and the last text of each partition are joined again.
    """
    rows = docs.select(F.col(doc).alias("_doc"), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    id_type = rows.schema["_doc"].dataType.simpleString()
    order = ["_doc", F.xxhash64("_text")]
    parts = [partitions] if partitions else []
    results = ["n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def compared(ids: pa.Array, texts: list[str], following: list[str], prints: list[str]) -> list[pa.Array]:
        """``prints`` has the fingerprints of all texts and of the last one's next."""
        edited = [half_replaced(a, b) for a, b in zip(texts, following, strict=True)]
        changed = fingerprints(pa.array(edited, pa.large_string()))
        return [ids, pa.array(map(len, texts), pa.int64()), pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
                pa.array(prints[: len(texts)], pa.string()), pa.array(changed, pa.string()),
                pa.array(map(likeness, prints, changed), pa.float64()), pa.array(map(likeness, prints[: len(texts)], prints[1:]), pa.float64())]

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_id, held, held_print, first = None, None, None, None
        for batch in batches:
            for begin in range(0, batch.num_rows, 1000):
                part = batch.slice(begin, 1000)
                texts, prints = part["_text"].to_pylist(), fingerprints(part["_text"])
                ids = part["_doc"]
                if held is None:
                    first = texts[0]
                else:
                    texts, prints, ids = [held, *texts], [held_print, *prints], pa.concat_arrays([held_id, ids])
                n = len(texts) - 1
                done = compared(ids[:n], texts[:n], texts[1:], prints)
                yield pa.RecordBatch.from_arrays([*done, *[pa.nulls(n, t) for t in (pa.int32(), pa.string(), pa.string())]], ["_doc", *results, "part", "first", "last"])
                held_id, held, held_print = ids[n:], texts[n], prints[n]
        if held is not None:
            none = [pa.nulls(1, t) for t in (pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64())]
            edge = [pa.array([TaskContext.get().partitionId()], pa.int32()), pa.array([first]), pa.array([held])]
            yield pa.RecordBatch.from_arrays([held_id, *none, *edge], ["_doc", *results, "part", "first", "last"])

    shape = f"_doc {id_type}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    table = written(rows.repartitionByRange(*parts, *order).sortWithinPartitions(*order).mapInArrow(follow, f"{shape}, part int, first string, last string"), "fingerprints")

    edges = table.where("part is not null")
    numbers = edges.select("part")
    by_part = Window.orderBy("part")
    after = numbers.select("part", F.coalesce(F.lead("part").over(by_part), F.min("part").over(Window.partitionBy())).alias("next"))
    heads = edges.select(F.col("part").alias("next"), F.col("first").alias("following"))
    borders = edges.select("_doc", "part", "last").join(after, "part").join(heads, "next").select("_doc", "last", "following")

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                pair = [row["last"][0].as_py(), row["following"][0].as_py()]
                yield pa.RecordBatch.from_arrays(compared(row["_doc"], pair[:1], pair[1:], fingerprints(pa.array(pair))), ["_doc", *results])

    inner = table.where("part is null").select("_doc", *results)
    return inner.unionByName(borders.mapInArrow(finish, shape)).withColumnRenamed("_doc", doc)

"""Token ids and counts of texts, with each distinct pre-token encoded once.

Texts are cut where white space begins, which no token of the supported
vocabularies crosses.

To count, a block of texts lists its distinct pieces and how often each text
has them.  The lists are dealt out by a hash of the piece, so that equal pieces
of all blocks meet in one task, which counts their tokens once.  Back come only
sums for each text, never ids.

Where the ids themselves are asked for, a worker keeps those of each distinct
piece.  Tables of known pieces are emptied when full, which bounds their memory
and changes no result.
"""

from __future__ import annotations

import re
import struct
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

KEPT_PIECES = 300_000
BLOCK_CHARACTERS = 8_000_000
# the characters with Unicode's White_Space property
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WORDS = re.compile(f"[^{SPACE}]+")
CONTROLS = re.compile("[\x1c-\x1f]")
SPACED_WORDS = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")


def byte_letters() -> list[str]:
    """The letter that stands for each byte in byte-level vocabularies: itself if it can be seen, else one from U+0100 on."""
    seen = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    unseen = iter(range(0x100, 0x200))
    return [chr(b if b in seen else next(unseen)) for b in range(256)]


BYTE_LETTERS = byte_letters()
LATIN = "".join(c for c in map(chr, range(0x180)) if c.isalpha())


class Pieces(dict):
    """What ``value`` makes of the token ids of a piece of text, worked out at its first use."""

    def __init__(self, tokenizer: Tokenizer, value: Callable[[list[int]], object]):
        self.tokenizer, self.value = tokenizer, value
        self.special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        # words of these letters are one pre-token, and need no more than lower case and a letter for each byte
        self.plain = {c for c in LATIN if self._parts(c) == [self._latin(c)]}

    def _parts(self, text: str) -> list[str]:
        """The pre-tokens of a text, in the letters of the vocabulary."""
        t = self.tokenizer
        return [part for part, _ in t.pre_tokenizer.pre_tokenize_str(t.normalizer.normalize_str(text) if t.normalizer else text)]

    @staticmethod
    def _latin(word: str) -> str:
        lower = word.lower()
        return lower if lower.isascii() else "".join([BYTE_LETTERS[b] for b in lower.encode()])

    def __missing__(self, piece: str) -> object:
        if len(self) >= KEPT_PIECES:
            self.clear()
        # a mark behind a word is a pre-token of its own
        known = piece[-1] in ".,;:!?" and piece[:-1].isalpha()
        self[piece] = value = self[piece[:-1]] + self[piece[-1]] if known else self.value(self.ids(piece))
        return value

    def ids(self, piece: str) -> list[int]:
        t = self.tokenizer
        if any(s in piece for s in self.special):
            return t.encode(piece, add_special_tokens=False).ids
        parts = [self._latin(piece)] if self.plain.issuperset(piece) else self._parts(piece)
        return [token.id for part in parts for token in t.model.tokenize(part)]


def _as_bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _words(text: str) -> list[str]:
    """Runs of other characters than white space; ``split`` also splits at four control characters."""
    return WORDS.findall(text) if CONTROLS.search(text) else text.split()


@lru_cache(maxsize=4)
def _pieces(definition: str, value: Callable[[list[int]], object]) -> Pieces:
    return Pieces(Tokenizer.from_str(definition), value)


def _packed(numbers: np.ndarray) -> bytes:
    return zlib.compress(numbers.astype(np.int64).tobytes(), 1)


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(data), np.int64)


def piece_frequencies(texts: list[str], parts: int) -> Iterator[tuple[int, list[str], np.ndarray, np.ndarray, np.ndarray]]:
    """``part, pieces, texts of each piece, text numbers, frequencies`` for each part of the distinct pieces."""
    found = [SPACED_WORDS.findall(t) for t in texts]
    coded = pa.array([piece for pieces in found for piece in pieces], pa.large_string()).dictionary_encode()
    pieces = coded.dictionary.to_pylist()
    part = np.array([zlib.crc32(p.encode()) % parts for p in pieces], np.int64)
    order = np.argsort(part, kind="stable")  # the pieces of a part stand together
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    owner = np.repeat(np.arange(len(texts)), [len(p) for p in found])
    pairs, times = np.unique(place[coded.indices.to_numpy()] * len(texts) + owner, return_counts=True)
    piece, text = np.divmod(pairs, max(1, len(texts)))
    spread = np.bincount(piece, minlength=len(pieces))
    borders = np.searchsorted(part[order], np.arange(parts + 1))
    pair_borders = np.searchsorted(piece, borders)
    for i in np.flatnonzero(np.diff(borders)).tolist():
        own, pair = slice(borders[i], borders[i + 1]), slice(pair_borders[i], pair_borders[i + 1])
        yield i, [pieces[k] for k in order[own].tolist()], spread[own], text[pair], times[pair]


def count_tokens(docs: DataFrame, tokenizer: str, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc, n_bytes, n_tokens`` of each row's whole text.

    ``tokenizer`` is the path of a byte-level BPE file of the ``tokenizers``
    library, on the driver.  Special strings in a text count as that library
    counts them by default; no special tokens are added.  Null counts as empty.
    """
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(Path(tokenizer).read_text())
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(doc).alias("_doc"), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    id_type = rows.schema["_doc"].dataType.simpleString()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[str]]]:
        ids, texts, size = [], [], 0
        for batch in batches:
            begin = 0
            for i, t in enumerate(batch["_text"]):
                texts.append(t.as_py())
                size += len(texts[-1])
                if size >= BLOCK_CHARACTERS:
                    yield pa.concat_arrays([*ids, batch["_doc"].slice(begin, i + 1 - begin)]), texts
                    ids, texts, size, begin = [], [], 0, i + 1
            ids.append(batch["_doc"].slice(begin))
        if texts:
            yield pa.concat_arrays(ids), texts

    names = ["part", "block", "pieces", "spread", "texts", "times", "ids", "n_bytes"]

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each part of a block's pieces, and one with the ids of its texts."""
        for number, (ids, texts) in enumerate(blocks(batches)):
            block = TaskContext.get().partitionId() << 32 | number
            of_ids, of_sizes = pa.list_(ids.type), pa.list_(pa.int64())
            n_bytes = pa.array([[len(t.encode()) for t in texts]], of_sizes)
            none = [pa.nulls(1, t) for t in (pa.list_(pa.string()), pa.binary(), pa.binary(), pa.binary())]
            yield pa.RecordBatch.from_arrays([pa.array([number % parts], pa.int32()), pa.array([block]), *none, pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids).cast(of_ids), n_bytes], names)
            for part, pieces, *numbers in piece_frequencies(texts, parts):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part], pa.int32()), pa.array([block]), pa.array([pieces], pa.list_(pa.string())),
                     *[pa.array([_packed(n)], pa.binary()) for n in numbers], pa.nulls(1, of_ids), pa.nulls(1, of_sizes)], names)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = _pieces(definition.value, len)
        for batch in batches:
            counted = []
            for pieces, *numbers in zip(*(batch[c] for c in names[2:6]), strict=True):
                if pieces.is_valid:
                    spread, texts, times = (_unpacked(n.as_py()) for n in numbers)
                    tokens = np.repeat(np.array([lengths[p] for p in pieces.as_py()], np.int64), spread) * times
                    counted.append(_packed(np.bincount(texts, tokens)))
                else:
                    counted.append(None)
            yield pa.RecordBatch.from_arrays([batch["block"], pa.array(counted, pa.binary()), batch["ids"], batch["n_bytes"]], ["block", "sums", "ids", "n_bytes"])

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                ids, n_bytes = batch["ids"][i].values, batch["n_bytes"][i].values
                total = np.zeros(len(ids), np.int64)
                for part in map(_unpacked, batch["sums"][i].as_py()):
                    total[: len(part)] += part
                yield pa.RecordBatch.from_arrays([ids, n_bytes, pa.array(total)], [doc, "n_bytes", "n_tokens"])

    listed = f"ids array<{id_type}>, n_bytes array<long>"
    dealt = rows.mapInArrow(frequencies, f"part int, block long, pieces array<string>, spread binary, texts binary, times binary, {listed}").repartition("part")
    by_block = dealt.mapInArrow(sums, f"block long, sums binary, {listed}").groupBy("block").agg(
        F.collect_list("sums").alias("sums"), F.first("ids", ignorenulls=True).alias("ids"), F.first("n_bytes", ignorenulls=True).alias("n_bytes"))
    return by_block.select("sums", "ids", "n_bytes").mapInArrow(totals, f"`{doc}` {id_type}, n_bytes long, n_tokens long")


def token_pieces(docs: DataFrame, tokenizer: str, longest: int, end_id: int, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc, piece, start, length, ids``: each text's token ids and ``end_id``, cut after every ``longest`` ids.

    ``ids`` holds little-endian unsigned 32-bit numbers.  ``tokenizer`` is the
    path of a BPE file that drops white space, on the driver.  A null text
    has no ids but the last.
    """
    definition = docs.sparkSession.sparkContext.broadcast(Path(tokenizer).read_text())
    rows = docs.select(F.col(doc).alias("_doc"), F.coalesce(F.col(text), F.lit("")).alias("_text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, last = _pieces(definition.value, _as_bytes), _as_bytes([end_id])
        for batch in batches:
            for begin in range(0, batch.num_rows, 500):
                part = batch.slice(begin, 500)
                out = []
                for row, t in enumerate(part["_text"]):
                    ids = b"".join(map(known.__getitem__, _words(t.as_py()))) + last
                    out += [(row, i, at // 4, ids[at : at + 4 * longest]) for i, at in enumerate(range(0, len(ids), 4 * longest))]
                row, piece, start, ids = zip(*out, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [part["_doc"].take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                     pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary())], [doc, "piece", "start", "length", "ids"])

    id_type = rows.schema["_doc"].dataType.simpleString()
    return rows.mapInArrow(cut, f"`{doc}` {id_type}, piece int, start long, length long, ids binary")

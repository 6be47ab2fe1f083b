"""Align the tokens of two tokenizers on the bytes of each text.

The tokens of both, sorted by where they start, fall into groups: a new one
begins where a token starts at or beyond the end of all tokens before it.
Tokens of one group are linked, each of the first tokenizer with each of the
second.  How many texts link a pair of ids tells which ids correspond.

A block of texts lists its distinct pairs once, and Spark counts, joins and
ranks these.  The counts then go back to the blocks, which hold for each text
only the numbers of its pairs.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from sentencepiece import SentencePieceProcessor

from shingleworks.llm.tables import whole_groups, written
from shingleworks.llm.tokens import BYTE_LETTERS, SPACE

BLOCK_BYTES = 4_000_000
SECOND = 1 << 32  # ids of the second tokenizer are below it
# how byte-level vocabularies cut a text into words
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s++$|\s+(?!\S)|\s+"
# Very long white space exhausts the pattern's stack, unless the text is cut where the last word of it begins.
LONG_SPACE = re.compile(f"[{SPACE}]{{1000}}")
BEFORE_WORD = re.compile(f"(?<=[{SPACE}]{{1000}})(?=[{SPACE}][^{SPACE}])")


class _Vocabulary:
    """The bytes of each token, and their number."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.lengths = np.array([len(t) for t in tokens], np.int64)


@lru_cache(maxsize=2)
def _byte_level(definition: str) -> tuple[tiktoken.Encoding, _Vocabulary]:
    model = json.loads(definition)["model"]
    letters = {letter: byte for byte, letter in enumerate(BYTE_LETTERS)}
    tokens = {bytes(map(letters.__getitem__, t)): i for t, i in model["vocab"].items() if all(c in letters for c in t)}
    ranked = [tokens.get(bytes(map(letters.__getitem__, "".join(m if isinstance(m, list) else m.split(" "))))) for m in model["merges"]]
    if None in ranked or ranked != sorted(ranked):
        raise ValueError("the ids of a byte-level vocabulary must be in the order of its merges")
    by_id = dict(sorted((i, t) for t, i in tokens.items()))
    coder = tiktoken.Encoding("aligned", pat_str=WORDS, mergeable_ranks=tokens, special_tokens={})
    return coder, _Vocabulary([by_id.get(i, b"") for i in range(max(by_id) + 1)])


@lru_cache(maxsize=2)
def _pieces(model: bytes) -> tuple[SentencePieceProcessor, _Vocabulary]:
    coder = SentencePieceProcessor(model_proto=model)
    tokens = [bytes([int(p[3:5], 16)]) if coder.is_byte(i) else p.replace("▁", " ").encode()
              for i, p in enumerate(map(coder.id_to_piece, range(coder.get_piece_size())))]
    return coder, _Vocabulary(tokens)


def encode(text: str, coder: tiktoken.Encoding) -> list[int]:
    if not LONG_SPACE.search(text):
        return coder.encode_ordinary(text)
    return [i for part in BEFORE_WORD.split(text) for i in coder.encode_ordinary(part)]


def group_numbers(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of each token, from the lengths of both tokenizers' tokens over the same bytes."""
    ends = np.concatenate([np.cumsum(first), np.cumsum(second)])
    starts = ends - np.concatenate([first, second])
    order = np.lexsort((ends, starts))
    reach = np.maximum.accumulate(ends[order])
    fresh = np.ones(len(order), bool)
    fresh[1:] = starts[order][1:] >= reach[:-1]
    groups = np.empty(len(order), np.int64)
    groups[order] = np.cumsum(fresh) - 1
    return groups[: len(first)], groups[len(first) :]


def linked_pairs(first: np.ndarray, second: np.ndarray, a_groups: np.ndarray, b_groups: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``group, pair, links``: the distinct id pairs that each group links, and how often."""
    a, a_times = np.unique(a_groups * SECOND + first, return_counts=True)
    b, b_times = np.unique(b_groups * SECOND + second, return_counts=True)
    a_group, b_group = a // SECOND, b // SECOND
    begin, end = np.searchsorted(b_group, a_group), np.searchsorted(b_group, a_group, "right")
    made = end - begin
    from_a = np.repeat(np.arange(len(a)), made)
    from_b = np.arange(made.sum()) + np.repeat(begin - np.cumsum(made) + made, made)
    return a_group[from_a], (a[from_a] % SECOND) * SECOND + b[from_b] % SECOND, a_times[from_a] * b_times[from_b]


@lru_cache(maxsize=2)
def _listed_ids(n: int) -> list[str]:
    """Each id below ``n`` with the mark for what follows it: the same tokenizer, the other one, or the next group."""
    return [f"{i}{mark}" for i in range(n) for mark in ",|;"]


def group_lists(first: np.ndarray, second: np.ndarray, a_groups: np.ndarray, b_groups: np.ndarray) -> np.ndarray:
    """Places in ``_listed_ids`` that spell the groups, like ``1,2|3;4|5,6;``."""
    groups = np.concatenate([a_groups, b_groups])
    order = np.argsort(groups, kind="stable")
    of_second = np.append(order >= len(first), False)
    last = np.append(np.diff(groups[order]) > 0, True)
    return np.concatenate([first, second])[order] * 3 + np.where(last, 2, of_second[1:] & ~of_second[:-1])


def align_block(texts: list[str], coder: tiktoken.Encoding, pieces: SentencePieceProcessor, vocabularies: tuple[_Vocabulary, _Vocabulary]) -> dict[str, np.ndarray | list]:
    """Align a block of texts; texts that the tokens don't spell have no tokens.

    For each text: ``n_a, n_b, n_groups, n_links, groups``.  ``pairs`` and
    ``docs`` are the block's distinct id pairs and how many texts link each;
    ``text, pair, links`` tell how often each text does.
    """
    of_a = [encode(" " + t, coder) if t else [] for t in texts]
    of_b = pieces.encode(texts, num_threads=1)
    spelled = vocabularies[1].tokens
    for i, t in enumerate(texts):
        if not t or b"".join(map(spelled.__getitem__, of_b[i])) != b" " + t.encode():
            of_a[i] = of_b[i] = []
    n_a, n_b = (np.array([len(ids) for ids in lists], np.int64) for lists in (of_a, of_b))
    a, b = (np.fromiter(chain.from_iterable(lists), np.int64, n.sum()) for lists, n in ((of_a, n_a), (of_b, n_b)))
    a_groups, b_groups = group_numbers(vocabularies[0].lengths[a], vocabularies[1].lengths[b])

    text_of_group = np.zeros(int(a_groups[-1]) + 1 if len(a) else 0, np.int64)
    text_of_group[a_groups] = np.repeat(np.arange(len(texts)), n_a)
    group, pair, links = linked_pairs(a, b, a_groups, b_groups)
    pairs, place = np.unique(pair, return_inverse=True)
    held, at = np.unique(text_of_group[group] * max(1, len(pairs)) + place, return_inverse=True)
    text, pair = np.divmod(held, max(1, len(pairs)))
    links = np.bincount(at, links, len(held)).astype(np.int64)

    listed, names = group_lists(a, b, a_groups, b_groups), _listed_ids(max(len(v.tokens) for v in vocabularies))
    ends = np.cumsum(n_a + n_b).tolist()
    groups = ["".join(map(names.__getitem__, listed[i:j].tolist()))[:-1] for i, j in zip([0, *ends], ends)]
    return {"n_a": n_a, "n_b": n_b, "n_groups": np.bincount(text_of_group, minlength=len(texts)), "n_links": exact_sums(text, links, len(texts)),
            "groups": groups, "pairs": pairs, "docs": np.bincount(pair, minlength=len(pairs)), "text": text, "pair": pair, "links": links}


def _text_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[str]]]:
    """Ids and texts of about ``BLOCK_BYTES`` characters at once; a longer text is a block of its own."""
    for batch in batches:
        texts = batch["_text"].to_pylist()
        begin = size = 0
        for i, t in enumerate(texts):
            if size and size + len(t) > BLOCK_BYTES:
                yield batch["_doc"].slice(begin, i - begin), texts[begin:i]
                begin, size = i, 0
            size += len(t)
        yield batch["_doc"].slice(begin), texts[begin:]


def exact_sums(places: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """The sum of the whole numbers at each of ``n`` places, which must be ascending."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return np.diff(total[np.searchsorted(places, np.arange(n + 1))])


def _packed(*columns: np.ndarray) -> bytes:
    return zlib.compress(np.concatenate([c.astype(np.int32) for c in columns]).tobytes(), 1)


def align_tokens(docs: DataFrame, byte_level: str, pieces: str, doc: str = "doc_id", text: str = "text", with_groups: bool = False) -> DataFrame:
    """Align how two tokenizers cut each text, and tell how usual its links are.

    ``byte_level`` is the path of a byte-level BPE file of the ``tokenizers``
    library (A), ``pieces`` that of a SentencePiece model that puts a space before
    a text (B); both on the driver.  A reads the text with that space.  Special
    strings in a text are plain text.

    Returns for each row ``doc``, its tokens ``n_a`` and ``n_b``, its ``n_groups``
    and ``n_links``; ``n_best``, the links whose pair of ids is linked by as many
    rows as any pair of the same A id; ``count_sum``, the number of rows that
    link a pair, summed over the links; ``groups_sha256``, a digest of the groups,
    and with ``with_groups`` the ``groups`` themselves, like ``1,2|3;4|5,6``.  Null
    and empty texts, and those that B's tokens don't spell, have no tokens:
    zeros and an empty string.  Repeated rows count as often as they occur.
    """
    spark = docs.sparkSession
    files = spark.sparkContext.broadcast((Path(byte_level).read_text(), Path(pieces).read_bytes()))
    rows = docs.select(F.col(doc).alias("_doc"), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    id_type = rows.schema["_doc"]
    numbers = ["n_a", "n_b", "n_groups", "n_links"]
    described = ["groups_sha256", *(["groups"] if with_groups else [])]
    schema = f"block long, place int, _doc {id_type.dataType.simpleString()}, " + "".join(f"{n} long, " for n in numbers) + "".join(f"{d} string, " for d in described)

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each text, one with all links of a block, and one for each of its distinct pairs."""
        (coder, a), (unigram, b) = _byte_level(files.value[0]), _pieces(files.value[1])
        first = TaskContext.get().partitionId() << 32
        for number, (ids, texts) in enumerate(_text_blocks(batches)):
            found = align_block(texts, coder, unigram, (a, b))
            groups = found["groups"]
            listed = {"groups_sha256": [sha256(g.encode()).hexdigest() if g else "" for g in groups], "groups": groups}
            of_texts = {"place": np.arange(len(texts), dtype=np.int32), "_doc": ids} | {n: found[n] for n in numbers} | {d: pa.array(listed[d], pa.string()) for d in described}
            of_pairs = {"place": np.arange(len(found["pairs"]), dtype=np.int32), "a": found["pairs"] // SECOND, "b": found["pairs"] % SECOND, "docs": found["docs"]}
            of_block = {"links": pa.array([_packed(found["text"], found["pair"], found["links"])], pa.binary())}
            for columns in (of_texts, of_block, of_pairs):
                n = len(next(iter(columns.values())))
                columns["block"] = np.full(n, first + number)
                yield pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(n, f.type) for f in kinds], schema=kinds)

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["block"], 1):
            for block in np.unique(table["block"].to_numpy()).tolist():
                own = table.filter(pc.equal(table["block"], block))
                texts, pairs = own.filter(own["n_a"].is_valid()), own.filter(own["count"].is_valid())
                packed = next(p for p in own["links"] if p.is_valid).as_py()
                text, pair, links = np.frombuffer(zlib.decompress(packed), np.int32).reshape(3, -1)
                counts, best = np.zeros((2, len(pairs)), np.int64)
                counts[pairs["place"].to_numpy()] = pairs["count"].to_numpy()
                best[pairs["place"].to_numpy()] = pairs["best"].to_numpy()
                place = texts["place"].to_numpy()
                sums = {"n_best": best, "count_sum": counts}
                sums = {name: pa.array(exact_sums(text, links * values[pair], len(texts))[place]) for name, values in sums.items()}
                out = [sums[n] if n in sums else texts["_doc" if n == doc else n].combine_chunks() for n in result]
                yield pa.RecordBatch.from_arrays(out, result)

    whole = schema + "a int, b int, docs long, links binary"
    kinds = to_arrow_schema(spark.createDataFrame([], whole).schema)
    parts = written(rows.mapInArrow(aligned, whole), "aligned-tokens")
    pairs = parts.where("a is not null").select("block", "place", "a", "b", "docs")
    counts = pairs.groupBy("a", "b").agg(F.sum("docs").alias("count"))
    ranked = counts.withColumn("best", (F.col("count") == F.max("count").over(Window.partitionBy("a"))).cast("long"))
    known = pairs.join(ranked, ["a", "b"]).select("block", "place", "count", "best")
    back = parts.where("a is null").drop("a", "b", "docs").unionByName(known, allowMissingColumns=True)
    result = [doc, *numbers, "n_best", "count_sum", *described]
    types = {doc: id_type.dataType.simpleString()} | dict.fromkeys(described, "string")
    return back.repartition("block").sortWithinPartitions("block").mapInArrow(summed, ", ".join(f"`{n}` {types.get(n, 'long')}" for n in result))

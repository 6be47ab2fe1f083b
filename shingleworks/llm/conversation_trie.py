"""The prefix tree of conversations: one row for each distinct opening of turns.

A conversation becomes a key, the digests of its turns in a row, so that sorting
the keys puts conversations with equal openings side by side.  How many turns
neighbours share tells where their paths in the tree part.  Union-find joins the
neighbours that share most first; each union makes or widens a branching node,
and the path from there up to the last union has the same members throughout.

Blocks of sorted conversations do this apart.  What touches a block's border
may go on in the next one, so each block leaves a few open components, at most
as many as its first and last conversation have turns.  These are joined in the
same way in one more step.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from hashlib import md5, sha256
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shingleworks.llm.tables import whole_groups, written

DIGEST = 16  # bytes of a turn in a key
EMPTY = sha256().hexdigest()

NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
# waits: the open component whose id becomes this node's parent; the others describe an open component or list ids
OPEN = "waits long, block long, place int, shared int, first_key binary, last_key binary, words binary, ids string"


@dataclass(slots=True)
class Component:
    """Neighbouring conversations that share ``depth`` turns, and the tree below that node."""

    depth: int
    words: np.ndarray  # words in the first 0, 1, 2 ... turns
    low: int  # the smallest conversation
    n: int
    ends: str = ""  # stands for the conversations that end here
    children: int = 0
    leaves: int = 0
    saved: int = 0  # by the subtrees of the children
    waiting: list[dict] = field(default_factory=list)  # the children's rows, whose parent is this node
    border: int = -1  # the most turns shared with a neighbour that can't be joined yet


def shared_turns(a: bytes, b: bytes) -> int:
    """How many turns two keys have in common at their start."""
    low, high = 0, min(len(a), len(b)) // DIGEST
    if a[: high * DIGEST] == b[: high * DIGEST]:
        return high
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[: middle * DIGEST] == b[: middle * DIGEST] else (low, middle - 1)
    return low


def close_down_to(c: Component, depth: int, nodes: list[dict]) -> None:
    """List the nodes of a component that lie deeper than ``depth``; its node at ``depth`` is then open."""
    while c.depth > depth:
        for child in c.waiting:
            child["parent_conv_id"] = c.low
        c.leaves = c.leaves or 1
        c.saved += (c.n - 1) * int(c.words[c.depth] - c.words[c.depth - 1] if c.depth else 0)
        node = {"conv_id": c.low, "depth": c.depth, "parent_conv_id": None, "n_convs": c.n, "n_children": c.children, "n_leaves": c.leaves,
                "saved_tokens": c.saved, "ends_sha256": c.ends or EMPTY}
        nodes.append(node)
        c.depth, c.children, c.ends, c.waiting = c.depth - 1, 1, "", [node]


def join_neighbours(components: list[Component], shared: np.ndarray, nodes: list[dict]) -> list[tuple[int, Component]]:
    """Join components by union-find, the neighbours that share most turns first; finished nodes go to ``nodes``.

    ``shared[i]`` tells how many turns component i shares with the one before.
    Returns the components left, each with the number of its first part.  One
    stays apart while it may share more turns beyond the border.
    """
    parent = list(range(len(components)))

    def find(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for i in (np.argsort(-shared[1:], kind="stable") + 1).tolist():
        depth, left, right = int(shared[i]), find(i - 1), find(i)
        a, b = components[left], components[right]
        if max(a.border, b.border) > depth:
            a.border, b.border = max(a.border, depth), max(b.border, depth)
            continue
        close_down_to(a, depth, nodes)
        close_down_to(b, depth, nodes)
        few, many = sorted((a.waiting, b.waiting), key=len)
        many.extend(few)
        a.waiting, a.low, a.ends, a.border = many, min(a.low, b.low), a.ends or b.ends, max(a.border, b.border)
        a.n, a.children, a.leaves, a.saved = a.n + b.n, a.children + b.children, a.leaves + b.leaves, a.saved + b.saved
        parent[right] = left
    return [(i, c) for i, c in enumerate(components) if parent[i] == i]


def _batches(rows: Iterable[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == 10_000:
            yield pa.RecordBatch.from_pylist(held, schema)
            held = []
    yield pa.RecordBatch.from_pylist(held, schema)


def _arrow(schema: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in map(str.split, schema.split(", "))])


def conversation_keys(turns: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """``conv_id, key, words``: each conversation's turn digests, and its words up to each turn as 64-bit numbers."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.col("turn"), F.unhex(F.md5(F.concat_ws(":", F.length(role), role, text))).alias("digest"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"))
    if members is not None:
        none = (F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in ("turn", "digest", "words"))
        rows = rows.unionByName(members.where("conv_id is not null").select(F.col("conv_id").cast("long"), *none))

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["conv_id"], 10_000):
            ids = table["conv_id"].to_numpy()
            begins = np.flatnonzero(np.diff(ids, prepend=ids[0] - 1)).tolist()
            turns_of = table.filter(table["digest"].is_valid())
            at = np.concatenate([[0], np.cumsum(table["digest"].is_valid().to_numpy())])
            digests = b"".join(turns_of["digest"].to_pylist())
            total = np.concatenate([[0], np.cumsum(turns_of["words"].to_numpy())]).astype(np.int64)
            spans = [(int(at[i]), int(at[j])) for i, j in zip(begins, [*begins[1:], len(ids)], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[begins]), pa.array([digests[i * DIGEST : j * DIGEST] for i, j in spans], pa.binary()),
                 pa.array([(total[i : j + 1] - total[i]).tobytes() for i, j in spans], pa.binary())], ["conv_id", "key", "words"])

    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "digest")
    return ordered.drop("turn").mapInArrow(keys, "conv_id long, key binary, words binary")


def _blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= size:
            yield pa.Table.from_batches(held)
            held = []
    if held:
        yield pa.Table.from_batches(held)


def _tree_of_block(block: int, table: pa.Table) -> Iterator[dict]:
    """Rows of the nodes that lie within a block, of its open components, and the ids that end at its borders."""
    groups = [(key, [i for i, _ in rows]) for key, rows in groupby(enumerate(table["key"].to_pylist()), key=lambda r: r[1])]
    ids, words = table["conv_id"].to_pylist(), table["words"]
    components, nodes = [], []
    for place, (key, rows) in enumerate(groups):
        listed = ",".join(str(ids[i]) for i in rows)
        at_border = place in (0, len(groups) - 1)
        if at_border:  # more of the same may follow in other blocks
            ends = md5(key).hexdigest()
            yield {"block": block, "ends_sha256": ends, "ids": listed}
        else:
            ends = sha256(listed.encode()).hexdigest()
        depth = len(key) // DIGEST
        components.append(Component(depth, np.frombuffer(words[rows[0]].as_py(), np.int64), ids[rows[0]], len(rows), ends, border=depth if at_border else -1))
    shared = np.array([0, *(shared_turns(a, b) for (a, _), (b, _) in zip(groups, groups[1:]))])
    left = join_neighbours(components, shared, nodes)
    for place, (first, c) in enumerate(left):
        number = block + place
        for child in c.waiting:
            child["waits"] = number
        yield {"conv_id": c.low, "depth": c.depth, "n_convs": c.n, "n_children": c.children, "n_leaves": c.leaves, "saved_tokens": c.saved, "ends_sha256": c.ends,
               "waits": number, "block": block, "place": place, "shared": int(shared[first]), "words": c.words[: c.depth + 1].tobytes(),
               "first_key": groups[0][0] if place == 0 else None, "last_key": groups[-1][0] if place == len(left) - 1 else None}
    yield from nodes


def _tree_of_rest(rows: list[dict]) -> Iterator[dict]:
    """Join the open components of all blocks; also tells for each which node it became part of."""
    components, shared, nodes, links, last = [], [], [], [], b""
    for r in rows:
        links.append({"waits": r["waits"]})
        components.append(Component(r["depth"], np.frombuffer(r["words"], np.int64), r["conv_id"], r["n_convs"], r["ends_sha256"] or "", r["n_children"],
                                    r["n_leaves"], r["saved_tokens"], [links[-1]]))
        shared.append(r["shared"] if r["first_key"] is None else shared_turns(last, r["first_key"]))
        last = last if r["last_key"] is None else r["last_key"]
    for _, whole in join_neighbours(components, np.array(shared, np.int64), nodes):
        close_down_to(whole, -1, nodes)
    yield from nodes
    yield from links


def prefix_trie(turns: DataFrame, members: DataFrame | None = None, block: int = 20_000) -> DataFrame:
    """One row for each distinct sequence of first turns, the empty one included.

    ``turns`` has ``conv_id`` (a whole number), ``turn``, ``role`` and ``text``;
    other columns are ignored.  Turns are ordered by ``turn``, null first, and
    equal numbers by a digest.  A null role or text counts as empty, and repeated
    rows are repeated turns.  Rows without ``conv_id`` are left out.  ``members``
    may list, as ``conv_id``, conversations that have no turns.  Without any
    conversation there are no rows.

    ``conv_id`` is the smallest conversation that starts so, ``depth`` the number
    of turns, ``n_convs`` how many start so.  ``n_leaves`` counts the nodes
    without children in the subtree, the node itself included.
    ``saved_tokens`` tells how many words the subtree would repeat if each
    conversation were stored whole.  ``ends_sha256`` digests the ids, ascending
    and joined by commas, of the conversations that end there.  One task reads
    the ids of equal conversations for that, as the digest needs them in order,
    but never holds them all.  ``block`` is how many conversations are joined
    at once; it changes no result.
    """
    whole = _arrow(f"{NODE}, {OPEN}")

    def trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 40
        for i, table in enumerate(_blocks(batches, block)):
            yield from _batches(_tree_of_block(first + (i << 20), table), whole)

    def rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches(_tree_of_rest([row for batch in batches for row in batch.to_pylist()]), whole)

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for name, parts in groupby(rows, key=lambda r: r["name"]):
            digest = sha256()
            for i, part in enumerate(parts):
                digest.update(("," * (i > 0) + part["ids"]).encode())
            yield pa.RecordBatch.from_pylist([{"name": name, "digest": digest.hexdigest()}])

    ordered = conversation_keys(turns, members).repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id")
    parts = written(ordered.mapInArrow(trees, f"{NODE}, {OPEN}"), "conversation-trees")
    open_ = parts.where("place is not null").repartition(1).sortWithinPartitions("block", "place")
    top = written(open_.mapInArrow(rest, f"{NODE}, {OPEN}"), "conversation-tree-top")
    ends = parts.where("ids is not null").select(F.col("ends_sha256").alias("name"), "block", "ids")
    ends = ends.repartition("name").sortWithinPartitions("name", "block").mapInArrow(digests, "name string, digest string")

    columns = [c.split()[0] for c in NODE.split(", ")]
    within = parts.where("ids is null and place is null")
    found = top.where("waits is not null").select("waits", F.col("parent_conv_id").alias("found"))
    under_open = within.where("waits is not null").join(found, "waits").withColumn("parent_conv_id", F.col("found"))
    upper = top.where("waits is null").join(ends, F.col("ends_sha256") == F.col("name"), "left").withColumn("ends_sha256", F.coalesce("digest", "ends_sha256"))
    return within.where("waits is null").select(columns).unionAll(under_open.select(columns)).unionAll(upper.select(columns))

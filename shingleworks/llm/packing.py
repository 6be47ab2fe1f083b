"""Pack pieces of text into sequences of a fixed length, with as few sequences as best-fit finds.

The plan works on the histogram of lengths, so its size doesn't depend on the
number of pieces.  Pieces are then ranked within their length, and each takes
the slot planned for its rank.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shingleworks.functions.binning import global_rank
from shingleworks.llm.tables import written


def plan_slots(counts: dict[int, int], room: int) -> list[tuple[int, int, int, int]]:
    """``(length, pieces, first sequence, offset)`` for runs of equal pieces in neighbouring sequences.

    Lengths go from long to short.  Each piece goes into the open sequence
    with the least room that still holds it.  Runs stand in the order of the
    ranks that take them.
    """
    slots, sequences = [], 0
    rooms: list[int] = []
    open_: dict[int, list[tuple[int, int]]] = defaultdict(list)  # by room: (first sequence, sequences)

    def leave(space: int, first: int, n: int) -> None:
        if space and n:
            if not open_[space]:
                insort(rooms, space)
            open_[space].append((first, n))

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                new = -(-left // (room // length))
                leave(room, sequences, new)
                sequences += new
                continue
            space = rooms[at]
            first, n = open_[space].pop()
            if not open_[space]:
                rooms.pop(at)
            take = min(n, left)
            slots.append((length, take, first, room - space))
            leave(space - length, first, take)
            leave(space, first + take, n - take)
            left -= take
    return slots


def pack(pieces: DataFrame, room: int) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: where each is placed.

    ``length`` must lie between 1 and ``room``.  The pieces of a sequence
    follow each other without gaps from offset 0.
    """
    kept = written(pieces, "pieces")
    counts = {r["length"]: r["count"] for r in kept.groupBy("length").count().collect()}
    slots = plan_slots(counts, room)
    sizes = np.array([s[1] for s in slots], np.int64)
    ends, first, offset = np.cumsum(sizes), np.array([s[2] for s in slots], np.int64), np.array([s[3] for s in slots], np.int64)
    # ranks run from the longest to the shortest piece, as the slots do
    ranked = global_rank(kept, [F.col("length").desc(), *[F.col(c) for c in kept.columns if c not in ("length", "ids")]], "_rank")

    names = kept.columns

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank = batch["_rank"].to_numpy() - 1
            run = np.searchsorted(ends, rank, "right")
            columns = [batch[c] for c in names]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(first[run] + rank - ends[run] + sizes[run]), pa.array(offset[run])], [*names, "sequence_id", "offset"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return ranked.mapInArrow(place, f"{schema}, sequence_id long, offset long")

"""Near-duplicate vectors by an epsilon grid order join.

1. Vectors get length 1, so a cosine bound is a distance bound, epsilon, and
   are rotated onto their principal axes, which keeps distances.
2. They are sorted by their cells in a grid of width epsilon on the leading
   axes.  The sequence is cut into intervals of bounded length, each with the
   box that it fills.
3. Pairs of intervals are halved again and again.  A pair whose boxes are
   further apart than epsilon can't hold a near pair and is skipped; what is
   left at the end is compared exactly.

The boxes and the pairs of intervals stay in tables; neither reaches the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shingleworks.functions.binning import global_rank
from shingleworks.llm.tables import whole_groups, written
from shingleworks.operators.clusters import connected_components

GRID_AXES = 4
LEAF = 128


def _matrix(column: pa.Array, dims: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), dims)


def _rows(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.reshape(-1))


def principal_axes(vectors: DataFrame, dims: int) -> np.ndarray:
    """Orthonormal axes, those of the largest variance first, from sums over all vectors."""

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dims + 1, dims + 1))
        for batch in batches:
            x = np.column_stack([_matrix(batch["unit"], dims), np.ones(batch.num_rows)])
            total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array(range(dims + 1)), _rows(total)], ["row", "sums"])

    parts = vectors.select("unit").mapInArrow(moments, "row long, sums array<double>")
    columns = [F.sum(F.col("sums")[i]).alias(str(i)) for i in range(dims + 1)]
    total = np.array([r[1:] for r in sorted(parts.groupBy("row").agg(*columns).collect())], float)
    if not len(total) or not total[-1, -1]:
        return np.eye(dims)
    mean = total[-1, :-1] / total[-1, -1]
    return np.linalg.eigh(total[:-1, :-1] / total[-1, -1] - np.outer(mean, mean))[1][:, ::-1]


def box_distance(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """The least distance between points of two boxes, each given by its lowest and highest corner."""
    return float(np.linalg.norm(np.maximum(0, np.maximum(a[0] - b[1], b[0] - a[1]))))


def join_intervals(x: np.ndarray, y: np.ndarray, epsilon: float, itself: bool) -> Iterator[tuple[slice, slice]]:
    """Pairs of short intervals of two sorted sequences that may hold near pairs, each pair once."""
    boxes: dict[tuple[int, int, int], tuple[np.ndarray, np.ndarray]] = {}

    def box(side: int, begin: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        key = (side, begin, end)
        if key not in boxes:
            part = (x, y)[side][begin:end]
            boxes[key] = part.min(axis=0), part.max(axis=0)
        return boxes[key]

    todo = [(0, len(x), 0, len(y))]
    while todo:
        a, b, c, d = todo.pop()
        if a == b or c == d or (itself and c >= b) or box_distance(box(0, a, b), box(1, c, d)) > epsilon:
            continue
        if b - a <= LEAF and d - c <= LEAF:
            yield slice(a, b), slice(c, d)
            continue
        m, n = (a + b) // 2 if b - a > LEAF else b, (c + d) // 2 if d - c > LEAF else d
        todo += [(a, m, c, n), (a, m, n, d), (m, b, c, n), (m, b, n, d)]


def near_links(
    x: np.ndarray, y: np.ndarray, x_copies: np.ndarray, y_copies: np.ndarray, cosine: float, epsilon: float, itself: bool
) -> tuple[np.ndarray, np.ndarray, list[tuple[int, int]]]:
    """How many vectors each row of ``x`` and ``y`` links to, and a few links that connect the same rows as all of them.

    With ``itself`` both are the same rows, and links are counted in the first result.
    """
    counts = np.zeros(len(x), np.int64), np.zeros(len(y), np.int64)
    label = np.arange(len(x) + (0 if itself else len(y)))
    shift, links = 0 if itself else len(x), []
    for a, b in join_intervals(x[:, :GRID_AXES], y[:, :GRID_AXES], epsilon, itself):
        near = x[a] @ y[b].T >= cosine
        if itself:
            near &= np.arange(a.start, a.stop)[:, None] > np.arange(b.start, b.stop)[None, :]
        if not near.any():
            continue
        counts[0][a] += near @ y_copies[b]
        counts[0 if itself else 1][b] += x_copies[a] @ near
        i, j = np.nonzero(near)
        i, j = i + a.start, j + b.start + shift
        # each link joins two classes, so there are fewer links than rows, however many pairs are near
        while (apart := label[i] != label[j]).any():
            i, j = i[apart], j[apart]
            links.append((int(i[0]), int(j[0])))
            label[label == label[j[0]]] = label[i[0]]
    return *counts, links


def _compare_vectors(rows: DataFrame, dims: int, cosine: float, interval: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Unit vectors, distinct vectors and links of the vectors ``_vec, _x``, which all have ``dims`` components."""
    id_type = rows.schema["_vec"].dataType.simpleString()

    def to_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch["_x"], dims)
            x = x / np.abs(x).max(axis=1, keepdims=True)  # so that no square overflows
            yield pa.RecordBatch.from_arrays([batch["_vec"], _rows(x / np.linalg.norm(x, axis=1, keepdims=True))], ["_vec", "unit"])

    usable = written(rows.mapInArrow(to_units, f"_vec {id_type}, unit array<double>").distinct(), "unit-vectors")
    kinds = written(usable.groupBy("unit").agg(F.min("_vec").alias("first"), F.count(F.lit(1)).alias("copies")), "vector-kinds")

    axes, epsilon = principal_axes(kinds, dims), math.sqrt(max(0.0, 2 - 2 * cosine)) + 1e-9
    n_axes = min(GRID_AXES, dims)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turned = _matrix(batch["unit"], dims) @ axes
            cells = np.floor(turned[:, :n_axes] / max(epsilon, 1e-3)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch["first"], batch["copies"], _rows(cells), _rows(turned)], ["first", "copies", "cell", "at"])

    placed = kinds.mapInArrow(place, f"first {id_type}, copies long, cell array<long>, at array<double>")
    ranked = global_rank(placed, [F.col("cell"), F.col("first")])
    cut = written(ranked.select("first", "copies", "at", F.floor((F.col("rank") - 1) / interval).alias("interval")), "grid-order")
    edges = [f(F.col("at")[i]).alias(f"{name}{i}") for name, f in (("low", F.min), ("high", F.max)) for i in range(n_axes)]
    boxes = written(cut.groupBy("interval").agg(*edges), "interval-boxes")
    one, other = (boxes.select([F.col(c).alias(f"{side}_{c}") for c in boxes.columns]) for side in "ab")
    apart = [F.greatest(F.lit(0.0), F.col(f"a_low{i}") - F.col(f"b_high{i}"), F.col(f"b_low{i}") - F.col(f"a_high{i}")) for i in range(n_axes)]
    near = F.sqrt(sum(gap * gap for gap in apart)) <= epsilon
    pairs = written(
        one.repartition(rows.sparkSession.sparkContext.defaultParallelism, "a_interval")
        .join(other, (F.col("a_interval") <= F.col("b_interval")) & near).select(F.col("a_interval").alias("a"), F.col("b_interval").alias("b")),
        "interval-pairs")
    tasks = pairs.select("a", "b", F.explode(F.array_distinct(F.array("a", "b"))).alias("interval"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["a", "b"], 1):
            a, b = table["a"].to_numpy(), table["b"].to_numpy()
            borders = [0, *(np.flatnonzero((a[1:] != a[:-1]) | (b[1:] != b[:-1])) + 1).tolist(), table.num_rows]
            for begin, end in zip(borders[:-1], borders[1:], strict=True):
                part = table.slice(begin, end - begin)
                at, copies = _matrix(part["at"], dims), part["copies"].to_numpy()
                itself = part["a"][0] == part["b"][0]
                split = len(at) if itself else int((part["interval"].to_numpy() == part["a"][0].as_py()).sum())
                x, y = at[:split], at[:split] if itself else at[split:]
                own, other, links = near_links(x, y, copies[:split], copies[:split] if itself else copies[split:], cosine, epsilon, itself)
                counts = own if itself else np.concatenate([own, other])
                ids = part["first"].combine_chunks()
                yield pa.RecordBatch.from_arrays([ids, pa.array(counts), pa.nulls(len(ids), ids.type)], ["u", "n", "v"])
                if links:
                    u, v = (ids.take(pa.array([link[k] for link in links])) for k in (0, 1))
                    yield pa.RecordBatch.from_arrays([u, pa.nulls(len(u), pa.int64()), v], ["u", "n", "v"])

    found = written(
        cut.join(tasks, "interval").repartition("a", "b").sortWithinPartitions("a", "b", "interval", "first")
        .mapInArrow(compare, f"u {id_type}, n long, v {id_type}"), "vector-links")
    return tuple(t.withColumn("dims", F.lit(dims)) for t in (usable, kinds, found))


def near_vectors(vectors: DataFrame, vec: str = "vec_id", embedding: str = "embedding", cosine: float = 0.95, interval: int = 4096) -> DataFrame:
    """``vec, n_links, component_id, kept``: one row for each vector id.

    Two vectors link when their cosine, in double precision, is ``cosine`` or
    more.  ``n_links`` counts the other vectors linked to one, ``component_id``
    is the smallest id that links reach, and ``kept`` marks that vector.
    Only vectors of the same length link, and those that are null, empty or
    zero or hold null, infinite or NaN components link with nothing.
    Equal vectors are compared once.  Rows that share an id and vector are one
    vector; those that share only the id count their links together.
    ``interval`` bounds the vectors of one side of a task.
    """
    rows = vectors.select(F.col(vec).alias("_vec"), F.col(embedding).cast("array<double>").alias("_x"))
    large = F.array_max(F.transform("_x", F.abs))
    whole = (F.size("_x") > 0) & ~F.exists("_x", lambda v: v.isNull() | F.isnan(v)) & (large > 0) & (large < float("inf"))
    whole_rows = rows.where(whole & F.col("_vec").isNotNull())
    lengths = sorted(r["n"] for r in whole_rows.groupBy(F.size("_x").alias("n")).agg(F.lit(1)).collect()) or [1]
    compared = [_compare_vectors(whole_rows.where(F.size("_x") == dims), dims, cosine, interval) for dims in lengths]
    usable, kinds, found = (reduce(DataFrame.unionAll, tables) for tables in zip(*compared, strict=True))

    links = found.where("v is not null").groupBy("u", "v").agg(F.lit(1)).select("u", "v")
    classes = connected_components(links)
    linked = found.where("v is null").groupBy("dims", F.col("u").alias("first")).agg(F.sum("n").alias("n"))
    by_kind = kinds.join(linked, ["dims", "first"]).join(classes, F.col("first") == F.col("node"), "left").select(
        "unit", (F.col("n") + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first").alias("component_id"))
    result = usable.join(by_kind, "unit").groupBy("_vec").agg(F.sum("n_links").alias("n_links"), F.min("component_id").alias("component_id"))
    everyone = rows.groupBy("_vec").agg(F.lit(1)).select(F.col("_vec").alias("_id"))
    out = everyone.join(result, F.col("_id") == F.col("_vec"), "left").select(
        F.col("_id").alias(vec), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "_id").alias("component_id"))
    return out.withColumn("kept", F.col(vec).eqNullSafe(F.col("component_id")))

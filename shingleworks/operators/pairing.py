"""Skew-safe enumeration of the pairs inside groups.

An LSH bucket, a class of identical documents or a shared prefix token can
hold a large share of all rows.  Pairing such a group with a plain self-join
on the group key sends the whole group to one task, which then emits m(m-1)/2
pairs alone.  Here every group larger than ``block_size`` is cut into B blocks
by a hash of the item, and each unordered block pair (i, j), i <= j, becomes
its own join key: the group's pairs are spread over B(B+1)/2 tasks, each
item is copied B times, and groups of at most ``block_size`` items (nearly all
of them) are neither split nor copied.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BLOCK_SIZE = 1024


def pair_cells(df: DataFrame, group_cols: Sequence[str], item_col: str, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """The rows of groups of two or more, with ``_block, _lo, _hi``, once for each cell that they are in.

    A cell is a group and two of its blocks, ``_lo <= _hi``.  Each pair of a
    group's rows meets in the one cell named after the blocks of the two.
    """
    if block_size <= 0:
        raise ValueError("block_size must be positive")
    groups = list(group_cols)
    sizes = df.groupBy(*groups).agg(F.count(F.lit(1)).alias("_group_rows")).where(F.col("_group_rows") >= 2)
    blocks = F.greatest(F.lit(1), F.ceil(F.col("_group_rows") / F.lit(block_size))).cast("int")
    return (
        df.join(sizes, groups)
        .withColumn("_blocks", blocks)
        .withColumn("_block", F.pmod(F.xxhash64(F.col(item_col)), F.col("_blocks")).cast("int"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
        .withColumn("_lo", F.least("_block", "_other"))
        .withColumn("_hi", F.greatest("_block", "_other"))
        .drop("_group_rows", "_blocks", "_other")
    )


def self_pairs(
    df: DataFrame,
    group_cols: Sequence[str],
    item_col: str,
    carry: Sequence[str] = (),
    block_size: int = DEFAULT_BLOCK_SIZE,
) -> DataFrame:
    """All pairs of distinct items that share the values of ``group_cols``.

    Returns the group columns, ``item1 < item2`` (named ``<item_col>1`` and
    ``<item_col>2``) and each carried column with suffixes ``1`` and ``2``.
    Rows are unique per group only if the input has one row per (group, item);
    callers de-duplicate pairs found in several groups.
    """
    groups = list(group_cols)
    grid = pair_cells(df, groups, item_col, block_size)
    keys = groups + ["_lo", "_hi"]

    def side(suffix: str) -> DataFrame:
        return grid.select(
            *keys,
            F.col("_block").alias(f"_block{suffix}"),
            F.col(item_col).alias(f"{item_col}{suffix}"),
            *[F.col(c).alias(f"{c}{suffix}") for c in carry],
        )

    left, right = side("1"), side("2")
    in_cell = ((F.col("_block1") == F.col("_lo")) & (F.col("_block2") == F.col("_hi"))) | (
        (F.col("_block1") == F.col("_hi")) & (F.col("_block2") == F.col("_lo"))
    )
    pairs = left.join(right, keys).where((F.col(f"{item_col}1") < F.col(f"{item_col}2")) & in_cell)
    out = groups + [f"{item_col}1", f"{item_col}2"] + [f"{c}{s}" for s in ("1", "2") for c in carry]
    return pairs.select(*out)


def cross_pairs(left: DataFrame, right: DataFrame, group_cols: Sequence[str], block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """The inner join of two tables on ``group_cols``, with large groups cut into cells of their own.

    A group with more than ``block_size`` rows on a side is cut into blocks
    there, and each pair of a left and a right block is a join key.  The tables
    must share no other column names.
    """
    groups = list(group_cols)

    def sizes(side: DataFrame, name: str) -> DataFrame:
        return side.groupBy(*groups).agg(F.ceil(F.count(F.lit(1)) / F.lit(block_size)).cast("int").alias(name))

    blocks = sizes(left, "_left_blocks").join(sizes(right, "_right_blocks"), groups)

    def cells(side: DataFrame, own: str, other: str) -> DataFrame:
        dealt = side.join(blocks, groups).withColumn(own, F.pmod(F.xxhash64(*side.columns), F.col(f"{own}_blocks")).cast("int"))
        return dealt.withColumn(other, F.explode(F.sequence(F.lit(0), F.col(f"{other}_blocks") - 1))).drop("_left_blocks", "_right_blocks")

    return cells(left, "_left", "_right").join(cells(right, "_right", "_left"), [*groups, "_left", "_right"]).drop("_left", "_right")

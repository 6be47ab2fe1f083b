"""Equal-width histograms and distributed ranking helpers."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

HISTOGRAM_SCHEMA = "bin int, lo double, hi double, count bigint"


def equal_width_histogram(values: DataFrame, column: str, bins: int) -> DataFrame:
    """Counts of non-null ``column`` values in ``bins`` equal-width bins.

    The bins cover [min, max] (widened by 0.5 each way when min = max); bin i
    covers [lo, hi) except the last, which is closed.  Empty bins are listed
    with count 0, and no values give no rows.  The two bounds are computed by
    one aggregate job; the counting is a second, partially aggregated job.
    """
    if bins <= 0:
        raise ValueError("bins must be positive")
    spark = values.sparkSession
    v = F.col(column).cast("double")
    stats = values.agg(F.min(v).alias("m"), F.max(v).alias("M"), F.count(v).alias("n")).first()
    if stats is None or not stats["n"]:
        return spark.createDataFrame([], HISTOGRAM_SCHEMA)
    lo, hi = float(stats["m"]), float(stats["M"])
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins

    def edge(i: Column) -> Column:
        return F.lit(lo) + i.cast("double") * F.lit(width)

    guess = F.least(F.greatest(F.floor((v - F.lit(lo)) / F.lit(width)), F.lit(0)), F.lit(bins - 1)).cast("int")
    binned = values.where(v.isNotNull()).select(v.alias("_v"), guess.alias("_g"))
    g = F.col("_g")
    fixed = (
        F.when((g > 0) & (F.col("_v") < edge(g)), g - 1)
        .when((g < bins - 1) & (F.col("_v") >= edge(g + 1)), g + 1)
        .otherwise(g)
    )
    counts = binned.select(fixed.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    edges = spark.range(bins).select(
        F.col("id").cast("int").alias("bin"),
        edge(F.col("id")).alias("lo"),
        F.when(F.col("id") == bins - 1, F.lit(hi)).otherwise(edge(F.col("id") + 1)).alias("hi"),
    )
    return (
        edges.join(F.broadcast(counts), "bin", "left")
        .select("bin", "lo", "hi", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"))
    )


def global_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Number the rows 1..n in ``order`` without moving them into one partition.

    The rows are range-partitioned and sorted within partitions; each row's
    place in its partition comes from ``monotonically_increasing_id`` (whose
    low 33 bits count records within a partition).  Partition sizes, one row
    per partition, are summed into offsets and broadcast back.
    """
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    tagged = ordered.withColumn("_mid", F.monotonically_increasing_id()).persist(StorageLevel.MEMORY_AND_DISK)
    part = F.shiftright(F.col("_mid"), 33)
    local = F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
    sizes = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna(0, subset=["_offset"])
    ranked = tagged.withColumn("_part", part).join(F.broadcast(offsets), "_part")
    return ranked.withColumn(rank_col, (F.col("_offset") + local + 1).cast("bigint")).drop("_mid", "_part", "_offset")


def rank_small(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Row numbers for a result already bounded by a limit (top-k, one page)."""
    return df.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def page_count(total: int, page_size: int) -> int:
    """``max(1, ceil(total / page_size))``."""
    return max(1, math.ceil(total / page_size))

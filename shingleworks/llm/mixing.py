"""Mix sources to target weights by whole documents, without sorting them.

Every document has a fixed random number from a hash of its id.  A source
takes the documents below a threshold once more than the others, so a larger
budget only ever adds documents.  The threshold comes from a histogram of words
by source and hash bucket: whole buckets fit the budget up to one, and only
that boundary bucket is divided again, until it holds one document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shingleworks.llm.tables import written

HASH_BITS = 60
BUCKET_BITS = 12
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """``source, source_size, target``: each source's budget.

    Sources share ``share`` times all words by weight.  No source gets more
    than ``most`` times its own words; the excess goes to the others by weight
    until none is above.  Weights repeat over the sources by name, null last.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    weighed = totals.select("source", "source_size", weight.alias("weight"), (F.col("source_size") * F.lit(float(most))).alias("cap"))
    # Sources reach their cap in the order of cap / weight.  The level is what is left for a unit of weight.
    by_level = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = by_level.rowsBetween(Window.unboundedPreceding, -1), by_level.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    budget = F.sum("source_size").over(everything) * F.lit(float(share))
    level = (budget - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    levels = weighed.withColumn("level", level).withColumn("free", F.col("level") * F.col("weight") <= F.col("cap"))
    final = F.min(F.when(F.col("free"), F.struct((F.col("cap") / F.col("weight")).alias("at"), "level"))).over(everything)["level"]
    return levels.select("source", "source_size", F.least("cap", F.coalesce(final * F.col("weight"), F.col("cap"))).alias("target"))


def mix_plan(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """``targets`` with ``copies`` of every document and the ``threshold`` below which one more is taken."""
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = targets.withColumn("copies", whole.cast("int"))
    plan = written(plan.select(
        "*", (F.col("target") - F.col("copies") * F.col("source_size")).alias("rest"), F.lit(0).cast("long").alias("threshold"), F.lit(False).alias("done")), "mix-plan")
    for bits in range(HASH_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        # the open bucket starts at the threshold and spans the bits that earlier rounds left
        state = plan.where("not done").select(F.col("source").alias("of"), "threshold", "rest")
        here = sizes.join(state, F.col("source").eqNullSafe(F.col("of"))).where(
            F.shiftright("draw", bits + BUCKET_BITS) == F.shiftright("threshold", bits + BUCKET_BITS))
        buckets = here.groupBy("of", "rest", F.shiftright("draw", bits).alias("bucket")).agg(
            F.sum("size").alias("size"), F.min("draw").alias("low"), F.max("draw").alias("high"))
        upto = F.sum("size").over(Window.partitionBy("of").orderBy("bucket"))
        border = buckets.withColumn("left", F.col("rest") - upto + F.col("size")).where((F.col("left") < F.col("size")) & (F.col("left") >= 0))
        single = F.col("low") == F.col("high")
        # a single document goes in when that brings the source nearer to its target
        start = F.when(single, F.col("low") + (2 * F.col("left") >= F.col("size")).cast("long")).otherwise(F.shiftleft("bucket", bits))
        found = border.groupBy("of").agg(F.min(F.struct("bucket", start.alias("threshold"), F.col("left").alias("rest"), single.alias("done"))).alias("next"))
        full = F.lit(1 << HASH_BITS)
        plan = written(plan.join(found, F.col("source").eqNullSafe(F.col("of")), "left").select(
            "source", "source_size", "target", "copies",
            F.when(F.col("done"), F.col("rest")).otherwise(F.coalesce("next.rest", F.lit(0.0))).alias("rest"),
            F.when(F.col("done"), F.col("threshold")).otherwise(F.coalesce("next.threshold", full)).alias("threshold"),
            (F.col("done") | F.coalesce("next.done", F.lit(True))).alias("done")), "mix-plan")
        if plan.where("not done").isEmpty():
            break
    return plan


def draw(doc: Column) -> Column:
    """A document's fixed random number of ``HASH_BITS`` bits."""
    return F.shiftrightunsigned(F.xxhash64(doc, F.lit("mix")), 64 - HASH_BITS)


def mix_sources(docs: DataFrame, doc: str = "doc_id", text: str = "text", source: str = "source", weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """``row, size, source_size, target, copies``: how often the mix takes each input row.

    A text's size is its number of words, 0 for a null one.  See
    ``source_targets`` for the budgets.  A source is at most half a document
    away from its target.  Rows that share an id are taken together.  Null is
    a source of its own.  Reruns take the same documents.
    """
    rows = docs.select(F.struct("*").alias("row"))
    size = F.coalesce(F.regexp_count(rows["row"][text], F.lit(WORD)), F.lit(0)).cast("long")
    measured = rows.select("row", rows["row"][source].alias("source"), size.alias("size"), draw(rows["row"][doc]).alias("draw"))
    sizes = written(measured.drop("row"), "document-sizes")
    plan = mix_plan(sizes, source_targets(sizes, weights, share, most)).withColumnRenamed("source", "of")
    copies = F.col("copies") + (F.col("draw") < F.col("threshold")).cast("int")
    return measured.join(plan, F.col("source").eqNullSafe(F.col("of"))).select("row", "size", "source_size", "target", copies.alias("copies"))


def repeat_rows(mixed: DataFrame) -> DataFrame:
    """The mix itself: each row of ``mix_sources`` as often as it is taken."""
    return mixed.where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")

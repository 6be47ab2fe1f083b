"""Near-duplicate clusters, de-duplication and exact copy groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shingleworks.operators.similarity import CorpusSketch
from shingleworks.session import checkpoint_root


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("u", "v").unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    low = both.groupBy("u").agg(F.min("v").alias("m"))
    star = both.join(low, "u").where(F.col("v") > F.col("u"))
    return star.select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    low = down.groupBy("u").agg(F.min("v").alias("m"))
    linked = down.join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    own = low.select("u", F.col("m").alias("v"))
    return linked.unionAll(own).where(F.col("u") != F.col("v")).distinct()


def _are_stars(edges: DataFrame) -> bool:
    """Whether each node that has a smaller neighbour has only one, which has none itself."""
    ends = edges.select(F.explode(F.array(F.struct(F.col("u").alias("node"), F.lit(1).alias("up")), F.struct(F.col("v").alias("node"), F.lit(0).alias("up")))).alias("end"))
    ups = ends.groupBy("end.node").agg(F.sum("end.up").alias("ups"), F.min("end.up").alias("least"))
    return ups.where("ups > 1 or (ups = 1 and least = 0)").isEmpty()


def connected_components(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """``node, component``: the smallest node of each component of an undirected graph.

    Alternating large-star and small-star rounds (Kiveris et al., SoCC 2014)
    turn every component into a star around its smallest node in a
    logarithmic number of rounds, and none if all are stars already, such as
    single pairs.  Each round is a few joins and aggregations,
    and its result is checkpointed to the shared checkpoint folder so lineage
    stays short and a lost executor only repeats one round.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    current = (
        edges.select("u", "v")
        .where(F.col("u") != F.col("v"))
        .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        .distinct()
        .checkpoint()
    )
    for _ in range(max_rounds):
        if _are_stars(current):
            break
        current = _small_star(_large_star(current)).checkpoint()
    else:
        raise RuntimeError("connected components did not converge")
    leaves = current.groupBy("u").agg(F.min("v").alias("component")).withColumnRenamed("u", "node")
    roots = current.select(F.col("v").alias("node")).distinct().join(leaves, "node", "left_anti")
    return leaves.unionByName(roots.withColumn("component", F.col("node")))


def duplicate_clusters(corpus: DataFrame, sketch: CorpusSketch | None = None) -> DataFrame:
    """``doc_id, cluster_id, cluster_size`` for every document with a near-duplicate edge."""
    sk = sketch or CorpusSketch(corpus)
    # Components link distinct shingle sets; documents join their set at the end, so equal ones need no edges.
    comp = connected_components(sk.matched_set_pairs().select(F.col("sk1").alias("u"), F.col("sk2").alias("v")))
    placed = sk.members.join(comp, F.col("set_key") == F.col("node"), "left").select(
        "doc_id", F.coalesce("component", "set_key").alias("component")
    )
    clusters = (
        placed.groupBy("component")
        .agg(F.min("doc_id").alias("cluster_id"), F.count(F.lit(1)).alias("cluster_size"))
        .where(F.col("cluster_size") >= 2)
    )
    return placed.join(clusters, "component").select("doc_id", "cluster_id", F.col("cluster_size").cast("bigint"))


def dedup_corpus(corpus: DataFrame) -> DataFrame:
    """One document per near-duplicate cluster plus every unmatched document."""
    clusters = duplicate_clusters(corpus)
    joined = corpus.select("doc_id", "text").join(clusters, "doc_id", "left")
    kept = joined.where(F.col("cluster_id").isNull() | (F.col("cluster_id") == F.col("doc_id")))
    return kept.select("doc_id", "text", F.coalesce("cluster_size", F.lit(1)).cast("bigint").alias("cluster_size"))


def exact_copy_groups(corpus: DataFrame) -> DataFrame:
    """Documents whose texts are identical to another's, grouped under the smallest id.

    Texts are grouped by a SHA-256 digest and their length, so only 40 bytes
    per document are shuffled.
    """
    keyed = corpus.select("doc_id", F.sha2("text", 256).alias("_h"), F.length("text").alias("_n"))
    groups = (
        keyed.groupBy("_h", "_n")
        .agg(F.min("doc_id").alias("group_first"), F.count(F.lit(1)).alias("group_size"))
        .where(F.col("group_size") >= 2)
    )
    return keyed.join(groups, ["_h", "_n"]).select("doc_id", "group_first", F.col("group_size").cast("bigint"))

"""Browsing queries over documents and stored pair tables.

These are the tables behind a pair browser: document profiles and search,
pair filters, top pairs, pages, headline figures, score distributions and the
graph of the strongest pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shingleworks.functions.binning import equal_width_histogram, global_rank, page_count, rank_small
from shingleworks.functions.text import word_count
from shingleworks.sources.corpus import file_stem

PREVIEW_CHARS = 1600
PAIR_LABEL_ARROW = " \u2194 "  # space, left right arrow, space


def document_profile(corpus: DataFrame) -> DataFrame:
    """``doc_id`` (name without ``.txt``), ``filename``, ``chars``, ``words``, ``preview``."""
    return corpus.select(
        file_stem(F.col("doc_id")).alias("doc_id"),
        F.col("doc_id").alias("filename"),
        F.length("text").cast("bigint").alias("chars"),
        word_count(F.col("text")).alias("words"),
        F.substring("text", 1, PREVIEW_CHARS).alias("preview"),
    )


def search_documents(profile: DataFrame, query: str = "") -> DataFrame:
    """Profiles whose file name or id contains ``query`` literally, case ignored."""
    q = (query or "").strip().lower()
    rows = profile.select("doc_id", "filename")
    if not q:
        return rows
    hit = F.lower("filename").contains(F.lit(q)) | F.lower("doc_id").contains(F.lit(q))
    return rows.where(hit)


def paginate_documents(profile: DataFrame, query: str = "", page_size: int = 10, page: int = 1) -> DataFrame:
    """One page of the search results in file name order, with the page count."""
    _check_page(page_size, page)
    found = search_documents(profile, query)
    pages = page_count(found.count(), page_size)
    start = (page - 1) * page_size
    page_rows = found.orderBy("filename").offset(start).limit(page_size)
    ranked = rank_small(page_rows, [F.col("filename")], "position")
    return ranked.select(
        (F.col("position") + F.lit(start)).cast("bigint").alias("position"),
        "doc_id",
        "filename",
        F.lit(pages).cast("bigint").alias("page_count"),
    )


def _check_page(page_size: int, page: int) -> None:
    if page_size <= 0 or page <= 0:
        raise ValueError("page_size and page must be positive")


def scored_pairs(pairs: DataFrame) -> DataFrame:
    """Pair rows that carry a score."""
    return pairs.where(F.col("similarity").isNotNull())


def filter_pairs(
    pairs: DataFrame,
    min_score: float | None = None,
    lo: float = 0.0,
    hi: float = 1.0,
    keyword: str = "",
    ascending: bool = False,
    regex: bool = True,
) -> DataFrame:
    """Scored pairs in a score range and matching a name pattern, ranked for display.

    ``keyword`` (stripped, lower-cased) is a regular expression searched in
    the lower-cased names, or a literal substring with ``regex=False``.
    Ranking is distributed (:func:`global_rank`).
    """
    sim = F.col("similarity")
    kept = scored_pairs(pairs).where(sim.between(F.lit(lo), F.lit(hi)))
    if min_score is not None:
        kept = kept.where(sim >= F.lit(min_score))
    pattern = (keyword or "").strip().lower()
    if pattern:
        def found(name):
            lowered = F.lower(name)
            return F.coalesce(lowered.rlike(pattern) if regex else lowered.contains(F.lit(pattern)), F.lit(False))

        hit = found("doc1") | found("doc2")
        kept = kept.where(hit)
    order = [sim.asc() if ascending else sim.desc(), F.col("doc1").asc_nulls_last(), F.col("doc2").asc_nulls_last()]
    return global_rank(kept.select("doc1", "doc2", "similarity"), order).select("rank", "doc1", "doc2", "similarity")


def paginate_pairs(pairs: DataFrame, page_size: int = 20, page: int = 1, **filters) -> DataFrame:
    """One page of :func:`filter_pairs` rows and the page count."""
    _check_page(page_size, page)
    ranked = filter_pairs(pairs, **filters).persist()
    pages = page_count(ranked.count(), page_size)
    first, last = (page - 1) * page_size + 1, page * page_size
    return ranked.where(F.col("rank").between(first, last)).withColumn("page_count", F.lit(pages).cast("bigint"))


def top_pairs(pairs: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` best scored pairs with rank and a display label."""
    order = [F.col("similarity").desc(), F.col("doc1").asc_nulls_last(), F.col("doc2").asc_nulls_last()]
    top = scored_pairs(pairs).select("doc1", "doc2", "similarity").orderBy(*order).limit(n)
    label = F.concat(F.coalesce("doc1", F.lit("")), F.lit(PAIR_LABEL_ARROW), F.coalesce("doc2", F.lit("")))
    return rank_small(top, order).select("rank", "doc1", "doc2", "similarity", label.alias("label"))


def pair_kpis(pairs: DataFrame, corpus: DataFrame, min_score: float | None = None) -> DataFrame:
    """Headline figures: documents, pairs, mean and top score, connected documents."""
    total_docs = corpus.count()
    rows = pairs if min_score is None else pairs.where(F.col("similarity") >= F.lit(min_score))
    names = rows.select(F.explode(F.array("doc1", "doc2")).alias("name")).where(F.col("name").isNotNull())
    stats = rows.agg(
        F.count(F.lit(1)).alias("total_pairs"),
        F.avg("similarity").alias("avg"),
        F.max("similarity").alias("max"),
    )
    connected = names.agg(F.count_distinct("name").alias("connected_docs"))
    s = stats.first()
    c = connected.first()["connected_docs"]
    total = int(s["total_pairs"])

    def rounded(x):
        if total == 0:
            return 0.0
        return None if x is None else x

    out = corpus.sparkSession.createDataFrame(
        [(total_docs, total, rounded(s["avg"]), rounded(s["max"]), int(c or 0))],
        "total_docs bigint, total_pairs bigint, avg_similarity double, max_similarity double, connected_docs bigint",
    )
    return out.select(
        "total_docs",
        "total_pairs",
        F.bround("avg_similarity", 4).alias("avg_similarity"),
        F.bround("max_similarity", 4).alias("max_similarity"),
        "connected_docs",
    )


def match_histogram(pairs: DataFrame, bins: int = 25) -> DataFrame:
    """Scored pair values in equal-width bins, repeats included."""
    return equal_width_histogram(scored_pairs(pairs), "similarity", bins)


def graph_degrees(pairs: DataFrame, max_edges: int = 220) -> DataFrame:
    """Degrees in the undirected graph of the ``max_edges`` strongest pairs."""
    order = [F.col("similarity").desc(), F.col("doc1").asc_nulls_last(), F.col("doc2").asc_nulls_last()]
    named = scored_pairs(pairs).where(F.col("doc1").isNotNull() & F.col("doc2").isNotNull())
    top = named.select("doc1", "doc2", "similarity").orderBy(*order).limit(max_edges)
    nodes = top.select(F.explode(F.array("doc1", "doc2")).alias("doc_id")).distinct()
    edges = top.where(F.col("doc1") != F.col("doc2")).select(
        F.least("doc1", "doc2").alias("a"), F.greatest("doc1", "doc2").alias("b")
    ).distinct()
    ends = edges.select(F.col("a").alias("doc_id")).unionAll(edges.select(F.col("b").alias("doc_id")))
    degree = ends.groupBy("doc_id").agg(F.count(F.lit(1)).alias("degree"))
    return nodes.join(degree, "doc_id", "left").select(
        "doc_id", F.coalesce("degree", F.lit(0)).cast("bigint").alias("degree")
    )


DECILES = tuple(round(0.1 * i, 1) for i in range(1, 10))


def approx_score_quantiles(pairs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate deciles of scored pair values (rank error at most n/accuracy)."""
    values = scored_pairs(pairs)
    qs = list(DECILES)
    est = values.agg(F.percentile_approx("similarity", qs, accuracy).alias("v"), F.count(F.lit(1)).alias("n"))
    zipped = est.where(F.col("n") > 0).select(
        F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("v").alias("value"))).alias("z")
    )
    return zipped.select(F.col("z.q").cast("double").alias("q"), F.col("z.value").cast("double").alias("value"))


def export_cleanup(pairs: DataFrame) -> DataFrame:
    """One clean row per unordered pair: the latest valid score and how often it was seen."""
    sim = F.col("similarity")
    valid = pairs.where(
        F.col("doc1").isNotNull()
        & F.col("doc2").isNotNull()
        & (F.col("doc1") != F.col("doc2"))
        & sim.isNotNull()
        & (sim >= 0)
        & (sim <= 1)
    ).select(
        F.least("doc1", "doc2").alias("doc1"),
        F.greatest("doc1", "doc2").alias("doc2"),
        "similarity",
        F.struct("export_id", "line_no").alias("_at"),
    )
    return valid.groupBy("doc1", "doc2").agg(
        F.max_by("similarity", "_at").alias("similarity"), F.count(F.lit(1)).alias("occurrences")
    )


def pair_details(pairs: DataFrame, profile: DataFrame) -> DataFrame:
    """Scored pairs with both documents' character and word counts (null when unknown)."""
    p1 = profile.select(F.col("filename").alias("doc1"), F.col("chars").alias("chars1"), F.col("words").alias("words1"))
    p2 = profile.select(F.col("filename").alias("doc2"), F.col("chars").alias("chars2"), F.col("words").alias("words2"))
    rows = scored_pairs(pairs).select("doc1", "doc2", "similarity")
    joined = rows.join(p1, "doc1", "left").join(p2, "doc2", "left")
    return joined.select("doc1", "doc2", "similarity", "chars1", "words1", "chars2", "words2")


def _over_read_pairs(body: str) -> str:
    from shingleworks.sources.pairs import READ_PAIRS_SQL

    return f"WITH read_pairs AS ({READ_PAIRS_SQL})\n{body}"


# DuckDB statements of the browsing queries, over the raw export table.
TOP_PAIRS_SQL = _over_read_pairs("""
SELECT CAST(row_number() OVER (ORDER BY similarity DESC, doc1, doc2) AS BIGINT) AS rank, doc1, doc2, similarity,
       coalesce(doc1, '') || ' ' || chr(8596) || ' ' || coalesce(doc2, '') AS label
FROM read_pairs WHERE similarity IS NOT NULL
ORDER BY similarity DESC, doc1, doc2 LIMIT 20
""")

FILTER_PAIRS_SQL = _over_read_pairs("""
SELECT CAST(row_number() OVER (ORDER BY similarity DESC, doc1, doc2) AS BIGINT) AS rank, doc1, doc2, similarity
FROM read_pairs WHERE similarity IS NOT NULL AND similarity BETWEEN 0 AND 1
""")

EXPORT_CLEANUP_SQL = _over_read_pairs("""
SELECT least(doc1, doc2) AS doc1, greatest(doc1, doc2) AS doc2,
       arg_max(similarity, export_id * 1000000000 + line_no) AS similarity, CAST(count(*) AS BIGINT) AS occurrences
FROM read_pairs
WHERE doc1 IS NOT NULL AND doc2 IS NOT NULL AND doc1 <> doc2 AND similarity BETWEEN 0 AND 1
GROUP BY 1, 2
""")

GRAPH_DEGREES_SQL = _over_read_pairs("""
, top AS (
  SELECT doc1, doc2 FROM read_pairs
  WHERE similarity IS NOT NULL AND doc1 IS NOT NULL AND doc2 IS NOT NULL
  ORDER BY similarity DESC, doc1, doc2 LIMIT 220
), nodes AS (SELECT doc1 AS doc_id FROM top UNION SELECT doc2 FROM top),
edges AS (SELECT DISTINCT least(doc1, doc2) AS a, greatest(doc1, doc2) AS b FROM top WHERE doc1 <> doc2),
ends AS (SELECT a AS doc_id FROM edges UNION ALL SELECT b FROM edges)
SELECT n.doc_id, CAST(count(e.doc_id) AS BIGINT) AS degree
FROM nodes n LEFT JOIN ends e ON n.doc_id = e.doc_id GROUP BY n.doc_id
""")

PAGINATE_PAIRS_SQL = _over_read_pairs("""
, ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY similarity DESC, doc1, doc2) AS BIGINT) AS rank, doc1, doc2, similarity
  FROM read_pairs WHERE similarity IS NOT NULL AND similarity BETWEEN 0 AND 1
)
SELECT rank, doc1, doc2, similarity,
       CAST(greatest(1, ceil((SELECT count(*) FROM ranked) / 20.0)) AS BIGINT) AS page_count
FROM ranked WHERE rank BETWEEN 1 AND 20
""")

"""Corpus folder sources.

A corpus is a folder of UTF-8 ``.txt`` files.  Spark's ``binaryFile`` source
lists such a folder as rows ``(path, modificationTime, length, content)``; the
functions here take that listing (read live, or stored as a table) and turn it
into documents ``(doc_id, text, n_bytes)`` decoded the way the project reads
its files: invalid UTF-8 bytes dropped, CRLF and lone CR turned into LF, the
byte-order mark kept, the file name (URL-decoded, with its suffix) as the id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shingleworks.functions.text import normalize_newlines

LISTING_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def read_corpus_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List a corpus folder with the ``binaryFile`` source (not recursive).

    Spark's file sources skip names starting with ``_`` or ``.``; a listing
    made by another tool can be passed to :func:`scan_text_corpus` instead.
    """
    return spark.read.format("binaryFile").option("recursiveFileLookup", "false").load(folder)


def _folder_prefix(folder: str) -> str:
    return folder.rstrip("/") + "/"


def _relative_name(path: Column, folder: str) -> Column:
    prefix = _folder_prefix(folder)
    return F.when(path.startswith(prefix), F.substring(path, len(prefix) + 1, 1 << 30))


def decode_file_name(encoded: Column) -> Column:
    """URL-decode a listed file name; ``+`` stays ``+`` (it is not a space here)."""
    protected = F.replace(encoded, F.lit("+"), F.lit("%2B"))
    return F.coalesce(F.try_url_decode(protected), encoded)


def decode_text(content: Column) -> Column:
    """Bytes to text: invalid UTF-8 dropped, CRLF and lone CR turned into LF."""
    # Genuine U+FFFD characters step aside while invalid bytes become that character and go.
    aside, mark = F.lit("\ufdd0"), F.lit("\ufffd")
    valid = F.make_valid_utf8(F.replace(content.cast("string"), mark, aside))
    return normalize_newlines(F.replace(F.replace(valid, mark, F.lit("")), aside, mark))


def classify_listing(listing: DataFrame, folder: str) -> DataFrame:
    """Each listed file with its decoded name and why it is or is not a document.

    ``reason`` is null for a corpus document, else ``outside_folder``,
    ``in_subfolder`` or ``not_txt`` (only a lower-case ``.txt`` suffix counts).
    """
    rel = _relative_name(F.col("path"), folder)
    name = decode_file_name(rel)
    return listing.select(
        "path",
        "modificationTime",
        "length",
        "content",
        name.alias("name"),
        F.when(rel.isNull(), F.lit("outside_folder"))
        .when(rel.contains("/"), F.lit("in_subfolder"))
        .when(~name.endswith(".txt"), F.lit("not_txt"))
        .alias("reason"),
    )


def _in_folder(listing: DataFrame, folder: str) -> DataFrame:
    # A plain prefix test that the Parquet reader can use to skip row groups.
    return listing.where(F.col("path").startswith(_folder_prefix(folder)))


def scan_text_corpus(listing: DataFrame, folder: str) -> DataFrame:
    """One row per ``*.txt`` file directly inside ``folder``: ``doc_id, text, n_bytes``."""
    files = classify_listing(_in_folder(listing, folder), folder).where(F.col("reason").isNull())
    return files.select(
        F.col("name").alias("doc_id"),
        decode_text(F.col("content")).alias("text"),
        F.col("length").cast("bigint").alias("n_bytes"),
    )


def corpus_with_times(listing: DataFrame, folder: str) -> DataFrame:
    """Like :func:`scan_text_corpus`, keeping each file's modification time."""
    files = classify_listing(_in_folder(listing, folder), folder).where(F.col("reason").isNull())
    return files.select(
        F.col("name").alias("doc_id"),
        decode_text(F.col("content")).alias("text"),
        F.col("length").cast("bigint").alias("n_bytes"),
        F.col("modificationTime").alias("modified_at"),
    )


def skipped_files_report(listing: DataFrame, folder: str) -> DataFrame:
    """How many listed files were not read as documents, and why."""
    return (
        classify_listing(listing, folder)
        .where(F.col("reason").isNotNull())
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("files"))
    )


def scan_text_lines(corpus: DataFrame) -> DataFrame:
    """One row per line: ``doc_id`` (file stem), ``line_no`` from 1, ``line``.

    A final LF does not start another line and an empty text has no lines.
    """
    body = F.regexp_replace(F.col("text"), r"\n\z", "")
    lines = F.when(F.length(F.col("text")) == 0, F.array().cast("array<string>")).otherwise(
        F.split(body, "\n", -1)
    )
    return corpus.select(
        file_stem(F.col("doc_id")).alias("doc_id"),
        F.posexplode(lines).alias("pos", "line"),
    ).select("doc_id", (F.col("pos") + 1).cast("int").alias("line_no"), "line")


def file_stem(name: Column) -> Column:
    """File name without its final ``.txt``."""
    return F.regexp_replace(name, r"\.txt$", "")


def first_documents(corpus: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` documents with the smallest ids in code point order."""
    if n < 0:
        raise ValueError("n must not be negative")
    return corpus.orderBy("doc_id").limit(n)

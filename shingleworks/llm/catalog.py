"""Named queries over a folder of tables; each takes ``(spark, tables_dir)``.

Token queries read the vocabulary files in the folder that the environment
variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shingleworks.llm.alignment import align_tokens
from shingleworks.llm.host_reputation import judge_urls, url_path
from shingleworks.llm.importance import resample
from shingleworks.llm.mixing import mix_sources
from shingleworks.llm.packing import pack
from shingleworks.llm.page_text import page_text
from shingleworks.llm.piecewise_hash import fingerprint_edits
from shingleworks.llm.repeats import remove_repeats
from shingleworks.llm.set_join import similar_documents
from shingleworks.llm.tokens import count_tokens, token_pieces
from shingleworks.llm.vector_join import near_vectors
from shingleworks.llm.warc import read_warc, write_warc
from shingleworks.session import scratch_path, table_path

URL_RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/")]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of 150% of the corpus takes, with sources weighted 5, 2, 1."""
    mixed = mix_sources(_table(spark, tables_dir, "documents"), weights=(5, 2, 1), share=1.5, most=2.0)
    return mixed.select("row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and classes of embeddings with a cosine of 0.95 or more."""
    return near_vectors(_table(spark, tables_dir, "embeddings"), cosine=0.95)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and byte-level BPE tokens of each document, and whether it exceeds 512 tokens."""
    counts = count_tokens(_table(spark, tables_dir, "documents"), _tokenizer("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 512)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages as WARC files, read these back and list each page's record."""
    path = scratch_path(spark, "warc")
    write_warc(_table(spark, tables_dir, "pages"), path)

    def page(uri: str) -> Column:
        return F.regexp_extract(uri, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")

    records = read_warc(spark, path, with_payload=False).where("problem is null")
    return records.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))


def target_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that importance resampling draws, with good and harmless labelled documents as the target."""
    examples = _table(spark, tables_dir, "labels").selectExpr("doc_id", "quality = 1 and toxic = 0 as good")
    return resample(_table(spark, tables_dir, "documents"), examples)


def similar_document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classes of documents whose sets of 4-word n-grams have a Jaccard similarity of 0.85 or more."""
    return similar_documents(_table(spark, tables_dir, "documents"), size=4, percent=85)


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block each page by URL rules, else by its host's share of pages with good and harmless text.

    The number that ends a page's path is the id of its document, whose label
    tells the outcome.  Pages without a labelled document don't count.
    """
    pages = _table(spark, tables_dir, "pages").select("page_id", "url")
    labels = _table(spark, tables_dir, "labels").selectExpr("doc_id", "quality = 1 and toxic = 0 as good")
    document = F.regexp_extract(url_path(F.col("url")), r"/(\d+)(\.\w+)?/?$", 1).try_cast("long")
    labelled = pages.select("url", document.alias("doc_id")).join(labels, "doc_id").select("url", "good")
    outcomes = pages.select("url", F.lit(None).cast("boolean").alias("good")).unionAll(labelled)  # lists all hosts
    return judge_urls(pages, outcomes, URL_RULES).select("row.page_id", "host", "path", "rule", "verdict", "share")


def repeated_text_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats elsewhere, and a digest of what is left.

    Every byte in a 200-byte string that starts at two positions or more goes,
    the first copy included.
    """
    rows = remove_repeats(_table(spark, tables_dir, "documents"), length=200, keep_first=False)
    return rows.select(
        F.col("row.doc_id"),
        F.coalesce(F.octet_length("row.text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.col("cut.n_removed"),
        F.col("cut.n_spans"),
        F.sha2("cut.kept", 256).alias("kept_sha256"),
    )


def packed_sequences(spark: SparkSession, tables_dir: str, documents: DataFrame | None = None) -> DataFrame:
    """Place the tokens of all documents in sequences of 4096, each text followed by id 1."""
    docs = _table(spark, tables_dir, "documents") if documents is None else documents
    pieces = token_pieces(docs, _tokenizer("word_bpe_49k.json"), longest=4096, end_id=1)
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), 4096)


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piecewise hashes of all documents, of edited copies and their likeness."""
    return fingerprint_edits(_table(spark, tables_dir, "documents"))


def article_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page, without menus, notices, adverts, forms and reader comments."""
    pages = _table(spark, tables_dir, "pages")
    return pages.select("page_id", "url", page_text(F.col("html")).alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece vocabulary correspond in each document."""
    return align_tokens(_table(spark, tables_dir, "documents"), _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model"))

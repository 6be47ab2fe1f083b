"""From a raw document table to packed training sequences, in five stages.

Each stage takes ``(spark, docs, tables_dir)``, works on all documents that the
stage before it kept, and returns a table of the same columns; the last returns
the placed pieces.  Between stages the table is written and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shingleworks.llm.catalog import packed_sequences
from shingleworks.llm.importance import resample
from shingleworks.llm.mixing import mix_sources, repeat_rows
from shingleworks.llm.repeats import remove_repeats
from shingleworks.llm.set_join import similar_documents
from shingleworks.llm.tables import written
from shingleworks.session import table_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop what doesn't look like the good labelled documents."""
    examples = spark.read.parquet(table_path(tables_dir, "labels")).selectExpr("doc_id", "quality = 1 and toxic = 0 as good")
    return docs.join(resample(docs, examples).select("doc_id"), "doc_id", "left_semi")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each class that links of 0.8 Jaccard similarity on 5-word n-grams make."""
    copies = similar_documents(docs, size=5, percent=80).where("component_id != doc_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti")


def drop_repeated_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take passages of 200 bytes or more out of all documents but the first that has them."""
    rows = remove_repeats(docs, length=200, keep_first=True, characters=True)
    text = F.when(F.col("row.text").isNotNull(), F.col("cut.kept").cast("string"))
    return rows.select("row.*", text.alias("_left")).withColumns({"text": F.col("_left"), "n_chars": F.length("_left").cast("long")}).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take each source as often as its weight asks; a document taken twice stands twice."""
    return repeat_rows(mix_sources(docs, weights=(5, 2, 1), share=1.5, most=2.0))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place all tokens in sequences of 4096."""
    return packed_sequences(spark, tables_dir, docs)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near duplicates", drop_near_duplicates),
    ("repeated text", drop_repeated_text),
    ("source mix", mix),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs

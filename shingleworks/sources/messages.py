"""Document messages on the ``documents`` topic.

Rows have the Kafka source schema ``key, value, topic, partition, offset,
timestamp, timestampType``; ``value`` is UTF-8 JSON ``{doc_id, text}``,
optionally with ``filename`` and ``timestamp``.  JSON is parsed into Spark's
VARIANT type so that field types (string or not, null or missing) can be told
apart exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shingleworks.functions.text import is_blank, strip_ws

MESSAGE_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"
)
TOPIC = "documents"


def utc_iso_text(ts: Column) -> Column:
    """A timestamp as UTC text like ``2026-03-08T02:30:00.000000``.

    It is built from the microseconds since 1970, so the session's time zone and
    its clock changes have no part in it.
    """
    micros = F.unix_micros(ts)
    day = F.floor(micros / F.lit(86_400_000_000)).cast("int")
    rest = F.pmod(micros, F.lit(86_400_000_000))
    second = F.floor(rest / 1_000_000)
    clock = F.format_string("%02d:%02d:%02d.%06d", F.floor(second / 3600), F.floor(second / 60) % 60, second % 60, rest % 1_000_000)
    return F.when(ts.isNotNull(), F.concat(F.date_add(F.lit("1970-01-01").cast("date"), day).cast("string"), F.lit("T"), clock))


def utc_name_text(ts: Column) -> Column:
    """The same moment as it stands in file names: ``20260308_023000_000000``."""
    return F.translate(utc_iso_text(ts), "T.-:", "__")


def parse_json(text: Column, spark: SparkSession) -> Column:
    """JSON text as a VARIANT, or null; of a repeated key the last value counts."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return F.try_parse_json(text)


def _json_kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def parsed_messages(raw: DataFrame) -> DataFrame:
    """Every message with its parse: ``ok_utf8``, ``is_object``, ``text_kind``, ``doc_id``, ``text``."""
    value_text = raw["value"].cast("string")
    ok_utf8 = F.is_valid_utf8(value_text)
    v = F.when(ok_utf8, parse_json(value_text, raw.sparkSession))
    is_object = F.coalesce(_json_kind(v).startswith("OBJECT"), F.lit(False))
    text_v = F.try_variant_get(v, "$.text", "variant")
    text_kind = F.when(is_object, F.coalesce(_json_kind(text_v), F.lit("MISSING")))
    id_v = F.try_variant_get(v, "$.doc_id", "variant")
    doc_id = F.when(is_object & ~F.is_variant_null(id_v), F.try_variant_get(id_v, "$", "string"))
    text = F.when(text_kind == "STRING", F.try_variant_get(text_v, "$", "string"))
    return raw.select(
        "partition",
        "offset",
        "timestamp",
        "value",
        F.coalesce(ok_utf8, F.lit(False)).alias("ok_utf8"),
        is_object.alias("is_object"),
        text_kind.alias("text_kind"),
        doc_id.alias("doc_id"),
        text.alias("text"),
    )


def decode_messages(raw: DataFrame) -> DataFrame:
    """``partition, offset, doc_id, text`` of messages that are JSON objects with string text."""
    p = parsed_messages(raw)
    return p.where(F.col("text").isNotNull()).select("partition", "offset", "doc_id", "text")


def _derived_id() -> Column:
    return F.concat(
        F.lit("doc_"),
        utc_name_text(F.col("timestamp")),
        F.lit("_"),
        F.col("partition").cast("string"),
        F.lit("_"),
        F.col("offset").cast("string"),
    )


def clean_messages(raw: DataFrame) -> DataFrame:
    """Messages fit for the corpus: text stripped, blanks dropped, missing ids derived."""
    p = parsed_messages(raw).where(F.col("text").isNotNull())
    stripped = p.withColumn("text", strip_ws(F.col("text"))).where(F.length("text") > 0)
    doc_id = F.when(F.col("doc_id").isNull() | (F.col("doc_id") == ""), _derived_id()).otherwise(F.col("doc_id"))
    return stripped.select("partition", "offset", doc_id.alias("doc_id"), "text", "timestamp")


def quarantine_messages(raw: DataFrame) -> DataFrame:
    """Messages that cannot become documents, with ``reason`` ``bad_json`` or ``no_text``."""
    p = parsed_messages(raw)
    bad_json = ~F.col("is_object")
    no_text = F.col("text").isNull() | is_blank(F.col("text"))
    reason = F.when(bad_json, F.lit("bad_json")).when(no_text, F.lit("no_text"))
    return p.select(
        "partition",
        "offset",
        reason.alias("reason"),
        F.make_valid_utf8(F.col("value").cast("string")).alias("raw"),
    ).where(F.col("reason").isNotNull())


def message_redeliveries(raw: DataFrame) -> DataFrame:
    """Values delivered more than once: MD5, decoded id, copies and first time seen."""
    p = parsed_messages(raw).select(
        F.md5("value").alias("value_md5"),
        F.length("value").alias("_n"),
        F.when(F.col("text").isNotNull(), F.col("doc_id")).alias("doc_id"),
        "timestamp",
    )
    groups = p.groupBy("value_md5", "_n").agg(
        F.first("doc_id", ignorenulls=True).alias("doc_id"),
        F.count(F.lit(1)).alias("copies"),
        F.min("timestamp").alias("first_seen"),
    )
    return groups.where(F.col("copies") >= 2).select("value_md5", "doc_id", "copies", "first_seen")


def encode_document_messages(saved: DataFrame, *keep: str) -> DataFrame:
    """JSON message values for saved documents ``request_id, item_no, file, text, received_at``; ``keep`` names more columns."""
    body = F.struct(
        F.regexp_replace("file", r"\.txt$", "").alias("doc_id"),
        F.col("file").alias("filename"),
        F.col("text").alias("text"),
        utc_iso_text(F.col("received_at")).alias("timestamp"),
    )
    return saved.select("request_id", "item_no", *keep, F.to_json(body).alias("value"))


def publish_messages(messages: DataFrame, bootstrap_servers: str, topic: str = TOPIC) -> None:
    """Send ``value`` rows to a Kafka topic (needs the Kafka connector on the classpath)."""
    (
        messages.select(F.col("value").cast("binary").alias("value"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .save()
    )


def write_message_log(messages: DataFrame, path: str) -> None:
    """Store message values as a JSON-lines folder, the form a file-fed stream reads."""
    messages.select("value").write.mode("overwrite").text(path)


# DuckDB statement of message_redeliveries over the raw topic table ``doc_messages``.
MESSAGE_REDELIVERIES_SQL = r"""
WITH m AS (
  SELECT value, timestamp,
         try(decode(value)) AS txt
  FROM doc_messages
), p AS (
  SELECT value, timestamp,
         CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT'
                   AND json_type(txt, '$.text') = 'VARCHAR'
              THEN CASE WHEN json_type(txt, '$.doc_id') IN ('NULL') THEN NULL
                        WHEN json_type(txt, '$.doc_id') = 'VARCHAR' THEN json_extract_string(txt, '$.doc_id')
                        ELSE json_extract(txt, '$.doc_id')::VARCHAR END END AS doc_id
  FROM m
)
SELECT md5(value) AS value_md5, any_value(doc_id) AS doc_id, CAST(count(*) AS BIGINT) AS copies, min(timestamp) AS first_seen
FROM p GROUP BY value HAVING count(*) >= 2
"""

# DuckDB statements of decode_messages and clean_messages over ``doc_messages``.
_DECODED_SQL = r"""
WITH m AS (SELECT partition, "offset", timestamp, try(decode(value)) AS txt FROM doc_messages)
SELECT partition, "offset", timestamp,
       CASE WHEN json_type(txt, '$.doc_id') = 'NULL' THEN NULL
            WHEN json_type(txt, '$.doc_id') = 'VARCHAR' THEN json_extract_string(txt, '$.doc_id')
            ELSE json_extract(txt, '$.doc_id')::VARCHAR END AS doc_id,
       json_extract_string(txt, '$.text') AS text
FROM m
WHERE txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT' AND json_type(txt, '$.text') = 'VARCHAR'
"""

DECODE_MESSAGES_SQL = f"""WITH d AS ({_DECODED_SQL})
SELECT partition, "offset", doc_id, text FROM d"""

_WS_RE2 = r"[\t\n\x{0b}\x{0c}\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

CLEAN_MESSAGES_SQL = f"""WITH d AS ({_DECODED_SQL}),
s AS (SELECT partition, "offset", timestamp, doc_id, regexp_replace(text, '^{_WS_RE2}+|{_WS_RE2}+$', '', 'g') AS text FROM d)
SELECT partition, "offset",
       CASE WHEN doc_id IS NULL OR doc_id = '' THEN 'doc_' || strftime(timestamp, '%Y%m%d_%H%M%S_%f') || '_' || partition || '_' || "offset"
            ELSE doc_id END AS doc_id,
       text, timestamp
FROM s WHERE length(text) > 0
"""


def whitespace_re2() -> str:
    """The white-space class in RE2 syntax, for the DuckDB statements."""
    return _WS_RE2

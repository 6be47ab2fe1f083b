"""Named queries over a folder of tables.

Each function takes ``(spark, tables_dir)``, reads the tables it needs from
``tables_dir`` (``raw_files``, ``doc_messages``, ``upload_requests``,
``pair_exports`` as Parquet) and returns a DataFrame.  Jobs that also write
tables put them in a fresh folder below the session's checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shingleworks.operators import bag_of_words as bow
from shingleworks.operators import clusters, evaluation, explore
from shingleworks.operators import similarity as sim
from shingleworks.operators.containment import contained_documents as find_contained
from shingleworks.operators.evidence import copy_lineage as trace_copies
from shingleworks.operators.evidence import matching_passages as find_passages
from shingleworks.operators.related import related_documents as find_related
from shingleworks.operators.revisions import audit_pairs
from shingleworks.operators.revisions import document_revisions as compare_revisions
from shingleworks.operators.stored_corpus import build_index, match_arrivals
from shingleworks.operators.upload_review import lost_uploads as find_lost
from shingleworks.plans import batch_jobs
from shingleworks.session import scratch_path, spread, table_path
from shingleworks.sources import corpus as corpus_src
from shingleworks.sources import messages as msg
from shingleworks.sources import pairs as pair_src
from shingleworks.sources import uploads as up
from shingleworks.sources.messages import whitespace_re2 as messages_sql_ws

# Where the service keeps its corpus files; listed paths below it are documents.
CORPUS_FOLDER = "file:/srv/corpus/raw"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corpus_src.scan_text_corpus(table(spark, tables_dir, "raw_files"), CORPUS_FOLDER)


def stored_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pair_src.read_pairs(table(spark, tables_dir, "pair_exports"))


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "doc_messages")


def requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "upload_requests")


# ---------------------------------------------------------------- sources


def scan_text_corpus(spark, tables_dir):
    """Corpus documents (doc_id, text, n_bytes) of the listed folder, decoded as the service reads files."""
    return corpus(spark, tables_dir)


def corpus_skip_report(spark, tables_dir):
    """Listed files that are not corpus documents, counted by reason."""
    return corpus_src.skipped_files_report(table(spark, tables_dir, "raw_files"), CORPUS_FOLDER)


def scan_text_lines(spark, tables_dir):
    """One row per line of every document, tagged with the file stem, for line-level matching."""
    return corpus_src.scan_text_lines(corpus(spark, tables_dir))


def first_documents(spark, tables_dir, n: int = 100):
    """The first n documents by name, the corpus a limited run works on."""
    return corpus_src.first_documents(corpus(spark, tables_dir), n)


def read_pairs(spark, tables_dir):
    """Stored pair exports as typed rows; unparsable scores become null."""
    return stored_pairs(spark, tables_dir)


def write_pairs(spark, tables_dir):
    """Near-duplicate pairs written as CSV and Parquet, returned as read back from the CSV."""
    pairs = sim.near_duplicate_pairs(corpus(spark, tables_dir))
    return batch_jobs.write_pairs_roundtrip(pairs, scratch_path(spark, "write_pairs"))


def pair_report(spark, tables_dir):
    """The run's text report (counters, then the best 500 pairs), also written as one text file."""
    return batch_jobs.report_run(corpus(spark, tables_dir), scratch_path(spark, "pair_report"))


def decode_messages(spark, tables_dir):
    """Topic messages parsed to (doc_id, text); messages without string text are dropped."""
    return msg.decode_messages(messages(spark, tables_dir))


def clean_messages(spark, tables_dir):
    """Messages fit for the corpus: text stripped, blanks dropped, missing ids derived from the topic position."""
    return msg.clean_messages(messages(spark, tables_dir))


def message_redeliveries(spark, tables_dir):
    """Message values delivered more than once, so consumers can prove idempotence."""
    return msg.message_redeliveries(messages(spark, tables_dir))


def encode_messages(spark, tables_dir):
    """Encode saved uploads as topic messages and publish them to a message log folder."""
    encoded = msg.encode_document_messages(up.saved_uploads(requests(spark, tables_dir))).persist()
    msg.write_message_log(encoded, scratch_path(spark, "document_topic"))
    return encoded


def flatten_uploads(spark, tables_dir):
    """One row per submitted document of every upload request, single or batch."""
    return up.flatten_uploads(requests(spark, tables_dir))


def safe_filenames(spark, tables_dir):
    """The stored file name of every submitted document."""
    return up.safe_filenames(requests(spark, tables_dir))


def upload_receipts(spark, tables_dir):
    """Saved / skipped / rejected receipt of every submitted document or request."""
    return up.upload_receipts(requests(spark, tables_dir))


def upload_responses(spark, tables_dir):
    """The HTTP status, message and count the upload service answers each request with."""
    return up.upload_responses(requests(spark, tables_dir))


def upload_ingest(spark, tables_dir):
    """Upload receipts, with saved documents merged into a corpus store and published as messages."""
    return batch_jobs.upload_ingest(requests(spark, tables_dir), scratch_path(spark, "upload_ingest"))


def corpus_upsert(spark, tables_dir):
    """Merge files, saved uploads and cleaned messages into a stored corpus table."""
    from shingleworks.operators.corpus_merge import CorpusStore, file_writes, message_writes, upload_writes

    files = corpus_src.corpus_with_times(table(spark, tables_dir, "raw_files"), CORPUS_FOLDER)
    store = CorpusStore(spark, scratch_path(spark, "corpus_store"))
    store.merge(file_writes(files), batch_id=0)
    store.merge(upload_writes(up.saved_uploads(requests(spark, tables_dir))), batch_id=1)
    store.merge(message_writes(msg.clean_messages(messages(spark, tables_dir))), batch_id=2)
    return store.current()


# ---------------------------------------------------------------- text features


def tokenize(spark, tables_dir):
    """Lower-case a-z tokens of each document."""
    return sim.tokenize(corpus(spark, tables_dir))


def remove_stop_words(spark, tables_dir):
    """Tokens without the 102 stop words, order and repeats kept."""
    return sim.content_tokens(corpus(spark, tables_dir))


def shingles(spark, tables_dir, k: int = 2):
    """Sorted distinct word k-grams (k = 2) of each document."""
    return sim.shingle_sets(corpus(spark, tables_dir), k)


def minhash_signatures(spark, tables_dir, num_hash: int = 50):
    """The 50-entry MD5 MinHash signature of each document's shingle set."""
    return sim.CorpusSketch(corpus(spark, tables_dir), num_hash=num_hash).doc_signatures()


def lsh_buckets(spark, tables_dir, bands: int = 10, rows: int = 5):
    """One LSH bucket key per document and band (10 bands of 5 entries)."""
    return sim.CorpusSketch(corpus(spark, tables_dir)).doc_bands(bands, rows)


def word_tokens(spark, tables_dir, whitespace_only: bool = False):
    """Bag-of-words terms of each document (non-word split, English stop words removed)."""
    return bow.word_tokens(corpus(spark, tables_dir), whitespace_only)


def hashed_term_vectors(spark, tables_dir):
    """Hashed term slots and counts of each document (2^18 slots)."""
    return bow.hashed_term_vectors(corpus(spark, tables_dir))


def vector_minhash(spark, tables_dir):
    """The MinHash values (5 tables) of each document's hashed words, on which the bag-of-words joins work."""
    return bow.vector_minhash(corpus(spark, tables_dir))


# ---------------------------------------------------------------- joins


def candidate_pairs(spark, tables_dir):
    """Document pairs sharing at least one LSH bucket."""
    return sim.CorpusSketch(corpus(spark, tables_dir)).candidate_pairs()


def score_pairs(spark, tables_dir):
    """Exact shingle Jaccard of every candidate pair."""
    return sim.CorpusSketch(corpus(spark, tables_dir)).scored_candidates()


def near_duplicate_pairs(spark, tables_dir):
    """The flagship: banded candidates confirmed by exact Jaccard >= 0.5."""
    return sim.near_duplicate_pairs(corpus(spark, tables_dir))


def near_duplicate_pairs_at(spark, tables_dir, threshold: float = 0.8):
    """Near-duplicate pairs at a similarity threshold of the user's choice."""
    return sim.near_duplicate_pairs(corpus(spark, tables_dir), threshold=threshold)


def near_duplicate_run(spark, tables_dir):
    """The batch job: pairs CSV and Parquet, text report and counters written; pairs returned."""
    return batch_jobs.near_duplicate_run(corpus(spark, tables_dir), scratch_path(spark, "near_duplicate_run"))


def all_pairs_similarity(spark, tables_dir, n: int = 20):
    """Exact Jaccard of every pair among the first n documents, zeros included."""
    return sim.all_pairs_similarity(corpus(spark, tables_dir), n)


def exact_similarity_join(spark, tables_dir, threshold: float = 0.5):
    """All pairs with exact Jaccard >= 0.5 over the whole corpus, no banding misses."""
    return sim.CorpusSketch(corpus(spark, tables_dir)).exact_similarity_join(threshold)


def signature_agreement(spark, tables_dir):
    """Signature agreement against exact Jaccard for every candidate pair."""
    return evaluation.signature_agreement(corpus(spark, tables_dir))


def bag_of_words_pairs(spark, tables_dir):
    """Whole-document bag-of-words pairs (5 hash tables, distance below 0.8), best first."""
    return bow.bag_of_words_pairs(corpus(spark, tables_dir))


def distance_join(spark, tables_dir):
    """White-space-word MinHash distance self-join: both orders and self pairs."""
    return bow.distance_join(corpus(spark, tables_dir))


def word_overlap_batch_run(spark, tables_dir):
    """Line pairs across files by bag-of-words MinHash, written as one CSV folder, best first."""
    return batch_jobs.word_overlap_batch_run(corpus(spark, tables_dir), scratch_path(spark, "word_overlap"))


def latest_message_documents(spark, tables_dir):
    """The latest cleaned message per document id, named doc_id + '.txt'."""
    cleaned = msg.clean_messages(messages(spark, tables_dir))
    order = F.struct("timestamp", "partition", "offset")
    latest = cleaned.groupBy("doc_id").agg(F.max_by("text", order).alias("text"))
    return latest.select(F.concat("doc_id", F.lit(".txt")).alias("doc_id"), "text")


def incremental_matches(spark, tables_dir):
    """Near-duplicate pairs that involve a newly arrived document, without old-with-old work."""
    stored = build_index(spread(corpus(spark, tables_dir), "doc_id"), scratch_path(spark, "incremental_matches"))
    return match_arrivals(stored, latest_message_documents(spark, tables_dir))


def contained_documents(spark, tables_dir, containment: float = 0.8):
    """Documents of which a much longer one has at least 80% of the shingles, such as excerpts and quoted reports."""
    return find_contained(corpus(spark, tables_dir), containment)


def copy_lineage(spark, tables_dir):
    """The parent and the original of every copied or edited document, through the chain of earlier near copies."""
    return trace_copies(corpus_src.corpus_with_times(table(spark, tables_dir, "raw_files"), CORPUS_FOLDER))


def matching_passages(spark, tables_dir):
    """The longest passage that both documents of each near-duplicate pair contain."""
    return find_passages(corpus(spark, tables_dir))


def document_revisions(spark, tables_dir):
    """How much each message changed its document, so that consumers can skip edits that change nothing."""
    return compare_revisions(msg.clean_messages(spread(messages(spark, tables_dir))))


def stored_pair_audit(spark, tables_dir):
    """Each cleaned stored pair against today's corpus: missing documents and outdated scores."""
    return audit_pairs(explore.export_cleanup(stored_pairs(spark, tables_dir)), corpus(spark, tables_dir))


def upload_near_duplicates(spark, tables_dir):
    """Saved uploads that nearly duplicate a stored corpus document."""
    saved = up.saved_uploads(requests(spark, tables_dir))
    probes = saved.select(F.struct("request_id", "item_no", "file").alias("doc_id"), "text")
    found = sim.cross_matches(sim.CorpusSketch(probes, from_scan=False), sim.CorpusSketch(corpus(spark, tables_dir)))
    return found.select(
        "left_id.request_id", "left_id.item_no", "left_id.file", F.col("right_id").alias("doc_id"), "similarity"
    )


def related_documents(spark, tables_dir, k: int = 5):
    """The k most similar other documents of each document, so that readers can go on from any of them."""
    return find_related(corpus(spark, tables_dir), k)


def admit_uploads(spark, tables_dir):
    """Which uploads a store free of near duplicates takes, in order of arrival; their texts are written as a table."""
    saved = up.saved_uploads(requests(spark, tables_dir))
    return batch_jobs.admit_uploads(saved, corpus(spark, tables_dir), scratch_path(spark, "admit_uploads"))


def lost_uploads(spark, tables_dir):
    """Saved uploads whose content is gone because later writes took their file names."""
    return find_lost(up.saved_uploads(requests(spark, tables_dir)), corpus_upsert(spark, tables_dir))


# ---------------------------------------------------------------- evaluation


def run_metrics(spark, tables_dir):
    """The four run counters: documents, buckets, candidates, matches."""
    return evaluation.run_metrics(corpus(spark, tables_dir))


def token_count_histogram(spark, tables_dir):
    """Tokens per document in 15 equal-width bins."""
    return evaluation.token_count_histogram(corpus(spark, tables_dir))


def bucket_size_histogram(spark, tables_dir):
    """Documents per LSH bucket in 15 equal-width bins."""
    return evaluation.bucket_size_histogram(corpus(spark, tables_dir))


def all_pairs_histogram(spark, tables_dir):
    """Exact all-pairs scores among the first 20 documents in 15 bins."""
    return evaluation.all_pairs_histogram(corpus(spark, tables_dir))


def evaluation_summary(spark, tables_dir):
    """Brute force against LSH on the first 20 documents: sizes and times."""
    return evaluation.evaluation_summary(corpus(spark, tables_dir))


def evaluation_run(spark, tables_dir):
    """The evaluation job: summary row returned, its three histograms written."""
    return batch_jobs.evaluation_run(corpus(spark, tables_dir), scratch_path(spark, "evaluation_run"))


def lsh_recall(spark, tables_dir):
    """Found against exact pairs per score band."""
    return evaluation.lsh_recall(corpus(spark, tables_dir))


def band_setting_sweep(spark, tables_dir):
    """Candidates, matches and recall for several band splits of the 50 hashes."""
    return evaluation.band_setting_sweep(corpus(spark, tables_dir))


def common_shingles(spark, tables_dir):
    """The 100 shingles held by the most documents."""
    return evaluation.common_shingles(corpus(spark, tables_dir))


def approx_distinct_shingles(spark, tables_dir):
    """HyperLogLog estimates of distinct shingles and distinct shingle sets."""
    return evaluation.approx_distinct_shingles(corpus(spark, tables_dir))


def match_degree_ranking(spark, tables_dir):
    """Documents with the most near duplicates."""
    return evaluation.match_degree_ranking(corpus(spark, tables_dir))


def duplicate_clusters(spark, tables_dir):
    """Connected components of the near-duplicate graph."""
    return clusters.duplicate_clusters(corpus(spark, tables_dir))


def dedup_corpus(spark, tables_dir):
    """One document per near-duplicate cluster plus every unmatched one, written as a table."""
    out = scratch_path(spark, "dedup_corpus")
    clusters.dedup_corpus(corpus(spark, tables_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def exact_copy_groups(spark, tables_dir):
    """Documents whose texts are byte-for-byte equal to another's."""
    return clusters.exact_copy_groups(corpus(spark, tables_dir))


# ---------------------------------------------------------------- exploration


def document_profile(spark, tables_dir):
    """Name, character and word counts and a preview of each document."""
    return explore.document_profile(corpus(spark, tables_dir))


def search_documents(spark, tables_dir, query: str = ""):
    """Documents whose name contains the query, case ignored."""
    return explore.search_documents(explore.document_profile(corpus(spark, tables_dir)), query)


def paginate_documents(spark, tables_dir, query: str = "", page_size: int = 10, page: int = 1):
    """One page of the document search in name order, with the page count."""
    return explore.paginate_documents(explore.document_profile(corpus(spark, tables_dir)), query, page_size, page)


def filter_pairs(spark, tables_dir, **params):
    """Stored pairs filtered by score and name pattern, ranked for display."""
    return explore.filter_pairs(stored_pairs(spark, tables_dir), **params)


def paginate_pairs(spark, tables_dir, page_size: int = 20, page: int = 1):
    """One page of the ranked pair list, with the page count."""
    return explore.paginate_pairs(stored_pairs(spark, tables_dir), page_size, page)


def top_pairs(spark, tables_dir, n: int = 20):
    """The 20 best stored pairs with display labels."""
    return explore.top_pairs(stored_pairs(spark, tables_dir), n)


def pair_kpis(spark, tables_dir, min_score: float | None = None):
    """Headline figures of the stored pairs."""
    return explore.pair_kpis(stored_pairs(spark, tables_dir), corpus(spark, tables_dir), min_score)


def match_histogram(spark, tables_dir):
    """Stored pair scores in 25 equal-width bins."""
    return explore.match_histogram(stored_pairs(spark, tables_dir))


def graph_degrees(spark, tables_dir, max_edges: int = 220):
    """Degrees in the graph of the 220 strongest stored pairs."""
    return explore.graph_degrees(stored_pairs(spark, tables_dir), max_edges)


def approx_score_quantiles(spark, tables_dir):
    """Approximate deciles of stored pair scores."""
    return explore.approx_score_quantiles(stored_pairs(spark, tables_dir))


def export_cleanup(spark, tables_dir):
    """One clean row per unordered stored pair with its latest valid score, written as a table."""
    out = scratch_path(spark, "export_cleanup")
    explore.export_cleanup(stored_pairs(spark, tables_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def pair_details(spark, tables_dir):
    """Stored pairs with both documents' sizes."""
    profile = explore.document_profile(corpus(spark, tables_dir))
    return explore.pair_details(stored_pairs(spark, tables_dir), profile)


# DuckDB statement of pair_kpis over the raw tables (raw_files, pair_exports).
PAIR_KPIS_SQL = explore._over_read_pairs(f"""
, docs AS (
  SELECT count(*) AS n FROM raw_files
  WHERE regexp_matches(path, '^{CORPUS_FOLDER}/[^/]*\\.txt$')
), stats AS (
  SELECT count(*) AS total_pairs, avg(similarity) AS a, max(similarity) AS m FROM read_pairs
), names AS (
  SELECT count(DISTINCT name) AS c FROM (SELECT doc1 AS name FROM read_pairs UNION ALL SELECT doc2 FROM read_pairs)
)
SELECT CAST(docs.n AS BIGINT) AS total_docs, CAST(total_pairs AS BIGINT) AS total_pairs,
       CASE WHEN total_pairs = 0 THEN 0.0 ELSE round_even(a, 4) END AS avg_similarity,
       CASE WHEN total_pairs = 0 THEN 0.0 ELSE round_even(m, 4) END AS max_similarity,
       CAST(names.c AS BIGINT) AS connected_docs
FROM docs, stats, names
""")


# DuckDB statements of scan_text_corpus and document_profile over ``raw_files``.
SCAN_TEXT_CORPUS_SQL = r"""
WITH f AS (
  SELECT substr(path, length('{prefix}') + 1) AS rel, content, length FROM raw_files
  WHERE starts_with(path, '{prefix}')
), n AS (
  SELECT coalesce(try(url_decode(replace(rel, '+', '%2B'))), rel) AS name, content, length FROM f WHERE NOT contains(rel, '/')
)
SELECT name AS doc_id, regexp_replace(decode(content, 'ignore'), '\r\n?', chr(10), 'g') AS text, length AS n_bytes
FROM n WHERE ends_with(name, '.txt')
""".replace("{prefix}", CORPUS_FOLDER + "/")

DOCUMENT_PROFILE_SQL = f"""WITH c AS ({SCAN_TEXT_CORPUS_SQL})
SELECT regexp_replace(doc_id, '\\.txt$', '') AS doc_id, doc_id AS filename, CAST(length(text) AS BIGINT) AS chars,
       CAST(len(list_filter(regexp_split_to_array(text, '{messages_sql_ws()}+'), lambda x: x <> '')) AS BIGINT) AS words,
       substr(text, 1, 1600) AS preview
FROM c"""

EXACT_COPY_GROUPS_SQL = f"""WITH c AS ({SCAN_TEXT_CORPUS_SQL}), g AS (
  SELECT doc_id, min(doc_id) OVER (PARTITION BY text) AS group_first, count(*) OVER (PARTITION BY text) AS n FROM c)
SELECT doc_id, group_first, CAST(n AS BIGINT) AS group_size FROM g WHERE n >= 2"""

FIRST_DOCUMENTS_SQL = f"""WITH c AS ({SCAN_TEXT_CORPUS_SQL}) SELECT doc_id, text, n_bytes FROM c ORDER BY doc_id LIMIT 100"""

SEARCH_DOCUMENTS_SQL = f"""WITH c AS ({SCAN_TEXT_CORPUS_SQL})
SELECT regexp_replace(doc_id, '\\.txt$', '') AS doc_id, doc_id AS filename FROM c"""

SCAN_TEXT_LINES_SQL = f"""WITH c AS ({SCAN_TEXT_CORPUS_SQL}), a AS (
  SELECT regexp_replace(doc_id, '\\.txt$', '') AS doc_id, string_split(regexp_replace(text, '\\n$', ''), chr(10)) AS arr
  FROM c WHERE text <> '')
SELECT doc_id, CAST(generate_subscripts(arr, 1) AS INTEGER) AS line_no, unnest(arr) AS line FROM a"""

import datetime as dt
import json

from shingleworks.sources import messages as msg
from shingleworks.sources.corpus import scan_text_corpus, scan_text_lines, skipped_files_report
from shingleworks.sources.messages import MESSAGE_SCHEMA

T0 = dt.datetime(2026, 3, 1, 12, 0, 0, 123456)


def _requests(spark, bodies):
    rows = [(i + 1, T0, m, "application/json", b) for i, (m, b) in enumerate(bodies)]
    return spark.createDataFrame(rows, "request_id bigint, received_at timestamp, method string, content_type string, body string")


def _messages(spark, values):
    rows = [(None, v, "documents", 0, i, T0, 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def test_decode_clean_and_quarantine(spark):
    # Made-up topic messages for the test, one with invalid UTF-8 bytes.
    vals = [
        b'{"doc_id": "a", "text": " hi "}',
        b'{"doc_id": 7, "text": "num id"}',
        b'{"text": "no id"}',
        b'{"doc_id": "", "text": "empty id"}',
        b'{"doc_id": "b", "text": null}',
        b'{"doc_id": "c"}',
        b'{"doc_id": "d", "text": "   "}',
        b'[1, 2]',
        b'{"doc_id": "e", "text": "cut',
        b'{"doc_id": "f", "text": "bad \xff byte"}',
        b'{"doc_id": "g", "text": 5}',
    ]
    raw = _messages(spark, vals)
    dec = {r.offset: (r.doc_id, r.text) for r in msg.decode_messages(raw).collect()}
    assert dec == {0: ("a", " hi "), 1: ("7", "num id"), 2: (None, "no id"), 3: ("", "empty id"), 6: ("d", "   ")}
    clean = {r.offset: (r.doc_id, r.text) for r in msg.clean_messages(raw).collect()}
    assert clean[0] == ("a", "hi")
    assert clean[2] == ("doc_20260301_120000_123456_0_2", "no id")
    assert clean[3][0] == "doc_20260301_120000_123456_0_3"
    assert 6 not in clean
    quarantined = {r.offset: r.reason for r in msg.quarantine_messages(raw).collect()}
    assert quarantined == {4: "no_text", 5: "no_text", 6: "no_text", 7: "bad_json", 8: "bad_json", 9: "bad_json", 10: "no_text"}
    assert set(quarantined).isdisjoint(clean)


def test_corpus_scan_rules(spark):
    # Made-up folder listing: names, suffixes and bytes chosen to hit each rule.
    base = "file:/srv/corpus/raw/"
    files = [
        (base + "doc%201.txt", b"a\r\nb\rc\xff"),
        (base + "report%2B2.txt", b"\xef\xbb\xbfbom"),
        (base + "_draft.txt", b""),
        (base + "Notes%203.TXT", b"x"),
        (base + "archive/doc.txt", b"x"),
        (base + "n.txt.bak", b"x"),
        (base + "r.md", b"x"),
        (base + "plus+4.txt", b"tail\n"),
    ]
    listing = spark.createDataFrame([(p, T0, len(c), bytearray(c)) for p, c in files],
                                    "path string, modificationTime timestamp, length bigint, content binary")
    docs = {r.doc_id: r.text for r in scan_text_corpus(listing, "file:/srv/corpus/raw").collect()}
    assert docs == {"doc 1.txt": "a\nb\nc", "report+2.txt": "\ufeffbom", "_draft.txt": "", "plus+4.txt": "tail\n"}
    skipped = {r.reason: r.files for r in skipped_files_report(listing, "file:/srv/corpus/raw").collect()}
    assert skipped == {"not_txt": 3, "in_subfolder": 1}
    lines = sorted((r.doc_id, r.line_no, r.line) for r in scan_text_lines(scan_text_corpus(listing, "file:/srv/corpus/raw")).collect())
    assert lines == [("doc 1", 1, "a"), ("doc 1", 2, "b"), ("doc 1", 3, "c"), ("plus+4", 1, "tail"), ("report+2", 1, "\ufeffbom")]

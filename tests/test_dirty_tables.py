"""Message and upload rules checked row by row against plain Python over the dirty tables."""

import json

import pyarrow.parquet as pq
import pytest

from shingleworks.plans import catalog

SCALES = ["sf0.01", "odd"]


def _py_strip(s):
    return s.strip()


def _decode(value):
    try:
        obj = json.loads(value.decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return None
    if not isinstance(obj, dict) or not isinstance(obj.get("text"), str):
        return None
    doc_id = obj.get("doc_id")
    if doc_id is not None and not isinstance(doc_id, str):
        doc_id = json.dumps(doc_id)
    return doc_id, obj["text"]


@pytest.mark.parametrize("scale", SCALES)
def test_decode_and_clean_match_python(spark, data_dir, scale):
    table = pq.read_table(f"{data_dir}/{scale}/doc_messages.parquet").to_pylist()
    want = {}
    for r in table:
        d = _decode(r["value"])
        if d is not None:
            want[(r["partition"], r["offset"])] = d
    got = {(r.partition, r.offset): (r.doc_id, r.text) for r in catalog.decode_messages(spark, f"{data_dir}/{scale}").collect()}
    assert got == want
    clean = {(r.partition, r.offset): (r.doc_id, r.text) for r in catalog.clean_messages(spark, f"{data_dir}/{scale}").collect()}
    kept = {k: v for k, v in want.items() if _py_strip(v[1])}
    assert set(clean) == set(kept)
    for k, (doc_id, text) in kept.items():
        assert clean[k][1] == _py_strip(text)
        if doc_id:
            assert clean[k][0] == doc_id
        else:
            assert clean[k][0].startswith("doc_") and clean[k][0].endswith(f"_{k[0]}_{k[1]}")


def _receipts(body):
    try:
        payload = json.loads(body) if body else {}
    except ValueError:
        payload = {}
    if not isinstance(payload, dict):
        payload = {}
    if "documents" in payload:
        docs = payload.get("documents")
        if not isinstance(docs, list) or not docs:
            return [(0, "rejected", None, None)]
        out = []
        for i, item in enumerate(docs):
            text = item.get("text") if isinstance(item, dict) else None
            name = item.get("filename") if isinstance(item, dict) else None
            if not isinstance(text, str) or not text.strip():
                out.append((i, "skipped", name if isinstance(name, str) else "", len(docs)))
            else:
                out.append((i, "saved", "?", len(docs)))
        return out
    text = payload.get("text")
    if not isinstance(text, str) or not text.strip():
        return [(0, "rejected", None, None)]
    return [(0, "saved", "?", None)]


@pytest.mark.parametrize("scale", SCALES)
def test_upload_receipts_match_python(spark, data_dir, scale):
    rows = pq.read_table(f"{data_dir}/{scale}/upload_requests.parquet").to_pylist()
    want = {}
    for r in rows:
        if r["method"] != "POST":
            continue
        for item_no, status, file, count in _receipts(r["body"]):
            want[(r["request_id"], item_no)] = (status, file, count)
    got = {(r.request_id, r.item_no): (r.status, r.file, r.batch_count)
           for r in catalog.upload_receipts(spark, f"{data_dir}/{scale}").collect()}
    assert set(got) == set(want)
    for k, (status, file, count) in want.items():
        assert got[k][0] == status and got[k][2] == count
        if status == "saved":
            assert got[k][1].lower().endswith(".txt") and "/" not in got[k][1]
        else:
            assert got[k][1] == file


@pytest.mark.parametrize("scale", SCALES)
def test_tokens_and_shingles_match_python(spark, data_dir, scale):
    from plain_python import shingles, tokens

    folder = f"{data_dir}/{scale}"
    docs = {r.doc_id: r.text for r in catalog.corpus(spark, folder).collect()}
    got_tokens = {r.doc_id: list(r.tokens) for r in catalog.remove_stop_words(spark, folder).collect()}
    got_sets = {r.doc_id: list(r.shingles) for r in catalog.shingles(spark, folder).collect()}
    for doc_id, text in docs.items():
        assert got_tokens[doc_id] == tokens(text)
        assert got_sets[doc_id] == sorted(shingles(tokens(text)))

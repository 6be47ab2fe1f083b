import gzip
import hashlib
import base64
import random
from pathlib import Path

import pytest

from shingleworks.llm.warc import read_warc, record, salvage, write_warc


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def test_round_trip(spark, tmp_path):
    rng = random.Random(9)
    rows = [(i, f"http://h/{i}?a=é b\n", "".join(rng.choices("<p>aé\r\n\0 ", k=rng.randint(0, 500)))) for i in range(200)]
    rows += [(300 + i, None, rows[7][2]) for i in range(30)] + [(400, "", None), (401, "x", ""), (402, "x", "WARC/1.1\r\n\r\n"), (403, "y", "z" * (17 << 20))]
    pages = spark.createDataFrame([(*r, "p") for r in rows], "page_id long, url string, html string, payload string")
    write_warc(pages, str(tmp_path / "out"), records_per_file=50)
    got = {r.record_id: r for r in read_warc(spark, str(tmp_path / "out")).collect()}
    assert len(got) == len(rows) and not any(r.problem for r in got.values())
    largest = {}
    for i, _, html in rows:
        largest[html or ""] = max(i, largest.get(html or "", i))
    for i, _, html in rows:
        r, payload, first = got[f"<urn:page:{i}>"], (html or "").encode(), largest[html or ""]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), digest(payload))
        assert (r.record_type, r.refers_to) == (("response", None) if i == first else ("revisit", f"<urn:page:{first}>"))
        assert bytes(r.payload) == (payload if i == first else b"")
    plain = b"".join(gzip.open(f).read() for f in Path(tmp_path / "out").glob("part-*"))
    assert plain.count(b"WARC/1.1\r\nWARC-Type") == len(rows)  # any gzip reader can read the files
    write_warc(pages.limit(0), str(tmp_path / "none"))
    assert read_warc(spark, str(tmp_path / "none")).count() == 0


def test_salvage_after_damage():
    """Deliberately damaged files, made up for the test."""
    records = [record(i, None, b"page %d " % i * 40, None, "d") for i in range(9)]
    for pack in (gzip.compress, bytes):
        parts = [pack(r) for r in records]
        broken = parts[2][:60] + bytes([parts[2][60] ^ 255]) + parts[2][61:] if pack is gzip.compress else parts[2].replace(b"page 2", b"page x")
        data = b"junk" + parts[0] + parts[1] + broken + parts[3][: len(parts[3]) // 2] + parts[4] + b"\0\0" + b"".join(parts[5:8]) + parts[8][:-3]
        found = list(salvage(data))
        assert [f["warc-record-id"] for _, _, f, _ in found if f] == [f"<urn:page:{i}>" for i in (0, 1, 4, 5, 6, 7)]
        gaps = [(s, e) for s, e, f, _ in found if f is None]
        start = 4 + len(parts[0] + parts[1])
        middle = start + len(broken) + len(parts[3]) // 2
        assert gaps == [(0, 4), (start, middle), (middle + len(parts[4]), middle + len(parts[4]) + 2), (len(data) - len(parts[8]) + 3, len(data))]
        assert [s for s, *_ in found] == [0, *[e for _, e, *_ in found[:-1]]]


@pytest.mark.parametrize("level", [0, 6])
def test_members_of_several_records(spark, tmp_path, level):
    """Files compressed as a whole, some deliberately damaged, made up for the test."""
    rng = random.Random(3)
    records = [record(i, None, rng.randbytes(3000), None, "d") for i in range(60)]

    def ids(data):
        return [int(f["warc-record-id"][10:-1]) for _, _, f, _ in salvage(data) if f]

    whole = gzip.compress(b"".join(records), level)
    (tmp_path / "whole.warc.gz").write_bytes(whole)
    rows = read_warc(spark, str(tmp_path)).collect()
    assert [r.record_id for r in rows] == [f"<urn:page:{i}>" for i in range(60)] and not any(r.problem for r in rows)
    assert {(r.start, r.end) for r in rows} == {(0, len(whole))}

    one_bad = gzip.compress(b"".join([*records[:7], records[7][:900], *records[8:]]), level)
    assert ids(one_bad) == [i for i in range(60) if i != 7]
    assert [(s, e) for s, e, f, _ in salvage(one_bad) if f is None] == [(0, len(one_bad))]

    half, last = len(whole) // 2, gzip.compress(record(99, None, b"last", None, "d"))
    got = ids(whole[:half] + last)
    assert got[-1] == 99 and got[:-1] == list(range(len(got) - 1)) and len(got) > 28
    checksum = whole[:-8] + bytes(4) + whole[-4:]
    assert ids(checksum + last) == [*range(60), 99]
    assert [r for *_, f, r in salvage(checksum + last) if f is None] == ["gzip: Error -3 while decompressing data: incorrect data check"]
    flipped = whole[:half] + bytes(b ^ 255 for b in whole[half : half + 40]) + whole[half + 40 :]
    got = ids(flipped + last)
    assert got[-1] == 99 and got[:28] == list(range(28)) and len(set(got)) == len(got)


def test_headers_of_any_length():
    url = "http://h/" + "a" * 200_000
    data = record(1, url, b"page", None, "d")
    for packed in (data, gzip.compress(data)):
        assert [(f["warc-target-uri"], payload) for _, _, f, payload in salvage(packed)] == [(url, b"page")]

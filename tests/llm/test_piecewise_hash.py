import hashlib
import random

import pyarrow as pa
import pytest

from shingleworks.llm.piecewise_hash import common_letters, fingerprint_edits, fingerprints, likeness


def made_up_text(rng, n):
    return " ".join("".join(rng.choices("abcdefghijklmnopé", k=rng.randint(1, 9))) for _ in range(n))


def subsequence(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        new = [0]
        for j, y in enumerate(b):
            new.append(row[j] + 1 if x == y else max(row[j + 1], new[j]))
        row = new
    return row[-1]


def test_likeness():
    rng = random.Random(1)
    for _ in range(50):
        a, b = ("".join(rng.choices("abcd", k=rng.randint(0, 70))) for _ in range(2))
        assert common_letters(a, b) == subsequence(a, b)
    text = made_up_text(rng, 700)
    edits = [text, text[:2000] + "inserted words" + text[2000:], text[100:], text[: len(text) // 2], made_up_text(rng, 700)]
    same, inserted, shortened, half, other = (likeness(fingerprints(pa.array([text]))[0], p) for p in fingerprints(pa.array(edits)))
    assert same == 1 and inserted > 0.9 and shortened > 0.8 and half > 0.5 and other == 0
    assert fingerprints(pa.array(["", None, "abc"]))[:2] == ["3::", "3::"]


def plain_fingerprint(text):
    """The same fingerprint from whole-number arithmetic on single bytes."""
    data, word = text.encode(), (1 << 64) - 1

    def named(part):
        h = sum((b + 1) * pow(0x9E3779B97F4A7C15, i, 1 << 64) for i, b in enumerate(part)) & word
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1)):
            h = (h ^ h >> shift) * factor & word
        return h

    def chunks(block):
        cuts = [i + 7 for i in range(len(data) - 6) if named(data[i : i + 7]) % block == block - 1]
        return [data[i:j] for i, j in zip([0, *cuts], [*cuts, len(data)]) if i < j], len(cuts)

    block = 3
    while 64 * block < len(data) or (chunks(block)[1] > 256 and block < len(data)):
        block *= 2
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
    return ":".join([str(block), *("".join(letters[named(c) % 64] for c in chunks(b)[0]) for b in (block, 2 * block))])


def test_equals_plain_arithmetic():
    rng = random.Random(5)
    texts = [made_up_text(rng, n) for n in (0, 1, 5, 60, 400)] + ["abc def " * 700, "x" * 3000, "".join(rng.choices("ab", k=9)) * 400]
    texts += ["".join(rng.choices("abcdef", k=12)) * 300 for _ in range(12)]  # some are cut in each repetition
    got = fingerprints(pa.array(texts))
    assert got == [plain_fingerprint(t) for t in texts]
    assert max(map(len, got)) < 600


@pytest.mark.parametrize("partitions", [1, 7])
def test_edits_follow_the_order_of_ids(documents, partitions):
    rng = random.Random(2)
    rows = [(i * 3, made_up_text(rng, rng.randint(0, 300))) for i in range(80)] + [(1, None), (2, ""), (4, "x"), (500, "é" * 5000)]
    rng.shuffle(rows)
    got = {r.doc_id: r for r in fingerprint_edits(documents(rows), partitions=partitions).collect()}
    assert len(got) == len(rows)
    rows = sorted((i, t or "") for i, t in rows)
    alone = dict(zip((i for i, _ in rows), fingerprints(pa.array([t for _, t in rows])), strict=True))
    for (i, text), (j, other) in zip(rows, [*rows[1:], rows[0]], strict=True):
        edited = text[: len(text) - len(text) // 2] + other[: len(text) // 2]
        r = got[i]
        assert (r.n_chars, r.edited_sha256, r.fingerprint) == (len(text), hashlib.sha256(edited.encode()).hexdigest(), alone[i])
        assert r.edited_fingerprint == fingerprints(pa.array([edited]))[0]
        assert r.near_next == likeness(alone[i], alone[j]) and 0 <= r.near_edited <= 1


def test_small_tables(documents):
    assert fingerprint_edits(documents([])).count() == 0
    assert fingerprint_edits(documents([(None, "abcd"), (None, "abcd")])).where("near_next = 1").count() == 2

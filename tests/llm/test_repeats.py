"""Repeated strings against a comparison of all windows with all windows."""

import random
from collections import defaultdict

import pytest

from shingleworks.llm.repeats import remove_repeats


def by_brute_force(texts, length, keep_first):
    """(kept bytes, removed bytes, spans) of each (id, text), all windows held in one dictionary."""
    rows = sorted({(i, (t or "").encode()) for i, t in texts})
    places = defaultdict(list)
    for k, (_, data) in enumerate(rows):
        for at in range(len(data) - length + 1):
            places[data[at : at + length]].append((k, at))
    out = {}
    for k, (i, data) in enumerate(rows):
        gone = bytearray(len(data))
        for at in range(len(data) - length + 1):
            same = places[data[at : at + length]]
            if len(same) > 1 and not (keep_first and same[0] == (k, at)):
                gone[at : at + length] = b"\1" * length
        out[i, data] = (bytes(b for b, g in zip(data, gone) if not g), sum(gone), len(bytes(gone).split(b"\0")) - bytes(gone).split(b"\0").count(b""))
    return out


def made_up_texts():
    """Invented texts that share passages, with copies, periodic text and odd rows."""
    random.seed(5)
    word = lambda: "".join(random.choices("abcdeé", k=random.randint(1, 6)))
    passages = [" ".join(word() for _ in range(n)) for n in (6, 12, 25)]
    texts = []
    for i in range(60):
        parts = [" ".join(word() for _ in range(random.randint(0, 20)))]
        for _ in range(random.randint(0, 3)):
            parts += [random.choice(passages), word()]
        texts.append((i, "".join(parts)))
    texts += [(100, texts[7][1]), (101, texts[7][1]), (102, "ab" * 90), (103, "z" * 70), (104, None), (105, ""), (106, " \n"), (107, passages[2])]
    return texts + [texts[3]]  # one row is stored twice


@pytest.mark.parametrize("keep_first", [True, False])
@pytest.mark.parametrize("max_regions", [2, 1000])
def test_equals_brute_force(documents, keep_first, max_regions):
    texts = made_up_texts()
    want = by_brute_force(texts, 21, keep_first)
    rows = remove_repeats(documents(texts), length=21, keep_first=keep_first, max_regions=max_regions).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (bytes(r.cut.kept), r.cut.n_removed, r.cut.n_spans) == want[r.row.doc_id, (r.row.text or "").encode()], r.row.doc_id


def test_empty_table(documents):
    assert remove_repeats(documents([])).count() == 0

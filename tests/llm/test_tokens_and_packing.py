"""Token counts and ids against the tokenizer library; packing against its own rules."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from shingleworks.llm.packing import pack, plan_slots
from shingleworks.llm.tokens import count_tokens, token_pieces


def made_up_texts():
    """Invented texts with every kind of white space, special strings, marks and letters of many scripts."""
    rng = random.Random(6)
    bits = [" ", "  ", "\n", "\t", "\r\n", "\x0b", "\x1c", "\x1f", "\x85", "\xa0", "\u180e", "\u2003", "\u2028", "\u3000", "\u200b", "a", "it's", "THE",
            "\xdcn\xefcode", "e\u0301", "\u03a3\u03b1\u03c2", "\u0130", "12", "\xbd", "\u65e5\u672c", "\U0001f642", "...", "'ll", "<|endoftext|>",
            "<|startoftext|>", "\u0301", "\x00", "word", "thentin"]
    return ["".join(rng.choices(bits, k=rng.randint(1, 30))) for _ in range(600)] + [None, "", " ", "word " * 9000]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_counts_equal_the_library(documents):
    texts = made_up_texts()
    library = Tokenizer.from_file(path("byte_bpe_50k.json"))
    want = {i: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(texts)}
    got = count_tokens(documents(list(enumerate(texts))), path("byte_bpe_50k.json")).collect()
    assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in got} == want


def test_packed_ids_equal_the_library(documents):
    texts = made_up_texts()
    library = Tokenizer.from_file(path("word_bpe_49k.json"))
    rows = pack(token_pieces(documents([*enumerate(texts), (5, texts[5])]), path("word_bpe_49k.json"), 256, 1), 256).collect()
    ids, sequences = {}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == 256 * r.piece and r.length == len(r.ids) // 4 <= 256
        ids[r.doc_id] = ids.get(r.doc_id, b"") + bytes(r.ids)
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, t in enumerate(texts):
        want = np.array([*library.encode(t or "", add_special_tokens=False).ids, 1], "<u4").tobytes()
        assert ids[i] == want * (2 if i == 5 else 1), (i, t)
    for parts in sequences.values():
        ends = [0, *(o + n for o, n in sorted(parts))]
        assert [o for o, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 256
    assert len(sequences) <= sum(r.length for r in rows) / 256 * 1.02 + 1


@pytest.mark.parametrize("seed", range(5))
def test_plan_places_every_piece_once(seed):
    rng = random.Random(seed)
    counts = {rng.randint(1, 64): rng.randint(1, 50) for _ in range(rng.randint(0, 30))}
    used = {}
    for length, n, first, offset in plan_slots(counts, 64):
        counts[length] -= n
        for s in range(first, first + n):
            assert used.get(s, 0) == offset
            used[s] = offset + length
    assert not any(counts.values()) and all(u <= 64 for u in used.values())


def test_empty_tables(documents):
    assert count_tokens(documents([]), path("byte_bpe_50k.json")).count() == 0
    assert pack(token_pieces(documents([]), path("word_bpe_49k.json"), 8, 1), 8).count() == 0

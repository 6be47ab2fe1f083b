"""Token alignment against plain Python that compares the ends of single tokens."""

import os
import random
from collections import Counter
from hashlib import sha256

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shingleworks.llm.alignment import align_tokens

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def plain_alignment(texts):
    """``(n_a, n_b, n_groups, n_links, n_best, count_sum, groups)`` of each text."""
    first, second = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    first.encode_special_tokens = True
    letters = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte = {chr(b): b for b in letters} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in letters)}
    groups_of = []
    for text in texts:
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids
        b = second.encode(text or "")
        a_bytes = [bytes(byte[c] for c in first.id_to_token(i)) for i in a]
        b_bytes = [bytes([i - 3]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        groups = []
        if text and b"".join(a_bytes) == b"".join(b_bytes) == b" " + text.encode():
            a, b = list(zip(a, a_bytes)), list(zip(b, b_bytes))
            while a:
                own, other, x, y = [a[0][0]], [b[0][0]], len(a.pop(0)[1]), len(b.pop(0)[1])
                while x != y:
                    side, ids = (a, own) if x < y else (b, other)
                    i, data = side.pop(0)
                    ids.append(i)
                    x, y = (x + len(data), y) if side is a else (x, y + len(data))
                groups.append((own, other))
        groups_of.append(groups)
    links_of = [[(i, j) for own, other in groups for i in own for j in other] for groups in groups_of]
    count = Counter(pair for links in links_of for pair in set(links))
    best = {}
    for (i, _), n in count.items():
        best[i] = max(best.get(i, 0), n)
    return [(sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), len(links), sum(count[k] == best[k[0]] for k in links),
             sum(count[k] for k in links), ";".join(",".join(map(str, own)) + "|" + ",".join(map(str, other)) for own, other in groups))
            for groups, links in zip(groups_of, links_of)]


def test_equals_plain_alignment(documents):
    rng = random.Random(3)  # invented texts of words, marks and letters that both vocabularies cut differently
    bits = [" ", "  ", "\n", "\t", "\xa0", "　", "▁", "the", " thentin", "ea", "it's", "12", "345678", "\xbd", "caf\xe9", "é", "日本語", "\U0001f642",
            "...", "!!", "<|endoftext|>", "<s>", "</s>", "<0x41>", "\x00", "\x1f", "ing of", "Z" * 9, "-" * 40]
    texts = ["".join(rng.choices(bits, k=rng.randint(1, 25))) for _ in range(400)]
    texts += [None, "", " ", "word " * 3000, texts[0], texts[0], " " * 5000 + "x" + "\n" * 1001 + " y", "xq" * 4000]
    got = {r.doc_id: r for r in align_tokens(documents(list(enumerate(texts))), *FILES, with_groups=True).collect()}
    for i, want in enumerate(plain_alignment(texts)):
        r = got[i]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups) == want, texts[i]
        assert r.groups_sha256 == (sha256(r.groups.encode()).hexdigest() if r.groups else "")
    assert len(got) == len(texts)


def test_empty_tables(documents):
    assert align_tokens(documents([]), *FILES).count() == 0
    none = align_tokens(documents([(1, None), (1, None)]), *FILES).collect()
    assert [tuple(r) for r in none] == [(1, 0, 0, 0, 0, 0, 0, "")] * 2

"""Plain-Python versions of the shingle lane, used to check the Spark jobs."""

import hashlib
import re
from itertools import combinations

from shingleworks.functions.text import STOP_WORDS

STOP = set(STOP_WORDS)


def tokens(text):
    return [t for t in re.findall("[a-z]+", text.lower()) if t not in STOP]


def shingles(toks, k=2):
    if not toks:
        return set()
    if len(toks) < k:
        return {" ".join(toks)}
    return {" ".join(toks[i:i + k]) for i in range(len(toks) - k + 1)}


def signature(sh, num_hash=50):
    if not sh:
        return ["0" * 32] * num_hash
    return [min(hashlib.md5(f"seed_{i}|{s}".encode()).hexdigest() for s in sh) for i in range(num_hash)]


def jaccard(a, b):
    if not a and not b:
        return 1.0
    if not a or not b:
        return 0.0
    return len(a & b) / len(a | b)


def near_duplicates(docs, bands=10, rows=5, threshold=0.5):
    sh = {d: shingles(tokens(t)) for d, t in docs}
    sig = {d: signature(s) for d, s in sh.items()}
    buckets = {}
    for d, g in sig.items():
        for b in range(bands):
            buckets.setdefault((b, "".join(g[b * rows:(b + 1) * rows])), []).append(d)
    cands = set()
    for members in buckets.values():
        for x, y in combinations(sorted(members), 2):
            cands.add((x, y))
    out = {}
    for x, y in cands:
        s = jaccard(sh[x], sh[y])
        if s >= threshold:
            out[(x, y)] = s
    return buckets, cands, out


def exact_pairs(docs, threshold=0.5):
    sh = {d: shingles(tokens(t)) for d, t in docs}
    out = {}
    for x, y in combinations(sorted(sh), 2):
        s = jaccard(sh[x], sh[y])
        if s >= threshold:
            out[(x, y)] = s
    return out


def corpus_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id string, text string")

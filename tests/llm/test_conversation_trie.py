"""The prefix tree against a plain dictionary of all prefixes."""

import random
import re
from hashlib import sha256

import pytest

from shingleworks.llm.conversation_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def plain_trie(rows, members=()):
    talks = {m: [] for m in members}
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            talks.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    nodes = {}
    for conv, turns in talks.items():
        path = tuple(t[2:] for t in sorted(turns, key=lambda t: t[:2]))
        for d in range(len(path) + 1):
            nodes.setdefault(path[:d], []).append(conv)
    ends = {path: [] for path in nodes}
    for conv, turns in talks.items():
        ends[tuple(t[2:] for t in sorted(turns, key=lambda t: t[:2]))].append(conv)
    out, parents = [], {p[:-1] for p in nodes if p}
    for path, convs in nodes.items():
        below = [p for p in nodes if p[: len(path)] == path]
        saved = sum((len(nodes[p]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", p[-1][1])) for p in below if p)
        out.append((min(convs), len(path), min(nodes[path[:-1]]) if path else None, len(convs), sum(q[:-1] == path for q in nodes if q),
                    sum(p not in parents for p in below), saved, sha256(",".join(map(str, sorted(ends[path]))).encode()).hexdigest()))
    return sorted(out, key=repr)


def made_up_talks(seed, n):
    """Invented chat turns of few kinds, so that many conversations start alike."""
    rng = random.Random(seed)
    for conv in rng.sample(range(-5, 3 * n), n):
        for turn in range(rng.choice([1, 1, 2, 3, 4, 9])):
            yield conv, turn or None, rng.choice(["user", "user", "user", None]), rng.choice(["hi there", "hi there", "a b c", "", None]), "x"


@pytest.mark.parametrize(("seed", "n", "block"), [(1, 60, 3), (2, 60, 20_000), (3, 150, 8), (4, 1, 1)])
def test_equals_all_prefixes(spark, seed, n, block):
    rows = [*made_up_talks(seed, n), (None, 1, "user", "lost", "x")]
    members = [10_000, 10_001, 10_001]
    got = prefix_trie(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(m,) for m in members], "conv_id long"), block=block).collect()
    assert sorted(map(tuple, got), key=repr) == plain_trie(rows, members)


def test_equal_and_long_conversations(spark):
    rows = [(c, t, "user", "same words", "x") for c in range(40) for t in range(3)] + [(99, t, "user", "same words", "x") for t in range(700)]
    got = prefix_trie(spark.createDataFrame(rows, SCHEMA), block=4).collect()
    assert len(got) == 701 and {r.n_convs for r in got} == {41, 1}
    third = next(r for r in got if r.depth == 3)
    assert (third.n_convs, third.n_children, third.n_leaves, third.saved_tokens) == (41, 1, 1, 80)
    assert third.ends_sha256 == sha256(",".join(map(str, range(40))).encode()).hexdigest()


def test_empty_table(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0

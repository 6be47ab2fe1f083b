"""The n-gram Jaccard join against a comparison of all pairs of documents."""

import random

import numpy as np
import pytest

from shingleworks.llm.set_join import MOST_PAIRED, _likely_among, candidate_edges, link_sets, similar_documents


def ngrams(text, size):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").replace("\n", " ").split(" ")
    words = [w for w in words if w]
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def classes(links, nodes):
    label = {n: n for n in nodes}
    for a, b in links:
        low, high = sorted((label[a], label[b]))
        label = {n: low if x == high else x for n, x in label.items()}
    return label


def by_brute_force(rows, size, percent):
    sets = {i: ngrams(t, size) for i, t in rows}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    return {(i, len(sets[i]), c) for i, c in classes(links, sets).items()}


def made_up_rows():
    """Invented texts: groups of near copies, exact copies, shared passages and odd rows."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefgé", k=5)) for _ in range(4000)]
    texts = []
    for size in (12, 40, 150):
        for _ in range(4):
            base = rng.choices(words, k=size)
            for _ in range(12):
                copy = base[:]
                for _ in range(rng.randint(0, 4)):
                    copy[rng.randrange(len(copy))] = rng.choice(words)
                texts.append(" ".join(copy))
    passage = " ".join(rng.choices(words, k=30))
    texts += [f"{passage} {' '.join(rng.choices(words, k=k))}" for k in range(0, 12)]
    texts += [texts[5], texts[5].upper().replace("É", "é"), "one two", "One  two", "one", "", " \n", None, None]
    return list(enumerate(texts))


@pytest.mark.parametrize(("size", "percent", "max_ngrams"), [(4, 85, 1_000_000), (5, 80, 200)])
def test_equals_brute_force(documents, size, percent, max_ngrams):
    rows = made_up_rows()
    got = similar_documents(documents(rows), size=size, percent=percent, max_ngrams=max_ngrams).collect()
    assert {tuple(r) for r in got} == by_brute_force(rows, size, percent)


def test_linked_sets_derive_from_the_previous_set():
    rng = np.random.default_rng(1)
    base = np.arange(100, dtype=np.uint64)
    found = [np.unique(np.where(rng.random(100) < rng.choice([0.02, 0.1]), rng.integers(100, 10_000, 100).astype(np.uint64), base)) for _ in range(80)]
    links = [(a, b) for a in range(80) for b in range(a) if 100 * np.intersect1d(found[a], found[b]).size >= 85 * np.union1d(found[a], found[b]).size]
    assert classes(link_sets(found, 85), range(80)) == classes(links, range(80))


def test_repeated_rows_and_ids(documents):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (2, "a b c d e f"), (None, "a b c d e f"), (None, None)]
    got = sorted((tuple(r) for r in similar_documents(documents(rows)).collect()), key=str)
    assert got == [(1, 2, 1), (2, 2, 1), (None, 2, None)]


def test_empty_table(documents):
    assert similar_documents(documents([])).count() == 0


def test_texts_outside_all_groups_are_dropped_before_the_join(spark):
    texts = spark.range(-1000, 1000).selectExpr("id as _doc", "concat('text ', id) as _text")
    chosen = texts.where("_doc % 100 = 0").select("_doc")
    kept = {row._doc: row._text for row in _likely_among(texts, chosen).collect()}
    assert {i: f"text {i}" for i in range(-1000, 1000, 100)}.items() <= kept.items()
    assert len(kept) < 30


def test_sets_that_share_few_leading_ngrams_stay_apart(spark):
    def edges(rows):
        return candidate_edges(spark.createDataFrame(rows, "gram long, name long, n int"), 80).count()

    assert edges([(0, name, 1000) for name in range(9)]) == 0
    assert edges([(gram, name, 1000) for name in range(9) for gram in range(17)]) == 36
    assert edges([(0, name, 1000) for name in range(MOST_PAIRED + 1)]) == 2 * MOST_PAIRED  # in both ranges of sizes

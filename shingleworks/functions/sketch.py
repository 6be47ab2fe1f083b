"""MinHash signature, LSH band and set fingerprint expressions.

The hash family is fixed: entry i of a signature is the smallest MD5 digest of
``'seed_<i>|<shingle>'`` over the set, as 32 lower-case hex digits.  Fixed-width
hex sorts like the 128-bit number it spells, which neither ``bigint`` nor
``decimal(38)`` can hold.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from shingleworks.functions.digests import smallest_digests

ZERO_DIGEST = "0" * 32


def check_num_hash(num_hash: int) -> None:
    if num_hash <= 0:
        raise ValueError("ask for at least one hash function")


def check_banding(bands: int, rows: int, num_hash: int) -> None:
    if bands <= 0 or rows <= 0:
        raise ValueError("a banding needs at least one band of at least one entry")
    if bands * rows > num_hash:
        raise ValueError(f"{bands} bands of {rows} entries use {bands * rows} hash functions, but only {num_hash} are computed")


def minhash_signature(shingle_set: Column, num_hash: int = 50) -> Column:
    """Signature array of ``num_hash`` hex digests; an empty set gives all zeros."""
    check_num_hash(num_hash)
    prefixes = [f"seed_{i}|".encode() for i in range(num_hash)]

    @F.arrow_udf("array<string>")
    def smallest(sets: pa.Array) -> pa.Array:
        return smallest_digests(sets, prefixes)

    return (
        F.when(F.size(shingle_set) == 0, F.array_repeat(F.lit(ZERO_DIGEST), num_hash))
        .when(shingle_set.isNull(), F.array_repeat(F.lit(None).cast("string"), num_hash))
        .otherwise(smallest(shingle_set))
    )


def band_keys(signature: Column, bands: int = 10, rows: int = 5) -> Column:
    """Array of ``bands`` keys; key b concatenates entries b*rows .. b*rows+rows-1.

    Built as an explicit array rather than a lambda over band numbers: a
    signature referenced once inside a lambda would be inlined by the
    optimizer and hashed again for every band.
    """
    return F.array(*[F.array_join(F.slice(signature, b * rows + 1, rows), "") for b in range(bands)])


def set_fingerprint(shingle_set: Column) -> Column:
    """A 32-byte SHA-256 fingerprint of a sorted, distinct shingle array.

    Documents with equal fingerprints have equal shingle sets, so they share
    every signature entry and bucket and score 1.0 with each other; the joins
    work on one representative per fingerprint.
    """
    return F.unhex(F.sha2(F.to_json(shingle_set), 256))


def jaccard(n1: Column, n2: Column, set1: Column, set2: Column) -> Column:
    """Exact Jaccard of two distinct arrays of sizes n1 and n2.

    Both empty give 1.0 and one empty gives 0.0; the division is guarded, as
    ``0/0`` raises in ANSI mode.
    """
    inter = F.size(F.array_intersect(set1, set2))
    return (
        F.when((n1 == 0) & (n2 == 0), F.lit(1.0))
        .when((n1 == 0) | (n2 == 0), F.lit(0.0))
        .otherwise(inter.cast("double") / (n1 + n2 - inter).cast("double"))
    )


def short_hashes(shingle_set: Column) -> Column:
    """The distinct 16-bit hashes of a set's shingles, a small stand-in for the set in :func:`most_shared`."""
    return F.array_distinct(F.transform(shingle_set, lambda s: F.shiftright(F.hash(s), 16).cast("short")))


def most_shared(n1: Column, n2: Column, hashes1: Column, hashes2: Column) -> Column:
    """At most how many shingles two sets of sizes n1 and n2 share, never too few.

    A hash that only one set has stands for a shingle that the other lacks.
    """
    return F.least(n1 - F.size(hashes1), n2 - F.size(hashes2)) + F.size(F.array_intersect(hashes1, hashes2))

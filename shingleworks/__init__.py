"""shingleworks: near-duplicate document detection as Spark DataFrame jobs.

The library finds which documents of a text collection are similar and how
similar they are.  Its main lane builds word 2-gram shingle sets, MinHash
signatures with a fixed MD5 hash family and LSH bands, and confirms banded
candidates with the exact Jaccard similarity of the shingle sets.  A second,
bag-of-words lane uses MLlib's hashed term vectors and MinHash LSH.  Around the
similarity joins sit ingestion (corpus folders, upload requests, document
messages), streaming jobs that keep pairs current as documents arrive, and
evaluation and browsing queries over the pairs.

Subpackages:

* ``functions``  - column expressions (tokens, shingles, signatures, bins).
* ``sources``    - readers and writers (corpus listings, pair files, uploads,
  messages).
* ``operators``  - DataFrame operators (similarity joins, evaluation,
  exploration, clustering, bag-of-words lane, corpus merging).
* ``plans``      - the batch jobs and the named queries over a table folder.
* ``streaming``  - Structured Streaming jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]

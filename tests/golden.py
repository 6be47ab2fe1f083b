"""A 104-document corpus whose banded run has known counts (208 buckets,
695 candidates, 594 matches).

Document i (0..99) reads 'Document <i> discusses <first>. It also references
<second>.', with two of five topic sentences per document; four more copies of
document 1 carry names that sort first.
"""

TOPICS = {
    "m": "machine learning improves pattern recognition and predictive analytics",
    "a": "artificial intelligence is transforming healthcare and business workflows",
    "f": "football tactics depend on passing movement and defensive structure",
    "d": "data engineering pipelines support reliable analytics and reporting",
    "n": "natural language processing helps compare text documents at scale",
}

# First and second topic of documents 0..99, in order.
CODES = """na fm nm dn na nd dn nf dd dm dm fd ma dd mf dm an dm da ma
fm nf fd fm fn md dn an md nm an ff md nn mf ma fd an mf aa
fd ad dm ma ff fa nf an fa md da mn ff md ad fm mf nd mn na
dd fd fd an ff fd fm md nm af an an md ma nm aa aa md fm mm
dn nn mf ad fm aa fd ad fn nf dn dd ff df mm mf an ma mn dn""".split()


def golden_rows():
    rows = [
        (f"doc_{i:06d}.txt", f"Document {i} discusses {TOPICS[c[0]]}. It also references {TOPICS[c[1]]}.")
        for i, c in enumerate(CODES)
    ]
    copies = [f"api_20260416_0{j}0000_000000.txt" for j in range(4)]
    return rows + [(name, rows[1][1]) for name in copies]

"""Document fingerprints: the smallest hashes of a text's word shingles.

A bottom-k sketch keeps the k smallest distinct hashes of a set.  The sketch
of a union is the k smallest of both sketches, so parts can be sketched apart.
All steps are SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HASHES = 64


def _let(value: Column, use) -> Column:
    """``use(value)``, with the value computed once."""
    return F.transform(F.array(value), use)[0]


def sketch(text: Column, k: int = HASHES, width: int = 5) -> Column:
    """The ``k`` smallest hashes of the text's distinct shingles, ascending.

    Words are in lower case and split at ASCII white space.  A text of fewer
    than ``width`` words is one shingle; a null text or one without words has
    an empty sketch.
    """
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+"), "")
    runs = lambda h: F.transform(F.sequence(F.lit(0), F.greatest(F.size(h) - width, F.lit(0))),
                                 lambda i: F.xxhash64(*(F.get(h, i + j) for j in range(width))))
    shingles = _let(F.transform(words, lambda w: F.xxhash64(w)),
                    lambda h: F.when(F.size(h) > 0, runs(h)).otherwise(F.array().cast("array<bigint>")))
    return F.slice(F.sort_array(F.array_distinct(shingles)), 1, k)


def merged(a: Column, b: Column, k: int = HASHES) -> Column:
    """The sketch of the union of two sketched sets."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def distinct_shingles(a: Column, k: int = HASHES) -> Column:
    """Estimated size of a sketched set; exact below ``k``."""
    share = (F.element_at(a, -1).cast("double") + F.lit(2.0 ** 63)) / F.lit(2.0 ** 64)
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) / share)


def resemblance(a: Column, b: Column, k: int = HASHES) -> Column:
    """Estimated Jaccard similarity of two sketched sets; 1 if both are empty."""
    return _let(merged(a, b, k), lambda m: F.when(F.size(m) == 0, 1.0).otherwise(
        F.size(F.array_intersect(F.array_intersect(m, a), b)) / F.size(m)))


def containment(a: Column, b: Column, k: int = HASHES) -> Column:
    """Estimated share of the first set that is in the second; 1 if the first is empty."""
    both = resemblance(a, b, k) * distinct_shingles(merged(a, b, k), k)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(both / distinct_shingles(a, k), F.lit(1.0)))


def as_text(a: Column) -> Column:
    """The sketch as a string, 16 hexadecimal digits for each hash."""
    return F.array_join(F.transform(a, lambda h: F.lpad(F.hex(h), 16, "0")), "")

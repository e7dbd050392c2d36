"""Document fingerprints that stay comparable between very unequal documents.

A fingerprint holds every hash of a document's word sequences below a fixed share of all
hash values. What it holds grows with the document, so fingerprints of parts can be merged
into that of the whole, and a page can be found in a book that contains it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.tables import WORD_PATTERN

SHINGLE_WORDS = 5
ONE_IN = 8  # the share of hashes that a fingerprint keeps


def with_hashes(docs: DataFrame, text_col: str, hashes_col: str, shingle_words: int = SHINGLE_WORDS, one_in: int = ONE_IN) -> DataFrame:
    """Add a text's fingerprint as a rising array of hashes.

    Hashed are all runs of `shingle_words` words, or all words together if there are fewer,
    without regard to the case of A-Z. If no hash is below the limit, the least one stands for
    the text, so that short texts have a fingerprint too. Texts without words have none: their
    array is empty, as it is for null."""
    text = F.translate(F.coalesce(text_col, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    # One column per step, so that Spark computes each of them once and not anew for every word.
    hashed = docs.withColumn("_words", F.transform(F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0), lambda w: F.xxhash64(w)))
    runs = F.transform(F.slice("_words", 1, F.size("_words") - (shingle_words - 1)),
                       lambda w, i: F.xxhash64(w, *[F.get("_words", i + k) for k in range(1, shingle_words)]))
    whole = F.when(F.size("_words") > 0, F.array(F.xxhash64("_words"))).otherwise(F.expr("cast(array() as array<bigint>)"))
    hashed = hashed.withColumn("_runs", F.when(F.size("_words") >= shingle_words, runs).otherwise(whole))
    hashed = hashed.withColumn("_low", F.filter("_runs", lambda h: (h >= 0) & (h < 2**64 // one_in)))
    least = F.slice(F.array_sort("_runs"), 1, 1)
    return hashed.withColumn(hashes_col, F.when(F.size("_low") > 0, F.array_sort(F.array_distinct("_low"))).otherwise(least)) \
        .drop("_words", "_runs", "_low")


def merged(hashes: Column, other: Column, one_in: int = ONE_IN) -> Column:
    """The fingerprint of two texts' hashes taken together."""
    every = F.array_union(hashes, other)
    low = F.filter(every, lambda h: (h >= 0) & (h < 2**64 // one_in))
    return F.array_sort(F.when(F.size(low) > 0, low).otherwise(F.slice(F.array_sort(every), 1, 1)))


def containment(hashes: Column, other: Column) -> Column:
    """How much of the smaller fingerprint the other one holds, from 0 to 1.

    It estimates the share of the shorter text's word runs that the longer one has too. Two
    texts without words are alike (1); one is like no text with words (0)."""
    smaller = F.least(F.size(hashes), F.size(other))
    return F.when(smaller > 0, F.size(F.array_intersect(hashes, other)) / smaller) \
        .otherwise(F.when(F.size(hashes) == F.size(other), 1.0).otherwise(0.0)).cast("double")


def written(hashes: Column) -> Column:
    """A fingerprint as text: 16 hexadecimal digits a hash."""
    return F.array_join(F.transform(hashes, lambda h: F.lpad(F.lower(F.hex(h)), 16, "0")), "")


def fingerprinted(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents with their `fingerprint`, an array of hashes. Every row gets its own;
    an empty table gives an empty result."""
    return with_hashes(docs, text_col, "fingerprint")

"""Exact duplicates by deterministic block naming.

Each text without its white space is cut into blocks of a fixed size. The distinct
blocks are sorted and numbered, then adjacent pairs of numbers are sorted and numbered,
level by level, until each document is one number. Two documents get the same number at
the same level only if their texts are equal, so no hash decides equality: a 128-bit key
routes the joins, and it is checked to be unique among the distinct blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.tables import WHITE_SPACE, chosen, corpus_table, numbered, stored

BLOCK_CHARS = 8192


def _key(block: Column, attempt: int) -> list[Column]:
    return [F.xxhash64(F.lit(2 * attempt + i), block).alias(f"k{i}") for i in (0, 1)]


def _numbered(distinct: DataFrame, by: list[str]) -> DataFrame:
    """Sorted rows get increasing numbers, each its own."""
    return distinct.sortWithinPartitions(*by).withColumn("name", F.monotonically_increasing_id())


def _block_names(texts: DataFrame, block_chars: int) -> DataFrame:
    """(row, place, name) of each document's blocks."""
    n_blocks = F.greatest(F.lit(1), F.ceil(F.length("body") / block_chars)).cast("int")
    places = F.explode(F.sequence(F.lit(0), n_blocks - 1))
    block = F.substring(F.col("body"), F.col("place") * block_chars + 1, F.lit(block_chars))
    blocks = texts.select("row", "body", places.alias("place")).select("row", "place", block.alias("block"))
    for attempt in range(8):
        names = stored(_numbered(blocks.select("block").distinct(), ["block"])
                       .select(*_key(F.col("block"), attempt), "name"), "block-names")
        if names.groupBy("k0", "k1").count().filter("count > 1").isEmpty():
            return blocks.select("row", "place", *_key(F.col("block"), attempt)) \
                .join(names, ["k0", "k1"]).select("row", "place", "name")
    raise RuntimeError("distinct blocks share their 128-bit keys under every seed")


def document_names(texts: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """(row, level, name) for (row, body): equal (level, name) if and only if equal body."""
    level, current = 0, stored(_block_names(texts, block_chars), "block-level")
    finished = None
    while True:
        sizes = current.groupBy("row").agg(F.max("place").alias("last"), F.first("name").alias("name"))
        done = sizes.filter("last = 0").select("row", F.lit(level).alias("level"), "name")
        finished = done if finished is None else finished.unionByName(done)
        longer = current.filter("place > 0").select("row").distinct()
        if longer.isEmpty():
            return finished
        half = lambda odd: F.max(F.when(F.col("place") % 2 == odd, F.col("name")))
        pairs = stored(current.join(longer, "row", "left_semi")
                       .groupBy("row", F.expr("cast(place div 2 as int)").alias("place"))
                       .agg(half(0).alias("left"), F.coalesce(half(1), F.lit(-1)).alias("right")), "block-pairs")
        names = stored(_numbered(pairs.select("left", "right").distinct(), ["left", "right"]), "pair-names")
        current = stored(pairs.join(names, ["left", "right"]).select("row", "place", "name"), "block-level")
        level += 1


def _texts(docs: DataFrame, row: Column, doc_id: Column, text: Column) -> DataFrame:
    body = F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "")
    return docs.select(row.alias("row"), doc_id.alias("doc_id"), F.coalesce(F.length(text), F.lit(0)).alias("chars"), body.alias("body"))


def _copies(texts: DataFrame, block_chars: int) -> DataFrame:
    """(row, doc_id, keep_id, group_size, kept, text_sha256) for texts with fixed row numbers."""
    facts = texts.select("row", "doc_id", "chars", F.sha2("body", 256).alias("text_sha256"))
    named = stored(facts.join(document_names(texts, block_chars), "row"), "document-names")
    best = F.struct(F.col("chars"), -F.col("doc_id"), -F.col("row"))
    groups = named.groupBy("level", "name").agg(
        F.max_by(F.struct("doc_id", "row"), best).alias("keep"), F.count(F.lit(1)).alias("group_size"))
    return named.join(groups, ["level", "name"]).select(
        "row", "doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"), "text_sha256")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     block_chars: int = BLOCK_CHARS) -> DataFrame:
    """One row per document: the document that stays for its text, and the group's size.

    Texts are equal if they are after deleting white space; null counts as empty. The
    longest original text stays, then the smallest id. Rows repeated under one id are
    documents of their own, of which one stays. An empty table gives an empty result."""
    # The row number is stored with the document's facts, so it never changes later.
    texts = stored(_texts(docs, F.monotonically_increasing_id(), F.col(id_col), F.col(text_col)), "dedup-texts")
    return _copies(texts, block_chars).drop("row")


def without_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that stay, with all their columns: one row of each text, whatever its id."""
    rows = numbered(docs, "dedup-rows")
    texts = _texts(rows, F.col("row"), F.col("doc")[id_col], F.col("doc")[text_col])
    return chosen(rows, _copies(texts, BLOCK_CHARS).filter("kept").select("row"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Exact copies in the whole document table: which row stays for each text."""
    return exact_duplicates(corpus_table(spark, folder, "documents"))

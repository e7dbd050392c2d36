"""Mixing sources to target weights by Sainte-Laguë apportionment.

The mix is counted in blocks of equal size. Blocks go to sources, and within a source to
its shards, by the highest quotients size / (2 * blocks + 1), so every quota is a whole
number of blocks. A shard lays its documents in a seeded order and gives its first
blocks; a quota above the shard's size takes all of it once and goes on from the start.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm.tables import WORD_PATTERN, corpus_table, numbered, stored

BLOCK_WORDS = 16
SHARD_WORDS = 250_000
WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_REPEATS = 2


def source_targets(sizes: DataFrame, weights=WEIGHTS, share=SHARE, most=MOST_REPEATS) -> DataFrame:
    """Add `target` to (source, source_size): the words each source gives to the mix.

    Sources in order of name, null last, get the weights in turn. A target stops at
    `most` times its source; what is left is shared again by weight. The level at which
    the open sources fill the mix follows from the order in which sources reach their
    limit, so one pass over one row per source finds it."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * float(most)
    full_at = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    return (sizes.withColumn("weight", weight).withColumn("limit", limit)
            .withColumn("full_at", F.col("limit") / F.col("weight"))
            .withColumn("full_before", F.coalesce(F.sum("limit").over(full_at.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
            .withColumn("open_weight", F.sum("weight").over(full_at.rowsBetween(0, Window.unboundedFollowing)))
            .withColumn("level", (F.sum("source_size").over(everything) * share - F.col("full_before")) / F.col("open_weight"))
            .withColumn("level", F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything))
            .withColumn("target", F.least("limit", F.coalesce(F.col("level") * F.col("weight"), F.col("limit"))))
            .select("source", "source_size", "target"))


def apportioned(votes: DataFrame, within: list[str], seats: Column, tie: list[str]) -> DataFrame:
    """Add `blocks` to rows with `votes`: `seats` per group, by Sainte-Laguë's quotients.

    Rounding votes at a divisor slightly too large gives nearly all seats at once; only
    the last few, at most about two for each row, are dealt by comparing quotients."""
    group = Window.partitionBy(*within)
    total, rows = F.sum("votes").over(group), F.count(F.lit(1)).over(group)
    first = F.floor(F.col("votes") * F.greatest(F.col("seats") - F.col("rows") / 2, F.lit(0.0)) / F.col("total") + 0.5)
    extra = F.ceil(F.col("votes") * F.col("rows") / F.col("total")) + 1
    base = (votes.withColumn("seats", seats).withColumn("total", F.greatest(total, F.lit(1e-9))).withColumn("rows", rows)
            .withColumn("first", F.when(F.col("votes") > 0, F.least(first, F.col("seats"))).otherwise(0).cast("long"))
            .withColumn("left", F.col("seats") - F.sum("first").over(group)))
    offers = (base.filter("votes > 0 and left > 0")
              .withColumn("seat", F.explode(F.sequence(F.col("first"), F.col("first") + extra.cast("long")))))
    best = Window.partitionBy(*within).orderBy((F.col("votes") / (2 * F.col("seat") + 1)).desc(), *tie)
    won = (offers.withColumn("rank", F.row_number().over(best)).filter("rank <= left")
           .groupBy(*[F.col(c).alias(f"won_{c}") for c in within + tie]).agg(F.count(F.lit(1)).alias("won")))
    same = [F.col(c).eqNullSafe(F.col(f"won_{c}")) for c in within + tie]
    return base.join(won, same, "left").withColumn("blocks", F.col("first") + F.coalesce("won", F.lit(0))) \
        .select(*votes.columns, "blocks")


def _sizes(docs: DataFrame, doc_id: Column, text: Column, source: Column, seed: int, *more: Column) -> DataFrame:
    words = F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")
    return stored(docs.select(doc_id.alias("doc_id"), source.alias("source"), F.xxhash64(F.lit(seed), doc_id, text).alias("draw"),
                              words.alias("size"), *more), "mix-sizes")


def mixed(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
          weights=WEIGHTS, share: float = SHARE, most: int = MOST_REPEATS, block_words: int = BLOCK_WORDS,
          shard_words: int = SHARD_WORDS, seed: int = 7) -> DataFrame:
    """One row per document: its size, its source's size and target, and the words taken.

    Sizes count words; null texts have none. A document is taken whole, up to `most`
    times, or in part where a shard's last block ends within it. The same rows give the
    same mix, however they are stored. A null source is a source of its own; an empty
    table gives an empty result."""
    sizes = _sizes(docs, F.col(id_col), F.col(text_col), F.col(source_col), seed)
    return _taken(sizes, weights, share, most, block_words, shard_words) \
        .select("doc_id", "source", "size", "source_size", "target", "taken", "draw")


def _taken(sizes: DataFrame, weights=WEIGHTS, share: float = SHARE, most: int = MOST_REPEATS, block_words: int = BLOCK_WORDS,
           shard_words: int = SHARD_WORDS) -> DataFrame:
    """Add source_size, target and taken to `_sizes`. Rows alike in all columns may swap places."""
    targets = source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    total_blocks = F.floor(F.sum("votes").over(Window.partitionBy("mix")) / block_words + 0.5).cast("long")
    by_source = apportioned(targets.withColumn("votes", F.col("target")).withColumn("mix", F.lit(0)),
                            ["mix"], total_blocks, ["source"])
    quotas = stored(by_source.select(F.col("source").alias("of_source"), "source_size", "target", "blocks"), "mix-sources")
    n_shards = (F.floor(F.col("source_size") / shard_words) + 1).cast("long")
    # A source has few rows in `quotas`; a large source is dealt over many shards.
    placed = sizes.join(quotas, sizes["source"].eqNullSafe(quotas["of_source"])) \
        .withColumn("shard", F.pmod(F.col("draw"), n_shards).cast("long")).drop("of_source")
    shards = placed.groupBy("source", "shard").agg(F.sum("size").alias("shard_size"), F.first("blocks").alias("source_blocks"))
    dealt = apportioned(shards.withColumn("votes", F.col("shard_size").cast("double")),
                        ["source"], F.col("source_blocks"), ["shard"]) \
        .select(F.col("source").alias("of_source"), F.col("shard").alias("of_shard"), "shard_size",
                F.least(F.col("blocks") * block_words, F.col("shard_size") * most).alias("quota"))
    before = F.sum("size").over(Window.partitionBy("source", "shard").orderBy("draw", "doc_id", "size", *[c for c in sizes.columns if c == "row"])
                                .rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    rounds = F.when(F.col("shard_size") > 0, F.floor(F.col("quota") / F.col("shard_size"))).otherwise(0)
    last = F.col("quota") - F.col("rounds") * F.col("shard_size") - F.col("before")
    return (placed.withColumn("before", before)
            .join(dealt, placed["source"].eqNullSafe(dealt["of_source"]) & (F.col("shard") == F.col("of_shard")))
            .withColumn("rounds", rounds)
            .withColumn("taken", (F.col("rounds") * F.col("size") + F.greatest(F.lit(0), F.least("size", last))).cast("long"))
            .select(*[placed[c] for c in sizes.columns], "source_size", "target", "taken"))


def mix_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                  seed: int = 7, **options) -> DataFrame:
    """The mixed corpus: each document once per time it is taken, the last time cut to the
    words taken. Documents that the mix leaves out are gone. All columns stay, whatever their
    names. Repeated rows are documents of their own."""
    rows, doc = numbered(docs, "mix-rows"), F.col("doc")
    text = doc[text_col]
    taken = _taken(_sizes(rows, doc[id_col], text, doc[source_col], seed, F.col("row")), **options).filter("taken > 0")
    times = F.explode(F.expr("transform(sequence(1, cast(ceil(taken / size) as int)), i -> least(size, taken - (i - 1) * size))"))
    # A split behind each word keeps the white space between words as it was.
    pieces = F.split(text, r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    cut = F.when(F.col("words") < F.col("size"), F.array_join(F.slice(pieces, F.lit(1), F.col("words").cast("int")), "")).otherwise(text)
    return rows.join(taken.select("row", "size", "taken"), "row").withColumn("words", times) \
        .select(*[(cut if c == text_col else doc[c]).alias(c) for c in docs.columns])


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the default mix takes from the document table."""
    return mixed(corpus_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source")

"""Quality rules: word and repetition counts, and lines that a host repeats everywhere.

Lines are normalised and hashed, and the distinct documents that hold each line are
counted per host. Lines above the limit are boilerplate and leave the text; a document
that keeps too few words without them is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.tables import WORD_PATTERN, corpus_table, stored

SYMBOLS = "#*$%&|<>"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
LINE_MIN_DOCS = 10
LINE_MAX_SHARE = 0.06
MIN_LEFT = 0.20


def line_key(line: Column) -> Column:
    """A line's hash, without regard to case, digits and the width of white space."""
    return F.xxhash64(F.regexp_replace(F.regexp_replace(F.lower(line), r"[0-9]+", "0"), r"[\x20\x09-\x0D]+", " "))


def _repeated_words(docs: DataFrame) -> DataFrame:
    """Add `n_repeat_words` from `words`: words inside windows found at least twice.

    Windows are compared by 64-bit hashes within one text. Equal hashes stand side by
    side once sorted, which marks the places of repeated windows without comparing all
    pairs; the places, in order, then say how many words they cover together."""
    hashed = docs.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
    windows = F.when(F.size("hashes") >= WINDOW, F.transform(
        F.sequence(F.lit(1), F.size("hashes") - (WINDOW - 1)), lambda i: F.xxhash64(F.slice("hashes", i, WINDOW))))
    with_windows = hashed.withColumn("windows", F.coalesce(windows, F.expr("cast(array() as array<bigint>)")))
    ordered = F.when(F.size(F.array_distinct("windows")) < F.size("windows"),
                     F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    places = F.sort_array(F.filter(F.transform("ordered", lambda x, i: F.when(
        (F.get("ordered", i - 1)["h"] == x["h"]) | (F.get("ordered", i + 1)["h"] == x["h"]), x["i"])),
        lambda place: place.isNotNull()))
    covered = F.aggregate(F.transform("places", lambda p, i: F.least(
        F.lit(WINDOW), F.coalesce(F.get("places", i + 1) - p, F.lit(WINDOW)))), F.lit(0), lambda a, b: a + b)
    return (with_windows.withColumn("ordered", ordered).withColumn("places", places)
            .withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))
            .drop("hashes", "windows", "ordered", "places"))


def _lines(text: Column) -> Column:
    """A text's lines with their keys and words; blank lines have no words."""
    return F.transform(F.split(text, "\n"), lambda x: F.struct(
        x.alias("line"), line_key(F.trim(F.translate(x, "\t\x0b\x0c\r", "    "))).alias("key"),
        F.regexp_count(x, F.lit(WORD_PATTERN)).alias("words")))


def _boilerplate(docs: DataFrame, line_min_docs: int, line_max_share: float) -> DataFrame:
    """(of_host, boilerplate): the keys of the lines that each host repeats."""
    keys = F.array_distinct(F.transform(F.filter("lines", lambda x: x["words"] > 0), lambda x: x["key"]))
    texts = stored(docs.select("host", F.xxhash64("body").alias("text_key"), _lines(F.col("body")).alias("lines"))
                   .select("host", "text_key", keys.alias("keys")).dropDuplicates(["host", "text_key"]), "quality-lines")
    hosts = texts.groupBy("host").agg(F.count(F.lit(1)).alias("host_docs"))
    held = (texts.select("host", F.explode("keys").alias("key"))
            .groupBy("host", "key").agg(F.count(F.lit(1)).alias("docs")).filter(F.col("docs") > line_min_docs))
    frequent = held.join(hosts, held["host"].eqNullSafe(hosts["host"])) \
        .filter(F.col("docs") > line_max_share * F.col("host_docs")).select(held["host"].alias("of_host"), "key")
    # Stored, so that its size is known: a short list goes to the documents, not they to it.
    return stored(frequent.groupBy("of_host").agg(F.collect_list("key").alias("boilerplate")), "quality-boilerplate")


def judged(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
           line_min_docs: int = LINE_MIN_DOCS, line_max_share: float = LINE_MAX_SHARE,
           min_left: float = MIN_LEFT) -> DataFrame:
    """One row per document with its counts, the verdict `kept` and its text without boilerplate.

    A line is boilerplate on its host if more than `line_min_docs` documents and more
    than `line_max_share` of the host's documents hold it; exact copies of a text count
    as one document, so a document isn't rejected for having been copied. A document
    fails if without such lines less than `min_left` of its words stay. Null texts have
    no words, fail and stay null; documents without a host share the null host."""
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(host_col).alias("host"), F.col(text_col).alias("text"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("body"))
    boilerplate = _boilerplate(docs, line_min_docs, line_max_share)
    base = docs.join(boilerplate, docs["host"].eqNullSafe(boilerplate["of_host"]), "left") \
        .withColumn("boilerplate", F.coalesce("boilerplate", F.expr("cast(array() as array<bigint>)"))) \
        .withColumn("words", F.filter(F.split("body", r"[\x20\x09-\x0D]+"), lambda w: w != "")) \
        .withColumn("all_lines", _lines(F.col("body")))
    lines = F.transform(F.filter("all_lines", lambda x: x["words"] > 0), lambda x: F.xxhash64(x["line"]))
    stays = F.filter("all_lines", lambda x: ~F.array_contains("boilerplate", x["key"]))
    counted = _repeated_words(base).withColumn("lines", lines).withColumn("stays", stays).select(
        "doc_id", "text", "all_lines", "stays", "n_repeat_words",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length("body") - F.length(F.translate("body", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.aggregate("stays", F.lit(0).cast("long"), lambda n, x: n + x["words"]).alias("n_words_left"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    kept_text = F.when(F.col("text").isNotNull(), F.array_join(F.transform("stays", lambda x: x["line"]), "\n"))
    return counted.withColumn("base_failed", failed).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.col("n_words_left") >= min_left * F.col("n_words"))).alias("kept"),
        (F.size("all_lines") - F.size("stays")).cast("long").alias("n_boilerplate_lines"), "n_words_left",
        kept_text.alias("kept_text"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdicts for the whole document table, its sources as hosts."""
    return judged(corpus_table(spark, folder, "documents"))

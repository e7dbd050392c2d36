"""Repeated lines across documents, by levelled sorted runs of line hashes.

Documents arrive in batches. The 128-bit hashes of all lines seen so far lie in sorted
runs, bucketed by hash. A new batch merge-anti-joins the runs: the lines it is first to
hold become a run of their own, all others are repeats. When a level holds `fanout`
runs, they are merged into one run of the next level, so few runs are ever open and
each hash is rewritten only once per level.
"""

from __future__ import annotations

import uuid
from functools import reduce

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.tables import corpus_table, stored
from ledgerlake.session import new_run_dir

MIN_CHARS = 10
BATCHES = 6
FANOUT = 3


class LineRuns:
    """The sorted runs of line hashes (h0, h1) that earlier batches have left."""

    def __init__(self, spark: SparkSession, fanout: int = FANOUT):
        self.spark, self.fanout = spark, fanout
        self.folder = new_run_dir(spark, "line-runs")
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = []

    def _write(self, hashes: DataFrame) -> str:
        name = f"line_run_{uuid.uuid4().hex}"
        (hashes.repartition(self.buckets, "h0", "h1").write.bucketBy(self.buckets, "h0", "h1").sortBy("h0", "h1")
         .option("path", f"{self.folder}/{name}").saveAsTable(name))
        return name

    def unseen(self, hashes: DataFrame) -> DataFrame:
        """Rows of `hashes` whose (h0, h1) is in no run."""
        runs = [name for level in self.levels for name in level]
        return reduce(lambda rest, name: rest.join(self.spark.table(name), ["h0", "h1"], "left_anti"), runs, hashes)

    def add(self, hashes: DataFrame) -> None:
        """Store new hashes as a run, and merge full levels."""
        run, level = self._write(hashes.select("h0", "h1")), 0
        while True:
            if level == len(self.levels):
                self.levels.append([])
            self.levels[level].append(run)
            if len(self.levels[level]) < self.fanout:
                return
            full, self.levels[level] = self.levels[level], []
            run = self._write(reduce(DataFrame.unionAll, [self.spark.table(name) for name in full]))
            for name in full:
                self.spark.sql(f"DROP TABLE {name}")  # forgets the name; the files stay
            level += 1

    def close(self) -> None:
        for level in self.levels:
            for name in level:
                self.spark.sql(f"DROP TABLE {name}")
        self.levels = []


def _line_hashes(min_chars: int):
    """(doc_id, text) batches to one row per line long enough to be compared."""
    def run(batches):
        for batch in batches:
            ids, places, h0, h1 = [], [], [], []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()):
                for i, line in enumerate((text or b"").split(b"\n")):
                    # On bytes, strip() and lower() touch ASCII white space and letters only.
                    key = line.strip().lower()
                    if len(key) >= 4 * min_chars or len(key) >= min_chars and len(key.decode()) >= min_chars:
                        digest = xxhash.xxh3_128_intdigest(key)
                        ids.append(doc)
                        places.append(i)
                        h0.append((digest >> 64) - 2**63)
                        h1.append((digest & (2**64 - 1)) - 2**63)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(places, pa.int32()), pa.array(h0, pa.int64()), pa.array(h1, pa.int64())],
                ["doc_id", "place", "h0", "h1"])
    return run


def repeated_lines(lines: DataFrame, runs: LineRuns) -> DataFrame:
    """The lines of one batch that an earlier batch or a smaller document id also holds."""
    first = stored(runs.unseen(lines.groupBy("h0", "h1").agg(F.min("doc_id").alias("doc_id"))), "line-first")
    runs.add(first)
    # Joining on the document too spreads a very common line over many tasks.
    return lines.join(first, ["h0", "h1", "doc_id"], "left_anti").select("doc_id", "place")


def without_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           min_chars: int = MIN_CHARS, batches: int = BATCHES, fanout: int = FANOUT) -> DataFrame:
    """(doc_id, kept_text, n_lines, n_dropped): texts without lines found in other documents.

    Lines are compared without outer white space and ASCII case. A line of at least
    `min_chars` characters stays only in the smallest document id that holds it, there
    with its repeats. Batches follow the ids, so first seen means smallest id. Null and
    empty texts are one empty line. Rows repeated under one id count as one document, and
    each gives up the lines that any of them gives up. An empty table gives an empty
    result."""
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("body"))
    lines = stored(texts.mapInArrow(_line_hashes(min_chars), "doc_id long, place int, h0 long, h1 long"), "line-hashes")
    cuts = texts.agg(F.percentile_approx("doc_id", [i / batches for i in range(1, batches)])).first()[0] or []
    edges = [None, *sorted(set(cuts)), None]
    runs, repeats = LineRuns(spark, fanout), []
    try:
        for low, high in zip(edges, edges[1:]):
            inside = (F.lit(True) if low is None else F.col("doc_id") > low) & (F.lit(True) if high is None else F.col("doc_id") <= high)
            repeats.append(stored(repeated_lines(lines.filter(inside), runs), "line-repeats"))
    finally:
        runs.close()
    drops = reduce(DataFrame.unionAll, repeats).groupBy(F.col("doc_id").alias("of_doc")) \
        .agg(F.collect_set("place").alias("drops"))
    all_lines = F.split(F.coalesce("body", F.lit("")), "\n")
    stay = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("drops"))
    return (texts.join(drops, F.col("doc_id") == F.col("of_doc"), "left").withColumn("lines", all_lines)
            .withColumn("stay", F.when(F.col("drops").isNotNull(), stay))
            .select("doc_id",
                    F.when(F.col("stay").isNull(), F.coalesce("body", F.lit("")))
                    .otherwise(F.array_join(F.transform("stay", lambda i: F.get("lines", i)), "\n")).alias("kept_text"),
                    F.size("lines").cast("long").alias("n_lines"),
                    F.when(F.col("drops").isNull(), 0).otherwise(F.size("drops")).cast("long").alias("n_dropped")))


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The whole document table without repeated lines: counts, and the text left as a hash."""
    kept = without_repeated_lines(corpus_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))

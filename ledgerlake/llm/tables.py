"""Reading corpus tables and storing intermediate ones where every executor sees them."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.session import new_run_dir

# The ASCII white space that separates words: space, tab, LF, VT, FF and CR.
WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
PORTION = 500


def portions(batches: Iterable[pa.RecordBatch], rows: int = PORTION) -> Iterator[pa.RecordBatch]:
    """The batches in slices of at most `rows` documents.

    A worker process keeps much of the memory it once took, so it shouldn't unpack thousands of texts at once."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)


def corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` below the cluster's checkpoint folder and read it back.

    Cuts the lineage: a lost executor costs a reread, not a recomputation."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(docs: DataFrame, name: str) -> DataFrame:
    """(row, doc): stored rows, each with a number of its own, as ids may repeat or be null."""
    return stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), name)


def chosen(rows: DataFrame, kept: DataFrame) -> DataFrame:
    """The documents of `numbered` rows whose number is in `kept` (row)."""
    return rows.join(kept, "row", "left_semi").select("doc.*")

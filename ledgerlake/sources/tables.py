"""Read the tables of a table folder (one Parquet file or folder per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerlake import schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str,
               schema: StructType | None = None) -> DataFrame:
    """A table by name; with a schema, columns bind by name and are typed as declared."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(folder, name))


def sales_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The delivered export rows: two delivery columns and 25 untyped value columns."""
    return read_table(spark, folder, "sales_feed", schemas.RAW_SCHEMA)


def landed_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "landed_files")


def stored_table(spark: SparkSession, folder: str, relation: str) -> DataFrame:
    """A warehouse relation as an earlier load stored it (e.g. 'fact_order')."""
    return read_table(spark, folder, schemas.STORED_TABLE_FILES[relation], schemas.TABLES[relation])


def gold_fact(spark: SparkSession, folder: str) -> DataFrame:
    """The stored order fact with replayed copies collapsed.

    Rows of one order are copies, so one row per order is enough, and a report that
    needs few columns reads and shuffles only those."""
    return stored_table(spark, folder, "fact_order").dropDuplicates(["order_id"])

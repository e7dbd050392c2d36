"""Silver and gold storage: the cleaned table and the exported gold relations.

Parquet is the default between layers. CSV is written and read with settings that
make a round trip lossless: double-quote escaping, no trimming, NULL as an unquoted
empty field and empty text as a quoted one, quoted line breaks, and columns bound by
header name and cast to their declared types.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampNTZType

from ledgerlake import schemas
from ledgerlake.session import new_run_dir
from ledgerlake.sources.paths import path_exists

CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quoteAll": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": '""',
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
}
# On read, an unquoted empty field (how NULL is written) becomes the parser's null
# marker, which Spark turns into NULL, while a quoted empty field stays empty text. The
# marker is a control character that cleaned text does not contain.
NULL_MARKER = "\u0000"
BUCKET_ROWS = 250_000
CSV_READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": NULL_MARKER,
    "emptyValue": "",
    "mode": "FAILFAST",
}


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: str | None = None) -> str:
    """Replace the table at `path` with `df`, as Parquet or headed CSV."""
    writer = df.write.mode("overwrite")
    if partition_by is not None:
        writer = writer.partitionBy(partition_by)
    if fmt == "parquet":
        writer.parquet(path)
    elif fmt == "csv":
        writer.options(**CSV_WRITE_OPTIONS).csv(path)
    else:
        raise ValueError(f"unknown format {fmt!r}")
    return path


def staged(df: DataFrame, name: str, partition_by: str | None = None) -> DataFrame:
    """Store an intermediate result in the shared work folder and read it back, so that
    several uses, and tasks repeated after a lost executor, compute it only once."""
    path = write_table(df, f"{new_run_dir(df.sparkSession, name)}/rows", partition_by=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def buckets_for(rows: DataFrame) -> int:
    """How many buckets suit these rows: one for each core at least."""
    return max(rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // BUCKET_ROWS))


@contextmanager
def bucketed(df: DataFrame, path: str, key: str, buckets: int, partition_by: str | None = None) -> Iterator[DataFrame]:
    """Replace the table at `path` with `df` as Parquet in buckets by `key`, so that readers group and join by it
    without moving rows. `df` should come in as many partitions by `key`, which gives a file per bucket.

    Spark knows buckets of named tables only. The name is forgotten at the end and the files stay; without
    `partition_by`, what was read stays usable too."""
    spark, name = df.sparkSession, f"bucketed_{uuid.uuid4().hex}"
    writer = df.write.mode("overwrite").bucketBy(buckets, key).option("path", path)
    if partition_by is not None:
        writer = writer.partitionBy(partition_by)
    writer.saveAsTable(name)
    try:
        yield spark.table(name)
    finally:
        spark.sql(f"DROP TABLE {name}")


def read_table(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """Read a stored table back with declared types, columns bound by name."""
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
    if fmt != "csv":
        raise ValueError(f"unknown format {fmt!r}")
    text = spark.read.options(**CSV_READ_OPTIONS).csv(path)
    missing = [f.name for f in schema.fields if f.name not in text.columns]
    if missing:
        raise ValueError(f"table at {path} lacks columns {missing}")
    cols = []
    for f in schema.fields:
        if isinstance(f.dataType, TimestampNTZType):
            cols.append(F.to_timestamp_ntz(F.col(f.name), F.lit("yyyy-MM-dd HH:mm:ss.SSSSSS")).alias(f.name))
        else:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
    return text.select(*cols)


def write_silver(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Overwrite the cleaned checkpoint."""
    return write_table(df.select(*schemas.SILVER_SCHEMA.fieldNames()), path, fmt)


def scan_silver(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read the cleaned checkpoint with declared types."""
    return read_table(spark, path, schemas.SILVER_SCHEMA, fmt)


EXPORTS_SCHEMA = schemas.schema("number int, folder string")


def new_export() -> str:
    """A folder name that no other export has."""
    return f"export-{uuid.uuid4().hex}"


def exported(out: str, folder: str, name: str, fmt: str) -> str:
    """Where an export holds a relation."""
    return f"{out.rstrip('/')}/{folder}/{fmt}/{name}"


def export_gold(relations: dict[str, DataFrame], out: str, formats: tuple[str, ...] = ("csv", "parquet"),
                folder: str | None = None, written: Iterable[str] = ()) -> str:
    """Write each relation to `<new folder>/<format>/<name>` below `out` and return that folder.

    Relations that are `written` to their place in a new `folder` as Parquet already aren't written so again.

    The table `out/exports` names the exports in order, the last being in force. It is written when
    all relations are, so the relations change together: after a stop the earlier ones stay in force."""
    out = out.rstrip("/")
    spark = next(iter(relations.values())).sparkSession
    folder = folder or new_export()
    for name, df in relations.items():
        for fmt in formats:
            if fmt != "parquet" or name not in written:
                write_table(df, exported(out, folder, name, fmt), fmt)
    last = current_export(spark, out)
    spark.createDataFrame([(last[0] + 1 if last else 1, folder)], EXPORTS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{out}/exports")
    return f"{out}/{folder}"


def current_export(spark: SparkSession, out: str) -> tuple[int, str] | None:
    """The number and folder of the export in force, if there is one."""
    if not path_exists(spark, f"{out.rstrip('/')}/exports"):
        return None
    exports = spark.read.schema(EXPORTS_SCHEMA).parquet(f"{out.rstrip('/')}/exports")
    return tuple(exports.agg(F.max(F.struct("number", "folder")).alias("last")).first()["last"])


def scan_gold(spark: SparkSession, out: str, name: str, schema: StructType, fmt: str = "csv") -> DataFrame:
    """Read one relation of the export in force, for audits."""
    return read_table(spark, exported(out, current_export(spark, out)[1], name, fmt), schema, fmt)

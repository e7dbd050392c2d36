"""Silver and gold storage: round trips lose nothing, CSV included."""

import datetime as dt

from ledgerlake import schemas
from ledgerlake.operators import cleaning
from ledgerlake.sources import layers, tables


def test_silver_csv_round_trip_is_lossless(spark, data_dir, run_dir):
    silver = cleaning.clean_sales(tables.sales_feed(spark, str(data_dir / "odd")))
    # A made-up row with the awkward text a CSV writer must survive.
    awkward = spark.createDataFrame([(
        1, dt.datetime(2024, 1, 5, 13, 45, 7), "C1", 'a "quoted", name', "", None, " Nan ", None,
        dt.datetime(2024, 1, 1), "0", "P1", "line one\nline two", "Électronique", "Tvs", "ブランド",
        " rep ", "E-Commerce", "Credit_Card", 2.0, 0.1, 0.125, None, -5.5, 1e9, 3.0,
    )], schemas.SILVER_SCHEMA)
    expected = silver.unionByName(awkward)
    for fmt in ("csv", "parquet"):
        layers.write_silver(expected, f"{run_dir}/silver-{fmt}", fmt)
        back = layers.scan_silver(spark, f"{run_dir}/silver-{fmt}", fmt)
        assert back.schema == schemas.SILVER_SCHEMA
        assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0


def test_csv_binds_columns_by_name(spark, run_dir):
    df = spark.createDataFrame([("x", 1)], "b string, a int")
    layers.write_table(df, f"{run_dir}/t", "csv")
    back = layers.read_table(spark, f"{run_dir}/t", schemas.schema("a int, b string"), "csv")
    assert back.collect()[0].asDict() == {"a": 1, "b": "x"}

"""Column functions against Python's own string and date behaviour."""

import datetime as dt
import re

from pyspark.sql import functions as F

from ledgerlake.functions.parse import parse_decimal, parse_integer, parse_timestamp
from ledgerlake.functions.text import WHITESPACE, normalize_id, normalize_label


def python_title_runs(s):
    """Reference: title case per run of letters, as the cleaning rules define it."""
    return "".join(r[:1].upper() + r[1:].lower() if r[:1].isalpha() else r
                   for r in re.findall(r"[^\W\d_]+|(?:[\W\d_])+", s))


def one_column(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn("v")).collect()]


def test_title_case_by_letter_runs(spark):
    values = ["e-commerce", "credit_card", "b2b", "men's", "são PAULO", "TVs", " \tIN-STORE\xa0", "bank transfer"]
    got = one_column(spark, values + [None, "NA", ""], normalize_label)
    assert got[:len(values)] == [python_title_runs(v.strip()) for v in values]
    assert got[:6] == ["E-Commerce", "Credit_Card", "B2B", "Men'S", "São Paulo", "Tvs"]
    assert got[len(values):] == ["Nan", "Nan", "Nan"]


def test_normalize_id_strips_unicode_whitespace(spark):
    got = one_column(spark, ["\tc1\xa0", " p00000011　", None, "null", "C1"], normalize_id)
    assert got == ["C1", "P00000011", "NAN", "NAN", "C1"]
    assert "\xa0" in WHITESPACE and "\t" in WHITESPACE


def test_parse_timestamp_accepts_two_forms_only(spark):
    values = ["2024-02-29", " 2024-02-29 23:59:59 ", "2025-02-30", "16/12/2024", "TBD",
              "2024-01-05 24:00:00", "2024-01-05 10:00:60", "2024-1-5", "", None]
    got = one_column(spark, values, parse_timestamp)
    assert got == [dt.datetime(2024, 2, 29), dt.datetime(2024, 2, 29, 23, 59, 59)] + [None] * 8


def test_parse_numbers(spark):
    got = one_column(spark, [" 12 ", "2.0", "+7", "1,299.00", "R$ 12.50", "10%", "NaN", "-0.1", ".5", "1e5"],
                     parse_decimal)
    assert got == [12.0, 2.0, 7.0, None, None, None, None, -0.1, 0.5, None]
    assert one_column(spark, [" 42\t", "4.0", "x", None, "99999999999999999999"], parse_integer) == \
        [42, None, None, None, None]


def test_no_python_udf_in_cleaning_plan(spark, data_dir):
    from ledgerlake.operators.cleaning import clean_sales
    from ledgerlake.sources.tables import sales_feed
    plan = clean_sales(sales_feed(spark, str(data_dir / "sf0.001")))._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert F is not None


def test_newest_version_is_trimmed_before_the_shuffle(spark, data_dir):
    from ledgerlake.operators.cleaning import clean_sales
    from ledgerlake.operators.versions import latest_order_versions
    from ledgerlake.sources.tables import sales_feed
    df = latest_order_versions(clean_sales(sales_feed(spark, str(data_dir / "sf0.001"))))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan

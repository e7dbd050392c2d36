"""The index of stored order ids: right after stops and in later sessions, and never shuffled."""

import re

from ledgerlake.sources.order_index import OrderIndex


def ids(spark, *numbers):
    return spark.createDataFrame([(n, "x") for n in numbers], "order_id long, note string")


def found(index, spark, *numbers):
    return sorted(r.order_id for r in index.not_held(ids(spark, *numbers)).collect())


def test_index_grows_by_loads_and_is_found_again(spark, run_dir):
    index = OrderIndex(spark, f"{run_dir}/index")
    assert index.covered() is None
    index.add(ids(spark, *range(100)), ["a"])
    index.add(ids(spark, 50, 200), ["b", "c"])
    assert index.covered() == {"a", "b", "c"} and found(index, spark, 1, 99, 100, 200, 201) == [100, 201]
    spark.sql(f"DROP TABLE {index.table}")  # as a new session, which has no tables yet
    assert found(OrderIndex(spark, f"{run_dir}/index"), spark, 1, 100, 200) == [100]


def test_stored_ids_are_not_shuffled(spark, run_dir):
    index = OrderIndex(spark, f"{run_dir}/index")
    index.add(ids(spark, *range(100)), ["a"])
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as for an index too large to send around
    try:
        plan = index.not_held(ids(spark, 1, 2, 300))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    stored = plan[plan.index("SortMergeJoin"):].split("+- Sort")[-1]
    assert len(re.findall("Exchange hashpartitioning", plan)) == 1 and "FileScan parquet" in stored and "Exchange" not in stored

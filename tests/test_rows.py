"""Dense row numbering and newest-row selection."""

import random

from pyspark.sql import functions as F

from splitledger.operators.rows import latest_per_key, number_rows, range_sorted, with_next


def test_number_rows_is_dense_and_independent_of_partitioning(spark):
    ids = random.Random(3).sample(range(1, 10_000_000), 5000)
    df = spark.createDataFrame([(i,) for i in ids], "row_id long")
    want = {v: n for n, v in enumerate(sorted(ids), start=1)}
    for parts in (1, 7):
        got = number_rows(df.repartition(parts), ["row_id"], single_task_rows=300)
        assert {r.row_id: r.source_row_number for r in got.collect()} == want


def test_weighted_numbering_reserves_consecutive_numbers(spark):
    df = spark.createDataFrame([(5, 2), (1, 3), (9, 1), (7, 0)], "row_id long, w int")
    got = {r.row_id: r.first for r in number_rows(df, ["row_id"], weight="w", out="first",
                                                      single_task_rows=1).collect()}
    assert got == {1: 1, 5: 4, 7: 6, 9: 6}


def test_latest_per_key_null_times_last_and_null_keys_grouped(spark):
    df = spark.createDataFrame(
        [(1, 10, "2026-01-01"), (1, 11, None), (2, 12, "2026-01-01"), (2, 13, "2026-01-01"),
         (None, 14, "2026-01-02"), (None, 15, "2026-01-01")], "k long, row_id long, t string")
    df = df.withColumn("t", F.col("t").cast("timestamp_ntz"))
    got = latest_per_key(df, ["k"], [F.col("t").desc_nulls_last(), F.col("row_id").desc()])
    assert sorted((r.k is None, r.row_id) for r in got.collect()) == [(False, 10), (False, 13), (True, 14)]


def test_number_rows_with_skewed_ids_balances_parts(spark):
    # Made-up ids: a dense run plus a sparse tail up to 10**15.
    ids = list(range(1, 3001)) + [10**12 + 7 * i for i in range(1, 1000)] + [10**15]
    df = spark.createDataFrame([(i,) for i in ids], "row_id long")
    got = number_rows(df.repartition(5), ["row_id"], single_task_rows=400)
    assert {r.row_id: r.source_row_number for r in got.collect()} == {v: n for n, v in enumerate(sorted(ids), 1)}
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sizes = [r["count"] for r in range_sorted(df, ["row_id"]).groupBy("_part").count().collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(sizes) == 8 and max(sizes) <= 2 * len(ids) / 8


def test_next_row_of_a_group_that_spans_parts(spark):
    rows = [(g, t, i) for i, (g, t) in enumerate([(None, 3), (None, None), (7, 1), (7, 1), (8, 5)] + [(9, t) for t in range(500)])]
    df = spark.createDataFrame(rows, "k long, t long, id long").repartition(4)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {r.id: r.next and r.next.id for r in with_next(df, "k", ["t", "id"], ["id"]).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert got == {1: 0, 0: None, 2: 3, 3: None, 4: None} | {i: i + 1 if i < 504 else None for i in range(5, 505)}

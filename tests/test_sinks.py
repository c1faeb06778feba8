"""Stored tables: atomic replacement, leftovers of stopped runs, partitioned history."""

import os
import tempfile

from pyspark.sql import functions as F

from splitledger.jobs import core, refresh
from splitledger.sources.sinks import publish_partitions, publish_table, read_table


def test_new_version_replaces_and_partial_files_are_ignored(spark):
    root = tempfile.mkdtemp(prefix="sink-")
    location = os.path.join(root, "t")
    publish_table(spark.range(5), location)
    # A stopped run: a version folder with data but no commit.
    spark.range(100, 103).write.parquet(os.path.join(location, "_versions", "99999999999999999999-stopped"))
    assert sorted(r.id for r in read_table(spark, location).collect()) == list(range(5))
    publish_table(spark.range(7, 9), location)
    assert sorted(r.id for r in read_table(spark, location).collect()) == [7, 8]


def test_resume_after_stopped_refresh_equals_clean_run(spark, sf001):
    warehouse = tempfile.mkdtemp(prefix="wh-")
    leftover = os.path.join(warehouse, "commission_payout", "_versions", "00000000000000000001-stopped")
    spark.range(3).write.parquet(leftover)
    stored = refresh.resume_full_refresh(spark, sf001, warehouse=warehouse)
    again = refresh.resume_full_refresh(spark, sf001, warehouse=warehouse)
    clean = core.commission(spark, sf001)
    assert stored.exceptAll(clean).count() == 0 and clean.exceptAll(stored).count() == 0
    assert again.exceptAll(stored).count() == 0 and stored.count() == again.count()


def test_history_years_match_yearly_runs_and_rerun_replaces_one_year(spark, sf001):
    import datetime as dt
    from splitledger.params import RunParams

    warehouse = tempfile.mkdtemp(prefix="wh-")
    history = refresh.payout_history_by_year(spark, sf001, warehouse=warehouse)
    years = sorted(r.report_year for r in history.select("report_year").distinct().collect())
    assert years == [2024, 2025, 2026]
    for y in years:
        yearly = core.commission(spark, sf001, RunParams(as_of=dt.date(y, 12, 31)))
        part = history.where(F.col("report_year") == y).drop("report_year")
        assert part.exceptAll(yearly).count() == 0 and yearly.exceptAll(part).count() == 0
    before = {r.report_year: r.n for r in history.groupBy("report_year").agg(F.count("*").alias("n")).collect()}
    rerun = refresh.payout_history_by_year(spark, sf001, warehouse=warehouse, years=[2025])
    after = {r.report_year: r.n for r in rerun.groupBy("report_year").agg(F.count("*").alias("n")).collect()}
    assert after == before


def test_partitions_are_replaced_alone_or_together(spark, tmp_path):
    def store(rows, years=None):
        df = spark.createDataFrame(rows, "report_year int, amount long")
        return sorted(map(tuple, publish_partitions(df, str(tmp_path / "t"), "report_year", years).collect()))

    assert store([]) == []
    assert store([(2024, 1), (2025, 2)]) == [(2024, 1), (2025, 2)]
    assert store([(2025, 3)], [2025]) == [(2024, 1), (2025, 3)]
    assert store([], [2024]) == [(2025, 3)]
    assert store([(2026, 4)]) == [(2026, 4)]

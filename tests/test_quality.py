"""Declared checks on a deliberately dirty table (made-up keys for the test)."""

from splitledger.jobs import refresh
from splitledger.plans import quality
from splitledger.plans.quality import check_not_null, check_unique, duplicate_key_report, quality_report


def test_checks_count_failures_and_never_stop(spark):
    dirty = spark.createDataFrame([("a", "x"), ("a", "y"), ("b", None), (None, "z"), (None, "w"), ("c", "v"),
                                   ("c", "v"), ("c", "u")], "k string, name string")
    clean = spark.createDataFrame([("p", "n")], "k string, name string")
    checks = [("dirty", "k", "unique"), ("dirty", "k", "not_null"), ("dirty", "name", "not_null"),
              ("clean", "k", "unique"), ("clean", "k", "not_null")]
    got = {(r.model, r.column_name, r.check_name): (r.failures, r.passed)
           for r in quality_report({"dirty": dirty, "clean": clean}, checks).collect()}
    assert got == {("dirty", "k", "unique"): (2, False), ("dirty", "k", "not_null"): (2, False),
                   ("dirty", "name", "not_null"): (1, False), ("clean", "k", "unique"): (0, True),
                   ("clean", "k", "not_null"): (0, True)}
    assert sorted((r.k, r.occurrences) for r in check_unique(dirty, "k").collect()) == [("a", 2), ("c", 3)]
    assert check_not_null(dirty, "k").count() == 2
    report = duplicate_key_report({"dirty": dirty, "clean": clean}, checks).collect()
    assert sorted((r.model, r.value, r.occurrences) for r in report) == [("dirty", "a", 2), ("dirty", "c", 3)]


def test_hash_keys_are_shuffled_as_bytes(spark):
    key = "0123456789abcdef" * 2
    keys = [key, key, key.upper(), key.upper(), key + "\n", key + "\n", key[:-1], "", "", None, None]
    rows = spark.createDataFrame([(k,) for k in keys], "k string")
    repeated = check_unique(rows, "k")
    assert sorted(map(tuple, repeated.collect())) == sorted([(key, 2), (key.upper(), 2), (key + "\n", 2), ("", 2)])
    assert "hashpartitioning(_hash" in repeated._jdf.queryExecution().executedPlan().toString()


def test_duplicate_report_writes_no_checked_columns(spark, sf001, monkeypatch):
    written = []
    monkeypatch.setattr(quality, "materialize", lambda df, name: written.append(name) or df)
    report = refresh.duplicate_key_report(spark, sf001)
    assert not written and {r.model for r in report.select("model").distinct().collect()} == {"invoice_detail"}

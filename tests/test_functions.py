"""Edge cases of the column expressions and small operators."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from builders import d, table, ts
from splitledger.functions import (clean_percentage, fiscal_columns, next_pay_date, pay_cycle_start,
                                   pay_date, payment_term_days, strip_unicode, surrogate_key)
from splitledger.plans.staging import stage_form_activity


def _one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {dtype}")


def test_payment_term_days(spark):
    cases = {"Net 30": 30, "2/10 Net 30": 2, "Net30": None, "Due on receipt": None, None: None,
             "30 days": 30, "NET 30 ": 30, "Net 30 (per MSA §4.2)": 30, "net 60": 60, "x1 5": 5,
             "Net 99999999999": None}
    df = _one_col(spark, list(cases)).select("x", payment_term_days(F.col("x")).alias("n"))
    assert {r.x: r.n for r in df.collect()} == cases


def test_clean_percentage(spark):
    D = Decimal
    cases = {"25%": D("0.25"), "12.25 %": D("0.1225"), "0.25": D("0.0025"), "-5%": D("-0.05"),
             "30": D("0.3"), "25,5%": D("2.55"), "": None, "n/a": None, "1.2.3": None, "10-20": None,
             "１５%": None, "TBD": None, " 25 % ": D("0.25"), None: None}
    df = _one_col(spark, list(cases)).select("x", clean_percentage(F.col("x")).alias("p"))
    got = {r.x: r.p for r in df.collect()}
    assert got == cases


def test_strip_unicode_keeps_inner_spaces(spark):
    # Made-up names with a trailing no-break space and tabs.
    df = _one_col(spark, ["Ann ", "\tBo  Lee ", "  ", None]).select(strip_unicode(F.col("x")).alias("y"))
    assert [r.y for r in df.collect()] == ["Ann", "Bo  Lee", "", None]


def test_surrogate_key_null_sentinel(spark):
    df = spark.createDataFrame([("a", None)], "a string, b string").select(surrogate_key("a", "b").alias("k"))
    import hashlib
    assert df.first().k == hashlib.md5(b"a-_dbt_utils_surrogate_key_null_").hexdigest()


def test_recipients_split_trim_and_cutoff(spark):
    rows = [
        {"row_id": 1, "timestamp": ts("2026-02-01T10:00:00"), "activity_bonus_recipient_s__": "a, b,"},
        {"row_id": 2, "timestamp": ts("2026-02-01T10:00:00"), "activity_bonus_recipient_s__": ""},
        {"row_id": 3, "timestamp": ts("2026-02-01T10:00:00"), "activity_bonus_recipient_s__": None},
        {"row_id": 4, "timestamp": ts("2026-01-01T00:00:00"), "activity_bonus_recipient_s__": "c"},
        {"row_id": 5, "timestamp": ts("2026-01-01T00:00:01"), "activity_bonus_recipient_s__": "d"},
        {"row_id": 6, "timestamp": None, "activity_bonus_recipient_s__": "e"},
    ]
    staged = stage_form_activity(table(spark, "form_activity", rows), dt.datetime(2026, 1, 1)).collect()
    got = sorted((r.source_row_number, r.activity_bonus_recipient) for r in staged)
    assert got == [(1, "a"), (2, "b"), (3, ""), (4, ""), (6, "d")]


PAY_CYCLES = [
    ("2024-01-14", "2024-01-01", "2024-01-15", "2024-01-15"),
    ("2024-01-15", "2024-01-01", "2024-01-15", "2024-01-31"),
    ("2024-01-16", "2024-01-16", "2024-01-31", "2024-01-31"),
    ("2024-01-31", "2024-01-16", "2024-01-31", "2024-02-15"),
    ("2024-02-28", "2024-02-16", "2024-02-29", "2024-02-29"),
    ("2025-02-28", "2025-02-16", "2025-02-28", "2025-03-15"),
    ("2025-12-31", "2025-12-16", "2025-12-31", "2026-01-15"),
]


def test_pay_cycles(spark):
    df = spark.createDataFrame([(d(r[0]),) for r in PAY_CYCLES], "day date")
    c = F.col("day")
    got = df.select("day", pay_cycle_start(c).alias("s"), pay_date(c).alias("p"), next_pay_date(c).alias("n"))
    assert sorted((str(r.day), str(r.s), str(r.p), str(r.n)) for r in got.collect()) == sorted(PAY_CYCLES)


FISCAL = [
    ("2024-01-01", 49, 1, 12, 4, 3),
    ("2024-02-03", 53, 5, 12, 4, 3),
    ("2024-02-04", 1, 1, 1, 1, 1),
    ("2024-03-03", 5, 1, 2, 1, 2),
    ("2025-02-01", 52, 4, 12, 4, 3),
    ("2026-12-31", 48, 5, 11, 4, 2),
]


def test_fiscal_periods(spark):
    df = spark.createDataFrame([(d(r[0]),) for r in FISCAL], "day date")
    fc = fiscal_columns(F.col("day"))
    names = ["fiscal_week_of_year", "fiscal_week_of_period", "fiscal_period_number", "fiscal_quarter_number",
             "fiscal_period_of_quarter"]
    got = df.select("day", *[fc[n].alias(n) for n in names]).collect()
    assert sorted((str(r.day), *[r[n] for n in names]) for r in got) == sorted(FISCAL)


def test_pay_cycle_invariants_over_calendar(spark):
    from splitledger.plans.calendar import dim_date
    cal = dim_date(spark, dt.date(2024, 1, 1), dt.date(2026, 12, 31))
    bad = cal.where((F.col("pay_cycle_start") > F.col("date_day")) | (F.col("date_day") > F.col("pay_date"))
                    | (F.col("next_pay_date") <= F.col("date_day")) | (F.col("pay_cycle_end") != F.col("pay_date")))
    assert cal.count() == 1096 and bad.count() == 0


def test_fiscal_columns_of_a_missing_day_are_null(spark):
    df = spark.sql("SELECT CAST(NULL AS date) AS d")
    row = df.select(*[c.alias(n) for n, c in fiscal_columns(F.col("d")).items()]).first()
    assert list(row) == [None] * 5

"""Draw netting against the cycle-by-cycle recursion."""

import datetime as dt
from decimal import Decimal

from splitledger.plans.payroll import draw_netting


def test_matches_sequential_balance(spark):
    D = Decimal
    draws = spark.createDataFrame(
        [("k1", "Ann", dt.date(2026, 1, 1), dt.date(2026, 3, 31), D("2000.00"), D("5000.00"), D("500.00"))],
        "config_draw_pk string, employee_name string, draw_start_date date, draw_end_date date, "
        "draw_amount decimal(14,2), draw_max decimal(14,2), balance_owed decimal(14,2)")
    earned = [(dt.date(2026, 1, 15), D("100.00")), (dt.date(2026, 2, 15), D("9000.00")),
              (dt.date(2026, 3, 31), D("50.00"))]
    payments = spark.createDataFrame([(f"c{i}", "Ann", amt, day) for i, (day, amt) in enumerate(earned)],
                                     "commission_pk string, recruiter_name string, commission_amount decimal(38,2), "
                                     "date_paid date")
    got = draw_netting(payments, draws).orderBy("pay_date").collect()
    cycles = sorted({dt.date(2026, m, 15) for m in (1, 2, 3)} | {dt.date(2026, 1, 31), dt.date(2026, 2, 28),
                                                                 dt.date(2026, 3, 31)})
    assert [r.pay_date for r in got] == cycles
    balance = D("500.00")
    by_day = dict(earned)
    for r, day in zip(got, cycles):
        draw = max(D("0"), min(D("2000.00"), D("5000.00") - balance))
        e = by_day.get(day, D("0"))
        repaid = min(balance + draw, e)
        assert (r.draw, r.earned, r.balance_before, r.repaid, r.net_pay) == (draw, e, balance, repaid, e - repaid)
        balance = balance + draw - repaid
        assert r.balance_after == balance
    assert [r.draw for r in got] == [D("2000"), D("2000"), D("600"), D("2000"), D("2000"), D("1000")]  # resumes once repaid


def test_rules_of_two_years_are_netted_apart(spark):
    D = Decimal
    draws = spark.createDataFrame(
        [("k1", "Ann", dt.date(2025, 12, 1), dt.date(2025, 12, 31), D("100.00"), None, None),
         ("k2", "Ann", dt.date(2026, 1, 1), dt.date(2026, 1, 31), D("300.00"), D("300.00"), D("50.00"))],
        "config_draw_pk string, employee_name string, draw_start_date date, draw_end_date date, "
        "draw_amount decimal(14,2), draw_max decimal(14,2), balance_owed decimal(14,2)")
    payments = spark.createDataFrame([("Ann", D("120.00"), dt.date(2025, 12, 31)), ("Ann", D("1000.00"), dt.date(2026, 1, 15))],
                                     "recruiter_name string, commission_amount decimal(38,2), date_paid date")
    got = draw_netting(payments, draws).orderBy("config_draw_pk", "pay_date").collect()
    assert [(r.config_draw_pk, r.draw, r.repaid, r.balance_after) for r in got] == [
        ("k1", D("100"), D("0"), D("100")), ("k1", D("100"), D("120"), D("80")),
        ("k2", D("250"), D("300"), D("0")), ("k2", D("300"), D("0"), D("300"))]

"""Payroll runs, statements and the adjustment journal.  All rows are made up for the tests."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal as D

from pyspark.sql import functions as F

from builders import d, dec, form_rows, table, ts
from splitledger.jobs import accounts, refresh, reports
from splitledger.plans.settlement import credit_adjustments, pay_runs
from splitledger.plans.staging import stage_config_draw, stage_config_relationship


def plain_runs(payments, rules):
    """Every run of every recruiter by a plain loop over its pay dates."""
    due, ruled = defaultdict(lambda: [0, D(0)]), {}
    for name, amount, day in payments:
        if day:
            due[name, day][0] += 1
            due[name, day][1] += amount or 0
    for i, r in enumerate(rules):
        day = r["draw_start_date"]
        while r["employee_name"] and day <= r["draw_end_date"]:
            if day.day == 15 or (day + dt.timedelta(1)).day == 1:
                ruled[r["employee_name"], day] = i, r
            day += dt.timedelta(1)
    balance, begun, out = defaultdict(D), set(), {}
    for name, day in sorted({*due, *ruled}):
        number, amount = due.get((name, day), (0, D(0)))
        i, rule = ruled.get((name, day), (None, {}))
        if rule and i not in begun and rule["balance_owed"] is not None:
            balance[name] = rule["balance_owed"]
        begun.add(i)
        opening, draw = balance[name], rule.get("draw_amount") or D(0)
        if rule and rule["draw_max"] is not None:
            draw = min(draw, rule["draw_max"] - opening)
        draw = max(draw, D(0))
        repaid = max(min(opening + draw, amount), D(0))
        balance[name] = opening + draw - repaid
        out[name, day] = (number, amount, opening, draw, repaid, balance[name], amount + draw - repaid)
    return out


def test_pay_runs_equal_a_plain_loop(spark):
    rules = [dict(row_id=i, employee_name=n, draw_start_date=d(a), draw_end_date=d(b), draw_amount=x and dec(x), draw_max=m and dec(m),
                  balance_owed=o and dec(o)) for i, (n, a, b, x, m, o) in enumerate([
                      ("Ann", "2025-01-01", "2025-12-31", "500", "1200", None), ("Ann", "2026-01-01", "2026-06-30", "300", None, "75.50"),
                      ("Ann", "2026-03-01", "2026-03-31", "900", "1000", None), ("Bo", "2025-06-16", "2025-08-14", None, "10", "400"),
                      (None, "2025-01-01", "2025-12-31", "500", "1200", None), ("Cy", "2026-02-01", "2026-02-28", "100", "50", "80")])]
    payments = [("Ann", dec("700.25"), d("2025-02-28")), ("Ann", dec("100"), d("2025-02-28")), ("Ann", None, d("2025-03-15")),
                ("Ann", dec("-50"), d("2025-04-15")), ("Ann", dec("9000"), d("2026-03-31")), ("Bo", dec("150"), d("2025-07-15")),
                ("Di", dec("20"), d("2026-01-15")), ("Di", dec("20"), None), ("Ann", dec("40"), d("2027-01-15"))]
    paid = spark.createDataFrame(payments, "recruiter_name string, commission_amount decimal(38,2), date_paid date")
    got = {(r[0], r[1]): tuple(r[2:]) for r in pay_runs(paid, stage_config_draw(table(spark, "config_draw", rules))).collect()}
    assert got == plain_runs(payments, rules)


def test_edits_that_drop_a_recruiter_or_move_the_year(spark):
    base = dict(billing_percentage_rate=dec("0.2"), candidate_base_salary=dec("1000"), work_start_date=d("2026-02-01"))
    rows = [dict(base, job_order_number=1, timestamp=ts("2025-12-01"), offer_signature_date=d("2025-12-01"), agreement_job_order_percentage=dec("0.5"),
                 agreement_job_order_recruiter="Ann", researcher_percentage=dec("0.5"), researcher_recruiter="Bo"),
            dict(base, job_order_number=1, timestamp=ts("2025-12-02"), offer_signature_date=d("2025-12-01"), agreement_job_order_percentage=dec("1"),
                 agreement_job_order_recruiter="Ann"),
            dict(base, job_order_number=1, timestamp=ts("2025-12-02"), offer_signature_date=d("2025-12-01"), agreement_job_order_percentage=dec("1"),
                 agreement_job_order_recruiter="Ann"),
            dict(base, job_order_number=1, timestamp=ts("2026-01-02"), offer_signature_date=d("2026-01-02"), agreement_job_order_percentage=dec("1"),
                 agreement_job_order_recruiter="Ann"),
            dict(base, job_order_number=None, timestamp=None, offer_signature_date=d("2026-01-02"), agreement_job_order_percentage=dec("1"),
                 agreement_job_order_recruiter="Cy")]
    names = stage_config_relationship(table(spark, "config_commission_relationship", [dict(row_id=1, primary_employee__name="Cy")] * 2))
    got = sorted((r.row_id, r.report_year, r.recruiter_name, int(r.credited_before), int(r.credited_after))
                 for r in credit_adjustments(form_rows(spark, rows), names).collect())
    assert got == [(1, 2025, "Ann", 0, 100), (1, 2025, "Bo", 0, 100), (2, 2025, "Ann", 100, 200), (2, 2025, "Bo", 100, 0),
                   (4, 2025, "Ann", 200, 0), (4, 2026, "Ann", 0, 200), (5, 2026, "Cy", 0, 400)]


def test_adjustments_add_up_to_the_payout_history(spark, odd):
    keys = ["job_order_number", "report_year", "recruiter_name"]
    journal = accounts.credit_adjustment_journal(spark, odd).groupBy(keys).agg(F.sum("adjustment").alias("total"))
    history = refresh.payout_history_by_year(spark, odd).groupBy(keys).agg(F.sum("invoice_split_commissions_amount").alias("total"))
    both = journal.unionByName(history.withColumn("total", -F.col("total"))).groupBy(keys).agg(F.sum("total").alias("rest"))
    assert both.where("rest != 0").count() == 0


def test_commission_report_lists_the_ledger(spark, sf001):
    report = accounts.commission_report(spark, sf001)
    ledger = reports.payout_ledger(spark, sf001)
    assert report.count() == ledger.count()
    amount = F.coalesce("commission_amount", "bonus", F.lit(0))
    assert report.agg(F.sum(amount)).first()[0] == ledger.agg(F.sum("amount")).first()[0]
    assert report.where("commission_amount != round(commissionable_sales * comm_percent, 2)").count() == 0


def test_annual_statement_adds_up_the_runs(spark, sf001):
    statement = accounts.annual_earnings_statement(spark, sf001).collect()
    runs = accounts.commission_payout_by_pay_run(spark, sf001).collect()
    assert sum(r.commission for r in statement) == sum(r.commission_amount for r in runs)
    last = {}
    for r in sorted(runs, key=lambda r: r.date_paid):
        last.setdefault(r.recruiter_name, {})[r.date_paid.year] = r.balance_owed
    for r in statement:
        assert r.total_paid == r.commission + r.secondary + r.bonus + r.draw_paid - r.draw_repaid
        years = [y for y in last.get(r.recruiter_name, {}) if y <= r.pay_year]
        assert r.balance_owed == (last[r.recruiter_name][max(years)] if years else 0)

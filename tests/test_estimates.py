"""Approximate, sampled and learned outputs checked against exact or baseline answers."""

import duckdb
import pytest
from pyspark.sql import functions as F

from oracle import duck
from splitledger.jobs import core, reports


def test_approx_distinct_candidates_within_bounds(spark, sf01):
    est = {r.recruiter_name: r.est_candidates for r in reports.approx_distinct_candidates(spark, sf01).collect()}
    detail = core.invoice_detail(spark, sf01)
    exact = {r.recruiter_name: r.n for r in detail.groupBy("recruiter_name").agg(
        F.count_distinct("candidate_name").alias("n")).collect()}
    assert est.keys() == exact.keys()
    close = sum(abs(est[k] - exact[k]) <= max(1, 0.05 * exact[k]) for k in exact)
    assert close >= 0.95 * len(exact)
    assert all(abs(est[k] - exact[k]) <= max(2, 0.15 * exact[k]) for k in exact)


def test_approx_fee_quantiles_within_rank_bounds(spark, sf01):
    got = reports.approx_fee_quantiles(spark, sf01).collect()
    staged = core.stage_form_response(spark, sf01).where("invoice_amount IS NOT NULL AND payment_term_date IS NOT NULL")
    amounts = {}
    for r in staged.select(F.trunc("payment_term_date", "month").alias("m"), "invoice_amount").collect():
        amounts.setdefault(r.m, []).append(float(r.invoice_amount))
    import math
    for r in got:
        a = sorted(amounts[r.invoice_month])
        n = len(a)
        assert r.invoices == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            lo = max(1, math.floor((q - 0.01) * n))
            hi = min(n, math.ceil((q + 0.01) * n))
            assert a[lo - 1] <= v <= a[hi - 1]


def test_approx_top_clients_finds_heavy_hitters(spark, sf01):
    got = {r.client_name: r.est_rows for r in reports.approx_top_clients(spark, sf01).collect()}
    con = duck(sf01)
    total = con.execute("SELECT count(*) FROM form_response").fetchall()[0][0]
    truth = dict(con.execute("SELECT client_name, count(*) FROM form_response WHERE client_name IS NOT NULL "
                             "GROUP BY 1").fetchall())
    assert len(got) <= 20
    for name, n in truth.items():
        if n >= 0.05 * total:
            assert name in got
    assert all(abs(v - truth[k]) <= 0.001 * total for k, v in got.items())


def test_audit_sample_laws(spark, sf001):
    sample = reports.audit_sample_per_recruiter(spark, sf001).collect()
    again = reports.audit_sample_per_recruiter(spark, sf001).collect()
    assert sorted(r.commission_pk for r in sample) == sorted(r.commission_pk for r in again)
    rows = core.commission(spark, sf001)
    sizes = {r.recruiter_name: r.n for r in rows.groupBy("recruiter_name").agg(F.count("*").alias("n")).collect()}
    per = {}
    for r in sample:
        per[r.recruiter_name] = per.get(r.recruiter_name, 0) + 1
    assert per == {k: min(5, v) for k, v in sizes.items()}
    keys = [r.commission_pk for r in sample]
    assert len(keys) == len(set(keys))
    assert set(keys) <= {r.commission_pk for r in rows.select("commission_pk").collect()}


def test_days_to_payment_beats_median_baseline(spark, sf001):
    from splitledger.plans.predictions import payment_invoices
    from splitledger.sources.readers import SourceTables
    src = SourceTables(spark, sf001)
    inv = payment_invoices(src.form_response, src.form_payment).withColumn(
        "label", F.datediff("first_payment_date", "inv_date"))
    pred = reports.days_to_payment_model(spark, sf001)
    joined = inv.join(pred, ["job_order_number", "inv_date"]).collect()
    assert len(joined) == inv.count() and all(r.predicted_days is not None for r in joined)
    train = sorted(r.label for r in joined if r.label is not None and not r.held_out)
    median = train[len(train) // 2] if len(train) % 2 else (train[len(train) // 2 - 1] + train[len(train) // 2]) / 2
    held = [r for r in joined if r.label is not None and r.held_out]
    mae = sum(abs(r.predicted_days - r.label) for r in held) / len(held)
    base = sum(abs(median - r.label) for r in held) / len(held)
    assert mae <= 1.05 * base


def _auc(scores):
    pos = [s for s, y in scores if y == 1]
    neg = [s for s, y in scores if y == 0]
    wins = 0.0
    for p in pos:
        for q in neg:
            wins += 1.0 if p > q else 0.5 if p == q else 0.0
    return wins / (len(pos) * len(neg))


def test_late_payment_risk_auc(spark, sf001):
    from splitledger.plans.predictions import payment_invoices
    from splitledger.sources.readers import SourceTables
    src = SourceTables(spark, sf001)
    inv = payment_invoices(src.form_response, src.form_payment)
    pred = reports.late_payment_risk(spark, sf001)
    rows = inv.join(pred, ["job_order_number", "inv_due_date"]).where(
        "held_out AND first_payment_date IS NOT NULL").collect()
    assert pred.where("p_late < 0 OR p_late > 1 OR p_late IS NULL").count() == 0
    labels = [(r, 1 if r.first_payment_date > r.inv_due_date else 0) for r in rows]
    model = _auc([(r.p_late, y) for r, y in labels])
    baseline = _auc([(-r.f_term_days, y) for r, y in labels])
    assert model >= baseline - 0.02

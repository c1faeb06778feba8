"""The seven-submission example: staging, invoice detail and commission end to end."""

import datetime as dt
from decimal import Decimal

import pytest

from builders import d, dec, form_rows, table, ts
from splitledger.plans.commission import commission
from splitledger.plans.audits import submission_edit_history
from splitledger.plans.invoices import credit_rows, invoice_detail
from splitledger.plans.staging import stage_config_relationship, stage_form_response

AS_OF = dt.date(2026, 6, 30)


def _role(o, name, share):
    prefix = ["agreement_job_order", "account_manager", "working_candidate", "candidate_ownership",
              "researcher"][o - 1]
    return {f"{prefix}_recruiter": name, f"{prefix}_percentage": share}


def _sub(job, rate, salary, offer, start, anchor, terms, credits, submitted=None):
    row = {"job_order_number": job, "billing_percentage_rate": None if rate is None else dec(rate),
           "candidate_base_salary": dec(salary), "offer_signature_date": d(offer), "work_start_date": d(start),
           "reference_date_for_terms": anchor, "invoice_payment_terms": terms,
           "timestamp": ts(submitted or offer + "T09:00:00"), "client_name": f"Client {job}",
           "candidate_name": f"Candidate {job}"}
    for o, name, share in credits:
        row.update(_role(o, name, share))
    return row


@pytest.fixture(scope="module")
def example(spark):
    # Made-up submissions and recruiters (Ann, Bo, Cy) for the test.
    rows = [
        _sub(100, "0.20", "90000", "2026-01-05", "2026-01-19", "Work Start Date", "Net 30",
             [(1, "Ann", dec("1.0"))]),
        _sub(100, "0.20", "100000", "2026-01-05", "2026-01-19", "Work Start Date", "Net 30",
             [(1, "Ann", dec("0.5")), (2, "Ann", dec("0.25")), (4, "Bo", "25%")], submitted="2026-01-06T09:00:00"),
        _sub(101, "0.25", "80000", "2026-01-19", "2026-02-02", "Offer Signature Date", "Net 15",
             [(1, "Ann", dec("0.7")), (2, "Bo", dec("0.2")), (3, "Cy", dec("0.1"))]),
        _sub(102, "0.20", "50000", "2026-12-20", "2027-01-04", "Work Start Date", "Due on receipt",
             [(1, "Ann", dec("0.5")), (2, "  ", dec("0.5"))]),
        _sub(103, "0.10", "10000", "2026-03-01", "2026-03-15", "Other", "Net 30", [(1, "Bo", dec("1.0"))]),
        _sub(104, "0.20", "70000", "2025-12-30", "2026-01-12", "Work Start Date", "Net 30", [(1, "Ann", dec("1.0"))]),
        _sub(105, None, "60000", "2026-04-01", "2026-04-15", "Work Start Date", "Net 30", [(1, "Bo", dec("1.0"))]),
    ]
    raw = form_rows(spark, rows)
    rel = [{"row_id": 1, "primary_employee__name": "Ann", "primary_employee_email": "ann@example.test",
            "effective_from": d("2020-01-01")},
           {"row_id": 2, "primary_employee__name": "Bo", "primary_employee_email": "bo@example.test",
            "effective_from": d("2020-01-01")}]
    return raw, rel


def test_staging_keeps_latest_of_this_year(spark, example):
    raw, _ = example
    staged = stage_form_response(raw, AS_OF)
    assert sorted(r.source_row_number for r in staged.collect()) == [2, 3, 4, 5, 7]


def test_invoice_detail_rows(spark, example):
    raw, rel = example
    detail = invoice_detail(stage_form_response(raw, AS_OF), stage_config_relationship(
        table(spark, "config_commission_relationship", rel))).collect()
    assert len(detail) == 8
    invalid = {r.job_order_number for r in detail if not r.is_valid_split}
    assert invalid == {102}
    assert {r.recruiter_name for r in detail if r.recruiter_email is None} == {"Cy"}


def test_commission_payout_table(spark, example):
    raw, rel = example
    rows = commission(credit_rows(stage_form_response(raw, AS_OF), stage_config_relationship(
        table(spark, "config_commission_relationship", rel)))).collect()
    got = {(r.recruiter_name, r.job_order_number): (
        r.inv_date, r.inv_due_date, r.commissionable_sales, r.invoice_split_commissions_percent,
        r.invoice_split_commissions_amount, r.total_sales_ytd, r.total_commission_ytd) for r in rows}
    D = Decimal
    want = {
        ("Ann", 100): (d("2026-01-19"), d("2026-02-18"), D("20000"), D("0.75"), D("15000"), D("40000"), D("29000")),
        ("Ann", 101): (d("2026-01-19"), d("2026-02-03"), D("20000"), D("0.70"), D("14000"), D("40000"), D("29000")),
        ("Ann", 102): (d("2027-01-04"), None, D("10000"), D("0.50"), D("5000"), D("50000"), D("34000")),
        ("Bo", 103): (None, None, D("1000"), D("1.00"), D("1000"), D("1000"), D("1000")),
        ("Bo", 100): (d("2026-01-19"), d("2026-02-18"), D("20000"), D("0.25"), D("5000"), D("41000"), D("10000")),
        ("Bo", 101): (d("2026-01-19"), d("2026-02-03"), D("20000"), D("0.20"), D("4000"), D("41000"), D("10000")),
        ("Cy", 101): (d("2026-01-19"), d("2026-02-03"), D("20000"), D("0.10"), D("2000"), D("20000"), D("2000")),
    }
    assert got == want
    notes = {r.job_order_number: r.notes for r in rows if r.recruiter_name == "Ann"}
    assert notes[100] == "50.0% credit — Agreement/Job Order | 25.0% credit — Account Manager"


def test_repeated_relationship_doubles_credit(spark, example):
    raw, rel = example
    rel2 = rel + [{"row_id": 3, "primary_employee__name": "Bo", "primary_employee_email": "bo@example.test",
                   "effective_from": d("2021-01-01")}]
    relationships = stage_config_relationship(table(spark, "config_commission_relationship", rel2))
    staged = stage_form_response(raw, AS_OF)
    detail = invoice_detail(staged, relationships).collect()
    invalid = {r.job_order_number for r in detail if not r.is_valid_split}
    assert invalid == {100, 101, 102, 103}
    keys = [r.invoice_detail_pk for r in detail]
    assert len(keys) > len(set(keys))
    rows = {(r.recruiter_name, r.job_order_number): r for r in commission(credit_rows(staged, relationships)).collect()}
    assert rows[("Bo", 100)].invoice_split_commissions_amount == Decimal("10000")
    deduped = invoice_detail(staged, relationships, dedupe=True).collect()
    assert len(deduped) == 8
    assert {r.job_order_number for r in deduped if not r.is_valid_split} == {102}


def test_edit_history_tells_a_share_from_the_same_share_in_another_role(spark):
    """Submissions made up for the test: only the role of the one credited name differs."""
    raw = form_rows(spark, [{"job_order_number": 1, "account_manager_recruiter": "Ann"}, {"job_order_number": 1, "researcher_recruiter": "Ann"},
                            {"job_order_number": 1, "researcher_recruiter": "Ann"}, {"job_order_number": None}])
    got = {r.job_order_number: (r.submissions, r.exact_repeats, r.amount_versions, r.split_versions) for r in submission_edit_history(raw).collect()}
    assert got == {1: (3, 1, 1, 2), None: (1, 0, 1, 1)}

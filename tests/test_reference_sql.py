"""Every query with reference SQL returns the same rows as DuckDB running that SQL."""

import os

import pytest

from oracle import assert_same
from splitledger.jobs import accounts, core, refresh, reports
from splitledger.plans.reference_sql import available, reference_sql


def job(name):
    for module in (core, refresh, reports, accounts):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("name", available())
def test_matches_reference_sql(spark, sf001, name):
    assert_same(job(name)(spark, sf001), sf001, reference_sql(name))


CORE = ["stage_form_response", "stage_form_activity", "stage_form_payment", "invoice_detail", "commission",
        "invoice_detail_deduped", "validate_submissions", "duplicate_submissions", "repeated_payment_rows",
        "recruiter_name_variants", "client_name_clusters", "config_as_of_lookup", "tiered_commission",
        "commission_hold_dates", "threshold_bonus", "activity_bonus", "submission_edit_history",
        "payout_history_by_year", "commission_liability", "credit_adjustment_journal", "fee_to_credit_bridge",
        "validate_configuration"]


@pytest.mark.parametrize("name", CORE)
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    assert_same(job(name)(spark, odd), odd, reference_sql(name))

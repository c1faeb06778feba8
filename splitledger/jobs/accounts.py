"""Jobs for payroll settlement, month-end accounts and statements."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from splitledger.functions import pay_date
from splitledger.jobs.core import assert_payout_checks
from splitledger.params import DEFAULT_PARAMS, RunParams
from splitledger.plans import payroll, settlement, statements, summaries
from splitledger.plans.commission import commission
from splitledger.plans.models import Models
from splitledger.plans.refresh import commission_history
from splitledger.plans.staging import stage_form_activity
from splitledger.session import materialize
from splitledger.sources.sinks import publish_table, warehouse_dir


def _store(df: DataFrame, warehouse: str | None, name: str) -> DataFrame:
    """Replace the stored table and read it back."""
    spark = df.sparkSession
    return spark.read.parquet(publish_table(df, os.path.join(warehouse_dir(spark, warehouse), name)))


def commission_payout_by_pay_run(spark: SparkSession, source_dir: str, params: RunParams = DEFAULT_PARAMS,
                                 warehouse: str | None = None) -> DataFrame:
    """Every payroll run per recruiter, stored: commissions due, draws advanced and repaid, net pay."""
    m = Models(spark, source_dir, params)
    return _store(settlement.pay_runs(m.paid_history, m.config_draw), warehouse, "pay_runs")


def commission_liability(spark: SparkSession, source_dir: str, params: RunParams = DEFAULT_PARAMS) -> DataFrame:
    """Commissions earned, paid and still owed per recruiter and month."""
    return settlement.commission_liability(Models(spark, source_dir, params).paid_history)


def credit_adjustment_journal(spark: SparkSession, source_dir: str, params: RunParams = DEFAULT_PARAMS) -> DataFrame:
    """How every submission and edit changed each recruiter's credit."""
    m = Models(spark, source_dir, params)
    return settlement.credit_adjustments(m.src.form_response, m.config_relationship)


def fee_to_credit_bridge(spark: SparkSession, source_dir: str, params: RunParams = DEFAULT_PARAMS) -> DataFrame:
    """How much of the submitted fees became credit, and what happened to the rest."""
    m = Models(spark, source_dir, params)
    return settlement.fee_to_credit_bridge(m.src.form_response, m.config_relationship)


def commission_report(spark: SparkSession, source_dir: str, params: RunParams = DEFAULT_PARAMS,
                      warehouse: str | None = None) -> DataFrame:
    """The commission report of the reporting year, stored and checked."""
    m = Models(spark, source_dir, params)
    shown = ["company", "candidate_name", "inv_due_date", "commissionable_sales", "total_sales_ytd", "notes"]
    rows = materialize(commission(m.paid_credit_rows, keep=["is_valid_split", "first_payment_date"], columns=[*payroll.PAYMENT_COLUMNS, *shown]), "commission")
    paid = payroll.commission_payments(rows, m.config_commission, m.config_relationship, m.src.form_payment, keep=[*shown, "is_valid_split"])
    report = _store(statements.commission_report(paid, payroll.threshold_bonus(rows, m.config_bonus),
                                                 payroll.activity_bonus(m.form_activity, m.config_bonus)), warehouse, "commission_report")
    assert_payout_checks(report)
    return report


def annual_earnings_statement(spark: SparkSession, source_dir: str, params: RunParams = DEFAULT_PARAMS) -> DataFrame:
    """What each person was paid per calendar year, over all reporting years and activity submissions."""
    m = Models(spark, source_dir, params)
    paid = materialize(m.paid_history.select("recruiter_name", "inv_date", "invoice_split_commissions_amount", "commission_amount",
                                             "date_paid"), "paid-commissions")
    secondary = payroll.secondary_earnings(paid, m.config_relationship).select(
        F.col("secondary_recruiter_name").alias("recruiter_name"), "date_paid", F.col("secondary_amount").alias("amount"))
    activity = payroll.activity_bonus(stage_form_activity(m.src.form_activity, None), m.config_bonus)
    bonuses = payroll.bonus_entries(payroll.threshold_bonus(paid, m.config_bonus), activity).select(
        "recruiter_name", pay_date(F.col("entry_date")).alias("date_paid"), "amount")
    return statements.annual_earnings(settlement.pay_runs(paid, m.config_draw), secondary, bonuses)


def recruiter_trailing_year(spark: SparkSession, source_dir: str, params: RunParams = DEFAULT_PARAMS,
                            warehouse: str | None = None) -> DataFrame:
    """Distinct candidates and typical fees of each recruiter's trailing twelve months, from stored monthly summaries."""
    history = commission_history(Models(spark, source_dir, params), columns=summaries.SUMMARISED_COLUMNS)
    monthly = summaries.monthly_summaries(history)
    return summaries.trailing_figures(_store(monthly, warehouse, "monthly_summaries"))

"""Jobs for audits, reports, payroll extensions, estimates and models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from splitledger.params import DEFAULT_PARAMS, RunParams
from splitledger.plans import audits, config_checks, entities, invoices, names, payments, payroll, predictions, reports
from splitledger.plans.models import Models
from splitledger.plans.staging import stage_form_activity


def _m(spark, source_dir, params) -> Models:
    return Models(spark, source_dir, params)


# raw-log audits
def duplicate_submissions(spark: SparkSession, source_dir: str, params: RunParams = DEFAULT_PARAMS) -> DataFrame:
    """Double-submitted deal forms."""
    return audits.duplicate_submissions(_m(spark, source_dir, params).src.form_response)


def repeated_payment_rows(spark: SparkSession, source_dir: str, params: RunParams = DEFAULT_PARAMS) -> DataFrame:
    """Payment rows delivered more than once."""
    return audits.repeated_payment_rows(_m(spark, source_dir, params).src.form_payment)


def latest_submission_per_job(spark: SparkSession, source_dir: str, params: RunParams = DEFAULT_PARAMS) -> DataFrame:
    """Newest submission per job order over the whole log."""
    return audits.latest_submission_per_job(_m(spark, source_dir, params).src.form_response)


def number_source_rows(spark: SparkSession, source_dir: str, params: RunParams = DEFAULT_PARAMS) -> DataFrame:
    """Dense source row numbers of the raw submissions."""
    return audits.number_source_rows(_m(spark, source_dir, params).src.form_response)


def post_invoice_edits(spark: SparkSession, source_dir: str, params: RunParams = DEFAULT_PARAMS) -> DataFrame:
    """Deals edited after their invoice date."""
    return audits.post_invoice_edits(_m(spark, source_dir, params).src.form_response)


def submission_edit_history(spark: SparkSession, source_dir: str, params: RunParams = DEFAULT_PARAMS) -> DataFrame:
    """Edit history per job order."""
    return audits.submission_edit_history(_m(spark, source_dir, params).src.form_response)


def hidden_good_submissions(spark: SparkSession, source_dir: str, params: RunParams = DEFAULT_PARAMS) -> DataFrame:
    """Job orders whose usable submission is hidden by a newer unusable one."""
    return audits.hidden_good_submissions(_m(spark, source_dir, params).src.form_response, params.as_of)


def payment_terms_audit(spark: SparkSession, source_dir: str, params: RunParams = DEFAULT_PARAMS) -> DataFrame:
    """Distinct payment terms and the term days they yield."""
    return audits.payment_terms_audit(_m(spark, source_dir, params).src.form_response)


def ownership_share_audit(spark: SparkSession, source_dir: str, params: RunParams = DEFAULT_PARAMS) -> DataFrame:
    """Distinct ownership-share texts and what they parse to."""
    return audits.ownership_share_audit(_m(spark, source_dir, params).src.form_response)


def validate_submissions(spark: SparkSession, source_dir: str, params: RunParams = DEFAULT_PARAMS,
                         warehouse: str | None = None) -> DataFrame:
    """Failing raw submissions with their issues, stored as a quarantine table."""
    import os

    from splitledger.sources.sinks import publish_table, warehouse_dir

    failing = audits.validate_submissions(_m(spark, source_dir, params).src.form_response)
    path = publish_table(failing, os.path.join(warehouse_dir(spark, warehouse), "quarantine_submissions"))
    return spark.read.parquet(path)


def recruiter_name_variants(spark: SparkSession, source_dir: str, params: RunParams = DEFAULT_PARAMS) -> DataFrame:
    """Recruiter names typed several ways."""
    m = _m(spark, source_dir, params)
    return audits.recruiter_name_variants(m.src.form_response, m.src.config_commission_relationship)


def null_profile(spark: SparkSession, source_dir: str, params: RunParams = DEFAULT_PARAMS) -> DataFrame:
    """Rows and NULL counts of every raw column."""
    from splitledger.sources.schemas import RAW_SCHEMAS

    src = _m(spark, source_dir, params).src
    return audits.null_profile({name: src.read(name) for name in RAW_SCHEMAS})


def resolve_recruiter_names(spark: SparkSession, source_dir: str, params: RunParams = DEFAULT_PARAMS, max_distance: int = 2) -> DataFrame:
    """Configured recruiters nearest to every name that matches none."""
    src = _m(spark, source_dir, params).src
    roster = src.config_commission_relationship.select(F.col("primary_employee__name").alias("name"))
    return names.suggest_names(names.used_names(src.form_response, src.form_payment, src.form_activity), roster, max_distance)


def validate_configuration(spark: SparkSession, source_dir: str, params: RunParams = DEFAULT_PARAMS) -> DataFrame:
    """Configuration rows that could pay a recruiter wrongly, with their issues."""
    src = _m(spark, source_dir, params).src
    return config_checks.validate_configuration(src.config_commission_relationship, src.config_commission, src.config_bonus, src.config_draw)


# commission reports
def cross_year_credits(spark: SparkSession, source_dir: str, params: RunParams = DEFAULT_PARAMS) -> DataFrame:
    """Commission rows dated outside the reporting year."""
    return reports.cross_year_credits(_m(spark, source_dir, params).commission, params.as_of)


def tied_invoice_dates(spark: SparkSession, source_dir: str, params: RunParams = DEFAULT_PARAMS) -> DataFrame:
    """Recruiter-date pairs sharing a running total."""
    return reports.tied_invoice_dates(_m(spark, source_dir, params).commission)


def config_conflicts(spark: SparkSession, source_dir: str, params: RunParams = DEFAULT_PARAMS) -> DataFrame:
    """Names with several relationship rows."""
    m = _m(spark, source_dir, params)
    return reports.config_conflicts(m.src.config_commission_relationship, m.invoice_detail)


def unmatched_credit_names(spark: SparkSession, source_dir: str, params: RunParams = DEFAULT_PARAMS) -> DataFrame:
    """Credited names without an email."""
    return reports.unmatched_credit_names(_m(spark, source_dir, params).invoice_detail)


def invalid_split_invoices(spark: SparkSession, source_dir: str, params: RunParams = DEFAULT_PARAMS) -> DataFrame:
    """Invoices whose shares do not add up to 100 percent."""
    return invoices.invalid_split_invoices(_m(spark, source_dir, params).invoice_detail)


def recruiter_year_summary(spark: SparkSession, source_dir: str, params: RunParams = DEFAULT_PARAMS) -> DataFrame:
    """Per-recruiter footer of the commission report."""
    return reports.recruiter_year_summary(_m(spark, source_dir, params).commission)


def client_monthly_revenue(spark: SparkSession, source_dir: str, params: RunParams = DEFAULT_PARAMS) -> DataFrame:
    """Fee revenue per client and invoice month."""
    return reports.client_monthly_revenue(_m(spark, source_dir, params).billable)


def monthly_credit_by_role(spark: SparkSession, source_dir: str, params: RunParams = DEFAULT_PARAMS) -> DataFrame:
    """Credit per invoice month and role."""
    return reports.monthly_credit_by_role(_m(spark, source_dir, params).invoice_detail)


def top_recruiters_monthly(spark: SparkSession, source_dir: str, params: RunParams = DEFAULT_PARAMS) -> DataFrame:
    """Top ten recruiters per invoice month."""
    return reports.top_recruiters_monthly(_m(spark, source_dir, params).commission)


def payroll_by_pay_date(spark: SparkSession, source_dir: str, params: RunParams = DEFAULT_PARAMS) -> DataFrame:
    """Credit per recruiter and pay date."""
    return reports.payroll_by_pay_date(_m(spark, source_dir, params).commission)


def invoice_pay_cycles(spark: SparkSession, source_dir: str, params: RunParams = DEFAULT_PARAMS) -> DataFrame:
    """Pay cycle of each commission row's invoice date."""
    return reports.invoice_pay_cycles(_m(spark, source_dir, params).commission)


def invoice_fiscal_periods(spark: SparkSession, source_dir: str, params: RunParams = DEFAULT_PARAMS) -> DataFrame:
    """Fiscal period of each commission row's invoice date."""
    return reports.invoice_fiscal_periods(_m(spark, source_dir, params).commission)


def audit_sample_per_recruiter(spark: SparkSession, source_dir: str, params: RunParams = DEFAULT_PARAMS) -> DataFrame:
    """Reproducible sample of up to five commission rows per recruiter."""
    return reports.audit_sample_per_recruiter(_m(spark, source_dir, params).commission, 5, params.seed)


def approx_distinct_candidates(spark: SparkSession, source_dir: str, params: RunParams = DEFAULT_PARAMS) -> DataFrame:
    """Estimated distinct candidates per recruiter."""
    return reports.approx_distinct_candidates(_m(spark, source_dir, params).invoice_detail)


def approx_fee_quantiles(spark: SparkSession, source_dir: str, params: RunParams = DEFAULT_PARAMS) -> DataFrame:
    """Approximate median and 90th percentile fee per invoice month."""
    return reports.approx_fee_quantiles(_m(spark, source_dir, params).form_response.where("invoice_amount IS NOT NULL"))


def approx_top_clients(spark: SparkSession, source_dir: str, params: RunParams = DEFAULT_PARAMS) -> DataFrame:
    """Clients with the most submissions."""
    return reports.approx_top_clients(_m(spark, source_dir, params).src.form_response)


# payments
def _matched(m: Models) -> DataFrame:
    return payments.payments_vs_invoices(m.billable, m.src.form_payment)


def payments_vs_invoices(spark: SparkSession, source_dir: str, params: RunParams = DEFAULT_PARAMS) -> DataFrame:
    """Payments matched to billable invoices."""
    return _matched(_m(spark, source_dir, params)).select(*payments.PAYMENTS_VS_INVOICES_COLUMNS)


def open_receivables(spark: SparkSession, source_dir: str, params: RunParams = DEFAULT_PARAMS) -> DataFrame:
    """Past-due unpaid invoices in aging buckets."""
    return payments.open_receivables(_matched(_m(spark, source_dir, params)), params.as_of)


def client_days_to_pay(spark: SparkSession, source_dir: str, params: RunParams = DEFAULT_PARAMS) -> DataFrame:
    """Payment speed per client."""
    return payments.client_days_to_pay(_matched(_m(spark, source_dir, params)))


# payroll extensions
def tiered_commission(spark: SparkSession, source_dir: str, params: RunParams = DEFAULT_PARAMS) -> DataFrame:
    """Tiered commission rate and amount per commission row."""
    m = _m(spark, source_dir, params)
    return payroll.tiered_commission(m.commission, m.config_commission)


def commission_hold_dates(spark: SparkSession, source_dir: str, params: RunParams = DEFAULT_PARAMS) -> DataFrame:
    """When each commission may be paid."""
    m = _m(spark, source_dir, params)
    return payroll.commission_hold_dates(m.paid_commission, m.config_relationship, m.src.form_payment)


def payroll_run_dates(spark: SparkSession, source_dir: str, params: RunParams = DEFAULT_PARAMS) -> DataFrame:
    """The payroll run paying each commission."""
    m = _m(spark, source_dir, params)
    return payroll.payroll_run_dates(payroll.commission_hold_dates(m.paid_commission, m.config_relationship,
                                                                   m.src.form_payment))


def threshold_bonus(spark: SparkSession, source_dir: str, params: RunParams = DEFAULT_PARAMS) -> DataFrame:
    """Annual bonuses reached and when."""
    m = _m(spark, source_dir, params)
    return payroll.threshold_bonus(m.commission, m.config_bonus)


def activity_bonus(spark: SparkSession, source_dir: str, params: RunParams = DEFAULT_PARAMS) -> DataFrame:
    """Monthly activity bonuses."""
    m = _m(spark, source_dir, params)
    return payroll.activity_bonus(m.form_activity, m.config_bonus)


def activity_recipients_monthly(spark: SparkSession, source_dir: str, params: RunParams = DEFAULT_PARAMS) -> DataFrame:
    """Mentions per bonus month and recipient."""
    m = _m(spark, source_dir, params)
    return payroll.activity_recipients_monthly(stage_form_activity(m.src.form_activity, params.cutoff, keep_row_id=True))


def payout_ledger(spark: SparkSession, source_dir: str, params: RunParams = DEFAULT_PARAMS) -> DataFrame:
    """Commission and bonus entries in one ledger."""
    m = _m(spark, source_dir, params)
    pays = payroll.commission_payments(m.paid_commission, m.config_commission, m.config_relationship,
                                       m.src.form_payment)
    return payroll.payout_ledger(pays, payroll.threshold_bonus(m.paid_commission, m.config_bonus),
                                 payroll.activity_bonus(m.form_activity, m.config_bonus))


def draw_netting(spark: SparkSession, source_dir: str, params: RunParams = DEFAULT_PARAMS) -> DataFrame:
    """Draws netted against the commission of every reporting year per pay cycle."""
    m = _m(spark, source_dir, params)
    return payroll.draw_netting(m.paid_history, m.config_draw)


def secondary_commission(spark: SparkSession, source_dir: str, params: RunParams = DEFAULT_PARAMS) -> DataFrame:
    """Secondary recruiters' share of each commission row, per relationship row."""
    m = _m(spark, source_dir, params)
    return payroll.secondary_commission(m.commission, m.config_relationship)


def secondary_recruiter_commission(spark: SparkSession, source_dir: str, params: RunParams = DEFAULT_PARAMS) -> DataFrame:
    """Secondary recruiters' earnings per invoice, by the relationship in force."""
    m = _m(spark, source_dir, params)
    return payroll.secondary_recruiter_commission(m.commission, m.config_relationship)


def effective_config_intervals(spark: SparkSession, source_dir: str, params: RunParams = DEFAULT_PARAMS) -> DataFrame:
    """Validity intervals of relationship rows."""
    return payroll.effective_config_intervals(_m(spark, source_dir, params).config_relationship).drop(
        "source_row_number")


def config_as_of_lookup(spark: SparkSession, source_dir: str, params: RunParams = DEFAULT_PARAMS) -> DataFrame:
    """Each credit's email from the relationship row in force on its invoice date."""
    m = _m(spark, source_dir, params)
    candidates = invoices.active_credit_candidates(m.form_response).withColumn(
        "credit_amount", F.col("credit_percentage") * F.col("invoice_amount"))
    return payroll.config_as_of_lookup(candidates, payroll.effective_config_intervals(m.config_relationship))


# graphs
def client_name_clusters(spark: SparkSession, source_dir: str, params: RunParams = DEFAULT_PARAMS) -> DataFrame:
    """Client-name spellings resolved into client entities."""
    return entities.client_name_clusters(_m(spark, source_dir, params).src.form_response)


def recruiter_teams(spark: SparkSession, source_dir: str, params: RunParams = DEFAULT_PARAMS) -> DataFrame:
    """Recruiters connected through shared invoice credit."""
    return entities.recruiter_teams(_m(spark, source_dir, params).invoice_detail)


# models
def days_to_payment_model(spark: SparkSession, source_dir: str, params: RunParams = DEFAULT_PARAMS) -> DataFrame:
    """Predicted days to first payment per invoice."""
    m = _m(spark, source_dir, params)
    return predictions.days_to_payment_model(predictions.payment_invoices(m.src.form_response, m.src.form_payment))


def late_payment_risk(spark: SparkSession, source_dir: str, params: RunParams = DEFAULT_PARAMS) -> DataFrame:
    """Probability of late payment per invoice."""
    m = _m(spark, source_dir, params)
    return predictions.late_payment_risk(predictions.payment_invoices(m.src.form_response, m.src.form_payment))

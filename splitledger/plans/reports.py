"""Reports over invoice detail and commission rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from splitledger.functions import (fiscal_columns, next_pay_date, pay_cycle_start, pay_date,
                                   round_money, strip_unicode)


def cross_year_credits(commission: DataFrame, as_of: dt.date) -> DataFrame:
    """Commission rows dated outside the reporting year (still in the running totals)."""
    return commission.where(F.col("inv_date").isNotNull() & (F.year("inv_date") != as_of.year)).select(
        "commission_pk", "recruiter_name", "job_order_number", "inv_date",
        F.year("inv_date").cast("int").alias("inv_year"),
        F.col("invoice_split_commissions_amount").alias("credited"), "total_commission_ytd")


def tied_invoice_dates(commission: DataFrame) -> DataFrame:
    """(recruiter, date) pairs holding several invoices, which share one running total."""
    return (commission.groupBy("recruiter_name", "inv_date")
            .agg(F.count(F.lit(1)).alias("invoices"),
                 F.sum("commissionable_sales").cast("decimal(38,2)").alias("day_sales"),
                 F.sum("invoice_split_commissions_amount").cast("decimal(38,2)").alias("day_credit"),
                 F.any_value("total_sales_ytd").alias("total_sales_ytd"),
                 F.any_value("total_commission_ytd").alias("total_commission_ytd"))
            .where("invoices >= 2"))


def config_conflicts(raw_relationships: DataFrame, detail: DataFrame) -> DataFrame:
    """Names with several relationship rows, and how many credit rows they touch."""
    names = (raw_relationships.groupBy(F.col("primary_employee__name").alias("primary_recruiter_name"))
             .agg(F.count(F.lit(1)).alias("config_rows"),
                  F.count_distinct("primary_employee_email").alias("emails"),
                  F.min("effective_from").alias("first_effective"),
                  F.max("effective_from").alias("last_effective"))
             .where("config_rows >= 2 AND primary_recruiter_name IS NOT NULL"))
    affected = detail.groupBy(F.col("recruiter_name").alias("primary_recruiter_name")).agg(
        F.count(F.lit(1)).alias("affected_credit_rows"))
    return names.join(affected, "primary_recruiter_name", "left").select(
        "primary_recruiter_name", "config_rows", "emails", "first_effective", "last_effective",
        F.coalesce("affected_credit_rows", F.lit(0)).cast("long").alias("affected_credit_rows"))


def unmatched_credit_names(detail: DataFrame) -> DataFrame:
    """Credited names whose rows carry no email."""
    return (detail.where(F.col("recruiter_email").isNull()).groupBy("recruiter_name")
            .agg(F.count(F.lit(1)).alias("credit_rows"),
                 F.count_distinct("form_response_pk").alias("invoices"),
                 round_money(F.sum("credit_amount")).cast("decimal(38,2)").alias("credit_amount")))


def recruiter_year_summary(commission: DataFrame) -> DataFrame:
    """Per recruiter: invoices, gross sales, credit, mean share and date range."""
    return commission.groupBy("recruiter_name").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.sum("commissionable_sales").cast("decimal(38,2)").alias("gross_sales"),
        F.sum("invoice_split_commissions_amount").cast("decimal(38,2)").alias("credited"),
        (F.sum("invoice_split_commissions_percent").cast("double") / F.count(F.lit(1))).alias("mean_share"),
        F.min("inv_date").alias("first_inv_date"),
        F.max("inv_date").alias("last_inv_date"),
        F.count(F.when(F.col("inv_date").isNull(), 1)).alias("undated_invoices"))


def client_key(name) -> F.Column:
    """Client name without surrounding white space, lower-cased; empty becomes NULL."""
    key = F.lower(strip_unicode(name))
    return F.when(key != "", key)


def client_monthly_revenue(billable: DataFrame) -> DataFrame:
    """Fee revenue per client (case and edge spaces merged) and invoice month."""
    return (billable.groupBy(client_key(F.col("client_name")).alias("client_key"),
                             F.trunc("payment_term_date", "month").alias("invoice_month"))
            .agg(F.count(F.lit(1)).alias("invoices"),
                 round_money(F.sum("invoice_amount")).cast("decimal(38,2)").alias("revenue"),
                 round_money(F.max("invoice_amount")).cast("decimal(38,2)").alias("largest_invoice")))


def monthly_credit_by_role(detail: DataFrame) -> DataFrame:
    """Credit per invoice month and role, with the role's share of the month."""
    by_role = (detail.groupBy(F.trunc("inv_date", "month").alias("invoice_month"), "credit_role")
               .agg(F.count(F.lit(1)).alias("credit_rows"),
                    F.count_distinct("form_response_pk").alias("invoices"),
                    F.sum("credit_amount").alias("_sum")))
    month_total = F.sum("_sum").over(Window.partitionBy("invoice_month"))
    return by_role.select(
        "invoice_month", "credit_role", "credit_rows", "invoices",
        round_money(F.col("_sum")).cast("decimal(38,2)").alias("credit_amount"),
        F.when(month_total != 0, F.col("_sum").cast("double") / month_total.cast("double"))
        .alias("share_of_month"))


def top_recruiters_monthly(commission: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` recruiters by credited amount per invoice month (ties by name)."""
    monthly = (commission.where(F.col("inv_date").isNotNull())
               .groupBy(F.trunc("inv_date", "month").alias("invoice_month"), "recruiter_name")
               .agg(F.sum("invoice_split_commissions_amount").cast("decimal(38,2)").alias("credited")))
    w = Window.partitionBy("invoice_month").orderBy(F.col("credited").desc(), F.col("recruiter_name").asc())
    return (monthly.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
            .select("invoice_month", "rank", "recruiter_name", "credited"))


def payroll_by_pay_date(commission: DataFrame) -> DataFrame:
    """Credit per recruiter and semi-monthly pay date of the invoice date."""
    return (commission.where(F.col("inv_date").isNotNull())
            .groupBy("recruiter_name", pay_date(F.col("inv_date")).alias("pay_date"))
            .agg(F.count(F.lit(1)).alias("invoices"),
                 F.sum("invoice_split_commissions_amount").cast("decimal(38,2)").alias("credited"),
                 F.sum("commissionable_sales").cast("decimal(38,2)").alias("gross_sales")))


def invoice_pay_cycles(commission: DataFrame) -> DataFrame:
    """Each commission row's pay cycle start, pay date and next pay date."""
    d = F.col("inv_date")
    return commission.select("commission_pk", "recruiter_name", "inv_date",
                             pay_cycle_start(d).alias("pay_cycle_start"), pay_date(d).alias("pay_date"),
                             next_pay_date(d).alias("next_pay_date"))


def invoice_fiscal_periods(commission: DataFrame) -> DataFrame:
    """Each commission row's fiscal week, period and quarter."""
    fc = fiscal_columns(F.col("inv_date"))
    return commission.select("commission_pk", "inv_date", *[fc[c].alias(c) for c in (
        "fiscal_week_of_year", "fiscal_period_number", "fiscal_quarter_number", "fiscal_period_of_quarter")])


def audit_sample_per_recruiter(commission: DataFrame, k: int = 5, seed: int = 0) -> DataFrame:
    """Up to ``k`` rows per recruiter, a reproducible uniform sample without replacement.

    Rows are ranked by a seeded hash of their key, independent of partitioning;
    the top-k window filter runs as a group limit on both sides of the shuffle.
    """
    w = Window.partitionBy("recruiter_name").orderBy(
        F.xxhash64(F.lit(seed), F.col("commission_pk")), F.col("commission_pk"))
    return (commission.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k)
            .select("commission_pk", "recruiter_name", "inv_date", "job_order_number",
                    "commissionable_sales", "invoice_split_commissions_amount"))


def approx_distinct_candidates(detail: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct candidates per recruiter, with exact row counts."""
    return detail.groupBy("recruiter_name").agg(
        F.approx_count_distinct("candidate_name", rsd).cast("long").alias("est_candidates"),
        F.count(F.lit(1)).alias("credit_rows"))


def approx_fee_quantiles(billable: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile fee per invoice month (rank error 1/accuracy)."""
    q = F.percentile_approx(F.col("invoice_amount").cast("double"), [0.5, 0.9], accuracy)
    return (billable.where(F.col("payment_term_date").isNotNull())
            .groupBy(F.trunc("payment_term_date", "month").alias("invoice_month"))
            .agg(F.count(F.lit(1)).alias("invoices"), q.alias("_q"))
            .select("invoice_month", "invoices", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


def approx_top_clients(raw: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` clients with the most submissions.

    Counts are exact: a map-side-combined count per client (memory bounded
    by the distinct clients of a partition, spilling if needed) followed by a
    bounded top-k; the estimate bound of the heavy-hitter report holds with
    zero error.
    """
    counts = raw.where(F.col("client_name").isNotNull()).groupBy("client_name").agg(
        F.count(F.lit(1)).alias("est_rows"))
    return counts.orderBy(F.col("est_rows").desc(), F.col("client_name")).limit(k)

"""Payments against invoices: matching, receivables aging, client payment speed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splitledger.functions import round_money
from splitledger.functions.text import strip_unicode


def distinct_payments(raw_payments: DataFrame) -> DataFrame:
    """One row per payment ``row_id`` (re-delivered copies are identical), staged columns."""
    return raw_payments.dropDuplicates(["row_id"]).select(
        "row_id", F.col("Job_Order_Number").alias("job_order_number"),
        F.to_date("Payment_Received_Date").alias("payment_received_date"),
        F.col("Employee__Name").alias("recruiter_name"))


def payments_per_job(raw_payments: DataFrame) -> DataFrame:
    """Per job order: distinct payments and first and last received dates.

    Pre-aggregating per job before joining keeps the join one-to-one and
    collapses instalments map-side.
    """
    return (distinct_payments(raw_payments).where(F.col("job_order_number").isNotNull())
            .groupBy("job_order_number")
            .agg(F.count(F.lit(1)).alias("payments"),
                 F.min("payment_received_date").alias("first_payment_date"),
                 F.max("payment_received_date").alias("last_payment_date")))


def payments_vs_invoices(billable: DataFrame, raw_payments: DataFrame) -> DataFrame:
    """Each billable invoice with its matched payments, days to first payment and lateness."""
    per_job = payments_per_job(raw_payments)
    joined = billable.join(per_job, "job_order_number", "left")
    return joined.select(
        "form_response_pk", "job_order_number", "inv_date", "inv_due_date",
        F.coalesce("payments", F.lit(0)).cast("long").alias("payments"),
        "first_payment_date", "last_payment_date",
        F.datediff("first_payment_date", "inv_date").cast("int").alias("days_to_first_payment"),
        (F.col("first_payment_date") > F.col("inv_due_date")).alias("paid_late"),
        "client_name", "invoice_amount")


PAYMENTS_VS_INVOICES_COLUMNS = ["form_response_pk", "job_order_number", "inv_date", "inv_due_date",
                                "payments", "first_payment_date", "last_payment_date",
                                "days_to_first_payment", "paid_late"]


def open_receivables(matched: DataFrame, as_of: dt.date) -> DataFrame:
    """Invoices past due on ``as_of`` with no payment received by then, aged in buckets."""
    overdue = F.datediff(F.lit(as_of), F.col("inv_due_date")).cast("int")
    bucket = (F.when(overdue <= 30, "1-30").when(overdue <= 60, "31-60")
              .when(overdue <= 90, "61-90").otherwise("90+"))
    open_ = matched.where(
        F.col("inv_due_date").isNotNull() & (F.col("inv_due_date") < F.lit(as_of))
        & (F.col("first_payment_date").isNull() | (F.col("first_payment_date") > F.lit(as_of))))
    return open_.select("form_response_pk", "job_order_number", "client_name", "inv_due_date",
                        round_money(F.col("invoice_amount")).cast("decimal(38,2)").alias("amount_due"),
                        overdue.alias("days_overdue"), bucket.alias("aging_bucket"))


def client_days_to_pay(matched: DataFrame) -> DataFrame:
    """Per client: paid invoices, mean and worst days to first payment, late rate.

    Spellings that differ in case or surrounding white space are one client;
    a blank name and a missing one are different groups.
    """
    paid = matched.where(F.col("days_to_first_payment").isNotNull())
    return paid.groupBy(F.lower(strip_unicode(F.col("client_name"))).alias("client_key")).agg(
        F.count(F.lit(1)).alias("paid_invoices"),
        F.avg(F.col("days_to_first_payment").cast("double")).alias("mean_days"),
        F.max("days_to_first_payment").cast("int").alias("max_days"),
        F.avg(F.col("paid_late").cast("double")).alias("late_rate"))

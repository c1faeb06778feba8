"""Row-wise derivations and filters of the credit pipelines, as DataFrame operators.

Each is a projection or a filter made of built-in column expressions, so it
fuses into the surrounding whole-stage code and filters reach the scan where
the semantics allow.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splitledger.functions import split_names
from splitledger.operators.rollup import running_totals

# Labels of the terms reference that pick an anchor date, and the column each picks.
ANCHOR_CHOICES = {"Work Start Date": "work_start_date", "Offer Signature Date": "offer_signature_date"}


def invoice_amount(df: DataFrame, rate: str = "billing_percentage_rate", base: str = "candidate_base_salary",
                   out: str = "invoice_amount") -> DataFrame:
    """Billing rate x base salary, exact and unrounded (decimal(24,8) for the raw types)."""
    return df.withColumn(out, F.col(rate) * F.col(base))


def anchor_date(df: DataFrame, label: str, choices: dict[str, str] | None = None,
                out: str = "payment_term_date") -> DataFrame:
    """The date column the label names exactly; any other label (or NULL) gives NULL."""
    expr = None
    for text, column in (choices or ANCHOR_CHOICES).items():
        expr = (F.when(F.col(label) == text, F.col(column)) if expr is None
                else expr.when(F.col(label) == text, F.col(column)))
    return df.withColumn(out, expr)


def credit_amount(df: DataFrame, share: str = "credit_percentage", amount: str = "invoice_amount",
                  out: str = "credit_amount") -> DataFrame:
    """Credit fraction x invoice amount, exact and unrounded."""
    return df.withColumn(out, F.col(share) * F.col(amount))


def billable_only(df: DataFrame, amount: str = "invoice_amount") -> DataFrame:
    """Rows with an amount; zero and negative amounts stay."""
    return df.where(F.col(amount).isNotNull())


def after_cutoff(df: DataFrame, ts: str, cutoff: dt.datetime) -> DataFrame:
    """Rows strictly after the cutoff; NULL times drop, the cutoff instant itself drops."""
    bound = F.lit(cutoff.isoformat(sep=" ")).cast("timestamp_ntz")
    return df.where(F.col(ts) > bound)


def in_reporting_year(df: DataFrame, column: str, as_of: dt.date) -> DataFrame:
    """Rows whose date lies in ``as_of``'s calendar year, written as a range (NULL drops)."""
    start, end = dt.date(as_of.year, 1, 1), dt.date(as_of.year + 1, 1, 1)
    return df.where((F.col(column) >= F.lit(start)) & (F.col(column) < F.lit(end)))


def due_date(df: DataFrame, anchor: str = "inv_date", days: str = "payment_term_number",
             out: str = "inv_due_date") -> DataFrame:
    """Anchor date plus term days; NULL if either is NULL."""
    return df.withColumn(out, F.date_add(F.col(anchor), F.col(days).cast("int")))


def received_date(df: DataFrame, ts: str, out: str = "payment_received_date") -> DataFrame:
    """The calendar date of a timestamp without zone (no shift)."""
    return df.withColumn(out, F.to_date(F.col(ts)))


def explode_recipients(df: DataFrame, list_col: str, out: str = "recipient", position: str = "position") -> DataFrame:
    """One row per comma-separated piece (stripped; empty pieces stay); NULL lists give no row."""
    return df.select("*", F.posexplode(split_names(F.col(list_col))).alias(position, out))


def running_sales(df: DataFrame, by: str = "recruiter_name", order_by: str = "inv_date",
                  value: str = "commissionable_sales", out: str = "total_sales_ytd") -> DataFrame:
    """Running gross sales per recruiter by date (RANGE framing, NULL dates first)."""
    return running_totals(df, by, order_by, {out: value})


def running_credit(df: DataFrame, by: str = "recruiter_name", order_by: str = "inv_date",
                   value: str = "invoice_split_commissions_amount", out: str = "total_commission_ytd") -> DataFrame:
    """Running credited amount per recruiter by date (RANGE framing, NULL dates first)."""
    return running_totals(df, by, order_by, {out: value})

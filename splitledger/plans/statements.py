"""Statements of what recruiters earn and are paid: the commission report and the annual earnings statement."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from splitledger.functions import pay_date
from splitledger.plans import payroll

MONEY = "decimal(38,2)"

REPORT_COLUMNS = {
    "commission_pk": "string", "inv_date": "date", "job_order_number": "bigint", "company": "string", "candidate_name": "string",
    "recruiter_name": "string", "inv_due_date": "date", "invoice_amount": "decimal(18,2)", "deal_split_percent": "decimal(19,6)",
    "commissionable_sales": MONEY, "total_sales_ytd": MONEY, "comm_percent": "decimal(9,6)", "commission_amount": MONEY,
    "bonus": "decimal(14,2)", "date_received": "date", "guarantee_period_end": "date", "date_paid": "date", "notes": "string",
    "is_valid_split": "boolean",
}


def commission_report(payments: DataFrame, annual: DataFrame, activity: DataFrame) -> DataFrame:
    """Every commission and bonus with its invoice, split, rate, payment received, guarantee end and pay date.

    ``payments`` are commission rows with amount and payroll run that kept
    their invoice columns.  A bonus has its award date as ``inv_date`` and is
    paid with that date's payroll run; the columns of an invoice stay NULL.
    """
    commissions = payments.withColumns({
        "invoice_amount": F.col("commissionable_sales"), "deal_split_percent": F.col("invoice_split_commissions_percent"),
        "commissionable_sales": F.col("invoice_split_commissions_amount"), "comm_percent": F.col("commission_percentage"),
        "date_received": F.col("first_payment_date"), "bonus": F.lit(None)})
    bonuses = payroll.bonus_entries(annual, activity).select(
        F.col("entry_key").alias("commission_pk"), "recruiter_name", F.col("entry_date").alias("inv_date"),
        F.col("amount").alias("bonus"), pay_date(F.col("entry_date")).alias("date_paid"))
    typed = [df.select(*[(F.col(c) if c in df.columns else F.lit(None)).cast(kind).alias(c) for c, kind in REPORT_COLUMNS.items()])
             for df in (commissions, bonuses)]
    return typed[0].unionByName(typed[1])


def annual_earnings(runs: DataFrame, secondary: DataFrame, bonuses: DataFrame) -> DataFrame:
    """What each person was paid per calendar year, and what they then still owed of their draws.

    ``runs`` are settled payroll runs; ``secondary`` and ``bonuses`` have
    ``recruiter_name``, ``date_paid`` and ``amount``, and count only if paid.
    """
    kinds = ("commission", "secondary", "bonus", "draw_paid", "draw_repaid")

    def entries(df: DataFrame, amounts: dict[str, str], owed=None) -> DataFrame:
        return df.where("date_paid IS NOT NULL").select(
            "recruiter_name", F.year("date_paid").alias("pay_year"),
            *[(F.coalesce(F.col(amounts[k]), F.lit(0)) if k in amounts else F.lit(0)).cast(MONEY).alias(k) for k in kinds],
            (F.struct("date_paid", F.col(owed)) if owed else F.lit(None).cast(f"struct<date_paid:date,balance_owed:{MONEY}>")).alias("last_run"))

    every = (entries(runs, {"commission": "commission_amount", "draw_paid": "draw_paid", "draw_repaid": "draw_repaid"}, "balance_owed")
             .unionByName(entries(secondary, {"secondary": "amount"})).unionByName(entries(bonuses, {"bonus": "amount"})))
    years = every.groupBy("recruiter_name", "pay_year").agg(*[F.sum(k).cast(MONEY).alias(k) for k in kinds], F.max("last_run").alias("last_run"))
    so_far = Window.partitionBy("recruiter_name").orderBy("pay_year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.col("commission") + F.col("secondary") + F.col("bonus") + F.col("draw_paid") - F.col("draw_repaid")
    return years.select(
        "recruiter_name", "pay_year", *kinds, total.cast(MONEY).alias("total_paid"),
        F.coalesce(F.max("last_run").over(so_far)["balance_owed"], F.lit(0).cast(MONEY)).cast(MONEY).alias("balance_owed"))

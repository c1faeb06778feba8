"""Commission: invoice x recruiter credit with per-recruiter running totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splitledger.functions import round_money, surrogate_key
from splitledger.operators.rollup import collect_notes, running_totals
from splitledger.plans.invoices import invoice_key
from splitledger.session import materialize

COMMISSION_COLUMNS = [
    "commission_pk", "form_response_pk", "recruiter_name", "inv_date", "job_order_number",
    "company", "candidate_name", "inv_due_date", "commissionable_sales",
    "invoice_split_commissions_percent", "invoice_split_commissions_amount", "notes",
    "total_sales_ytd", "total_commission_ytd",
]

# What the keys and running totals of commission rows are made of.
TOTALLED_COLUMNS = ["form_response_pk", "recruiter_name", "inv_date", "commissionable_sales", "invoice_split_commissions_amount"]


def rollup_credits(credits: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per (invoice, exact recruiter name): whole invoice as sales, summed
    share (unrounded) and summed credit rounded to cents, notes in role order.

    The invoice fields depend on the invoice key alone, so grouping by
    (invoice, name) equals grouping by all of them, with a narrower shuffle
    key.  Credits are summed first and then rounded.  ``keep`` names further
    columns of the invoice.
    """
    return credits.groupBy(*invoice_key(credits), "recruiter_name").agg(
        F.any_value("inv_date").alias("inv_date"),
        F.any_value("job_order_number").alias("job_order_number"),
        F.any_value("client_name").alias("company"),
        F.any_value("candidate_name").alias("candidate_name"),
        F.any_value("inv_due_date").alias("inv_due_date"),
        round_money(F.any_value("invoice_amount")).cast("decimal(18,2)").alias("commissionable_sales"),
        F.sum("credit_percentage").cast("decimal(19,6)").alias("invoice_split_commissions_percent"),
        round_money(F.sum("credit_amount")).cast("decimal(38,2)").alias("invoice_split_commissions_amount"),
        collect_notes("split_description", "role_ordinal").alias("notes"),
        *[F.any_value(c).alias(c) for c in keep],
    ).drop("row_id")


def commission(credits: DataFrame, reset_yearly: bool = False, runs: Sequence[str] = (), keep: Sequence[str] = (),
               columns: Sequence[str] = COMMISSION_COLUMNS) -> DataFrame:
    """Commission rows from invoice-detail rows that still carry ``role_ordinal``.

    Running totals never reset by default ("year to date" over the whole
    input); ``reset_yearly=True`` restarts them each calendar year of the
    invoice date.  ``runs`` names invoice columns that tell separate reporting
    runs apart: they lead the result, and each run has totals of its own.
    ``keep`` names further invoice columns, which end it.  Callers that need
    few ``columns`` name them, so that the others are neither shuffled nor written.
    """
    # The running totals read the rolled rows twice (daily sums, then the
    # join back), so they are written once instead of recomputed.  Their keys
    # are hashes, which do not compress: where the credits carry the row number
    # that a key is made of, it travels instead, else the hash does as bytes.
    number = [c for c in ("source_row_number",) if c in credits.columns]
    needed = {*columns, *runs, *keep, *TOTALLED_COLUMNS, *number}
    rolled = rollup_credits(credits, [*runs, *keep, *number])
    rolled = rolled.drop("form_response_pk") if number else rolled.withColumn("form_response_pk", F.unhex("form_response_pk"))
    rolled = materialize(rolled.select(*[c for c in rolled.columns if c in needed]))
    if reset_yearly:
        rolled = rolled.withColumn("_year", F.year("inv_date"))
    totals = running_totals(
        rolled, "recruiter_name", "inv_date",
        {"total_sales_ytd": "commissionable_sales",
         "total_commission_ytd": "invoice_split_commissions_amount"},
        reset=[*runs, *(["_year"] if reset_yearly else [])])
    key = surrogate_key(F.lit("form_response"), *number) if number else F.lower(F.hex("form_response_pk"))
    return (totals.withColumn("form_response_pk", key)
            .withColumn("commission_pk", surrogate_key("form_response_pk", "recruiter_name"))
            .withColumn("total_sales_ytd", F.col("total_sales_ytd").cast("decimal(38,2)"))
            .withColumn("total_commission_ytd", F.col("total_commission_ytd").cast("decimal(38,2)"))
            .select(*runs, *columns, *keep))

"""Invoice detail: one row per billable invoice and active credit role."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splitledger.functions import surrogate_key
from splitledger.operators.credits import (active_splits, describe_split, lookup_email,
                                           unpivot_credits, validate_splits)
from splitledger.operators.derive import billable_only, credit_amount, due_date

INVOICE_DETAIL_COLUMNS = [
    "invoice_detail_pk", "form_response_pk", "job_order_number", "client_name", "candidate_name",
    "invoice_amount", "inv_date", "inv_due_date", "last_modified", "recruiter_name", "credit_role",
    "credit_percentage", "credit_amount", "recruiter_email", "is_valid_split", "split_description",
]

INVOICE_FIELDS = ["form_response_pk", "job_order_number", "client_name", "candidate_name",
                  "invoice_amount", "inv_date", "inv_due_date", "last_modified"]


def invoice_key(df: DataFrame) -> list[str]:
    """The columns that tell invoices apart, led by the submission's ``row_id`` where it was kept (see ``stage_form_response``)."""
    return [c for c in ("row_id", "form_response_pk") if c in df.columns]


def billable_invoices(responses: DataFrame) -> DataFrame:
    """Staged submissions with an invoice amount, with invoice and due dates.

    ``inv_date`` is the anchor date the terms name; the due date adds the term
    days.  Either missing gives a NULL due date.  Zero and negative amounts stay.
    """
    return due_date(billable_only(responses).withColumn("inv_date", F.col("payment_term_date")),
                    "inv_date", "payment_term_number", "inv_due_date")


def unpivot_credit_roles(responses: DataFrame) -> DataFrame:
    """Five role rows per billable invoice, before any filtering."""
    return unpivot_credits(billable_only(responses), ["form_response_pk", "job_order_number"]).select(
        "form_response_pk", "job_order_number", F.col("role_ordinal").cast("int"),
        "credit_role", "recruiter_name", "credit_percentage")


def active_credit_candidates(responses: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Active (named, positive-share) role credits of billable invoices, with invoice fields and ``keep``."""
    return active_splits(unpivot_credits(billable_invoices(responses), [*INVOICE_FIELDS, *keep]))


def credit_rows(responses: DataFrame, relationships: DataFrame, dedupe: bool = False,
                keep: Sequence[str] = ()) -> DataFrame:
    """Invoice detail plus ``role_ordinal`` (kept for ordering the notes), the ``keep`` columns of the invoice and
    its ``row_id`` where ``responses`` has it."""
    key = invoice_key(responses)
    joined = lookup_email(active_credit_candidates(responses, [*key[:-1], *keep]), relationships, dedupe=dedupe)
    return (
        validate_splits(joined, key)
        .transform(credit_amount)
        .withColumn("split_description", describe_split(F.col("credit_percentage"), F.col("credit_role")))
        .withColumn("invoice_detail_pk", surrogate_key("form_response_pk", "recruiter_email", "credit_role"))
    )


def invoice_detail(responses: DataFrame, relationships: DataFrame, dedupe: bool = False) -> DataFrame:
    """Invoice x active credit role, with due date, credit, email and a split flag.

    ``dedupe=True`` first reduces the relationship rows to one per name, so a
    repeated configuration row cannot double a credit.
    """
    return credit_rows(responses, relationships, dedupe).select(*INVOICE_DETAIL_COLUMNS)


def invalid_split_invoices(detail: DataFrame) -> DataFrame:
    """Invoices whose credited shares (duplicates included) do not sum to exactly 1."""
    return (detail.where(~F.col("is_valid_split"))
            .groupBy("form_response_pk")
            .agg(F.any_value("job_order_number").alias("job_order_number"),
                 F.any_value("client_name").alias("client_name"),
                 F.sum("credit_percentage").cast("decimal(19,6)").alias("share_total"),
                 F.count(F.lit(1)).alias("credit_rows")))


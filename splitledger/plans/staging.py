"""Staging: clean each raw export into a keyed, numbered staging table.

Every staging output carries ``<table>_pk`` (MD5 of ``'<table>-'`` and the
row number), the conformed columns, ``source_key`` and ``source_row_number``
(1..n over the raw rows in ``row_id`` order, counted before any filter).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splitledger.functions import clean_percentage, payment_term_days, surrogate_key
from splitledger.operators.derive import after_cutoff, explode_recipients, in_reporting_year, received_date
from splitledger.operators.rows import conform_columns, latest_per_key, number_rows, tag_source
from splitledger.plans.payments import payments_per_job

WORK_START = "Work Start Date"
OFFER_SIGNATURE = "Offer Signature Date"


def _key_first(df: DataFrame, name: str) -> DataFrame:
    pk = f"{name}_pk"
    keyed = df.withColumn(pk, surrogate_key("source_key", "source_row_number"))
    return keyed.select(pk, *[c for c in df.columns])


def stage(raw: DataFrame, name: str, mapping) -> DataFrame:
    """Conform, tag, number by ``row_id`` and key a raw table (one row per raw row)."""
    numbered = number_rows(raw, ["row_id"])
    conformed = conform_columns(numbered, list(mapping) + [("source_row_number", "source_row_number")])
    tagged = tag_source(conformed, name)
    cols = [c for c in tagged.columns if c != "source_row_number"] + ["source_row_number"]
    return _key_first(tagged.select(*cols), name)


def anchor_date(label, work_start, offer_signature):
    """The invoice anchor: the date the terms label names exactly, else NULL."""
    return (F.when(label == WORK_START, work_start)
            .when(label == OFFER_SIGNATURE, offer_signature))


def year_bounds(as_of: dt.date) -> tuple[dt.date, dt.date]:
    return dt.date(as_of.year, 1, 1), dt.date(as_of.year + 1, 1, 1)


def newest_submission_order():
    """Newest first: greatest time (NULL times last), then greatest row_id."""
    return [F.col("timestamp").desc_nulls_last(), F.col("row_id").desc()]


def newest_submissions(raw: DataFrame, as_of: dt.date | None, numbers: DataFrame | None = None,
                       raw_payments: DataFrame | None = None) -> DataFrame:
    """``row_id`` and ``source_row_number`` of the submissions that ``stage_form_response`` keeps.

    With ``raw_payments`` also ``first_payment_date``: here the submissions are
    few, narrow and already grouped by job order, as payments are.
    """
    if numbers is None:
        numbers = number_rows(raw.select("row_id"), ["row_id"])
    keys = raw.select("row_id", "job_order_number", "timestamp", "offer_signature_date")
    latest = latest_per_key(keys, ["job_order_number"], newest_submission_order())
    reported = (in_reporting_year(latest, "offer_signature_date", as_of) if as_of
                else latest.where(F.col("offer_signature_date").isNotNull()))
    if raw_payments is None:
        return reported.select("row_id").join(numbers, "row_id")
    first_paid = payments_per_job(raw_payments).select("job_order_number", "first_payment_date")
    return reported.join(first_paid, "job_order_number", "left").select("row_id", "first_payment_date").join(numbers, "row_id")


def stage_form_response(raw: DataFrame, as_of: dt.date | None, numbers: DataFrame | None = None,
                        keep_row_id: bool = False, newest: DataFrame | None = None) -> DataFrame:
    """Latest submission per job order, offer signed in ``as_of``'s year; 33 columns.

    Deduplication runs on all rows first, then the year filter: a newer
    submission from another year hides an older one from this year.

    Only narrow columns cross the network until the survivors are known: the
    newest submission per job order is chosen from (job, time, row_id, offer
    date), row numbers are computed from ``row_id`` alone, and the wide rows
    are then joined to the surviving ids.  Wide rows of other years cannot
    survive, so they are left out of that join.

    ``numbers`` may pass precomputed (row_id, source_row_number) pairs, and
    ``newest`` the surviving ones (see ``newest_submissions``).  Without
    ``as_of``, the rows of every reporting year stay (undated offers still go).
    ``keep_row_id`` adds the raw ``row_id``: the rows come from a join on it,
    so what is grouped by it next needs no further shuffle.
    """
    survivors = newest_submissions(raw, as_of, numbers) if newest is None else newest
    if as_of:
        raw = raw.where(F.year("offer_signature_date").eqNullSafe(F.lit(as_of.year)))
    return conform_responses(raw.join(survivors, "row_id"), keep_row_id)


def conform_responses(raw: DataFrame, keep_row_id: bool = False) -> DataFrame:
    """Staged columns of raw submissions that carry their ``source_row_number`` (and maybe ``first_payment_date``)."""
    r = F.col
    return raw.select(
        surrogate_key(F.lit("form_response"), "source_row_number").alias("form_response_pk"),
        r("timestamp").alias("last_modified"),
        "email_address", "job_order_number", "client_name",
        r("new_client_needing_w9").alias("is_new_w9"),
        "client_billing_address",
        r("invoice_includes_fee_calculation").alias("is_fee_calculation"),
        "remit_client_billing", "candidate_name", "position_title", "client_hiring_manager",
        "billing_percentage_rate", "candidate_base_salary",
        (r("billing_percentage_rate") * r("candidate_base_salary")).alias("invoice_amount"),
        "work_start_date", "offer_signature_date", "invoice_payment_terms",
        payment_term_days(r("invoice_payment_terms")).alias("payment_term_number"),
        anchor_date(r("reference_date_for_terms"), r("work_start_date"),
                    r("offer_signature_date")).alias("payment_term_date"),
        r("reference_date_for_terms").alias("invoice_payment_date"),
        "agreement_job_order_percentage", "agreement_job_order_recruiter",
        "account_manager_percentage", "account_manager_recruiter",
        "working_candidate_percentage", "working_candidate_recruiter",
        clean_percentage(r("candidate_ownership_percentage")).alias("candidate_ownership_percentage"),
        "candidate_ownership_recruiter",
        "researcher_percentage", "researcher_recruiter",
        F.lit("form_response").alias("source_key"),
        "source_row_number",
        *[c for c in ("first_payment_date",) if c in raw.columns],
        *(["row_id"] if keep_row_id else []),
    )


def stage_form_activity(raw: DataFrame, cutoff: dt.datetime | None, keep_row_id: bool = False) -> DataFrame:
    """One row per submission and named recipient, submitted strictly after ``cutoff`` (at any time without one).

    Recipients are numbered in (row_id, list position) order before the
    cutoff filter.  Each raw row reserves as many numbers as it has pieces, so
    numbering needs only (row_id, piece count); the rows are exploded after
    the filter.  ``keep_row_id`` adds the raw ``row_id`` (for per-submission counts).
    """
    text = F.col("activity_bonus_recipient_s__")
    listed = raw.where(text.isNotNull())
    counts = listed.select("row_id", F.size(F.split(text, ",")).alias("_pieces"))
    first_numbers = number_rows(counts, ["row_id"], weight="_pieces", out="_first_number")
    kept = (after_cutoff(listed, "timestamp", cutoff) if cutoff else listed).join(
        first_numbers.select("row_id", "_first_number"), "row_id")
    exploded = explode_recipients(kept, "activity_bonus_recipient_s__", "activity_bonus_recipient", "_pos")
    return exploded.select(
        surrogate_key(F.lit("form_activity"), F.col("_first_number") + F.col("_pos"))
        .alias("form_activity_pk"),
        F.col("timestamp").alias("last_modified"),
        F.col("email_address").alias("last_modified_by"),
        "activity_bonus_month",
        "activity_bonus_recipient",
        F.lit("form_activity").alias("source_key"),
        (F.col("_first_number") + F.col("_pos")).cast("long").alias("source_row_number"),
        *(["row_id"] if keep_row_id else []),
    )


def stage_form_payment(raw: DataFrame) -> DataFrame:
    """One row per raw payment row (repeats stay) with the received date and name."""
    return stage(received_date(raw, "Payment_Received_Date"), "form_payment", [
        ("Job_Order_Number", "job_order_number"),
        ("payment_received_date", "payment_received_date"),
        ("Employee__Name", "recruiter_name"),
    ])


def stage_config_commission(raw: DataFrame) -> DataFrame:
    """Commission tier bands per recruiter, values unchanged."""
    cols = ["employee_name", "employee_email", "commission_tier", "lower_amount",
            "higher_amount", "commission_percentage", "effective_from"]
    return stage(raw, "config_commission", [(c, c) for c in cols])


def stage_config_relationship(raw: DataFrame) -> DataFrame:
    """Relationship rows: primary and secondary recruiter, rate, hold days, effective date."""
    return stage(raw, "config_commission_relationship", [
        ("primary_employee__name", "primary_recruiter_name"),
        ("primary_employee_email", "primary_recruiter_email"),
        ("secondary_employee_name", "secondary_recruiter_name"),
        ("secondary__employee_email", "secondary_recruiter_email"),
        ("commission_rate", "commission_rate"),
        ("commission_hold_days", "commission_hold_days"),
        ("effective_from", "effective_from"),
    ])


def stage_config_bonus(raw: DataFrame) -> DataFrame:
    """Bonus plan rules per recruiter, values unchanged."""
    cols = ["employee_name", "employee_email", "bonus_plan", "bonus_start_date",
            "bonus_end_date", "bonus_threshold", "bonus_amount", "effective_from"]
    return stage(raw, "config_bonus", [(c, c) for c in cols])


def stage_config_draw(raw: DataFrame) -> DataFrame:
    """Draw (advance) rules per recruiter, values unchanged (long notes whole)."""
    cols = ["employee_name", "employee_email", "bonus_plan", "draw_start_date",
            "draw_end_date", "draw_amount", "draw_max", "balance_owed", "note", "effective_from"]
    return stage(raw, "config_draw", [(c, c) for c in cols])

"""Audits of the raw exports: copies, edit history, validation, text parsing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splitledger.functions import (clean_percentage, has_visible_text, normalize_spaces,
                                   payment_term_days, surrogate_key)
from splitledger.operators.credits import CREDIT_ROLES
from splitledger.operators.rows import latest_per_key, number_rows
from splitledger.plans.staging import anchor_date, newest_submission_order, year_bounds

CREDIT_COLUMNS = [c for _, _, p in CREDIT_ROLES for c in (f"{p}_percentage", f"{p}_recruiter")]


def find_copies(df: DataFrame, ignore: list[str]) -> tuple[DataFrame, list[str]]:
    """Rows equal in every column but ``ignore`` (NULL equal to NULL), grouped.

    Comparing whole rows would shuffle every wide row.  A 64-bit hash of the
    compared columns is grouped first (a narrow shuffle of two longs per row);
    only rows whose hash repeats are then grouped on the real values, which
    settles hash collisions exactly.  Returns the candidate rows (with their
    hash ``_h``) and the compared column names.
    """
    compared = [c for c in df.columns if c not in ignore]
    hashed = df.withColumn("_h", F.xxhash64(*[F.struct(F.col(c)) for c in compared]))
    repeated = hashed.groupBy("_h").count().where("count > 1").select("_h")
    candidates = hashed.join(repeated, "_h", "left_semi")
    return candidates, compared


def duplicate_submissions(raw: DataFrame) -> DataFrame:
    """Groups of raw submissions identical in every column except ``row_id``."""
    candidates, compared = find_copies(raw, ["row_id"])
    groups = candidates.groupBy("_h", *compared).agg(
        F.count(F.lit(1)).alias("copies"),
        F.array_sort(F.collect_list("row_id")).alias("row_ids"),
        F.min("row_id").alias("first_row_id"))
    return groups.where("copies > 1").select(
        "first_row_id", "job_order_number", F.col("timestamp").alias("last_modified"),
        "copies", "row_ids")


def repeated_payment_rows(raw_payments: DataFrame) -> DataFrame:
    """``row_id`` values delivered more than once, and whether the copies agree."""
    repeated_ids = raw_payments.groupBy("row_id").count().where("count > 1").select("row_id")
    candidates = raw_payments.join(repeated_ids, "row_id", "left_semi")
    versions = candidates.groupBy(*raw_payments.columns).agg(F.count(F.lit(1)).alias("_n"))
    return versions.groupBy("row_id").agg(
        F.sum("_n").cast("long").alias("copies"),
        (F.count(F.lit(1)) == 1).alias("identical"),
        F.when(F.count(F.lit(1)) == 1, F.any_value("Job_Order_Number")).alias("job_order_number"))


def latest_submission_per_job(raw: DataFrame) -> DataFrame:
    """Newest submission of each job order over the whole log, with its count.

    NULL job orders form one group.  The count and the newest row come from
    the same shuffle by job order.
    """
    counts = raw.groupBy("job_order_number").agg(F.count(F.lit(1)).alias("submissions"))
    latest = latest_per_key(raw.select("job_order_number", "row_id", "timestamp"),
                            ["job_order_number"], newest_submission_order())
    joined = latest.join(counts, latest["job_order_number"].eqNullSafe(counts["job_order_number"]))
    return joined.select(latest["job_order_number"], "row_id",
                         F.col("timestamp").alias("last_modified"), "submissions")


def number_source_rows(raw: DataFrame) -> DataFrame:
    """Dense 1..n ``source_row_number`` by ``row_id`` and the staging key built on it."""
    numbered = number_rows(raw.select("row_id"), ["row_id"])
    return numbered.select(
        "row_id", "source_row_number",
        surrogate_key(F.lit("form_response"), "source_row_number").alias("form_response_pk"))


def post_invoice_edits(raw: DataFrame) -> DataFrame:
    """Job orders whose newest submission was made after the invoice date it defines."""
    jobs = raw.where(F.col("job_order_number").isNotNull())
    counts = jobs.groupBy("job_order_number").agg(F.count(F.lit(1)).alias("submissions"))
    latest = latest_per_key(jobs, ["job_order_number"], newest_submission_order()).select(
        "job_order_number", "row_id", F.col("timestamp").alias("last_modified"),
        anchor_date(F.col("reference_date_for_terms"), F.col("work_start_date"),
                    F.col("offer_signature_date")).alias("inv_date"))
    edited = latest.where(F.col("inv_date").isNotNull() & F.col("last_modified").isNotNull()
                          & (F.to_date("last_modified") > F.col("inv_date")))
    return edited.join(counts, "job_order_number").select(
        "job_order_number", "row_id", "inv_date", "last_modified",
        F.datediff(F.to_date("last_modified"), F.col("inv_date")).cast("int").alias("days_after"),
        "submissions")


def fingerprint(columns: list[str]):
    """128 bits that stand for the values of ``columns``, where NULL equals only NULL.

    Hashing skips NULLs, so their places are hashed too.
    """
    missing = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in columns])
    return F.struct(F.xxhash64(missing, *columns), F.xxhash64(*reversed(columns), missing))


def submission_edit_history(raw: DataFrame) -> DataFrame:
    """Per job order: submissions, time span, exact repeats, amount and split versions.

    Versions are told apart by 128-bit fingerprints, so that no wide row is shuffled.
    """
    content = [c for c in raw.columns if c != "row_id"]
    amount = F.col("billing_percentage_rate") * F.col("candidate_base_salary")
    return raw.groupBy("job_order_number").agg(
        F.count(F.lit(1)).alias("submissions"),
        F.min("timestamp").alias("first_submitted"),
        F.max("timestamp").alias("last_submitted"),
        (F.count(F.lit(1)) - F.count_distinct(fingerprint(content))).alias("exact_repeats"),
        F.count_distinct(F.struct(amount.alias("amount"))).alias("amount_versions"),
        F.count_distinct(fingerprint(CREDIT_COLUMNS)).alias("split_versions"))


def hidden_good_submissions(raw: DataFrame, as_of: dt.date) -> DataFrame:
    """Job orders whose newest submission is unusable this year while an older one was usable."""
    start, end = year_bounds(as_of)
    in_year = (F.col("offer_signature_date") >= F.lit(start)) & (F.col("offer_signature_date") < F.lit(end))
    has_amount = (F.col("billing_percentage_rate") * F.col("candidate_base_salary")).isNotNull()
    jobs = raw.where(F.col("job_order_number").isNotNull()).select(
        "job_order_number", "row_id", "timestamp", F.coalesce(in_year, F.lit(False)).alias("_in_year"),
        has_amount.alias("_has_amount"))
    order = newest_submission_order()
    newest = latest_per_key(jobs, ["job_order_number"], order).where(~(F.col("_in_year") & F.col("_has_amount")))
    usable = latest_per_key(jobs.where(F.col("_in_year") & F.col("_has_amount")), ["job_order_number"], order)
    return newest.join(usable.select("job_order_number", F.col("row_id").alias("usable_row_id")),
                       "job_order_number").select(
        "job_order_number", F.col("row_id").alias("newest_row_id"), "usable_row_id",
        F.when(~F.col("_in_year"), "offer_year").otherwise("no_amount").alias("reason"))


def payment_terms_audit(raw: DataFrame) -> DataFrame:
    """Each distinct terms text, the term days it yields and how many rows use it."""
    return (raw.groupBy(F.col("invoice_payment_terms").alias("terms"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select("terms", payment_term_days(F.col("terms")).alias("payment_term_number"), "rows",
                    payment_term_days(F.col("terms")).isNotNull().alias("has_term_days")))


def ownership_share_audit(raw: DataFrame) -> DataFrame:
    """Each distinct ownership-share text, the fraction it parses to, and junk flags."""
    grouped = (raw.groupBy(F.col("candidate_ownership_percentage").alias("share_text"))
               .agg(F.count(F.lit(1)).alias("rows")))
    parsed = clean_percentage(F.col("share_text"))
    return grouped.select("share_text", parsed.alias("parsed"),
                          (F.col("share_text").isNotNull() & parsed.isNull()).alias("unreadable"), "rows")


def _issue(cond, label):
    return F.when(F.coalesce(cond, F.lit(False)), F.lit(label))


def submission_issues(raw: DataFrame) -> DataFrame:
    """Every raw submission with the sorted labels of the rules it breaks."""
    rate, salary = F.col("billing_percentage_rate"), F.col("candidate_base_salary")
    label = F.col("reference_date_for_terms")
    text = F.col("candidate_ownership_percentage")
    shares = {p: F.col(f"{p}_percentage") for _, _, p in CREDIT_ROLES}
    shares["candidate_ownership"] = clean_percentage(text)
    active_total = None
    for _, _, p in CREDIT_ROLES:
        active = has_visible_text(F.col(f"{p}_recruiter")) & (shares[p] > 0)
        term = F.when(F.coalesce(active, F.lit(False)), shares[p])
        active_total = term if active_total is None else F.coalesce(active_total + F.coalesce(term, F.lit(0)), term)
    issues = F.array_sort(F.filter(F.array(
        _issue(F.col("job_order_number").isNull(), "no_job_order"),
        _issue(rate.isNull() | salary.isNull(), "no_amount"),
        _issue((rate <= 0) | (rate > 1), "rate_out_of_range"),
        _issue(~F.coalesce(label.isin("Work Start Date", "Offer Signature Date"), F.lit(False)), "unknown_anchor"),
        _issue(payment_term_days(F.col("invoice_payment_terms")).isNull(), "no_term_days"),
        _issue(text.isNotNull() & clean_percentage(text).isNull(), "unreadable_share"),
        _issue(F.col("work_start_date") < F.col("offer_signature_date"), "start_before_offer"),
        _issue(~F.coalesce(active_total == 1, F.lit(False)), "split_not_100"),
    ), lambda x: x.isNotNull()))
    return raw.withColumn("issues", issues).withColumn("issue_count", F.size("issues").cast("int"))


def validate_submissions(raw: DataFrame) -> DataFrame:
    """Raw submissions breaking at least one rule, with their issue labels."""
    return (submission_issues(raw).where("issue_count > 0")
            .select("row_id", "job_order_number", "issues", "issue_count"))


def recruiter_name_variants(raw: DataFrame, raw_relationships: DataFrame) -> DataFrame:
    """Normalized recruiter names typed in two or more distinct raw spellings.

    Occurrences are first counted per (normalized, spelling), so the final
    grouping sees each distinct spelling once, however often it is used.
    """
    names = raw.select(F.explode(F.array(*[F.col(f"{p}_recruiter") for _, _, p in CREDIT_ROLES])).alias("name"))
    form_names = names.where(F.col("name").isNotNull()).withColumn("_config", F.lit(False))
    config_names = raw_relationships.select(F.col("primary_employee__name").alias("name")).where(
        F.col("name").isNotNull()).withColumn("_config", F.lit(True))
    spellings = (form_names.unionByName(config_names)
                 .withColumn("normalized_name", normalize_spaces(F.col("name")))
                 .where(F.col("normalized_name") != "")
                 .groupBy("normalized_name", "name")
                 .agg(F.count(F.lit(1)).alias("_uses"), F.max("_config").alias("_config")))
    return (spellings.groupBy("normalized_name")
            .agg(F.array_sort(F.collect_list("name")).alias("spellings"),
                 F.sum("_uses").cast("long").alias("uses"),
                 F.max("_config").alias("in_config"))
            .where(F.size("spellings") >= 2))


def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows and NULL counts of every column of every table (one scan per table)."""
    parts = []
    for name, df in tables.items():
        counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                        *[F.sum(F.col(c).isNull().cast("long")).alias(f"_n{i}") for i, c in enumerate(df.columns)])
        stacked = F.inline(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("nulls"))
            for i, c in enumerate(df.columns)]))
        parts.append(counts.select(F.lit(name).alias("table_name"), F.col("_rows").alias("rows"), stacked))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "column_name", "rows",
                      F.coalesce(F.col("nulls"), F.lit(0)).cast("long").alias("nulls"),
                      F.try_divide(F.coalesce(F.col("nulls"), F.lit(0)), F.col("rows")).cast("double").alias("null_fraction"))

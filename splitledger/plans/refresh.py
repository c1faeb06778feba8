"""Refresh jobs: full rebuild, yearly history backfill and incremental merge."""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from splitledger.operators.joins import broadcast_if_small
from splitledger.operators.rows import number_rows
from splitledger.plans import invoices
from splitledger.plans.calendar import dim_date
from splitledger.plans.commission import COMMISSION_COLUMNS, rollup_credits
from splitledger.plans.commission import commission as build_commission
from splitledger.plans.models import Models
from splitledger.plans.quality import checked_columns, quality_report
from splitledger.plans.staging import newest_submissions, stage_form_response
from splitledger.operators.rollup import running_totals
from splitledger.functions import surrogate_key
from splitledger.session import materialize
from splitledger.sources.sinks import publish_table, publish_view

STAGING_VIEWS = {
    "stage_form_response": "form_response",
    "stage_form_activity": "form_activity",
    "stage_form_payment": "form_payment",
    "stage_config_commission": "config_commission",
    "stage_config_relationship": "config_relationship",
    "stage_config_bonus": "config_bonus",
    "stage_config_draw": "config_draw",
}


def share_newest(models: Models) -> None:
    """Choose the newest submissions once for all of the models.

    They are joined by sorting even when few, as the rows then need no further
    shuffle to be grouped by submission.
    """
    models.__dict__["newest"] = materialize(models.newest, "newest-submissions").hint("merge")


def full_refresh(models: Models, warehouse: str) -> DataFrame:
    """Build every model in dependency order, store the marts, check, report sizes.

    Staging and intermediate results are not stored as tables; what several
    outputs read of them, which is little more than keys, is written once to
    the shared folder.  The marts are replaced atomically (a new
    committed version each run).  The 24 column checks run on the stored
    marts and their report is stored too; failures are reported, not raised.
    """
    spark = models.spark
    share_newest(models)
    staged = {view: getattr(models, attr) for view, attr in STAGING_VIEWS.items()}
    for view, df in staged.items():
        publish_view(df, view)
    payout_path = publish_table(models.commission, os.path.join(warehouse, "commission_payout"))
    dates_path = publish_table(dim_date(spark, *models.calendar_bounds),
                               os.path.join(warehouse, "dim_date"))
    payout = spark.read.parquet(payout_path)
    dates = spark.read.parquet(dates_path)
    outputs = dict(staged, stage_form_response=checked_columns(models.form_response, "stage_form_response"),
                   invoice_detail=checked_columns(models.invoice_detail, "invoice_detail"), commission=payout, commission_payout=payout,
                   dim_date=dates)
    publish_table(quality_report(outputs), os.path.join(warehouse, "quality_checks"))
    counts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("model"), "rows")
              for name, df in outputs.items()]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def commission_history(models: Models, years: Sequence[int] | None = None,
                       columns: Sequence[str] = COMMISSION_COLUMNS, with_payments: bool = False) -> DataFrame:
    """Commission as each yearly run would give it, for ``years`` or every year.

    Deduplication and row numbers do not depend on the year, and every kept
    submission belongs to the one year of its offer.  So all years are built in
    one pass that carries ``report_year`` and keeps running totals by it.
    ``columns`` are those of the commission rows that the caller needs;
    ``with_payments`` adds ``first_payment_date``.
    """
    raw, paid = models.src.form_response, ["first_payment_date"] if with_payments else []
    newest = newest_submissions(raw, None, raw_payments=models.src.form_payment if with_payments else None)
    staged = stage_form_response(raw, None, keep_row_id=True, newest=newest).withColumn("report_year", F.year("offer_signature_date"))
    if years is not None:
        staged = staged.where(F.col("report_year").isin(*years))
    credits = invoices.credit_rows(staged, models.config_relationship, keep=["report_year", "source_row_number", *paid])
    return build_commission(credits, runs=["report_year"], keep=paid, columns=columns)


def merge_payout(spark: SparkSession, stored: DataFrame, earlier_raw: DataFrame, later_raw: DataFrame,
                 relationships: DataFrame, as_of: dt.date, numbers: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """The payout mart after merging a later batch of submissions into ``stored``.

    Only job orders named by the later batch are re-staged (from their rows
    of both batches), and only the recruiters appearing in their old or new
    rows get their running totals recomputed; every other stored row is kept
    as it is.  Row numbers continue after the earlier batch in row_id order.
    ``numbers`` may pass the (row_id, source_row_number) pairs of both batches.
    """
    if numbers:
        earlier_numbers, later_numbers = numbers
    else:
        offset = earlier_raw.agg(F.count(F.lit(1))).first()[0]
        earlier_numbers = number_rows(earlier_raw.select("row_id"), ["row_id"])
        later_numbers = number_rows(later_raw.select("row_id"), ["row_id"]).withColumn(
            "source_row_number", F.col("source_row_number") + F.lit(offset))
    jobs = later_raw.select(F.col("job_order_number").alias("_job")).distinct()
    touched = materialize(earlier_raw.select("row_id", "job_order_number")
                          .join(jobs, F.col("job_order_number").eqNullSafe(F.col("_job")), "left_semi")
                          .select("row_id").join(earlier_numbers, "row_id"), "touched-submissions")
    # Only rows with a number are staged, so the wide rows of other job orders need no look at ``jobs``.
    restaged = stage_form_response(earlier_raw.unionByName(later_raw), as_of,
                                   numbers=touched.unionByName(later_numbers), keep_row_id=True)
    new_rows = materialize(rollup_credits(invoices.credit_rows(restaged, relationships)), "merged-credits")

    old_keys = touched.select(surrogate_key(F.lit("form_response"), "source_row_number").alias("form_response_pk"))
    dropped = stored.select("form_response_pk", "recruiter_name").join(old_keys, "form_response_pk", "left_semi")
    recruiters = materialize(dropped.select("recruiter_name").unionByName(new_rows.select("recruiter_name")).distinct(), "merged-recruiters")
    recruiters = broadcast_if_small(recruiters)
    kept_same = stored.join(recruiters, "recruiter_name", "left_anti")
    kept_affected = (stored.select(*new_rows.columns).join(recruiters, "recruiter_name", "left_semi")
                     .join(old_keys, "form_response_pk", "left_anti"))
    affected = materialize(kept_affected.unionByName(new_rows), "merged-credits")
    recomputed = running_totals(
        affected, "recruiter_name", "inv_date",
        {"total_sales_ytd": "commissionable_sales", "total_commission_ytd": "invoice_split_commissions_amount"})
    recomputed = (recomputed.withColumn("commission_pk", surrogate_key("form_response_pk", "recruiter_name"))
                  .withColumn("total_sales_ytd", F.col("total_sales_ytd").cast("decimal(38,2)"))
                  .withColumn("total_commission_ytd", F.col("total_commission_ytd").cast("decimal(38,2)"))
                  .select(*COMMISSION_COLUMNS))
    return kept_same.select(*COMMISSION_COLUMNS).unionByName(recomputed)


# Marker the CSV reader gives a quoted empty field (a private-use character).
_QUOTED_EMPTY = "\ue000"


def load_csv_export(spark: SparkSession, path: str, schema, quarantine_location: str | None = None) -> DataFrame:
    """Read a spreadsheet-style CSV export with a declared schema, quarantining bad rows.

    Fields that do not parse under their type make the row go to the
    quarantine table with the line text and a reason; the result holds the
    rows that parse, with text byte for byte (no trimming, embedded line
    breaks kept).
    """
    from pyspark.sql import types as T

    with_corrupt = T.StructType(list(schema.fields) + [T.StructField("_corrupt_record", T.StringType(), True)])
    # An unquoted empty field is NULL; a quoted empty field ("") is empty text.
    # The reader maps both to its null marker unless quoted empties get their
    # own marker, which is turned back into '' below.
    df = (spark.read.schema(with_corrupt)
          .option("header", "true").option("multiLine", "true").option("escape", '"')
          .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", "_corrupt_record")
          .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
          .option("nullValue", "").option("emptyValue", _QUOTED_EMPTY)
          .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").option("dateFormat", "yyyy-MM-dd")
          .option("enforceSchema", "false")
          .csv(path))
    for field in schema.fields:
        if isinstance(field.dataType, T.StringType):
            df = df.withColumn(field.name, F.when(F.col(field.name) == _QUOTED_EMPTY, F.lit(""))
                               .otherwise(F.col(field.name)))
    df = materialize(df, "csv_export")
    bad = df.where(F.col("_corrupt_record").isNotNull())
    if quarantine_location:
        publish_table(bad.select(F.col("_corrupt_record").alias("line"),
                                 F.lit("field does not parse under its declared type").alias("reason")),
                      quarantine_location)
    return df.where(F.col("_corrupt_record").isNull()).drop("_corrupt_record")

"""Jobs for the staged tables, invoice detail, commission and the payout mart."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from splitledger.params import DEFAULT_PARAMS, RunParams
from splitledger.plans import invoices
from splitledger.plans.commission import commission as build_commission
from splitledger.plans.models import Models
from splitledger.plans.quality import check_unique
from splitledger.sources.sinks import publish_table, publish_view, warehouse_dir


def stage_form_response(spark: SparkSession, source_dir: str, params: RunParams = DEFAULT_PARAMS) -> DataFrame:
    """Latest submission per job order with offers signed in the reporting year."""
    return publish_view(Models(spark, source_dir, params).form_response, "stage_form_response")


def stage_form_activity(spark: SparkSession, source_dir: str, params: RunParams = DEFAULT_PARAMS) -> DataFrame:
    """Activity-bonus recipients, one row per submission and name, after the cutoff."""
    return publish_view(Models(spark, source_dir, params).form_activity, "stage_form_activity")


def stage_form_payment(spark: SparkSession, source_dir: str, params: RunParams = DEFAULT_PARAMS) -> DataFrame:
    """Payments received, one row per raw row."""
    return publish_view(Models(spark, source_dir, params).form_payment, "stage_form_payment")


def stage_config_commission(spark: SparkSession, source_dir: str, params: RunParams = DEFAULT_PARAMS) -> DataFrame:
    """Commission tier bands."""
    return publish_view(Models(spark, source_dir, params).config_commission, "stage_config_commission")


def stage_config_relationship(spark: SparkSession, source_dir: str, params: RunParams = DEFAULT_PARAMS) -> DataFrame:
    """Recruiter relationship rows (name, email, rate, hold days)."""
    return publish_view(Models(spark, source_dir, params).config_relationship, "stage_config_relationship")


def stage_config_bonus(spark: SparkSession, source_dir: str, params: RunParams = DEFAULT_PARAMS) -> DataFrame:
    """Bonus plan rules."""
    return publish_view(Models(spark, source_dir, params).config_bonus, "stage_config_bonus")


def stage_config_draw(spark: SparkSession, source_dir: str, params: RunParams = DEFAULT_PARAMS) -> DataFrame:
    """Draw (advance) rules."""
    return publish_view(Models(spark, source_dir, params).config_draw, "stage_config_draw")


def invoice_detail(spark: SparkSession, source_dir: str, params: RunParams = DEFAULT_PARAMS) -> DataFrame:
    """Invoice x active credit role with credit, email and split flag."""
    return Models(spark, source_dir, params).invoice_detail


def invoice_detail_deduped(spark: SparkSession, source_dir: str, params: RunParams = DEFAULT_PARAMS) -> DataFrame:
    """Invoice detail with one relationship row per recruiter name."""
    m = Models(spark, source_dir, params)
    return invoices.invoice_detail(m.form_response, m.config_relationship, dedupe=True)


def unpivot_credit_roles(spark: SparkSession, source_dir: str, params: RunParams = DEFAULT_PARAMS) -> DataFrame:
    """Five role rows per billable invoice, unfiltered."""
    return invoices.unpivot_credit_roles(Models(spark, source_dir, params).form_response)


def commission(spark: SparkSession, source_dir: str, params: RunParams = DEFAULT_PARAMS) -> DataFrame:
    """Invoice x recruiter credit with never-resetting running totals."""
    return Models(spark, source_dir, params).commission


def running_totals_yearly_reset(spark: SparkSession, source_dir: str,
                                params: RunParams = DEFAULT_PARAMS) -> DataFrame:
    """Commission running totals restarting each calendar year of the invoice date."""
    m = Models(spark, source_dir, params)
    return build_commission(m.credit_rows, reset_yearly=True).select(
        "form_response_pk", "recruiter_name", "inv_date", "total_sales_ytd", "total_commission_ytd")


class DataQualityError(RuntimeError):
    """A stored mart failed one of its declared column checks."""


def assert_payout_checks(table: DataFrame) -> None:
    """commission_pk unique and not NULL, recruiter_name not NULL (one pass plus one shuffle)."""
    nulls = table.agg(
        F.sum(F.col("commission_pk").isNull().cast("long")).alias("pk"),
        F.sum(F.col("recruiter_name").isNull().cast("long")).alias("name")).first()
    repeated = check_unique(table, "commission_pk").limit(1).count()
    if (nulls["pk"] or 0) or (nulls["name"] or 0) or repeated:
        raise DataQualityError(
            f"commission_payout checks failed: null pk={nulls['pk']}, null name={nulls['name']}, "
            f"repeated pk={bool(repeated)}")


def commission_payout(spark: SparkSession, source_dir: str, params: RunParams = DEFAULT_PARAMS,
                      warehouse: str | None = None) -> DataFrame:
    """Store the commission rows as the payout mart (full refresh) and read it back."""
    m = Models(spark, source_dir, params)
    location = os.path.join(warehouse_dir(spark, warehouse), "commission_payout")
    path = publish_table(m.commission, location)
    stored = spark.read.parquet(path)
    assert_payout_checks(stored)
    return stored

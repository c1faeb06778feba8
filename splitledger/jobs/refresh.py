"""Jobs for the calendar, checks and whole-project refreshes."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from splitledger.params import DEFAULT_PARAMS, RunParams
from splitledger.plans import calendar, quality, refresh
from splitledger.plans.commission import commission
from splitledger.plans.models import Models
from splitledger.sources.sinks import publish_partitions, publish_table, read_table, warehouse_dir


def dim_date(spark: SparkSession, source_dir: str, params: RunParams = RunParams(calendar_start=None, calendar_end=None),
             warehouse: str | None = None) -> DataFrame:
    """Store the date dimension (full refresh) and read it back.

    By default it spans the full years of the submissions' offer and
    work-start dates; pass parameters to fix its range.
    """
    location = os.path.join(warehouse_dir(spark, warehouse), "dim_date")
    bounds = Models(spark, source_dir, params).calendar_bounds
    path = publish_table(calendar.dim_date(spark, *bounds), location)
    return spark.read.parquet(path)


def model_outputs(m: Models, read_once: bool = False) -> dict[str, DataFrame]:
    """Every model the declared checks look at, unstored (the marts as computed).

    Invoice detail and commission feed several checks, so their checked
    columns are written once to the shared folder and read from there, unless
    the caller says that it reads every model only once.
    """
    checked = (lambda df, model: df) if read_once else quality.checked_columns
    refresh.share_newest(m)
    payout = checked(commission(m.credit_rows, columns=["commission_pk", "recruiter_name"]), "commission_payout")
    return {
        "stage_config_bonus": m.config_bonus,
        "stage_config_commission": m.config_commission,
        "stage_config_relationship": m.config_relationship,
        "stage_config_draw": m.config_draw,
        "stage_form_response": m.form_response,
        "stage_form_activity": m.form_activity,
        "stage_form_payment": m.form_payment,
        "invoice_detail": checked(m.invoice_detail, "invoice_detail"),
        "commission": payout,
        "dim_date": calendar.dim_date(m.spark, *m.calendar_bounds),
        "commission_payout": payout,
    }


def quality_checks(spark: SparkSession, source_dir: str, params: RunParams = DEFAULT_PARAMS) -> DataFrame:
    """The 24 declared column checks, one summary row each."""
    return quality.quality_report(model_outputs(Models(spark, source_dir, params)))


def duplicate_key_report(spark: SparkSession, source_dir: str, params: RunParams = DEFAULT_PARAMS) -> DataFrame:
    """Every repeated key value found by the uniqueness checks."""
    return quality.duplicate_key_report(model_outputs(Models(spark, source_dir, params), read_once=True))


def full_refresh(spark: SparkSession, source_dir: str, params: RunParams = DEFAULT_PARAMS,
                 warehouse: str | None = None) -> DataFrame:
    """Rebuild the whole project and return each model's row count."""
    return refresh.full_refresh(Models(spark, source_dir, params), warehouse_dir(spark, warehouse))


def resume_full_refresh(spark: SparkSession, source_dir: str, params: RunParams = DEFAULT_PARAMS,
                        warehouse: str | None = None) -> DataFrame:
    """Rerun the refresh (after a stopped run) and return the payout mart as stored.

    Partial files of a stopped run sit in uncommitted version folders and are
    never read; the rerun commits complete new versions.
    """
    root = warehouse_dir(spark, warehouse)
    refresh.full_refresh(Models(spark, source_dir, params), root).collect()
    return read_table(spark, os.path.join(root, "commission_payout"))


def payout_history_by_year(spark: SparkSession, source_dir: str, params: RunParams = DEFAULT_PARAMS,
                           warehouse: str | None = None, years: list[int] | None = None) -> DataFrame:
    """Payout mart of every reporting year, stored partitioned by ``report_year``.

    With ``years``, only those are built and replaced (one left without rows
    disappears); otherwise the whole history is.
    """
    history = refresh.commission_history(Models(spark, source_dir, params), years)
    location = os.path.join(warehouse_dir(spark, warehouse), "payout_history")
    return publish_partitions(history, location, "report_year", years)

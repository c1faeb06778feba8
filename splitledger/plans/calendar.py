"""The date dimension: calendar attributes, retail fiscal periods and pay cycles."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from splitledger.functions import fiscal_columns, next_pay_date, pay_cycle_start, pay_date


def _week_start(d: Column) -> Column:
    """Sunday on or before the day."""
    return F.date_sub(d, F.dayofweek(d) - 1)


def _iso_week_start(d: Column) -> Column:
    """Monday on or before the day."""
    return F.date_sub(d, F.weekday(d))


def calendar_attributes(d: Column) -> list[Column]:
    """Calendar attributes of a date column (weeks start on Sunday; ISO weeks on Monday)."""
    prior_year = F.add_months(d, -12)
    return [
        d.alias("date_day"),
        F.date_sub(d, 1).alias("prior_date_day"),
        F.date_add(d, 1).alias("next_date_day"),
        prior_year.alias("prior_year_date_day"),
        F.date_sub(d, 364).alias("prior_year_over_year_date_day"),
        F.dayofweek(d).alias("day_of_week"),
        (F.weekday(d) + 1).alias("day_of_week_iso"),
        F.date_format(d, "EEEE").alias("day_of_week_name"),
        F.date_format(d, "EEE").alias("day_of_week_name_short"),
        F.dayofmonth(d).alias("day_of_month"),
        F.dayofyear(d).alias("day_of_year"),
        _week_start(d).alias("week_start_date"),
        F.date_add(_week_start(d), 6).alias("week_end_date"),
        _week_start(F.date_sub(d, 364)).alias("prior_year_week_start_date"),
        F.date_add(_week_start(F.date_sub(d, 364)), 6).alias("prior_year_week_end_date"),
        (F.floor((F.dayofyear(d) - F.dayofweek(d) + 6) / 7) + 1).cast("int").alias("week_of_year"),
        _iso_week_start(d).alias("iso_week_start_date"),
        F.date_add(_iso_week_start(d), 6).alias("iso_week_end_date"),
        _iso_week_start(F.date_sub(d, 364)).alias("prior_year_iso_week_start_date"),
        F.date_add(_iso_week_start(F.date_sub(d, 364)), 6).alias("prior_year_iso_week_end_date"),
        F.weekofyear(d).alias("iso_week_of_year"),
        F.month(d).alias("month_of_year"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.date_format(d, "MMM").alias("month_name_short"),
        F.trunc(d, "month").alias("month_start_date"),
        F.last_day(d).alias("month_end_date"),
        F.trunc(prior_year, "month").alias("prior_year_month_start_date"),
        F.last_day(prior_year).alias("prior_year_month_end_date"),
        F.quarter(d).alias("quarter_of_year"),
        F.trunc(d, "quarter").alias("quarter_start_date"),
        F.date_sub(F.add_months(F.trunc(d, "quarter"), 3), 1).alias("quarter_end_date"),
        F.year(d).alias("year_number"),
        F.trunc(d, "year").alias("year_start_date"),
        F.date_sub(F.add_months(F.trunc(d, "year"), 12), 1).alias("year_end_date"),
    ]


def date_dimension(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive, with calendar attributes.

    Generated from ``spark.range``: no input is read and the rows are built
    in parallel.
    """
    days = (end - start).days + 1
    spine = spark.range(0, max(days, 0)).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("d"))
    return spine.select(*calendar_attributes(F.col("d")))


def fiscal_periods(df: DataFrame, date_col: str = "date_day") -> DataFrame:
    """Add the five retail fiscal columns (4-5-4 weeks, year ending near 31 January)."""
    for name, expr in fiscal_columns(F.col(date_col)).items():
        df = df.withColumn(name, expr)
    return df


def attach_fiscal(dates: DataFrame, fiscal: DataFrame) -> DataFrame:
    """Left join fiscal columns to a date table on ``date_day``."""
    return dates.join(fiscal, "date_day", "left")


def pay_cycles(df: DataFrame, date_col: str = "date_day") -> DataFrame:
    """Add pay_date, pay_cycle_start, pay_cycle_end (= pay_date) and next_pay_date."""
    d = F.col(date_col)
    return (df.withColumn("pay_date", pay_date(d))
            .withColumn("pay_cycle_start", pay_cycle_start(d))
            .withColumn("pay_cycle_end", pay_date(d))
            .withColumn("next_pay_date", next_pay_date(d)))


def data_calendar_bounds(raw_responses: DataFrame) -> tuple[dt.date | None, dt.date | None]:
    """1 January of the earliest and 31 December of the latest year among the
    submissions' offer and work-start dates (one small aggregate)."""
    lo, hi = raw_responses.agg(
        F.min(F.least("offer_signature_date", "work_start_date")),
        F.max(F.greatest("offer_signature_date", "work_start_date"))).first()
    if lo is None:
        return None, None
    return dt.date(lo.year, 1, 1), dt.date(hi.year, 12, 31)


def dim_date(spark: SparkSession, start: dt.date | None, end: dt.date | None) -> DataFrame:
    """Calendar day with fiscal and semi-monthly pay-cycle columns.

    The fiscal columns are computed on the same rows rather than joined from
    a second copy of the calendar: same result, no join.  Without bounds the
    calendar is empty.
    """
    if start is None or end is None:
        start, end = dt.date(2000, 1, 1), dt.date(1999, 12, 31)
    return pay_cycles(fiscal_periods(date_dimension(spark, start, end)))

"""Semi-monthly payroll and retail fiscal calendar expressions.

All take a date column and work on any table, not only the calendar.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _month_start(d: Column) -> Column:
    return F.trunc(d, "month")


def pay_date(d: Column) -> Column:
    """Pay date of the day's cycle: the 15th if day <= 15, else the month's last day."""
    return F.when(F.dayofmonth(d) <= 15, F.date_add(_month_start(d), 14)).otherwise(F.last_day(d))


def pay_cycle_start(d: Column) -> Column:
    """First day of the day's pay cycle: the 1st if day <= 15, else the 16th."""
    return F.when(F.dayofmonth(d) <= 15, _month_start(d)).otherwise(F.date_add(_month_start(d), 15))


def next_pay_date(d: Column) -> Column:
    """First pay date strictly after the day."""
    return (
        F.when(F.dayofmonth(d) < 15, F.date_add(_month_start(d), 14))
        .when(d < F.last_day(d), F.last_day(d))
        .otherwise(F.date_add(_month_start(F.add_months(d, 1)), 14))
    )


def fiscal_year_end(year: Column) -> Column:
    """Last day of a retail fiscal year: the Saturday in 28 January - 3 February."""
    return F.next_day(F.make_date(year, F.lit(1), F.lit(27)), "Sat")


def fiscal_year_start(d: Column) -> Column:
    """First day (a Sunday) of the fiscal year holding the day."""
    this_end = fiscal_year_end(F.year(d))
    prior_end = fiscal_year_end(F.year(d) - 1)
    return F.when(d > this_end, F.date_add(this_end, 1)).otherwise(F.date_add(prior_end, 1))


def fiscal_columns(d: Column) -> dict[str, Column]:
    """The five fiscal columns of a 4-5-4 retail calendar (weeks start on Sunday).

    week = days since the fiscal year start div 7 + 1; quarter = min((week - 1)
    div 13, 3) + 1; weeks 1-4, 5-9 and 10+ of a quarter are its periods 1-3
    (a 53rd week joins period 12).  A NULL day has NULL in every column.
    """
    week = (F.datediff(d, fiscal_year_start(d)) / 7).cast("int") + 1
    quarter = F.least((week - 1) / 13, F.lit(3)).cast("int") + 1
    week_of_quarter = week - (quarter - 1) * 13
    period_of_quarter = F.when(week_of_quarter <= 4, 1).when(week_of_quarter <= 9, 2).otherwise(3)
    first_week_of_period = F.when(period_of_quarter == 1, 1).when(period_of_quarter == 2, 5).otherwise(10)
    columns = {
        "fiscal_week_of_year": week,
        "fiscal_week_of_period": week_of_quarter - first_week_of_period + 1,
        "fiscal_period_number": (quarter - 1) * 3 + period_of_quarter,
        "fiscal_quarter_number": quarter,
        "fiscal_period_of_quarter": period_of_quarter,
    }
    return {name: F.when(d.isNotNull(), value.cast("int")) for name, value in columns.items()}

"""Checks of the configuration tables for rows that could pay a recruiter wrongly, twice or not at all."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from splitledger.functions import has_visible_text
from splitledger.operators.joins import with_versions


def _others(row: Column, *same: str) -> Column:
    """Whether a row of the same name is another one that equals this one in the ``same`` columns."""
    found = row["row_id"] != F.col("row_id")
    for column in same:
        found = found & (row[column] == F.col(column))
    return found


def _shares_day(first: str, last: str) -> Callable[[Column], Column]:
    """Whether another row of the same plan has a day in common with this one."""
    def test(v: Column) -> Column:
        dated = v[first].isNotNull() & v[last].isNotNull() & F.col(first).isNotNull() & F.col(last).isNotNull()
        return _others(v, "bonus_plan") & dated & (F.greatest(v[first], F.col(first)) <= F.least(v[last], F.col(last)))
    return test


def _bad_share(share: str) -> Column:
    return F.col(share).isNull() | (F.col(share) < 0) | (F.col(share) > 1)


def _report(df: DataFrame, table: str, name: str, issues: dict[str, Column]) -> DataFrame:
    every = {"no_name": ~F.coalesce(has_visible_text(F.col(name)), F.lit(False)), "no_start": F.col("effective_from").isNull()} | issues
    found = F.array_compact(F.array(*[F.when(test, issue) for issue, test in sorted(every.items())]))
    return (df.select(F.lit(table).alias("table_name"), "row_id", F.col(name).alias("name"), found.alias("issues"))
            .withColumn("issue_count", F.size("issues")).where("issue_count > 0"))


def validate_configuration(relationships: DataFrame, tiers: DataFrame, bonuses: DataFrame, draws: DataFrame) -> DataFrame:
    """Every raw configuration row with an issue, and its issues in order.

    Tier bands of one name and start must neither overlap nor leave a gap
    above them, periods of one name and plan must not share a day, and every
    name must be among the relationships.  Each row meets the rows of its own
    name as one array, so nothing multiplies.
    """
    people = relationships.select("primary_employee__name").distinct().select(F.col("primary_employee__name").alias("_known"), F.lit(True).alias("_is_known"))

    def grouped(df: DataFrame, name: str, *fields: str) -> DataFrame:
        return with_versions(df, name, df, name, ["row_id", *fields])

    def unknown(df: DataFrame) -> DataFrame:
        return df.join(people, F.col("employee_name") == F.col("_known"), "left")

    is_unknown = has_visible_text(F.col("employee_name")) & F.col("_is_known").isNull()
    owners = grouped(relationships, "primary_employee__name", "effective_from")
    reports = [_report(owners, "config_commission_relationship", "primary_employee__name", {
        "bad_rate": F.col("secondary_employee_name").isNotNull() & _bad_share("commission_rate"),
        "no_hold_days": F.col("commission_hold_days").isNull(),
        "same_start": F.exists("_versions", lambda v: _others(v, "effective_from"))})]

    low, high = F.col("lower_amount"), F.col("higher_amount")
    bands = grouped(unknown(tiers), "employee_name", "effective_from", "lower_amount", "higher_amount")

    def overlaps(v: Column) -> Column:
        start, end = F.greatest(v["lower_amount"], low), F.least(v["higher_amount"], high)  # a NULL end is open
        return _others(v, "effective_from") & v["lower_amount"].isNotNull() & low.isNotNull() & (end.isNull() | (start < end))

    def holds_end(v: Column) -> Column:
        return ((v["effective_from"] == F.col("effective_from")) & (v["lower_amount"] <= high)
                & (v["higher_amount"].isNull() | (high < v["higher_amount"])))

    reports.append(_report(bands, "config_commission", "employee_name", {
        "bad_rate": _bad_share("commission_percentage"), "unknown_name": is_unknown,
        "band_overlap": F.exists("_versions", overlaps),
        "band_gap": high.isNotNull() & ~F.coalesce(F.exists("_versions", holds_end), F.lit(False))}))

    for df, table, first, last in ((bonuses, "config_bonus", "bonus_start_date", "bonus_end_date"),
                                   (draws, "config_draw", "draw_start_date", "draw_end_date")):
        reports.append(_report(grouped(unknown(df), "employee_name", "bonus_plan", first, last), table, "employee_name", {
            "unknown_name": is_unknown, "reversed_dates": F.col(first) > F.col(last), "period_overlap": F.exists("_versions", _shares_day(first, last))}))
    out = reports[0]
    for report in reports[1:]:
        out = out.unionByName(report)
    return out

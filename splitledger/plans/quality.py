"""Declared column checks (unique, not_null) and their reports.

A check never raises: each returns its offending rows or a failure count,
and the summary evaluates every check even when some fail.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from splitledger.session import materialize

# (model, column, check) of the project's 24 declared column checks.
DECLARED_CHECKS = [
    ("stage_config_bonus", "config_bonus_pk", "unique"),
    ("stage_config_bonus", "config_bonus_pk", "not_null"),
    ("stage_config_commission", "config_commission_pk", "unique"),
    ("stage_config_commission", "config_commission_pk", "not_null"),
    ("stage_config_relationship", "config_commission_relationship_pk", "unique"),
    ("stage_config_relationship", "config_commission_relationship_pk", "not_null"),
    ("stage_config_draw", "config_draw_pk", "unique"),
    ("stage_config_draw", "config_draw_pk", "not_null"),
    ("stage_form_response", "form_response_pk", "unique"),
    ("stage_form_response", "form_response_pk", "not_null"),
    ("stage_form_activity", "form_activity_pk", "unique"),
    ("stage_form_activity", "form_activity_pk", "not_null"),
    ("stage_form_payment", "form_payment_pk", "unique"),
    ("stage_form_payment", "form_payment_pk", "not_null"),
    ("invoice_detail", "invoice_detail_pk", "unique"),
    ("invoice_detail", "invoice_detail_pk", "not_null"),
    ("invoice_detail", "form_response_pk", "not_null"),
    ("commission", "commission_pk", "unique"),
    ("commission", "commission_pk", "not_null"),
    ("dim_date", "date_day", "unique"),
    ("dim_date", "date_day", "not_null"),
    ("commission_payout", "commission_pk", "unique"),
    ("commission_payout", "commission_pk", "not_null"),
    ("commission_payout", "recruiter_name", "not_null"),
]


def checked_columns(df: DataFrame, model: str) -> DataFrame:
    """The columns of a model that checks look at, written once for all of its checks."""
    return materialize(df.select(*dict.fromkeys(c for m, c, _ in DECLARED_CHECKS if m == model)), f"checked-{model}")


def count_values(df: DataFrame, column: str, out: str) -> DataFrame:
    """Every value of ``column`` (NULL included) and how often it occurs.

    Hash keys do not compress, so they are shuffled as their 16 bytes instead
    of 32 characters; any other text stays as it is.
    """
    if df.schema[column].dataType != T.StringType():
        return df.groupBy(column).agg(F.count(F.lit(1)).alias(out))
    value, is_hash = F.col(column), F.col(column).rlike(r"^[0-9a-f]{32}\z")
    packed = df.select(F.when(is_hash, F.unhex(value)).alias("_hash"), F.when(~is_hash, value).alias("_text"))
    return packed.groupBy("_hash", "_text").agg(F.count(F.lit(1)).alias(out)).select(F.coalesce(F.lower(F.hex("_hash")), "_text").alias(column), out)


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Repeated non-NULL values of ``column`` and how often each occurs."""
    return count_values(df.where(F.col(column).isNotNull()), column, "occurrences").where("occurrences > 1")


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def quality_report(models: dict[str, DataFrame], checks=DECLARED_CHECKS) -> DataFrame:
    """One row per check: model, column_name, check_name, failures, passed.

    A column with a uniqueness check is grouped once (with map-side
    combining); that one aggregation answers both its checks, since the NULL
    group's size is the not-null failure count.  Columns with only a not-null
    check of one model share a single scan.
    """
    declared = {(m, c, k) for m, c, k in checks}
    parts = []
    unique_cols = [(m, c) for m, c, k in checks if k == "unique"]
    for model, column in unique_cols:
        counts = count_values(models[model], column, "_n")
        summary = counts.agg(
            F.count(F.when(F.col(column).isNotNull() & (F.col("_n") > 1), 1)).alias("_unique"),
            F.coalesce(F.sum(F.when(F.col(column).isNull(), F.col("_n"))), F.lit(0)).alias("_nulls"))
        wanted = [F.struct(F.lit("unique").alias("check_name"), F.col("_unique").alias("failures"))]
        if (model, column, "not_null") in declared:
            wanted.append(F.struct(F.lit("not_null").alias("check_name"), F.col("_nulls").alias("failures")))
        parts.append(summary.select(F.lit(model).alias("model"), F.lit(column).alias("column_name"),
                                    F.inline(F.array(*wanted))))
    by_model: dict[str, list[str]] = {}
    for model, column, check in checks:
        if check == "not_null" and (model, column) not in unique_cols:
            by_model.setdefault(model, []).append(column)
    for model, columns in by_model.items():
        counts = models[model].agg(*[F.sum(F.col(c).isNull().cast("long")).alias(f"_c{i}")
                                     for i, c in enumerate(columns)])
        stacked = F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit("not_null").alias("check_name"),
                                              F.coalesce(F.col(f"_c{i}"), F.lit(0)).alias("failures"))
                                     for i, c in enumerate(columns)]))
        parts.append(counts.select(F.lit(model).alias("model"), stacked))
    out = parts[0].select("model", "column_name", "check_name", "failures")
    for p in parts[1:]:
        out = out.unionByName(p.select("model", "column_name", "check_name", "failures"))
    return out.select("model", "column_name", "check_name", F.col("failures").cast("long").alias("failures"),
                      (F.col("failures") == 0).alias("passed"))


def duplicate_key_report(models: dict[str, DataFrame], checks=DECLARED_CHECKS) -> DataFrame:
    """Every repeated value found by the uniqueness checks, as text, with its count.

    Models that are one and the same table are looked through once.
    """
    same: dict[tuple[int, str], list[str]] = {}
    for model, column, check in checks:
        if check == "unique":
            same.setdefault((id(models[model]), column), []).append(model)
    parts = [
        check_unique(models[names[0]], column).select(
            F.explode(F.array(*map(F.lit, names))).alias("model"), F.lit(column).alias("column_name"),
            F.col(column).cast("string").alias("value"), F.col("occurrences").cast("long"))
        for (_, column), names in same.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

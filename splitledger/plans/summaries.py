"""Monthly summaries of recruiters' deals that add up to any longer period without rereading the deals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CANDIDATE_BITS = 13  # 2 ** 13 registers: a standard error of 1.2 percent
FEE_ITEMS = 800  # accuracy of the fee sketch: ranks within about half a percent
SUMMARISED_COLUMNS = ["recruiter_name", "inv_date", "candidate_name", "commissionable_sales"]


def monthly_summaries(commission: DataFrame) -> DataFrame:
    """One row per recruiter and invoice month: the number of invoices, and sketches of candidates and fees.

    Undated invoices belong to no month.  The sketches have a fixed greatest size.
    """
    dated = commission.where("inv_date IS NOT NULL")
    return dated.groupBy("recruiter_name", F.trunc("inv_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("invoices"), F.hll_sketch_agg("candidate_name", CANDIDATE_BITS).alias("candidates"),
        F.kll_sketch_agg_double(F.col("commissionable_sales").cast("double"), FEE_ITEMS).alias("fees"))


def trailing_figures(summaries: DataFrame, months: int = 12) -> DataFrame:
    """Invoices, distinct candidates and typical fees of the ``months`` up to each summarised month.

    Every summary is handed to the months that look back on it, where the sketches are merged.
    """
    ahead = F.explode(F.transform(F.sequence(F.lit(0), F.lit(months - 1)), lambda i: F.add_months("month", i)))
    handed = summaries.withColumn("month", ahead).join(summaries.select("recruiter_name", "month"), ["recruiter_name", "month"])
    merged = handed.groupBy("recruiter_name", "month").agg(
        F.sum("invoices").alias("invoices"), F.hll_sketch_estimate(F.hll_union_agg("candidates")).alias("est_candidates"),
        F.kll_merge_agg_double("fees").alias("_fees"))
    return merged.select("recruiter_name", "month", "invoices", "est_candidates", *[
        F.kll_sketch_get_quantile_double("_fees", F.lit(q)).alias(name) for q, name in ((0.5, "p50_fee"), (0.9, "p90_fee"))])

"""Settling commissions: payroll runs with draws, month-end liability, and the adjustment journal."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from splitledger.functions import round_money
from splitledger.operators.derive import credit_amount
from splitledger.operators.joins import broadcast_if_small
from splitledger.operators.rows import latest_per_key, with_next
from splitledger.plans.invoices import active_credit_candidates
from splitledger.plans.staging import conform_responses, newest_submission_order

MONEY = "decimal(38,2)"


def _money(value: Column | str | int) -> Column:
    return (value if isinstance(value, Column) else F.lit(value) if isinstance(value, int) else F.col(value)).cast(MONEY)


def pay_dates_between(start: Column, end: Column) -> Column:
    """Array of the semi-monthly pay dates from ``start`` to ``end``."""
    months = F.sequence(F.trunc(start, "month"), F.trunc(end, "month"), F.expr("interval 1 month"))
    days = F.flatten(F.transform(months, lambda m: F.array(F.date_add(m, 14), F.last_day(m))))
    return F.filter(days, lambda d: d.between(start, end))


def _ruled_runs(config_draw: DataFrame) -> DataFrame:
    """The draw rule of every recruiter and pay date: the latest row whose period holds the date."""
    rules = config_draw.where("employee_name IS NOT NULL AND draw_start_date <= draw_end_date").select(
        F.col("employee_name").alias("recruiter_name"),
        F.struct(F.col("source_row_number").alias("id"), F.greatest(F.coalesce(_money("draw_amount"), _money(0)), _money(0)).alias("amount"),
                 _money("draw_max").alias("most"), _money("balance_owed").alias("owed")).alias("rule"),
        F.explode(pay_dates_between(F.col("draw_start_date"), F.col("draw_end_date"))).alias("date_paid"))
    return rules.groupBy("recruiter_name", "date_paid").agg(F.max("rule").alias("rule"))


def pay_runs(payments: DataFrame, config_draw: DataFrame) -> DataFrame:
    """Every recruiter's payroll runs: commissions due, draw advanced and repaid, balance owed and net pay.

    ``payments`` are commission rows of all years with amount and payroll run.
    A run exists where commissions are due or a draw rule holds.  The balance
    carries over from run to run; a rule's first run takes the balance of its
    configuration row instead, if that has one.  A draw never lifts the balance
    above the rule's maximum, and commissions repay before they are paid out.

    Commissions are summed per run first, so however many a recruiter has,
    what is folded in date order is two runs a month.
    """
    due = (payments.where("date_paid IS NOT NULL").groupBy("recruiter_name", "date_paid")
           .agg(F.count(F.lit(1)).alias("commissions"), _money(F.coalesce(F.sum("commission_amount"), _money(0))).alias("commission_amount")))
    first_of_rule = F.row_number().over(Window.partitionBy("recruiter_name", "rule.id").orderBy("date_paid")) == 1
    runs = (due.join(_ruled_runs(config_draw), ["recruiter_name", "date_paid"], "full")
            .withColumn("restart", F.when(first_of_rule, F.col("rule.owed")))
            .groupBy("recruiter_name").agg(F.array_sort(F.collect_list(F.struct(
                "date_paid", F.coalesce("commissions", F.lit(0)).cast("long").alias("commissions"),
                F.coalesce("commission_amount", _money(0)).alias("commission_amount"), "rule", "restart"))).alias("runs")))
    amounts = ("commission_amount", "opening_balance", "draw_paid", "draw_repaid", "balance_owed", "net_pay")
    none = F.array().cast(f"array<struct<date_paid:date,commissions:bigint,{','.join(f'{a}:{MONEY}' for a in amounts)}>>")

    def settle(state: Column, run: Column) -> Column:
        opening, rule, earned = F.coalesce(run["restart"], state["balance"]), run["rule"], run["commission_amount"]
        room = F.when(rule["most"].isNull(), rule["amount"]).otherwise(F.least(rule["amount"], rule["most"] - opening))
        draw = _money(F.greatest(F.coalesce(room, _money(0)), _money(0)))
        repaid = _money(F.greatest(F.least(opening + draw, earned), _money(0)))
        values = (earned, opening, draw, repaid, _money(opening + draw - repaid), _money(earned + draw - repaid))
        row = F.struct(run["date_paid"].alias("date_paid"), run["commissions"].alias("commissions"),
                       *[v.alias(a) for v, a in zip(values, amounts, strict=True)])
        return F.struct(values[4].alias("balance"), F.concat(state["rows"], F.array(row)).alias("rows"))

    settled = F.aggregate("runs", F.struct(_money(0).alias("balance"), none.alias("rows")), settle)["rows"]
    return runs.select("recruiter_name", F.inline(settled))


def commission_liability(payments: DataFrame) -> DataFrame:
    """Commissions earned, paid and still owed per recruiter and month with any of them.

    A commission is earned in the month of its invoice date and paid in that of
    its payroll run; without one it stays owed.  Commissions without an amount
    are left out.
    """
    amount = _money("commission_amount")
    entries = payments.where("commission_amount IS NOT NULL").select("recruiter_name", F.inline(F.array(
        F.struct(F.trunc("inv_date", "month").alias("month"), amount.alias("earned"), _money(0).alias("paid")),
        F.struct(F.trunc("date_paid", "month").alias("month"), _money(0).alias("earned"), amount.alias("paid")))))
    months = (entries.where("month IS NOT NULL").groupBy("recruiter_name", "month")
              .agg(_money(F.sum("earned")).alias("earned"), _money(F.sum("paid")).alias("paid")))
    so_far = Window.partitionBy("recruiter_name").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    closing = _money(F.sum(F.col("earned") - F.col("paid")).over(so_far))
    return months.withColumn("closing_owed", closing).select(
        "recruiter_name", "month", _money(F.col("closing_owed") - F.col("earned") + F.col("paid")).alias("opening_owed"),
        "earned", "paid", "closing_owed")


def submission_credits(raw: DataFrame, relationships: DataFrame) -> DataFrame:
    """What every raw submission would credit to each recruiter if it were its job order's newest: ``row_id``,
    ``report_year``, ``recruiter_name``, ``credit``."""
    staged = conform_responses(raw.where("offer_signature_date IS NOT NULL").withColumn("source_row_number", F.col("row_id")))
    credits = active_credit_candidates(staged.withColumn("report_year", F.year("offer_signature_date")), keep=["source_row_number", "report_year"])
    names = relationships.select(F.col("primary_recruiter_name").alias("recruiter_name"))  # a name's second row doubles its credits
    return (credit_amount(credits.join(broadcast_if_small(names), "recruiter_name", "left"))
            .groupBy(F.col("source_row_number").alias("row_id"), "report_year", "recruiter_name")
            .agg(_money(round_money(F.sum("credit_amount"))).alias("credit")))


def credit_adjustments(raw: DataFrame, relationships: DataFrame) -> DataFrame:
    """How every submission changed the credits that its job order gave before it.

    A credit counts after its own submission and before the next one of the
    same job order.  Both entries meet on the submission, so a job order with
    any number of submissions is shared among tasks, and a recruiter or year
    that an edit drops goes back to zero by itself.
    """
    versions = with_next(raw.select("row_id", "job_order_number", "timestamp"), "job_order_number", ["timestamp", "row_id"], ["row_id", "timestamp"])
    credit, none = F.col("credit"), _money(0)
    entries = submission_credits(raw, relationships).join(versions, "row_id").select(
        "report_year", "recruiter_name", "job_order_number", F.inline(F.array(
            F.struct("row_id", F.col("timestamp").alias("last_modified"), none.alias("before"), credit.alias("after")),
            F.struct(F.col("next.row_id").alias("row_id"), F.col("next.timestamp").alias("last_modified"), credit.alias("before"), none.alias("after")))))
    changes = (entries.where("row_id IS NOT NULL").groupBy("row_id", "report_year", "recruiter_name")
               .agg(F.first("job_order_number").alias("job_order_number"), F.first("last_modified").alias("last_modified"),
                    _money(F.sum("before")).alias("credited_before"), _money(F.sum("after")).alias("credited_after")))
    return changes.withColumn("adjustment", _money(F.col("credited_after") - F.col("credited_before"))).where("adjustment != 0")


OUTCOMES = ("superseded", "no_offer_date", "no_amount", "no_recruiter", "invalid_split", "credited")


def fee_to_credit_bridge(raw: DataFrame, relationships: DataFrame) -> DataFrame:
    """Submissions, fees and credited amounts per offer year and outcome (one of ``OUTCOMES``, the first that applies)."""
    newest = latest_per_key(raw.select("row_id", "job_order_number", "timestamp"), ["job_order_number"], newest_submission_order())
    newest = newest.select("row_id", F.lit(True).alias("newest"))
    kept = raw.join(newest, "row_id", "left_semi")
    credits = submission_credits(kept, relationships).groupBy("row_id").agg(F.sum("credit").alias("credit"))
    shares = active_credit_candidates(conform_responses(kept.withColumn("source_row_number", F.col("row_id"))), keep=["source_row_number"])
    names = relationships.select(F.col("primary_recruiter_name").alias("recruiter_name"))
    shares = (shares.join(broadcast_if_small(names), "recruiter_name", "left").groupBy(F.col("source_row_number").alias("row_id"))
              .agg(F.sum("credit_percentage").alias("share")))
    fee = F.col("billing_percentage_rate") * F.col("candidate_base_salary")
    joined = (raw.select("row_id", "offer_signature_date", fee.alias("fee")).join(newest, "row_id", "left")
              .join(credits, "row_id", "left").join(shares, "row_id", "left"))
    tests = (F.col("newest").isNull(), F.col("offer_signature_date").isNull(), F.col("fee").isNull(), F.col("share").isNull(), F.col("share") != 1)
    outcome = F.coalesce(*[F.when(test, name) for test, name in zip(tests, OUTCOMES, strict=False)], F.lit(OUTCOMES[-1]))
    return joined.groupBy(F.year("offer_signature_date").alias("offer_year"), outcome.alias("outcome")).agg(
        F.count(F.lit(1)).alias("submissions"), _money(round_money(F.coalesce(F.sum("fee"), _money(0)))).alias("fees"),
        _money(F.coalesce(F.sum("credit"), _money(0))).alias("credited"))

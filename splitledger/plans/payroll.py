"""Payroll extensions: tiered rates, hold periods, pay runs, bonuses, draws, ledger,
and effective-dated configuration.

Configuration tables grow with the recruiter roster only, so they are joined
as size-checked broadcasts; the commission side never shuffles for them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from splitledger.functions import pay_cycle_start, pay_date, round_money
from splitledger.operators.joins import broadcast_if_small, newest_by, with_versions
from splitledger.operators.rows import latest_per_key


# What payments are worked out from.
PAYMENT_COLUMNS = ["commission_pk", "recruiter_name", "job_order_number", "inv_date", "total_commission_ytd",
                   "invoice_split_commissions_amount", "invoice_split_commissions_percent"]


def _first_payment(commission: DataFrame) -> list[str]:
    return [c for c in ("first_payment_date",) if c in commission.columns]


def _pick_per(df: DataFrame, key: str, order) -> DataFrame:
    return latest_per_key(df, [key], order)


def with_tier(rows: DataFrame, config_commission: DataFrame) -> DataFrame:
    """Add ``commission_tier`` and ``commission_percentage`` to commission rows.

    Bands come from the recruiter's newest configuration version in force on
    the invoice date; the band holds lower <= total < higher (NULL higher is
    open); among several, the latest row.  A row whose newest version has no
    such band, or has no version, gets NULLs.
    """
    listed = with_versions(rows, "recruiter_name", config_commission, "employee_name",
                           ["effective_from", "source_row_number", "lower_amount", "higher_amount", "commission_tier", "commission_percentage"])
    total = F.col("total_commission_ytd")
    held = listed.withColumn("_since", newest_by(F.col("inv_date"))["effective_from"])
    band = F.array_max(F.filter("_versions", lambda v: (v["effective_from"] == F.col("_since")) & (v["lower_amount"] <= total)
                                & (v["higher_amount"].isNull() | (total < v["higher_amount"]))))
    return (held.withColumn("_band", band).withColumn("commission_tier", F.col("_band.commission_tier"))
            .withColumn("commission_percentage", F.col("_band.commission_percentage")).drop("_versions", "_since", "_band"))


def with_hold(rows: DataFrame, relationships: DataFrame, raw_payments: DataFrame) -> DataFrame:
    """Add hold days, guarantee end, first payment and the resolved pay date to commission rows.

    Hold days come from the relationship row of the exact name with the
    latest ``effective_from`` on or before the invoice date (ties to the latest
    row).  Rows that carry ``first_payment_date`` need no look at the payments.
    """
    from splitledger.plans.payments import payments_per_job

    listed = with_versions(rows, "recruiter_name", relationships, "primary_recruiter_name",
                           ["effective_from", "source_row_number", "commission_hold_days"])
    held = listed.withColumn("commission_hold_days", newest_by(F.col("inv_date"))["commission_hold_days"].cast("int")).drop("_versions")
    if "first_payment_date" not in rows.columns:
        held = held.join(payments_per_job(raw_payments).select("job_order_number", "first_payment_date"), "job_order_number", "left")
    guarantee = F.date_add("inv_date", F.col("commission_hold_days"))
    return (held.withColumn("guarantee_period_end", guarantee)
            .withColumn("commission_pay_date",
                        F.when(guarantee.isNotNull() & F.col("first_payment_date").isNotNull(),
                               F.greatest(guarantee, F.col("first_payment_date")))))


def with_pay_run(rows: DataFrame) -> DataFrame:
    """Add the payroll run paying each row: the pay date of its resolved pay date's cycle."""
    d = F.col("commission_pay_date")
    return rows.withColumn("pay_cycle_start", pay_cycle_start(d)).withColumn("date_paid", pay_date(d))


def with_commission_amount(rows: DataFrame) -> DataFrame:
    """Credit x tier rate, rounded half away from zero to cents."""
    return rows.withColumn("commission_amount", round_money(
        F.col("invoice_split_commissions_amount") * F.col("commission_percentage")).cast("decimal(38,2)"))


def tiered_commission(commission: DataFrame, config_commission: DataFrame) -> DataFrame:
    """Rate each commission row by the band its running credit total falls in."""
    rows = commission.select("commission_pk", "recruiter_name", "inv_date", "total_commission_ytd",
                             "invoice_split_commissions_amount")
    return with_commission_amount(with_tier(rows, config_commission)).select(
        "commission_pk", "recruiter_name", "inv_date", "total_commission_ytd", "commission_tier",
        "commission_percentage", "commission_amount")


def commission_hold_dates(commission: DataFrame, relationships: DataFrame, raw_payments: DataFrame) -> DataFrame:
    """When each commission may be paid: the later of the hold end and the first payment."""
    rows = commission.select("commission_pk", "recruiter_name", "job_order_number", "inv_date", *_first_payment(commission))
    return with_hold(rows, relationships, raw_payments).select(
        "commission_pk", "recruiter_name", "job_order_number", "inv_date", "commission_hold_days",
        "guarantee_period_end", "first_payment_date", "commission_pay_date")


def payroll_run_dates(hold_dates: DataFrame) -> DataFrame:
    """The semi-monthly payroll run paying each commission (on or after its pay date)."""
    return with_pay_run(hold_dates).select("commission_pk", "recruiter_name", "commission_pay_date",
                                           "pay_cycle_start", "date_paid")


def commission_payments(commission: DataFrame, config_commission: DataFrame, relationships: DataFrame,
                        raw_payments: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Commission rows with tier, amount, hold, first payment and payroll run, in one chain.

    Rows that carry ``first_payment_date`` are not shuffled, others once, by job
    order.  ``keep`` names further columns of the commission rows, and those of
    ``PAYMENT_COLUMNS`` that they lack are left out.
    """
    rows = commission.select(*[c for c in PAYMENT_COLUMNS if c in commission.columns], *_first_payment(commission), *keep)
    tiered = with_commission_amount(with_tier(rows, config_commission))
    return with_pay_run(with_hold(tiered, relationships, raw_payments))


def threshold_bonus(commission: DataFrame, config_bonus: DataFrame, plan: str = "Annual") -> DataFrame:
    """Annual bonus on the first invoice date the plan-period credit reaches the threshold.

    Credit is summed per (recruiter, date) first, so each rule's window runs
    over at most one row per day of its period.
    """
    daily = (commission.where(F.col("inv_date").isNotNull())
             .groupBy("recruiter_name", "inv_date")
             .agg(F.sum("invoice_split_commissions_amount").alias("_day")))
    rules = broadcast_if_small(config_bonus.where(F.col("bonus_plan") == plan).select(
        "config_bonus_pk", "employee_name", "bonus_start_date", "bonus_end_date", "bonus_threshold",
        "bonus_amount"))
    cand = daily.join(rules, (F.col("recruiter_name") == F.col("employee_name"))
                      & F.col("inv_date").between(F.col("bonus_start_date"), F.col("bonus_end_date")))
    w = (Window.partitionBy("config_bonus_pk").orderBy("inv_date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    running = cand.withColumn("credited_at_award", F.sum("_day").over(w))
    reached = running.where(F.col("credited_at_award") >= F.col("bonus_threshold"))
    first = _pick_per(reached, "config_bonus_pk", [F.col("inv_date").asc()])
    return first.select("config_bonus_pk", "employee_name", "bonus_start_date", "bonus_end_date",
                        "bonus_threshold", "bonus_amount", F.col("inv_date").alias("bonus_date"),
                        F.col("credited_at_award").cast("decimal(38,2)").alias("credited_at_award"))


def activity_bonus(activity: DataFrame, config_bonus: DataFrame, plan: str = "Activity") -> DataFrame:
    """Monthly activity bonus once per (recipient, month) with a rule in force that month."""
    named = (activity.where((F.col("activity_bonus_recipient") != "") & F.col("activity_bonus_month").isNotNull())
             .groupBy(F.col("activity_bonus_recipient").alias("recipient"), "activity_bonus_month")
             .agg(F.count(F.lit(1)).alias("mentions")))
    rules = broadcast_if_small(config_bonus.where(F.col("bonus_plan") == plan).select(
        "config_bonus_pk", "employee_name", "bonus_start_date", "bonus_end_date", "bonus_amount"))
    matched = named.join(rules, (F.col("recipient") == F.col("employee_name"))
                         & F.col("activity_bonus_month").between(F.col("bonus_start_date"),
                                                                 F.col("bonus_end_date")))
    return matched.select("recipient", "activity_bonus_month", "config_bonus_pk", "bonus_amount",
                          "mentions", F.last_day("activity_bonus_month").alias("pay_date"))


def activity_recipients_monthly(activity_with_row_id: DataFrame) -> DataFrame:
    """Per (bonus month, recipient): mentions, distinct submissions, first and last time."""
    return (activity_with_row_id.groupBy("activity_bonus_month", "activity_bonus_recipient")
            .agg(F.count(F.lit(1)).alias("mentions"),
                 F.count_distinct("row_id").alias("submissions"),
                 F.min("last_modified").alias("first_named"),
                 F.max("last_modified").alias("last_named")))


def payout_ledger(payments: DataFrame, annual: DataFrame, activity: DataFrame) -> DataFrame:
    """One ledger of commission, annual-bonus and activity-bonus entries.

    ``payments`` are commission rows with amount and payroll run (see
    ``commission_payments``); ``annual`` and ``activity`` are the bonus awards.
    """
    commissions = payments.select(
        F.lit("commission").alias("entry_type"), F.col("commission_pk").alias("entry_key"),
        "recruiter_name", F.col("date_paid").alias("entry_date"),
        F.col("commission_amount").cast("decimal(38,2)").alias("amount"),
        (F.col("invoice_split_commissions_percent") == 1).alias("is_valid_split"))
    return commissions.unionByName(bonus_entries(annual, activity))


def bonus_entries(annual: DataFrame, activity: DataFrame) -> DataFrame:
    """Ledger entries of annual and activity bonuses."""
    annual_rows = annual.select(
        F.lit("annual_bonus").alias("entry_type"), F.col("config_bonus_pk").alias("entry_key"),
        F.col("employee_name").alias("recruiter_name"), F.col("bonus_date").alias("entry_date"),
        F.col("bonus_amount").cast("decimal(38,2)").alias("amount"),
        F.lit(None).cast("boolean").alias("is_valid_split"))
    activity_rows = activity.select(
        F.lit("activity_bonus").alias("entry_type"),
        F.concat(F.col("config_bonus_pk"), F.lit("|"),
                 F.date_format("activity_bonus_month", "yyyy-MM-dd")).alias("entry_key"),
        F.col("recipient").alias("recruiter_name"), F.col("pay_date").alias("entry_date"),
        F.col("bonus_amount").cast("decimal(38,2)").alias("amount"),
        F.lit(None).cast("boolean").alias("is_valid_split"))
    return annual_rows.unionByName(activity_rows)


def effective_config_intervals(relationships: DataFrame) -> DataFrame:
    """Validity intervals [valid_from, valid_to) of relationship rows per exact name.

    ``valid_to`` is the next greater start date of the same name (exclusive),
    computed over the distinct start dates so equal starts do not bound each
    other; ``conflict`` marks rows sharing a start date.
    """
    dated = relationships.where(F.col("effective_from").isNotNull())
    starts = dated.groupBy("primary_recruiter_name", "effective_from").agg(F.count(F.lit(1)).alias("_same"))
    nxt = F.lead("effective_from").over(Window.partitionBy("primary_recruiter_name").orderBy("effective_from"))
    bounds = starts.withColumn("valid_to", nxt)
    joined = relationships.join(bounds, ["primary_recruiter_name", "effective_from"], "left")
    return joined.select(
        "config_commission_relationship_pk", "primary_recruiter_name", "primary_recruiter_email",
        F.col("effective_from").alias("valid_from"),
        F.when(F.col("effective_from").isNotNull(), F.col("valid_to")).alias("valid_to"),
        F.coalesce(F.col("_same") > 1, F.lit(False)).alias("conflict"),
        "source_row_number")


def config_as_of_lookup(candidates: DataFrame, intervals: DataFrame) -> DataFrame:
    """Each active credit's email from the relationship row in force on its invoice date.

    Undated credits use the name's newest interval, and of several rows that
    start together the latest one counts.
    """
    rows = candidates.select("form_response_pk", "credit_role", "recruiter_name", "inv_date", "credit_amount")
    listed = with_versions(rows, "recruiter_name", intervals.where(F.col("valid_from").isNotNull()), "primary_recruiter_name",
                           ["valid_from", "source_row_number", "primary_recruiter_email", "config_commission_relationship_pk"])
    ruling = F.when(F.col("inv_date").isNull(), F.array_max("_versions")).otherwise(newest_by(F.col("inv_date"), start="valid_from"))
    return listed.withColumn("_row", ruling).select(
        "form_response_pk", "credit_role", "recruiter_name", "inv_date", "credit_amount",
        F.col("_row.primary_recruiter_email").alias("recruiter_email"), F.col("_row.config_commission_relationship_pk"))


def draw_netting(payments: DataFrame, config_draw: DataFrame) -> DataFrame:
    """Net draws (advances) against earned commission per recruiter and pay cycle.

    Rules of this report (the configuration gives amounts, not a procedure):

    * Earned commission is ``commission_amount`` of each row of ``payments``
      (see ``commission_payments``), paid in the payroll run ``date_paid``;
      rows without a run or amount are left out.
    * Every semi-monthly pay date of a draw rule's period ``[draw_start_date,
      draw_end_date]`` is a cycle of that rule's recruiter (exact name).
    * ``balance_owed`` of the rule (NULL as 0) is the opening balance.  A cycle
      advances ``draw_amount``, but never lifts the balance above ``draw_max``
      (NULL: no limit), so draws resume once earlier ones are repaid.
    * Earned commission repays first: ``repaid = min(balance + draw, earned)``
      and ``net_pay = earned - repaid``.

    The cycles of one rule, 24 a year, are folded in pay-date order.
    """
    money = "decimal(38,2)"
    zero = F.lit(0).cast(money)
    earned = (payments.where(F.col("date_paid").isNotNull() & F.col("commission_amount").isNotNull())
              .groupBy("recruiter_name", F.col("date_paid").alias("pay_date"))
              .agg(F.sum("commission_amount").alias("earned")))
    rules = config_draw.where(F.col("draw_start_date").isNotNull() & F.col("draw_end_date").isNotNull()
                              & (F.col("draw_start_date") <= F.col("draw_end_date")))
    days = rules.select(
        "config_draw_pk", F.col("employee_name").alias("recruiter_name"),
        F.coalesce(F.col("draw_amount").cast(money), zero).alias("amount"), F.col("draw_max").cast(money).alias("cap"),
        F.coalesce(F.col("balance_owed").cast(money), zero).alias("opening"),
        F.explode(F.sequence("draw_start_date", "draw_end_date")).alias("pay_date"))
    cycles = days.where(F.col("pay_date") == pay_date(F.col("pay_date")))
    listed = (cycles.join(earned, ["recruiter_name", "pay_date"], "left")
              .groupBy("config_draw_pk", "recruiter_name", "amount", "cap", "opening")
              .agg(F.sort_array(F.collect_list(F.struct(
                  "pay_date", F.coalesce(F.col("earned").cast(money), zero).alias("earned")))).alias("cycles")))
    fields = ("pay_date", "draw", "earned", "balance_before", "repaid", "net_pay", "balance_after")
    empty = F.array().cast(f"array<struct<pay_date:date,{','.join(f'{f}:{money}' for f in fields[1:])}>>")

    def step(state, cycle):
        before, got = state["balance"], cycle["earned"]
        room = F.when(F.col("cap").isNull(), F.col("amount")).otherwise(F.greatest(F.col("cap") - before, zero))
        draw = F.greatest(F.least(F.col("amount"), room), zero).cast(money)
        repaid = F.greatest(F.least(before + draw, got), zero).cast(money)
        after = (before + draw - repaid).cast(money)
        values = (cycle["pay_date"], draw, got, before, repaid, (got - repaid).cast(money), after)
        row = F.struct(*[v.alias(f) for v, f in zip(values, fields, strict=True)])
        return F.struct(after.alias("balance"), F.concat(state["rows"], F.array(row)).alias("rows"))

    folded = F.aggregate("cycles", F.struct(F.col("opening").alias("balance"), empty.alias("rows")), step)["rows"]
    return (listed.select("config_draw_pk", "recruiter_name", F.explode(folded).alias("row"))
            .select("config_draw_pk", "recruiter_name", *[F.col(f"row.{f}").alias(f) for f in fields]))


def _secondary_rates(relationships: DataFrame) -> DataFrame:
    return broadcast_if_small(relationships.select(
        "config_commission_relationship_pk", "primary_recruiter_name", "secondary_recruiter_name",
        "secondary_recruiter_email", "commission_rate", "effective_from", F.col("source_row_number").alias("_srn")))


def secondary_commission(commission: DataFrame, relationships: DataFrame) -> DataFrame:
    """What secondary recruiters earn from each primary recruiter's credit, once per relationship row with a rate."""
    rates = _secondary_rates(relationships.where(
        F.col("secondary_recruiter_name").isNotNull() & F.col("commission_rate").isNotNull()))
    joined = commission.join(rates, F.col("recruiter_name") == F.col("primary_recruiter_name"))
    return joined.select(
        "commission_pk", "config_commission_relationship_pk", "primary_recruiter_name", "secondary_recruiter_name",
        "secondary_recruiter_email", "commission_rate",
        round_money(F.col("invoice_split_commissions_amount") * F.col("commission_rate")).cast("decimal(38,2)").alias("secondary_amount"))


def secondary_earnings(rows: DataFrame, relationships: DataFrame) -> DataFrame:
    """Commission rows that a secondary recruiter earns from, with ``secondary_recruiter_name`` and ``secondary_amount``.

    The newest relationship that starts on or before the invoice date counts
    (the later row among equals), even if it names no secondary recruiter.
    """
    listed = with_versions(rows, "recruiter_name", relationships, "primary_recruiter_name",
                           ["effective_from", "source_row_number", "secondary_recruiter_name", "commission_rate"])
    ruled = (listed.withColumn("_row", newest_by(F.col("inv_date"))).drop("_versions")
             .where(F.col("_row.secondary_recruiter_name").isNotNull() & F.col("_row.commission_rate").isNotNull()))
    earned = round_money(F.col("invoice_split_commissions_amount") * F.col("_row.commission_rate")).cast("decimal(38,2)")
    return (ruled.withColumn("secondary_recruiter_name", F.col("_row.secondary_recruiter_name"))
            .withColumn("secondary_amount", earned).drop("_row"))


def secondary_recruiter_commission(commission: DataFrame, relationships: DataFrame) -> DataFrame:
    """What secondary recruiters earn per invoice, by the relationship in force on the invoice date."""
    rows = commission.select("form_response_pk", "job_order_number", "inv_date", "recruiter_name", "invoice_split_commissions_amount")
    return secondary_earnings(rows, relationships).groupBy("form_response_pk", "secondary_recruiter_name").agg(
        F.first("job_order_number").alias("job_order_number"), F.first("inv_date").alias("inv_date"),
        F.count(F.lit(1)).alias("primary_recruiters"),
        F.sum("invoice_split_commissions_amount").cast("decimal(38,2)").alias("primary_amount"),
        F.sum("secondary_amount").cast("decimal(38,2)").alias("secondary_amount"),
    ).select("form_response_pk", "job_order_number", "inv_date", "secondary_recruiter_name", "primary_recruiters",
             "primary_amount", "secondary_amount")

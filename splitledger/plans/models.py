"""The project's models wired together over one folder of raw exports.

``Models`` builds each staged, intermediate and mart DataFrame lazily and at
most once, so jobs that need several of them share one plan per model.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from splitledger.params import DEFAULT_PARAMS, RunParams
from splitledger.plans import commission as commission_plan
from splitledger.plans import invoices, staging
from splitledger.sources.readers import SourceTables


class Models:
    def __init__(self, spark: SparkSession, source_dir: str, params: RunParams = DEFAULT_PARAMS,
                 sources: SourceTables | None = None):
        self.spark, self.source_dir, self.params = spark, source_dir, params
        self.src = sources or SourceTables(spark, source_dir)

    # staging
    @cached_property
    def newest(self) -> DataFrame:
        """Which raw submissions are staged, by ``row_id``, with their row numbers."""
        return staging.newest_submissions(self.src.form_response, self.params.as_of)

    @cached_property
    def submissions(self) -> DataFrame:
        """Staged submissions with their raw ``row_id``."""
        return staging.stage_form_response(self.src.form_response, self.params.as_of, keep_row_id=True, newest=self.newest)

    @cached_property
    def form_response(self) -> DataFrame:
        return self.submissions.drop("row_id")

    @cached_property
    def form_activity(self) -> DataFrame:
        return staging.stage_form_activity(self.src.form_activity, self.params.cutoff)

    @cached_property
    def form_payment(self) -> DataFrame:
        return staging.stage_form_payment(self.src.form_payment)

    @cached_property
    def config_relationship(self) -> DataFrame:
        return staging.stage_config_relationship(self.src.config_commission_relationship)

    @cached_property
    def config_commission(self) -> DataFrame:
        return staging.stage_config_commission(self.src.config_commission)

    @cached_property
    def config_bonus(self) -> DataFrame:
        return staging.stage_config_bonus(self.src.config_bonus)

    @cached_property
    def config_draw(self) -> DataFrame:
        return staging.stage_config_draw(self.src.config_draw)

    # intermediate
    @cached_property
    def credit_rows(self) -> DataFrame:
        """Invoice-detail rows with the role ordinal (kept lazy; jobs that read
        them several times write them once themselves)."""
        return invoices.credit_rows(self.submissions, self.config_relationship, keep=["source_row_number"])

    @cached_property
    def paid_commission(self) -> DataFrame:
        """Commission rows with what payments are worked out from, and their job order's first payment."""
        from splitledger.plans.payroll import PAYMENT_COLUMNS

        return commission_plan.commission(self.paid_credit_rows, columns=PAYMENT_COLUMNS, keep=["first_payment_date"])

    @cached_property
    def paid_credit_rows(self) -> DataFrame:
        """``credit_rows`` with ``first_payment_date``."""
        raw, as_of = self.src.form_response, self.params.as_of
        newest = staging.newest_submissions(raw, as_of, raw_payments=self.src.form_payment)
        return invoices.credit_rows(staging.stage_form_response(raw, as_of, keep_row_id=True, newest=newest), self.config_relationship,
                                    keep=["source_row_number", "first_payment_date"])

    @cached_property
    def invoice_detail(self) -> DataFrame:
        return self.credit_rows.select(*invoices.INVOICE_DETAIL_COLUMNS)

    @cached_property
    def commission(self) -> DataFrame:
        return commission_plan.commission(self.credit_rows)

    @cached_property
    def paid_history(self) -> DataFrame:
        """Commission rows of every reporting year with rate, amount and payroll run."""
        from splitledger.plans.payroll import commission_payments
        from splitledger.plans.refresh import commission_history

        rows = commission_history(self, columns=["recruiter_name", "inv_date", "total_commission_ytd", "invoice_split_commissions_amount"],
                                  with_payments=True)
        return commission_payments(rows, self.config_commission, self.config_relationship, self.src.form_payment)

    @cached_property
    def calendar_bounds(self):
        """The date dimension's range: the given bounds, else the data's full years."""
        from splitledger.plans.calendar import data_calendar_bounds

        p = self.params
        if p.calendar_start is not None and p.calendar_end is not None:
            return p.calendar_start, p.calendar_end
        lo, hi = data_calendar_bounds(self.src.form_response)
        return p.calendar_start or lo, p.calendar_end or hi

    @cached_property
    def billable(self) -> DataFrame:
        return invoices.billable_invoices(self.form_response)

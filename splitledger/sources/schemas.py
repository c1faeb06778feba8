"""Declared schemas of the seven raw exports.

Column names are the sheet headers as exported (mixed case and doubled
underscores included); Spark resolves them case-insensitively.  Money is
decimal(14,2), fractions decimal(9,6), times timestamp without zone.  The
candidate-ownership share is free text in the form export.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(14, 2)
FRACTION = T.DecimalType(9, 6)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


S, L, I, D, TS = T.StringType(), T.LongType(), T.IntegerType(), T.DateType(), T.TimestampNTZType()

FORM_RESPONSE = _schema(
    ("row_id", L), ("timestamp", TS), ("email_address", S), ("job_order_number", L),
    ("client_name", S), ("new_client_needing_w9", S), ("client_billing_address", S),
    ("invoice_includes_fee_calculation", S), ("remit_client_billing", S),
    ("candidate_name", S), ("position_title", S), ("client_hiring_manager", S),
    ("billing_percentage_rate", FRACTION), ("candidate_base_salary", MONEY),
    ("work_start_date", D), ("offer_signature_date", D), ("invoice_payment_terms", S),
    ("reference_date_for_terms", S),
    ("agreement_job_order_percentage", FRACTION), ("agreement_job_order_recruiter", S),
    ("account_manager_percentage", FRACTION), ("account_manager_recruiter", S),
    ("working_candidate_percentage", FRACTION), ("working_candidate_recruiter", S),
    ("candidate_ownership_percentage", S), ("candidate_ownership_recruiter", S),
    ("researcher_percentage", FRACTION), ("researcher_recruiter", S),
)

FORM_ACTIVITY = _schema(
    ("row_id", L), ("timestamp", TS), ("email_address", S), ("activity_bonus_month", D),
    ("activity_bonus_recipient_s__", S),
)

FORM_PAYMENT = _schema(
    ("row_id", L), ("Job_Order_Number", L), ("Payment_Received_Date", TS), ("Employee__Name", S),
)

CONFIG_COMMISSION_RELATIONSHIP = _schema(
    ("row_id", L), ("primary_employee__name", S), ("primary_employee_email", S),
    ("secondary_employee_name", S), ("secondary__employee_email", S),
    ("commission_rate", FRACTION), ("commission_hold_days", I), ("effective_from", D),
)

CONFIG_COMMISSION = _schema(
    ("row_id", L), ("employee_name", S), ("employee_email", S), ("commission_tier", I),
    ("lower_amount", MONEY), ("higher_amount", MONEY), ("commission_percentage", FRACTION),
    ("effective_from", D),
)

CONFIG_BONUS = _schema(
    ("row_id", L), ("employee_name", S), ("employee_email", S), ("bonus_plan", S),
    ("bonus_start_date", D), ("bonus_end_date", D), ("bonus_threshold", MONEY),
    ("bonus_amount", MONEY), ("effective_from", D),
)

CONFIG_DRAW = _schema(
    ("row_id", L), ("employee_name", S), ("employee_email", S), ("bonus_plan", S),
    ("draw_start_date", D), ("draw_end_date", D), ("draw_amount", MONEY), ("draw_max", MONEY),
    ("balance_owed", MONEY), ("note", S), ("effective_from", D),
)

RAW_SCHEMAS: dict[str, T.StructType] = {
    "form_response": FORM_RESPONSE,
    "form_activity": FORM_ACTIVITY,
    "form_payment": FORM_PAYMENT,
    "config_commission_relationship": CONFIG_COMMISSION_RELATIONSHIP,
    "config_commission": CONFIG_COMMISSION,
    "config_bonus": CONFIG_BONUS,
    "config_draw": CONFIG_DRAW,
}

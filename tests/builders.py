"""Small raw tables built in tests (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from splitledger.sources.schemas import RAW_SCHEMAS

FORM_DEFAULTS = {
    "email_address": "submitter@example.test", "client_name": "Client A", "new_client_needing_w9": "No",
    "client_billing_address": "1 Test St", "invoice_includes_fee_calculation": "No",
    "remit_client_billing": "ap@example.test", "candidate_name": "Candidate", "position_title": "Analyst",
    "client_hiring_manager": "Manager", "invoice_payment_terms": "Net 30",
    "reference_date_for_terms": "Work Start Date",
}


def form_rows(spark, rows: list[dict]):
    """form_response rows; unspecified columns take neutral defaults or NULL."""
    schema = RAW_SCHEMAS["form_response"]
    out = []
    for i, r in enumerate(rows, start=1):
        values = dict(FORM_DEFAULTS, row_id=i)
        values.update(r)
        out.append(tuple(values.get(f.name) for f in schema.fields))
    return spark.createDataFrame(out, schema)


def table(spark, name: str, rows: list[dict]):
    schema = RAW_SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def dec(s: str) -> Decimal:
    return Decimal(s)

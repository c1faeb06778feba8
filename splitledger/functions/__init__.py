"""Column expressions: keys, text parsing, money and calendar arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from splitledger.functions.dates import (fiscal_columns, next_pay_date, pay_cycle_start,
                                         pay_date)
from splitledger.functions.keys import NULL_KEY_PART, surrogate_key
from splitledger.functions.text import (clean_percentage, has_visible_text, normalize_spaces,
                                        payment_term_days, split_names, strip_unicode)


def round_money(c: Column) -> Column:
    """Round a decimal to cents, halves away from zero (``round``, not ``bround``)."""
    return F.round(c, 2)


__all__ = [
    "fiscal_columns", "next_pay_date", "pay_cycle_start", "pay_date", "NULL_KEY_PART",
    "surrogate_key", "clean_percentage", "has_visible_text", "normalize_spaces",
    "payment_term_days", "split_names", "strip_unicode", "round_money",
]

"""Text cleaning and parsing expressions for the free-text form fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters: tab..carriage return, space, next line,
# no-break space, ogham space, en quad..hair space, line and paragraph
# separators, narrow no-break space, medium mathematical space, ideographic space.
WHITE_SPACE_CLASS = (
    r"\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)
_EDGE_SPACE = rf"^[{WHITE_SPACE_CLASS}]+|[{WHITE_SPACE_CLASS}]+$"
_INNER_SPACE = rf"[{WHITE_SPACE_CLASS}]+"
_VISIBLE = rf"[^{WHITE_SPACE_CLASS}]"

# A run of ASCII digits touching no letter, digit or underscore on either side.
_STANDALONE_NUMBER = r"(?<![\p{L}\p{Nd}_])[0-9]+(?![\p{L}\p{Nd}_])"
# What the ownership-share text must reduce to: optional sign, digits, at most one point.
_PLAIN_DECIMAL = r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)$"


def strip_unicode(c: Column) -> Column:
    """Remove leading and trailing Unicode white space (``trim`` only strips spaces)."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def normalize_spaces(c: Column) -> Column:
    """Strip the edges, collapse inner white-space runs to one space, lower-case."""
    return F.lower(F.regexp_replace(strip_unicode(c), _INNER_SPACE, " "))


def has_visible_text(c: Column) -> Column:
    """True when the text holds a character that is not white space (NULL stays NULL)."""
    return c.rlike(_VISIBLE)


def payment_term_days(terms: Column) -> Column:
    """First standalone whole number of the terms text as int, else NULL.

    ``Net 30`` -> 30, ``2/10 Net 30`` -> 2, ``Net30`` -> NULL, ``Due on receipt`` -> NULL.
    """
    return F.regexp_substr(terms, F.lit(_STANDALONE_NUMBER)).try_cast("int")


def clean_percentage(text: Column) -> Column:
    """Percent text to a fraction: keep 0-9 . -, read a plain number, divide by 100.

    ``25%`` -> 0.25, ``12.25 %`` -> 0.1225, ``0.25`` -> 0.0025, ``25,5%`` -> 2.55;
    junk such as ``n/a``, ``1.2.3``, ``10-20`` or full-width digits gives NULL.
    """
    kept = F.regexp_replace(text, r"[^0-9.\-]", "")
    number = F.when(kept.rlike(_PLAIN_DECIMAL), kept.try_cast("decimal(38,8)"))
    return (number * F.lit(0.01).cast("decimal(3,2)")).try_cast("decimal(9,6)")


def split_names(text: Column) -> Column:
    """Split a comma-separated list and strip each piece; empty pieces stay."""
    return F.transform(F.split(text, ","), strip_unicode)

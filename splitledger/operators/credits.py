"""Credit-split operators: unpivot the five roles, keep active ones, look up emails."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from splitledger.functions import has_visible_text
from splitledger.operators.joins import broadcast_if_small
from splitledger.operators.rows import latest_per_key

# The five credit roles of a deal form, in form order: (ordinal, role label,
# column prefix of its ``_percentage`` / ``_recruiter`` pair).
CREDIT_ROLES = [
    (1, "Agreement/Job Order", "agreement_job_order"),
    (2, "Account Manager", "account_manager"),
    (3, "Working Candidate", "working_candidate"),
    (4, "Candidate Ownership", "candidate_ownership"),
    (5, "Researcher", "researcher"),
]


def unpivot_credits(df: DataFrame, keep: list[str], roles=CREDIT_ROLES) -> DataFrame:
    """Each row's role columns become one row per role: ``role_ordinal``,
    ``credit_role``, ``credit_percentage``, ``recruiter_name`` (NULL pairs stay).

    One ``inline(array(struct, ...))`` generator, so the input is scanned once
    (a five-branch union would scan it five times).
    """
    pairs = F.array(*[
        F.struct(F.lit(o).alias("role_ordinal"), F.lit(label).alias("credit_role"),
                 F.col(f"{prefix}_percentage").alias("credit_percentage"),
                 F.col(f"{prefix}_recruiter").alias("recruiter_name"))
        for o, label, prefix in roles
    ])
    return df.select(*keep, F.inline(pairs))


def active_splits(df: DataFrame, name: str = "recruiter_name", share: str = "credit_percentage") -> DataFrame:
    """Credits with a name holding a non-white-space character and a share > 0."""
    return df.where(has_visible_text(F.col(name)) & (F.col(share) > 0))


def lookup_email(credits: DataFrame, relationships: DataFrame, dedupe: bool = False) -> DataFrame:
    """Left join on the exact recruiter name: no match gives a NULL email, several
    relationship rows of one name multiply the credit rows.

    ``relationships`` is a staged relationship table.  ``dedupe=True`` first
    keeps one row per name (latest ``effective_from``, NULL lowest, ties to the
    latest row), so repeated configuration rows cannot multiply credits.  The
    roster-sized side is broadcast after a size check.
    """
    if dedupe:
        relationships = latest_per_key(relationships, ["primary_recruiter_name"],
                                       [F.col("effective_from").desc_nulls_last(),
                                        F.col("source_row_number").desc()])
    side = relationships.select(
        F.col("primary_recruiter_name").alias("recruiter_name"),
        F.col("primary_recruiter_email").alias("recruiter_email"))
    return credits.join(broadcast_if_small(side), "recruiter_name", "left")


def validate_splits(df: DataFrame, key: str | Sequence[str] = "form_response_pk", share: str = "credit_percentage",
                    out: str = "is_valid_split") -> DataFrame:
    """Flag rows whose key's shares (all rows, duplicates included) sum to exactly 1."""
    total = F.sum(share).over(Window.partitionBy(*([key] if isinstance(key, str) else key)))
    return df.withColumn(out, F.coalesce(total == F.lit(1), F.lit(False)))


def describe_split(share, role):
    """``25.0% credit — Researcher``: share x 100 rounded half-up to one decimal."""
    return F.concat(F.round(share * F.lit(100), 1).cast("string"), F.lit("% credit — "), role)

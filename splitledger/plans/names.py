"""Who is meant by a recruiter name that the configuration doesn't know."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from splitledger.functions import normalize_spaces
from splitledger.operators.credits import CREDIT_ROLES
from splitledger.operators.derive import explode_recipients
from splitledger.operators.joins import broadcast_if_small
from splitledger.plans.payments import distinct_payments


def used_names(raw_responses: DataFrame, raw_payments: DataFrame, raw_activity: DataFrame) -> DataFrame:
    """``(name, uses)``: every recruiter name of the three forms as written; a re-delivered payment counts once."""
    credited = raw_responses.select(F.explode(F.array(*[f"{prefix}_recruiter" for _, _, prefix in CREDIT_ROLES])).alias("name"))
    recipients = explode_recipients(raw_activity.select("activity_bonus_recipient_s__"), "activity_bonus_recipient_s__", "name").select("name")
    every = credited.unionByName(distinct_payments(raw_payments).select(F.col("recruiter_name").alias("name"))).unionByName(recipients)
    return every.where("name IS NOT NULL").groupBy("name").agg(F.count(F.lit(1)).alias("uses"))


def deletions(text: Column, most: int) -> Column:
    """The text and all that is left of it after deleting up to ``most`` characters."""
    every = F.array(text)
    for _ in range(most):
        shorter = F.transform(every, lambda t: F.when(F.length(t) > 0, F.transform(
            F.sequence(F.lit(1), F.length(t)), lambda i: F.concat(t.substr(F.lit(1), i - 1), t.substr(i + 1, F.length(t))))).otherwise(F.array(t)))
        every = F.array_distinct(F.concat(every, F.flatten(shorter)))
    return every


def suggest_names(names: DataFrame, roster: DataFrame, max_distance: int = 2) -> DataFrame:
    """The roster names nearest to every used name that is not on the roster.

    Names are compared without regard to case and white space.  ``distance``
    counts inserted, deleted and replaced characters; it is NULL, and
    ``suggestions`` is empty, where no roster name lies within
    ``max_distance``.

    Two names within that distance have a text in common that is left of both
    after so many deletions.  Joining on these texts finds all near names
    without comparing every name with the whole roster.
    """
    known = roster.select("name").where("name IS NOT NULL").distinct().withColumn("target", normalize_spaces(F.col("name")))
    others = (names.join(broadcast_if_small(known.select("name")), "name", "left_anti")
              .withColumn("plain", normalize_spaces(F.col("name"))).where("plain != ''"))
    targets = known.where("target != ''")
    longest = targets.agg(F.max(F.length("target"))).first()[0] or 0  # a longer name is too far from all
    left = others.select("plain").distinct().where(F.length("plain") <= longest + max_distance)
    left = left.select("plain", F.explode(deletions(F.col("plain"), max_distance)).alias("rest"))
    right = targets.select("target").distinct().select("target", F.explode(deletions(F.col("target"), max_distance)).alias("rest"))
    pairs = (left.join(right, "rest").select("plain", "target").distinct()
             .withColumn("distance", F.levenshtein("plain", "target")).where(F.col("distance") <= max_distance))
    near = (pairs.join(targets, "target").groupBy("plain")
            .agg(F.min("distance").alias("distance"), F.collect_set(F.struct("distance", "name")).alias("_near"))
            .select("plain", "distance", F.array_sort(F.transform(
                F.filter("_near", lambda n: n["distance"] == F.col("distance")), lambda n: n["name"])).alias("suggestions")))
    return others.join(near, "plain", "left").select(
        "name", "distance", F.coalesce("suggestions", F.array().cast("array<string>")).alias("suggestions"), "uses")

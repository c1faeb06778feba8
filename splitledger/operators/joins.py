"""Join helpers: size-checked broadcast and point-in-time (as-of) selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Most rows a lookup side may have to be broadcast; beyond it the join shuffles
# (and adaptive execution may still pick a broadcast from runtime sizes).
BROADCAST_MAX_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` with a broadcast hint when it has at most ``max_rows`` rows.

    Counting stops after ``max_rows + 1`` rows, so the check is cheap even on
    a big table, and a big table falls back to a shuffle join.
    """
    rows = df.limit(max_rows + 1).count()
    return F.broadcast(df) if rows <= max_rows else df


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL; the keys appear once."""
    r = right
    for k in keys:
        r = r.withColumnRenamed(k, f"_r_{k}")
    cond: Column | None = None
    for k in keys:
        term = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = term if cond is None else cond & term
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def with_versions(rows: DataFrame, name: str, config: DataFrame, config_name: str, fields: Sequence[str],
                  out: str = "_versions") -> DataFrame:
    """Add all configuration rows of each row's exact name as one array of structs (NULL if there are none).

    Rows neither multiply with the versions nor shuffle for them: the roster's
    arrays are broadcast after a size check, and a value in force on a date is
    picked inside each row (see ``newest_by``).
    """
    listed = (config.where(F.col(config_name).isNotNull()).groupBy(F.col(config_name).alias("_config_name"))
              .agg(F.collect_list(F.struct(*fields)).alias(out)))
    return rows.join(broadcast_if_small(listed), F.col(name) == F.col("_config_name"), "left").drop("_config_name")


def newest_by(date: Column, versions: str = "_versions", start: str = "effective_from") -> Column:
    """The version that started last by ``date``; the other fields decide among equal starts, in their order.

    ``start`` must be the first field of the versions.
    """
    return F.array_max(F.filter(versions, lambda v: v[start] <= date))

"""Row-level operators: renaming, tagging, dense numbering, newest row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from splitledger.session import materialize

# Most rows that are put in order by a single task; more are sorted by ranges.
SINGLE_TASK_ROWS = 1_000_000
_PART_BITS = 33  # monotonically_increasing_id keeps a row's partition above these bits and its place below


def conform_columns(df: DataFrame, mapping: Sequence[tuple[str | Column, str]]) -> DataFrame:
    """Select and rename raw columns (raw name or expression -> staged name); drop the rest."""
    return df.select(*[(F.col(raw) if isinstance(raw, str) else raw).alias(name)
                       for raw, name in mapping])


def tag_source(df: DataFrame, name: str, column: str = "source_key") -> DataFrame:
    """Add the constant ``source_key`` naming the table the rows came from."""
    return df.withColumn(column, F.lit(name))


def range_sorted(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """``df`` in ``order_by`` order (NULLs first), written once, with its ``_part`` and ``_place`` in that part.

    Parts are consecutive ranges of about equal size, also where one value of
    the first column holds most rows.  Only rows equal in every order column
    stay together.
    """
    order = [F.col(c).asc_nulls_first() for c in order_by]
    placed = materialize(df.repartitionByRange(*order).sortWithinPartitions(*order)
                         .withColumn("_place", F.monotonically_increasing_id()), "sorted")
    return (placed.withColumn("_part", F.shiftright("_place", _PART_BITS))
            .withColumn("_place", F.col("_place").bitwiseAND(F.lit((1 << _PART_BITS) - 1))))


def number_rows(df: DataFrame, order_by: Sequence[str], out: str = "source_row_number", weight: str | None = None,
                single_task_rows: int | None = None) -> DataFrame:
    """Dense numbers 1..n in ``order_by`` order, without a one-partition window over many rows.

    A window with an order and no partition sends every row to one task, which
    is only done for ``single_task_rows`` (``SINGLE_TASK_ROWS``) at most.  More rows are sorted by
    ranges and written once; a prefix sum over the parts' sizes (one row per
    part) then shifts the numbers within each part.  The result depends only
    on the data, not on files or partitions.  Rows equal in every order column
    get distinct numbers in arbitrary order.

    With ``weight`` (a non-negative integer column), a row stands for that many
    consecutive numbers and ``out`` is the first of them: numbering the pieces
    of a list column without exploding it first.
    """
    w = F.col(weight).cast("long") if weight else F.lit(1).cast("long")
    most = SINGLE_TASK_ROWS if single_task_rows is None else single_task_rows
    if df.limit(most + 1).count() <= most:
        through = F.sum(w).over(Window.orderBy(*[F.col(c).asc_nulls_first() for c in order_by])
                                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        return df.withColumn(out, (through - w + 1).cast("long"))
    placed = range_sorted(df, order_by)
    sizes = placed.groupBy("_part").agg(F.sum(w).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_part").orderBy("_place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    first = F.sum(w).over(within) - w if weight else F.col("_place")
    return (placed.withColumn("_within", first).join(F.broadcast(offsets), "_part")
            .select(*[c for c in df.columns if c != out], (F.col("_offset") + F.col("_within") + 1).cast("long").alias(out)))


def with_next(df: DataFrame, group: str, order_by: Sequence[str], fields: Sequence[str], out: str = "next") -> DataFrame:
    """Add the ``fields`` of the row that follows in the same group, as a struct; NULL for a group's last row.

    NULL groups are one group.  Rows are sorted by ranges and each range by
    itself, so a group of any size is shared among tasks; a range's last row
    gets its follower from a table of the ranges' first rows.
    """
    placed = range_sorted(df, [group, *order_by])
    own = F.struct(F.col(group).alias("_group"), *fields)
    firsts = placed.groupBy("_part").agg(F.min_by(own, "_place").alias("_first"))
    firsts = firsts.select("_part", F.lead("_first").over(Window.orderBy("_part")).alias("_beyond"))
    joined = placed.join(F.broadcast(firsts), "_part").withColumn(
        "_next", F.coalesce(F.lead(own).over(Window.partitionBy("_part").orderBy("_place")), F.col("_beyond")))
    same = F.col("_next").isNotNull() & F.col("_next._group").eqNullSafe(F.col(group))
    return (joined.withColumn(out, F.when(same, F.struct(*[F.col(f"_next.{c}").alias(c) for c in fields])))
            .drop("_part", "_place", "_beyond", "_next"))


def latest_per_key(df: DataFrame, keys: Sequence[str], newest_first: Sequence[Column]) -> DataFrame:
    """Keep one row per key: the first by ``newest_first`` (a row_number top-1).

    NULL keys form one group.  Spark plans the ``row_number() = 1`` filter as a
    window group limit on both sides of the shuffle, so a hot key sends at most
    one row per map task.
    """
    w = Window.partitionBy(*keys).orderBy(*newest_first)
    return df.withColumn("_pick", F.row_number().over(w)).where("_pick = 1").drop("_pick")

"""Positions (1, 2, 3, ...) within groups that may be very large.

A plain ``row_number()`` window sorts a whole group inside one task, so one
institute holding a large share of the rows would be processed by a single task.
:func:`position_within` sorts all rows by group and order across range partitions
instead. A row's position is then its place in its partition plus the group's rows
in earlier partitions, whose numbers come from a count table with a few rows for each
partition and group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feewise.plans.publish import settled

_ROW = "__row"
_PART = "__part"
_SHIFT = "__shift"
# monotonically_increasing_id() counts rows in its lower 33 bits and partitions above them.
_PART_BITS = 33


def sorted_runs(df: DataFrame, group: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """``df`` sorted over range partitions, with each row's number and that of its partition."""
    placed = df.repartitionByRange(*group, *order).sortWithinPartitions(*group, *order)
    rows = settled(placed.withColumn(_ROW, F.monotonically_increasing_id()), "positions")
    return rows.withColumn(_PART, F.shiftright(_ROW, _PART_BITS))


def position_within(df: DataFrame, group: Sequence[str], order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add ``name``: the 1-based rank of each row in ``group`` by ``order``.

    However many rows of a group share their leading sort value, they spread over many
    tasks as long as ``order`` tells them apart. The sorted rows are written under the session's
    checkpoint folder first, so that a row keeps its place when a task runs again.
    """
    rows = sorted_runs(df, group, order)
    runs = rows.groupBy(*group, _PART).agg(F.min(_ROW).alias("first"), F.count(F.lit(1)).alias("size"))
    before = Window.partitionBy(*group).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("size").over(before), F.lit(0)) - F.col("first") + 1
    runs = runs.select(*[F.col(c).alias(f"__{c}") for c in group], F.col(_PART).alias("__run"), shift.alias(_SHIFT))
    same = F.col(_PART) == F.col("__run")
    for c in group:
        same = same & F.col(c).eqNullSafe(F.col(f"__{c}"))
    return rows.join(runs, same).withColumn(name, F.col(_ROW) + F.col(_SHIFT)).select(*df.columns, name)


def newest_first(
    df: DataFrame, group: Sequence[str], ts: str, tiebreak: str, name: str = "position"
) -> DataFrame:
    """Position by ``ts`` descending (NULL last), ties by ``tiebreak`` descending."""
    ranked = position_within(df, group, [F.col(ts).desc_nulls_last(), F.col(tiebreak).desc_nulls_last()], name)
    return ranked.withColumn(name, F.col(name).cast("int"))


def newest_in_small_groups(
    df: DataFrame, group: Sequence[str], ts: str, tiebreak: str, name: str = "position"
) -> DataFrame:
    """:func:`newest_first` for groups that fit a task, such as one student's payments: one shuffle."""
    order = Window.partitionBy(*group).orderBy(F.col(ts).desc_nulls_last(), F.col(tiebreak).desc_nulls_last())
    return df.withColumn(name, F.row_number().over(order))

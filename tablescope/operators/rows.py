"""Sorting, gap-free row numbering and skipping rows in an explicit order.

Row numbers are computed without a window over the whole table (which Spark would run in a
single task): the table is range-partitioned and sorted, each partition numbers its own rows,
and a tiny table of per-partition counts supplies the running offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablescope.functions.scalars import col
from tablescope.operators.columns import check_columns, select_checked
from tablescope.session import cut_lineage

_PID = "__ts_partition"
_POS = "__ts_position"


def order_columns(df: DataFrame, names: Sequence[str] | None = None) -> list[Column]:
    """Ascending sort keys: nulls first, NaN after all numbers, strings by code point."""
    names = list(names) if names else df.columns
    check_columns(df, names)
    return [col(n).asc_nulls_first() for n in names]


def select_sorted(df: DataFrame, names: Sequence[str], key: str) -> DataFrame:
    """Project ``names`` and sort all rows ascending by ``key`` (nulls first, NaN last).

    The other columns break ties, so rows with the same key spread over several tasks.
    """
    if key not in names:
        raise ValueError(f"sort column {key} is not among the selected columns")
    chosen = select_checked(df, names)
    return chosen.orderBy(*order_columns(chosen, [key, *(n for n in names if n != key)]))


def with_row_index(
    df: DataFrame,
    order_by: Sequence[str] | None = None,
    offset: int = 1,
    name: str = "id",
    first: bool = True,
) -> DataFrame:
    """Add a gap-free BIGINT index, ``offset`` for the first row of the given order.

    ``order_by`` defaults to every column in table order.  The index depends only on that order,
    never on how the input is partitioned; rows that tie on every key are interchangeable.
    """
    cols = df.columns
    if name in cols:
        raise ValueError(f"column {name} already exists")
    ordered = df.orderBy(*order_columns(df, order_by))
    # Range boundaries come from a sample, so the sorted and tagged rows are written once and
    # both the counts and the numbering read that one table.
    tagged = cut_lineage(
        ordered.select(
            F.spark_partition_id().alias(_PID),
            F.monotonically_increasing_id().alias(_POS),
            *[col(c) for c in cols],
        )
    )
    # One row per partition: how many rows it holds and where its ids start.
    counts = tagged.groupBy(_PID).agg(
        F.count(F.lit(1)).alias("__n"), F.min(_POS).alias("__base")
    )
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(
        _PID, "__base", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__start")
    )
    index = (F.col(_POS) - F.col("__base") + F.col("__start") + F.lit(offset)).cast("bigint")
    numbered = tagged.join(F.broadcast(starts), _PID)
    rest = [col(c) for c in cols]
    out = [index.alias(name), *rest] if first else [*rest, index.alias(name)]
    return numbered.select(*out)


def drop_first_rows(
    df: DataFrame, n: int = 1, order_by: Sequence[str] | None = None
) -> DataFrame:
    """Every row after the first ``n`` of the given order; exactly ``n`` rows in total are skipped."""
    index = "__ts_index"
    numbered = with_row_index(df, order_by, offset=1, name=index, first=False)
    return numbered.where(F.col(index) > n).drop(index)

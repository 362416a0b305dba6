"""Joining a large table with rows found by an operator, without shuffling it when they are few."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A side of up to so many rows of a few numbers each is sent to every task.
BROADCAST_ROWS = 1_000_000


def join_found(big: DataFrame, found: DataFrame, on: str, how: str = "inner") -> DataFrame:
    """``big`` joined with ``found``; broadcast only if a count shows that ``found`` is small.

    ``found`` should read a written table, because it is counted first.
    """
    small = found.count() <= BROADCAST_ROWS
    return big.join(F.broadcast(found) if small else found, on, how)

"""Counting rows in the cells of a grid: scatter plots and histograms of tables too large to draw."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablescope.functions.scalars import col, finite_or_null


def value_ranges(df: DataFrame, measures: Sequence[str]) -> dict[str, tuple[float, float]]:
    """Smallest and largest finite value of each measure; measures without one are left out."""
    values = [finite_or_null(col(m).cast("double")) for m in measures]
    row = df.agg(*[f(v) for v in values for f in (F.min, F.max)]).first()
    return {m: (row[2 * i], row[2 * i + 1]) for i, m in enumerate(measures) if row[2 * i] is not None}


def bin_of(value: Column, low: float, high: float, bins: int) -> Column:
    """The equal bin, from 0, that holds a value; the last one includes ``high``, and null has none."""
    share = (value - F.lit(low)) / F.lit(high - low)
    place = F.lit(0) if low == high else F.least(F.floor(share * F.lit(float(bins))), F.lit(bins - 1)).cast("int")
    return F.when(value.isNotNull(), place)  # least() alone would skip a null


def bin_edges(df: DataFrame, ranges: dict[str, tuple[float, float]], bins: int) -> DataFrame:
    """``(measure, bin, low, high)`` for every bin; a constant measure has one, without width."""
    rows = [(m, low, high, 0 if low == high else bins - 1) for m, (low, high) in ranges.items()]
    spans = df.sparkSession.createDataFrame(rows, "measure string, least double, most double, last int")
    width = (F.col("most") - F.col("least")) / bins
    placed = spans.withColumn("bin", F.explode(F.sequence(F.lit(0), "last")))
    return placed.select(
        "measure", "bin", (F.col("least") + width * F.col("bin")).alias("low"),
        (F.col("least") + width * (F.col("bin") + 1)).alias("high"),
    )


def count_in_cells(
    df: DataFrame, measures: Sequence[str], ranges: dict[str, tuple[float, float]], bins: int
) -> DataFrame:
    """``(i, j, col_x, col_y, bin_x, bin_y, rows)`` for every pair of measures and cell that holds rows.

    Pairs have i <= j, so i = j is a measure's histogram.  A row counts where both values are finite.
    Every task counts its own rows first; what is shuffled is bounded by the number of cells.
    """
    placed = df.select([
        bin_of(finite_or_null(col(m).cast("double")), *ranges[m], bins).alias(f"b{i}")
        if m in ranges else F.lit(None).cast("int").alias(f"b{i}")
        for i, m in enumerate(measures)
    ])
    pairs = [
        F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"), F.col(f"b{i}").alias("bin_x"), F.col(f"b{j}").alias("bin_y"))
        for i in range(len(measures)) for j in range(i, len(measures))
    ]
    cells = placed.select(F.inline(F.array(*pairs))).where("bin_x IS NOT NULL AND bin_y IS NOT NULL")
    names = F.array(*map(F.lit, measures))
    return cells.groupBy("i", "j", "bin_x", "bin_y").agg(F.count(F.lit(1)).alias("rows")).select(
        "i", "j", names[F.col("i")].alias("col_x"), names[F.col("j")].alias("col_y"), "bin_x", "bin_y", "rows"
    )

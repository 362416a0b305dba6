"""Summary statistics and pairwise correlations over measure columns.

Each statistic is one aggregation: Spark computes partial aggregates in every task and merges
them, so only one row per measure (or per pair) ever leaves the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablescope.functions.scalars import col, finite, finite_or_null
from tablescope.operators.columns import check_columns
from tablescope.session import cut_lineage

#: A value on more than one in so many rows is frequent; each measure has at most as many of them.
FREQUENT_SHARE = 10_000

SUMMARY_SCHEMA = "measure STRING, count BIGINT, mean DOUBLE, stddev DOUBLE, min DOUBLE, max DOUBLE"
PAIRS_SCHEMA = "i INT, j INT, col_a STRING, col_b STRING, r DOUBLE"


def describe_measures(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of each measure, one row each.

    Null, NaN and infinite values are left out per column; ``stddev`` divides by count - 1 and
    is null below two values; mean, min and max are null when there is no value.
    """
    check_columns(df, list(measures))
    stats = []
    for m in measures:
        v = finite_or_null(col(m))
        stats.append(
            F.struct(
                F.lit(m).alias("measure"),
                F.count(v).alias("count"),
                F.avg(v).alias("mean"),
                F.stddev_samp(v).alias("stddev"),
                F.min(v).alias("min"),
                F.max(v).alias("max"),
            )
        )
    return df.agg(F.array(*stats).alias("s")).select(F.inline("s"))


def all_finite(measures: Sequence[str]) -> Column:
    cond = F.lit(True)
    for m in measures:
        cond = cond & finite(col(m))
    return cond


def clamped_rounded(r: Column, decimals: int | None) -> Column:
    """Clamp r to [-1, 1], map an undefined value to NaN, and round half to even."""
    clamped = F.when(r > 1.0, F.lit(1.0)).when(r < -1.0, F.lit(-1.0)).otherwise(r)
    value = F.coalesce(clamped, F.lit(float("nan")))
    return F.bround(value, decimals) if decimals is not None else value


def pearson_pairs(
    df: DataFrame, measures: Sequence[str], decimals: int | None = 3
) -> DataFrame:
    """Pearson r for every pair of measure positions i < j over rows finite in every measure.

    A constant column or fewer than two rows gives NaN, and such pairs stay in the output, so
    there are always p(p-1)/2 rows.  All pairs come from one pass over vectors of the measures.
    """
    check_columns(df, list(measures))
    return _correlated_pairs(finite_rows(df, measures), measures, decimals)


def spearman_pairs(
    df: DataFrame, measures: Sequence[str], decimals: int | None = 3
) -> DataFrame:
    """Spearman r for every pair i < j: Pearson r of the ranks, ties sharing their average rank.

    Ranks come from the counts of distinct values, so a value that most rows share costs no more
    than any other.  Only the p x p matrix reaches the driver.
    """
    check_columns(df, list(measures))
    return _correlated_pairs(average_ranks(finite_rows(df, measures), len(measures)), measures, decimals)


def finite_rows(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """The rows finite in every measure, as DOUBLE columns ``m0``, ``m1``, ..."""
    return df.where(all_finite(measures)).select(
        *[col(m).cast("double").alias(f"m{k}") for k, m in enumerate(measures)]
    )


def average_ranks(rows: DataFrame, width: int) -> DataFrame:
    """Columns ``m0`` to ``m<width - 1>``, never null, replaced by their ranks; ties share the average.

    The distinct values of all measures are sorted together and counted in running sums per
    range partition, to which the sizes of the partitions before are added.  Ranks of frequent
    values, whose number is bounded, are broadcast; the others are joined by value.
    """
    values = F.posexplode(F.array(*[f"m{k}" for k in range(width)])).alias("k", "value")
    rows = cut_lineage(rows.withColumn("row", F.monotonically_increasing_id()))
    total, cells = rows.count(), rows.select("row", values)
    counts = cells.groupBy("k", "value").agg(F.count(F.lit(1)).alias("n"))
    placed = cut_lineage(counts.orderBy("k", "value").withColumn("part", F.spark_partition_id()))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy("part").agg(F.sum("n").alias("size"))
    starts = sizes.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start"))
    running = F.sum("n").over(Window.partitionBy("part").orderBy("k", "value"))
    # Every measure has ``total`` values, so those of the measures before are k x total.
    last = F.col("start") + F.col("running") - F.col("k") * F.lit(total)
    ranks = cut_lineage(
        placed.withColumn("running", running)
        .join(F.broadcast(starts), "part")
        .select("k", "value", "n", (last - (F.col("n") - 1) / 2).alias("rank"))
    )
    frequent = F.col("n") > total / FREQUENT_SHARE
    common = ranks.where(frequent).select("k", "value", F.col("rank").alias("common"))
    marked = cut_lineage(cells.join(F.broadcast(common), ["k", "value"], "left"))
    rare = marked.where("common is null").join(ranks.where(~frequent), ["k", "value"]).select("row", "k", "rank")
    ranked = marked.where("common is not null").select("row", "k", F.col("common").alias("rank")).unionByName(rare)
    return ranked.groupBy("row").agg(
        *[F.max(F.when(F.col("k") == k, F.col("rank"))).alias(f"m{k}") for k in range(width)]
    ).drop("row")


def _correlated_pairs(kept: DataFrame, measures: Sequence[str], decimals: int | None) -> DataFrame:
    """One row for every pair i < j of measures, whose values are in the columns ``m0``, ``m1``, ..."""
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.stat import Correlation

    spark = kept.sparkSession
    p = len(measures)
    vectors = VectorAssembler(
        inputCols=[f"m{k}" for k in range(p)], outputCol="features"
    ).transform(kept).select("features")
    enough = vectors.limit(2).count() >= 2
    matrix = None
    if enough and p > 1:
        matrix = Correlation.corr(vectors, "features").head()[0].toArray()
    values = [
        (
            i,
            j,
            measures[i],
            measures[j],
            float(matrix[i][j]) if matrix is not None else None,
        )
        for i in range(p)
        for j in range(i + 1, p)
    ]
    raw = spark.createDataFrame(values, "i INT, j INT, col_a STRING, col_b STRING, r DOUBLE")
    r = F.when(~F.isnan("r"), F.col("r"))
    return raw.select("i", "j", "col_a", "col_b", clamped_rounded(r, decimals).alias("r"))

"""Jobs over the star catalog: projections, summaries and correlations of its measures.

The catalog has one row per measured star: the name, a spectral class, fourteen DOUBLE
measures, an INT exposure count and a DATE.  Rows are in no order and may repeat.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.operators import columns, grids, rows, stats
from tablescope.plans.tables import load
from tablescope.session import cut_lineage, output_path

CATALOG = "star_catalog"


def catalog(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, CATALOG)


def catalog_measures(df: DataFrame) -> list[str]:
    """The catalog's measures: every numeric column in table order (the 14 doubles and n_obs)."""
    return columns.numeric_columns(df)


# ---------------------------------------------------------------- projections


def select_checked(spark: SparkSession, folder: str) -> DataFrame:
    """Temperature, name and mass, in that order, after checking the names exist."""
    return columns.select_checked(catalog(spark, folder), ["temperature", "star_name", "mass"])


def select_by_position(spark: SparkSession, folder: str, position: int = 6) -> DataFrame:
    """The catalog column at a 0-based position (6 is distance)."""
    return columns.select_by_position(catalog(spark, folder), position)


def prefix_columns(spark: SparkSession, folder: str, prefix: str = "cat_") -> DataFrame:
    """Every catalog column renamed with a prefix, for joining catalogs without clashes."""
    return columns.prefix_columns(catalog(spark, folder), prefix)


def rename_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Rename spectral_type to spectral_code and vsini to v_sin_i in place."""
    return columns.rename_columns(
        catalog(spark, folder), {"spectral_type": "spectral_code", "vsini": "v_sin_i"}
    )


def move_last_first(spark: SparkSession, folder: str) -> DataFrame:
    """The catalog with its last column (added_on) moved to the front."""
    return columns.move_last_first(catalog(spark, folder))


def select_floating(spark: SparkSession, folder: str) -> DataFrame:
    """Only the FLOAT and DOUBLE columns of the catalog."""
    return columns.select_floating(catalog(spark, folder))


def select_measures(spark: SparkSession, folder: str) -> DataFrame:
    """The star name and every numeric measure widened to DOUBLE."""
    return columns.select_measures(catalog(spark, folder))


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """Each row's 15 measures packed into one array of doubles next to the name."""
    df = catalog(spark, folder)
    return columns.assemble_features(df, catalog_measures(df), name="star_name")


def round_columns(spark: SparkSession, folder: str, decimals: int = 2) -> DataFrame:
    """Every FLOAT / DOUBLE column rounded half to even; other columns unchanged."""
    from tablescope.functions.scalars import col, round_half_even

    df = catalog(spark, folder)
    floating = set(columns.floating_columns(df))
    return df.select(
        *[
            round_half_even(col(c), decimals).alias(c) if c in floating else col(c)
            for c in df.columns
        ]
    )


def select_sorted(spark: SparkSession, folder: str) -> DataFrame:
    """Name and distance of every row, sorted by distance (nulls first, NaN last)."""
    return rows.select_sorted(catalog(spark, folder), ["star_name", "distance"], "distance")


def with_row_index(spark: SparkSession, folder: str) -> DataFrame:
    """Gap-free ids 1..n in the order of every column, star_name first."""
    return rows.with_row_index(catalog(spark, folder), offset=1, name="id", first=True)


def drop_first_rows(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    """The catalog without its first ``n`` rows in the order of every column."""
    return rows.drop_first_rows(catalog(spark, folder), n)


def catalog_repeated_names(spark: SparkSession, folder: str) -> DataFrame:
    """Names carried by two or more rows, with how many rows and how many distinct rows.

    Exact copies (null equal to null, NaN equal to NaN) collapse in the inner grouping; the
    outer grouping counts per name.  Both use partial aggregation, so a name on many rows
    does not load one task.
    """
    df = catalog(spark, folder)
    cols = [F.col(f"`{c}`") for c in df.columns]
    per_row = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    return (
        per_row.groupBy("star_name")
        .agg(F.sum("copies").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .where(F.col("rows") > 1)
    )


# ---------------------------------------------------------------- statistics


def pearson_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson r of every pair of the 15 measures, over rows finite in all of them."""
    df = catalog(spark, folder)
    return stats.pearson_pairs(df, catalog_measures(df), decimals=3)


def spearman_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Spearman r (average ranks for ties) of every pair of the 15 measures."""
    df = catalog(spark, folder)
    return stats.spearman_pairs(df, catalog_measures(df), decimals=3)


def catalog_summary(df: DataFrame) -> DataFrame:
    return stats.describe_measures(df, catalog_measures(df))


def catalog_profile(
    spark: SparkSession, folder: str, method: str = "pearson", out_dir: str | None = None
) -> DataFrame:
    """The statistics job: a summary row per measure, written with the correlation graph.

    Writes the summary as tab-separated text and the complete undirected correlation graph
    (a vertex per measure, an edge per pair labelled with the rounded r) as one GEXF
    document; ``method`` chooses Pearson or Spearman correlation for the graph.
    """
    from tablescope.sources import delimited, gexf

    target = out_dir or output_path(spark, "catalog_profile")
    df = catalog(spark, folder)
    measures = catalog_measures(df)
    summary = stats.describe_measures(df, measures)
    delimited.write_delimited(summary, f"{target}/summary", sep="\t", header=True)
    if method == "pearson":
        pairs = stats.pearson_pairs(df, measures, decimals=3)
    elif method == "spearman":
        pairs = stats.spearman_pairs(df, measures, decimals=3)
    else:
        raise ValueError(f"unknown correlation method {method}")
    names = spark.createDataFrame(list(enumerate(measures)), "id BIGINT, label STRING")
    gexf.write_gexf(
        names,
        pairs.select(
            F.col("i").cast("bigint").alias("source"),
            F.col("j").cast("bigint").alias("target"),
            F.col("r").alias("label"),
        ),
        f"{target}/{method}_correlation_graph",
        directed=False,
        description=f"{method} correlation of the catalog measures",
    )
    return summary


def correlation_spanning_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Minimum spanning forest of the Pearson graph, each pair weighted 1 - |r|.

    Pairs with an undefined r are left out, so a constant measure has no edge.
    """
    from tablescope.operators import paths

    pairs = pearson_pairs(spark, folder).where(~F.isnan("r"))
    weighted = pairs.select("*", (F.lit(1.0) - F.abs("r")).alias("weight"))
    forest = paths.minimum_spanning_forest(
        weighted.select(
            F.col("i").cast("bigint").alias("a"), F.col("j").cast("bigint").alias("b"), "weight"
        )
    )
    chosen = forest.select(F.col("a").cast("int").alias("i"), F.col("b").cast("int").alias("j"))
    return weighted.join(chosen, ["i", "j"], "left_semi").select(
        "i", "j", "col_a", "col_b", "r", "weight"
    )


def write_delimited(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The catalog as comma-separated text with a header; returns the files read back."""
    from tablescope.sources import delimited

    target = out_dir or output_path(spark, "write_delimited")
    df = catalog(spark, folder)
    delimited.write_delimited(df, target, sep=",", header=True)
    return delimited.read_delimited(spark, target, df.schema, sep=",", header=True, comment=None)


def catalog_plot_series(
    spark: SparkSession,
    folder: str,
    x: str = "mass",
    y1: tuple[str, ...] = ("temperature", "radius"),
    y2: tuple[str, ...] = ("distance",),
    out_dir: str | None = None,
) -> DataFrame:
    """The plot job: x, primary and secondary y columns, sorted by x and written as plot data.

    Rows with a null or NaN x are left out.  Returns the written rows numbered 1..n along x.
    """
    from tablescope.sources import plotdata

    target = out_dir or output_path(spark, "catalog_plot_series")
    df = catalog(spark, folder)
    names = [x, *y1, *y2]
    columns.check_columns(df, names)
    xs = F.col(f"`{x}`")
    chosen = df.where(xs.isNotNull() & ~F.isnan(xs)).select(*[F.col(f"`{c}`") for c in names])
    numbered = rows.with_row_index(chosen, names, offset=1, name="row_no", first=True)
    # Rows tied on every column are interchangeable; materialise once so the written file and
    # the returned rows carry the same numbers.
    numbered = cut_lineage(numbered)
    plotdata.write_plot_data(numbered, target, "row_no", x, list(y1), list(y2))
    return numbered


# ---------------------------------------------------------------- the same results as SQL (DuckDB), for tests

def catalog_density_plots(
    spark: SparkSession, folder: str, bins: int = 50, out_dir: str | None = None
) -> DataFrame:
    """Stars in each cell of a grid, for every measure against every other and against itself.

    Writes the counts as plot data and the edges of every measure's bins under ``out_dir``.
    """
    from tablescope.sources import delimited

    target = out_dir or output_path(spark, "density_plots")
    df = catalog(spark, folder)
    measures = catalog_measures(df)
    ranges = grids.value_ranges(df, measures)
    counts = cut_lineage(grids.count_in_cells(df, measures, ranges, bins))
    delimited.write_delimited(counts, f"{target}/counts", header_prefix="#")
    delimited.write_delimited(grids.bin_edges(df, ranges, bins), f"{target}/edges", header_prefix="#")
    return counts


PEARSON_PAIRS_SQL = """
WITH kept AS (
  SELECT mass AS m0, metallicity AS m1, logg AS m2, spectral_type AS m3, distance AS m4,
         temperature AS m5, radius AS m6, vsini AS m7, spectral_index_01 AS m8,
         spectral_index_02 AS m9, spectral_index_03 AS m10, spectral_index_04 AS m11,
         spectral_index_05 AS m12, spectral_index_06 AS m13, CAST(n_obs AS DOUBLE) AS m14
  FROM star_catalog
  WHERE isfinite(mass) AND isfinite(metallicity) AND isfinite(logg) AND isfinite(spectral_type)
    AND isfinite(distance) AND isfinite(temperature) AND isfinite(radius) AND isfinite(vsini)
    AND isfinite(spectral_index_01) AND isfinite(spectral_index_02) AND isfinite(spectral_index_03)
    AND isfinite(spectral_index_04) AND isfinite(spectral_index_05) AND isfinite(spectral_index_06)
    AND n_obs IS NOT NULL
),
names AS (
  SELECT * FROM (VALUES (0, 'mass'), (1, 'metallicity'), (2, 'logg'), (3, 'spectral_type'),
    (4, 'distance'), (5, 'temperature'), (6, 'radius'), (7, 'vsini'), (8, 'spectral_index_01'),
    (9, 'spectral_index_02'), (10, 'spectral_index_03'), (11, 'spectral_index_04'),
    (12, 'spectral_index_05'), (13, 'spectral_index_06'), (14, 'n_obs')) t(pos, name)
),
long AS (
  SELECT row_number() OVER () AS rid, unnest([m0, m1, m2, m3, m4, m5, m6, m7, m8, m9, m10, m11,
         m12, m13, m14]) AS v, unnest(range(15)) AS pos
  FROM kept
),
pairs AS (
  SELECT a.pos AS i, b.pos AS j,
         covar_samp(a.v, b.v) / (stddev_samp(a.v) * stddev_samp(b.v)) AS r
  FROM long a JOIN long b ON a.rid = b.rid AND a.pos < b.pos
  GROUP BY 1, 2
)
SELECT CAST(p.i AS INTEGER) AS i, CAST(p.j AS INTEGER) AS j, na.name AS col_a, nb.name AS col_b,
       CASE WHEN p.r IS NULL OR isnan(p.r) THEN CAST('NaN' AS DOUBLE)
            ELSE round_even(greatest(-1.0, least(1.0, p.r)), 3) + 0.0 END AS r
FROM pairs p JOIN names na ON na.pos = p.i JOIN names nb ON nb.pos = p.j
"""

_ALL_COLUMNS_ORDER = """star_name ASC NULLS FIRST, spectral_class ASC NULLS FIRST, mass ASC NULLS FIRST,
  metallicity ASC NULLS FIRST, logg ASC NULLS FIRST, spectral_type ASC NULLS FIRST,
  distance ASC NULLS FIRST, temperature ASC NULLS FIRST, radius ASC NULLS FIRST,
  vsini ASC NULLS FIRST, spectral_index_01 ASC NULLS FIRST, spectral_index_02 ASC NULLS FIRST,
  spectral_index_03 ASC NULLS FIRST, spectral_index_04 ASC NULLS FIRST,
  spectral_index_05 ASC NULLS FIRST, spectral_index_06 ASC NULLS FIRST, n_obs ASC NULLS FIRST,
  added_on ASC NULLS FIRST"""

WITH_ROW_INDEX_SQL = f"""
SELECT row_number() OVER (ORDER BY {_ALL_COLUMNS_ORDER}) AS id, * FROM star_catalog
"""

DROP_FIRST_ROWS_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (ORDER BY {_ALL_COLUMNS_ORDER}) AS rn FROM star_catalog
) WHERE rn > 100
"""

REPEATED_NAMES_SQL = """
WITH per_row AS (SELECT *, count(*) AS copies FROM star_catalog GROUP BY ALL)
SELECT star_name, CAST(sum(copies) AS BIGINT) AS rows, count(*) AS distinct_rows
FROM per_row GROUP BY star_name HAVING sum(copies) > 1
"""

SELECT_MEASURES_SQL = """
SELECT star_name, mass, metallicity, logg, spectral_type, distance, temperature, radius, vsini,
       spectral_index_01, spectral_index_02, spectral_index_03, spectral_index_04,
       spectral_index_05, spectral_index_06, CAST(n_obs AS DOUBLE) AS n_obs
FROM star_catalog
"""

MOVE_LAST_FIRST_SQL = "SELECT added_on, * EXCLUDE (added_on) FROM star_catalog"

"""Ingest of delimited catalog files into Parquet, from lines that arrive as table rows.

``catalog_lines`` holds every delivered file as ``(file_name, line_no, line)``.  Files under
``incoming/`` carry a header (``.tsv`` tab-separated, ``.csv`` comma-separated with double
quotes); files under ``headerless/`` are tab-separated without one.  Every line is classed
with column expressions:

* blank (empty after dropping a trailing carriage return) or comment (starts with ``#``);
* header: the first other line of an ``incoming/`` file;
* data: well formed when it has exactly 15 fields and every measure field, trimmed, is empty,
  ``NaN`` or a decimal number; anything else is malformed and goes to a quarantine table
  with the file name, line number, text and reason.

Lines are never gathered per file: the header of each file is found with one grouped
minimum and joined back, so a huge file is just many rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.plans.tables import load
from tablescope.session import cut_lineage, output_path
from tablescope.sources.delimited import (
    is_number_text,
    number_value,
    split_fields,
    strip_line_end,
)

# Header of a delivered catalog file: the star name and the 14 measures, in file order.
HEADED_NAMES = [
    "Star_name", "Mass", "Metallicity", "Logg", "Spectral_type", "Distance", "Temperature",
    "Radius", "vsini", "spectral_index_01", "spectral_index_02", "spectral_index_03",
    "spectral_index_04", "spectral_index_05", "spectral_index_06",
]
# Names supplied for headerless files, in field order.
HEADERLESS_NAMES = [
    "star_name", "mass", "metallicity", "logg", "spectral_type", "distance", "temperature",
    "radius", "vsini", "spectral_index_01", "spectral_index_02", "spectral_index_03",
    "spectral_index_04", "spectral_index_05", "spectral_index_06",
]
# The nested star layout: a name, 8 stellar parameters and 6 spectral indices, by position.
NESTED_PARAMETERS = [
    "Mass", "Metallicity", "Logg", "Spectral_type", "Distance", "Temperature", "Radius", "vsini",
]
NESTED_INDICES = [f"Spectral_index_0{i}" for i in range(1, 7)]

FIELDS = 15
HEADED = "incoming/"
HEADERLESS = "headerless/"
QUARANTINE_SCHEMA = "file_name STRING, line_no BIGINT, line STRING, reason STRING"


def split_by_kind(text: Column, file_name: Column) -> Column:
    """The fields of a line: comma-separated in ``.csv`` files, else tab-separated."""
    return F.when(file_name.endswith(".csv"), split_fields(text, ",")).otherwise(
        split_fields(text, "\t")
    )


def is_skipped(text: Column) -> Column:
    """Blank or comment line (``text`` already without its carriage return)."""
    return (text == "") | text.startswith("#")


def header_numbers(lines: DataFrame) -> DataFrame:
    """``(file_name, header_no)``: the first line of each headed file that is not skipped."""
    text = strip_line_end(F.col("line"))
    return (
        lines.where(F.col("file_name").startswith(HEADED) & ~is_skipped(text))
        .groupBy("file_name")
        .agg(F.min("line_no").alias("header_no"))
    )


def classify(lines: DataFrame) -> DataFrame:
    """Class every line of ``(file_name, line_no, line, header_no)``.

    Adds ``kind`` (blank, comment, header, good, malformed), ``fields`` (the split data
    fields) and ``reason`` for malformed lines.
    """
    text = strip_line_end(F.col("line"))
    fields = split_by_kind(text, F.col("file_name"))
    measures_ok = F.forall(F.slice(fields, 2, FIELDS - 1), is_number_text)
    reason = (
        F.when(fields.isNull(), F.lit("broken quoting"))
        .when(F.size(fields) != FIELDS, F.concat(F.lit("fields: "), F.size(fields).cast("string")))
        .when(~measures_ok, F.lit("measure is not a number"))
    )
    kind = (
        F.when(text == "", F.lit("blank"))
        .when(text.startswith("#"), F.lit("comment"))
        .when(F.col("line_no") == F.col("header_no"), F.lit("header"))
        .when(reason.isNull(), F.lit("good"))
        .otherwise(F.lit("malformed"))
    )
    return lines.select(
        "file_name", "line_no", "line", kind.alias("kind"), fields.alias("fields"),
        F.when(kind == "malformed", reason).alias("reason"),
    )


def classified_lines(lines: DataFrame, folder_prefix: str) -> DataFrame:
    """Lines of the files under ``folder_prefix``, each with its kind."""
    chosen = lines.where(F.col("file_name").startswith(folder_prefix)).select(
        "file_name", "line_no", "line"
    )
    if folder_prefix == HEADED:
        with_header = chosen.join(header_numbers(chosen), "file_name", "left")
    else:
        with_header = chosen.withColumn("header_no", F.lit(None).cast("bigint"))
    return classify(with_header)


def flat_rows(classified: DataFrame, names: list[str]) -> DataFrame:
    """Good lines as ``file_name``, the name field as written and 14 DOUBLE measures."""
    f = F.col("fields")
    return classified.where(F.col("kind") == "good").select(
        "file_name",
        f[0].alias(names[0]),
        *[number_value(f[i]).alias(names[i]) for i in range(1, FIELDS)],
    )


def nested_rows(classified: DataFrame) -> DataFrame:
    """Good lines under the nested layout, fields bound by position."""
    f = F.col("fields")
    params = F.struct(*[number_value(f[1 + i]).alias(n) for i, n in enumerate(NESTED_PARAMETERS)])
    indices = F.struct(*[number_value(f[9 + i]).alias(n) for i, n in enumerate(NESTED_INDICES)])
    return classified.where(F.col("kind") == "good").select(
        "file_name", f[0].alias("Name"),
        params.alias("stelar_parameter"), indices.alias("spectral_index"),
    )


def quarantined(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("kind") == "malformed").select(
        "file_name", "line_no", "line", "reason"
    )


def _write_and_read(
    spark: SparkSession, rows: DataFrame, bad: DataFrame, target: str
) -> DataFrame:
    schema = rows.schema
    rows.write.mode("overwrite").parquet(f"{target}/rows")
    bad.write.mode("overwrite").parquet(f"{target}/quarantine")
    return spark.read.schema(schema).parquet(f"{target}/rows")


def catalog_text_to_parquet(
    spark: SparkSession, folder: str, out_dir: str | None = None
) -> DataFrame:
    """Headed catalog files into one flat Parquet table; malformed lines quarantined."""
    target = out_dir or output_path(spark, "catalog_text_to_parquet")
    classified = classified_lines(load(spark, folder, "catalog_lines"), HEADED)
    return _write_and_read(spark, flat_rows(classified, HEADED_NAMES), quarantined(classified), target)


def catalog_text_to_nested(
    spark: SparkSession, folder: str, out_dir: str | None = None
) -> DataFrame:
    """Headed catalog files into nested Parquet: Name, stellar parameters, spectral indices."""
    target = out_dir or output_path(spark, "catalog_text_to_nested")
    classified = classified_lines(load(spark, folder, "catalog_lines"), HEADED)
    return _write_and_read(spark, nested_rows(classified), quarantined(classified), target)


def headerless_text_to_parquet(
    spark: SparkSession, folder: str, out_dir: str | None = None
) -> DataFrame:
    """Headerless tab-separated files into Parquet, columns named from the supplied list."""
    target = out_dir or output_path(spark, "headerless_text_to_parquet")
    classified = classified_lines(load(spark, folder, "catalog_lines"), HEADERLESS)
    return _write_and_read(
        spark, flat_rows(classified, HEADERLESS_NAMES), quarantined(classified), target
    )


def unique_stars(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(stars, ambiguous)``: the rows whose ``star_name`` identifies one star, and all others.

    Rows equal in every column are copies and count once; null equals null and NaN equals NaN.
    Rows without a name are ambiguous, as are all rows of a name with several different rows.
    """
    measures = [c for c in rows.columns if c != "star_name"]
    different = cut_lineage(rows.distinct())
    names = different.where("star_name != ''").groupBy("star_name").agg(
        F.count(F.lit(1)).alias("different"), *[F.first(m).alias(m) for m in measures]
    )
    stars = names.where("different = 1").select(*rows.columns)
    repeated = names.where("different > 1").select("star_name")
    nameless = different.where("star_name is null or star_name = ''")
    return stars, different.join(repeated, "star_name", "left_semi").unionByName(nameless)


def master_catalog(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """One star table from the catalog and all delivered files: every name identifies one star.

    Writes the stars as Parquet, and next to them the rows whose name is missing or belongs to
    several different rows, and the malformed lines of the delivered files.
    """
    target = out_dir or output_path(spark, "master_catalog")
    lines = load(spark, folder, "catalog_lines")
    delivered = classified_lines(lines, HEADED).unionByName(classified_lines(lines, HEADERLESS))
    rows = flat_rows(delivered, HEADERLESS_NAMES).drop("file_name")
    stars, ambiguous = unique_stars(
        load(spark, folder, "star_catalog").select(*HEADERLESS_NAMES).unionByName(rows)
    )
    ambiguous.write.mode("overwrite").parquet(f"{target}/ambiguous")
    return _write_and_read(spark, stars, quarantined(delivered), target)


def catalog_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered file: all lines, and how many are blank, comment, header, good, malformed."""
    lines = load(spark, folder, "catalog_lines").select("file_name", "line_no", "line")
    headers = header_numbers(lines)
    classified = classify(lines.join(headers, "file_name", "left"))

    def count_of(kind: str) -> Column:
        return F.count(F.when(F.col("kind") == kind, F.lit(1))).alias(f"{kind}_lines")

    return classified.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        count_of("blank"), count_of("comment"), count_of("header"),
        count_of("good"), count_of("malformed"),
    )


def list_jdbc_tables(spark: SparkSession, folder: str, schema: str = "survey") -> DataFrame:
    """Tables of one schema in a database's catalog of tables, matched as a value."""
    from tablescope.sources import jdbc

    return jdbc.tables_of_schema(load(spark, folder, "db_tables"), schema)


# ---------------------------------------------------------------- the same results as SQL (DuckDB), for tests

LIST_JDBC_TABLES_SQL = "SELECT table_name FROM db_tables WHERE table_schema = 'survey'"

"""Converting delivered text files into Parquet, one table per file.

Column names come from each file's header and types from its own values, so a file's table
never depends on which other files are converted with it.  All files go through together:

1. Lines are read from splits of the files, each with its place, and stored once.
2. The header of every file is its first line that is neither blank nor a comment.
3. One aggregation over all fields of all files finds the narrowest type that fits every value
   of a column.  It merges partial results, so a file may have any number of lines.
4. Files with the same names and types are written by the same job, each into its own folder.
   Several such jobs run at a time, because most are too small to keep a cluster busy.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.util import inheritable_thread_target

from tablescope.plans.ingest import is_skipped, split_by_kind
from tablescope.session import cut_lineage
from tablescope.sources.delimited import NUMBER, strip_line_end
from tablescope.streaming.catalog_files import relative_name

#: Column types from narrow to wide; a column gets the first one that fits all its values.
TYPES = ["INT", "BIGINT", "DOUBLE", "STRING"]
#: Tables lie in folders ``FOLDER=...``, so none of their columns can have that name.
FOLDER = "source_file"
#: Jobs that write tables at the same time.
JOBS_AT_ONCE = 16


def type_rank(value: Column) -> Column:
    """The place in ``TYPES`` of the narrowest type that holds a text; null for null.

    Numbers may have blanks around them.
    """
    text = F.trim(value)
    whole = text.rlike(r"^[+-]?[0-9]+\z")
    return (
        F.when(value.isNull(), F.lit(None).cast("int"))
        .when(whole & text.try_cast("int").isNotNull(), 0)
        .when(whole & text.try_cast("bigint").isNotNull(), 1)
        .when((text == "NaN") | text.rlike(NUMBER), 2)
        .otherwise(3)
    )


def table_folder(file_name: Column) -> Column:
    """A folder name for a file's table, without characters that a path would escape."""
    return F.replace(F.replace(F.url_encode(file_name), F.lit("*"), F.lit("~2A")), F.lit("%"), F.lit("~"))


def column_names(header: list[str]) -> list[str]:
    """Names for a Parquet table: those of the header, made unique where they are missing or taken."""
    names, taken = [], {FOLDER}
    for i, name in enumerate(header):
        name = name if name.strip() else f"column_{i}"
        while name.lower() in taken:
            name = f"{name}_{i}"
        names.append(name)
        taken.add(name.lower())
    return names


def name_below(source: str) -> Callable[[Column], Column]:
    """File name as its path below ``source``, from a path in which odd characters are escaped."""
    return lambda path: relative_name(source)(F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B"))))


def file_lines(spark: SparkSession, source: str, file_name: Callable[[Column], Column]) -> DataFrame:
    """``(file_name, at, line)`` of all text files below ``source``; ``at`` orders a file's lines."""
    at = F.struct(F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("row"))
    lines = spark.read.options(recursiveFileLookup=True, lineSep="\n").text(source)
    return lines.select(file_name(F.col("_metadata.file_path")).alias("file_name"), at.alias("at"), F.col("value").alias("line"))


def convert_files(
    spark: SparkSession, source: str, target: str, file_name: Callable[[Column], Column] | None = None
) -> DataFrame:
    """Write every text file below ``source`` as a Parquet table of its own; describe their columns.

    Names ending in ``.csv`` are comma-separated with double quotes, all others tab-separated.
    Blank lines and lines starting with ``#`` are skipped.  Lines whose number of fields differs
    from the header's go to ``target/quarantine``.  Fields that are empty or blank are null, and a
    column without values is text.

    Returns ``(file_name, position, column_name, type, rows, filled, path)`` with a row for every
    column of every file: ``rows`` of its table, ``filled`` values of the column.  Tables that a
    file had before are replaced; a file without a header has none.  ``file_name`` turns a path into
    the file's name, by default its path below ``source``.
    """
    stored = cut_lineage(file_lines(spark, source, file_name or name_below(source)))
    text = strip_line_end(F.col("line"))
    kept = stored.where(~is_skipped(text))
    headers = cut_lineage(
        kept.groupBy("file_name").agg(F.min(F.struct("at", "line")).alias("first")).select(
            "file_name", F.col("first.at").alias("header_at"),
            split_by_kind(strip_line_end(F.col("first.line")), F.col("file_name")).alias("header"),
        )
    )
    data = (
        kept.join(headers, "file_name")
        .where(F.col("at") != F.col("header_at"))
        .withColumn("fields", split_by_kind(text, F.col("file_name")))
    )
    fits = F.coalesce(F.size("fields") == F.size("header"), F.lit(False))
    reason = F.when(F.col("fields").isNull() | F.col("header").isNull(), "broken quoting").otherwise(
        F.concat(F.lit("fields: "), F.size("fields").cast("string"))
    )
    data.where(~fits).select("file_name", "at", "line", reason.alias("reason")).write.mode("overwrite").parquet(
        f"{target}/quarantine"
    )
    values = F.transform("fields", lambda f: F.when(F.trim(f) != "", f))
    rows = data.where(fits).select("file_name", values.alias("fields"))

    found = (
        rows.select("file_name", F.posexplode("fields").alias("position", "value"))
        .groupBy("file_name", "position")
        .agg(F.max(type_rank(F.col("value"))).alias("rank"), F.count(F.lit(1)).alias("rows"), F.count("value").alias("filled"))
    )
    named = headers.select("file_name", F.posexplode("header").alias("position", "column_name"))
    rank = F.coalesce("rank", F.lit(len(TYPES) - 1))
    columns = cut_lineage(
        named.join(found, ["file_name", "position"], "left").select(
            "file_name", "position", "column_name",
            F.get(F.array(*map(F.lit, TYPES)), rank).alias("type"),
            F.coalesce("rows", F.lit(0)).alias("rows"), F.coalesce("filled", F.lit(0)).alias("filled"),
            F.concat(F.lit(f"{target}/tables/{FOLDER}="), table_folder(F.col("file_name"))).alias("path"),
        )
    )
    _write_tables(spark, rows, columns, target)
    return columns


def _write_tables(spark: SparkSession, rows: DataFrame, columns: DataFrame, target: str) -> None:
    """One job for every combination of names and types that occurs among the files."""
    layout = F.transform(
        F.array_sort(F.collect_list(F.struct("position", "column_name", "type"))),
        lambda c: F.struct(c["column_name"].alias("name"), c["type"].alias("type")),
    )
    files = cut_lineage(
        columns.groupBy("file_name").agg(layout.alias("layout"), F.first("rows").alias("rows"), F.first("path").alias("path"))
        .withColumn("kind", F.xxhash64("layout"))
    )
    stored = cut_lineage(rows.join(files.select("file_name", "kind"), "file_name"), "kind")

    def write(kind: Row) -> None:
        names = column_names([c["name"] for c in kind["layout"]])
        fields = []
        for i, (name, column) in enumerate(zip(names, kind["layout"], strict=True)):
            value = F.col("fields")[i]
            fields.append((value if column["type"] == "STRING" else F.trim(value).cast(column["type"])).alias(name))
        own = stored.where(F.col("kind") == kind["kind"])
        (
            own.select(*fields, table_folder(F.col("file_name")).alias(FOLDER))
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(FOLDER)
            .parquet(f"{target}/tables")
        )
        if kind["empty"]:
            for file in files.where((F.col("kind") == kind["kind"]) & (F.col("rows") == 0)).select("path").toLocalIterator():
                own.where("false").select(*fields).write.mode("overwrite").parquet(file["path"])

    kinds = files.groupBy("kind").agg(F.first("layout").alias("layout"), F.count_if(F.col("rows") == 0).alias("empty"))
    with ThreadPoolExecutor(JOBS_AT_ONCE) as pool:
        # Every job gets its own copy of this thread's job group and scheduler pool.
        writes = [pool.submit(inheritable_thread_target(write), kind) for kind in kinds.collect()]
        for done in writes:
            done.result()

"""Continuous ingest of catalog files as they land in a folder.

Each landed file is read whole (``wholetext``), so a file is always processed inside one
micro-batch and its rows never depend on which other files came with it.  Its lines are
split and classed with the same expressions as the batch ingest
(:mod:`tablescope.plans.ingest`); the header is the first line that is neither blank nor a
comment, found with array functions before the lines are exploded, so no state is needed.

Good rows and quarantined lines go to two Parquet file sinks.  Each sink has its own
checkpoint, and the file source records which files every batch read, so after a stop the
query resumes where it left off and each file contributes its rows exactly once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablescope.plans.ingest import HEADED_NAMES, classify, flat_rows, quarantined
from tablescope.sources.delimited import strip_line_end

#: Files of so many bytes together are ingested in one batch.
BATCH_BYTES = 256 << 20


def relative_name(root: str) -> Callable[[Column], Column]:
    """File name as its path below ``root`` (the landing folder)."""
    prefix = root.rstrip("/") + "/"

    def name(path: Column) -> Column:
        plain = F.regexp_replace(path, "^file:(//)?", "")
        return F.when(plain.startswith(prefix), F.substring(plain, len(prefix) + 1, 1 << 30)).otherwise(plain)

    return name


def landed_lines(files: DataFrame, file_name: Callable[[Column], Column]) -> DataFrame:
    """``(file_name, line_no, line, header_no)`` from whole-file rows ``(value, path)``."""
    value = F.col("value")
    pieces = F.split(value, "\n", -1)
    lines = F.when(value.endswith("\n"), F.slice(pieces, 1, F.size(pieces) - 1)).otherwise(pieces)
    counted = F.transform(
        F.col("lines"), lambda x: ~((strip_line_end(x) == "") | strip_line_end(x).startswith("#"))
    )
    per_file = files.select(file_name(F.col("path")).alias("file_name"), lines.alias("lines"))
    with_header = per_file.select(
        "file_name", "lines", F.array_position(counted, True).alias("header_no")
    )
    return with_header.select(
        "file_name",
        F.when(F.col("header_no") > 0, F.col("header_no")).alias("header_no"),
        F.posexplode("lines").alias("pos", "line"),
    ).select(
        "file_name", (F.col("pos") + 1).cast("bigint").alias("line_no"), "line", "header_no"
    )


def start_catalog_ingest(
    spark: SparkSession,
    landing: str,
    out_dir: str,
    checkpoint: str,
    batch_bytes: int = BATCH_BYTES,
    available_now: bool = False,
    file_name: Callable[[Column], Column] | None = None,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the ingest of headed catalog files landing (recursively) under ``landing``.

    Rows are appended to ``out_dir/rows`` and malformed lines to ``out_dir/quarantine``.
    With ``available_now`` the queries process what has landed and stop.  A batch takes as many
    waiting files as ``batch_bytes`` hold, one at least, so many small files need few batches.
    """
    naming = file_name or relative_name(landing)
    files = (
        spark.readStream.format("text")
        .option("wholetext", True)
        .option("recursiveFileLookup", True)
        .option("maxBytesPerTrigger", batch_bytes)
        .load(landing)
        .select("value", F.col("_metadata.file_path").alias("path"))
    )
    classified = classify(landed_lines(files, naming))
    rows = flat_rows(classified, HEADED_NAMES)
    bad = quarantined(classified)
    queries = []
    for name, frame in (("rows", rows), ("quarantine", bad)):
        writer = (
            frame.writeStream.format("parquet")
            .option("path", f"{out_dir}/{name}")
            .option("checkpointLocation", f"{checkpoint}/{name}")
            .outputMode("append")
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
        queries.append(writer.start())
    return queries[0], queries[1]

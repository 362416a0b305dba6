"""Continuous per-star, per-band, per-day summary of the light-curve feed.

The feed is read as a stream of Parquet files in arrival order.  Re-delivered copies are
dropped by ``obs_id`` with streaming deduplication, whose state remembers every id seen, so
a copy counts once however late it arrives.  The daily aggregate is kept in the state store
and each micro-batch emits only the groups it changed (update mode).  Those rows are written
as a change log, one folder per batch id, replaced if the batch is re-run after a failure,
so a restart neither loses nor double-counts anything; the current table is the latest row
of every group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tablescope.functions.scalars import finite

# Modified Julian day 0 is 1858-11-17.
MJD_EPOCH = "1858-11-17"
GROUP = ["star_name", "band", "obs_date"]


def obs_date(mjd: str = "mjd"):
    """The UTC date containing a modified Julian date."""
    return F.date_add(F.lit(MJD_EPOCH).cast("date"), F.floor(F.col(mjd)).cast("int"))


def daily_summary(observations: DataFrame) -> DataFrame:
    """Per (star, band, date): distinct observations, finite fluxes and their mean.

    ``observations`` must already hold each obs_id once.
    """
    flux = F.when(finite(F.col("flux")), F.col("flux"))
    return observations.groupBy(
        "star_name", "band", obs_date().alias("obs_date")
    ).agg(
        F.count(F.lit(1)).alias("observations"),
        F.count(flux).alias("flux_count"),
        F.avg(flux).alias("flux_mean"),
    )


def start_summary(
    spark: SparkSession,
    landing: str,
    schema: T.StructType,
    out_dir: str,
    checkpoint: str,
    files_per_batch: int = 1,
    available_now: bool = False,
) -> StreamingQuery:
    """Start the summary over Parquet files of observations landing under ``landing``."""
    feed = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
    )
    summary = daily_summary(feed.dropDuplicates(["obs_id"]))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/changes/batch={batch_id}")

    writer = (
        summary.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_summary(spark: SparkSession, out_dir: str) -> DataFrame:
    """The summary table now: the latest emitted row of every group."""
    changes = spark.read.parquet(f"{out_dir}/changes")
    latest = Window.partitionBy(*GROUP).orderBy(F.col("batch").desc())
    return (
        changes.withColumn("r", F.row_number().over(latest))
        .where(F.col("r") == 1)
        .select(*GROUP, "observations", "flux_count", "flux_mean")
    )

"""Session-level helpers: where checkpoints and job outputs go.

Operators leave session settings as they are, with two exceptions.  While an intermediate table is
written, rows travel to Python in batches of bounded size.  And a *local* session without a
checkpoint directory gets one, which tests and single-machine runs need; on a cluster the shared
folder named by ``spark.checkpoint.dir`` must be set by whoever starts the session.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

OUTPUT_DIR_CONF = "spark.tablescope.output.dir"
#: The most bytes in a batch of rows that Spark sends to Python, and what intermediate tables use.
BATCH_BYTES_CONF, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", 1 << 20


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder of this session.

    Uses the context's directory, else ``spark.checkpoint.dir``.  Only a local session with
    neither gets a fresh folder of its own; a cluster session without one is an error, because
    a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; iterative and writing jobs need a shared folder"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tablescope-ckpt-"))
    return sc.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    """Default root for job outputs: ``spark.tablescope.output.dir`` or a folder under the checkpoints."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/tablescope-output"


def output_path(spark: SparkSession, *parts: str) -> str:
    """A path under :func:`output_root`; reruns of the same job replace the same target."""
    return "/".join([output_root(spark), *parts])


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder name under the checkpoint directory for intermediate tables."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


@contextmanager
def bounded_batches(spark: SparkSession) -> Iterator[None]:
    """Hand rows to Python in batches of a few megabytes while the block runs.

    By default a batch holds ten thousand rows, whatever their size, and exists several times in
    the executor and its Python worker.  The session's own setting, if smaller, stays, and it is put
    back afterwards.
    """
    before = spark.conf.get(BATCH_BYTES_CONF)
    digits = before.rstrip("bB")
    if digits.isdigit() and int(digits) <= BATCH_BYTES:
        yield
        return
    spark.conf.set(BATCH_BYTES_CONF, BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.set(BATCH_BYTES_CONF, before)


def cut_lineage(df: DataFrame, *partition_by: str) -> DataFrame:
    """Materialise ``df`` as a Parquet table in the checkpoint folder and return a plan that reads it.

    Used by iterative operators so plans do not grow with the number of rounds and a lost
    executor does not force recomputation from the first round.  A written table is used
    rather than ``DataFrame.checkpoint``: the planner sizes a checkpoint from the plan that
    produced it, so over many rounds of self-joins its size estimate compounds, while a
    table is sized by its files.  With ``partition_by``, reads that filter on those columns skip
    the other rows.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "stage")
    with bounded_batches(spark):
        df.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def shuffled(df: DataFrame) -> DataFrame:
    """``df``, marked to be shuffled when it is joined, not broadcast.

    A broadcast passes through the driver.  Columns of ids take so little room in files that the
    planner would broadcast millions of rows, again in every round of an iterative operator.
    """
    return df.hint("merge")


def cut_lineage_counting(df: DataFrame, flag: Column) -> tuple[DataFrame, int]:
    """:func:`cut_lineage`, also counting the rows where ``flag`` holds.

    The count is observed while the table is written, so it costs no extra pass.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "stage")
    seen = Observation()
    df.observe(seen, F.count(F.when(flag, F.lit(1))).alias("n")).write.parquet(path)
    return spark.read.schema(df.schema).parquet(path), int(seen.get["n"])

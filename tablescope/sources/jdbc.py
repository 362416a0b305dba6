"""Database tables over JDBC: listing a schema's tables, partitioned reads, copies to Parquet.

Credentials travel as JDBC properties, never inside the URL, and a schema name is matched
as a value in a filter, never spliced into query text.  Reads are split into parallel range
queries on a numeric column when one is given, so a large table is not pulled through one
connection.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def connection_properties(user: str | None, password: str | None, driver: str | None) -> dict:
    props = {}
    if user is not None:
        props["user"] = user
    if password is not None:
        props["password"] = password
    if driver is not None:
        props["driver"] = driver
    return props


def tables_of_schema(catalog: DataFrame, schema: str) -> DataFrame:
    """``table_name`` of every catalog row whose ``table_schema`` equals ``schema`` exactly."""
    return catalog.where(F.col("table_schema") == F.lit(schema)).select("table_name")


def read_catalog(
    spark: SparkSession,
    url: str,
    user: str | None = None,
    password: str | None = None,
    driver: str | None = None,
    relation: str = "information_schema.tables",
) -> DataFrame:
    """The database's catalog of tables as a DataFrame (``table_schema``, ``table_name``, ...)."""
    props = connection_properties(user, password, driver)
    df = spark.read.jdbc(url, relation, properties=props)
    return df.select(*[F.col(c).alias(c.lower()) for c in df.columns])


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    user: str | None = None,
    password: str | None = None,
    driver: str | None = None,
    partition_column: str | None = None,
    partitions: int = 8,
) -> DataFrame:
    """One database table; with ``partition_column``, read as parallel range queries.

    The bounds of the partition column are queried first, so the ranges cover the data.
    """
    props = connection_properties(user, password, driver)
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    bounds = spark.read.jdbc(url, table, properties=props).agg(
        F.min(partition_column).alias("lo"), F.max(partition_column).alias("hi")
    ).head()
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(
        url, table, column=partition_column, lowerBound=int(bounds["lo"]),
        upperBound=int(bounds["hi"]) + 1, numPartitions=partitions, properties=props,
    )


def tables_to_parquet(
    spark: SparkSession,
    url: str,
    schema: str,
    tables: Iterable[str],
    root: str,
    user: str | None = None,
    password: str | None = None,
    driver: str | None = None,
) -> DataFrame:
    """Copy each table to ``root/schema/table`` as Parquet and report ``(table, path, rows, status)``.

    A table that fails to load or write is reported with its error and the copy goes on.
    Each target is replaced with the writer's overwrite mode, which is not atomic.
    """
    report = []
    for table in tables:
        path = f"{root.rstrip('/')}/{schema}/{table}"
        try:
            df = read_table(spark, url, f"{schema}.{table}", user, password, driver)
            df.write.mode("overwrite").parquet(path)
            rows = spark.read.parquet(path).count()
            report.append((table, path, rows, "ok"))
        except Exception as exc:  # reported per table, the copy goes on
            report.append((table, path, None, f"failed: {type(exc).__name__}: {exc}"))
    return spark.createDataFrame(report, "table STRING, path STRING, rows BIGINT, status STRING")


def schema_to_parquet(
    spark: SparkSession,
    url: str,
    schema: str,
    root: str,
    user: str | None = None,
    password: str | None = None,
    driver: str | None = None,
    catalog_relation: str = "information_schema.tables",
) -> DataFrame:
    """Copy every table of ``schema`` listed in the database's catalog of tables."""
    catalog = read_catalog(spark, url, user, password, driver, catalog_relation)
    names = [r["table_name"] for r in tables_of_schema(catalog, schema).collect()]
    return tables_to_parquet(spark, url, schema, names, root, user, password, driver)

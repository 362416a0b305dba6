import datetime as dt
import glob
import os

from pyspark.sql import functions as F


def test_strict_timestamp_cases(spark):
    from tablescope.functions.scalars import parse_timestamp_strict

    texts = ["2024-02-29 23:59:59", "2023-02-29 10:00:00", "2024-01-01 24:00:00",
             "2024-01-01 10:00:60", " 2024-01-01 10:00:00", "2024-01-01T10:00:00Z", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_timestamp_strict(F.col("t"))).collect()]
    assert got[0] == dt.datetime(2024, 2, 29, 23, 59, 59)
    assert got[1:] == [None] * 7


def test_cast_column_to_decimal(spark):
    from tablescope.operators.columns import cast_column

    df = spark.createDataFrame([(1.23445,), (float("nan"),), (1e9,), (None,), (-2.5,)], "flux double")
    got = [r[0] for r in cast_column(df, "flux", "DECIMAL(12,4)").collect()]
    assert [None if v is None else float(v) for v in got] == [1.2345, None, None, None, -2.5]

"""Text rules at their edges: long quoted fields, trailing line breaks, carriage returns."""

from __future__ import annotations

from pyspark.sql import functions as F

from tablescope.functions.scalars import parse_date_strict, parse_timestamp_strict
from tablescope.operators.columns import rename_columns
from tablescope.sources.delimited import is_number_text, split_fields, strip_line_end


def test_long_quoted_field_keeps_its_quotes_and_commas(spark):
    # A name made up for the test: 100,000 characters with doubled quotes and commas.
    name = 'a""b,' * 20_000
    df = spark.createDataFrame([(f'"{name}",1.5',), ('"open,1',), ('a,,"x"',)], "line string")
    got = [r[0] for r in df.select(split_fields(F.col("line"), ",")).collect()]
    assert got == [[name.replace('""', '"'), "1.5"], None, ["a", "", "x"]]


def test_nothing_may_follow_a_value(spark):
    df = spark.createDataFrame([("2024-01-01 10:00:00", "2024-01-01", "1.5"), ("2024-01-01 10:00:00\n", "2024-01-01\n", "1.5\n")], "t string, d string, n string")
    got = df.select(parse_timestamp_strict(F.col("t")).isNull(), parse_date_strict(F.col("d")).isNull(), ~is_number_text(F.col("n"))).collect()
    assert [tuple(r) for r in got] == [(False,) * 3, (True,) * 3]


def test_one_carriage_return_ends_a_line(spark):
    df = spark.createDataFrame([("a\r\r",), ("a\r",), ("a",)], "line string")
    assert [r[0] for r in df.select(strip_line_end(F.col("line"))).collect()] == ["a\r", "a", "a"]


def test_renamed_columns_keep_place_and_type(spark):
    df = spark.createDataFrame([(1, "x", 2.0)], "a int, b string, c double")
    renamed = rename_columns(df, {"b": "name"})
    assert renamed.dtypes == [("a", "int"), ("name", "string"), ("c", "double")]
    assert renamed.first()["name"] == "x"

"""Catalog ingest from delivered lines, the quality report, delimited text and schema listing."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from tablescope.plans import catalog, ingest
from tablescope.sources import delimited
from tablescope.streaming import catalog_files

from conftest import assert_same_rows, duck

HEADER_TSV = "\t".join(ingest.HEADED_NAMES)
HEADER_CSV = ",".join(ingest.HEADED_NAMES)
NUMS = ["0.5", "-0.1", "4.4", "0.05", "20.0", "4000.0", "0.4", "77.0", "5.0", "20.0", "1.0", "10.0", "25.0", "300.0"]


def _lines(spark, files):
    # Delivered files invented for the test, including the odd cases the format allows.
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name STRING, line_no BIGINT, line STRING")


def _files():
    return {
        "incoming/a.tsv": [
            "# survey delivery " + "x" * 300,
            "",
            HEADER_TSV + "\r",
            "\t".join(["QSC-1", *NUMS]) + "\r",
            "\t".join([" QSC-2 β ", *NUMS[:5], " NaN ", "", *NUMS[7:]]) + "\r",
            "# a note between rows",
            "\t".join(["QSC-3", *NUMS[:3], "n/a", *NUMS[4:]]),
            "\t".join(["QSC-4", *NUMS[:13]]),
            "\t".join(["QSC-4", *NUMS, "1.0"]),
            "\t".join(["QSC-1", *NUMS]),
        ],
        "incoming/b.csv": [
            HEADER_CSV,
            ",".join(['"QSC-5, b"', *NUMS]),
            ",".join(["QSC-6", "9,81", *NUMS[1:]]),
            ",".join(['"QSC-7 ""q"""', *NUMS[:2], "1.2.3", *NUMS[3:]]),
            ",".join(["QSC-8", "+1e-3", *NUMS[1:]]),
        ],
        "headerless/c.tsv": [
            "\t".join(["QSC-9", *NUMS]),
            "# comment",
            "\t".join(["QSC-10", *NUMS[:13], "--"]),
        ],
    }


def test_headed_ingest_keeps_good_lines_and_quarantines_the_rest(spark, tmp_path, monkeypatch):
    lines = _lines(spark, _files())
    monkeypatch.setattr(ingest, "load", lambda s, f, n: lines)
    out = str(tmp_path / "flat")
    got = ingest.catalog_text_to_parquet(spark, "unused", out_dir=out)
    assert got.columns == ["file_name", *ingest.HEADED_NAMES]
    names = sorted(r.Star_name for r in got.collect())
    assert names == sorted(["QSC-1", " QSC-2 β ", "QSC-1", "QSC-5, b", "QSC-8"])
    row2 = got.where(F.col("Star_name") == " QSC-2 β ").first()
    assert row2.Temperature != row2.Temperature and row2.Radius is None
    assert got.where(F.col("Star_name") == "QSC-8").first().Mass == 0.001
    bad = spark.read.parquet(f"{out}/quarantine").collect()
    assert sorted((r.file_name, r.line_no) for r in bad) == [
        ("incoming/a.tsv", 7), ("incoming/a.tsv", 8), ("incoming/a.tsv", 9),
        ("incoming/b.csv", 3), ("incoming/b.csv", 4),
    ]


def test_nested_and_headerless_layouts(spark, tmp_path, monkeypatch):
    lines = _lines(spark, _files())
    monkeypatch.setattr(ingest, "load", lambda s, f, n: lines)
    nested = ingest.catalog_text_to_nested(spark, "unused", out_dir=str(tmp_path / "n")).collect()
    first = [r for r in nested if r.Name == "QSC-5, b"][0]
    assert first.stelar_parameter.Mass == 0.5 and first.spectral_index.Spectral_index_06 == 300.0
    flat = ingest.headerless_text_to_parquet(spark, "unused", out_dir=str(tmp_path / "h")).collect()
    assert [r.star_name for r in flat] == ["QSC-9"]


def test_quality_report_counts_every_line(spark, monkeypatch):
    lines = _lines(spark, _files())
    monkeypatch.setattr(ingest, "load", lambda s, f, n: lines)
    got = {r.file_name: tuple(r)[1:] for r in ingest.catalog_quality_report(spark, "unused").collect()}
    assert got["incoming/a.tsv"] == (10, 1, 2, 1, 3, 3)
    assert got["incoming/b.csv"] == (5, 0, 0, 1, 2, 2)
    assert got["headerless/c.tsv"] == (3, 0, 1, 0, 1, 1)


def test_ingest_of_the_tables_adds_up(spark, sf001, tmp_path):
    report = ingest.catalog_quality_report(spark, sf001).collect()
    for r in report:
        assert r.lines == r.blank_lines + r.comment_lines + r.header_lines + r.good_lines + r.malformed_lines
    headed = sum(r.good_lines for r in report if r.file_name.startswith("incoming/"))
    assert ingest.catalog_text_to_parquet(spark, sf001, out_dir=str(tmp_path / "t")).count() == headed


def test_write_delimited_round_trip_with_odd_values(spark, tmp_path):
    # Values made up for the test: separators, quotes, line breaks, blanks, Unicode.
    rows = [("a,b", 1.0), ('say "hi"', float("nan")), ("two\nlines", float("inf")),
            (" padded ", -0.0), ("", 1e-300), (None, None), ("αβγ", 123456.789)]
    df = spark.createDataFrame(rows, "s STRING, v DOUBLE").repartition(3)
    out = str(tmp_path / "csv")
    delimited.write_delimited(df, out, sep=",", header=True)
    for part in glob.glob(os.path.join(out, "part-*")):
        text = open(part, encoding="utf-8").read()
        if text:
            assert text.startswith("s,v\n")
    assert '" padded "' in "".join(open(p, encoding="utf-8").read() for p in glob.glob(os.path.join(out, "part-*")))
    back = delimited.read_delimited(spark, out, df.schema, sep=",", header=True, comment=None)
    assert_same_rows(back, rows)


def test_catalog_round_trip(spark, sf001, tmp_path):
    got = catalog.write_delimited(spark, sf001, out_dir=str(tmp_path / "cat"))
    assert_same_rows(got, duck(sf001).sql("SELECT * FROM star_catalog").fetchall())


def test_list_tables_matches_value_exactly(spark, sf001):
    got = ingest.list_jdbc_tables(spark, sf001)
    assert_same_rows(got, duck(sf001).sql(ingest.LIST_JDBC_TABLES_SQL).fetchall())
    odd = spark.createDataFrame(
        [("survey", "stars"), ("Survey", "Stars"), ("survey'; drop", "x"), ("survey", "a.b c")],
        "table_schema STRING, table_name STRING",
    )
    from tablescope.sources.jdbc import tables_of_schema

    assert sorted(r[0] for r in tables_of_schema(odd, "survey").collect()) == ["a.b c", "stars"]
    assert [r[0] for r in tables_of_schema(odd, "survey'; drop").collect()] == ["x"]


def test_unique_stars_counts_copies_once_and_sets_the_rest_aside(spark):
    nan = float("nan")
    rows = [
        ("a", 1.0, None), ("a", 1.0, None), ("b", nan, 0.0), ("b", nan, -0.0), ("B", 2.0, 2.0),
        ("c", 1.0, 1.0), ("c", 1.0, None), ("c", 1.0, 1.0), ("", 3.0, 3.0), (None, 4.0, 4.0), (None, 4.0, 5.0),
    ]
    stars, ambiguous = ingest.unique_stars(spark.createDataFrame(rows, "star_name string, x double, y double"))
    assert sorted(map(str, map(tuple, stars.collect()))) == ["('B', 2.0, 2.0)", "('a', 1.0, None)", "('b', nan, 0.0)"]
    assert sorted(str(r.star_name) for r in ambiguous.collect()) == ["", "None", "None", "c", "c"]


def test_master_catalog_holds_every_unambiguous_name_once(spark, sf0001, tmp_path):
    got = [tuple(r) for r in ingest.master_catalog(spark, sf0001, str(tmp_path / "master")).collect()]
    delivered = [
        tuple(r)[1:]
        for job in (ingest.catalog_text_to_parquet, ingest.headerless_text_to_parquet)
        for r in job(spark, sf0001, str(tmp_path / job.__name__)).collect()
    ]
    own = spark.read.parquet(f"{sf0001}/star_catalog.parquet").select(*ingest.HEADERLESS_NAMES).collect()
    variants = {}
    for row in [*map(tuple, own), *delivered]:
        variants.setdefault(row[0], {})[str(row).replace("-0.0,", "0.0,")] = row
    want = [next(iter(v.values())) for name, v in variants.items() if name and len(v) == 1]
    assert len(got) == len({r[0] for r in got}) == len(want)
    assert sorted(map(str, got)) == sorted(map(str, want))
    malformed = spark.read.parquet(str(tmp_path / "master" / "quarantine"))
    assert malformed.where("reason is null").isEmpty() and not malformed.isEmpty()


def test_waiting_files_are_streamed_in_batches_of_bounded_size(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    for i in range(4):  # stars made up for the test
        (landing / f"{i}.tsv").write_text("\t".join(ingest.HEADED_NAMES) + f"\nstar {i}" + "\t1" * (len(ingest.HEADED_NAMES) - 1) + "\n")
    for options, batches in (({}, 1), ({"batch_bytes": 1}, 4)):
        out = tmp_path / f"out{batches}"
        for query in catalog_files.start_catalog_ingest(
            spark, str(landing), str(out), str(out / "progress"), available_now=True, **options
        ):
            query.awaitTermination()
        names = [r["file_name"] for r in spark.read.parquet(str(out / "rows")).collect()]
        assert sorted(names) == [f"{i}.tsv" for i in range(4)]
        assert len(glob.glob(str(out / "progress" / "rows" / "commits" / "[0-9]*"))) == batches

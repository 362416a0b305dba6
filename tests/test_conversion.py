"""Text files become Parquet tables, one each, with types from their own values."""

from __future__ import annotations

from threading import Barrier

import pytest

from tablescope.plans import conversion

# Files invented for the test.
FILES = {
    "north/a.tsv": (
        "# a note\r\n\r\nName\tcount\tbig\tmass\tnote\tempty\r\n"
        "x\t1\t3000000000\t1.5\tn/a\t\r\n y \t +2 \t7\tNaN\t 5 \t  \r\n# inside\r\nz\t\t-1\t-.5e3\t\t\r\nshort\t1\r\n"
    ),
    "b.csv": 'Name,"a, b",name\n"Q, ""1""",2147483648,9\n,1,\n"broken,1,2\n1,2,3,4\n',
    "north/same.csv": 'Name,"a, b",name\nv,5000000000,1\n',
    "only header.tsv": "p\tq\n",
    "nothing.tsv": "\n# note\n",
}


@pytest.fixture
def source(tmp_path):
    for name, text in FILES.items():
        path = tmp_path / "in" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
    return str(tmp_path / "in")


def test_each_file_gets_a_table_with_its_own_types(spark, source, tmp_path):
    target = str(tmp_path / "out")
    for _ in range(2):  # a second run replaces the tables
        found = conversion.convert_files(spark, source, target).collect()
    got = {(r["file_name"], r["position"]): (r["column_name"], r["type"], r["rows"], r["filled"]) for r in found}
    names = ["Name", "count", "big", "mass", "note", "empty"]
    types = ["STRING", "INT", "BIGINT", "DOUBLE", "STRING", "STRING"]
    filled = [3, 2, 3, 3, 2, 0]
    want = {("north/a.tsv", i): (names[i], types[i], 3, filled[i]) for i in range(6)}
    want |= {("b.csv", 0): ("Name", "STRING", 2, 1), ("b.csv", 1): ("a, b", "BIGINT", 2, 2), ("b.csv", 2): ("name", "INT", 2, 1)}
    want |= {("north/same.csv", 0): ("Name", "STRING", 1, 1), ("north/same.csv", 1): ("a, b", "BIGINT", 1, 1)}
    want |= {("north/same.csv", 2): ("name", "INT", 1, 1)}
    want |= {("only header.tsv", i): ("pq"[i], "STRING", 0, 0) for i in range(2)}
    assert got == want

    path = {r["file_name"]: r["path"] for r in found}
    table = spark.read.parquet(path["north/a.tsv"])
    assert [f.dataType.simpleString().upper() for f in table.schema] == types
    rows = sorted(table.collect(), key=lambda r: r["Name"])
    assert [r["Name"] for r in rows] == [" y ", "x", "z"]
    assert [r["count"] for r in rows] == [2, 1, None]
    assert [r["note"] for r in rows] == [" 5 ", "n/a", None]
    assert rows[2]["mass"] == -500.0
    quoted = spark.read.parquet(path["b.csv"])
    assert quoted.columns == ["Name", "a, b", "name_2"]
    assert {tuple(r) for r in quoted.collect()} == {('Q, "1"', 2147483648, 9), (None, 1, None)}
    assert spark.read.parquet(path["only header.tsv"]).count() == 0
    bad = {(r["file_name"], r["reason"]) for r in spark.read.parquet(f"{target}/quarantine").collect()}
    assert bad == {("north/a.tsv", "fields: 2"), ("b.csv", "broken quoting"), ("b.csv", "fields: 4")}


def test_splits_of_a_file_do_not_change_its_table(spark, tmp_path):
    (tmp_path / "in").mkdir()
    lines = ["# " + "note " * 50, "id\tvalue", *(f"{i}\t{i}.5" for i in range(3000)), "late\t1"]
    (tmp_path / "in" / "long.tsv").write_text("\n".join(lines))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        found = conversion.convert_files(spark, str(tmp_path / "in"), str(tmp_path / "out")).collect()
        table = spark.read.parquet(found[0]["path"])
        assert {(r["column_name"], r["type"], r["rows"]) for r in found} == {("id", "STRING", 3001), ("value", "DOUBLE", 3001)}
        assert table.where("id = 'late'").count() == 1
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_tables_of_different_kinds_are_written_at_the_same_time(spark, tmp_path, monkeypatch):
    (tmp_path / "in").mkdir()
    for name, value in (("a.csv", "1"), ("b.csv", "x")):  # made up for the test
        (tmp_path / "in" / name).write_text(f"n\n{value}\n")
    both, folder, calls = Barrier(2), conversion.table_folder, []

    def met(file_name):
        calls.append(file_name)
        if len(calls) > 1:  # the first call only describes the columns
            both.wait(30)
        return folder(file_name)

    monkeypatch.setattr(conversion, "table_folder", met)
    found = conversion.convert_files(spark, str(tmp_path / "in"), str(tmp_path / "out")).collect()
    assert {r["file_name"]: spark.read.parquet(r["path"]).first()["n"] for r in found} == {"a.csv": 1, "b.csv": "x"}

"""Delimited text: reading files, writing tables, and splitting lines that arrive as rows.

The writer formats every field with column expressions and writes plain text, so the rules
are explicit and the same for every type:

* null is an empty field;
* a string holding the separator, a double quote, a line break, or a leading or trailing
  blank, or an empty string, is enclosed in double quotes with inner quotes doubled;
* doubles print in Java's shortest round-trip form (``NaN``, ``Infinity``); dates as
  ``yyyy-MM-dd``.

Every non-empty part file starts with the header line, as Spark's CSV writer does, so the
files read back with ``header=True``.  The header goes in front of the first row of each
partition, found from ``monotonically_increasing_id`` (whose low 33 bits count rows within a
partition), so the writer needs no shuffle and no sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablescope.functions.scalars import col

_ROW_IN_PARTITION = (1 << 33) - 1
# What the CSV reader returns for a quoted empty field, told apart from null and then
# turned into the empty string.
_EMPTY = "\u0000empty\u0000"


def _needs_quotes(text: Column, sep: str) -> Column:
    special = "[" + _regex_char(sep) + '"\\r\\n]|^\\s|\\s$'
    return text.rlike(special) | (text == F.lit(""))


def _regex_char(c: str) -> str:
    return "\\t" if c == "\t" else ("\\" + c if c in "\\^$.|?*+()[]{}-" else c)


def quote_text(text: Column, sep: str) -> Column:
    """``text`` as a delimited field: quoted when it must be, empty when null."""
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.isNull(), F.lit("")).when(_needs_quotes(text, sep), quoted).otherwise(text)


def format_field(name: str, data_type: T.DataType, sep: str) -> Column:
    """One column rendered as field text."""
    c = col(name)
    if isinstance(data_type, T.DateType):
        text = F.date_format(c, "yyyy-MM-dd")
    elif isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        text = F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    else:
        text = c.cast("string")
    return quote_text(text, sep)


def format_lines(df: DataFrame, sep: str = ",") -> Column:
    """Every row of ``df`` as one delimited line (without the line break)."""
    fields = [format_field(f.name, f.dataType, sep) for f in df.schema.fields]
    return F.concat_ws(sep, *fields)


def header_line(columns: Sequence[str], sep: str = ",", prefix: str = "") -> str:
    """The header: column names, quoted where needed, joined by ``sep``, after ``prefix``."""
    def q(name: str) -> str:
        special = any(ch in name for ch in (sep, '"', "\r", "\n")) or name != name.strip() or not name
        return '"' + name.replace('"', '""') + '"' if special else name

    return prefix + sep.join(q(c) for c in columns)


def write_delimited(
    df: DataFrame,
    path: str,
    sep: str = ",",
    header: bool = True,
    header_prefix: str = "",
) -> None:
    """Write ``df`` as delimited text part files under ``path``, replacing the target."""
    line = format_lines(df, sep)
    if header:
        head = F.lit(header_line(df.columns, sep, header_prefix))
        first = (F.monotonically_increasing_id().bitwiseAND(F.lit(_ROW_IN_PARTITION))) == 0
        lines = df.select(
            F.explode(F.when(first, F.array(head, line)).otherwise(F.array(line))).alias("value")
        )
    else:
        lines = df.select(line.alias("value"))
    lines.write.mode("overwrite").text(path)


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: T.StructType | str | None = None,
    sep: str = "\t",
    header: bool = True,
    comment: str | None = "#",
) -> DataFrame:
    """Read delimited files: header line, ``#`` comments, quoted fields, blanks kept.

    With no ``schema`` the types are inferred, which reads the data twice; a declared schema
    reads it once and gives null where a value does not parse.  An empty field is null and
    a quoted empty field (``""``) is the empty string.
    """
    reader = spark.read.options(
        sep=sep,
        header=header,
        quote='"',
        escape='"',
        multiLine=True,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        nullValue="",
        emptyValue=_EMPTY,
        mode="PERMISSIVE",
    )
    if comment:
        reader = reader.option("comment", comment)
    if schema is None:
        reader = reader.option("inferSchema", True)
    else:
        reader = reader.schema(schema)
    df = reader.csv(path)
    return df.select(
        *[
            F.when(col(f.name) == F.lit(_EMPTY), F.lit("")).otherwise(col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.StringType)
            else col(f.name)
            for f in df.schema.fields
        ]
    )


# ---------------------------------------------------------------- lines arriving as rows

#: A decimal number with optional sign, point and exponent.
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def strip_line_end(line: Column) -> Column:
    """The line without a trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def split_fields(line: Column, sep: str) -> Column:
    """The fields of one line as an array of strings, or null when its quoting is broken.

    A field may be enclosed in double quotes, with inner quotes doubled; the quotes are
    removed.  A tab-separated line is split on every tab.
    """
    if sep == "\t":
        return F.split(line, "\t", -1)
    s = _regex_char(sep)
    # Possessive, so that the length of a quoted field costs no stack.
    token = f'("[^"]*+(?:""[^"]*+)*+"|[^{s}"]*+){s}'
    padded = F.concat(line, F.lit(sep))
    raw = F.regexp_extract_all(padded, F.lit(token), 1)
    whole = F.concat(F.array_join(raw, sep), F.lit(sep)) == padded
    unquoted = F.transform(
        raw,
        lambda f: F.when(
            f.startswith('"'),
            F.replace(F.substring(f, 2, F.length(f) - 2), F.lit('""'), F.lit('"')),
        ).otherwise(f),
    )
    return F.when(whole, unquoted)


def is_number_text(text: Column) -> Column:
    """Empty, NaN or a decimal number (sign, point and exponent allowed), after trimming."""
    t = F.trim(text)
    return (t == "") | (t == "NaN") | t.rlike(NUMBER)


def number_value(text: Column) -> Column:
    """The DOUBLE a field holds: null when empty; NaN for NaN."""
    t = F.trim(text)
    return F.when(t == "", F.lit(None).cast("double")).otherwise(t.try_cast("double"))

"""Projections and schema changes.

All of these only rewrite the projection, so Catalyst prunes unread columns down to the
Parquet scan; none of them moves data.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablescope.functions.scalars import col


def first_string_column(df: DataFrame) -> str | None:
    """The first string column, conventionally the object's name, or None."""
    for field in df.schema.fields:
        if isinstance(field.dataType, T.StringType):
            return field.name
    return None


def numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Columns of any numeric type, in table order, minus ``exclude`` (such as a declared key)."""
    skip = set(exclude)
    return [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, T.NumericType) and f.name not in skip
    ]


def floating_columns(df: DataFrame) -> list[str]:
    """Columns of FLOAT or DOUBLE type, in table order."""
    return [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, (T.FloatType, T.DoubleType))
    ]


def check_columns(df: DataFrame, names: Sequence[str]) -> None:
    """Raise ``ValueError`` naming every unknown (case-sensitive) or repeated column name."""
    known = set(df.columns)
    unknown = [n for n in names if n not in known]
    seen: set[str] = set()
    repeated: list[str] = []
    for n in names:
        if n in seen and n not in repeated:
            repeated.append(n)
        seen.add(n)
    problems = []
    if unknown:
        problems.append("unknown columns: " + ", ".join(unknown))
    if repeated:
        problems.append("repeated columns: " + ", ".join(repeated))
    if problems:
        raise ValueError("; ".join(problems))


def select_checked(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Project ``names`` in the given order after checking them; no data is read on failure."""
    check_columns(df, names)
    return df.select(*[col(n) for n in names])


def select_by_position(df: DataFrame, position: int) -> DataFrame:
    """Project the column at ``position``, counting from 0, under its own name."""
    if not 0 <= position < len(df.columns):
        raise IndexError(
            f"column position {position} is outside 0..{len(df.columns) - 1}"
        )
    return df.select(col(df.columns[position]))


def select_floating(df: DataFrame) -> DataFrame:
    """Keep only the FLOAT and DOUBLE columns, in table order."""
    return df.select(*[col(n) for n in floating_columns(df)])


def select_measures(
    df: DataFrame, name: str | None = None, key: str | None = None
) -> DataFrame:
    """The object name (first string column by default) and every numeric measure as DOUBLE.

    A declared ``key`` is never a measure.  Other strings, dates and timestamps are dropped.
    """
    name = name if name is not None else first_string_column(df)
    exclude = {c for c in (name, key) if c}
    measures = numeric_columns(df, exclude)
    head = [col(c) for c in (key, name) if c]
    return df.select(*head, *[col(m).cast("double").alias(m) for m in measures])


def assemble_features(
    df: DataFrame,
    columns: Sequence[str],
    name: str | None = None,
    features: str = "features",
) -> DataFrame:
    """Pack ``columns``, widened to double, into one array column next to the name.

    Nulls stay null elements and NaN / infinities stay as they are, so the array always has
    ``len(columns)`` elements.
    """
    check_columns(df, list(columns))
    packed = F.array(*[col(c).cast("double") for c in columns]).alias(features)
    return df.select(col(name), packed) if name else df.select(packed)


def nest_columns(
    df: DataFrame,
    layout: Sequence[tuple[str, str | Sequence[tuple[str, str]]]],
) -> DataFrame:
    """Regroup flat columns into structs, binding them by position.

    ``layout`` lists output fields in order.  A string entry ``(name, column)`` keeps one
    column; a group entry ``(name, [(field, column), ...])`` packs the columns into a struct.
    """
    out = []
    for name, spec in layout:
        if isinstance(spec, str):
            out.append(col(spec).alias(name))
        else:
            out.append(F.struct(*[col(c).alias(f) for f, c in spec]).alias(name))
    return df.select(*out)


def prefix_columns(df: DataFrame, prefix: str) -> DataFrame:
    """Prefix every column name; types, order, nullability and metadata are unchanged."""
    return df.withColumnsRenamed({c: prefix + c for c in df.columns})


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns in place, refusing unknown sources and clashes with kept names."""
    check_columns(df, list(mapping))
    kept = set(df.columns) - set(mapping)
    targets = list(mapping.values())
    clashes = sorted({t for t in targets if t in kept or targets.count(t) > 1})
    if clashes:
        raise ValueError("new names clash with existing columns: " + ", ".join(clashes))
    return df.withColumnsRenamed(dict(mapping))


def cast_column(df: DataFrame, name: str, data_type: str | T.DataType) -> DataFrame:
    """Change one column's type in place; a value that does not convert becomes null."""
    check_columns(df, [name])
    target = data_type if isinstance(data_type, str) else data_type.simpleString()
    return df.select(
        *[
            F.expr(f"try_cast({col_sql(c)} AS {target})").alias(c)
            if c == name
            else col(c)
            for c in df.columns
        ]
    )


def col_sql(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def move_last_first(df: DataFrame) -> DataFrame:
    """Move the last column to the front; the rest keep their order."""
    cols = df.columns
    return df.select(*[col(c) for c in [cols[-1], *cols[:-1]]])
